"""Write pages to WARC archives and read archives back, reassembling segmented records."""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.functions.common import total
from termwarp.llm.frames import repartition_if_small, written
from termwarp.llm.task_files import published, open_stream
from termwarp.llm.warc_format import (
    encode_chunked,
    serialize_record,
    extract_http_payload,
    parse_records,
)
from termwarp.plans.joins import broadcast_if_small, lookup, stage_with_size
from termwarp.sources.files import qualify_path, require_path_absent, write_json

BATCH_BYTES = 4 << 20
RECORD_COLUMNS = (
    "file",
    "record_id",
    "record_type",
    "url",
    "fields",
    "payload",
    "status",
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Segment size, HTTP chunk size and minimum payload size for deduplication, all in bytes."""

    segment_bytes: int = 1 << 20
    chunk_bytes: int = 4096
    revisit_bytes: int = 100
    compression_level: int = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``.warc.gz`` files.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response and the rest as revisits. Large records are split into continuation
    records. ``output_dir`` must not exist, and is complete once it contains ``_report.json``.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A page with a null ID
    has no ``WARC-Page-ID`` and ranks last when choosing the response. Rows that are equal in all
    three columns share a record ID; other columns are ignored. Empty input produces a directory
    with no archives.
    """
    spark = pages.sparkSession
    require_path_absent(spark, output_dir)
    output_dir = qualify_path(spark, output_dir)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        pages = (page for chunk in chunks for page in chunk.to_pylist())
        records = (
            record
            for page in pages
            for record in _serialize_page_records(page, layout, date)
        )
        if (first_record := next(records, None)) is None:
            return
        with published(
            f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        ) as archive:
            for count, record in enumerate(chain([first_record], records), 1):
                archive.write(gzip.compress(record, layout.compression_level, mtime=0))
        yield pa.record_batch({"records": [count]})

    df = pages.selectExpr(
        "page_id", "url", "cast(coalesce(html, '') AS binary) AS payload"
    )
    df = repartition_if_small(df).withColumn("digest", F.sha2("payload", 256))
    df = df.withColumn(
        "record_id", _deterministic_urn(F.to_json(F.struct("page_id", "url", "digest")))
    )
    revisits = _find_revisits(df.where(F.length("payload") >= layout.revisit_bytes))
    file_stats = df.join(revisits, "record_id", "left").mapInArrow(
        write_partition, "records bigint"
    )
    (report,) = file_stats.agg(
        F.count("*").alias("files"), total("records").alias("records")
    ).collect()
    write_json(spark, f"{output_dir}/_report.json", report.asDict())


def read_archives(
    spark: SparkSession, path: str, columns: Sequence[Column | str] = RECORD_COLUMNS
) -> DataFrame:
    """Read logical records from plain or gzipped WARC files, reassembling segments across files.

    Returns ``file``, ``record_id``, ``record_type``, ``url``, ``fields`` (all header fields, keyed
    by lowercase name), ``payload`` and ``status``. The payload is empty for a revisit, the dechunked
    body for an HTTP message, and the raw block otherwise. The status is ``ok`` or, with a null
    payload, one of ``damaged``, ``missing_segments``, ``conflicting_segments``, ``wrong_length``
    and ``broken_http``. Duplicate segments are counted once.

    This call eagerly decompresses and parses the files once, and only segmented records are
    shuffled. Pass ``columns`` to return named expressions over the columns above instead. For
    unsegmented records, only those expressions are materialized.
    """
    is_segment = (
        _get_header_field("warc-segment-number").isNotNull()
        & F.col("block").isNotNull()
    )
    classified_df = read_raw_records(spark, path).withColumns(
        {
            "segment": F.when(is_segment, F.struct("file", "fields", "block")),
            "block": F.when(~is_segment, F.col("block")),
            "status": F.when(F.col("block").isNull(), "damaged").otherwise("ok"),
        }
    )
    unsegmented_record = F.when(F.isnull("segment"), F.struct(*columns)).alias("whole")
    parsed_df = written(
        _decode_records(classified_df).select(unsegmented_record, "segment")
    )
    reassembled_df = _decode_records(
        reassemble_segments(parsed_df.where("segment IS NOT NULL").select("segment.*"))
    )
    return (
        parsed_df.where("whole IS NOT NULL")
        .select("whole.*")
        .union(reassembled_df.select(*columns))
    )


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read physical records as ``file``, ``fields`` and ``block``, which is null if corrupt."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            with io.BufferedReader(open_stream(file), 1 << 20) as raw:
                stream = gzip.open(raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
                for fields, block in parse_records(stream):
                    rows.append(
                        {"file": file, "fields": list(fields.items()), "block": block}
                    )
                    buffered_bytes += len(block or b"") + 64 * len(fields)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(
        parse_partition, "file string, fields map<string, string>, block binary"
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin, validate their numbering and total length, and concatenate them."""
    numbered_df = segments.select(
        F.coalesce(
            _get_header_field("warc-segment-origin-id"),
            _get_header_field("warc-record-id"),
        ).alias("origin"),
        _get_header_field("warc-segment-number").try_cast("bigint").alias("number"),
        _get_header_field("warc-segment-total-length")
        .try_cast("bigint")
        .alias("declared"),
        "*",
    )
    deduplicated_df = numbered_df.groupBy("origin", "number").agg(
        F.min("file").alias("file"),
        F.min_by("fields", "file").alias("fields"),
        F.max("declared").alias("declared"),
        F.min("block").alias("block"),
        F.expr("min(xxhash64(block)) != max(xxhash64(block)) AS disputed"),
    )
    is_complete = F.expr(
        "min(number) = 1 AND max(number) = count(*) AND count(declared) > 0"
    )
    status = (
        F.when(F.bool_or("disputed"), "conflicting_segments")
        .when(~F.coalesce(is_complete, F.lit(False)), "missing_segments")
        .when(F.expr("max_by(declared, number) <=> sum(length(block))"), "ok")
        .otherwise("wrong_length")
    )
    reassembled_df = deduplicated_df.groupBy("origin").agg(
        F.min_by("file", "number").alias("file"),
        F.min_by("fields", "number").alias("fields"),
        F.expr("listagg(block) WITHIN GROUP (ORDER BY number) AS joined"),
        status.alias("status"),
    )
    return reassembled_df.selectExpr(
        "file", "fields", "if(status = 'ok', joined, NULL) AS block", "status"
    )


def build_page_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per distinct response or revisit found by :func:`read_archives`.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-256),
    ``record_type``, ``refers_to``, ``url`` and ``status``. Size and digest are computed from the
    payload as read. A revisit takes both from the response it references, and ``refers_to`` is that
    response's page ID. If the response cannot be read, the status is ``missing_response``.
    """
    columns = [
        "record_id",
        _get_header_field("warc-page-id").try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.coalesce(_get_header_field("warc-refers-to"), F.lit("")).alias("target"),
        "url",
        "status",
    ]
    records = read_archives(spark, path, columns)
    entries = written(
        records.where("record_type IN ('response', 'revisit')").distinct()
    )
    responses = entries.where("record_type = 'response'")
    revisits = entries.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    response_metadata = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    targets = (
        responses.where("status = 'ok'")
        .groupBy(F.col("record_id").alias("target"))
        .agg(F.min(response_metadata).alias("facts"))
        .join(revisits.select("target").distinct(), "target")
        .select("target", "facts.*")
    )
    resolved_revisits = lookup(revisits, targets, ["target"], "left").withColumn(
        "status", F.expr("if(payload_digest IS NULL, 'missing_response', status)")
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "status",
    )


def _get_header_field(name: str) -> Column:
    return F.try_element_at("fields", F.lit(name))


def _decode_records(records: DataFrame) -> DataFrame:
    """Derive the remaining ``RECORD_COLUMNS`` from ``fields``, ``block`` and ``status``."""

    @F.arrow_udf("binary")
    def extract_payloads(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), http_flags.to_pylist())
        return pa.array(
            [extract_http_payload(b) if b and http else b for b, http in pairs],
            pa.binary(),
        )

    is_http = F.lower(_get_header_field("content-type")).startswith("application/http")
    is_revisit = (_get_header_field("warc-type") == "revisit") & (
        F.col("status") == "ok"
    )
    block = F.when(is_revisit, F.lit(b"")).otherwise(F.col("block"))
    return records.withColumn("payload", extract_payloads(block, is_http)).withColumns(
        {
            "record_id": _get_header_field("warc-record-id"),
            "record_type": _get_header_field("warc-type"),
            "url": _get_header_field("warc-target-uri"),
            "status": F.expr(
                "if(status = 'ok' AND payload IS NULL, 'broken_http', status)"
            ),
        }
    )


def _deterministic_urn(name: Column) -> Column:
    """Derive a UUID URN from a hash of ``name``, so that task retries write identical output."""
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _find_revisits(df: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each page with a duplicate payload, and its ``original``."""
    df = written(df.drop("payload"))
    original = F.min(
        F.struct(F.isnull("page_id").alias("nameless"), "page_id", "record_id", "url")
    )
    digest_groups = df.groupBy("digest").agg(
        original.alias("original"), F.count("*").alias("pages")
    )
    duplicates = lookup(df, digest_groups.where("pages > 1"), ["digest"])
    duplicates = duplicates.where("record_id != original.record_id").select(
        "record_id", "original"
    )
    return broadcast_if_small(stage_with_size(duplicates.distinct()))


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _serialize_page_records(
    page: dict, layout: ArchiveLayout, date: str
) -> Iterator[bytes]:
    record_id = page["record_id"]
    original = page["original"]
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
    }
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield serialize_record(fields | revisit_fields, _HTTP_RESPONSE_HEADER)
        return

    block = _HTTP_RESPONSE_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}{segment_number}').urn}>",
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield serialize_record(fields, block[offset : offset + layout.segment_bytes])
