"""Test exact WARC round trips, and the reader on synthetic, deliberately corrupted files."""

import gzip
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from termwarp.llm.warc import (
    ArchiveLayout,
    build_page_index,
    read_archives,
    read_raw_records,
    write_archives,
)
from termwarp.llm.warc_format import (
    encode_chunked,
    serialize_record,
    extract_http_payload,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, table
from tests.support import assert_rows_equal, get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def test_pages_round_trip_with_segments_chunks_and_revisits(spark, tmp_path):
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    texts = [*EDGE_CASE_TEXTS, framing, "é" * 700, "a" * 99, "a" * 100, "é" * 50]
    pages = [(i, f"https://example.org/{i}", html) for i, html in enumerate(texts * 2)]
    pages += [
        (-4, "https://example.org/a b\r\nWARC-Type: x", "a" * 100),
        (90, None, "short"),
    ]
    pages += [(None, "https://example.org/", "é" * 700)]
    archive_dir = f"{tmp_path}/my archives"
    write_archives(
        table(spark, pages + pages[7:12], PAGES_SCHEMA),
        archive_dir,
        ArchiveLayout(501, 77),
    )

    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = []
    for page_id, payload in payloads.items():
        first_id = min(
            other_id
            for other_id, other in payloads.items()
            if other_id is not None and other == payload
        )
        is_revisit = len(payload) >= 100 and first_id != page_id
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref, "ok")
        )
    assert_rows_equal(build_page_index(spark, archive_dir).drop("url"), expected)

    raw_records = read_raw_records(spark, archive_dir).collect()
    assert max(len(record.block) for record in raw_records) == 501
    assert (
        sum(record.fields["warc-type"] == "continuation" for record in raw_records)
        > 300
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, pages, PAGES_SCHEMA), archive_dir)


def _make_segment_record(origin_id, number, block, total_length=None):
    fields = {
        "WARC-Type": "continuation" if number > 1 else "resource",
        "WARC-Record-ID": f"{origin_id}-{number}" if number > 1 else origin_id,
        "WARC-Target-URI": origin_id,
        "WARC-Segment-Origin-ID": origin_id if number > 1 else None,
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(fields, block)


def test_reassembles_segments_across_files_and_reports_error_statuses(spark, tmp_path):
    segments = [
        _make_segment_record("whole", n, bytes([letter]))
        for n, letter in enumerate(b"abcdefghij", 1)
    ]
    segments.append(_make_segment_record("whole", 11, b"k", 11))
    edge_case_records = [
        *(
            _make_segment_record("gap", 1, b"a"),
            _make_segment_record("gap", 3, b"c", 3),
        ),
        *(
            _make_segment_record("endless", 1, b"a"),
            _make_segment_record("endless", 2, b"b"),
        ),
        _make_segment_record("headless", 2, b"b", 2),
        *(
            _make_segment_record("short", 1, b"a"),
            _make_segment_record("short", 2, b"b", 5),
        ),
        *(
            _make_segment_record("twice", 1, b"a"),
            _make_segment_record("twice", 2, b"b", 2),
            _make_segment_record("twice", 2, b"x", 2),
        ),
        serialize_record(
            {"WARC-Target-URI": "http", "Content-Type": "application/http"},
            CHUNKED_RESPONSE_HEADER,
        ),
        b"WARC/1.0\r\nwarc-target-uri:\r\n folded\r\nContent-Length: 2\r\n\r\n\xff\xfe\r\n\r\n",
        serialize_record({"WARC-Target-URI": "cut"}, b"0123456789")[:-9],
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*segments[::-2], segments[1], *edge_case_records])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, segments[1::2])) + b"\x1f\x8b"
    )
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("url", "status", "payload"),
        [
            ("whole", "ok", b"abcdefghijk"),
            ("folded", "ok", b"\xff\xfe"),
            *(
                (name, "missing_segments", None)
                for name in ("gap", "endless", "headless")
            ),
            ("short", "wrong_length", None),
            ("twice", "conflicting_segments", None),
            ("http", "broken_http", None),
            ("cut", "damaged", None),
            (None, "damaged", None),
        ],
    )


def test_parses_archives_once_and_keeps_only_selected_columns(spark, tmp_path):
    unsegmented_record = serialize_record({"WARC-Target-URI": "whole"}, b"abc")
    archive_path = tmp_path / "a.warc"
    archive_path.write_bytes(
        _make_segment_record("cut", 2, b"e", 2)
        + unsegmented_record
        + _make_segment_record("cut", 1, b"d")
    )
    records_df = read_archives(
        spark, str(tmp_path), ["url", F.length("payload").alias("size")]
    )
    archive_path.write_bytes(b"")
    assert records_df.columns == [
        "url",
        "size",
    ] and "MapInArrow" not in get_physical_plan(records_df)
    assert_rows_equal(records_df, [("whole", 3), ("cut", 2)])


@pytest.mark.parametrize(
    "message, payload",
    [
        (CHUNKED_RESPONSE_HEADER + encode_chunked(b"0\r\n\r\nabc", 3), b"0\r\n\r\nabc"),
        (
            CHUNKED_RESPONSE_HEADER
            + b"A;note=1\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n",
            b"0123456789",
        ),
        (
            b"HTTP/1.0 200 OK\n\nTransfer-Encoding: chunked",
            b"Transfer-Encoding: chunked",
        ),
        (CHUNKED_RESPONSE_HEADER + b"5\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n", None),
        (b"HTTP/1.1 200 OK\r\n", None),
    ],
)
def test_extract_http_payload(message, payload):
    assert extract_http_payload(message) == payload
