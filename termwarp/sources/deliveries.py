"""Parse typed records from delivered CSV files, given as rows of ``file_id`` and ``csv_text``.

Each file has its own header, which Spark's CSV source does not support. Files are therefore split
into records and fields with regular expressions, inside the JVM and without a shuffle. Each record
gets a ``status``, and its value columns are null unless the status is ``ok``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.corpora import Corpus
from termwarp.functions.series import parse_points

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, unescaped)
            .otherwise(field)
        )

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.transform(fields, unquote)


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode files into ``file_id``, 1-based ``record_no``, and ``header``/``fields`` arrays."""
    text = F.col("csv_text")
    text_without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    records_df = files_df.select(
        "file_id",
        F.regexp_extract_all(text_without_bom, F.lit(_RECORD_PATTERN), 0).alias("all"),
    )
    return (
        records_df.withColumn("header", _split_fields(F.get("all", 0)))
        .select(
            "file_id", "header", F.posexplode_outer("all").alias("record_no", "record")
        )
        .where(F.col("record_no") > 0)
        .select(
            "file_id",
            "record_no",
            "header",
            _split_fields(F.col("record")).alias("fields"),
        )
    )


def _position(column_name: str) -> Column:
    return F.array_position("header", column_name).cast("int")


def _get_field(column_name: str) -> Column:
    return F.get("fields", _position(column_name) - 1)


def _parse_integer(field: Column) -> Column:
    return F.when(field.rlike(r"\A *[+-]?[0-9]+ *\z"), field.try_cast("bigint"))


def _validate_records(
    records_df: DataFrame, value_cols: Mapping[str, Column], **error_conditions: Column
) -> DataFrame:
    """Set ``status`` to each record's first failed check and null the values of invalid records."""
    status = F.coalesce(
        *(F.when(condition, name) for name, condition in error_conditions.items()),
        F.lit("ok"),
    )
    validated_df = records_df.withColumns(dict(value_cols)).withColumn("status", status)
    masked_cols = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in value_cols
    )
    return validated_df.select("file_id", "record_no", "status", *masked_cols)


def parse_corpus_records(
    files_df: DataFrame, corpus: Corpus, decimal_labels: bool = False
) -> DataFrame:
    """Parse articles or reviews. Id and label columns are optional; extra columns are ignored."""
    label = _get_field(corpus.label_header)
    if decimal_labels:
        label = F.regexp_replace(label, r"\.0+\z", "")
    is_valid_label = label.isin(
        [str(class_id) for class_id in range(len(corpus.class_names))]
    )
    value_cols = {
        "id": _parse_integer(_get_field(corpus.id_header)),
        **{header.lower(): _get_field(header) for header in corpus.text_headers},
        corpus.label_column: label.try_cast("int"),
    }
    return _validate_records(
        split_records(files_df),
        value_cols,
        field_count=F.size("fields") != F.size("header"),
        bad_id=(_position(corpus.id_header) > 0) & F.col("id").isNull(),
        bad_label=~is_valid_label,
    )


def parse_series_records(files_df: DataFrame) -> DataFrame:
    """Parse series pairs, reading ``id`` by name and the series from columns two and three."""
    value_cols = {
        "id": _parse_integer(_get_field("id")),
        "series_a": parse_points(F.get("fields", 1)),
        "series_b": parse_points(F.get("fields", 2)),
    }
    return _validate_records(
        split_records(files_df),
        value_cols,
        field_count=(F.size("fields") != F.size("header")) | (F.size("fields") < 3),
        bad_id=F.col("id").isNull(),
        bad_series=F.col("series_a").isNull() | F.col("series_b").isNull(),
    )
