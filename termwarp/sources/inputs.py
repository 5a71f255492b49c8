"""Job input readers. A path is Parquet if it or its files end in ``.parquet``, else CSV with a header."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import Corpus
from termwarp.plans.ranking import with_global_index
from termwarp.sources.files import glob
from termwarp.sources.headed_csv import POSITION_COLUMN, add_row_numbers, scan_csv
from termwarp.sources.tables import SCHEMAS

MAX_STOP_WORDS = 100_000


def read_corpus(
    spark: SparkSession, path: str, corpus: Corpus, labelled: bool = False
) -> DataFrame:
    """Read articles or reviews as ``id``, the text columns and, if ``labelled``, the label column.

    Columns are resolved by name, ignoring order and case. Labels such as ``1.0`` are accepted;
    non-integer labels become null. Unlabelled rows keep their ids, even null or duplicate ones.
    Labelled rows use ids only as tie-breakers. If any id is null or duplicated in CSV files or
    ingested CSV deliveries, all rows are renumbered by file and position; other tables must have
    unique ids.
    """

    def select_columns(source_df: DataFrame) -> list[Column]:
        required = [*corpus.text_columns, corpus.label_column if labelled else "id"]
        fields = _resolve_columns(source_df, path, required)
        selected = [_parse_id_or_fail(fields.get("id", F.lit(None)))]
        selected += [
            fields[name].cast("string").alias(name) for name in corpus.text_columns
        ]
        if labelled:
            selected.append(
                _parse_label(source_df, fields[corpus.label_column]).alias(
                    corpus.label_column
                )
            )
        return selected

    df = _read(spark, path, select_columns)
    if labelled and POSITION_COLUMN not in df.columns:
        df = df.withColumn(
            "id", F.coalesce("id", F.raise_error(f"a row of {path} has no id"))
        )
    elif labelled and not _has_unique_ids(df):
        is_parquet = _is_parquet(spark, path)
        df = (
            with_global_index(df, [POSITION_COLUMN], "id")
            if is_parquet
            else add_row_numbers(df, "id")
        )
    return df.drop(POSITION_COLUMN)


def read_series_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id`` and the string columns ``series_a`` and ``series_b``.

    ``id`` is resolved by name. The series fall back to the second and third columns unless both
    names are present.
    """

    def select_columns(source_df: DataFrame) -> list[Column]:
        names = ["series_a", "series_b"]
        source_names = source_df.drop(POSITION_COLUMN).columns
        if len(source_names) < 3:
            raise ValueError(
                f"{path} needs an id and two series; it has {source_names}"
            )
        aliases = zip(
            names if set(names) <= set(source_names) else source_names[1:3], names
        )
        row_id = _parse_id_or_fail(_resolve_columns(source_df, path, ["id"])["id"])
        return [
            row_id,
            *(
                source_df[f"`{source}`"].cast("string").alias(name)
                for source, name in aliases
            ),
        ]

    return _read(spark, path, select_columns).drop(POSITION_COLUMN)


def read_stop_words(spark: SparkSession, path: str | None = None) -> frozenset[str]:
    """Return the lowercased ``word`` column at ``path``, or Spark's default English stop words.

    The stop words are embedded in the query plan, so their number is limited.
    """
    if path is None:
        return frozenset(StopWordsRemover.loadDefaultStopWords("english"))
    if _is_parquet(spark, path):
        df = spark.read.schema(SCHEMAS["stop_words"]).parquet(path)
    else:
        df = _read(spark, path, lambda source_df: [source_df["word"]])
    rows = df.select("word").dropna().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{path} holds more than {MAX_STOP_WORDS} stop words")
    return frozenset(row.word.lower() for row in rows)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or bool(
        glob(spark, f"{path}/*.parquet")
    )


def _read(
    spark: SparkSession, path: str, select_columns: Callable[[DataFrame], list[Column]]
) -> DataFrame:
    """Read the selected columns, plus ``POSITION_COLUMN`` unless the input is a table with its own ids.

    CSV input is parsed and validated only once, in this call.
    """
    if _is_parquet(spark, path):
        df = spark.read.parquet(path)
        if {"file_id", "record_no"} <= set(df.columns):
            return df.select(
                *select_columns(df),
                F.struct("file_id", "record_no").alias(POSITION_COLUMN),
            )
        if "id" in map(str.lower, df.columns):
            return df.select(select_columns(df))
        position = F.struct("_metadata.file_path", "_metadata.row_index").alias(
            POSITION_COLUMN
        )
        return df.select(*select_columns(df), position)
    return reduce(DataFrame.union, scan_csv(spark, path, select_columns))


def _resolve_columns(
    df: DataFrame, path: str, required: list[str]
) -> dict[str, Column]:
    names = df.drop(POSITION_COLUMN).columns
    columns = {name.lower(): df[f"`{name}`"] for name in names}
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}; it has {names}")
    return columns


def _parse_id_or_fail(field: Column) -> Column:
    error_message = F.concat_ws(" ", F.lit("not a 64-bit id:"), field.cast("string"))
    raise_if_not_null = F.when(field.isNotNull(), F.raise_error(error_message))
    return F.coalesce(field.try_cast("bigint"), raise_if_not_null).alias("id")


def _parse_label(df: DataFrame, field: Column) -> Column:
    """Cast a label to int. Integer columns skip string parsing to preserve predicate pushdown."""
    if df.select(field).dtypes[0][1] in ("boolean", "int"):
        return field.cast("int")
    return F.regexp_replace(field.cast("string"), r"\.0*\s*\z", "").try_cast("int")


def _has_unique_ids(df: DataFrame) -> bool:
    return df.selectExpr("count(DISTINCT id) = count(*)").first()[0]
