"""Standard tables, each stored as a Parquet file or directory ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ARTICLE_COLUMNS_DDL = "title string, content string, target int, publisher_id bigint, published_at timestamp"

SCHEMAS = {
    "news_train": f"id bigint, {_ARTICLE_COLUMNS_DDL}",
    "news_test": (
        "id bigint, title string, content string, publisher_id bigint, published_at timestamp"
    ),
    "news_edits": (
        f"edit_id bigint, article_id bigint, edited_at timestamp, removed boolean, {_ARTICLE_COLUMNS_DDL}"
    ),
    "reviews_train": "id bigint, review string, sentiment int, film_id bigint, posted_at timestamp",
    "reviews_test": "id bigint, review string, film_id bigint, posted_at timestamp",
    "series_pairs": "id bigint, series_a string, series_b string",
    "series_templates": "template_id bigint, shape int, points string",
    "csv_files": "file_id bigint, dataset string, csv_text string",
    "stop_words": "word string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
