"""Data quality checks for job inputs. Each table is read once, and each check produces one row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.corpora import Corpus
from termwarp.functions.common import total
from termwarp.functions.text import is_blank


def _build_check_results(
    df: DataFrame, size: Column, failures: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        size.alias("total_rows"), *(n.alias(name) for name, n in failures.items())
    )
    checks = counts.unpivot("total_rows", list(failures), "check_name", "failed_rows")
    return checks.select("check_name", "total_rows", "failed_rows")


def validate_corpus(table: DataFrame, corpus: Corpus) -> DataFrame:
    """Count null, blank and duplicate texts and, if the table has labels, null and unknown labels.

    Duplicates are found by grouping on a digest, so the texts themselves are not shuffled.
    """
    conditions = {
        "null_text": F.exists(
            F.array(*corpus.text_columns), lambda value: value.isNull()
        ),
        "blank_text": is_blank(corpus.text()),
    }
    if corpus.label_column in table.columns:
        conditions["null_label"] = F.col(corpus.label_column).isNull()
        conditions["bad_label"] = ~corpus.has_valid_label()
    per_text = table.groupBy(F.unhex(F.sha2(corpus.text(), 256))).agg(
        F.count("*").alias("copies"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    failures = {name: total(name) for name in conditions}
    failures["repeated_text"] = total(
        F.when(F.col("blank_text") == 0, F.col("copies") - 1)
    )
    return _build_check_results(per_text, total("copies"), failures)


def validate_series_pairs(parsed: DataFrame) -> DataFrame:
    """Count the pairs in which either parsed series, ``a`` or ``b``, is invalid or empty."""
    sizes = parsed.select(F.array_size("a").alias("n"), F.array_size("b").alias("m"))
    n, m = F.col("n"), F.col("m")
    failures = {
        "invalid_series": F.count_if(n.isNull() | m.isNull()),
        "empty_series": F.count_if((n == 0) | (m == 0)),
    }
    return _build_check_results(sizes, F.count("*"), failures)
