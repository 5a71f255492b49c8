"""Definitions of the supported labelled corpora: news articles and film reviews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.text import concat_text


@dataclass(frozen=True)
class Corpus:
    """CSV headers and class names of a corpus. Table columns are the lowercased headers."""

    id_header: str
    text_headers: tuple[str, ...]
    label_header: str
    prediction_header: str
    class_names: tuple[str, ...]
    separator: str = ""

    @property
    def text_columns(self) -> list[str]:
        """Names of the columns concatenated to form the document text."""
        return [header.lower() for header in self.text_headers]

    @property
    def label_column(self) -> str:
        """Name of the label column, whose values are indices into ``class_names``."""
        return self.label_header.lower()

    def text(self) -> Column:
        """Return the concatenated document text, which is never null."""
        return concat_text(*self.text_columns, separator=self.separator)

    def has_valid_label(self) -> Column:
        """Return whether the label is a valid class index, or null if the label is null."""
        return F.col(self.label_column).between(0, len(self.class_names) - 1)

    def class_name(self, label: Column) -> Column:
        """Look up the class name for a label."""
        return F.get(F.lit(list(self.class_names)), label)

    def documents(self, table: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select ``id`` and ``text`` for all rows."""
        return table.select("id", *extra_cols, self.text().alias("text"))

    def labelled(self, table: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select ``id``, ``label`` and ``text`` for rows with a valid label."""
        label = F.col(self.label_column).alias("label")
        return self.documents(table.where(self.has_valid_label()), label, *extra_cols)

    def unlabelled(self, table: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select ``id`` and ``text`` for rows whose label is null or out of range."""
        return self.documents(
            table.where(~self.has_valid_label().eqNullSafe(True)), *extra_cols
        )


NEWS = Corpus(
    id_header="Id",
    text_headers=("Title", "Content"),
    label_header="Target",
    prediction_header="Predicted",
    class_names=("entertainment", "technology", "business", "health"),
)
REVIEWS = Corpus(
    id_header="id",
    text_headers=("review",),
    label_header="sentiment",
    prediction_header="sentiment",
    class_names=("negative", "positive"),
)
CORPORA = {"news": NEWS, "reviews": REVIEWS}
