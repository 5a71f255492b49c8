"""Load a data directory as Python objects and cache intermediate results shared across tests."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow.parquet as pq

from tests.plain import series, sets, text


def article_text(row):
    return (row["title"] or "") + (row["content"] or "")


def review_text(row):
    return row["review"] or ""


@dataclass
class Document:
    split: str
    id: int
    label: int | None
    text: str
    terms: list
    row: dict


class ReferenceCorpus:
    """A corpus split into ``stored`` training rows, their validly labelled subset ``train``, and ``test``."""

    def __init__(self, documents, num_classes, **rule):
        self.all = documents
        self.stored = [d for d in documents if d.split == "train"]
        self.train = [d for d in self.stored if d.label in range(num_classes)]
        self.test = [d for d in documents if d.split == "test"]
        self.fit = sets.FittedVocabulary((d.terms for d in self.train), **rule)

    def set_of(self, document):
        return self.fit.encode(document.terms)

    @cached_property
    def examples(self):
        return [(d.id, d.label, self.set_of(d)) for d in self.train]

    @cached_property
    def queries(self):
        return {d.id: self.set_of(d) for d in self.test}

    @cached_property
    def neighbors(self):
        return {
            i: sets.nearest(query, self.examples) for i, query in self.queries.items()
        }

    @cached_property
    def predictions(self):
        return {i: sets.vote(matches) for i, matches in self.neighbors.items()}


class ReferenceDataset:
    def __init__(self, path):
        self.path = str(path)

    def rows(self, table_name):
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()

    @cached_property
    def stop_words(self):
        return frozenset(row["word"].lower() for row in self.rows("stop_words"))

    @cached_property
    def cloud_stop_words(self):
        return self.stop_words | text.EXTRA_CLOUD_STOP_WORDS

    def news_terms(self, article):
        return text.news_terms(article, self.stop_words)

    def _documents(self, prefix, label_col, get_text, get_terms):
        return [
            Document(
                split,
                row["id"],
                row.get(label_col),
                get_text(row),
                get_terms(get_text(row)),
                row,
            )
            for split in ("train", "test")
            for row in self.rows(f"{prefix}_{split}")
        ]

    @cached_property
    def news(self):
        documents = self._documents("news", "target", article_text, self.news_terms)
        return ReferenceCorpus(documents, 4, min_df=70, max_pct=80)

    @cached_property
    def reviews(self):
        documents = self._documents(
            "reviews", "sentiment", review_text, text.review_terms
        )
        return ReferenceCorpus(documents, 2, min_df=200, by_mean=True)

    @cached_property
    def pairs(self):
        return [
            (row["id"], series.parse(row["series_a"]), series.parse(row["series_b"]))
            for row in self.rows("series_pairs")
        ]

    @cached_property
    def distances(self):
        return {i: series.distance(a, b) for i, a, b in self.pairs}

    @cached_property
    def winning_edits(self):
        def sort_key(edit):
            return (
                edit["edited_at"] is not None,
                edit["edited_at"] or 0,
                edit["edit_id"],
            )

        return {
            edit["article_id"]: edit
            for edit in sorted(self.rows("news_edits"), key=sort_key)
        }

    @cached_property
    def edited_articles(self):
        articles = {
            row["id"]: {**row, "edit_id": None} for row in self.rows("news_train")
        }
        for article_id, edit in self.winning_edits.items():
            articles[article_id] = {**edit, "id": article_id}
        return [row for row in articles.values() if not row.get("removed")]
