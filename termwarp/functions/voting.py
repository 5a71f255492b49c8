"""Majority voting over an array of labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwarp.functions.common import bind_once, record


def tally(labels: Column) -> Column:
    """Return structs of ``label`` and ``votes``, ordered by votes descending, then by label."""

    def count_votes(votes: Column) -> Column:
        return F.transform(
            F.array_distinct(votes),
            lambda label: record(
                deficit=F.size(F.array_remove(votes, label)) - F.size(votes),
                label=label,
            ),
        )

    ranked = F.sort_array(bind_once(F.array_compact(labels), count_votes))
    return F.transform(
        ranked, lambda entry: record(label=entry.label, votes=-entry.deficit)
    )


def majority_vote(labels: Column) -> Column:
    """Return the most frequent label (the smallest on a tie), or null if there are no labels."""
    return F.get(tally(labels), 0).label
