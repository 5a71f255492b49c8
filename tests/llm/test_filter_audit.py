"""Tests for the filter audit against applying the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termwarp.llm import queries
from termwarp.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    compute_survival_bitmasks,
    is_too_short,
)
from termwarp.llm.kernels.popcounts import positional_popcounts
from termwarp.plans import joins
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
)
from tests.llm.test_quality import LABELS_SCHEMA
from tests.support import assert_rows_equal


def _get_failed_filters(doc_id, text, min_id_by_text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": min_id_by_text[text] < doc_id,
    }
    return {name for name, fails in failures.items() if fails}


def reference_report(docs, filter_names, labelled_id_sets=()):
    """Build the expected report from (id, group, failed filters) tuples and labelled ID sets."""
    rows = []
    for group in {group for _, group, _ in docs}:
        group_docs, step_rows, shapley = (
            [doc for doc in docs if doc[1] == group],
            [],
            Counter(),
        )
        for order in permutations(filter_names):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, _, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[2]]
                redundant = sum(name in failed for *_, failed in group_docs) - len(
                    removed
                )
                exclusive = sum(failed == {name} for *_, failed in group_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed) for ids in labelled_id_sets
                ]
                step_rows.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        exclusive,
                        *removed_by_label,
                    )
                )
                shapley[name] += len(removed)
        rows += [
            (*row, shapley[row[1][row[2] - 1]], row[1][row[2] - 1]) for row in step_rows
        ]
    return rows


def _generate_boundary_texts():
    distinct_words = [f"w{i}" for i in range(100)]
    yield from (" ".join(distinct_words[:count]) for count in (99, 100))
    yield from (
        " ".join(distinct_words[:count] + ["w0"] * (100 - count)) for count in (79, 80)
    )
    yield "\x0b".join(distinct_words[:79] + ["W0"] * 21)
    yield from ("A" + "😀" * 9, "A" + "é" * 8, "É" * 10)
    for seed in [*range(70), *range(50)]:
        rng = random.Random(seed)
        text = generate_text(
            seed, 60 + seed % 2 * 80, vocabulary=rng.choice([30, 50_000])
        )
        yield rng.choice([str.upper, str])(text) + rng.choice(["", "", " |", "$"])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_all_permutations_of_five_filters_match_reference(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "LOOKUP_BLOCK", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *_generate_boundary_texts(),
        *[generate_text("hot", 120, vocabulary=50_000)] * 70,
    ]
    ids = random.Random(1).sample(range(-50, 500), len(texts))
    rows = [
        (doc_id, text, [None, "", "en", "de"][doc_id % 4], "web")
        for doc_id, text in zip(ids, texts)
    ]
    rows += rows[::9]
    labels = [
        (doc_id, [None, 0, 1][doc_id % 3], [None, 0, 1, 1, 2][doc_id % 5])
        for doc_id in range(300)
    ]
    labels += [(None, 1, 1), *((doc_id, 1, None) for doc_id in range(40))]
    null_id_row = (None, "x", "fr", None)
    table(spark, [*rows, null_id_row], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(zip(ids, texts), reverse=True)
    }
    docs = [
        (doc_id, lang or "", _get_failed_filters(doc_id, text or "", min_id_by_text))
        for doc_id, text, lang, _ in rows
    ]
    labelled_id_sets = [
        {row[0] for row in labels if row[col_index] == 1} for col_index in (1, 2)
    ]
    expected = [
        (lang, "".join(order), *rest)
        for lang, order, *rest in reference_report(docs, "ABCDE", labelled_id_sets)
    ]
    assert (
        len({frozenset(failed) for *_, failed in docs}) > 20
        and len(expected) == 3 * 600
    )
    assert_rows_equal(queries.filter_interactions(spark, str(tmp_path)), expected)


def test_audit_with_two_filters_and_no_labels_treats_null_as_pass(spark):
    rows = [
        (doc_id, f"text {doc_id % 7}", "en", [None, "a", "b"][doc_id % 3])
        for doc_id in range(30)
    ]
    filters = {
        "from a": F.col("source") == "a",
        "same source": DuplicateFilter(F.col("source")),
    }
    report_df = audit_filters(
        table(spark, rows, DOCUMENTS_SCHEMA), filters, F.col("doc_id") % 2
    )
    docs = [
        (
            doc_id,
            str(doc_id % 2),
            {
                name
                for name, fails in zip(filters, (source == "a", doc_id > 2))
                if fails
            },
        )
        for doc_id, *_, source in rows
    ]
    assert_rows_equal(report_df, reference_report(docs, filters))


def test_bitmask_sets_one_bit_per_passed_filter_subset(spark):
    filters = {"short": is_too_short(F.col("text"), 2), "odd": F.col("doc_id") % 2 == 1}
    bitmasks_df = compute_survival_bitmasks(
        documents(spark, ["a b", "a b", "a", None]), filters, F.col("lang")
    )
    assert [row.word for row in sorted(bitmasks_df.collect())] == [
        n * 0x11111111 for n in (15, 3, 5, 1)
    ]


def test_rejects_more_filters_than_fit_in_bitmask(spark):
    with pytest.raises(ValueError, match="1 to 5 filters"):
        compute_survival_bitmasks(
            documents(spark, ["a"]), dict.fromkeys("ABCDEF", F.lit(True)), F.lit("")
        )


@given(
    st.lists(st.integers(1, 200), min_size=1, max_size=8),
    st.sampled_from([0.1, 0.5, 1.0]),
)
def test_carry_save_popcounts_match_naive_bit_counts(sizes, density):
    bits = np.random.default_rng(0).random((sum(sizes), 32)) < density
    expected = [group.sum(axis=0) for group in np.split(bits, np.cumsum(sizes)[:-1])]
    bitmasks = bits @ (1 << np.arange(32))
    assert np.array_equal(positional_popcounts(bitmasks, np.array(sizes)), expected)
