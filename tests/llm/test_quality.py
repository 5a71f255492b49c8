"""Test importance resampling by its held-out accuracy on synthetic prose and corrupted text."""

import math
import re

import pytest

from termwarp.llm.frames import uniform
from termwarp.llm.quality import (
    ImportanceModel,
    gumbel_top_k,
    filter_by_quality,
    resample_by_quality,
)
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    words_of,
)
from tests.support import assert_rows_equal, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    " | ".join,
    lambda words: " ".join(word for word in words[:10] for _ in range(9)),
]


def _make_text(at):
    text = generate_text(at, 60 + at % 90, "en" if at % 4 else "de", vocabulary=60)
    return text if at % 7 else CORRUPTIONS[at % 3](text.split())


def test_filter_generalizes_to_unlabeled_documents(spark):
    docs = documents(spark, list(map(_make_text, range(700))))
    labels = [(i, int(i % 7 > 0), 0) for i in range(300)]
    labels += [(1, None, None), (7, 1, None), (5000, 1, 0), (None, 1, 0)]
    filtered_df = filter_by_quality(docs, table(spark, labels, LABELS_SCHEMA))
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(700) if i % 7
    ]


@pytest.mark.parametrize("k", [0, 1, 77, 1000])
def test_filter_keeps_exactly_the_sampled_rows_without_shuffle(spark, k):
    rows = [
        *enumerate([*map(_make_text, range(150)), *EDGE_CASE_TEXTS]),
        (3, _make_text(7)),
        (None, _make_text(1)),
    ]
    docs = table(spark, rows, "doc_id int, text string")
    labels_df = table(spark, [(i, int(i % 7 > 0), 0) for i in range(70)], LABELS_SCHEMA)
    sampled = resample_by_quality(docs, labels_df, k, seed=5).where("keep").collect()
    filtered_df = filter_by_quality(docs, labels_df, k, seed=5)
    assert len(sampled) == min(
        k, sum(doc_id is not None and bool(words_of(text)) for doc_id, text in rows)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        row.doc_id for row in sampled
    )
    assert filtered_df.dtypes == docs.dtypes and not re.search(
        "Exchange|Join", get_physical_plan(filtered_df)
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") <= 1


def test_weights_match_target_to_raw_log_likelihood_ratio(spark):
    num_buckets, prior = 1 << 16, 0.001
    target_df = documents(spark, ["a b"])
    raw_df = documents(spark, ["a b", "c", None, "a " * 2000])
    model = ImportanceModel.fit(target_df, raw_df, num_buckets, prior)

    def log_ratio(target_count, raw_count):
        raw_prob = (raw_count + 1) / (4006 + num_buckets)
        target_prob = (target_count + prior * num_buckets * raw_prob) / (
            4 + prior * num_buckets
        )
        return math.log(target_prob / raw_prob)

    unigram_a = log_ratio(1, 3)
    leading_a = log_ratio(1, 2)
    long_doc_sum = (
        2 * unigram_a
        + leading_a
        + 1999 * log_ratio(0, 1999)
        + 1998 * log_ratio(0, 1998)
    )
    sums = (
        unigram_a + leading_a + 2 * log_ratio(1, 1),
        2 * log_ratio(0, 1),
        -math.inf,
        long_doc_sum,
    )
    expected = {
        i: sums[i] / (1 + n_tokens / 256) for i, n_tokens in enumerate([2, 1, 0, 2000])
    }
    assert dict(model.weigh(raw_df).collect()) == pytest.approx(expected)


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 2) AS log_weight"
    )
    sampled = gumbel_top_k(weights_df, 1000).where("keep").orderBy("rank").collect()
    assert [row.rank for row in sampled] == list(range(1, 1001))
    assert [row.key for row in sampled] == sorted(
        (row.key for row in sampled), reverse=True
    )
    assert sum(row.doc_id % 2 for row in sampled) == pytest.approx(750, abs=45)


def test_keys_ranks_and_sample_size_match_reference(spark):
    docs = documents(spark, [None, " ", *map(_make_text, range(2, 200))])
    quality_by_id = {i: (i % 7 > 0) != (i % 23 == 0) for i in range(100)}
    labels_df = table(
        spark,
        [(i, int(is_good), 0) for i, is_good in quality_by_id.items()],
        LABELS_SCHEMA,
    )
    actual = resample_by_quality(docs, labels_df).collect()
    weights = {row.doc_id: row.log_weight for row in actual}

    def misclassification_cost(cutoff):
        return sum(
            3 * (weights[i] < cutoff) if quality_by_id[i] else weights[i] >= cutoff
            for i in quality_by_id
        )

    cutoff = min(range(-2000, 2000), key=misclassification_cost)
    k = sum(weight >= cutoff for weight in weights.values())
    uniform_draws = docs.select("doc_id", uniform("quality", 0)).collect()
    ranked = sorted(
        (math.log(-math.log(u)) - weights[doc_id], doc_id)
        for doc_id, u in uniform_draws
    )
    expected = [
        (doc_id, weights[doc_id], -key, rank, rank <= k)
        for rank, (key, doc_id) in enumerate(ranked, 1)
    ]
    assert_rows_equal(actual, expected)
    assert [row[0] for row in expected[-2:]] == [0, 1] and 0 < k < 198


def test_empty_labels_keep_all_non_blank_rows_with_an_id(spark):
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    docs = table(spark, [*rows, (None, "nameless", None, None)], DOCUMENTS_SCHEMA)
    actual = resample_by_quality(docs, table(spark, [], LABELS_SCHEMA)).collect()
    assert sorted(row.rank for row in actual) == list(range(1, len(rows) + 1))
    for row in actual:
        is_blank = not words_of(EDGE_CASE_TEXTS[row.doc_id])
        assert (row.keep, row.log_weight) == (
            (False, -math.inf) if is_blank else (True, 0)
        )
