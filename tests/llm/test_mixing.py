"""Test fitted sampling rates against the token totals they produce."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termwarp.llm import mixing
from termwarp.llm.mixing import (
    DomainClassifier,
    MixtureTargets,
    fit_mixture,
    tempered_source_weights,
)
from termwarp.plans import joins
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    words_of,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

LANGUAGES = ["en", "de", "fr"]


def _rows(count, start_id=0):
    for doc_id in range(start_id, start_id + count):
        language = LANGUAGES[max(doc_id % 7 - 4, 0)]
        text = generate_text(doc_id, 20 + doc_id % 60, language)
        if doc_id % 10 == 0:
            text += " " + generate_text(doc_id, 19 + doc_id % 60, "fr")
        yield doc_id, text, language, ["hot", "hot", "hot", "blog", None][doc_id % 5]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *_rows(200, 5000),
        (0, None, "en", None),
        (1, "xx1", "xx", None),
        (2, "en1", None, ""),
    ]
    labeled_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumnRenamed(
        "lang", "domain"
    )
    return DomainClassifier.fit(labeled_df, [*LANGUAGES, "unheard"])


def _compute_expected_tokens(rates):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rates)


def test_posteriors_are_accurate_on_unseen_texts_and_soft_on_mixed_texts(classifier):
    texts = [generate_text(i, 12, LANGUAGES[i % 3]) for i in range(90)]
    mixed_text = f"{generate_text(1, 2000, 'en')} {generate_text(2, 2000, 'de')}"
    posteriors, _ = classifier.posteriors(pa.array([*texts, mixed_text]))
    assert posteriors[:-1].argmax(axis=1).tolist() == [0, 1, 2] * 30
    assert posteriors[-1, :2].min() > 0.01 and np.allclose(posteriors.sum(axis=1), 1)


def test_posteriors_match_reference_naive_bayes_and_ties_resolve_to_first_domain(spark):
    train_texts = {"b": "x x y", "a": "z z y"}
    num_buckets = 1 << 15
    labeled_df = spark.createDataFrame(
        train_texts.items(), "domain string, text string"
    )
    model = DomainClassifier.fit(labeled_df, list(train_texts), num_buckets, evidence=2)

    def tempered_likelihood(text, domain_text):
        corpus_counts = {
            word: " ".join(train_texts.values()).count(word) + 1
            for word in text.split()
        }
        probs = [
            0.3 * domain_text.count(w) + 0.1 * corpus_counts[w] / (6 + num_buckets)
            for w in text.split()
        ]
        return np.prod(probs) ** (1 / (1 + len(probs) / 2))

    test_texts = ["x", "x z z new", "y", ""]
    docs = table(
        spark,
        [(i, text, None, None) for i, text in enumerate(test_texts)],
        DOCUMENTS_SCHEMA,
    )
    rates = sorted(
        fit_mixture(docs, model, MixtureTargets({"a": 1, "b": 1})).rates.collect()
    )
    likelihoods = np.array(
        [
            [tempered_likelihood(text, t) for t in train_texts.values()]
            for text in test_texts
        ]
    )
    assert np.allclose(
        [row.posteriors for row in rates],
        likelihoods / likelihoods.sum(axis=1, keepdims=True),
    )
    assert [row.domain for row in rates] == ["b", "a", "b", "b"]


def test_unclipped_rates_match_dense_least_squares(spark, classifier):
    target_shares = {"en": 0.6, "de": 0.2, "fr": 0.2}
    docs = table(spark, list(_rows(200)), DOCUMENTS_SCHEMA)
    rates = fit_mixture(docs, classifier, MixtureTargets(target_shares)).rates.collect()
    sqrt_tokens = np.sqrt([row.n_tokens for row in rates])
    design_matrix = np.array([row.posteriors[:3] for row in rates]).T * sqrt_tokens
    residual = (
        np.array(list(target_shares.values())) * (sqrt_tokens @ sqrt_tokens)
        - design_matrix @ sqrt_tokens
    )
    expected_rates = 1 + np.linalg.lstsq(design_matrix, residual)[0] / sqrt_tokens
    assert [row.rate for row in rates] == pytest.approx(expected_rates, abs=0.005)


@pytest.mark.parametrize(
    "weights, rates",
    [
        ({"a": 60, "b": 30, "stray": 1}, [1, 1, 1]),
        ({"a": 25, "b": 25, "stray": 1}, [0.5, 1, 1]),
    ],
)
def test_unset_size_retains_as_much_data_as_weights_allow(
    spark, classifier, weights, rates
):
    text = generate_text(0, 20, "en")
    sources = ["a"] * 60 + ["b"] * 30 + ["stray"]
    docs = table(
        spark,
        [(i, text, "en", source) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    domain_weights = dict(
        zip(classifier.domains, classifier.posteriors(pa.array([text]))[0][0])
    )
    mixture = fit_mixture(
        docs, classifier, MixtureTargets(domain_weights, weights, size=None, max_rate=1)
    )
    actual_rates = {row.source: row.rate for row in mixture.rates.collect()}
    assert actual_rates == pytest.approx(dict(zip(weights, rates)), abs=0.005)
    assert min(rates) < 1 or mixture.sample(docs).count() == len(sources)


def test_raises_when_fit_does_not_converge(spark, classifier, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_mixture(
            table(spark, list(_rows(50)), DOCUMENTS_SCHEMA),
            classifier,
            MixtureTargets({"de": 1}),
        )


def test_expected_token_totals_match_targets(spark, classifier):
    rows = [
        *_rows(700),
        *((-i - 1, text, None, "blog") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += rows[:3]
    docs = table(spark, [*rows, (None, "en1", "en", "hot")], DOCUMENTS_SCHEMA)
    domain_weights = {"en": 2, "de": 1, "fr": 1, "unheard": 5}
    source_weights = {"hot": 1, "blog": 2, None: 1}
    mixture = fit_mixture(
        docs,
        classifier,
        MixtureTargets(domain_weights, source_weights, size=0.8, max_rate=6),
    )
    rates = mixture.rates.collect()
    token_budget = 0.8 * sum(len(words_of(row[1])) for row in rows)

    assert Counter(row.doc_id for row in rates) == Counter(row[0] for row in rows)
    assert all(0 <= row.rate <= 6 and abs(row.copies - row.rate) < 1 for row in rates)
    assert _compute_expected_tokens(rates) / token_budget == pytest.approx(
        [0.5, 0.25, 0.25, 0], abs=0.002
    )
    for source, weight in source_weights.items():
        tokens = sum(row.rate * row.n_tokens for row in rates if row.source == source)
        assert tokens / token_budget == pytest.approx(weight / 4, abs=0.002)
        assert mixture.totals["source", source][2] == pytest.approx(tokens)

    sampled_df = mixture.sample(docs)
    assert sampled_df.dtypes == docs.dtypes
    expected_copies = Counter(row.doc_id for row in rates for _ in range(row.copies))
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected_copies
    assert expected_copies.total() == pytest.approx(
        sum(row.rate for row in rates), rel=0.05
    )


def test_samples_new_rows_without_shuffle_in_batch_and_streaming(
    spark, classifier, tmp_path
):
    targets = MixtureTargets(dict.fromkeys(LANGUAGES, 1))
    mixture = fit_mixture(
        table(spark, list(_rows(700)), DOCUMENTS_SCHEMA), classifier, targets
    )
    spark.createDataFrame(list(_rows(2100, 7000)), DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/new"
    )
    batch_df = mixture.sample(spark.read.parquet(f"{tmp_path}/new"))
    assert not re.search("Exchange|Join", get_physical_plan(batch_df))
    assert get_physical_plan(batch_df).count("ArrowEvalPython") == 1
    posteriors, token_counts = classifier.posteriors(
        batch_df.toArrow()["text"].combine_chunks()
    )
    assert token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [1 / 3] * 3 + [0], abs=0.02
    )

    stream_df = mixture.sample(
        spark.readStream.schema(DOCUMENTS_SCHEMA).parquet(f"{tmp_path}/new")
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/mixed", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/mixed"), collect_rows(batch_df))


def test_infeasible_target_saturates_at_max_rate(spark, classifier):
    docs = table(spark, list(_rows(300)), DOCUMENTS_SCHEMA)
    rates = fit_mixture(
        docs, classifier, MixtureTargets({"de": 1}, max_rate=1)
    ).rates.collect()
    for row in rates:
        if max(row.posteriors) > 0.999:
            assert row.rate == pytest.approx(float(row.domain == "de"), abs=0.05)


def test_small_and_null_sources_get_separate_weights(spark):
    source_sizes = {"a": 100, "b": 25, "c": 9, None: 4}
    rows = [(0, "x" * size, "en", source) for source, size in source_sizes.items()] + [
        (1, None, "", "d")
    ]
    weights_df = tempered_source_weights(table(spark, rows, DOCUMENTS_SCHEMA))
    assert dict(weights_df.collect()) == {"a": 10, "b": 5, "c": 3, None: 2, "d": 0}


@pytest.mark.parametrize("as_if_large", [False, True])
def test_meets_per_source_targets_with_many_sources(
    spark, classifier, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "LOOKUP_BLOCK", 5)
    source_sizes = {**{f"site{i}": 9 for i in range(300)}, "small": 4, "": 6, None: 1}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    text = generate_text(0, 20, "en")
    docs = table(
        spark,
        [(i, text, "en", source) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    domain_weights = dict(
        zip(classifier.domains, classifier.posteriors(pa.array([text]))[0][0])
    )
    mixture = fit_mixture(
        docs,
        classifier,
        MixtureTargets(domain_weights, tempered_source_weights(docs), size=0.3),
    )

    rates = mixture.rates.collect()
    scale = 0.3 * len(sources) / sum(size**0.5 for size in source_sizes.values())
    expected_rates = {
        source: scale / size**0.5 for source, size in source_sizes.items()
    }
    assert sorted(row.doc_id for row in rates) == list(range(len(sources)))
    assert {row.source: row.rate for row in rates} == pytest.approx(
        expected_rates, abs=0.002
    )
    source_rates = {
        row.source: row.expected / row.available
        for row in mixture.source_totals.collect()
    }
    assert source_rates == pytest.approx(expected_rates, abs=0.002)

    expected_copies = Counter(row.doc_id for row in rates for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixture.sample(docs).collect()) == expected_copies
    )
    unseen_source_df = mixture.rated(
        table(spark, [(0, text, "en", "unseen")], DOCUMENTS_SCHEMA)
    )
    assert unseen_source_df.first().rate == pytest.approx(0.3, abs=0.002)
