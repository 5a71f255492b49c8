"""Tests for source divergence and frequent terms against brute-force term counts."""

import random
import re
from collections import Counter

import pytest

from termwarp.llm import divergence, iceberg
from termwarp.llm.divergence import source_divergence
from termwarp.plans import joins
from tests.llm.made_up import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, table
from tests.support import assert_rows_equal


def extract_terms(text):
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def _compute_smoothed_shares(texts, vocab):
    term_counts = Counter(
        term for text in texts for term in extract_terms(text) if term in vocab
    )
    return {
        term: 1
        + 10**9 * (term_counts[term] + 5) // (term_counts.total() + 5 * len(vocab))
        for term in vocab
    }


def reference_divergence(rows, min_documents, top_terms):
    rows, report = [
        (text, lang or "", source or "") for _, text, lang, source in rows
    ], []
    for lang in {row[1] for row in rows}:
        lang_docs = [
            (text, source) for text, doc_lang, source in rows if doc_lang == lang
        ]
        doc_freqs = Counter(
            term for text, _ in lang_docs for term in set(extract_terms(text))
        )
        vocab = {term for term, count in doc_freqs.items() if count >= min_documents}
        source_texts = {
            name: [text for text, source in lang_docs if source == name]
            for _, name in lang_docs
        }
        shares = {
            name: _compute_smoothed_shares(source_texts[name], vocab)
            for name in source_texts
        }
        baseline = _compute_smoothed_shares([text for text, _ in lang_docs], vocab)
        for name, p in shares.items():
            distances = {
                n: sum(abs(p[t] - q[t]) for t in vocab)
                for n, q in shares.items()
                if n != name
            }
            source_terms = vocab & {
                term for text in source_texts[name] for term in extract_terms(text)
            }
            overrepresented = {
                term: p[term] - baseline[term]
                for term in source_terms
                if p[term] > baseline[term]
            }
            for kind, scores, limit in (
                ("pair", distances, None),
                ("term", overrepresented, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                report += [
                    (lang, name, kind, *item, rank)
                    for rank, item in enumerate(ranked[:limit], 1)
                ]
    return report


@pytest.fixture(scope="module")
def rows():
    """Generate skewed documents whose terms vary in length and share prefixes.

    About a third of the rows belong to a single source.
    """
    rng = random.Random(0)
    stems = ["a" * 20, "abéabé😀" * 3, "Éß\uffff" * 5, "B" * 40]
    terms = [stem[:length] for stem in stems for length in range(1, len(stem) + 1)]

    def random_text():
        words = rng.choices(terms, k=rng.randrange(25))
        words += ["".join(rng.choices("abé", k=rng.randint(1, 12))) for _ in range(8)]
        return "".join(word + rng.choice(" \n@[`{7\x7f") for word in words)

    sources = ["hot"] * 4 + [None, "", "é", "z", "😀", "\uffff", "Z", "s"]
    docs = [
        (random_text(), ["en", "de", None][i % 3], rng.choice(sources))
        for i in range(150)
    ]
    docs += [(text, "en", "odd") for text in EDGE_CASE_TEXTS * 5] + [
        (None, "de", "mute")
    ]
    docs += [("too rare", "fr", "one"), ("123", "fr", "two"), ("alone", "es", "one")]
    return [(None if i == 3 else i // 2, *row) for i, row in enumerate(docs)]


def test_report_matches_reference(spark, rows):
    result_df = source_divergence(
        table(spark, rows, DOCUMENTS_SCHEMA), min_documents=5, top_terms=7
    )
    assert_rows_equal(result_df, reference_divergence(rows, 5, 7))


def test_report_matches_reference_with_tiling_salted_joins_and_saturated_filter(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 300)
    monkeypatch.setattr(joins, "LOOKUP_BLOCK", 100)
    monkeypatch.setattr(iceberg, "MAX_SIEVE_WORDS", 1)
    monkeypatch.setattr(iceberg, "SLICE_BYTES", 1000)
    monkeypatch.setattr(divergence, "TILE_TERMS", 20)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 4)
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    result_df = source_divergence(docs_df, min_documents=5, top_terms=7, widths=[3])
    assert_rows_equal(result_df, reference_divergence(rows, 5, 7))


@pytest.mark.parametrize("widths", [(), (1, 2, 3, 9)])
def test_frequent_terms_are_independent_of_prefix_widths(spark, rows, widths):
    texts = [(lang or "", text or "") for _, text, lang, _ in rows]
    term_counts = Counter(
        (lang, term) for lang, text in texts for term in extract_terms(text)
    )
    doc_freqs = Counter(
        (lang, term) for lang, text in texts for term in set(extract_terms(text))
    )
    assert {4, 5} <= set(doc_freqs.values())
    result_df = iceberg.frequent_terms(
        table(spark, texts, "part string, text string"), 5, widths
    )
    assert_rows_equal(
        result_df,
        [
            (*key, count, term_counts[key])
            for key, count in doc_freqs.items()
            if count >= 5
        ],
    )


def test_terms_with_rare_prefixes_are_pruned_before_counting(spark, monkeypatch):
    rng = random.Random(0)
    original_prefix_counts = iceberg._prefix_counts
    level_dfs = []
    prefixes = ["".join(rng.choices("bcdfghjklmnp", k=4)) for _ in range(100)]
    texts = [
        " ".join(prefix + a + b for a in "aeiou" for b in "wxyz") for prefix in prefixes
    ]
    docs_df = spark.createDataFrame(
        [("en", f"everywhere {text}") for text in texts], ["part", "text"]
    )

    def spy_prefix_counts(*args):
        level_dfs.append(original_prefix_counts(*args))
        return level_dfs[-1]

    monkeypatch.setattr(iceberg, "_prefix_counts", spy_prefix_counts)
    assert_rows_equal(
        iceberg.frequent_terms(docs_df.coalesce(2), 10),
        [("en", "everywhere", 100, 100)],
    )
    assert len(level_dfs) == 3 and sum(df.count() for df in level_dfs) < 0.15 * 2000


def test_smoothed_frequency_is_exact_beyond_64_bits(spark):
    term_count = 10**15 + 7
    total_count = 3 * 10**15 + 1
    df = spark.createDataFrame(
        [(term_count, total_count, 7)], "uses long, all_uses long, terms long"
    )
    expected = 1 + 10**9 * (term_count + 5) // (total_count + 35)
    assert df.select(divergence._smoothed_frequency("uses", 5)).first()[0] == expected
