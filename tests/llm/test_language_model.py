"""Tests for the sharded-trie trigram model against a dictionary-based reference model."""

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwarp.llm import language_model, word_ids
from termwarp.llm.language_model import (
    PRIORS,
    SmoothingConfig,
    TrigramModel,
    fit_and_score,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table, words_of

END_TOKEN = " "


class ReferenceModel:
    def __init__(self, texts, smoothing=SmoothingConfig()):
        self.grams, self.contexts = Counter(), Counter()
        for gram in (gram for text in texts for gram in self._trigrams(text)):
            self.grams.update([gram, gram[1:], gram[2:]])
            self.contexts.update([gram[:2], gram[1:2], ()])
        self.words = sum(len(gram) == 1 for gram in self.grams)
        self.smoothing = SmoothingConfig(
            *self._likeliest_priors(smoothing), smoothing.step
        )

    @staticmethod
    def _trigrams(text):
        tokens = [END_TOKEN, END_TOKEN, *words_of(text), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def _likeliest_priors(self, smoothing):
        def get_counts(counter, span):
            return np.array(
                [counter[gram[span]] for gram in self.grams if len(gram) == 3]
            )

        trigram_counts, bigram_counts, unigram_counts = (
            get_counts(self.grams, slice(start, 3)) for start in range(3)
        )
        trigram_context_counts, bigram_context_counts = (
            get_counts(self.contexts, slice(start, 2)) for start in range(2)
        )

        def leave_one_out_log_likelihood(priors):
            probs = (unigram_counts + 0.5) / (
                self.contexts[()] + 0.5 * (self.words + 1)
            )
            probs = (bigram_counts - 1 + priors[0] * probs) / (
                bigram_context_counts - 1 + priors[0]
            )
            probs = (trigram_counts - 1 + priors[1] * probs) / (
                trigram_context_counts - 1 + priors[1]
            )
            return np.sum(trigram_counts * np.log(probs))

        candidates = (
            [prior] if prior else PRIORS
            for prior in (smoothing.bigram_prior, smoothing.trigram_prior)
        )
        return max(product(*candidates), key=leave_one_out_log_likelihood)

    def check(self, row, text):
        trigrams = self._trigrams(text)
        base_score = 0
        score = 0
        for gram in trigrams:
            prob = (self.grams[gram[2:]] + 0.5) / (
                self.contexts[()] + 0.5 * (self.words + 1)
            )
            base_score += log10(prob)
            priors = self.smoothing.bigram_prior, self.smoothing.trigram_prior
            for ngram, prior in zip((gram[1:], gram), priors):
                prob = (self.grams[ngram] + prior * prob) / (
                    self.contexts[ngram[:-1]] + prior
                )
            score += log10(prob)
        n_known = sum(gram[2:] in self.grams for gram in trigrams)
        assert (row.n_tokens, row.n_known) == (len(trigrams), n_known)
        assert row.train_tokens == self.contexts[()]
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert row.score == pytest.approx(
            score, abs=len(trigrams) * self.smoothing.step / 2
        )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_scores_match_reference_model(spark, monkeypatch, tmp_path, as_if_large):
    if as_if_large:
        monkeypatch.setattr(word_ids, "COMMON_WORDS", 20)
        monkeypatch.setattr(word_ids, "BLOCK_BYTES", 2000)
        monkeypatch.setattr(language_model, "MAX_NARROW_ID", 100)
        monkeypatch.setattr(language_model, "LOOKUP_POSITIONS", 200)
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(i, 5 * i, vocabulary=3000) for i in range(60)
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "a row without an id")]
    smoothing = SmoothingConfig(20, 3, 2**-20)
    model_dir = f"{tmp_path}/model"
    docs_df = table(spark, rows, "doc_id bigint, text string")
    scored_rows = fit_and_score(
        docs_df, F.col("doc_id") % 3 > 0, model_dir, smoothing
    ).collect()

    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], smoothing
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        assert row.held_out == (not row.doc_id or row.doc_id % 3 == 0)
        reference.check(row, dict(rows)[row.doc_id])


@pytest.mark.parametrize("given", [None, 50.0])
def test_unset_priors_maximize_leave_one_out_likelihood(spark, tmp_path, given):
    phrases = [generate_text(seed, 4, vocabulary=60) for seed in range(400)]
    texts = ["", *(generate_text(seed, 30, vocabulary=60) for seed in range(50))]
    texts += [
        " ".join(phrases[start::step][:6])
        for start in range(60)
        for step in (7, 11, 53)
    ]
    smoothing = SmoothingConfig(given, None)
    model_dir = f"{tmp_path}/model"
    fitted_smoothing = TrigramModel.fit(
        documents(spark, texts), model_dir, smoothing
    ).smoothing
    assert fitted_smoothing == ReferenceModel(texts, smoothing).smoothing
    assert fitted_smoothing == TrigramModel.load(spark, model_dir).smoothing
    assert PRIORS[0] < fitted_smoothing.trigram_prior < PRIORS[-1]


def test_saved_model_scores_training_word_order_higher(spark, tmp_path):
    train_texts = ["the cat sat on the mat", "the dog sat on the rug"] * 200
    TrigramModel.fit(documents(spark, train_texts), f"{tmp_path}/model")
    test_texts = ["the cat sat on the rug", "rug the on sat cat the", "unheard of"]
    model = TrigramModel.load(spark, f"{tmp_path}/model")
    scored_rows = sorted(model.score(documents(spark, test_texts)).collect())
    for row, text in zip(scored_rows, test_texts, strict=True):
        ReferenceModel(train_texts).check(row, text)
    assert scored_rows[0].score > scored_rows[0].base_score > scored_rows[1].score
