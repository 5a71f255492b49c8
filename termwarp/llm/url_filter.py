"""Allow or block URLs by rule, falling back to logistic regression when no rule matches.

Parsing, rule matching, feature extraction and scoring use built-in SQL functions, so classification
needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import array_literal, record
from termwarp.plans.staging import checkpoint, evaluate_once, checkpoint_with_metrics

NGRAM_SIZES = 3, 4, 5
# Magnitude of the log odds used when the training data contains only one class.
_SATURATED_LOG_ODDS = 10.0


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A model of the log odds of blocking: ``bias`` plus a weight per character n-gram bucket."""

    bias: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 20_000,
        buckets: int = 1 << 14,
        penalty: float = 1e-3,
    ) -> UrlModel:
        """Train on the ``url`` and ``blocked`` columns with an L2 ``penalty``.

        Uses the ``max_examples`` distinct labelled rows with the lowest URL hashes. If all of them
        are blocked, the model blocks every URL; if none are, it allows every URL.
        """
        examples = labelled.select(
            "url", F.col("blocked").cast("double").alias("label")
        )
        examples = examples.dropna(subset="label").distinct()
        sampled_df = examples.orderBy(F.xxhash64("url"), "url", "label").limit(
            max_examples
        )
        ngrams = _hash_ngram_features(*parse_host_and_path(F.col("url")), buckets).cast(
            "array<string>"
        )
        sample = checkpoint_with_metrics(
            sampled_df.select("label", ngrams.alias("grams")), blocked=F.sum("label")
        )
        if (sample.facts["blocked"] or 0) in (0, sample.rows):
            return cls(
                (
                    _SATURATED_LOG_ODDS
                    if sample.facts["blocked"]
                    else -_SATURATED_LOG_ODDS
                ),
                [0.0],
            )

        used_buckets = sample.frame.select(F.explode("grams")).distinct().collect()
        used_buckets = sorted(bucket for (bucket,) in used_buckets) or ["0"]
        vectorizer = CountVectorizerModel.from_vocabulary(
            used_buckets, "grams", "features"
        )
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        )
        model = estimator.fit(vectorizer.transform(sample.frame))
        weights = dict(
            zip(map(int, used_buckets), model.coefficients.toArray().tolist())
        )
        return cls(
            model.intercept, [round(weights.get(b, 0.0), 6) for b in range(buckets)]
        )

    def block_chance(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        weights = array_literal(self.weights, "double")
        features = _hash_ngram_features(host, path, len(self.weights))
        log_odds = F.aggregate(
            features, F.lit(self.bias), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-log_odds))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Classify each URL as ``allow`` or ``block`` by the longest matching rule, else by the model.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the matched rule's host and path, or null),
    ``verdict`` and ``block_chance``. The model blocks a URL when ``block_chance`` exceeds 0.5. Ties
    between rules of equal length go to the first one listed.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated.
    Rows are classified independently, including those with null or duplicate IDs. Other columns are
    ignored, and empty input produces no rows.
    """
    host, path = parse_host_and_path(F.col("url"))
    parsed_df = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored_df = parsed_df.select(
        "*",
        _longest_matching_rule(parsed_df.host, parsed_df.path, rules).alias("fit"),
        evaluate_once(model.block_chance(parsed_df.host, parsed_df.path)).alias(
            "block_chance"
        ),
    )
    verdict = (
        "coalesce(fit.verdict, if(block_chance > 0.5, 'block', 'allow')) AS verdict"
    )
    return scored_df.selectExpr(
        "page_id", "host", "path", "fit.rule", verdict, "block_chance"
    )


def predict_out_of_fold(
    labelled: DataFrame, folds: int = 5, **fit_kwargs: float
) -> DataFrame:
    """Predict ``block_chance`` for each labelled URL using cross-validation grouped by host.

    A model memorizes its training hosts, so only held-out hosts show how it generalizes to new
    sites. Hosts are assigned to ``folds`` by hash, and each fold is scored by a model trained on
    the others. ``fit_kwargs`` are passed to :meth:`UrlModel.fit`. The output also includes ``url``,
    ``host`` and ``blocked``.

    Unlabelled rows are dropped and duplicate rows are kept. A null URL has an empty host, and long
    URLs are not truncated. Other columns are ignored, and empty input produces no rows.
    """
    if folds < 2:
        raise ValueError("holding hosts out takes at least two folds")
    host, path = parse_host_and_path(F.col("url"))
    parsed_df = labelled.select(
        "url", host.alias("host"), path.alias("path"), "blocked"
    )
    examples = checkpoint(parsed_df.dropna(subset="blocked"))
    host_fold = F.pmod(F.xxhash64("host"), F.lit(folds))

    def score_fold(fold: int) -> DataFrame:
        model = UrlModel.fit(examples.where(host_fold != fold), **fit_kwargs)
        probability = model.block_chance(F.col("host"), F.col("path")).alias(
            "block_chance"
        )
        return examples.where(host_fold == fold).select(
            "url", "host", "blocked", probability
        )

    return reduce(DataFrame.union, map(score_fold, range(folds)))


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for the pages that match a rule, for use as training data."""
    verdict = _longest_matching_rule(*parse_host_and_path(F.col("url")), rules).verdict
    return pages.select("url", (verdict == "block").alias("blocked")).dropna(
        subset="blocked"
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, excluding any query or fragment.

    ASCII letters in the host are lowercased.
    """
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = F.concat(F.lit("."), host)
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            record(rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _hash_ngram_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the host and path character n-grams, salted separately."""

    def hash_ngrams(salt: str, text: Column) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        # The final dot consumes a code point; a zero-width match would split surrogate pairs.
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in NGRAM_SIZES
        )
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.pmod(F.hash(F.lit(salt), ngram), buckets)
        )

    return F.array_union(hash_ngrams("host", host), hash_ngrams("path", path))
