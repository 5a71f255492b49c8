"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed n-grams. A document's importance
weight is its likelihood ratio under the two models. Taking the top documents by log weight plus
Gumbel noise samples without replacement in proportion to those weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import record
from termwarp.llm.frames import (
    distributed_bincount,
    drop_null_ids,
    compute_text_metric,
    select_texts,
    uniform,
    written,
)
from termwarp.llm.kernels.words import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    bucket,
    mix64,
    row_sums,
    slice_batches,
    tokens,
)
from termwarp.plans.joins import broadcast_if_small, stage_with_size
from termwarp.plans.ranking import with_global_index

# Cost of dropping a good document relative to keeping a bad one, used to choose the sample size.
GOOD_DOC_WEIGHT = 3
PASSAGE_TOKENS = 256


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw-corpus probability for each n-gram hash bucket.

    Tokens within a text are not independent, and length alone should not determine the weight, so
    the summed log ratios of n tokens are always divided by ``1 + n / passage_tokens``. However long
    a text is, its log weight stays smaller in magnitude than the sum over an average passage of
    ``passage_tokens`` tokens from it.
    """

    log_ratios: np.ndarray
    passage_tokens: float = PASSAGE_TOKENS

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        buckets: int = 10_000,
        prior: float = 1.0,
        passage_tokens: float = PASSAGE_TOKENS,
    ) -> ImportanceModel:
        """Fit the model from n-gram counts over the ``text`` column of both DataFrames.

        The target is smoothed with ``prior`` pseudocounts per bucket, following the raw
        distribution, so a small or empty target tends towards uniform weights. Using many more
        buckets requires a large target, or the model overfits to the target's own documents.
        """

        def extract_bucket_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            return (
                _hash_ngram_features(batch["text"], buckets)[0].ravel()
                for batch in slice_batches(batches)
            )

        target_counts, raw_counts = (
            distributed_bincount(select_texts(df), extract_bucket_ids, buckets)
            for df in (target_df, raw_df)
        )
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        total_pseudocount = prior * buckets
        ratios = (target_counts / raw_probs + total_pseudocount) / (
            target_counts.sum() + total_pseudocount
        )
        return cls(np.log(ratios), passage_tokens)

    def log_weight(self) -> Column:
        """Return the log weight of each row's ``text``, or negative infinity if it has no tokens.

        The result is bitwise identical regardless of the other rows in the batch.
        """

        def compute_log_weights(batch: pa.RecordBatch) -> np.ndarray:
            features, lengths = _hash_ngram_features(
                batch["text"], len(self.log_ratios)
            )
            sums = row_sums(self.log_ratios[features].sum(axis=0), lengths)
            return np.where(
                lengths > 0, sums / (1 + lengths / self.passage_tokens), -np.inf
            )

        return compute_text_metric(compute_log_weights)

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``log_weight`` of every row."""
        texts_df = select_texts(docs, F.col("doc_id").cast("bigint"))
        return texts_df.select("doc_id", self.log_weight().alias("log_weight"))


def gumbel_top_k(weights_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add the perturbed sampling ``key``, a 1-based ``rank``, and a ``keep`` flag for the top ``k``.

    The noise is derived from a hash of ``doc_id`` and the seed, and ties go to the smaller id. Rows
    with zero weight are ranked last and never kept.
    """
    key = _add_gumbel_noise(F.col("log_weight"), seed)
    keyed_df = weights_df.select("doc_id", "log_weight", key.alias("key"))
    ranked_df = with_global_index(
        keyed_df, [F.desc("key"), "doc_id"], "rank", save=written
    )
    keep = (F.col("rank") < k) & (F.col("log_weight") > -np.inf)
    return ranked_df.withColumns({"rank": F.col("rank") + 1, "keep": keep})


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents resembling the non-toxic ones with ``quality`` 1 in ``labels``.

    Output columns are ``doc_id``, ``log_weight``, ``key``, ``rank`` and ``keep``. By default ``k``
    is the estimated number of good documents: the count above the weight threshold that best
    separates good labels from bad. Unless both classes are present, all documents are counted.

    Null and blank texts are never sampled, and long texts are not truncated. Rows with a null id
    are dropped, and duplicate rows are counted and ranked separately. Null labels are ignored, and
    conflicting labels for an id resolve to the worst. Other columns are ignored, and empty input
    yields an empty result.
    """
    return _resample(docs, labels, k, seed)[1]


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`resample_by_quality` keeps, with all their columns.

    Each row's key is recomputed and compared with that of the last sampled row, which avoids
    joining the results back to the texts. Rows that share an id are each evaluated on their own
    text, and exact duplicates of the last sampled row are also kept.
    """
    model, ranked_df = _resample(docs, labels, k, seed)
    last_key = (
        ranked_df.where("keep").agg(F.max(_sampling_sort_key(F.col("key")))).first()[0]
    )
    if last_key is None:
        return docs.where(F.lit(False))
    cutoff = record(behind=F.lit(last_key.behind), id=F.lit(last_key.id).cast("bigint"))
    return drop_null_ids(docs).where(
        _sampling_sort_key(_add_gumbel_noise(model.log_weight(), seed)) <= cutoff
    )


def _resample(
    docs: DataFrame, labels: DataFrame, k: int | None, seed: int
) -> tuple[ImportanceModel, DataFrame]:
    docs = drop_null_ids(docs).select("doc_id", "text")
    doc_labels_df = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("min(quality) = 1 AS good"), F.expr("max(toxic) <=> 1 AS toxic"))
    )
    target_ids = stage_with_size(
        doc_labels_df.where("good AND NOT toxic").select("doc_id")
    )
    target_df = docs.join(broadcast_if_small(target_ids), "doc_id", "left_semi")
    model = ImportanceModel.fit(target_df, docs)
    weights_df = written(model.weigh(docs))
    return model, gumbel_top_k(
        weights_df,
        _estimate_good_doc_count(weights_df, doc_labels_df) if k is None else k,
        seed,
    )


def _add_gumbel_noise(log_weight: Column, seed: int) -> Column:
    return log_weight - F.log(-F.log(uniform("quality", seed)))


def _sampling_sort_key(key: Column) -> Column:
    """Return a struct that sorts rows in sampling order."""
    return record(behind=-key, id=F.col("doc_id").cast("bigint"))


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram hash buckets, and each text's token count.

    A token is a word or a run of punctuation. Bigrams of two identical tokens all share bucket 0,
    and the third identical token in a row uses bucket 1 instead of its unigram bucket, because
    these n-grams are individually too rare to learn.
    """
    token_hashes = tokens(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    prev_hashes = np.roll(token_hashes.values, 1)
    prev_hashes[token_hashes.starts[token_hashes.lengths > 0]] = 0
    features = (
        bucket(
            np.stack([token_hashes.values, mix64(prev_hashes) + token_hashes.values]),
            buckets - 2,
        )
        + 2
    )
    is_repeat = prev_hashes == token_hashes.values
    features[1, is_repeat] = 0
    features[0, is_repeat & np.roll(is_repeat, 1)] = 1
    return features, token_hashes.lengths


def _estimate_good_doc_count(weights_df: DataFrame, doc_labels_df: DataFrame) -> int:
    """Count the documents above the integer log weight that minimizes misclassification cost.

    Log weights are bounded by the passage length, so the histogram is small enough to collect.
    """
    histogram_df = (
        weights_df.where(F.col("log_weight") > -np.inf)
        .join(doc_labels_df, "doc_id", "left")
        .groupBy(F.floor("log_weight"))
        .agg(F.count("*"), F.count_if("good"), F.count_if(~F.col("good")))
    )
    _, doc_counts, good_counts, bad_counts = (
        np.array(sorted(histogram_df.collect()), np.int64).reshape(-1, 4).T
    )
    if not good_counts.any():
        return int(doc_counts.sum())
    return int(
        doc_counts[
            np.cumsum([0, *(GOOD_DOC_WEIGHT * good_counts - bad_counts)]).argmin() :
        ].sum()
    )
