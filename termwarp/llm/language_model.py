"""Score texts with a trigram language model stored as sharded Elias-Fano tries.

The model keeps every training trigram, without pruning. Trie paths are reversed trigrams (word,
previous word, the word before that), sharded by their first two words. This spreads a frequent word
across all shards while letting a single shard serve each lookup. Token positions are shuffled to
their shard, so no task holds more than one shard of the model.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995): each order adds its counts to a fixed
number of pseudo-counts from the next lower order. Each node stores its log probability with the
back-off weights of the next position already folded in (Heafield, Koehn and Lavie, 2012). The score
of a text is then the sum of the longest-prefix match values of its positions. If a word is missing
from a shard, the value its node would have is computed from the word id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.kernels.ragged import list_lengths, offsets, to_lists
from termwarp.llm.frames import shuffles_released, select_texts, written
from termwarp.llm.kernels.elias_fano import (
    TrieLevel,
    longest_prefix_values,
    read_levels,
    lexicographic_order,
    write_levels,
)
from termwarp.llm.kernels.lists import group_by_shard, flat
from termwarp.llm.kernels.words import bucket, mix64, row_sums, run_starts
from termwarp.llm.task_files import open_memory_mapped, published
from termwarp.llm.word_ids import (
    DocumentBlock,
    WordFrequencies,
    encode,
    assign_word_ids,
    read_blocks,
)
from termwarp.plans.staging import cores, new_scratch_path
from termwarp.sources.files import (
    qualify_path,
    read_json,
    require_path_absent,
    write_json,
)

SHARD_TOKENS = 1 << 20
# Search grid for the priors. The likelihood is flat enough for a grid this coarse.
PRIORS = tuple(4.0**power for power in range(10))
# Approximate number of token positions per lookup batch.
LOOKUP_POSITIONS = 1 << 19
# Blocks are scored in rounds so that shuffle files hold only a fraction of the positions at a time.
SCORING_ROUNDS = 2
# Word ids are shuffled as int32 if the largest id is at most this value, and as int64 otherwise.
MAX_NARROW_ID = np.iinfo(np.int32).max

_TRIE_PATH_COLUMNS = "word", "previous", "earlier"
_PRIOR_NAMES = "bigram_prior", "trigram_prior"
_LIKELIHOODS_SCHEMA = "bigram_prior double, trigram_prior double, likelihood double"
_PARTIAL_SUMS_SCHEMA = "block bigint, place array<int>, steps array<bigint>"
_MISSING_NODE = np.iinfo(np.int64).min
_UNIGRAM_SCORES_SCHEMA = (
    "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """Dirichlet priors (pseudo-counts) for bigrams and trigrams, and the quantization step.

    A prior set to None is estimated by picking the value in ``PRIORS`` that maximizes the
    leave-one-out likelihood of the training tokens. This takes an extra pass over the trigram
    counts. Deduplicate the texts first: duplicates predict each other and bias the estimate
    downward, which penalizes unique texts.

    Node values are quantized to multiples of ``step``, so the error is at most half a step per token.
    """

    bigram_prior: float | None = 10_000.0
    trigram_prior: float | None = 100.0
    step: float = 1 / 128


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model persisted in ``folder`` as a vocabulary table and ``shards`` trie files."""

    folder: str
    shards: int
    smoothing: SmoothingConfig
    frequencies: WordFrequencies

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str,
        smoothing: SmoothingConfig = SmoothingConfig(),
    ) -> TrigramModel:
        """Train on all rows of ``docs`` and save the model to ``folder``, which must not exist."""
        return _fit(docs, F.lit(True), folder, smoothing)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        """Load a model saved by :meth:`fit` or :func:`fit_and_score`."""
        metadata = read_json(spark, f"{folder}/model.json")
        frequencies = WordFrequencies.of(spark.read.parquet(f"{folder}/vocabulary"))
        smoothing = SmoothingConfig(**metadata["smoothing"])
        return cls(
            qualify_path(spark, folder), metadata["shards"], smoothing, frequencies
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the columns of :func:`fit_and_score` except ``held_out``."""
        vocabulary = docs.sparkSession.read.parquet(f"{self.folder}/vocabulary")
        blocks = encode(
            select_texts(docs, "doc_id", F.lit(False).alias("train")), vocabulary
        )
        return self._score_blocks(blocks).drop("held_out")

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        round_id = F.pmod(F.xxhash64("block"), F.lit(SCORING_ROUNDS))
        round_scores = (
            written(self._scores(blocks.where(round_id == i)))
            for i in range(SCORING_ROUNDS)
        )
        unigram_scores = blocks.mapInArrow(self._unigram_scores, _UNIGRAM_SCORES_SCHEMA)
        return unigram_scores.join(
            reduce(DataFrame.union, round_scores).hint("merge"), "row"
        ).drop("row")

    def _scores(self, blocks: DataFrame) -> DataFrame:
        """Compute the ``score`` of each ``row``. Spark may split a skewed shard across tasks."""
        return (
            blocks.mapInArrow(self._positions, self._paths_with("place"))
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(self._look_up, _PARTIAL_SUMS_SCHEMA)
            .groupBy("block")
            .applyInArrow(_merge_partial_sums, "row bigint, steps bigint")
            .select("row", (F.col("steps") * float(self.smoothing.step)).alias("score"))
        )

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _iter_lookup_batches(batches), lambda batch: batch["shard"][0].as_py()
        ):
            with open_memory_mapped(self._trie_path(shard)) as source:
                levels = read_levels(source)
                for batch in shard_batches:
                    paths = flat(batch, *_TRIE_PATH_COLUMNS)
                    values = longest_prefix_values(levels, paths, _MISSING_NODE)
                    is_missing = values == _MISSING_NODE
                    unigram_probs, log_backoffs = self._single_words(
                        paths[0, is_missing]
                    )
                    values[is_missing] = self._rounded(
                        np.log10(unigram_probs) + log_backoffs
                    )
                    yield _compute_partial_sums(batch, values)

    def _unigram_scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, self.frequencies.unknown):
            counts = self.frequencies.count(block.ids)
            log_probs = np.log10(self.frequencies.probability(counts))
            yield pa.record_batch(
                {
                    "row": block.rows,
                    "doc_id": block.doc_ids,
                    "held_out": ~block.train,
                    "n_tokens": block.lengths,
                    "n_known": row_sums(np.sign(counts), block.lengths),
                    "train_tokens": np.full(
                        len(block.lengths), self.frequencies.tokens
                    ),
                    "base_score": row_sums(log_probs, block.lengths),
                }
            )

    def _paths(self, block: DocumentBlock) -> np.ndarray:
        """Stack each token with its two predecessors, left-padding texts with end-of-text tokens."""
        paths = np.tile(block.ids, (3, 1))
        for lag in (1, 2):
            paths[lag, 1:] = paths[lag - 1, :-1]
            paths[lag, offsets(block.lengths)[:-1]] = self.frequencies.end
        return paths

    def _paths_with(self, extra_column: str) -> str:
        """Return the output schema of :meth:`_sharded` with one extra column."""
        sql_type = "int" if self._id_type == np.int32 else "bigint"
        path_fields = ", ".join(
            f"{name} array<{sql_type}>" for name in _TRIE_PATH_COLUMNS
        )
        return f"block bigint, shard bigint, {path_fields}, {extra_column} array<int>"

    @property
    def _id_type(self) -> type[np.integer]:
        return np.int32 if self.frequencies.unknown <= MAX_NARROW_ID else np.int64

    def _sharded(
        self, block: DocumentBlock, paths: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        shard_ids = bucket(
            mix64(mix64(paths[0]) + paths[1].view(np.uint64)), self.shards
        )
        path_columns = dict(zip(_TRIE_PATH_COLUMNS, paths.astype(self._id_type)))
        return group_by_shard(
            block.first_row, shard_ids, **path_columns, **extra_columns
        )

    def _positions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each token's trie path and its document's index within the block (``place``)."""
        for block in read_blocks(batches, self.frequencies.unknown):
            doc_indices = np.repeat(
                np.arange(len(block.lengths), dtype=np.int32), block.lengths
            )
            yield self._sharded(block, self._paths(block), place=doc_indices)

    def _count_trigrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, self.frequencies.unknown):
            paths = self._paths(block).compress(
                np.repeat(block.train, block.lengths), axis=1
            )
            trigrams = _sum_by_key(np.vstack([paths, np.ones_like(paths[0])]))
            yield self._sharded(
                block, trigrams[:-1], uses=trigrams[-1].astype(np.int32)
            )

    def _per_shard(
        self,
        blocks: DataFrame,
        func: Callable[[int, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the id and trigram counts of every shard, including empty shards."""

        def process_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield func(
                key[0].as_py(),
                _merged(flat(batch, *_TRIE_PATH_COLUMNS, "uses") for batch in batches),
            )

        counts = blocks.mapInArrow(self._count_trigrams, self._paths_with("uses"))
        shard_ids = blocks.sparkSession.range(self.shards, numPartitions=1).toDF(
            "shard"
        )
        all_shard_counts = counts.unionByName(shard_ids, allowMissingColumns=True)
        return all_shard_counts.groupBy("shard").applyInArrow(process_shard, schema)

    def _with_priors(self, blocks: DataFrame) -> TrigramModel:
        """Return the model with any unset priors estimated. Ties go to the largest priors."""
        if self.smoothing.bigram_prior and self.smoothing.trigram_prior:
            return self
        shard_likelihoods = self._per_shard(
            blocks, self._likelihoods, _LIKELIHOODS_SCHEMA
        )
        total_likelihoods = shard_likelihoods.groupBy(*_PRIOR_NAMES).agg(
            F.sum("likelihood").alias("likelihood")
        )
        ((best,),) = total_likelihoods.select(
            F.max(F.struct("likelihood", *_PRIOR_NAMES))
        ).collect()
        return replace(self, smoothing=SmoothingConfig(*best[1:], self.smoothing.step))

    def _likelihoods(self, shard: int, trigrams: np.ndarray) -> pa.RecordBatch:
        """Compute a shard's contribution to the leave-one-out log likelihood for each prior pair.

        The numerator of a token's probability comes from the shard of its last two words and the
        denominator from the shard of its context, so the log terms can be summed without a join.
        """
        word, previous, _, counts = trigrams
        frequencies = self.frequencies
        bigram_starts = run_starts(word, previous)
        run_lengths = np.diff(bigram_starts, append=len(word))
        bigram_counts = row_sums(counts, run_lengths)
        singleton_counts = row_sums((counts == 1).astype(np.int64), run_lengths)
        bigram_indices = np.repeat(np.arange(len(bigram_starts)), run_lengths)[
            counts > 1
        ]
        repeat_counts = counts[counts > 1]
        unigram_probs = frequencies.probability(frequencies.count(word[bigram_starts]))
        loo_context_counts = frequencies.count(previous[bigram_starts]) - 1
        # The start-of-text context is not a bigram in any shard, so shard 0 accounts for it.
        start_context_count = frequencies.count(frequencies.end) if shard == 0 else 0
        context_counts = np.append(
            bigram_counts[word[bigram_starts] != frequencies.end], start_context_count
        )
        distinct_counts, multiplicities = np.unique(
            context_counts[context_counts > 0], return_counts=True
        )

        rows = []
        for bigram_prior in _candidate_priors(self.smoothing.bigram_prior):
            bigram_probs = (bigram_counts - 1 + bigram_prior * unigram_probs) / (
                loo_context_counts + bigram_prior
            )
            singleton_log_prob = np.sum(singleton_counts * np.log(bigram_probs))
            lower_order_probs = bigram_probs[bigram_indices]
            for trigram_prior in _candidate_priors(self.smoothing.trigram_prior):
                log_numerator = singleton_log_prob + singleton_counts.sum() * np.log(
                    trigram_prior
                )
                log_numerator += np.sum(
                    repeat_counts
                    * np.log(repeat_counts - 1 + trigram_prior * lower_order_probs)
                )
                log_denominator = np.sum(
                    distinct_counts
                    * multiplicities
                    * np.log(distinct_counts - 1 + trigram_prior)
                )
                rows.append(
                    (bigram_prior, trigram_prior, log_numerator - log_denominator)
                )
        return pa.record_batch(list(np.array(rows).T), [*_PRIOR_NAMES, "likelihood"])

    def _write_trie(self, shard: int, trigrams: np.ndarray) -> pa.RecordBatch:
        with published(self._trie_path(shard)) as sink:
            write_levels(self._levels(*trigrams), sink)
            num_bytes = sink.tell()
        return pa.record_batch({"trigrams": [trigrams.shape[1]], "bytes": [num_bytes]})

    def _levels(
        self,
        word: np.ndarray,
        previous: np.ndarray,
        earlier: np.ndarray,
        counts: np.ndarray,
    ) -> list[TrieLevel]:
        """Build a shard's trie levels from distinct trigrams sorted by (word, previous, earlier)."""
        frequencies = self.frequencies
        bigram_prior = self.smoothing.bigram_prior
        trigram_prior = self.smoothing.trigram_prior
        unigram_starts = run_starts(word)
        bigram_starts = run_starts(word, previous)
        bigram_offsets = np.append(
            np.searchsorted(bigram_starts, unigram_starts), len(bigram_starts)
        )
        trigram_offsets = np.append(bigram_starts, len(word))

        unigram_probs, log_backoffs = self._single_words(word[unigram_starts])
        unigram_values = np.log10(unigram_probs) + log_backoffs

        bigram_counts = row_sums(counts, np.diff(trigram_offsets))
        unnormalized_probs = bigram_counts / bigram_prior + np.repeat(
            unigram_probs, np.diff(bigram_offsets)
        )
        log_backoffs = np.repeat(log_backoffs, np.diff(bigram_offsets))
        log_backoffs += np.where(
            word[bigram_starts] == frequencies.end,
            0,
            _log_backoff_weights(bigram_counts, trigram_prior),
        )
        bigram_values = np.log10(unnormalized_probs) + log_backoffs

        bigram_probs = (
            unnormalized_probs
            * bigram_prior
            / (frequencies.count(previous[bigram_starts]) + bigram_prior)
        )
        count_ratios = counts / np.repeat(
            trigram_prior * bigram_probs, np.diff(trigram_offsets)
        )
        trigram_values = np.repeat(bigram_values, np.diff(trigram_offsets)) + np.log10(
            1 + count_ratios
        )
        return [
            TrieLevel.of(
                np.array([0, len(unigram_starts)]),
                word[unigram_starts],
                self._rounded(unigram_values),
            ),
            TrieLevel.of(
                bigram_offsets, previous[bigram_starts], self._rounded(bigram_values)
            ),
            TrieLevel.of(trigram_offsets, earlier, self._rounded(trigram_values)),
        ]

    def _single_words(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unigram probability and the log back-off weight folded into its node."""
        counts = self.frequencies.count(word_ids)
        smoothing = self.smoothing
        # An end-of-text token has no next position, so it carries the back-off weight of the first
        # position in its text instead.
        start_log_backoffs = (word_ids == self.frequencies.end) * _log_backoff_weights(
            counts, smoothing.trigram_prior
        )
        log_backoffs = (
            _log_backoff_weights(counts, smoothing.bigram_prior) + start_log_backoffs
        )
        return self.frequencies.probability(counts), log_backoffs

    def _rounded(self, log_probs: np.ndarray) -> np.ndarray:
        return np.rint(log_probs / self.smoothing.step).astype(np.int64)

    def _trie_path(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard >> 12}/{shard}.arrow"


def fit_and_score(
    docs: DataFrame,
    train: Column,
    folder: str | None = None,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Train on the documents where ``train`` is true, then score all documents.

    Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token.
    The output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the text's log10 probability under the unigram model
    (``base_score``) and the trigram model (``score``). The model is saved to ``folder`` if given.

    Null and empty texts contain only the end-of-text token, and long texts are not truncated. Each
    row is counted and scored independently, even if its id is null or duplicated; other columns are
    ignored. Without training text, all scores are 0. Words are identified by 64-bit hashes.
    """
    folder = folder or new_scratch_path(docs.sparkSession, "trigrams")
    model, blocks = _fit(docs, F.coalesce(train, F.lit(False)), folder, smoothing)
    return model._score_blocks(blocks)


def _fit(
    docs: DataFrame, train: Column, folder: str, smoothing: SmoothingConfig
) -> tuple[TrigramModel, DataFrame]:
    spark = docs.sparkSession
    require_path_absent(spark, folder)
    texts = select_texts(docs, "doc_id", train.alias("train"))
    vocabulary = written(assign_word_ids(texts.where("train")), f"{folder}/vocabulary")
    frequencies = WordFrequencies.of(vocabulary)
    num_shards = max(frequencies.tokens // SHARD_TOKENS + 1, cores(docs))
    model = TrigramModel(
        qualify_path(spark, folder), num_shards, smoothing, frequencies
    )

    blocks = encode(texts, vocabulary)
    with shuffles_released(spark):
        model = model._with_priors(blocks)
        trie_stats = model._per_shard(
            blocks, model._write_trie, "trigrams bigint, bytes bigint"
        )
        ((num_trigrams, num_bytes),) = trie_stats.groupBy().sum().collect()
    metadata = {"shards": num_shards, "trigrams": num_trigrams, "bytes": num_bytes}
    write_json(
        spark, f"{folder}/model.json", metadata | {"smoothing": asdict(model.smoothing)}
    )
    return model, blocks


def _iter_lookup_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of token positions into bounded-size slices that each cover a single shard."""
    for batch in batches:
        chunk_ids = offsets(list_lengths(batch["place"]))[:-1] // LOOKUP_POSITIONS
        for start, end in pairwise(
            [*run_starts(batch["shard"].to_numpy(), chunk_ids), len(batch)]
        ):
            yield batch[start:end]


def _compute_partial_sums(
    positions: pa.RecordBatch, values: np.ndarray
) -> pa.RecordBatch:
    """Sum ``values`` by document within each row of ``positions``."""
    (doc_indices,) = flat(positions, "place")
    row_indices = np.repeat(np.arange(len(positions)), list_lengths(positions["place"]))
    starts = run_starts(row_indices, doc_indices)
    docs_per_row = np.bincount(row_indices[starts], minlength=len(positions))
    return pa.record_batch(
        {
            "block": positions["block"],
            "place": to_lists(doc_indices[starts].astype(np.int32), docs_per_row),
            "steps": to_lists(np.add.reduceat(values, starts), docs_per_row),
        }
    )


def _merge_partial_sums(partial: pa.Table) -> pa.Table:
    """Merge a block's partial sums by document. A block has at most one partial sum per token."""
    doc_indices, quantized_scores = flat(partial, "place", "steps")
    sums = np.zeros(doc_indices.max() + 1, np.int64)
    np.add.at(sums, doc_indices, quantized_scores)
    return pa.table(
        {"row": partial["block"][0].as_py() + np.arange(len(sums)), "steps": sums}
    )


def _candidate_priors(prior: float | None) -> tuple[float, ...]:
    return (prior,) if prior else PRIORS


def _log_backoff_weights(context_counts: np.ndarray, prior: float) -> np.ndarray:
    """Return the log10 probability mass that each context reserves for the next lower order."""
    return np.log10(prior / (context_counts + prior))


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Group records by all fields but the last, sum the last field, and sort the result by key."""
    records = records.take(lexicographic_order(records[:-1]), axis=1)
    starts = run_starts(*records[:-1])
    aggregated = records.take(starts, axis=1)
    aggregated[-1] = np.add.reduceat(records[-1], starts)
    return aggregated


def _merged(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Apply :func:`_sum_by_key` across all parts, in memory proportional to the distinct key count."""
    buffered = []
    for part in parts:
        if sum(pending.size for pending in buffered[1:]) > (
            buffered[0].size if buffered else 0
        ):
            buffered = [_sum_by_key(np.hstack(buffered))]
        buffered.append(part)
    return _sum_by_key(np.hstack(buffered))
