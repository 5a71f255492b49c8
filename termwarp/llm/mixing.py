"""Resample a corpus to target mixture weights, with soft assignment of documents to domains.

A classifier gives each document a posterior over the domains, and its tokens count towards each
domain in that proportion. Sampling rates are then fitted by projected gradient descent on the
squared distance between the expected and target token counts. Sources, which have hard
assignments, can be given targets in the same fit. Their number is unbounded: if their totals and
gradient terms could exceed the broadcast limit, they stay in a DataFrame joined to the documents.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.functions.common import total
from termwarp.kernels.ragged import to_lists
from termwarp.llm.frames import (
    distributed_bincount,
    drop_null_ids,
    compute_text_metric,
    select_texts,
    uniform,
    written,
)
from termwarp.llm.kernels.words import (
    bucket,
    hash_lowercase_words,
    row_sums,
    slice_batches,
)
from termwarp.plans.joins import fits_broadcast, lookup, stage_with_size
from termwarp.plans.staging import CheckpointedFrame

# The fit converges once every relative error, or a step's relative loss reduction, is at most this.
TOLERANCE = 1e-3
# A fit that has not converged after this many passes raises an error.
MAX_PASSES = 1_000
EFFECTIVE_WORDS = 8.0
# When inferring the size, domains or sources with up to this share of the weight may be undersampled.
SHORT_DOC_WEIGHT = 0.02

_TOKEN_COUNT_COLUMNS = "available", "wanted", "expected"
_ERROR_SCALE_SQL = "greatest(available, wanted, 1)"
_RELATIVE_ERROR_SQL = f"(wanted - expected) / {_ERROR_SCALE_SQL}"


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words, with a column of log-likelihoods (``log_chances``) per domain.

    Words are not independent, so the summed log-likelihood of n words is divided by
    ``1 + n / evidence`` for every n. This avoids overconfident posteriors for long, mixed texts.
    """

    domains: Sequence[str]
    log_priors: np.ndarray
    log_chances: np.ndarray
    evidence: float = EFFECTIVE_WORDS

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        domains: Sequence[str],
        buckets: int = 1 << 15,
        evidence: float = EFFECTIVE_WORDS,
    ) -> DomainClassifier:
        """Train on the ``text`` of all rows whose ``domain`` is one of ``domains``."""

        def compute_bin_indices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in slice_batches(batches):
                words = hash_lowercase_words(batch["text"])
                domain_indices = np.repeat(batch["place"].to_numpy(), words.lengths)
                yield bucket(words.values, buckets) * len(domains) + domain_indices

        rows = select_texts(labelled, _index_of("domain", domains).alias("place"))
        counts = distributed_bincount(
            rows.where(F.col("place") < len(domains)),
            compute_bin_indices,
            buckets * len(domains),
        )
        counts = counts.reshape(buckets, -1)
        totals = counts.sum(axis=0)
        background_probs = (counts.sum(axis=1, keepdims=True) + 1) / (
            totals.sum() + buckets
        )
        likelihoods = 0.9 * counts / np.maximum(totals, 1) + 0.1 * background_probs
        return cls(list(domains), np.log(totals + 1e-9), np.log(likelihoods), evidence)

    def posteriors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the domain probabilities (one row per text) and the word count of each text."""
        words = hash_lowercase_words(column)
        log_probs = self.log_chances.take(
            bucket(words.values, len(self.log_chances)), axis=0
        )
        damping = 1 + words.lengths[:, None] / self.evidence
        log_probs = row_sums(log_probs, words.lengths) / damping + self.log_priors
        unnormalized = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True), words.lengths


@dataclass(frozen=True)
class MixtureTargets:
    """The target mixture: a budget of ``size`` times the corpus's tokens, allocated by weight.

    Weights are normalized to sum to 1 over the domains or sources present in the corpus.
    ``sources`` is either a mapping, whose key ``None`` covers all unlisted sources including null,
    or a DataFrame of any size with columns ``source`` and ``weight``, in which null is a source of
    its own. Missing weights default to 0. ``max_rate`` caps a document's expected number of copies.

    If ``size`` is ``None``, the largest size that ``max_rate`` allows is used. To keep a few
    outlier documents from limiting it, the scarcest targets, up to ``SHORT_DOC_WEIGHT`` of the
    weight, may then be undersampled.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | DataFrame | None = None
    size: float | None = 1.0
    max_rate: float = 4.0

    def __post_init__(self):
        source_weights = self.sources if isinstance(self.sources, Mapping) else {}
        weights = *self.domains.values(), *source_weights.values()
        if min(self.size or 0, self.max_rate, *weights) < 0:
            raise ValueError("weights, size and rate must not be negative")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and the resulting token totals.

    ``rates`` has ``doc_id``, ``source``, ``n_tokens``, the most likely ``domain``, all
    ``posteriors``, the ``rate`` and the sampled number of ``copies``. ``totals`` maps each
    ``("domain", name)`` to its available, target and expected token counts, and likewise each
    ``("source", name)`` unless the weights were a DataFrame. ``source_totals`` always has
    ``source``, ``available``, ``wanted`` and ``expected``. ``rated`` transforms any DataFrame with
    ``text`` and ``source`` into a ``row`` struct and its ``rate``.
    """

    rates: DataFrame
    totals: Mapping[tuple[str, str | None], tuple[float, float, float]]
    source_totals: DataFrame
    rated: Callable[[DataFrame], DataFrame]
    seed: int

    def sample(self, docs: DataFrame) -> DataFrame:
        """Emit each row with a non-null id once per sampled copy, preserving all columns.

        Rates are computed map-side, with no shuffle unless the sources are too large to broadcast.
        The input may differ from the fitted data and may be a stream; for a source not seen during
        fitting, the rate depends only on the domains. Rows with duplicate ids use their own rates.
        """
        rated_df = self.rated(drop_null_ids(docs)).select("row", "rate", "row.doc_id")
        repeats = F.array_repeat(
            F.lit(True), _copies(F.col("rate"), self.seed).cast("int")
        )
        return rated_df.select("row", F.explode(repeats)).select("row.*")


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate for each (``doc_id``, ``text``, ``source``) row, using words as tokens.

    Targets that are infeasible under the rate cap get a least-squares approximation. Null and empty
    texts have no tokens and their posterior is the prior; long texts are not truncated. Ties go to
    the first domain. Rows with a null id are dropped, and duplicate rows are each counted and get
    the same rate. Other columns are ignored, and empty input returns no rows.
    """
    members = written(
        _compute_domain_posteriors(
            drop_null_ids(docs), classifier, _source_key(targets)
        )
    )
    fit = _run_gradient_descent(
        members, _initialize_fit(members, classifier.domains, targets)
    )
    token_counts = zip(
        fit.available.tolist(), fit.wanted.tolist(), fit.expected.tolist()
    )
    totals = {
        ("domain", name): counts
        for name, counts in zip(classifier.domains, token_counts)
    }
    source = F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("source")
    source_totals = fit.source_table(docs.sparkSession).select(
        source, *_TOKEN_COUNT_COLUMNS
    )
    if not isinstance(targets.sources, DataFrame):
        totals_by_source = {row.source: row[1:] for row in source_totals.collect()}
        for name in (*(targets.sources or {}), None):
            totals["source", name] = totals_by_source.get(name, (0.0, 0.0, 0.0))

    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    rates_df = fit.rates.attach(members).select(
        "doc_id",
        "source",
        "n_tokens",
        F.element_at(F.lit(list(classifier.domains)), top_domain_index).alias("domain"),
        "posteriors",
        "rate",
        _copies(F.col("rate"), seed).alias("copies"),
    )
    assign_rates = partial(fit.rates.of_texts, classifier, _source_key(targets))
    return Mixture(rates_df, totals, source_totals, assign_rates, seed)


def tempered_source_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Set each source's ``weight`` to its byte size raised to ``power``, to downweight large ones."""
    total_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))
    return docs.groupBy("source").agg((total_bytes**power).alias("weight"))


@dataclass(frozen=True)
class _SamplingRates:
    """Sampling rates, represented as a start value and a sequence of gradient steps.

    A step changes a document's rate by the dot product of its posteriors and a short vector, plus a
    per-source term. Tasks replay the ``steps``, so no pass has to materialize per-document rates.
    Each step holds the domain terms followed by the terms of the sources in ``keys``. If there are
    too many sources for that, the ``terms`` DataFrame stores them by ``key``, and ``term_bytes`` is
    an upper bound on its size.
    """

    domains: int
    start: float
    limit: float
    steps: tuple[np.ndarray, ...] = ()
    keys: tuple[str, ...] = ()
    terms: DataFrame | None = None
    term_bytes: int = 0

    def sums(self, members: DataFrame) -> DataFrame:
        """Return partial sums (``amount``) of the expected tokens per source and per domain.

        Sources are identified by ``key`` and domains by the index ``place``. The index after the
        last domain holds the squared norm of the last step.
        """
        replay = self._replay()

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                posteriors = _matrix(batch["posteriors"])
                tokens = batch["n_tokens"].to_numpy()
                rates, prev_rates = replay(posteriors, batch)
                keys = batch["key"].dictionary_encode()
                amounts = np.bincount(keys.indices.to_numpy(), tokens * rates)
                domain_indices = pa.nulls(len(amounts), pa.int64())
                yield pa.record_batch(
                    {"key": keys.dictionary, "place": domain_indices, "amount": amounts}
                )
                amounts = np.append(
                    (tokens * rates) @ posteriors, tokens @ (rates - prev_rates) ** 2
                )
                keys = pa.nulls(len(amounts), batch["key"].type)
                domain_indices = np.arange(len(amounts))
                yield pa.record_batch(
                    {"key": keys, "place": domain_indices, "amount": amounts}
                )

        projected_df = self._with_terms(members.select("n_tokens", "posteriors", "key"))
        return projected_df.mapInArrow(
            compute_partial_sums, "key string, place bigint, amount double"
        )

    def attach(self, members: DataFrame) -> DataFrame:
        """Add the column ``rate``."""
        replay, columns = self._replay(), members.columns

        def append_rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rates, _ = replay(_matrix(batch["posteriors"]), batch)
                yield batch.select(columns).append_column("rate", pa.array(rates))

        return self._with_terms(members).mapInArrow(
            append_rate, f"{members.schema.toDDL()}, rate double"
        )

    def of_texts(
        self, classifier: DomainClassifier, key: Column, docs: DataFrame
    ) -> DataFrame:
        """Classify raw documents and return each as a ``row`` struct with its ``rate``."""
        replay = self._replay()

        def compute_rates(batch: pa.RecordBatch) -> np.ndarray:
            return replay(classifier.posteriors(batch["text"])[0], batch)[0]

        rows = self._with_terms(
            docs.select(F.struct("*").alias("row"), key.alias("key"))
        )
        extra_columns = (
            {"key": F.col("key")} if self.terms is None else {"terms": F.col("terms")}
        )
        rate = compute_text_metric(compute_rates, **extra_columns).alias("rate")
        return rows.select("*", "row.text").select("row", rate)

    def _with_terms(self, rows: DataFrame) -> DataFrame:
        if self.terms is None:
            return rows
        if rows.isStreaming and not fits_broadcast(self.term_bytes):
            # A salted join first counts the rows per key, which is not supported on a stream.
            rows = rows.join(self.terms, "key", "left")
        else:
            rows = lookup(rows, self.terms, ["key"], "left", self.term_bytes)
        zeros = F.array_repeat(F.lit(0.0), len(self.steps))
        return rows.withColumn("terms", F.coalesce("terms", zeros))

    def _replay(
        self,
    ) -> Callable[[np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
        """Build an executor-side function returning a batch's rates after and before the last step."""
        start = float(self.start)
        limit = self.limit
        steps = self.steps
        n_domains = self.domains
        keys = pa.array(self.keys, pa.string())

        def replay(
            posteriors: np.ndarray, batch: pa.RecordBatch
        ) -> tuple[np.ndarray, np.ndarray]:
            if "terms" in batch.schema.names:
                terms = _matrix(batch["terms"]).T
            else:
                key_indices = (
                    pc.index_in(batch["key"], keys).fill_null(len(keys)).to_numpy()
                )
                terms = (np.append(step[n_domains:], 0)[key_indices] for step in steps)
            rates = prev_rates = np.full(len(batch), start)
            for step, term in zip(steps, terms):
                deltas = posteriors @ step[:n_domains] + term
                rates, prev_rates = np.clip(rates + deltas, 0, limit), rates
            return rates, prev_rates

        return replay


@dataclass(frozen=True)
class _FitState:
    """Optimizer state: the rates, and token counts as arrays over the domains and ``rates.keys``.

    If there are too many sources for the arrays, the ``sources`` table holds their ``key``, token
    counts and accumulated ``terms`` instead. If ``by_source`` is false, only domains have targets.
    """

    rates: _SamplingRates
    available: np.ndarray
    wanted: np.ndarray
    expected: np.ndarray
    sources: CheckpointedFrame | None = None
    by_source: bool = True

    @property
    def scales(self) -> np.ndarray:
        scales = np.maximum(np.maximum(self.available, self.wanted), 1)
        if not self.by_source:
            scales[self.rates.domains :] = np.inf
        return scales

    @property
    def errors(self) -> np.ndarray:
        return (self.wanted - self.expected) / self.scales

    @property
    def worst(self) -> float:
        return max(np.abs(self.errors).max(), self._of_table("worst"))

    @property
    def loss(self) -> float:
        return self.errors @ (self.wanted - self.expected) + self._of_table("loss")

    def step(self, members: DataFrame, length: float) -> tuple[_FitState, float, float]:
        """Take a gradient step; return the new state and the squared changes in rates and totals."""
        rates = replace(self.rates, steps=(*self.rates.steps, length * self.errors))
        if self.sources is None:
            sources, (expected, rate_change_sq) = None, _collect_expected_tokens(
                rates, members
            )
        else:
            terms = F.array_append("terms", float(length) * F.expr(_RELATIVE_ERROR_SQL))
            sources_df = self.sources.frame.withColumn("terms", terms)
            term_bytes = self.sources.facts["bytes"] + 8 * self.sources.rows
            rates = replace(
                rates, terms=sources_df.select("key", "terms"), term_bytes=term_bytes
            )
            sources_df = sources_df.selectExpr(
                "key", "available", "wanted", "terms", "expected AS before"
            )
            source_change_sq = total(
                F.expr(f"pow(expected - before, 2) / {_ERROR_SCALE_SQL}")
            )
            metrics = {"shift": source_change_sq, **_error_aggregates()}
            sources, sums = _stage_expected_tokens(
                rates, members, sources_df, "expected", **metrics
            )
            expected, rate_change_sq = sums[:-1], sums[-1]
        next_state = replace(self, rates=rates, expected=expected, sources=sources)
        token_change_sq = np.sum((expected - self.expected) ** 2 / self.scales)
        return (
            next_state,
            rate_change_sq,
            token_change_sq + next_state._of_table("shift"),
        )

    def source_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``key`` and token counts of every source."""
        if self.sources is not None:
            return self.sources.frame
        token_counts = {
            name: getattr(self, name)[self.rates.domains :]
            for name in _TOKEN_COUNT_COLUMNS
        }
        keys = pa.array(self.rates.keys, pa.string())
        return spark.createDataFrame(pa.table({"key": keys, **token_counts}))

    def _of_table(self, metric: str) -> float:
        return 0.0 if self.sources is None else self.sources.facts[metric] or 0.0


def _initialize_fit(
    members: DataFrame, domains: Sequence[str], targets: MixtureTargets
) -> _FitState:
    """Build the initial state: target token counts per domain and source, and a uniform rate."""
    weight = F.when(
        F.col("available") >= 0.5, F.coalesce("weight", F.lit(0.0))
    ).otherwise(0.0)
    metrics = {"weight": total(weight), "least": F.min("weight")}
    rates = _SamplingRates(len(domains), 1.0, 1.0)
    weights_df = _source_weights(members, targets)
    sources, sums = _stage_expected_tokens(
        rates, members, weights_df, "available", **metrics
    )
    if (sources.facts["least"] or 0) < 0:
        raise ValueError("weights must not be negative")

    available = sums[:-1]
    weights = np.array([targets.domains.get(n, 0.0) for n in domains], float)
    weights[available < 0.5] = 0
    if targets.size is None:
        supplies = zip(weights, available), _bin_sources_by_ratio(
            sources.frame.withColumn("weight", weight)
        )
        budget = targets.max_rate * float(min(map(_max_token_budget, supplies)))
    else:
        budget = targets.size * float(available.sum())
    size = budget / max(available.sum(), 1) if targets.size is None else targets.size
    initial_rate = float(min(size, targets.max_rate))
    source_targets_df = sources.frame.select(
        "key",
        "available",
        (budget * (weight / (sources.facts["weight"] or 1))).alias("wanted"),
        (initial_rate * F.col("available")).alias("expected"),
        F.array().cast("array<double>").alias("terms"),
    )
    rates = replace(rates, start=initial_rate, limit=targets.max_rate)
    token_counts = (
        available,
        budget * (weights / (weights.sum() or 1)),
        initial_rate * available,
    )
    by_source = isinstance(targets.sources, DataFrame) or bool(targets.sources)
    if by_source and not fits_broadcast(
        sources.facts["bytes"] + 8 * MAX_PASSES * sources.rows
    ):
        return _FitState(
            rates,
            *token_counts,
            stage_with_size(source_targets_df, **_error_aggregates()),
        )
    collected = source_targets_df.drop("terms").toArrow().sort_by("key")
    token_counts = (
        np.append(counts, collected[name].to_numpy())
        for name, counts in zip(_TOKEN_COUNT_COLUMNS, token_counts)
    )
    return _FitState(
        replace(rates, keys=tuple(collected["key"].to_pylist())),
        *token_counts,
        by_source=by_source,
    )


def _bin_sources_by_ratio(sources: DataFrame) -> list[tuple[float, float]]:
    """Sum weight and tokens in 1% bins of the token-to-weight ratio, giving a few thousand bins."""
    bins = sources.where("weight > 0").groupBy(
        F.expr("floor(100 * ln(available / weight))")
    )
    return [row[1:] for row in bins.sum("weight", "available").collect()]


def _max_token_budget(supplies: Iterable[tuple[float, float]]) -> float:
    """Return the largest token budget for which the (weight, tokens) pairs can supply their shares.

    The scarcest targets, up to ``SHORT_DOC_WEIGHT`` of the weight, are allowed to fall short.
    """
    sorted_ratios = sorted(
        (tokens / weight, weight) for weight, tokens in supplies if weight
    )
    if not sorted_ratios:
        return 0.0
    cum_weights = np.cumsum([weight for _, weight in sorted_ratios])
    return (
        cum_weights[-1]
        * sorted_ratios[
            np.searchsorted(cum_weights, SHORT_DOC_WEIGHT * cum_weights[-1], "right")
        ][0]
    )


def _collect_expected_tokens(
    rates: _SamplingRates, members: DataFrame
) -> tuple[np.ndarray, float]:
    """Collect expected tokens per domain and key, and the last step's squared norm, in one pass."""
    rows = rates.sums(members).groupBy("key", "place").sum("amount").collect()
    sums = {
        domain_index if key is None else key: amount
        for key, domain_index, amount in rows
    }
    expected = [sums.get(name, 0.0) for name in (*range(rates.domains), *rates.keys)]
    return np.array(expected), sums.get(rates.domains, 0.0)


def _stage_expected_tokens(
    rates: _SamplingRates,
    members: DataFrame,
    sources: DataFrame,
    output_col: str,
    **metrics: Column,
) -> tuple[CheckpointedFrame, np.ndarray]:
    """Stage ``sources`` with their expected tokens in ``output_col``, in one pass.

    Also return the sums indexed by ``place``.
    """
    passthrough_cols = (
        F.first(column, True).alias(column) for column in sources.drop("key").columns
    )
    rows = rates.sums(members).unionByName(sources, allowMissingColumns=True)
    rows = rows.groupBy("key", "place").agg(
        total("amount").alias(output_col), *passthrough_cols
    )
    domain_sums = F.collect_list(
        F.when(F.col("key").isNull(), F.struct("place", output_col))
    )
    staged = stage_with_size(rows, placed=F.to_json(domain_sums), **metrics)
    sums = np.zeros(rates.domains + 1)
    for entry in json.loads(staged.facts["placed"]):
        sums[entry["place"]] = entry[output_col]
    return replace(staged, frame=staged.frame.dropna(subset="key").drop("place")), sums


def _error_aggregates() -> dict[str, Column]:
    return {
        "worst": F.max(F.abs(F.expr(_RELATIVE_ERROR_SQL))),
        "loss": total(F.expr(f"pow(wanted - expected, 2) / {_ERROR_SCALE_SQL}")),
    }


def _run_gradient_descent(members: DataFrame, fit: _FitState) -> _FitState:
    """Run projected gradient descent with the step sizes of Barzilai and Borwein (1988).

    Squared errors are divided by scales that are at least the available token counts. Each token
    counts towards two totals, so a step size of 0.5 never increases the loss. It is the fallback
    whenever a larger step fails to reduce the loss.
    """
    safe_step_size, step_size = 0.5, 1.0
    for _ in range(MAX_PASSES):
        if fit.worst <= TOLERANCE:
            break
        candidate, rate_change_sq, token_change_sq = fit.step(members, step_size)
        if candidate.loss >= fit.loss and step_size > safe_step_size:
            step_size = safe_step_size
            continue
        prev_loss, fit = fit.loss, candidate
        if prev_loss - fit.loss <= TOLERANCE * prev_loss:
            if step_size == safe_step_size:
                break
            step_size = safe_step_size
        else:
            step_size = max(rate_change_sq / token_change_sq, safe_step_size)
    else:
        raise RuntimeError(f"the mixture has not settled after {MAX_PASSES} passes")
    return fit


def _source_key(targets: MixtureTargets) -> Column:
    """Build the join key for ``source``: ``=`` plus its name, or empty if null or not in the mapping."""
    source = F.col("source").cast("string")
    if not isinstance(targets.sources, DataFrame):
        source_names = [name for name in targets.sources or {} if name is not None]
        source = F.when(source.isin(source_names), source)
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _source_weights(members: DataFrame, targets: MixtureTargets) -> DataFrame:
    source_weights = targets.sources
    if not isinstance(source_weights, DataFrame):
        rows = [
            (name, float(weight))
            for name, weight in (source_weights or {None: 1}).items()
        ]
        source_weights = members.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
    weight = F.sum(F.col("weight").cast("double")).alias("weight")
    return source_weights.groupBy(_source_key(targets).alias("key")).agg(weight)


def _matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _copies(rate: Column, seed: int) -> Column:
    """Stochastically round ``rate`` to an integer whose expected value is the rate."""
    return F.floor(rate + uniform("mixing", seed))


def _index_of(column: str, names: Sequence[str]) -> Column:
    """Return the zero-based index of the column's value in ``names``, or ``len(names)`` if absent."""
    position = F.array_position(
        F.lit(list(names)).cast("array<string>"), F.col(column).cast("string")
    )
    return F.when(position > 0, position - 1).otherwise(len(names))


def _compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier, key: Column
) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            posteriors, lengths = classifier.posteriors(batch["text"])
            posterior_lists = to_lists(
                posteriors.ravel(), np.full(len(batch), posteriors.shape[1])
            )
            output_batch = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(lengths)
            )
            yield output_batch.append_column("posteriors", posterior_lists)

    metadata_cols = F.col("doc_id").cast("bigint"), F.col("source").cast("string")
    return select_texts(docs, *metadata_cols, key.alias("key")).mapInArrow(
        classify,
        "doc_id bigint, source string, key string, n_tokens bigint, posteriors array<double>",
    )
