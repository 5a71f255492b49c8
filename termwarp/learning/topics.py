"""Topic modeling with latent Dirichlet allocation (LDA), fitted by batch variational Bayes.

Each iteration scans all documents. The model is a table of expected counts (``mass``) per term and
topic. It is broadcast if its measured size allows and joined to the documents otherwise; both paths
perform the same computation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import elementwise_sum
from termwarp.kernels.ragged import list_lengths, offsets, to_lists
from termwarp.operators.vocabulary import Vocabulary, term_uses
from termwarp.plans.joins import fits_broadcast, lookup, stage_with_size
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.staging import CheckpointedFrame, checkpoint

SEED = 1
# Stop once the gain in mean per-token log likelihood is both decreasing and below this threshold.
TOLERANCE = 0.004
INFERENCE_ITERATIONS = 15
DOCUMENTS_PER_BATCH = 256
TOPICS_SCHEMA = (
    "kind string, topic int, term string, label int, weight double, rank int"
)


def fit_topics(
    bags: DataFrame, vocabulary: Vocabulary, k: int = 8, top_terms: int = 20
) -> DataFrame:
    """Fit k topics to bags of words with a unique ``id`` and a nullable ``label``.

    Rows of ``kind`` ``term`` list a topic's top terms with their probability as ``weight``. Rows of
    ``kind`` ``class`` give a label's mean proportion of each topic.
    """
    if not vocabulary.size:
        return bags.sparkSession.createDataFrame([], TOPICS_SCHEMA)
    documents = checkpoint(_group_by_document(vocabulary.restrict(term_uses(bags))))
    model = _fit(documents, vocabulary, k)

    probabilities = F.zip_with("mass", F.lit(list(model.facts["sizes"])), F.try_divide)
    term_weights = model.frame.select(
        "term", F.posexplode(probabilities).alias("topic", "weight")
    )
    topic_proportions = (
        _infer(
            documents, model, _BatchInference.shares, "label int, shares array<double>"
        )
        .where(F.col("label").isNotNull())
        .select("label", F.posexplode("shares").alias("topic", "share"))
        .groupBy("label", "topic")
        .agg(F.avg("share").alias("weight"))
    )
    by_topic = top_n_per_group(
        term_weights, ["topic"], [F.desc("weight"), "term"], top_terms
    )
    by_class = top_n_per_group(
        topic_proportions, ["label"], [F.desc("weight"), "topic"], k
    )
    return (
        by_topic.withColumn("kind", F.lit("term"))
        .unionByName(
            by_class.withColumn("kind", F.lit("class")), allowMissingColumns=True
        )
        .select("kind", "topic", "term", "label", "weight", "rank")
    )


def _fit(documents: DataFrame, vocabulary: Vocabulary, k: int) -> CheckpointedFrame:
    mass_sum = elementwise_sum(F.col("mass"), k)
    random_masses = (
        f"10 + 4D * hash({SEED}, {topic}, term) / {2**31}" for topic in range(k)
    )
    initial_model = vocabulary.table.selectExpr(
        "term", f"array({', '.join(random_masses)}) AS mass"
    )
    model = stage_with_size(initial_model, sizes=mass_sum)
    log_likelihoods = []
    while True:
        partial_counts = _infer(
            documents,
            model,
            _BatchInference.masses,
            "term string, mass array<double>, fit double",
        )
        term_counts = partial_counts.groupBy("term").agg(
            mass_sum.alias("mass"), F.sum("fit").alias("fit")
        )
        model = stage_with_size(term_counts, sizes=mass_sum, fit=F.sum("fit"))
        log_likelihoods.append(model.facts["fit"] / sum(model.facts["sizes"]))
        gains = np.diff(log_likelihoods)
        if len(gains) > 2 and gains[-1] <= min(TOLERANCE, max(gains[-2], 0)):
            return model


def _group_by_document(term_counts: DataFrame, *extra_columns: str) -> DataFrame:
    entries = F.collect_list(F.struct("term", "uses", *extra_columns))
    return term_counts.groupBy("id", F.col("label").cast("int").alias("label")).agg(
        entries.alias("held")
    )


def _infer(
    documents: DataFrame, model: CheckpointedFrame, to_output: Callable, schema: str
) -> DataFrame:
    """Run inference on each batch and convert its :class:`_BatchInference` with ``to_output``."""
    model_df, broadcast_model = model.frame.select("term", "mass"), None
    if fits_broadcast(model.facts["bytes"]):
        broadcast_model = model_df.sparkSession.sparkContext.broadcast(
            model_df.toArrow().combine_chunks()
        )
    else:
        term_counts = documents.select("id", "label", F.inline("held"))
        documents = _group_by_document(
            lookup(term_counts, model_df, ["term"], size=model.facts["bytes"]), "mass"
        )
    infer_batch = partial(
        _BatchInference.of, np.array(model.facts["sizes"]), model.rows
    )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_output(
                infer_batch(batch, broadcast_model.value if broadcast_model else None)
            )

    return documents.mapInArrow(infer_partition, schema)


@dataclass(frozen=True)
class _BatchInference:
    """Expected topic counts for a batch of documents, aggregated by term and by document."""

    labels: pa.Array
    terms: pa.Array
    by_term: np.ndarray
    by_document: np.ndarray
    fits: np.ndarray

    @classmethod
    def of(
        cls,
        sizes: np.ndarray,
        width: int,
        batch: pa.RecordBatch,
        model: pa.Table | None,
    ) -> _BatchInference:
        entries = batch["held"].flatten()
        prior = 1 / len(sizes)
        encoded = entries.field("term").dictionary_encode()
        terms = encoded.dictionary
        codes = encoded.indices.to_numpy()
        mass_table = pa.Table.from_struct_array(entries) if model is None else model
        masses = pc.list_flatten(
            mass_table["mass"].take(pc.index_in(terms, mass_table["term"]))
        ).to_numpy()
        term_weights = _exp_digamma(masses.reshape(len(terms), -1) + prior)
        term_weights /= _exp_digamma(sizes + width * prior)

        lengths = list_lengths(batch["held"])
        counts = entries.field("uses").to_numpy()
        doc_offsets, results = offsets(lengths), []
        for start in range(0, len(batch), DOCUMENTS_PER_BATCH):
            chunk_lengths = lengths[start : start + DOCUMENTS_PER_BATCH]
            span = slice(doc_offsets[start], doc_offsets[start + len(chunk_lengths)])
            results.append(
                _infer_topic_assignments(
                    term_weights[codes[span]], counts[span], chunk_lengths, prior
                )
            )
        expected_counts, log_likelihoods = map(np.concatenate, zip(*results))
        by_term = np.column_stack(
            [np.bincount(codes, topic_counts) for topic_counts in expected_counts.T]
        )
        by_document = np.add.reduceat(expected_counts, doc_offsets[:-1])
        return cls(
            batch["label"],
            terms,
            by_term,
            by_document,
            np.bincount(codes, log_likelihoods),
        )

    def masses(self) -> pa.RecordBatch:
        return pa.record_batch(
            {"term": self.terms, "mass": _rows(self.by_term), "fit": self.fits}
        )

    def shares(self) -> pa.RecordBatch:
        proportions = self.by_document / self.by_document.sum(axis=1, keepdims=True)
        return pa.record_batch({"label": self.labels, "shares": _rows(proportions)})


def _infer_topic_assignments(
    term_weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit topic mixtures; return expected topic counts and log likelihood per (document, term)."""
    starts = offsets(lengths)[:-1]
    mixtures = np.ones((len(lengths), term_weights.shape[1]))
    for _ in range(INFERENCE_ITERATIONS):
        joint = (
            np.repeat(mixtures / mixtures.sum(axis=1, keepdims=True), lengths, axis=0)
            * term_weights
        )
        likelihoods = joint.sum(axis=1)
        joint *= (counts / likelihoods)[:, None]
        mixtures = _exp_digamma(np.add.reduceat(joint, starts) + prior)
    return joint, counts * np.log(likelihoods)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` using two recurrence steps and a series expansion."""
    return (x + 1.5 + 1 / (24 * x + 36)) * np.exp(-np.minimum(1 / x + 1 / (x + 1), 300))


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
