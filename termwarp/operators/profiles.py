"""Word and phrase frequencies for word clouds, computed for all classes at once.

Input documents have a ``label`` and a ``text``. Words are pre-aggregated before any shuffle, and
later steps are keyed by class and word, so large classes do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwarp.functions.text import cloud_words, is_not_stop_word, lower_word
from termwarp.plans.joins import lookup, total_bytes
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.staging import checkpoint, checkpoint_with_metrics

# Additional stop words for word clouds; these are frequent in all news text.
WORD_CLOUD_STOP_WORDS = frozenset(
    "said one two u also say would year may even well however says still".split()
)
WORD_CLOUD_SIZE = 200
PHRASE_THRESHOLD = 30
MIN_PROBABILITY = 1e-10
# Sketches are merged in two stages so that no task receives a sketch from every partition.
SKETCH_SHARDS = 256


def _remove_stop_words(df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add ``lowered``, the lowercase ``word``, and drop the rows where it is a stop word."""
    lowered = df.withColumn("lowered", lower_word("word"))
    return lowered.where(is_not_stop_word("lowered", stop_words))


def word_counts(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Count ``occurrences`` and ``documents`` per ``label`` and case-sensitive ``word``."""
    # Append each document's distinct words to its tokens to avoid a distinct count over ids.
    exploded = documents.select("label", cloud_words("text").alias("words")).select(
        "label",
        F.size("words").alias("uses"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "position", "word"
        ),
    )
    is_occurrence = F.col("position") < F.col("uses")
    counts = F.count_if(is_occurrence).alias("occurrences"), F.count_if(
        ~is_occurrence
    ).alias("documents")
    return (
        _remove_stop_words(exploded, stop_words).groupBy("label", "word").agg(*counts)
    )


def explode_lowercase_words(
    documents: DataFrame, group_cols: Sequence[str], stop_words: Collection[str]
) -> DataFrame:
    """Return one row per occurrence of a lowercased ``word``, excluding stop words."""
    words = documents.select(*group_cols, F.explode(cloud_words("text")).alias("word"))
    return _remove_stop_words(words, stop_words).select(
        *group_cols, F.col("lowered").alias("word")
    )


def count_lowercase_words(
    documents: DataFrame, group_cols: Sequence[str], stop_words: Collection[str]
) -> DataFrame:
    """Count the ``occurrences`` of each lowercased ``word`` per group."""
    words = explode_lowercase_words(documents, group_cols, stop_words)
    return words.groupBy(*group_cols, "word").agg(F.count("*").alias("occurrences"))


def top_terms(
    counts: DataFrame,
    group_cols: Sequence[str],
    term_col: str = "term",
    limit: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Return each group's most frequent terms with ``rank`` and ``weight`` relative to the top."""
    ranked = top_n_per_group(
        counts, group_cols, [F.desc("occurrences"), term_col], limit
    )
    weight = F.col("occurrences") / F.max("occurrences").over(
        Window.partitionBy(*group_cols)
    )
    return ranked.select(
        *group_cols, term_col, "occurrences", weight.alias("weight"), "rank"
    )


def _looks_plural(lowercase_word: str) -> str:
    return f"({lowercase_word} LIKE '%s' AND {lowercase_word} NOT LIKE '%ss')"


def _drop_last_char_if(word: str, condition: str) -> Column:
    return F.expr(f"if({condition}, left({word}, length({word}) - 1), {word})")


def _singular_form(lowercase_word: str) -> Column:
    return _drop_last_char_if(lowercase_word, _looks_plural(lowercase_word))


def merge_word_variants(counts: DataFrame) -> DataFrame:
    """Merge the case variants of each ``word``, and plurals whose singular occurs in the class.

    Returns the most common spelling as ``term``, with ``occurrences`` and the number of
    ``variants``. Mergeable words share a ``family`` key (lowercased, plural s removed), so a
    single shuffle on that key covers every step.
    """
    is_plural = _looks_plural("lowered")
    has_singular = f"bool_or(NOT {is_plural}) OVER (PARTITION BY label, family)"
    spellings = (
        counts.withColumn("lowered", lower_word("word"))
        .withColumn("family", _singular_form("lowered"))
        .withColumn(
            "term", _drop_last_char_if("word", f"{is_plural} AND {has_singular}")
        )
        .groupBy("label", "family", "term")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("variants"))
    )
    return spellings.groupBy("label", "family").agg(
        F.min(F.struct(-F.col("occurrences"), "term")).term.alias("term"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("variants").alias("variants"),
    )


def _likelihood_ratio(
    pair_count: str, first_count: str, second_count: str, total: str
) -> Column:
    """Compute Dunning's (1993) log-likelihood ratio for a bigram against independence."""

    def log_likelihood(successes: str, trials: str, prob: str) -> str:
        log_p, log_q = (
            f"ln(greatest({x}, {MIN_PROBABILITY}D))" for x in (prob, f"1 - {prob}")
        )
        return f"({successes} * {log_p} + ({trials} - {successes}) * {log_q})"

    samples = (pair_count, first_count), (
        f"({second_count} - {pair_count})",
        f"({total} - {first_count})",
    )
    unpooled = " + ".join(
        log_likelihood(k, n, f"try_divide({k}, {n})") for k, n in samples
    )
    pooled = " + ".join(
        log_likelihood(k, n, f"{second_count} / {total}") for k, n in samples
    )
    return F.expr(
        f"if({total} > greatest({first_count}, {second_count}), 2 * ({unpooled} - ({pooled})), 0)"
    )


def _count_unigrams_and_bigrams(
    documents: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Count ``occurrences`` per ``label`` and ``word``, where ``word`` is a unigram or bigram."""
    successors = (
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, successor)"
    )
    adjacent = documents.withColumn("words", cloud_words("text")).selectExpr(
        "label", successors
    )
    bigram = F.when(
        is_not_stop_word("following", stop_words), F.expr("word || ' ' || successor")
    )
    return (
        _remove_stop_words(adjacent, stop_words)
        .withColumn("following", lower_word("successor"))
        .select("label", F.explode(F.array("word", bigram)).alias("word"))
        .where("word IS NOT NULL")
        .groupBy("label", "word")
        .agg(F.count("*").alias("occurrences"))
    )


class ClassWordCounts:
    """Per-class unigram and bigram counts with variants merged, computed in a single pass."""

    def __init__(self, documents: DataFrame, stop_words: Collection[str]):
        counts = _count_unigrams_and_bigrams(documents, stop_words)
        merged_counts = merge_word_variants(counts).drop("variants")
        is_unigram = "NOT contains(family, ' ')"
        staged = checkpoint_with_metrics(
            merged_counts, word_bytes=total_bytes(merged_counts, is_unigram)
        )
        self.words = staged.frame.where(is_unigram)
        self.pairs = staged.frame.where(f"NOT {is_unigram}")
        self._word_bytes = staged.facts["word_bytes"]

    def collocations(self, threshold: float = PHRASE_THRESHOLD) -> DataFrame:
        """Return bigrams with ``score`` above ``threshold`` and the family keys of both words."""
        first, second = (f"substring_index(family, ' ', {end})" for end in (1, -1))
        scored = self.pairs.withColumns(
            {"first": _singular_form(first), "second": F.expr(second)}
        )
        for word_col in ("first", "second"):
            counts = self.words.select(
                "label",
                F.col("family").alias(word_col),
                F.col("occurrences").alias(f"{word_col}_count"),
            )
            scored = lookup(scored, counts, ["label", word_col], size=self._word_bytes)
        totals = self.words.groupBy("label").agg(F.sum("occurrences").alias("words"))
        counts = "occurrences", "first_count", "second_count", "words"
        return (
            lookup(scored, totals, ["label"], size=self._word_bytes)
            .withColumn("score", _likelihood_ratio(*counts))
            .where(F.col("score") > threshold)
            .drop("first_count", "second_count", "words")
        )

    def profiles(
        self, limit: int = WORD_CLOUD_SIZE, threshold: float = PHRASE_THRESHOLD
    ) -> DataFrame:
        """Return each class's top words and phrases, subtracting phrase counts from both words."""

        def build_entry(family_col: str, term: Column, sign: int) -> Column:
            occurrences = (sign * F.col("occurrences")).alias("occurrences")
            return F.struct(
                F.col(family_col).alias("family"), term.alias("term"), occurrences
            )

        phrase = build_entry("family", F.col("term"), 1)
        deductions = (
            build_entry(word_col, F.lit(None).cast("string"), -1)
            for word_col in ("first", "second")
        )
        entries = F.inline(F.array(phrase, *deductions))
        net_counts = (
            self.words.unionByName(
                self.collocations(threshold).select("label", entries)
            )
            .groupBy("label", "family")
            .agg(F.max("term").alias("term"), F.sum("occurrences").alias("occurrences"))
        )
        return top_terms(
            net_counts.where(F.col("occurrences") > 0), ["label"], limit=limit
        )


def shared_top_words(
    merged_counts: DataFrame, num_classes: int, limit: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the lowercased words that rank in the top ``limit`` of every class."""
    words = merged_counts.select(
        "label", lower_word("term").alias("word"), "occurrences"
    )
    return (
        top_n_per_group(words, ["label"], [F.desc("occurrences"), "word"], limit)
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            F.size(F.collect_set("label")).alias("classes"),
        )
        .where(F.col("classes") == num_classes)
        .drop("classes")
    )


def frequent_words(
    documents: DataFrame, stop_words: Collection[str], min_support: float = 0.002
) -> DataFrame:
    """Find each class's frequent words using a fixed-size frequent-items sketch.

    Returns every word that makes up at least ``min_support`` of its ``class_total``, and none below
    half that fraction. Sketch size is independent of the vocabulary. The error in ``estimate``, as
    a fraction of ``class_total``, is less than a quarter of ``min_support``.
    """
    max_reported = round(2 / min_support)
    max_tracked = round(20 / min_support)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported}) AS top"
    return (
        explode_lowercase_words(documents, ["label"], stop_words)
        .withColumn("shard", F.spark_partition_id() % SKETCH_SHARDS)
        .groupBy("label", "shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        .groupBy("label")
        .agg(F.expr(top_k_expr), F.sum("n").alias("class_total"))
        .select("label", F.inline("top").alias("word", "estimate"), "class_total")
        .where(F.col("estimate") >= 0.75 * min_support * F.col("class_total"))
    )


def distinctive_terms(sets: DataFrame, limit: int = 50) -> DataFrame:
    """Rank each class's over-represented terms by chi-square, given labelled sets of ``terms``."""
    # Append a null term to each document so that the same aggregation also yields the class sizes.
    exploded = sets.select(
        "label", F.explode(F.array_append("terms", None)).alias("term")
    )
    counts = exploded.groupBy("label", "term").agg(F.count("*").alias("documents"))
    corpus_doc_freq = F.sum("documents").over(Window.partitionBy("term"))
    counts = checkpoint(counts.withColumn("holders", corpus_doc_freq))
    class_sizes = counts.where(F.col("term").isNull()).select(
        "label",
        F.col("documents").alias("class_size"),
        F.col("holders").alias("corpus_size"),
    )
    observed, doc_freq, class_size, corpus_size = (
        F.col(name).cast("double")
        for name in ("documents", "holders", "class_size", "corpus_size")
    )
    excess = observed * corpus_size - doc_freq * class_size
    marginal_product = (
        doc_freq * (corpus_size - doc_freq) * class_size * (corpus_size - class_size)
    )
    scored = (
        lookup(counts.where(F.col("term").isNotNull()), class_sizes, ["label"])
        .where(excess > 0)
        .select(
            "label",
            "term",
            "documents",
            (corpus_size * excess * excess / marginal_product).alias("score"),
        )
    )
    return top_n_per_group(
        scored, ["label"], [F.round("score", 6).desc(), "term"], limit
    )
