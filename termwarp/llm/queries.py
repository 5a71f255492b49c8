"""Predefined queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.llm import (
    divergence,
    filter_audit,
    graph_search,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    packing,
    pivot_search,
    quality,
    simhash,
    url_filter,
    warc,
)
from termwarp.plans.staging import new_scratch_path
from termwarp.sources.tables import read_table

URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every page through WARC archives with 16 KiB segments and revisit records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, warc.ArchiveLayout(16 << 10)
    )
    return warc.build_page_index(spark, archive_dir)


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on an 80% split."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, data_dir, "documents")
    return language_model.fit_and_score(docs, train=~fold.eqNullSafe(1))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching passages."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    chunks_df = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return with_checksums(chunks_df).drop("ids")


def classify_pages(pages: DataFrame, train_df: DataFrame) -> DataFrame:
    """Allow or block each page by rule, falling back to a model fit on ``url``, ``blocked`` rows."""
    return url_filter.classify_urls(pages, URL_RULES, url_filter.UrlModel.fit(train_df))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(docs, width=4, threshold=0.85).drop(
        "n_rows"
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling rates that rebalance languages and sources at equal corpus size."""
    return fit_balanced_mixture(
        read_table(spark, data_dir, "documents"), size=1.0, max_rate=4.0
    ).rates


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by cosine of every 50th vector, using graph search."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = graph_search.build_graphs(vectors)
    return graph_search.search_graphs(index, vectors.where("vec_id % 50 = 0"), k=5)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five inner products for every 50th vector, quantized in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = pivot_search.build_pivot_tables(vectors)
    return pivot_search.top_inner_products(index, vectors.where("vec_id % 50 = 0"), k=5)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against those labelled good, and its keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.resample_by_quality(docs, labels)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters, A to E, remove per language in all 120 orderings."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    text = F.col("text")
    filters = {
        "A": filter_audit.is_too_short(text, least_words=100),
        "B": filter_audit.is_too_repetitive(text, distinct_percent=80),
        "C": filter_audit.has_excess_uppercase(text, capitals_percent=10),
        "D": text.rlike("[#$%&*|]"),
        "E": filter_audit.DuplicateFilter(text),
    }
    label_flags_df = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    report = filter_audit.audit_filters(docs, filters, F.col("lang"), label_flags_df)
    return report.withColumn("filter_order", F.array_join("filter_order", ""))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise source divergence per language and each source's top 50 overused terms."""
    report = divergence.source_divergence(
        read_table(spark, data_dir, "documents"), within="lang"
    )
    return report.toDF("lang", "source", "part", "item", "value", "rank")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its cluster at Hamming radius 4."""
    clusters_df = simhash.cluster_by_simhash(
        read_table(spark, data_dir, "documents"), width=4, radius=4
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fit_balanced_mixture(
    docs: DataFrame, size: float | None, max_rate: float
) -> mixing.Mixture:
    """Fit a mixture targeting ``LANGUAGE_WEIGHTS``, weighting sources by the square root of size.

    The ``lang`` column is only used to train the classifier, because many texts contain passages
    in other languages.
    """
    train_df = docs.select("text", F.col("lang").alias("domain"))
    classifier = mixing.DomainClassifier.fit(train_df, list(LANGUAGE_WEIGHTS))
    targets = mixing.MixtureTargets(
        LANGUAGE_WEIGHTS, mixing.tempered_source_weights(docs), size, max_rate
    )
    return mixing.fit_mixture(docs, classifier, targets)


def with_checksums(chunks_df: DataFrame) -> DataFrame:
    """Return the packed chunks with a CRC-32 checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
