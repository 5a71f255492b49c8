"""Test the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termwarp.llm import queries, sql, url_filter
from termwarp.llm.frames import written
from tests.llm import test_simhash
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    words_of,
)
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_packing import check_layout, build_tokenizers
from tests.llm.test_quality import LABELS_SCHEMA
from tests.llm.test_vector_search import (
    VECTORS_SCHEMA,
    brute_force_search,
    cosine,
    product,
    recall,
)
from tests.llm.test_warc import PAGES_SCHEMA
from tests.support import assert_rows_equal

_RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint"
EXPECTED_SCHEMAS = {
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string,"
    " record_type string, refers_to bigint, url string, status string",
    queries.trigram_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double",
    queries.document_licenses: "doc_id bigint, license string, dice double,"
    " matches array<struct<license:string,dice:double,passage:string>>",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint,"
    " doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.similar_documents: "doc_id bigint, n_shingles bigint, component_id bigint,"
    " n_links bigint",
    queries.mixture_rates: "doc_id bigint, source string, n_tokens bigint, domain string,"
    " posteriors array<double>, rate double, copies bigint",
    queries.nearest_embeddings: f"{_RANKED_SCHEMA}, score double",
    queries.highest_inner_products: f"{_RANKED_SCHEMA}, score bigint",
    queries.quality_selection: "doc_id bigint, log_weight double, key double, rank bigint,"
    " keep boolean",
    queries.filter_interactions: "part string, filter_order string, step int, kept bigint,"
    " removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint,"
    " shapley bigint, filter string",
    queries.source_divergences: "lang string, source string, part string, item string,"
    " value bigint, rank int",
    queries.fingerprint_groups: "doc_id bigint, fingerprint string, component_id bigint",
}


def _write_tables(spark, data_dir, document_rows=()):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "embeddings": VECTORS_SCHEMA,
    }
    for name, schema in schemas.items():
        rows = list(document_rows) if name == "documents" else []
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def _run_all_queries(spark, data_dir):
    def run_query(query):
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
        return result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def result(spark, sample):
    return _run_all_queries(spark, sample.path)


@pytest.fixture(scope="module")
def column(sample):
    """Return a function that reads a sample table column as a dict keyed by the first (ID) column."""

    def read_column(table_name, column_name):
        arrow_table = pq.read_table(f"{sample.path}/{table_name}.parquet")
        return dict(
            zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist())
        )

    return read_column


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS_SQL),
        (queries.highest_inner_products, sql.TOP_INNER_PRODUCTS_SQL),
        (queries.filter_interactions, sql.FILTER_INTERACTIONS_SQL),
        (queries.source_divergences, sql.SOURCE_DIVERGENCES_SQL),
    ],
    ids=["archives", "similar", "products", "filters", "sources"],
)
def test_query_matches_reference_sql(result, sample, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "pages", "embeddings"):
            conn.read_parquet(f"{sample.path}/{name}.parquet").create_view(name)
        assert_rows_equal(result(query), conn.sql(statement).fetchall())


def test_trigram_scores(result, column):
    texts = column("documents", "text")
    rows = result(queries.trigram_scores)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, doc_id in held_out_ids) for doc_id in texts],
    )
    for row in rows:
        reference_model.check(row, texts[row.doc_id])
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.9 * len(
        held_out_ids
    )


def test_document_licenses(result, column):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    texts = column("documents", "text")
    rows = result(queries.document_licenses)
    assert len(rows) == len(texts) and {row.license for row in rows} == {
        None,
        *license_by_notice.values(),
    }
    for row in rows:
        expected = {
            license_by_notice[line]
            for line in texts[row.doc_id].split("\n")
            if line in license_by_notice
        }
        assert expected <= {match.license for match in row.matches}
        assert not row.license or re.search("[Ll]icense|rights", texts[row.doc_id])


def _check_pieces(pieces, texts):
    encode, _ = build_tokenizers()
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in texts.items()
    }
    assert {p.doc_id: p.doc_tokens for p in pieces} == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = check_layout(pieces, 1024)
    assert len(sequence_lengths) <= 1.002 * sum(sequence_lengths) / 1024 + 1


def test_packed_pieces(result, column):
    _check_pieces(result(queries.packed_pieces), column("documents", "text"))


def test_url_classifier_learns_rule_based_labels(spark, sample):
    pages_df = spark.read.parquet(f"{sample.path}/pages.parquet")
    labeled_df = url_filter.label_by_rules(pages_df, queries.URL_RULES)
    rows = queries.classify_pages(pages_df, labeled_df).collect()
    assert len(rows) == pages_df.count()
    assert (
        queries.classify_pages(pages_df.limit(0), labeled_df.limit(0)).collect() == []
    )
    agrees_with_rule = [
        (row.block_chance > 0.5) == (row.verdict == "block") for row in rows if row.rule
    ]
    assert np.mean(agrees_with_rule) > 0.95


def test_similar_documents(result, column):
    expected = reference_groups(column("documents", "text"), 4, 0.85)
    assert_rows_equal(result(queries.similar_documents), expected)


def test_fingerprint_groups(result, column):
    expected = test_simhash.plain_groups(column("documents", "text").items(), 4, 4)
    assert_rows_equal(
        result(queries.fingerprint_groups),
        [(a, f"{b:016x}", c) for a, b, c in expected],
    )


def test_mixture_rates(result, column):
    rows = result(queries.mixture_rates)
    texts = column("documents", "text")
    assert_rows_equal(
        [row[:3:2] for row in rows],
        [(doc_id, len(words_of(t))) for doc_id, t in texts.items()],
    )
    domain_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rows
    )
    domain_shares = domain_tokens / sum(row.n_tokens for row in rows)
    assert domain_shares == pytest.approx(
        list(queries.LANGUAGE_WEIGHTS.values()), rel=0.005
    )


def test_vector_searches(result, column):
    vectors = column("embeddings", "embedding").items()
    query_vectors = [row for row in vectors if row[0] % 50 == 0]
    assert_rows_equal(
        result(queries.highest_inner_products),
        brute_force_search(vectors, query_vectors, product),
    )
    assert (
        recall(
            result(queries.nearest_embeddings),
            brute_force_search(vectors, query_vectors, cosine),
        )
        >= 0.95
    )


def test_quality_selection(result, column):
    keep_by_id = {row.doc_id: row.keep for row in result(queries.quality_selection)}
    confusion_matrix = Counter(
        (label, keep_by_id[doc_id])
        for doc_id, label in column("labels", "quality").items()
    )
    assert keep_by_id.keys() == column("documents", "text").keys()
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_each_pipeline_stage_transforms_its_input(spark, sample, column):
    docs = spark.read.parquet(f"{sample.path}/documents.parquet")
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == docs.dtypes
        outputs.append(written(stage(spark, outputs[-1], sample.path)))
    raw, filtered, deduplicated, mixed = (
        dict(df["doc_id", "text"].collect()) for df in outputs[:4]
    )
    assert raw.items() > filtered.items() > deduplicated.items() > mixed.items()
    assert set(deduplicated) == {row[2] for row in reference_groups(filtered, 5, 0.8)}
    budgeted_df = corpus_pipeline.mix_sources(spark, outputs[2], sample.path, size=0.4)
    corpora = (
        deduplicated.values(),
        mixed.values(),
        [row.text for row in budgeted_df.collect()],
    )
    input_tokens, mixed_tokens, budgeted_tokens = (
        sum(len(words_of(text)) for text in texts) for texts in corpora
    )
    assert (
        budgeted_tokens / input_tokens == pytest.approx(0.4, abs=0.07)
        and mixed_tokens / input_tokens > 0.6
    )
    _check_pieces(outputs[-1].collect(), mixed)


def test_pipeline_handles_edge_case_documents(spark, tmp_path):
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [(i, generate_text(i, 50), "en", f"s{i % 3}") for i in range(100, 130)] * 2
    data_dir = _write_tables(spark, tmp_path, [*rows, (None, "nameless", "en", "s0")])
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    texts = {
        doc_id: text
        for doc_id, text, *_ in rows
        if doc_id in {piece.doc_id for piece in pieces}
    }
    assert len(texts) > 10 and all(map(words_of, texts.values()))
    _check_pieces(pieces, texts)


def test_empty_tables_return_no_rows(spark, tmp_path):
    data_dir = _write_tables(spark, tmp_path)
    assert list(map(_run_all_queries(spark, data_dir), EXPECTED_SCHEMAS)) == [[]] * len(
        EXPECTED_SCHEMAS
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
