"""Test URL rules on fixed examples and the URL model by held-out accuracy on synthetic URLs."""

import math
import random
import re

import pytest

from termwarp.llm.queries import URL_RULES
from termwarp.llm.url_filter import (
    UrlRule,
    UrlModel,
    predict_out_of_fold,
    classify_urls,
)
from tests.llm.made_up import table
from tests.support import assert_rows_equal, get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/es/" + "é" * 100_000
    cases = [
        (
            "https://A.Example.ORG/es/X?a#b",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/fr/\nline://org/", "com", "/fr/\nline://org/", "com/fr/", "allow"),
        ("http://É.com/FR/", "É.com", "/FR/", None, "block"),
        ("http://example.org?/es/", "example.org", "", None, "block"),
        ("http://example.org:80/", "example.org:80", "/", None, "block"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        *((url, "", "", None, "block") for url in (None, "", "example.org/", "://")),
    ]
    ids = [*range(len(cases) - 2), 0, None]
    pages_df = table(
        spark, [(page_id, case[0]) for page_id, case in zip(ids, cases)], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, URL_RULES, UrlModel(1.0, [0.0]))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(classified_df))
    assert_rows_equal(
        classified_df.drop("block_chance"),
        [(page_id, *case[1:]) for page_id, case in zip(ids, cases)],
    )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "test", "/en")]
    pages_df = table(spark, [(1, "http://a.test/en")], PAGES_SCHEMA)
    model = UrlModel(0.0, [0.0])
    for ordered_rules in (rules, rules[::-1]):
        assert (
            classify_urls(pages_df, ordered_rules, model).first().verdict
            == ordered_rules[0].verdict
        )


def test_probabilities_match_reference_sum_over_ngram_buckets(spark):
    def extract_ngrams(field, text):
        padded = f"^{text}$"
        return {
            (field, padded[i : i + n])
            for n in (3, 4, 5)
            for i in range(len(padded) - n + 1)
        }

    urls = [("a.test", "/a.test/aaaaaa"), ("é漢.test", ""), ("", "/\n"), ("", "")]
    urls += [("i😀😀.test", "/😀/𝒜b")]
    ngram_sets = [
        extract_ngrams("host", host) | extract_ngrams("path", path)
        for host, path in urls
    ]
    hashed_df = spark.createDataFrame(set().union(*ngram_sets)).selectExpr(
        "struct(*)", "hash(*)"
    )
    buckets = {
        tuple(ngram): hash_value % 50 for ngram, hash_value in hashed_df.collect()
    }
    model = UrlModel(0.3, [math.sin(i) for i in range(50)])
    logits = [
        0.3 + sum(map(math.sin, set(map(buckets.get, ngrams)))) for ngrams in ngram_sets
    ]
    pages_df = table(
        spark, [(i, "x://" + "".join(url)) for i, url in enumerate(urls)], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, [], model).select("page_id", "block_chance")
    assert_rows_equal(
        classified_df,
        [(i, 1 / (1 + math.exp(-logit))) for i, logit in enumerate(logits)],
    )


def test_model_generalizes_to_unseen_hosts(spark):
    rng, rows = random.Random(0), []
    for i in range(900):
        topic = rng.choice(
            ["casino", "pills", "poker"] if i % 3 else ["news", "wiki", "docs"]
        )
        name = "".join(rng.choices("abcdefghij", k=7))
        url = rng.choice(
            [f"https://{topic}-{name}.test/", f"http://{name}.test/{topic}/{i}"]
        )
        rows.append((i, url, i % 3 > 0))
    rows_with_nulls = [(900, None, False), (901, "https://casino.test/", None)]
    labelled_df = table(
        spark, rows[:600] + rows_with_nulls, f"{PAGES_SCHEMA}, blocked boolean"
    )
    model = UrlModel.fit(labelled_df, max_examples=400)
    predictions = classify_urls(
        table(spark, [row[:2] for row in rows[600:]], PAGES_SCHEMA), [], model
    ).collect()
    assert (
        sum((row.verdict == "block") == rows[row.page_id][2] for row in predictions)
        >= 295
    )


def test_out_of_fold_predictions_learn_topics_without_host_leakage(spark):
    rng, rows = random.Random(1), []
    for i in range(240):
        blocked, name = i % 2 == 1, "".join(rng.choices("bdfghjklmpqrtuvxyz", k=8))
        topic = "site" if i < 120 else "casino" if blocked else "news"
        rows += [(f"https://{topic}-{name}.test/{page}", blocked) for page in range(5)]
    labelled_df = table(spark, rows, "url string, blocked boolean")
    predictions = predict_out_of_fold(labelled_df, folds=2, buckets=4096).collect()
    assert sorted((row.url, row.blocked) for row in predictions) == sorted(rows)
    correct_hosts = [
        row.host for row in predictions if (row.block_chance > 0.5) == row.blocked
    ]
    correct_without_topic = sum(host.startswith("site-") for host in correct_hosts)
    assert (
        len(correct_hosts) - correct_without_topic >= 0.98 * 600
        and correct_without_topic <= 0.65 * 600
    )


def test_out_of_fold_predictions_handle_edge_cases(spark):
    urls = [
        None,
        "",
        "http://a.test/",
        "http://a.test/",
        "http://a.test/" + "é" * 50_000,
    ]
    rows = [(url, False, "clash") for url in urls] + [("http://b.test/", None, "clash")]
    labelled_df = table(spark, rows, "url string, blocked boolean, host string")
    scored_df = predict_out_of_fold(labelled_df, folds=2).selectExpr(
        "url", "host", "block_chance < 0.5"
    )
    assert_rows_equal(scored_df, [(url, "a.test" if url else "", True) for url in urls])
    assert predict_out_of_fold(labelled_df.limit(0), folds=2).collect() == []
    with pytest.raises(ValueError):
        predict_out_of_fold(labelled_df, folds=1)


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    rows = [("http://a.test/", label) for label in labels]
    model = UrlModel.fit(table(spark, rows, "url string, blocked boolean"))
    assert (
        classify_urls(table(spark, [(1, "http://b/")], PAGES_SCHEMA), [], model)
        .first()
        .verdict
        == verdict
    )
