"""Tests for text expressions, using known examples and random strings of edge-case fragments."""

import random

import pytest
from pyspark.sql import functions as F

from termwarp.functions.text import cloud_words, concat_text, lower_word, normalize
from termwarp.operators.cleaning import REVIEW_CLEANER, news_cleaner
from tests.plain import text
from tests.support import collect_rows

TEXT_FRAGMENTS = [
    *"aZsSn1٣_'''..--,: \n\xa0\x85\x1f(\"’!/é𝔸😀",
    "n't",
    "'s",
    "'ll",
    "...",
    "word",
    "\u0301",
]


def evaluate(spark, texts, *columns):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return collect_rows(df.select(*columns))


def test_random_strings_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(30_000)
    ]
    reference_funcs = text.tokenize, text.review_terms, text.cloud_words, text.normalize
    spark_funcs = REVIEW_CLEANER.tokens, REVIEW_CLEANER.terms, cloud_words, normalize
    for value, row in zip(
        texts, evaluate(spark, texts, *(func("text") for func in spark_funcs))
    ):
        assert row == tuple(func(value) for func in reference_funcs), repr(value)


@pytest.mark.parametrize(
    "given, news, review",
    [
        ("The 3 cats   were RUNNING!", "cat run", "the cat were run"),
        ("It isn't well-made", "nt wellmad", "it is nt wellmad"),
        ("A 10/10 movie...<br />", "movi", "1010 movi br"),
        (None, "", ""),
    ],
)
def test_cleaners_return_expected_terms(spark, given, news, review):
    cleaners = news_cleaner({"the", "were"}), REVIEW_CLEANER
    actual = evaluate(spark, [given], *(cleaner.terms("text") for cleaner in cleaners))
    assert actual == [(news.split(), review.split())]


def test_very_long_tokens_are_not_split(spark):
    texts = ["a" * 200_000, "a'" * 100_000 + "a", "1,2." * 50_000]
    rows = evaluate(spark, texts, REVIEW_CLEANER.tokens("text"), cloud_words("text"))
    assert rows == [([value], text.cloud_words(value)) for value in texts]


def test_concat_text_uses_no_separator_by_default(spark):
    parts = "text", F.lit(None), F.lit("Stocks rose")
    concatenated = concat_text(*parts), concat_text(*parts, separator=" ")
    actual = evaluate(spark, ["Markets rally"], *concatenated)
    assert actual == [("Markets rallyStocks rose", "Markets rally Stocks rose")]


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale_class.getDefault()
    df = spark.createDataFrame([("TITLE",), ("IÉ",), ("İΟΣ",)], "text string")
    lowercased_df = df.select(lower_word("text"), normalize("text"))
    expected = lowercased_df.collect()
    locale_class.setDefault(locale_class("tr"))
    try:
        assert (
            lowercased_df.collect()
            == expected
            == [(t.lower(),) * 2 for t, in df.collect()]
        )
    finally:
        locale_class.setDefault(original_locale)
