"""Synthetic test data and pure-Python reference helpers for checking results."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row block train score rank key keep digest copies rate place piece length start host path"
    " rule verdict payload record_id id vector width shard matches domain n_tokens kept"
    " word first test_0 prefix term uses fingerprint component"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_text(seed, num_words, language="en", vocabulary=400):
    """Generate synthetic words with Zipf-like frequencies, each prefixed with the language code."""
    ranks = range(1, vocabulary + 1)
    sampled_ranks = random.Random(seed).choices(
        ranks, [1 / (rank + 3) for rank in ranks], k=num_words
    )
    return " ".join(f"{language}{rank}" for rank in sampled_ranks)


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(30)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Two  words",
    "ÉCOLE école no\u00a0break \x1c kept \x00 nul 😀😀 漢字",
    "x" * 5000,
    "echo " * 300,
    generate_text("long", 30_000),
]


def table(spark, rows, schema):
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, texts):
    return table(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
