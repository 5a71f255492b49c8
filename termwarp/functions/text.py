"""Normalize and tokenize text with built-in expressions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokenization follows Penn Treebank conventions: punctuation and clitics are separate tokens.
_MULTI_CHAR_PUNCTUATION = ("...", "--")
_PUNCTUATION = r"""[()\[\]{}<>"`“”‘’«»;@#$%&?!*]|[,:](?![0-9])"""
_CLITIC = r"(?:n't|'s|'m|'d|'ll|'re|'ve)"
_TOKEN_BOUNDARY = rf"(?:\s|\z|{_PUNCTUATION})"
_TOKEN_PATTERNS = (
    # Fast path for plain words, periods and commas, which the slower patterns below also match.
    r"""[a-z]+(?=[.,]?[ \n!?")<])|[.,](?= )""",
    _PUNCTUATION,
    # A leading apostrophe.
    rf"'(?<=(?:\A|\s|{_PUNCTUATION})')",
    # A token up to any trailing clitic, period or apostrophe. The only letter these can start
    # with is n, so a cheap negative lookahead rules out most positions.
    rf"[^\s.]+?(?![a-mo-z])(?={_CLITIC}?\.?'?{_TOKEN_BOUNDARY})",
    # As above, for tokens with an internal period. A trailing period stays attached.
    rf"\S+?(?={_CLITIC}?'?{_TOKEN_BOUNDARY})",
)
_TOKEN = f"(?U)({'|'.join(_TOKEN_PATTERNS)}) *"

_TERM = r"[\p{L}\p{N}]{2,}"

# Word cloud words may contain apostrophes. The capture group excludes a trailing 's, and numbers
# are matched but not captured.
_LETTER = r"[a-z\p{L}\p{N}_]"
_WORD_END = r"(?![\p{L}\p{N}_'])"
_NUMBER = rf"\p{{Nd}}++(?:'[sS])?{_WORD_END}"
_WORD = rf"({_LETTER}++(?:'(?![sS]{_WORD_END}){_LETTER}*+)*+)(?:'[sS])?"


def concat_text(*cols: Column | str, separator: str = "") -> Column:
    """Concatenate text columns, skipping nulls. Without a separator, adjacent words are merged."""
    return F.concat_ws(separator, *cols)


def strip_digits(text: Column | str) -> Column:
    """Remove all Unicode decimal digits, including those inside words."""
    return F.regexp_replace(text, r"\p{Nd}", "")


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Without the collation, Spark would use the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def lower_word(word: Column | str) -> Column:
    """Apply :func:`lower_case` to a column of single words, with a fast path for ASCII."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        lower_case(word)
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def normalize(text: Column | str) -> Column:
    """Remove digits, lowercase the text and collapse whitespace."""
    return collapse_whitespace(lower_case(strip_digits(text)))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def tokenize(text: Column) -> Column:
    """Tokenize lowercase text in order: ``isn't well-made!`` gives is, n't, well-made, !

    Brackets, quotes and similar punctuation become separate tokens, as do commas and colons not
    followed by a digit. Internal hyphens and slashes are preserved. Null yields an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    for mark in _MULTI_CHAR_PUNCTUATION:
        text = F.replace(text, F.lit(mark), F.lit(f" {mark} "))
    return F.regexp_extract_all(text, F.lit(_TOKEN), 1)


def drop_short_tokens(tokens: Column | str, min_length: int = 3) -> Column:
    """Keep the tokens that have at least ``min_length`` characters."""
    return F.filter(tokens, lambda token: F.length(token) >= min_length)


def _not_in_sql(column: str, words: Collection[str]) -> str:
    """Build a SQL ``NOT IN`` predicate, since ``Column.isin`` makes one JVM call per word.

    Non-alphanumeric words are hex-encoded to avoid escaping.
    """
    literals = ", ".join(
        f"'{word}'" if word.isalnum() else f"string(X'{word.encode().hex()}')"
        for word in sorted(words)
    )
    return f"{column} NOT IN ({literals})" if words else f"{column} IS NOT NULL"


def is_not_stop_word(column: str, stop_words: Collection[str]) -> Column:
    """Return whether the word in ``column`` is not in ``stop_words``."""
    return F.expr(_not_in_sql(column, stop_words))


def remove_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates among the remaining tokens."""
    return F.call_function(
        "filter", tokens, F.expr(f"token -> {_not_in_sql('token', stop_words)}")
    )


def strip_punctuation(tokens: Column | str) -> Column:
    """Remove the 32 ASCII punctuation characters from each token. Tokens may become empty."""
    return F.transform(tokens, without_punctuation)


def without_punctuation(token: Column | str) -> Column:
    """Remove ASCII punctuation from a single token: ``well-made`` becomes ``wellmade``."""
    return F.regexp_replace(token, r"\p{Punct}", "")


def extract_terms(stems: Column | str) -> Column:
    """Extract runs of two or more alphanumeric characters from the stems, in order."""
    return F.regexp_extract_all(F.array_join(stems, " "), F.lit(_TERM), 0)


def cloud_words(text: Column | str) -> Column:
    """Extract words for a word cloud, preserving case and dropping numbers and trailing 's."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(f"{_NUMBER}|{_WORD}"), 1), ""
    )
