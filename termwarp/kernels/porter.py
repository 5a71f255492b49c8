"""Porter stemmer, following M. F. Porter (1980), "An algorithm for suffix stripping"."""

from __future__ import annotations

# The paper's rules for steps 1a, 2, 3 and 4, each mapping a suffix to its replacement.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _shape(word: str) -> str:
    """Map vowels to ``v`` and all other characters to ``c``; y is a vowel after a consonant."""
    pattern, kind = "", "v"
    for letter in word:
        kind = "v" if letter in "aeiou" or (letter == "y" and kind == "c") else "c"
        pattern += kind
    return pattern


def _measure(word: str) -> int:
    return _shape(word).count("vc")


def _is_short_syllable(word: str) -> bool:
    pattern = _shape(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _make_suffix_step(rules: dict[str, str], min_measure: int):
    """Build a step that replaces the longest matching suffix if the stem meets ``min_measure``."""
    suffixes = tuple(sorted(rules, key=len, reverse=True))

    def replace_suffix(word: str) -> str:
        suffix = next(filter(word.endswith, suffixes))
        stem = word[: -len(suffix)]
        if suffix == "ion" and not stem.endswith(("s", "t")):
            return word
        if min_measure and _measure(stem) < min_measure:
            return word
        return stem + rules[suffix]

    return suffixes, replace_suffix


def _drop_inflection(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = word[:-2] if word.endswith("ed") else word[:-3]
    pattern = _shape(stem)
    if "v" not in pattern:
        return word
    if stem[-2:] == stem[-1] * 2 and pattern[-1] == "c" and stem[-1] not in "lsz":
        return stem[:-1]
    return (
        stem + "e"
        if stem.endswith(("at", "bl", "iz")) or _is_short_syllable(stem)
        else stem
    )


def _replace_final_y(word: str) -> str:
    return word[:-1] + "i" if "v" in _shape(word[:-1]) else word


def _drop_e(word: str) -> str:
    stem = word[:-1]
    return stem if _measure(stem) and not _is_short_syllable(stem) else word


def _drop_double_l(word: str) -> str:
    return word[:-1] if _measure(word) > 1 else word


_STEPS = (
    _make_suffix_step(PLURALS, 0),
    (("ed", "ing"), _drop_inflection),
    ("y", _replace_final_y),
    _make_suffix_step(DOUBLE_SUFFIXES, 1),
    _make_suffix_step(DERIVED_SUFFIXES, 1),
    _make_suffix_step(FINAL_SUFFIXES, 2),
    ("e", _drop_e),
    ("ll", _drop_double_l),
)


def stem_word(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two characters are unchanged."""
    if len(word) > 2:
        for suffixes, step in _STEPS:
            if word.endswith(suffixes):
                word = step(word)
    return word
