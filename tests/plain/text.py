"""Character-level reference implementations of tokenization, stemming and word cloud extraction."""

import math
import string
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, pairwise

PUNCTUATION_MARKS = '()[]{}<>"`“”‘’«»;@#$%&?!*'
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")
# Words excluded from word clouds in addition to the stop word list.
EXTRA_CLOUD_STOP_WORDS = set(
    "said one two u also say would year may even well however says still".split()
)

# Rules for steps 2, 3 and 4 of the Porter stemmer, as suffix:replacement.
STEP_2_RULES = (
    "ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e "
    "ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous "
    "aliti:al iviti:ive biliti:ble"
)
STEP_3_RULES = "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"
STEP_4_RULES = (
    "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous: "
    "ive: ize:"
)


def split_on_whitespace(text):
    def is_space(char):
        return char.isspace() and char not in "\x1c\x1d\x1e\x1f"

    return ["".join(run) for is_blank, run in groupby(text, is_space) if not is_blank]


def remove_digits(text):
    return "".join(char for char in text if not char.isdecimal())


def normalize(text):
    return " ".join(split_on_whitespace(remove_digits(text).lower()))


def tokenize_chunk(chunk):
    prefixes, suffixes = [], []
    if chunk[0] == "'" and len(chunk) > 1:
        prefixes, chunk = ["'"], chunk[1:]
    if chunk[-1] == "'" and len(chunk) > 1:
        suffixes, chunk = ["'"], chunk[:-1]
    if chunk[-1] == "." and chunk.count(".") == 1 and len(chunk) > 1:
        suffixes, chunk = [".", *suffixes], chunk[:-1]
    for clitic in CLITICS:
        if chunk.endswith(clitic) and chunk != clitic:
            suffixes = [clitic, *suffixes]
            chunk = chunk[: -len(clitic)]
            break
    return [*prefixes, chunk, *suffixes]


def tokenize(text):
    text, tokens, buffer, pos = text.lower(), [], "", 0

    def tokenize_buffer():
        return [
            token
            for chunk in split_on_whitespace(buffer)
            for token in tokenize_chunk(chunk)
        ]

    while pos < len(text):
        mark = next(
            (symbol for symbol in ("...", "--") if text.startswith(symbol, pos)), None
        )
        digit_follows = pos + 1 < len(text) and text[pos + 1] in string.digits
        if text[pos] in PUNCTUATION_MARKS or (text[pos] in ",:" and not digit_follows):
            mark = text[pos]
        if mark:
            tokens += [*tokenize_buffer(), mark]
            buffer, pos = "", pos + len(mark)
        else:
            buffer, pos = buffer + text[pos], pos + 1
    return tokens + tokenize_buffer()


def is_consonant(word, index):
    if word[index] == "y":
        return index == 0 or not is_consonant(word, index - 1)
    return word[index] not in "aeiou"


def measure(word):
    return sum(
        is_consonant(word, i) and not is_consonant(word, i - 1)
        for i in range(1, len(word))
    )


def has_vowel(word):
    return not all(is_consonant(word, i) for i in range(len(word)))


def ends_cvc(word):
    consonant_flags = [is_consonant(word, i) for i in range(len(word))]
    return consonant_flags[-3:] == [True, False, True] and word[-1] not in "wxy"


def replace_longest_suffix(word, rules, condition):
    matching_rules = [
        rule.split(":") for rule in rules.split() if word.endswith(rule.split(":")[0])
    ]
    if not matching_rules:
        return word
    suffix, replacement = max(matching_rules, key=lambda rule: len(rule[0]))
    base = word[: -len(suffix)]
    return base + replacement if condition(base, suffix) else word


@cache
def stem(word):
    if len(word) < 3:
        return word
    word = replace_longest_suffix(word, "sses:ss ies:i ss:ss s:", lambda *_: True)
    if word.endswith("eed"):
        word = replace_longest_suffix(word, "eed:ee", lambda base, _: measure(base) > 0)
    elif (
        stripped := replace_longest_suffix(
            word, "ed: ing:", lambda base, _: has_vowel(base)
        )
    ) != word:
        word = stripped
        if word[-2:] in ("at", "bl", "iz"):
            word += "e"
        elif (
            len(word) > 1 and word[-1] == word[-2] and is_consonant(word, len(word) - 1)
        ):
            word = word if word[-1] in "lsz" else word[:-1]
        elif measure(word) == 1 and ends_cvc(word):
            word += "e"
    word = replace_longest_suffix(word, "y:i", lambda base, _: has_vowel(base))
    word = replace_longest_suffix(word, STEP_2_RULES, lambda base, _: measure(base) > 0)
    word = replace_longest_suffix(word, STEP_3_RULES, lambda base, _: measure(base) > 0)
    word = replace_longest_suffix(
        word,
        STEP_4_RULES,
        lambda base, suffix: measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    word = replace_longest_suffix(
        word,
        "e:",
        lambda base, _: measure(base) > 1
        or (measure(base) == 1 and not ends_cvc(base)),
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def remove_punctuation(token):
    return "".join(char for char in token if char not in string.punctuation)


def is_alphanumeric(char):
    return unicodedata.category(char)[0] in "LN"


@cache
def token_terms(token):
    runs = [
        "".join(run)
        for is_alnum, run in groupby(stem(remove_punctuation(token)), is_alphanumeric)
        if is_alnum
    ]
    return [run for run in runs if len(run) > 1]


@cache
def review_terms(text):
    return [term for token in tokenize(text) for term in token_terms(token)]


@cache
def news_terms(text, stop_words):
    filtered_tokens = [
        t for t in tokenize(normalize(text)) if len(t) > 2 and t not in stop_words
    ]
    return [term for token in filtered_tokens for term in token_terms(token)]


@cache
def cloud_words(text):
    runs = groupby(text, lambda char: is_alphanumeric(char) or char in "_'")
    words = ["".join(run).lstrip("'") for is_word, run in runs if is_word]
    words = [word[:-2] if word.endswith(("'s", "'S")) else word for word in words]
    return [word for word in words if word and not word.isdecimal()]


def extract_non_stop_words(text, stop_words):
    return [word for word in cloud_words(text) if word.lower() not in stop_words]


def fold(counts):
    """Merge case and plural variants into {term: (occurrences, variants)} and {lowercase word: term}."""
    lowercase_words = {word.lower() for word in counts}
    spellings = defaultdict(Counter)
    variants = defaultdict(list)
    for word, count in counts.items():
        key, spelling = word.lower(), word
        if key.endswith("s") and not key.endswith("ss") and key[:-1] in lowercase_words:
            key, spelling = key[:-1], word[:-1]
        spellings[key][spelling] += count
        variants[key].append(word.lower())
    term_stats, word_to_term = {}, {}
    for key, spelling_counts in spellings.items():
        term = rank_by_count(spelling_counts)[0][0]
        term_stats[term] = (spelling_counts.total(), len(variants[key]))
        word_to_term.update(dict.fromkeys(variants[key], term))
    return term_stats, word_to_term


def rank_by_count(counts):
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))


def build_word_cloud(counts, limit=200):
    """Return (term, occurrences, weight, rank) for the most frequent terms."""
    top_terms = rank_by_count(+Counter(counts))[:limit]
    return [
        (term, n, n / top_terms[0][1], rank)
        for rank, (term, n) in enumerate(top_terms, 1)
    ]


def collocation_score(k, a, b, n):
    def log_likelihood(successes, trials, p):
        return successes * math.log(max(p, 1e-10)) + (trials - successes) * math.log(
            max(1 - p, 1e-10)
        )

    if n <= a or n <= b:
        return 0
    alternative_ll = log_likelihood(k, a, k / a) + log_likelihood(
        b - k, n - a, (b - k) / (n - a)
    )
    return 2 * (
        alternative_ll
        - log_likelihood(k, a, b / n)
        - log_likelihood(b - k, n - a, b / n)
    )


def extract_collocations(texts, stop_words):
    """Return a class's (phrase, occurrences, score) rows and its counts, with phrases deducted from their words."""
    term_stats, word_to_term = fold(
        Counter(
            word for text in texts for word in extract_non_stop_words(text, stop_words)
        )
    )
    bigram_counts = Counter(
        " ".join(bigram)
        for text in texts
        for bigram in pairwise(cloud_words(text))
        if not any(word.lower() in stop_words for word in bigram)
    )
    counts = Counter({term: n for term, (n, _) in term_stats.items()})
    phrases, total_words = [], counts.total()
    for phrase, (k, _) in fold(bigram_counts)[0].items():
        first, second = (word_to_term[word] for word in phrase.lower().split(" "))
        score = collocation_score(
            k, term_stats[first][0], term_stats[second][0], total_words
        )
        if score > 30:
            phrases.append((phrase, k, score))
            counts[phrase] = k
            counts[first] -= k
            counts[second] -= k
    return phrases, counts
