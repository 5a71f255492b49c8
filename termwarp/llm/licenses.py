"""Detect licenses by the Dice coefficient of word bigrams, using only Spark SQL functions."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.functions.common import bind_once, record
from termwarp.llm.frames import select_texts
from termwarp.llm.license_templates import (
    ALL_RIGHTS_RESERVED_ID,
    TEMPLATES,
    LicenseTemplate,
)
from termwarp.plans.staging import evaluate_once

# Templates are embedded in the query plan as literals, so their total size is capped.
MAX_TEMPLATE_CHARS = 4 << 20
# A sentence span longer than this multiple of a template's length is not considered a match.
MAX_LENGTH_RATIO = 8

# Hyphens and decimal points do not split words, so BY-NC differs from BY and version 2.1 from 2.
_LETTER, _GAP = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]"
_WORD_PATTERN = rf"{_LETTER}++(?:(?:-|\.(?<=[0-9]\.)(?=[0-9])){_LETTER}++)*+"
# A line break also ends a sentence, so lines, paragraphs and the whole text are all sentence spans.
_SENTENCE_END_PATTERN = r"\n|[.!?]\s"
_PREPARED_TEMPLATES_TYPE = (
    "array<struct<license: string, bigrams: array<string>, naming: array<string>,"
    " length: int, least: int, most: bigint, longest: int>>"
)
_SELECTED_MATCHES_TYPE = (
    "array<struct<is_reservation: boolean, minus_shared: int, order: double, license: string,"
    " first: int, length: int>>"
)
_MATCHES_TYPE = "array<struct<license: string, dice: double, passage: string>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate | tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    max_length_ratio: int = MAX_LENGTH_RATIO,
) -> DataFrame:
    """Detect licenses by matching the passages of each text against templates.

    A passage is either a sliding window with as many words as the template, or a span of sentences
    or lines up to ``max_length_ratio`` times as long. Passages and templates are compared as sets
    of lowercase word bigrams. They match if their Dice coefficient is at least ``threshold`` and
    the passage contains the required phrase naming the license and its version. Only the most
    similar passage is kept per template. Related licenses match the same text, so matches are
    selected in descending order of similarity, and a match is suppressed if a more similar one
    overlaps it by more than half the number of bigrams it shares with its template.

    The output columns are ``doc_id``, the best ``license`` and its ``dice`` score (both null if
    nothing matches), and ``matches``: the best passage of each detected license, from its first
    word to its last. Matches are ranked by shared bigram count, except that "All rights reserved"
    ranks last. Ties are broken by similarity, then by license id. No shuffle is required.

    Null and empty texts have no matches. Long texts are scanned in full, in linear time no matter
    how often they repeat a notice. Each row is scanned independently, even if its id is null or
    duplicated. Other columns are ignored, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    templates = [LicenseTemplate(*template) for template in templates]
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates hold more than {MAX_TEMPLATE_CHARS} characters"
        )
    min_dice = Fraction(threshold).limit_denominator(1_000_000)
    prepared, anchor_words, bigram_vocabulary = _prepare_templates(
        docs.sparkSession, templates, min_dice, max_length_ratio
    )
    text = F.col("text")
    empty_matches = F.array().cast(_MATCHES_TYPE)

    def find_matches(bigrams: Column) -> Column:
        def match_candidates(known_bigrams: Column) -> Column:
            return bind_once(
                bind_once(
                    F.array_distinct(known_bigrams.pair),
                    lambda bigram_set: _filter_candidate_templates(
                        prepared, bigram_set
                    ),
                ),
                lambda candidates: F.when(
                    F.size(candidates) > 0,
                    _matches(text, bigrams, known_bigrams, candidates, min_dice),
                ),
            )

        known_bigrams = F.transform(
            bigrams,
            lambda bigram, i: F.when(
                bigram.isin(bigram_vocabulary), record(at=i, pair=bigram)
            ),
        )
        return bind_once(F.array_compact(known_bigrams), match_candidates)

    def scan_words(words: Column) -> Column:
        may_match = F.exists(words, lambda word: word.isin(anchor_words))
        return F.when(may_match, bind_once(_build_bigrams(words), find_matches))

    matches = evaluate_once(
        F.coalesce(bind_once(_extract_words(text), scan_words), empty_matches)
    )
    best_match = F.get("matches", 0)
    return (
        select_texts(docs, "doc_id")
        .select("doc_id", matches.alias("matches"))
        .select(
            "doc_id",
            best_match.license.alias("license"),
            best_match.dice.alias("dice"),
            "matches",
        )
    )


def _extract_words(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), lambda word: F.lower(word)
    )


def _build_bigrams(words: Column) -> Column:
    """Return the bigram starting at each word except the last."""
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )
    return F.array_compact(bigrams)


def _prepare_templates(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    threshold: Fraction,
    max_length_ratio: int,
) -> tuple[Column, list[str], list[str]]:
    """Return the templates with their size bounds, the anchor words, and all template bigrams.

    Anchor words act as a prefilter. A match shares at least ``least`` bigrams with its template, so
    after dropping any ``least - 1`` template bigrams it still contains one of the rest. The longer
    word of each remaining bigram is an anchor, so every match contains at least one anchor.
    """
    templates_col = F.lit(json.dumps([template._asdict() for template in templates]))
    templates_col = F.from_json(
        templates_col, "array<struct<license: string, text: string, naming: string>>"
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(templates_col))
    bigram_cols = (
        bind_once(_extract_words(F.col(col_name)), _build_bigrams)
        for col_name in ("text", "naming")
    )
    min_size_ratio = threshold / (2 - threshold)
    prepared = []
    anchor_words = set()
    bigram_vocabulary = set()
    for license_id, bigrams, required_bigrams in templates_df.select(
        "license", *bigram_cols
    ).collect():
        if not bigrams:
            raise ValueError(f"a template of {license_id} has fewer than two words")
        distinct_bigrams = list(dict.fromkeys(bigrams))
        min_bigrams = math.ceil(len(distinct_bigrams) * min_size_ratio)
        max_bigrams = math.floor(len(distinct_bigrams) / min_size_ratio)
        size_bounds = dict(
            length=len(bigrams),
            least=min_bigrams,
            most=max_bigrams,
            longest=max_length_ratio * len(bigrams),
        )
        prepared.append(
            {
                "license": license_id,
                "bigrams": distinct_bigrams,
                "naming": required_bigrams,
                **size_bounds,
            }
        )
        anchor_candidates = sorted(
            (max(bigram.split(" "), key=len) for bigram in distinct_bigrams), key=len
        )
        anchor_words.update(anchor_candidates[min_bigrams - 1 :])
        bigram_vocabulary.update(distinct_bigrams)
    return (
        F.from_json(F.lit(json.dumps(prepared)), _PREPARED_TEMPLATES_TYPE),
        sorted(anchor_words),
        sorted(bigram_vocabulary),
    )


def _filter_candidate_templates(templates: Column, bigrams: Column) -> Column:
    """Keep templates whose required phrase and minimum overlap are satisfied by ``bigrams``."""
    return F.filter(
        F.filter(templates, lambda template: F.size(bigrams) >= template.least),
        lambda template: _has_required_bigrams(template, bigrams)
        & (_count_shared_bigrams(template, bigrams) >= template.least),
    )


def _has_required_bigrams(template: Column, bigrams: Column) -> Column:
    return F.forall(template.naming, lambda bigram: F.array_contains(bigrams, bigram))


def _count_shared_bigrams(template: Column, bigrams: Column) -> Column:
    return F.size(F.array_intersect(bigrams, template.bigrams))


def _part(values: Column, start: Column, length: Column) -> Column:
    """Slice ``length`` elements from the zero-based index ``start`` in O(length) time."""
    return F.transform(
        F.array_repeat(start, length), lambda offset, i: F.get(values, offset + i)
    )


def _matches(
    text: Column,
    bigrams: Column,
    known_bigrams: Column,
    templates: Column,
    threshold: Fraction,
) -> Column:
    """Return a text's license matches. ``known_bigrams`` are its ``bigrams`` found in any template."""

    def match_template(template: Column, sentence_bounds: Column) -> Column:
        def build_candidate_spans(hit_positions: Column) -> Column:
            sentence_spans = _candidate_sentence_spans(
                bigrams, hit_positions, sentence_bounds, template
            )
            return F.concat(
                sentence_spans,
                _candidate_word_windows(bigrams, hit_positions, template),
            )

        hit_positions = F.filter(
            known_bigrams, lambda hit: F.array_contains(template.bigrams, hit.pair)
        ).at
        scored = F.transform(
            bind_once(hit_positions, build_candidate_spans),
            lambda span: _score_passage(bigrams, span, template),
        )
        return F.array_min(
            F.filter(scored, lambda match: -match.order >= float(threshold))
        )

    def match_all_templates(sentence_bounds: Column) -> Column:
        return F.array_compact(
            F.transform(
                templates, lambda template: match_template(template, sentence_bounds)
            )
        )

    def select_matches(tokens: Column) -> Column:
        selected = _suppress_redundant_matches(
            F.sort_array(bind_once(_sentence_bounds(tokens), match_all_templates))
        )
        return _best_match_per_license(F.sort_array(selected), tokens)

    return bind_once(
        F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}{_GAP}*"), 0), select_matches
    )


def _sentence_bounds(tokens: Column) -> Column:
    """Return the ``first`` and ``last`` word index of the sentence containing each token.

    A token is a word plus its trailing separator characters.
    """

    def mark_sentence_end(token: Column, i: Column) -> Column:
        return F.when(token.rlike(_SENTENCE_END_PATTERN) | (i == F.size(tokens) - 1), i)

    def expand_to_words(sentence_ends: Column) -> Column:
        def repeat_bounds(last: Column, i: Column) -> Column:
            first = _position_after_previous(sentence_ends, i)
            return F.array_repeat(record(first=first, last=last), last - first + 1)

        return F.flatten(F.transform(sentence_ends, repeat_bounds))

    return bind_once(
        F.array_compact(F.transform(tokens, mark_sentence_end)), expand_to_words
    )


def _position_after_previous(positions: Column, index: Column) -> Column:
    return F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))


def _candidate_sentence_spans(
    bigrams: Column, hit_positions: Column, sentence_bounds: Column, template: Column
) -> Column:
    """Return the sentence spans that may match a template whose bigrams occur at ``hit_positions``.

    A span can only score higher than a shorter one if a shared bigram starts in its first sentence
    and a new shared bigram ends in its last, so all other spans are pruned.
    """

    def build_spans_from(start: Column) -> Column:
        def build_spans(lookahead: Column) -> Column:
            shared_bigrams = F.array_intersect(lookahead, template.bigrams)
            positions = F.sort_array(
                F.transform(
                    shared_bigrams, lambda bigram: F.array_position(lookahead, bigram)
                )
            )
            eligible_positions = F.slice(positions, template.least, template.length)
            span_ends = F.transform(
                eligible_positions,
                lambda pos: F.get(sentence_bounds, start + pos.cast("int")).last,
            )
            span_ends = F.filter(
                F.array_distinct(span_ends), lambda end: end - start <= template.longest
            )
            return F.transform(
                span_ends, lambda end: record(first=start, length=end - start)
            )

        return bind_once(
            _part(bigrams, start, F.least(template.longest, F.size(bigrams) - start)),
            build_spans,
        )

    span_starts = F.array_distinct(
        F.transform(hit_positions, lambda pos: F.get(sentence_bounds, pos).first)
    )
    return F.flatten(F.transform(span_starts, build_spans_from))


def _candidate_word_windows(
    bigrams: Column, hit_positions: Column, template: Column
) -> Column:
    """Return the template-length windows with enough hits to match, ordered by their first hit."""

    def get_window_starts(first_hit: Column, i: Column) -> Column:
        last_required_hit = F.get(hit_positions, i + template.least - 1)
        min_start = F.greatest(
            _position_after_previous(hit_positions, i),
            last_required_hit - template.length + 1,
        )
        max_start = F.least(first_hit, F.size(bigrams) - template.length)
        return F.when(
            last_required_hit.isNotNull() & (min_start <= max_start),
            F.sequence(min_start, max_start),
        )

    window_starts = F.flatten(
        F.array_compact(F.transform(hit_positions, get_window_starts))
    )
    return F.transform(
        window_starts, lambda start: record(first=start, length=template.length)
    )


def _score_passage(bigrams: Column, span: Column, template: Column) -> Column:
    """Score a span of bigrams against a template, as a struct that sorts by descending similarity.

    Returns null if the passage has too many or too few distinct bigrams, or lacks the required
    phrase.
    """

    def score_bigrams(passage_bigrams: Column) -> Column:
        def build_match(num_shared: Column) -> Column:
            return record(
                order=-2
                * num_shared
                / (F.size(passage_bigrams) + F.size(template.bigrams)),
                license=template.license,
                minus_shared=-num_shared,
                other_length=span.length != template.length,
                length=span.length,
                first=span.first,
            )

        may_match = F.size(passage_bigrams).between(
            template.least, template.most
        ) & _has_required_bigrams(template, passage_bigrams)
        return F.when(
            may_match,
            bind_once(_count_shared_bigrams(template, passage_bigrams), build_match),
        )

    return bind_once(
        F.array_distinct(_part(bigrams, span.first, span.length)), score_bigrams
    )


def _suppress_redundant_matches(sorted_matches: Column) -> Column:
    """Drop matches that largely overlap a more similar one. The returned structs sort best first."""

    def append_unless_redundant(acc: Column, match: Column) -> Column:
        def overlaps(better_match: Column) -> Column:
            overlap_end = F.least(
                better_match.first + better_match.length, match.first + match.length
            )
            return (
                2 * (overlap_end - F.greatest(better_match.first, match.first))
                > -match.minus_shared
            )

        fields = "minus_shared", "order", "license", "first", "length"
        entry = record(
            is_reservation=match.license == ALL_RIGHTS_RESERVED_ID,
            **{name: match[name] for name in fields},
        )
        return F.when(F.exists(acc, overlaps), acc).otherwise(
            F.array_append(acc, entry)
        )

    return F.aggregate(
        sorted_matches, F.array().cast(_SELECTED_MATCHES_TYPE), append_unless_redundant
    )


def _best_match_per_license(sorted_matches: Column, tokens: Column) -> Column:
    def append_unless_duplicate(acc: Column, match: Column) -> Column:
        leading_text = F.array_join(F.slice(tokens, match.first + 1, match.length), "")
        last_word = F.regexp_extract(
            F.get(tokens, match.first + match.length), _WORD_PATTERN, 0
        )
        entry = record(
            license=match.license,
            dice=-match.order,
            passage=F.concat(leading_text, last_word),
        )
        is_duplicate = F.array_contains(acc.license, match.license)
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, entry))

    return F.aggregate(
        sorted_matches, F.array().cast(_MATCHES_TYPE), append_unless_duplicate
    )
