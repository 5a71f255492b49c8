"""Test the license scanner against a brute-force comparison of every passage with every template."""

import random
import re
import time
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import pytest

from termwarp.llm.license_templates import ALL_RIGHTS_RESERVED_ID, TEMPLATES
from termwarp.llm.licenses import scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, get_physical_plan


@cache
def _tokenize(text):
    return re.findall(r"[^\W_]+(?:(?:-|(?<=[0-9])\.(?=[0-9]))[^\W_]+)*", text.lower())


def _reference_matches(text, threshold):
    bigrams = list(pairwise(_tokenize(text)))
    best_per_template = []
    boundaries = sorted(
        {
            0,
            *accumulate(
                len(_tokenize(sentence)) for sentence in re.split(r"\n|[.!?]\s", text)
            ),
        }
    )
    text_bigrams = set(bigrams)
    for name, template_text, required_phrase in TEMPLATES:
        template_bigrams, size = (
            set(pairwise(_tokenize(template_text))),
            len(_tokenize(template_text)) - 1,
        )
        required_bigrams = set(pairwise(_tokenize(required_phrase)))
        candidates = []
        if (
            template_bigrams.isdisjoint(text_bigrams)
            or not required_bigrams <= text_bigrams
        ):
            continue
        spans = [(start, end - start - 1) for start, end in combinations(boundaries, 2)]
        for start, length in spans + [
            (start, size) for start in range(len(bigrams) - size + 1)
        ]:
            passage_bigrams = set(bigrams[start : start + length])
            overlap = len(passage_bigrams & template_bigrams)
            dice = 2 * overlap / (len(passage_bigrams) + len(template_bigrams))
            if (
                dice >= threshold
                and required_bigrams <= passage_bigrams
                and length <= 8 * size
            ):
                candidates.append(
                    (-dice, name, -overlap, length != size, length, start)
                )
        best_per_template += sorted(candidates)[:1]
    accepted_spans = []
    ranked = []
    dice_by_license = {}
    for neg_dice, name, neg_overlap, _, length, start in sorted(best_per_template):
        positions = set(range(start, start + length))
        if all(
            2 * len(positions & accepted) <= -neg_overlap for accepted in accepted_spans
        ):
            accepted_spans.append(positions)
            ranked.append((name == ALL_RIGHTS_RESERVED_ID, neg_overlap, neg_dice, name))
    for *_, neg_dice, name in sorted(ranked):
        dice_by_license.setdefault(name, -neg_dice)
    return list(dice_by_license.items())


def _get_license_text(name):
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )


def _matches(spark, texts):
    return [
        row.matches for row in sorted(scan_licenses(documents(spark, texts)).collect())
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for i, (_, template_text, _) in enumerate(TEMPLATES):
        notice = apply_random_edits(template_text, i, i % 3)
        separator = rng.choice(["\n", "\n\n", ". ", " "])
        texts.append(
            separator.join(
                [generate_text(i, i % 4), notice, rng.choice(TEMPLATES)[1].upper()]
            )
        )
    scanned_df = scan_licenses(documents(spark, texts), threshold=threshold)
    assert not re.search("Python|Arrow|Join", get_physical_plan(scanned_df))
    actual = [
        (row.doc_id, [match[:2] for match in row.matches])
        for row in scanned_df.collect()
    ]
    assert_rows_equal(
        actual,
        [(i, _reference_matches(t or "", threshold)) for i, t in enumerate(texts)],
    )


def test_detects_notices_at_any_position(spark):
    mit_text = _get_license_text("MIT")
    rows = [
        (1, f"{EDGE_CASE_TEXTS[-1]}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            2,
            "Intro. Released under the GNU General Public License, version 3",
            "GPL-3.0",
        ),
        (
            3,
            "# Copyright 2024 Someone\n#"
            + mit_text.replace("\n", "\n# ")
            + generate_text(0, 900),
            "MIT",
        ),
        (
            4,
            "The license of the pub was under review, and all its rights were lost.",
            None,
        ),
        (None, "ALL RIGHTS RESERVED", "LicenseRef-All-Rights-Reserved"),
    ] * 2
    scanned_df = scan_licenses(
        table(spark, rows, "doc_id bigint, text string, license string")
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "license"),
        [(doc_id, name) for doc_id, _, name in rows],
    )


@pytest.mark.parametrize("gap", [" ", "\n\n"])
def test_detects_every_template_embedded_in_long_text(spark, gap):
    texts = [
        gap.join(
            [
                generate_text(i, 400),
                template_text.strip(".\n"),
                generate_text(i + 1, 400),
            ]
        )
        for i, (_, template_text, _) in enumerate(TEMPLATES)
    ]
    for (name, template_text, _), matches in zip(
        TEMPLATES, _matches(spark, texts), strict=True
    ):
        assert [match[:2] for match in matches] == [(name, 1.0)]
        assert matches[0].passage in template_text and _tokenize(
            matches[0].passage
        ) == _tokenize(template_text)


def test_detects_license_split_by_inserted_paragraphs(spark):
    # Synthetic input: a license with a notice and a long, repetitive paragraph inserted into it.
    *conditions, disclaimer = _get_license_text("BSD-2-Clause").split("\n\n")
    inserted = ["All rights reserved.", "And so on. " * 300]
    text = "\n\n".join(
        [
            generate_text(0, 400),
            *conditions,
            *inserted,
            disclaimer,
            generate_text(1, 400),
        ]
    )
    (matches,) = _matches(spark, [text])
    assert [match[0] for match in matches] == ["BSD-2-Clause", ALL_RIGHTS_RESERVED_ID]
    assert matches[0].dice > 0.95


def test_detects_inline_notices_but_ignores_prefix_only_matches(spark):
    texts = [
        "This project is licensed under the MIT License or released under CC0 1.0, as you like.",
        "This work is licensed under the terms that the two parties agree on.",
    ]
    inline_matches, prefix_only_matches = _matches(spark, texts)
    assert [match.license for match in inline_matches] == [
        "MIT",
        "CC0-1.0",
    ] and not prefix_only_matches


def test_does_not_misclassify_similar_licenses(spark):
    expected = {
        f"Copyright 2024 Someone. All rights reserved.\n{_get_license_text('MIT')}": "MIT",
        "All rights reserved.\nSPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "This work is licensed under the Eclipse Public License, version 2.0.": "EPL-2.0",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Released under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "SPDX-License-Identifier: MIT-0": None,
        "SPDX-License-Identifier: BSD-3-Clause-Clear": None,
        "This work is licensed under the Zope Public License, version 2.0.": None,
        "This work is licensed under the Apache License, Version 1.1.": None,
        "This work is licensed under CC BY-SA 2.5.": None,
        _get_license_text("GPL-3.0").replace("version 3", "version 4"): None,
        _get_license_text("Apache-2.0").replace(
            "Apache License", "Educational Community License"
        ): None,
    }
    actual = sorted(scan_licenses(documents(spark, list(expected))).collect())
    assert dict(zip(expected, (row.license for row in actual))) == expected


def test_identifies_debian_common_licenses(spark):
    license_dir = Path("/usr/share/common-licenses")
    expected = {
        name: name for name in "Apache-2.0 CC0-1.0 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    }
    expected |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    expected |= {"GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3"}
    expected |= {"BSD": "BSD-3-Clause", "Artistic": "Artistic-1.0"}
    if not all((license_dir / name).exists() for name in expected):
        pytest.skip("the licence texts of a Debian system are not here")
    actual = _matches(spark, [(license_dir / name).read_text() for name in expected])
    assert (
        dict(zip(expected, (matches and matches[0].license for matches in actual)))
        == expected
    )


def test_repeated_notices_do_not_cause_quadratic_runtime(spark):
    texts = [
        "All rights reserved. " * 50_000,
        "Released under the MIT License " * 10_000,
    ]
    start_time = time.monotonic()
    actual = [
        [match.license for match in matches] for matches in _matches(spark, texts)
    ]
    assert (
        actual == [[ALL_RIGHTS_RESERVED_ID], ["MIT"]]
        and time.monotonic() - start_time < 120
    )


def test_rejects_template_without_bigrams(spark):
    with pytest.raises(ValueError, match="fewer than two words"):
        scan_licenses(documents(spark, ["text"]), [("Short", "word")])
