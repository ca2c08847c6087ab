import random
import re
from collections import Counter
from pathlib import Path

import pytest

from eventlens.llm import licenses
from eventlens.llm.license_templates import common_notices, common_templates
from eventlens.llm.licenses import n_bands, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    generate_text,
    table,
)


def shingles(text: str) -> set[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_band_count_is_minimal_for_false_negative_rate():
    assert (
        (1 - 0.5**2) ** n_bands(0.001) <= 0.001 < (1 - 0.5**2) ** (n_bands(0.001) - 1)
    )


def test_distinguishes_similar_notices_at_any_offset(spark):
    cases = [
        (
            name,
            f"{generate_text(i, offset)}\n{text.upper() if offset == 1 else text}\n{generate_text(offset, i % 3)}",
        )
        for i, (name, text, _) in enumerate(common_notices())
        for offset in (0, 1, 50)
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    result = scan_licenses(docs, common_templates(spark))
    assert sorted(to_multiset(result, "doc_id", "licenses")) == [
        (doc_id, (name,)) for doc_id, (name, _) in enumerate(cases)
    ]


def test_edited_notices_match_by_exact_containment(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(licenses, "_BANDS_PER_PASS", 1000)
    # Synthetic license text.
    template = " ".join(f"term{i}" for i in range(80))
    rng = random.Random(0)
    rows = []
    for i in range(120):
        words = template.split()
        for _ in range(i % 12):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 2)
        rows.append(
            (i, f"{generate_text(i, i)} {' '.join(words)} {generate_text(i, 30)}")
        )
    templates = [
        ("Own", template),
        ("Own", template),
        ("Short", "term1 term2"),
        ("None", None),
    ]
    templates = table(spark, "license string, text string", templates)
    result = scan_licenses(documents(spark, rows), templates)

    containment = {
        doc_id: len(shingles(text) & shingles(template)) / 79 for doc_id, text in rows
    }
    expected = {
        doc_id: [("Own", score)] * (score >= 0.85)
        for doc_id, score in containment.items()
    }
    assert {
        doc_id: [match[:2] for match in matches]
        for doc_id, _, matches in result.collect()
    } == expected
    assert 5 < sum(score < 0.85 for score in containment.values()) < 100


# Notices as worded by real projects and websites, mapped to the license each grants, if any.
REAL_WORLD_NOTICES = {
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
    "License.": "CC-BY-NC-4.0",
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License; "
    "additional terms may apply.": "CC-BY-SA-3.0",
    '<a href="https://creativecommons.org/licenses/by-nc-nd/2.5/">': "CC-BY-NC-ND-2.5",
    "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
    "/* SPDX-License-Identifier: MIT-0 */": "MIT-0",
    "It is licensed under the GNU General Public License, version 1.": "GPL-1.0",
    "Provided under the GNU Affero General Public License, version 1": "AGPL-1.0",
    "This project is published under GNU GPLv3, see COPYING.": "GPL-3.0",
    "you can redistribute it under the terms of the GNU General Public License version 2 as "
    "published by the Free Software Foundation.": "GPL-2.0",
    "Frob is free software; you can redistribute it and/or\n * modify it under the terms of the "
    "GNU Library General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version.": "LGPL-2.0",
    "made available under the terms of the Eclipse Public License v1.0 which": "EPL-1.0",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "Code is under the BSD-3-Clause license.": "BSD-3-Clause",
    "The GNU General Public License was first published in 1989.": None,
    "They studied under the MIT professor who holds a pilot's license.": None,
    "Licensed under the GNU General Public License, version 9.": None,
}


def test_real_world_notices_match_only_expected_license(spark):
    result = scan_licenses(
        documents(spark, [*enumerate(REAL_WORLD_NOTICES)]), common_templates(spark)
    )
    templates = [(name, *map(shingles, texts)) for name, *texts in common_notices()]
    for row, (text, expected_license) in zip(
        sorted(result.collect()), REAL_WORLD_NOTICES.items(), strict=True
    ):
        doc_shingles = shingles(text)
        scored_matches = {
            (2 * len(template & doc_shingles) - len(template), name)
            for name, template, required in templates
            if required <= doc_shingles
            and len(template & doc_shingles) >= 0.85 * len(template)
        }
        brute_force_licenses = [name for _, name in sorted(scored_matches)][-1:]
        assert (
            row.licenses
            == [expected_license] * bool(expected_license)
            == brute_force_licenses
        )


def test_identifies_full_license_texts(spark):
    license_dir = Path("/usr/share/common-licenses")
    gpl_version_pattern = re.compile(r"(?<=GPL-\d)$")
    files = [file for file in license_dir.glob("*-*") if file.is_file()]
    if not files:
        pytest.skip("this system ships no license texts")
    docs = documents(
        spark, [(doc_id, file.read_text()) for doc_id, file in enumerate(files)]
    )
    rows = sorted(scan_licenses(docs, common_templates(spark)).collect())
    detected_licenses = [
        set(row.licenses) - {"LicenseRef-All-Rights-Reserved"} for row in rows
    ]
    assert detected_licenses == [
        {gpl_version_pattern.sub(".0", file.name)} for file in files
    ]


def test_long_template_is_verified_once_per_occurrence(spark, monkeypatch):
    def passages_spy(*args, original=licenses._passages):
        passage_counts.append((passages := original(*args)).count())
        return passages

    # Synthetic license text.
    words = [f"term{i}" for i in range(5000)]
    passage_counts = []
    monkeypatch.setattr(licenses, "_passages", passages_spy)
    edited = " ".join(word for i, word in enumerate(words) if i % 50 != 25)
    templates = table(spark, "license string, text string", [("Own", " ".join(words))])
    result = scan_licenses(
        documents(spark, [(1, f"{generate_text(1, 700)} {edited}")]), templates
    )
    assert result.first().matches == [
        ("Own", 4799 / 4999, 700, 5599)
    ] and passage_counts == [1]


def test_locates_notices_and_ignores_scattered_fragments(spark, capsys):
    two_notices = f"{generate_text(1, 40_000)} Released under the MIT License. All rights\n * reserved"
    scattered = f"released under the {generate_text(2, 50)} under the MIT {generate_text(3, 50)} the MIT license"
    rows = [
        *EDGE_CASE_DOCS,
        (8, two_notices),
        (8, two_notices),
        (None, "all rights reserved"),
        (20, scattered),
    ]
    result = scan_licenses(documents(spark, rows), common_templates(spark))
    rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert to_multiset(result, "doc_id", "matches") == Counter(
        [
            *((doc_id, ()) for doc_id, _ in [*EDGE_CASE_DOCS, (20, scattered)]),
            *[
                (
                    8,
                    (
                        (rights_reserved, 1.0, 40_005, 40_007),
                        ("MIT", 1.0, 40_001, 40_004),
                    ),
                )
            ]
            * 2,
            (None, ((rights_reserved, 1.0, 0, 2),)),
        ]
    )
    result.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_finds_every_occurrence_of_repeated_notice(spark):
    docs = documents(spark, [(1, "All rights reserved.\n" * 30_000)])
    matches = scan_licenses(docs, common_templates(spark)).first().matches
    assert [match.first_word for match in matches] == [*range(0, 90_000, 3)]


def test_empty_tables_return_no_matches(spark):
    templates = common_templates(spark)
    assert scan_licenses(documents(spark, []), templates).count() == 0
    result = scan_licenses(
        documents(spark, [(1, "All rights reserved.")]), templates.limit(0)
    )
    assert result.first().licenses == []


def test_rejects_containment_threshold_without_recall_guarantee(spark):
    with pytest.raises(ValueError, match="two thirds"):
        scan_licenses(
            documents(spark, []), common_templates(spark), min_containment=0.6
        )
