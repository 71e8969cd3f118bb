"""Tests for patience alignment and license detection. The notices and copyright holders are synthetic."""

import random
import re
import textwrap
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civiclake.llm.jobs import document_licenses
from civiclake.llm.license_templates import TEMPLATES
from civiclake.llm.licenses import (
    LicenseScanner,
    longest_increasing_subsequence,
    patience_align,
    scan_licenses,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import read_source_rows

SCANNER = LicenseScanner(TEMPLATES, 0.8)


def found(text: str) -> list:
    return SCANNER.scan_all(pa.array([text.encode()]))[0][0]


@given(st.lists(st.integers(0, 30), unique=True, max_size=9))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing_subsequences = [
        seq
        for size in range(10)
        for seq in map(list, combinations(values, size))
        if seq == sorted(seq)
    ]
    assert actual in increasing_subsequences
    assert len(actual) == max(map(len, increasing_subsequences))


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_tokens_in_order(first, second):
    pairs = patience_align(first, second)
    assert all(first[left] == second[right] for left, right in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_aligns_tokens_unique_only_within_a_gap():
    assert patience_align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_each_template_inside_a_comment(template):
    comment = textwrap.fill(
        template.text.upper(), 50, initial_indent=" * ", subsequent_indent=" * "
    )
    text = f"{generate_text(1, 80)}\n{comment}\n{generate_text(2, 80)}"
    (match,) = found(text)
    assert (match.license, match.coverage) == (template.license, 1)
    assert text[match.start : match.end] == comment.strip(" *.")


def test_coverage_reflects_edits_and_fragments_do_not_match():
    text = TEMPLATES[0].text
    (match,) = found(replace_random_words(text, 1, 16))
    assert match.license == "MIT" and 0.87 < match.coverage < 0.92
    assert found(text[: len(text) // 2]) == []
    assert (
        found(
            "She studied at MIT. License plates and all the rights she reserved are in the Apache River."
        )
        == []
    )
    assert found("The MIT server runs Apache 2.0 with zlib.") == []


def test_detects_license_with_edits_in_every_key_phrase():
    # These edits are synthetic, not real license variants.
    gpl_header = next(
        template.text for template in TEMPLATES if template.license == "GPL-3.0"
    )
    edited_mit = (
        TEMPLATES[0]
        .text.replace("hereby", "now")
        .replace("associated", "its")
        .replace("substantial", "large")
    )
    cases = {
        "This is free and unencumbered code released into the public domain": (
            "Unlicense",
            10 / 11,
        ),
        gpl_header.replace("GNU General Public License", "GNU GPL"): (
            "GPL-3.0",
            29 / 32,
        ),
        edited_mit: ("MIT", 160 / 163),
    }
    for text, expected in cases.items():
        assert [(match.license, match.coverage) for match in found(text)] == [expected]


def test_match_depends_on_coverage_not_edit_positions():
    words = (
        "This is free and unencumbered software released into the public domain".split()
    )
    for n_edits, expected in ((2, ["Unlicense"]), (3, [])):
        for edit_positions in combinations(range(len(words)), n_edits):
            text = " ".join(
                "other" if i in edit_positions else word for i, word in enumerate(words)
            )
            assert [match.license for match in found(text)] == expected


@pytest.mark.parametrize(
    "text, license",
    [
        ("Distributed under the terms of the MIT licence", "MIT"),
        ("Licensed under MIT License.", "MIT"),
        ("MIT License", "MIT"),
        ("Apache License, Version 2.0", "Apache-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3", "GPL-3.0"),
        ("Mozilla Public License, v. 2.0", "MPL-2.0"),
        ("see GPLv3", "GPL-3.0"),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("# SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: MIT-0", "MIT-0"),
        ("Photo: cc-by-nc-sa 4.0", "CC-BY-NC-SA-4.0"),
        (
            '<a rel="license" href="https://creativecommons.org/licenses/by-nd/3.0/">',
            "CC-BY-ND-3.0",
        ),
    ],
)
def test_detects_license_name_variants(text, license):
    assert [match.license for match in found(text)] == [license]


def test_most_restrictive_license_grant_takes_precedence(spark):
    texts = [
        "All rights reserved. Under the MIT License.",
        "CC BY 4.0, CC BY-NC 4.0, CC BY-NC 3.0",
        "CC0 1.0 " * 500,
    ]
    rows = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    actual = [(row["license"], len(row["licenses"])) for row in rows]
    assert actual == [("MIT", 2), ("CC-BY-NC-4.0", 3), ("CC0-1.0", 500)]


def test_license_name_overrides_all_rights_reserved_and_modifications_are_reported(
    spark,
):
    # This edit is synthetic, not a real license variant.
    restricted_mit = TEMPLATES[0].text.replace(
        "without restriction", "for non-commercial purposes only"
    )
    texts = ["All rights reserved. Released under MIT License.", restricted_mit]
    name_only_row, modified_row = collect_by_doc_id(
        scan_licenses(documents(spark, texts))
    )
    assert (
        name_only_row["license"],
        name_only_row["category"],
        name_only_row["modified"],
    ) == ("MIT", "permissive", False)
    (match,) = modified_row["licenses"]
    assert modified_row["modified"] and match["missing"] == ["without", "restriction"]
    assert match["added"] == ["for", "non", "commercial", "purposes", "only"]


def test_scanner_matches_brute_force_template_search():
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[a-z]+|\d+", text.lower())

    rng = random.Random(4)
    tokenized_templates = [
        (template.license, tokenize(template.text)) for template in TEMPLATES
    ]
    for _ in range(30):
        text = " and so forth ".join(
            template.text for template in rng.choices(TEMPLATES, k=6)
        )
        tokens, expected, last_match_end = tokenize(text), [], 0
        for offset in range(len(tokens)):
            candidates = [
                (len(pattern), license)
                for license, pattern in tokenized_templates
                if tokens[offset : offset + len(pattern)] == pattern
            ]
            if candidates and offset >= last_match_end:
                last_match_end = offset + max(candidates)[0]
                expected.append((max(candidates)[1], 1))
        assert [(match.license, match.coverage) for match in found(text)] == expected


def test_job_finds_exactly_the_notices_in_the_corpus(spark, data_dir):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General Public License",
    }
    phrases |= {
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    rows = read_source_rows(data_dir, "documents")
    expected = {
        (row["doc_id"], name)
        for row in rows
        for name, phrase in phrases.items()
        if phrase in row["text"]
    }
    scanned_rows = collect_by_doc_id(document_licenses(spark, data_dir))
    assert (
        expected
        and {
            (row["doc_id"], match["license"])
            for row in scanned_rows
            for match in row["licenses"]
        }
        == expected
    )
