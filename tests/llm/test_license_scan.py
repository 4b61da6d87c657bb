"""Test alignment-based license detection, including reworded licenses. The surrounding texts are synthetic."""

import random
from importlib import resources
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sellthrough.llm import queries
from sellthrough.llm.frames import read_table
from sellthrough.llm.license_scan import detect_licenses
from sellthrough.llm.license_templates import TEMPLATES, LicenseTemplate
from sellthrough.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


def scan(*texts: str | None, **options) -> list[list]:
    docs = with_clashing_columns(documents(list(enumerate(texts))))
    return [row[0] for row in docs.select(detect_licenses("text", **options)).collect()]


def read_license_text(license_id: str) -> str:
    return (
        (resources.files("sellthrough.llm") / "license_texts" / f"{license_id}.txt")
        .read_text("utf-8")
        .strip()
    )


def ascending(pairs) -> bool:
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    result = longest_increasing_subsequence(list(enumerate(values)))
    assert ascending(result) and not any(
        map(ascending, combinations(enumerate(values), len(result) + 1))
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert ascending(pairs) and all(text[i] == template[j] for i, j in pairs)
    assert len(align(template, template)) == len(template)


def test_aligns_repeated_words_between_anchors():
    assert align("xAytzBytzC", "AtBtC") == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_each_template_matches_only_itself():
    texts = [
        f"é\U0001f600 the start\n{template.text} and the end" for template in TEMPLATES
    ]
    expected = [
        [(license_id, family, 13, 13 + len(text), 1.0)]
        for license_id, family, text, _ in TEMPLATES
    ]
    assert [list(map(tuple, matches)) for matches in scan(*texts)] == expected


def test_detects_reworded_license_at_end_of_long_text():
    rng = random.Random(1)
    license_comment = (
        apply_random_edits(rng, TEMPLATES[0].text, 8).upper().replace(", ", ",\n * ")
    )
    ((match,),) = scan(f"{random_text(rng, 100_000)} of the software {license_comment}")
    assert match.license == "MIT" and 0.85 < match.coverage < 1


def test_match_span_includes_disclaimer():
    text = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
    AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""
    # The modified wording is synthetic.
    (exact_match,), (modified_match,) = scan(text, text.replace("AUTHOR", "BAKERY"))
    assert exact_match == ("ISC", "permissive", 0, len(text), 1.0)
    assert modified_match.coverage == pytest.approx(1 - 2 / len(text.split()))


def test_detects_consecutive_licenses_without_appendices():
    names = ["Apache-2.0", "Apache-2.0", "GPL-2.0", "LGPL-2.1", "GPL-3.0"]
    bodies = [
        "".join(read_license_text(name).partition("END OF TERMS AND CONDITIONS")[:2])
        for name in names
    ]
    text = "\n\n".join(bodies)
    assert [
        (match.license, text[match.start : match.end]) for match in scan(text)[0]
    ] == list(zip(names, bodies))


def test_restricted_variant_is_not_misclassified_as_similar_license():
    # This license variant is synthetic.
    variant = read_license_text("CC-BY-SA-4.0").replace(
        "Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike"
    )
    assert all(match.family == "restricted" for match in scan(variant)[0])


def test_reports_every_notice_in_text():
    (matches,) = scan(
        "All rights reserved. " * 3
        + "Licensed under the MIT license, or licensed under CC BY-SA 3.0."
    )
    assert [match.license for match in matches] == ["All-Rights-Reserved"] * 3 + [
        "MIT",
        "CC-BY-SA-3.0",
    ]


def test_detects_spdx_tags_and_ignores_bare_license_names():
    tagged = [
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;",
        "/* SPDX-License-Identifier: GPL-2.0+ */",
    ]
    results = scan(*tagged, "# SPDX-License-Identifier: LicenseRef-Own, written at MIT")
    assert [[match.license for match in matches] for matches in results] == [
        ["LGPL-2.1"],
        ["GPL-2.0"],
        [],
    ]


def test_no_false_positives_on_plain_or_edge_case_texts():
    words = TEMPLATES[0].text.split()
    shuffled = " ".join(random.Random(2).sample(words, len(words)))
    texts = [
        None,
        "",
        "* ?",
        "Released under the XYZ License",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert (
        scan(*texts, "reserved rights for all", shuffled, " ".join(words[:30]))
        == [[]] * 8
    )
    assert scan() == []


def test_custom_templates_break_ties_by_list_order():
    templates = [
        LicenseTemplate(name, "own", "free for every friend")
        for name in ("first", "second")
    ]
    assert [
        match.license
        for match in scan("Free for every friend!", templates=templates)[0]
    ] == ["first"]
    with pytest.raises(ValueError):
        detect_licenses("text", [])


def test_report_matches_corpus_notices(spark, medium):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license",
        "MIT": "under the mit license",
    }
    rows = (
        queries.run_license_report(spark, medium)
        .join(read_table(spark, medium, "documents"), "doc_id")
        .collect()
    )
    assert any(row.restricted for row in rows)
    for row in rows:
        assert row.licenses == ",".join(
            name for name, phrase in notices.items() if phrase in row.text.lower()
        )
