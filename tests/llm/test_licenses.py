"""Tests for patience alignment and for license detection, classification and match offsets."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.alignment import patience_alignment
from starloom.llm.jobs import read_documents
from starloom.llm.license_templates import TEMPLATES
from starloom.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, numbered_rows, edge_case_rows, generate_text

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_is_common_subsequence(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


@given(st.permutations(range(9)), st.permutations(range(12)))
def test_alignment_matches_lcs_length_for_unique_words(text, template):
    assert len(patience_alignment(text, template)) == lcs_length(text, template)


def test_repeated_words_are_aligned_within_gaps():
    assert len(patience_alignment("1x2A3x4B5x6", "7x8A9x0B-x+")) == 5


def scan_texts(spark, texts, **options):
    result_df = scan_licenses(documents(spark, numbered_rows(texts)), **options)
    return [row.matches for row in sorted(result_df.collect())]


def test_detects_every_template_with_correct_license_and_offsets(spark):
    license_texts = [re.sub(r"[][]", "", text).strip(" \n./") for _, text in TEMPLATES]
    prefix = generate_text(1, 50, "fr") + " \U0001f600 the\n"
    results = scan_texts(
        spark,
        [f"{prefix}{text}.\n{generate_text(2, 50, 'fr')}" for text in license_texts],
    )
    for (name, _), text, matches in zip(TEMPLATES, license_texts, results):
        assert matches == [(name, 1.0, len(prefix), len(prefix) + len(text))]


def test_edits_reduce_coverage_and_near_misses_do_not_match(spark):
    mit = TEMPLATES[0][1]
    reworded = mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "ACME").replace(
        '"AS IS"', "“As Is”"
    )
    results = scan_texts(
        spark,
        [
            reworded.replace("\n", "\n * "),
            "All rights reserved. " * 3 + mit * 2,
            " ".join(reversed(mit.split())),
            mit[: len(mit) // 2],
            "Licensed under the GNU General Public License, version 1.",
            "All of the rights that we reserved",
        ],
    )
    assert [(m.license, 0.95 < m.coverage < 1) for m in results[0]] == [("MIT", True)]
    assert [match.license for match in results[1]] == [ALL_RIGHTS_RESERVED] * 3 + [
        "MIT"
    ] * 2
    assert not any(results[2:])


def test_custom_templates(spark):
    templates = [("House", "Für den [internen] Gebrauch bestimmt")]
    results = scan_texts(
        spark, ["Nur für internen Gebrauch bestimmt!"], templates=templates
    )
    assert results == [[("House", 0.8, 4, 34)]]


def test_detected_licenses_match_notices_in_corpus(spark, usual_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    docs = read_documents(spark, usual_dir)
    expected = {
        r.doc_id: [name for name in notices if notices[name] in r.text]
        for r in docs.collect()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses for row in scan_licenses(docs).collect()
    } == expected


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["none", "odd"])
def test_rows_without_licenses(spark, rows):
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "size(matches)"
    )
    assert_same_rows(result_df, [(row[0], 0) for row in rows])
