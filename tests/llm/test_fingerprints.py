"""Tests for locally consistent parsing and fingerprint estimates of phrase Jaccard similarity."""

from collections import defaultdict

import pytest

from starloom.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    extract_phrases,
)
from starloom.runtime import create_metrics_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, numbered_rows, edge_case_rows, generate_text


def parse(spark, texts, first_level=1):
    levels = defaultdict(list)
    for row in extract_phrases(
        documents(spark, numbered_rows(texts)), first_level
    ).collect():
        levels[row.doc_id, row.level].append((row.start, row.end, row.name))
    return {key: sorted(spans) for key, spans in levels.items()}


def test_each_level_partitions_text_and_phrase_names_do_not_collide(spark):
    texts = [
        generate_text(1, 300),
        generate_text(2, 200, "fr"),
        "a" * 99 + "b",
        "ab" * 200,
        "xy",
        "x",
        "",
        None,
    ]
    levels, phrase_by_name = parse(spark, texts), {}
    for (doc_id, level), spans in levels.items():
        data = texts[doc_id].encode()
        assert [0, *(end for _, end, _ in spans)] == [
            *(start for start, *_ in spans),
            len(data),
        ]
        assert (
            len(spans) == 1 or len(levels[doc_id, level + 1]) <= (len(spans) + 1) // 2
        )
        for start, end, name in spans:
            assert phrase_by_name.setdefault(name, data[start:end]) == data[start:end]


def test_interior_phrases_are_independent_of_passage_offset(spark):
    passage = generate_text(1, 1500)
    prefixes = ["", "q", generate_text(2, 7), generate_text(3, 333)]
    levels = parse(
        spark,
        [prefix + passage + generate_text(len(prefix), 20) for prefix in prefixes],
    )
    for level, margin in [(1, 20), (2, 60), (3, 200), (4, 700)]:
        interiors = [
            {
                (start - len(prefix), end - len(prefix), name)
                for start, end, name in levels[doc_id, level]
                if margin <= start - len(prefix)
                and end - len(prefix) <= len(passage) - margin
            }
            for doc_id, prefix in enumerate(prefixes)
        ]
        assert interiors[0] and all(interior == interiors[0] for interior in interiors)


def test_estimate_jaccard_approximates_exact_phrase_similarity(spark):
    text = generate_text(1, 900)
    texts = [
        text,
        text[:3000] + generate_text(2, 300),
        generate_text(3, 50) + text,
        generate_text(4, 900),
    ]
    names = defaultdict(set)
    for (doc_id, _), spans in parse(spark, texts, first_level=2).items():
        names[doc_id] |= {name for *_, name in spans}
    exact = [
        len(names[0] & names[n]) / len(names[0] | names[n]) for n in range(len(texts))
    ]
    pairs_df = create_metrics_df(
        spark, [(text, other) for other in texts], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    estimates = [
        row[0] for row in fingerprints_df.select(estimate_jaccard("a", "b")).collect()
    ]
    assert estimates[0] == 1 and estimates == pytest.approx(exact, abs=0.13)
    assert estimates[1] > 0.4 > 0.2 > estimates[3]


def test_fingerprints_are_deterministic_and_unique_per_text(spark):
    rows = [*edge_case_rows(), (1, generate_text(9010, 60_000) + ".", "en", "web")]
    baseline = fingerprint_documents(documents(spark, rows).coalesce(1)).collect()
    assert_same_rows(
        fingerprint_documents(documents(spark, rows[::-1]).repartition(7)), baseline
    )
    assert len(baseline) == len(rows)
    assert len({row.fingerprint for row in baseline}) == len(
        {row[1] or "" for row in rows}
    )


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
