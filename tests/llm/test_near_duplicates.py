"""Tests for banded edit distance and near-duplicate clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.alignment import banded_edit_distance, within_edit_distance
from starloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from starloom.llm.rows import select_id_and_text, text_hash, join_decisions
from starloom.runtime import pin_columnar
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import (
    ascii_lower,
    documents,
    numbered_rows,
    edge_case_rows,
    generate_text,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    right = np.array(right)
    row = offsets
    for i, symbol in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != symbol)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@given(SEQUENCES, SEQUENCES, st.integers(0, 26))
def test_banded_edit_distance_is_exact_within_limit(left, right, limit):
    distance, (shorter, longer) = edit_distance(left, right), sorted(
        (left, right), key=len
    )
    assert min(banded_edit_distance(longer, shorter, limit), limit + 1) == min(
        distance, limit + 1
    )
    assert within_edit_distance(np.array(left), np.array(right), limit) == (
        distance <= limit
    )


def test_band_widens_up_to_distance_limit():
    original = np.random.default_rng(1).integers(0, 50, 2000)
    edited = np.insert(
        np.delete(original, slice(100, 700, 3)), np.arange(900, 1500, 4), 77
    )
    distance = int(edit_distance(original, edited))
    assert within_edit_distance(original, edited, distance)
    assert not within_edit_distance(original, edited, distance - 1)


def reference_classes(rows):
    """Return the members of each row's near-duplicate class by comparing all pairs."""
    sequences = []
    for row in rows:
        tokens = words(ascii_lower(row[1]))
        sequences.append(
            [hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))]
        )
    labels = list(range(len(rows)))
    for a, b in combinations(labels, 2):
        shorter, longer = sorted((sequences[a], sequences[b]), key=len)
        if (
            labels[a] != labels[b]
            and 2 * len(shorter) >= len(longer)
            and set(shorter) & set(longer)
        ):
            if 5 * edit_distance(shorter, longer) <= len(longer):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    return [
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    ]


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = [f"new{seed}"] * rng.randint(0, 1)
    return " ".join(tokens)


def test_classes_match_all_pairs_reference(spark):
    base = generate_text(1, 200)
    boilerplate = generate_text(2, 90)
    revisions = [generate_text(3, 150)]
    for step in range(12):
        revisions.append(apply_random_edits(revisions[-1], step, 5))
    texts = [
        *(apply_random_edits(base, seed, seed % 20) for seed in range(40)),
        *revisions,
        *(
            f"{boilerplate} {generate_text(100 + n // 2, 10 + 4 * (n // 2))} {n}"
            for n in range(30)
        ),
        *(
            f"{generate_text(4, 80)} {generate_text(5, 80)}",
            f"{generate_text(5, 80)} {generate_text(4, 80)}",
        ),
        *(
            "la " * 100,
            "la " * 110,
            "la " * 300,
            "Two words",
            "two\nWORDS",
            "two words more",
        ),
    ]
    rows = numbered_rows(texts) + edge_case_rows()
    expected = [
        (
            row[0],
            min((r[0] for r in members if r[0] is not None), default=None),
            len(members),
        )
        for row, members in zip(rows, reference_classes(rows))
    ]
    classes_df = near_duplicate_classes(documents(spark, rows))
    assert_same_rows(classes_df.select("doc_id", "class_id", "class_size"), expected)


def test_pairs_at_threshold_are_matched_despite_shared_boilerplate(spark):
    """Each text has 200 shingles: 138 shared by all texts and 22 more shared within its pair."""
    boilerplate, texts = generate_text(6, 142), []
    for doc_id in range(600):
        pair_words = [f"pair{doc_id // 2}-{i}" for i in range(22)]
        unique_words = [f"own{doc_id}-{i}" for i in range(40)]
        texts.append(" ".join([boilerplate, *pair_words, *unique_words]))
    results = near_duplicate_classes(documents(spark, numbered_rows(texts))).collect()
    assert sum(row.class_size == 2 for row in results) == 600
    assert all(row.class_id == row.doc_id // 2 * 2 for row in results)


def test_deduplication_keeps_one_complete_row_per_class(spark):
    rows = [
        *edge_case_rows(),
        (9011, apply_random_edits(generate_text(9010, 60_000), 1, 30), "en", "web"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {row for row in rows if words(row[1]) and row[0] != 9011} | {rows[0]}
    assert_same_rows([row[:4] for row in deduplicated_df.collect()], expected)


def test_join_decisions_shuffles_each_side_once(spark):
    docs = pin_columnar(documents(spark, edge_case_rows(100)))
    decisions_df = pin_columnar(select_id_and_text(docs, text_hash()).drop("text"))
    plan = physical_plan(join_decisions(docs, decisions_df, "left_semi", once=True))
    assert plan.count("Exchange") == 2


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
