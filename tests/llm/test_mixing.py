"""Tests that source mixing meets per-source targets in whole blocks within the repetition cap."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.jobs import source_mix
from starloom.llm.mixing import allocate_capped_targets, mix_sources, permute
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, words


@given(st.integers(1, 300), st.integers(0, 2**63))
def test_permute_returns_valid_permutation_for_any_key(size, key):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(size))
    assert size < 30 or permuted != sorted(permuted)


@pytest.mark.parametrize(
    "caps, expected",
    [
        ([99, 99, 99, 99], [30, 10, 20, 0]),
        ([12, 99, 99, 99], [12, 16, 32, 0]),
        ([12, 99, 25, 99], [12, 23, 25, 0]),
        ([1, 0, 3, 99], [1, 0, 3, 0]),
    ],
)
def test_allocation_above_cap_is_redistributed(caps, expected):
    assert allocate_capped_targets(
        np.array([3.0, 1, 2, 0]), np.array(caps), 60
    ) == pytest.approx(expected)


def test_slots_documents_and_sample_counts_are_consistent(spark):
    def generate_unique_words(doc_id):
        return " ".join(f"{doc_id}-{position}" for position in range(doc_id * 37 % 90))

    sources = ["big", "big", "big", "small", None]
    rows = [
        (doc_id, generate_unique_words(doc_id), "en", sources[doc_id % 5])
        for doc_id in range(150)
    ]
    options = {"total_share": 1.2, "block_words": 16, "shard_blocks": 20}
    weights = {"big": 1, "small": 9, None: 1}
    mixed = mix_sources(documents(spark, rows), weights, **options)
    pieces = mixed.pieces().collect()
    doc_stats = mixed.tally().collect()
    reordered_mix = mix_sources(
        documents(spark, rows[::-1]).repartition(5), weights, **options
    )
    assert_same_rows(reordered_mix.pieces(), pieces)

    word_counts = Counter(
        f"{p.doc_id}-{p.start + i}" for p in pieces for i in range(p.length)
    )
    assert word_counts == Counter(
        word for row in mixed.documents().collect() for word in words(row.text)
    )
    sampled_by_doc = {
        row[0]: sum(word_counts[word] for word in words(row[1])) for row in rows
    }
    assert {row.doc_id: row.taken for row in doc_stats} == sampled_by_doc
    for source, allowed_counts in [("big", {0, 1}), ("small", {2}), (None, {1, 2})]:
        source_stats = [row for row in doc_stats if row.source == source]
        assert sum(row.taken for row in source_stats) == round(source_stats[0].target)
        assert {
            word_counts[word]
            for row in rows
            if row[3] == source
            for word in words(row[1])
        } <= allowed_counts

    slot_sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == slot_sizes[piece.shard * 20 + piece.slot]
        slot_sizes[piece.shard * 20 + piece.slot] += piece.length
    assert sorted(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(size != 16 for size in slot_sizes.values()) <= 2 * len(weights)
    slots_per_shard = Counter(
        shard for shard, _ in {(p.shard, p.slot) for p in pieces if p.source == "big"}
    )
    assert len(set(slots_per_shard.values())) > 2


def test_upsampling_preserves_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    mixed = mix_sources(docs, lambda sources: [1] * len(sources), total_share=5)
    sizes = [
        (row[0], len(words(row[1])), 2 * len(words(row[1]))) for row in edge_case_rows()
    ]
    assert_same_rows(mixed.tally().select("doc_id", "size", "taken"), sizes)
    assert_same_rows(
        mixed.documents(), [row for row in docs.collect() if words(row.text)] * 2
    )


def test_default_mix_meets_weighted_targets(spark, tiny_dir):
    sources_df = (
        source_mix(spark, tiny_dir)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    _, sizes, targets, sampled = map(np.array, zip(*sorted(sources_df.collect())))
    assert (
        targets.sum() == pytest.approx(1.5 * sizes.sum())
        and abs(sampled - targets).max() <= 0.5
    )
    target_per_weight = (targets / np.resize([3, 1, 2], len(sizes)))[
        targets < 2 * sizes
    ]
    assert (targets <= 2 * sizes).all() and target_per_weight == pytest.approx(
        target_per_weight[0]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "web")]])
def test_empty_input_or_null_text(spark, rows):
    stats_df = mix_sources(documents(spark, rows), {"web": 1}).tally()
    assert_same_rows(stats_df, [(1, 0, 0, 0.0, 0, "web")] * len(rows))
