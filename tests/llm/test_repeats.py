"""Tests for suffix sorting under hash collisions and substring deduplication against brute force."""

import math
import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.jobs import read_documents
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.suffix_sort import MODULUS, sort_suffixes
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, numbered_rows, edge_case_rows, generate_text


@settings(deadline=None)
@given(
    st.text("ab\x00", min_size=2, max_size=30),
    st.sampled_from([MODULUS, 61]),
    st.data(),
)
def test_suffixes_are_sorted_within_buckets(text, modulus, data):
    text, boundary = text.encode(), data.draw(st.integers(1, len(text) - 1))
    starts = np.arange(len(text))
    buckets = np.array([0, boundary, len(text)])
    array = np.frombuffer(text, np.uint8)
    result = sort_suffixes(array, starts, len(text) - starts, buckets, modulus)
    order = sorted(
        range(len(text)), key=lambda start: (start >= boundary, text[start:])
    )
    adjacent_pairs = ([text[a:], text[b:]] for a, b in zip(order, order[1:]))
    lcp = [-1] + [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]
    lcp[boundary] = -1
    assert (result.order.tolist(), result.common.tolist()) == (order, lcp)


def reference_remove_repeats(rows, length):
    docs = [
        (r[0], math.inf if r[0] is None else r[0], (r[1] or "").encode()) for r in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for doc_id, rank, data in docs:
        spans = []
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + length))
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, len(data), tuple(spans), retained_bytes


def assert_matches_reference(docs, length=50, **options):
    results = remove_duplicate_substrings(docs, length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    ]
    assert_same_rows(actual, reference_remove_repeats(docs.collect(), length))


@pytest.mark.parametrize(
    "length, hot_anchor_count", [(50, 5000), (50, 3), (17, 8), (100, 5000)]
)
def test_deduplication_matches_reference_for_all_overlap_types(
    spark, length, hot_anchor_count
):
    rng = random.Random(length)
    source = generate_text(1, 400, "fr")

    def join_random_substrings(seed):
        starts = [rng.randrange(len(source)) for _ in range(5)]
        parts = [
            source[start : start + rng.randint(length // 2, 2 * length)]
            for start in starts
        ]
        return generate_text(seed, seed % 3).join(parts)

    passage = generate_text(2, 99)[:length]
    texts = [
        *map(join_random_substrings, range(60)),
        *("".join(rng.choices("ab", [9, 1], k=400)) for _ in range(10)),
        *("a" * size for size in (length - 1, length, 40_000, length + 1)),
        *(
            passage[:20],
            passage[20:],
            passage,
            passage[:-1] + "#",
            passage,
            passage * 2,
        ),
        *(generate_text(9005, 70), generate_text(9010, 60_000)[30_000:70_000]),
    ]
    docs = documents(spark, numbered_rows(texts) + edge_case_rows())
    assert_matches_reference(docs, length, hot_anchor_count=hot_anchor_count)


def test_deduplication_matches_reference_on_corpus(spark, tiny_dir):
    assert_matches_reference(read_documents(spark, tiny_dir))


@pytest.mark.parametrize("texts", [[], [None, "short", "short"]])
def test_empty_input_or_short_texts(spark, texts):
    assert_matches_reference(documents(spark, numbered_rows(texts)))
