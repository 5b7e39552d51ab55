"""Tests that token IDs match the tokenizer and packing meets capacity limits with little padding."""

import math
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from starloom.llm.tokenizing import DEFAULT_TOKENIZER_FILE, Encoder
from starloom.runtime import pin
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, numbered_rows, edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    *" \n\t.,'a1é<  　\x1c\x85",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
    "\U0001f600",
]


def tokenizer_json(name=DEFAULT_TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(tokenizer_json(request.param)), Tokenizer.from_str(
        tokenizer_json(request.param)
    )


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def reference_best_fit(lengths, capacity):
    limits, bins, placements = (
        (capacity.tokens, capacity.documents, capacity.attention),
        [],
        {},
    )
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand, costs = (lengths[piece], 1, lengths[piece] ** 2), {}
        for bin_index, remaining in enumerate(bins):
            if all(
                available >= required for available, required in zip(remaining, demand)
            ):
                costs[bin_index] = sum(
                    weight
                    * ((r - d) ** 2 if capacity.rule == "norm" else r * d)
                    / limit**2
                    for weight, r, d, limit in zip(
                        capacity.weights, remaining, demand, limits
                    )
                )
        best_bin = min(costs, key=costs.get, default=len(bins))
        bins += [limits] * (best_bin == len(bins))
        placements[piece] = best_bin, limits[0] - bins[best_bin][0]
        bins[best_bin] = tuple(
            available - required for available, required in zip(bins[best_bin], demand)
        )
    return [placements[piece] for piece in range(len(lengths))]


@given(
    st.lists(st.integers(1, 32), min_size=1, max_size=60),
    st.sampled_from(["norm", "dot"]),
)
def test_best_fit_matches_reference_with_all_constraints_active(lengths, rule):
    capacity = Capacity(
        tokens=64, documents=4, attention=1024, weights=(1, 0.5, 0.25), rule=rule
    )
    assert list(zip(*capacity.best_fit(np.array(lengths)))) == reference_best_fit(
        lengths, capacity
    )


def validate_packed_sequences(placements, capacity):
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        assert len(pieces) <= capacity.documents
        assert sum(piece.length for piece in pieces) <= capacity.tokens
        assert sum(piece.length**2 for piece in pieces) <= capacity.attention
    return sequences


def test_documents_round_trip_through_packed_sequences(spark):
    boundary_texts = [" a" * count for count in (2047, 2048, 4095)]
    rows = edge_case_rows() + numbered_rows(
        [*boundary_texts, *(generate_text(n, 13 * n) for n in range(80))]
    )
    tokenizer = Tokenizer.from_str(tokenizer_json())
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = list(range(len(ids), 0, -2048))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )

    packed_df = pin(pack_documents(documents(spark, rows)))
    pieces = packed_df.collect()
    sequences = dict(assemble_sequences(packed_df).drop("lengths").collect())
    actual = [
        (*p[:4], sequences[p.sequence_id][4 * p.offset :][: 4 * p.length])
        for p in pieces
    ]
    assert_same_rows(actual, expected)
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len(validate_packed_sequences(pieces, Capacity())) <= min_sequences + 2


def test_windowed_packing_handles_many_equal_length_pieces(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 700, id * 7919 % 1500 + 1) AS length"
    )
    placements = pack_pieces(pieces_df, Capacity(), partitions=1).collect()
    min_sequences = sum(piece.length for piece in placements) / 2048
    assert (
        len(placements) == 30_000
        and len(validate_packed_sequences(placements, Capacity()))
        < 1.15 * min_sequences
    )


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
