"""Document fingerprinting by locally consistent parsing (Sahinalp and Vishkin, 1996).

A text's bytes are split into phrases, each phrase is hashed, and the hashes are parsed recursively
until one remains. Boundaries come from deterministic coin tossing (Cole and Vishkin, 1986), so each
depends only on the five symbols before it and the one after. Equal substrings are therefore parsed
identically at any position, except for a few phrases at either end of each level.

A fingerprint is the root hash, which identifies the text, followed by a bottom-k sketch of its
phrase hashes, which is used to estimate the Jaccard similarity of two texts' phrases.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    size,
    sort_array,
    split,
    substring_index,
)

from starloom.llm.arrays import (
    extend,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    run_starts,
)
from starloom.llm.rows import select_id_and_text
from starloom.llm.texts import Rows, Texts, map_texts, make_text_udf

SKETCH_SIZE = 96
# Phrases at this level are about ten bytes long; shorter ones are common to all texts.
FIRST_SKETCHED_LEVEL = 2
# Four rounds reduce 64-bit hashes to six colours, which limits a phrase to eleven symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_WEIGHTS = mix64(np.arange(32)) | np.uint64(1)


@dataclass(frozen=True)
class _Level:
    """One level of the parse trees of the texts indexed by ``docs``.

    ``names`` holds the phrase hashes, ``bounds`` each text's offsets into them, and ``starts`` each
    phrase's byte offset.
    """

    docs: np.ndarray
    bounds: np.ndarray
    names: np.ndarray
    starts: np.ndarray

    def unfinished(self) -> "_Level":
        """Drop texts that are empty or already reduced to their root."""
        counts = np.diff(self.bounds)
        is_unfinished = counts > 1
        selection = (
            slice(None) if is_unfinished.all() else np.repeat(is_unfinished, counts)
        )
        offsets = np.append(0, np.cumsum(counts[is_unfinished]))
        return _Level(
            self.docs[is_unfinished],
            offsets,
            self.names[selection],
            self.starts[selection],
        )

    def grouped(self, group_starts: np.ndarray, hashes: np.ndarray) -> "_Level":
        """Collapse the groups beginning at ``group_starts`` into one symbol each."""
        return _Level(
            self.docs,
            np.searchsorted(group_starts, self.bounds),
            hashes,
            self.starts[group_starts],
        )


def _collapse_runs(level: _Level) -> _Level:
    """Collapse each run of equal symbols into one, since coin tossing needs neighbours to differ."""
    is_start = run_starts(level.names)
    is_start[level.bounds[:-1]] = True
    offsets = run_offsets(is_start)
    hashes = level.names[offsets[:-1]]
    lengths = np.diff(offsets)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = extend(hashes[runs], lengths[runs])
    return level.grouped(offsets[:-1], hashes)


def _reduce_colours(level: _Level) -> np.ndarray:
    """Apply Cole-Vishkin colour reduction to the symbols of a level.

    Each round recolours a symbol by the index and value of the lowest bit that differs from its
    left neighbour. Neighbours stay distinct while n colours are reduced to O(log n).
    """
    colours = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = colours ^ np.roll(colours, 1)
        diff_bits[level.bounds[:-1]] = 1
        lowest_bit = diff_bits & -diff_bits
        colours = 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)
    return colours


def _hash_phrases(level: _Level) -> _Level:
    """Split each text into phrases at interior local colour maxima and hash each phrase."""
    colours = _reduce_colours(level)
    is_start = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    is_start[level.bounds[1:] - 1] = False
    is_start[level.bounds[:-1]] = True
    offsets = run_offsets(is_start)
    weighted = level.names * _POSITION_WEIGHTS[concat_ranges(0, np.diff(offsets))]
    prefix_sums = np.cumsum(weighted)[offsets[1:] - 1]
    return level.grouped(
        offsets[:-1], mix64(np.diff(prefix_sums, prepend=np.uint64(0)))
    )


def _parse_levels(texts: Texts) -> Iterator[_Level]:
    """Yield parse levels bottom-up, from raw bytes until every text is reduced to its root."""
    hashes = mix64(np.arange(256))[texts.array]
    starts = np.arange(len(hashes), dtype=np.int32)
    level = _Level(np.arange(len(texts)), texts.bounds, hashes, starts)
    yield level
    while len((level := level.unfinished()).docs):
        level = _hash_phrases(_collapse_runs(level))
        yield level


def _compute_fingerprints(texts: Texts, sketch_size: int) -> list[str]:
    roots = np.zeros(len(texts), np.uint64)
    candidates = []
    for level_index, level in enumerate(_parse_levels(texts)):
        is_finished = np.diff(level.bounds) == 1
        roots[level.docs[is_finished]] = level.names[level.bounds[:-1][is_finished]]
        if level_index >= FIRST_SKETCHED_LEVEL:
            doc_indices = np.repeat(level.docs.astype(np.uint64), np.diff(level.bounds))
            candidates.append(doc_indices << 32 | level.names >> 32)
    doc_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    entries = np.sort(np.concatenate([*candidates, doc_prefixes[:-1] | roots >> 32]))
    entries = entries[run_starts(entries)]
    offsets = np.searchsorted(entries, doc_prefixes).tolist()
    hashes = entries.astype(">u4")
    return [
        f"{root:016x}:{hashes[start:stop][:sketch_size].tobytes().hex('-', 4)}"
        for root, start, stop in zip(roots.tolist(), offsets, offsets[1:])
    ]


def fingerprint(text: Column | str, sketch_size: int = SKETCH_SIZE) -> Column:
    """Compute a hex fingerprint, ``root:hash-hash-...``, with up to ``sketch_size`` phrase hashes.

    The result depends only on the text. A null text is treated as empty.
    """
    return make_text_udf(
        lambda texts: _compute_fingerprints(texts, sketch_size), "string"
    )(text)


def estimate_jaccard(
    left: Column | str, right: Column | str, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    Identical texts have similarity 1. The result is null if either fingerprint is null.
    """
    left_sketch, right_sketch = (
        split(substring_index(side, ":", -1), "-") for side in (left, right)
    )
    union_sketch = F.slice(
        sort_array(array_union(left_sketch, right_sketch)), 1, sketch_size
    )
    return size(
        array_intersect(array_intersect(left_sketch, right_sketch), union_sketch)
    ) / size(union_sketch)


def fingerprint_documents(docs: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids."""
    return select_id_and_text(docs).select(
        "doc_id", fingerprint("text", sketch_size).alias("fingerprint")
    )


def extract_phrases(docs: DataFrame, min_level: int = 4) -> DataFrame:
    """Return phrases from ``min_level`` up: ``doc_id``, ``level``, ``start``, ``end``, ``name``.

    Offsets are in UTF-8 bytes, end exclusive. Phrases grow about three times longer per level.
    Join on ``name``, the phrase hash, to find passages shared between documents. Texts that are
    null, empty or too short for the level produce no rows.
    """

    def extract(rows: Rows) -> dict:
        texts = Texts.of(rows["text"])
        columns = [np.empty((5, 0), np.int64)]
        for level_index, level in enumerate(_parse_levels(texts)):
            if level_index >= min_level:
                doc_indices = level.docs[parent_indices(level.bounds)]
                ends = np.append(level.starts, len(texts.data))[1:]
                spans = np.stack(
                    [level.starts, np.minimum(ends, texts.bounds[doc_indices + 1])]
                )
                levels = np.full(len(doc_indices), level_index)
                hashes = level.names.view(np.int64)
                columns.append(
                    np.vstack(
                        [doc_indices, levels, spans - texts.bounds[doc_indices], hashes]
                    )
                )
        doc_indices, *phrase_arrays = np.hstack(columns)
        phrase_columns = dict(zip(("level", "start", "end", "name"), phrase_arrays))
        return {"doc_id": rows["doc_id"].take(doc_indices)} | phrase_columns

    schema = "doc_id bigint, level bigint, start bigint, end bigint, name bigint"
    return map_texts(select_id_and_text(docs), extract, schema)
