"""Exact substring deduplication across documents, using a sparse suffix array.

A full suffix array would be many times the size of the corpus. Instead, each window of
``min_bytes`` is assigned an anchor (its minimizer): the position of the lowest-hashing substring
of about half that length. Equal windows have the same anchor at the same offset, and adjacent
windows usually share one, so only one position in fourteen has to be sorted.

1. Count anchors across the corpus. An anchor that occurs once cannot be in a duplicate window.
2. Shuffle the text around each remaining anchor (an excerpt) to that anchor's shard. To avoid
   skew, the windows of a hot anchor are instead partitioned individually by their own hash.
3. In each shard, sort the suffixes that start at the anchors and the reversed prefixes that end
   there. Two windows are equal if their anchors' forward and backward common extensions cover them.
4. For each excerpt, flag the windows that also occur in a document with a smaller id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct,
    list_sums,
    mix64,
    slice_by_size,
    concat_ranges,
    records,
    run_offsets,
    run_starts,
    sort_hashes,
)
from starloom.llm.blocks import Blocks
from starloom.llm.rows import select_id_and_text
from starloom.llm.suffix_sort import sort_suffixes
from starloom.llm.texts import Spans, Texts

HOT_ANCHOR_COUNT = 5_000
_MAX_WINDOWS = 32
_SCAN_BYTES = 2**15
_EXCERPT_BATCH_SIZE = 2**13
_NO_ID = np.iinfo(np.int64).max

# A run of `windows` consecutive windows starting at byte `start`, with its anchor at offset `lead`.
_RUN_DTYPE = np.dtype(
    [("key", "<u8"), ("start", "<u4"), ("lead", "u1"), ("windows", "u1")], align=True
)

_SCHEMA = """doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>,
             kept binary"""


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, hot_anchor_count: int = HOT_ANCHOR_COUNT
) -> DataFrame:
    """Remove substrings of ``min_bytes`` UTF-8 bytes that also occur in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte
    ranges (end exclusive) and the ``kept`` bytes. ``kept`` is binary because a removal may split a
    character. Matches are found in the original input, may overlap, and never span documents.
    ``hot_anchor_count`` limits how many occurrences are sorted together and does not affect the result.

    Null text is treated as empty, and a null id as the largest id. Repeats within a single text or
    between rows with the same id do not count as duplicates. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_bytes < 16:
        raise ValueError("Repeats must be at least 16 bytes long.")
    blocks = Blocks.of(select_id_and_text(docs))
    search = _RepeatSearch(min_bytes, hot_anchor_count, blocks.filter_mask)
    return (
        blocks.totals(search.count_anchors)
        .ask(
            search.list_excerpts,
            search.excerpt_kind,
            search.find_earlier_windows,
            np.uint32,
        )
        .apply(search.cut, _SCHEMA)
    )


def _chunks(count: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class _RepeatSearch:
    """Pipeline stages for finding duplicate windows of ``length`` bytes."""

    length: int
    hot_count: int
    key_mask: np.uint64

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions in a window."""
        return min(self.length // 2 + 1, _MAX_WINDOWS)

    @property
    def width(self) -> int:
        """Maximum excerpt size in bytes, rounded up to a multiple of eight."""
        return (self.length + self.choices + 6) // 8 * 8

    @property
    def excerpt_kind(self) -> np.dtype:
        """Dtype of an excerpt: a run's text and the smallest id that contains it in the block."""
        run_fields = [("key", "<u8"), ("lead", "u1"), ("windows", "u1")]
        return np.dtype([*run_fields, ("doc_id", "<i8"), ("text", "u1", self.width)])

    def _runs(self, texts: Texts) -> np.ndarray:
        """Group all windows of the texts into consecutive runs that share an anchor."""
        anchor_bytes = self.length - self.choices + 1
        batches = [np.empty(0, _RUN_DTYPE)]
        uint64_view = np.ndarray(
            max(len(texts.data) - 7, 0), "<u8", texts.data, strides=1
        )
        is_valid_start = np.ones(len(texts.data), bool)
        tail_lengths = np.minimum(np.diff(texts.bounds), self.length - 1)
        is_valid_start[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        for chunk in _chunks(texts.bounds[-1] - self.length + 1, _SCAN_BYTES):
            n_positions = chunk.stop - chunk.start + self.choices - 1
            words = mix64(
                uint64_view[chunk.start : chunk.start + n_positions + anchor_bytes - 8]
            )
            hashes = words[anchor_bytes - 8 :].copy()
            for offset in range(0, anchor_bytes - 8, 8):
                hashes *= GOLDEN_GAMMA
                hashes += words[offset : offset + n_positions]
            packed_hashes = hashes >> 16 << 16 | np.arange(n_positions, dtype=np.uint64)
            anchors = _sliding_minimum(packed_hashes, self.choices).astype(np.uint16)
            bounds = run_offsets(run_starts(anchors, is_valid_start[chunk]))
            is_valid_run = is_valid_start[chunk][bounds[:-1]]
            first = bounds[:-1][is_valid_run]
            n_windows = np.diff(bounds)[is_valid_run]
            key = mix64(hashes[anchors[first]]) & self.key_mask
            anchor_offsets = anchors[first] - first
            start = chunk.start + first
            batches.append(
                records(
                    _RUN_DTYPE,
                    key=key,
                    start=start,
                    lead=anchor_offsets,
                    windows=n_windows,
                )
            )
        return np.concatenate(batches, dtype=_RUN_DTYPE)

    def count_anchors(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct anchor keys and their counts."""
        keys = np.sort(self._runs(Texts.of(block["text"]))["key"])
        bounds = run_offsets(run_starts(keys))
        return keys[bounds[:-1]], np.diff(bounds)

    def _shared_runs(self, texts: Texts, anchor_counts: np.ndarray) -> np.ndarray:
        """Return runs with a non-unique anchor, splitting hot-anchor runs into single windows."""
        runs = self._runs(texts)
        counts = anchor_counts[distinct(runs["key"])[1]]
        is_hot = counts > self.hot_count
        shared_runs = [runs[(counts > 1) & ~is_hot]]
        hot_runs = runs[is_hot]
        for chunk in _chunks(len(hot_runs), _EXCERPT_BATCH_SIZE):
            starts = concat_ranges(
                hot_runs["start"][chunk].astype(np.int64), hot_runs["windows"][chunk]
            )
            split_runs = np.zeros(len(starts), _RUN_DTYPE)
            split_runs["start"], split_runs["windows"] = starts, 1
            split_runs["key"] = self._text_hashes(self._text(texts, split_runs))
            shared_runs.append(split_runs)
        return np.concatenate(shared_runs, dtype=_RUN_DTYPE)

    def _text(self, texts: Texts, runs: np.ndarray) -> np.ndarray:
        """Return one zero-padded row of bytes per run."""
        excerpts = sliding_window_view(texts.array, self.width)[runs["start"]]
        sizes = np.arange(self.choices + 1)[:, None] + self.length - 1
        excerpts *= (np.arange(self.width) < sizes)[runs["windows"]]
        return excerpts

    @staticmethod
    def _text_hashes(excerpts: np.ndarray) -> np.ndarray:
        words = excerpts.view("<u8")
        return mix64(
            (words ^ words >> 29) @ (mix64(np.arange(words.shape[1])) | np.uint64(1))
        )

    def _grouped_runs(self, block: pa.Table, anchor_counts: np.ndarray) -> tuple:
        """Group identical runs; return the texts, shared runs sorted by key, doc ids and group offsets."""
        texts = Texts.of(block["text"])
        texts = Texts(texts.data + bytes(self.width), texts.bounds)
        runs = self._shared_runs(texts, anchor_counts)
        hashes = np.empty(len(runs), np.uint64)
        for chunk in _chunks(len(runs), _EXCERPT_BATCH_SIZE):
            hashes[chunk] = self._text_hashes(self._text(texts, runs[chunk]))
        order = sort_hashes(hashes)[1]
        runs = runs[order[sort_hashes(runs["key"][order])[1]]]
        is_group_start = run_starts(runs["key"], runs["lead"], runs["windows"])
        duplicate_candidates = np.flatnonzero(~is_group_start)
        for chunk in _chunks(len(duplicate_candidates), _EXCERPT_BATCH_SIZE):
            indices = duplicate_candidates[chunk]
            differences = self._text(texts, runs[indices]) != self._text(
                texts, runs[indices - 1]
            )
            is_group_start[indices] = differences.any(axis=1)
        ids = block["doc_id"].fill_null(_NO_ID).to_numpy()
        rows = np.searchsorted(texts.bounds, runs["start"], "right") - 1
        return texts, runs, ids[rows], run_offsets(is_group_start)

    def list_excerpts(self, block: pa.Table, anchor_counts: np.ndarray) -> np.ndarray:
        """Return the block's distinct excerpts around anchors that occur more than once."""
        texts, runs, ids, group_offsets = self._grouped_runs(block, anchor_counts)
        runs = runs[group_offsets[:-1]]
        excerpts = np.empty(len(runs), self.excerpt_kind)
        excerpts[["key", "lead", "windows"]] = runs[["key", "lead", "windows"]]
        excerpts["doc_id"] = np.minimum.reduceat(ids, group_offsets[:-1])
        for chunk in _chunks(len(runs), _EXCERPT_BATCH_SIZE):
            excerpts["text"][chunk] = self._text(texts, runs[chunk])
        return excerpts

    def find_earlier_windows(self, excerpts: np.ndarray) -> np.ndarray:
        """Return a bitmask per excerpt in a shard, marking windows that also occur under a smaller id."""
        keys, order = sort_hashes(excerpts["key"])
        sizes = np.diff(run_offsets(run_starts(keys)))
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        bounds = lengths_to_offsets(sizes)
        duplicate_masks = np.zeros(len(excerpts), np.uint32)
        for buckets in slice_by_size(sizes, _EXCERPT_BATCH_SIZE):
            indices = order[bounds[buckets.start] : bounds[buckets.stop]]
            duplicate_masks[indices] = self._compare(
                excerpts[indices], lengths_to_offsets(sizes[buckets])
            )
        return duplicate_masks

    def _compare(self, excerpts: np.ndarray, bucket_offsets: np.ndarray) -> np.ndarray:
        text = excerpts["text"].reshape(-1)
        ids = excerpts["doc_id"].copy()
        anchor_offsets = excerpts["lead"].astype(np.int64)
        n_windows = excerpts["windows"].astype(np.int64)
        anchors = np.arange(len(excerpts)) * self.width + anchor_offsets
        forward = sort_suffixes(
            text, anchors, n_windows + self.length - 1 - anchor_offsets, bucket_offsets
        )
        reversed_prefixes = excerpts["text"][:, self.choices - 1 :: -1].reshape(-1)
        anchors = np.arange(1, len(excerpts) + 1) * self.choices - anchor_offsets
        backward = sort_suffixes(
            reversed_prefixes, anchors, anchor_offsets, bucket_offsets
        )

        duplicate_masks = np.zeros(len(excerpts), np.int64)
        for offset in range(self.choices):
            candidates = np.flatnonzero(
                (anchor_offsets >= offset) & (anchor_offsets - n_windows < offset)
            )
            prefix_classes = backward.classes(offset)
            suffix_classes = forward.classes(self.length - offset)
            classes, order = sort_hashes(
                mix64(prefix_classes[candidates] << 32 | suffix_classes[candidates])
            )
            candidates = candidates[order]
            bounds = run_offsets(run_starts(classes))
            min_ids = np.minimum.reduceat(ids[candidates], bounds[:-1])
            duplicates = candidates[
                ids[candidates] > np.repeat(min_ids, np.diff(bounds))
            ]
            duplicate_masks[duplicates] |= 1 << (anchor_offsets[duplicates] - offset)
        return duplicate_masks

    def cut(
        self, block: pa.Table, anchor_counts: np.ndarray, duplicate_masks: np.ndarray
    ) -> dict:
        """Remove windows that also occur under a smaller id from the block's texts."""
        texts, runs, ids, group_offsets = self._grouped_runs(block, anchor_counts)
        sizes = np.diff(group_offsets)
        has_min_id = ids == np.repeat(
            np.minimum.reduceat(ids, group_offsets[:-1]), sizes
        )
        full_masks = (1 << runs["windows"].astype(np.int64)) - 1
        run_masks = np.where(has_min_id, np.repeat(duplicate_masks, sizes), full_masks)
        starts = runs["start"][run_masks > 0].astype(np.int64)
        run_masks = run_masks[run_masks > 0]
        # A run's windows start less than a window length apart, so its first and last duplicates overlap.
        first = np.frexp(run_masks & -run_masks)[1] - 1
        last = np.frexp(run_masks)[1] - 1
        ends = np.sort(starts + last + self.length)
        removed = _merge_spans(np.sort(starts + first), ends, texts.bounds)
        sizes = {"doc_id": block["doc_id"], "n_bytes": np.diff(texts.bounds)}
        return sizes | _remove_spans(texts, removed)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray
) -> Spans:
    """Merge overlapping or adjacent spans within each text. Starts and ends must each be sorted."""
    is_span_start = run_starts(np.searchsorted(text_bounds, starts, "right"))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[run_offsets(is_span_start)[1:] - 1]
    return Spans(starts, ends, np.searchsorted(starts, text_bounds))


def _remove_spans(texts: Texts, removed: Spans) -> dict:
    """Remove the spans from the texts and return the ``removed`` and ``kept`` columns."""
    text_starts = np.repeat(texts.bounds[:-1], removed.counts)
    spans = pa.StructArray.from_arrays(
        [removed.starts - text_starts, removed.ends - text_starts], ["start", "end"]
    )
    kept_ranges = zip(
        [0, *removed.ends.tolist()], [*removed.starts.tolist(), texts.bounds[-1]]
    )
    kept_bytes = b"".join(texts.data[start:end] for start, end in kept_ranges)
    sizes = np.diff(texts.bounds) - list_sums(
        removed.ends - removed.starts, removed.bounds
    )
    return {
        "removed": pa.ListArray.from_arrays(removed.bounds.astype(np.int32), spans),
        "kept": Texts(kept_bytes, lengths_to_offsets(sizes)).to_arrow(),
    }
