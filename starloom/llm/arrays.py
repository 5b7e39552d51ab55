"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes without collisions."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def extend(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets, including the end offset of the last run."""
    return np.flatnonzero(np.append(is_start, True))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order and the stable permutation that sorts them.

    Sorting values is much cheaper than ``argsort``, so each hash's index is first packed into its
    low bits. A stable sort fixes the few hashes this leaves out of order at almost no cost.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        fixup_order = np.argsort(hashes, kind="stable")
        return hashes[fixup_order], order[fixup_order]
    return hashes, order


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices that reconstruct the input."""
    hashes, order = sort_hashes(hashes)
    is_first = run_starts(hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return hashes[is_first], inverse


def count_prior_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element within its own list."""
    keys, order = sort_hashes(extend(hashes, parent_indices(offsets)))
    counts = np.empty(len(hashes), np.int64)
    counts[order] = concat_ranges(0, np.diff(run_offsets(run_starts(keys))))
    return counts


def records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype ``kind`` from its columns."""
    return np.rec.fromarrays([fields[name] for name in kind.names], kind).view(
        kind, np.ndarray
    )


def lookup_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys found in ``sorted_keys`` and their indices in that array."""
    indices = np.searchsorted(sorted_keys, query_keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == query_keys[found]
    return found, indices[found]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size up to ``max_size``, or of one oversized row."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
