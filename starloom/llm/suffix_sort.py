"""Sort selected suffixes of a text with mergesort, using polynomial hashes for comparisons.

Prefix hashes give any substring's hash in constant time, so binary search finds the longest common
prefix (LCP) of two suffixes in logarithmic time, and the next byte determines their order. A hash
collision could misplace a suffix, so the result is verified against the raw bytes and the sort is
retried with a different base if verification fails.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from starloom.llm.arrays import concat_ranges

# A prime below 2**31, so that the product of two residues fits in 64 bits.
MODULUS = 2**31 - 1


@dataclass(frozen=True)
class SuffixOrder:
    """Sorted suffix indices (``order``) and each one's LCP length with its predecessor (``common``)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per suffix, grouping by bucket and the first ``prefix_length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


class _HashedSuffixes:
    """Suffixes ``text[start:start + length]`` with the prefix hashes of the text."""

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self.text = text
        self.starts = starts
        self.lengths = lengths
        self.modulus = modulus
        table_size = int(np.sqrt(len(text))) + 1
        low_powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(table_size)]
        )
        high_powers = np.array(
            [
                pow(base, exponent * table_size, modulus)
                for exponent in range(table_size)
            ]
        )
        powers = self._reduced(np.outer(high_powers, low_powers).reshape(-1))
        self.shifts = powers[starts]
        sums = np.zeros(len(text) + 1, np.int64)
        np.cumsum(self._reduced(text * powers[: len(text)]), out=sums[1:])
        self.prefixes = self._reduced(sums).astype(np.int32)

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        """Compute ``values % modulus`` in place; in NumPy, division by a constant is faster than ``%``."""
        values -= values // self.modulus * self.modulus
        return values

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find the LCP length of each suffix pair by binary search."""
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        left_prefixes = self.prefixes[left_starts]
        right_prefixes = self.prefixes[right_starts]
        left_shifts = self.shifts[left]
        right_shifts = self.shifts[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            difference = (
                self.prefixes[left_starts + candidate_lcp] - left_prefixes
            ) * right_shifts
            difference -= (
                self.prefixes[right_starts + candidate_lcp] - right_prefixes
            ) * left_shifts
            lcp += (candidate_lcp - lcp) * (self._reduced(difference) == 0)
        return lcp

    def byte_after(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 past its end."""
        next_bytes = self.text.take(
            self.starts[suffixes] + offsets, mode="clip"
        ).astype(np.int16)
        return np.where(offsets < self.lengths[suffixes], next_bytes, -1)

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left suffix of each pair sorts strictly before the right."""
        lcp = self.common_extension(left, right)
        return self.byte_after(left, lcp) < self.byte_after(right, lcp)

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has exactly the given LCP."""
        left_positions = concat_ranges(self.starts[left], lcp)
        right_positions = left_positions + np.repeat(
            self.starts[right] - self.starts[left], lcp
        )
        left_bytes = self.byte_after(left, lcp)
        right_bytes = self.byte_after(right, lcp)
        is_ordered = (left_bytes < right_bytes) | ((left_bytes < 0) & (right_bytes < 0))
        return bool(
            is_ordered.all()
            and (self.text[left_positions] == self.text[right_positions]).all()
        )


def _mergesort(suffixes: _HashedSuffixes, bucket_offsets: np.ndarray) -> np.ndarray:
    """Sort all buckets at once, merging by binary-searching the left run for each right-run suffix."""
    sizes = np.diff(bucket_offsets)
    order = np.arange(bucket_offsets[-1])
    for width in (2**level for level in range(int(sizes.max() - 1).bit_length())):
        unsorted = sizes > width
        indices = concat_ranges(bucket_offsets[:-1][unsorted], sizes[unsorted])
        rank = concat_ranges(0, sizes[unsorted])
        is_right = rank & width != 0
        right_suffixes = order[indices[is_right]]
        high = (indices - (rank & (width - 1)))[is_right]
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = suffixes.precedes(right_suffixes[active], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        sort_keys = 2 * indices + 1
        sort_keys[is_right] = 2 * low
        order[indices] = order[indices[np.argsort(sort_keys, kind="stable")]]
    return order


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_offsets: np.ndarray,
    modulus: int = MODULUS,
) -> SuffixOrder:
    """Sort the suffixes ``text[start:start + length]`` within each bucket.

    Bucket i holds the suffixes from ``bucket_offsets[i]`` to ``bucket_offsets[i + 1]`` and must not
    be empty. The sort is stable. The first suffix in each bucket has an LCP length of -1.
    """
    non_first_indices = np.delete(np.arange(len(starts)), bucket_offsets[:-1])
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _HashedSuffixes(text, starts, lengths, base, modulus)
        order = _mergesort(suffixes, bucket_offsets)
        adjacent_pairs = order[non_first_indices - 1], order[non_first_indices]
        lcp = np.full(len(starts), -1)
        lcp[non_first_indices] = suffixes.common_extension(*adjacent_pairs)
        if suffixes.confirms(*adjacent_pairs, lcp[non_first_indices]):
            return SuffixOrder(order, lcp)
