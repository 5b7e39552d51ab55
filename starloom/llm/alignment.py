"""Alignment of integer sequences using banded edit distance and patience diff."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

_INITIAL_BAND_WIDTH = 60


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts as a single diagonal and is widened only while no alignment is found.
    """
    for _ in ("prefix", "suffix"):
        common_length = _common_prefix_length(left, right)
        left = left[common_length:][::-1]
        right = right[common_length:][::-1]
    short, long = sorted((left, right), key=len)
    if (
        np.count_nonzero(short != long[: len(short)]) + len(long) - len(short)
        <= max_distance
    ):
        return True
    short = short.tolist()
    long = long.tolist()
    band_width = _INITIAL_BAND_WIDTH
    while 4 * band_width < max_distance:
        if banded_edit_distance(long, short, band_width) <= band_width:
            return True
        band_width *= 8
    return banded_edit_distance(long, short, max_distance) <= max_distance


def banded_edit_distance(
    long: Sequence[int], short: Sequence[int], max_distance: int
) -> int:
    """Return the edit distance if it is at most ``max_distance``, otherwise a value above that.

    Only the diagonals reachable within that bound are computed, one column at a time, as bit
    vectors of the deltas between adjacent cells (Myers, 1999; Hyyrö, 2003). In Hyyrö's notation,
    ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and
    ``d0`` marks zero diagonal deltas.
    """
    distance = len(long) - len(short)
    if distance > max_distance:
        return distance
    slack = (max_distance - distance) // 2
    width = distance + 2 * slack + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (distance + slack)
    vp, vn = band_mask >> slack << slack, 0
    # Maps each symbol to a start row and a bitmask of its occurrences from that row onward.
    occurrences: dict[int, tuple[int, int]] = {}
    next_row = 0
    for top, symbol in enumerate(short, -slack):
        while next_row < top + width and next_row < len(long):
            row, mask = occurrences.get(long[next_row], (next_row, 0))
            if row < top:
                row, mask = top, mask >> (top - row)
            occurrences[long[next_row]] = row, mask | 1 << (next_row - row)
            next_row += 1
        row, mask = occurrences.get(symbol, (top, 0))
        match_mask = mask << (row - top) if row >= top else mask >> (top - row)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & last_diagonal:
            distance += 1
            if distance > max_distance:
                break
        hp, hn = vn | band_mask ^ (d0 | vp), vp & d0
        vp = hn | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return distance


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        chain = pair, chains[pile - 1] if pile else None
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [chain]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[int], start: int, stop: int
) -> dict[int, int]:
    positions = {}
    for pos in range(start, stop):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def patience_alignment(
    text: Sequence[int], template: Sequence[int]
) -> list[tuple[int, int]]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is
    kept. Each gap between anchors has its common prefix and suffix matched first, and is then
    aligned the same way, since words that repeat in the full sequence may be unique within a gap.
    """
    matches = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, template_lo, template_hi = gaps.pop()
        while (
            template_hi < len(template)
            and text_lo < text_hi
            and template_lo < template_hi
        ):
            if text[text_hi - 1] != template[template_hi - 1]:
                break
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            matches.append((text_hi, template_hi))
        while (
            text_lo < text_hi
            and template_lo < template_hi
            and text[text_lo] == template[template_lo]
        ):
            matches.append((text_lo, template_lo))
            text_lo = text_lo + 1
            template_lo = template_lo + 1
        template_positions = _unique_word_positions(template, template_lo, template_hi)
        text_positions = _unique_word_positions(text, text_lo, text_hi).items()
        candidates = [
            (pos, template_positions[word])
            for word, pos in text_positions
            if word in template_positions
        ]
        anchors = _longest_increasing_subsequence(candidates)
        if anchors:
            matches += anchors
            boundaries = [
                (text_lo - 1, template_lo - 1),
                *anchors,
                (text_hi, template_hi),
            ]
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)
