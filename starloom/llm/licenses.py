"""Detect license texts and notices in documents using patience alignment against templates.

An alignment cannot match a word more often than it occurs on either side, which gives an upper
bound on coverage. The bound is computed for whole batches of documents, then for each window of the
few documents that pass, so only spans that could reach the minimum coverage are aligned.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from starloom.llm.alignment import patience_alignment
from starloom.llm.arrays import lookup_sorted, parent_indices, run_starts
from starloom.llm.license_templates import TEMPLATES
from starloom.llm.rows import select_id_and_text
from starloom.llm.texts import UTF8_CONTINUATION, Rows, Spans, Texts, map_texts

# Maximum ratio of match length to template length, to allow for filled-in names and dates.
MAX_STRETCH = 1.5

_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 lead byte -> byte length for Latin-1 symbols and general punctuation (curly quotes, dashes).
_WIDE_PUNCTUATION = {0xC2: 2, 0xE2: 3}

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCHEMA = """doc_id bigint,
             matches array<struct<license:string,coverage:double,start:bigint,end:bigint>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find all text spans that contain at least ``min_coverage`` of a template's words, in order.

    ``templates`` holds (license name, text) pairs; see ``license_templates``. Matching ignores
    case, punctuation and line breaks. Overlaps are resolved by most matched words, then highest
    coverage, then template order.

    Returns one row per input row: ``doc_id``, sorted ``licenses``, and ``matches`` in text order,
    each with ``license``, ``coverage``, ``start`` and ``end`` (code point offsets, end exclusive).
    Null or empty texts have no matches. Null and duplicate ids are passed through, other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1.")
    scanned = map_texts(
        select_id_and_text(docs), _Scanner(templates, min_coverage).scan, _SCHEMA
    )
    licenses = sort_array(array_distinct("matches.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")


def _words(texts: Texts) -> tuple[np.ndarray, Spans]:
    """Return the hashes and spans of alphanumeric words, after ASCII lowercasing."""
    normalized = texts.lowered().array.copy()
    for lead_byte, width in _WIDE_PUNCTUATION.items():
        normalized.put(
            np.flatnonzero(normalized == lead_byte)[:, None] + np.arange(width),
            ord(" "),
            "clip",
        )
    texts = Texts(normalized.tobytes(), texts.bounds)
    words = texts.runs(_WORD_BYTES)
    return texts.hashes(words), words


@dataclass(frozen=True)
class _Template:
    """A template as word ids; a match must cover ``needed`` words and all ``required`` indices."""

    license: str
    words: list[int]
    required: frozenset[int]
    needed: int

    def _windows(self, word_ids: np.ndarray, window_size: int) -> list[int]:
        """Return the start positions of windows with enough template words, best overlap first."""
        hits = np.flatnonzero(np.isin(word_ids, self.words))
        positions = hits.tolist()
        words = word_ids[hits].tolist()
        missing = Counter(self.words)
        overlap = 0
        right = 0
        windows = []
        for start, left_word in zip(positions, words):
            while right < len(positions) and positions[right] < start + window_size:
                overlap += missing[words[right]] > 0
                missing[words[right]] -= 1
                right += 1
            if overlap >= self.needed:
                windows.append((-overlap, left_word != self.words[0], start))
            missing[left_word] += 1
            overlap -= missing[left_word] > 0
        return [start for *_, start in sorted(windows)]

    def occurrences(self, word_ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield non-overlapping matches as (matched word count, first position, last position)."""
        window_size = math.floor(MAX_STRETCH * len(self.words))
        covered = np.append(np.zeros(len(word_ids), bool), True)
        for start in self._windows(word_ids, window_size):
            num_available = np.append(
                covered[start : start + window_size], True
            ).argmax()
            if num_available < self.needed:
                continue
            pairs = patience_alignment(
                word_ids[start : start + num_available].tolist(), self.words
            )
            if len(pairs) >= self.needed and self.required <= {
                position for _, position in pairs
            }:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                covered[first : last + 1] = True
                yield len(pairs), first, last


class _Scanner:
    """Matches templates over a shared vocabulary; ``counts`` is a word-by-template count matrix."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        tokenized = [
            _words(Texts.of(pa.array(re.split(r"[][]", text)))) for _, text in templates
        ]
        if not tokenized or not all(len(hashes) for hashes, _ in tokenized):
            raise ValueError("There must be templates, and each must have words.")
        self.vocabulary = np.unique(np.concatenate([hashes for hashes, _ in tokenized]))
        self.templates = [
            _Template(
                license=name,
                words=np.searchsorted(self.vocabulary, hashes).tolist(),
                required=frozenset(
                    np.flatnonzero(parent_indices(spans.bounds) % 2).tolist()
                ),
                needed=math.ceil(min_coverage * len(hashes) - 1e-9),
            )
            for (name, _), (hashes, spans) in zip(templates, tokenized)
        ]
        counts = [
            np.bincount(t.words, minlength=len(self.vocabulary)) for t in self.templates
        ]
        self.counts = np.stack(counts, axis=1).astype(np.int32)

    def _candidates(
        self, text_indices: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, template indices) where the word overlap is high enough to match."""
        pairs, term_freqs = np.unique(
            text_indices.astype(np.int64) << 32 | word_ids, return_counts=True
        )
        text_starts = np.flatnonzero(run_starts(pairs >> 32))
        overlaps = np.minimum(
            self.counts[pairs.astype(np.int32)], term_freqs.astype(np.int32)[:, None]
        )
        is_candidate = np.add.reduceat(overlaps, text_starts) >= [
            t.needed for t in self.templates
        ]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield pairs[text_starts[row]] >> 32, np.flatnonzero(is_candidate[row])

    def _best_matches(
        self, word_ids: np.ndarray, template_indices: np.ndarray
    ) -> list[tuple]:
        """Resolve overlaps; return (first index, last index, license, coverage) in text order."""
        candidates = [
            (
                -num_matched,
                -num_matched / len(self.templates[index].words),
                index,
                first,
                last,
            )
            for index in template_indices
            for num_matched, first, last in self.templates[index].occurrences(word_ids)
        ]
        covered = np.zeros(len(word_ids), bool)
        selected = []
        for _, neg_coverage, index, first, last in sorted(candidates):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                selected.append(
                    (first, last, self.templates[index].license, -neg_coverage)
                )
        return sorted(selected)

    def scan(self, rows: Rows) -> dict:
        """Return the license matches for each row."""
        texts = Texts.of(rows["text"])
        hashes, words = _words(texts)
        in_vocab, vocab_indices = lookup_sorted(self.vocabulary, hashes)
        word_ids = np.full(len(hashes), -1)
        word_ids[in_vocab] = vocab_indices
        matches = [[] for _ in range(len(texts))]
        continuations = np.flatnonzero(texts.marks(UTF8_CONTINUATION))
        for row, template_indices in self._candidates(
            parent_indices(words.bounds)[in_vocab], vocab_indices
        ):
            row_slice = slice(words.bounds[row], words.bounds[row + 1])
            for first, last, name, coverage in self._best_matches(
                word_ids[row_slice], template_indices
            ):
                span = words.starts[row_slice][first], words.ends[row_slice][last]
                offsets = np.array([texts.bounds[row], *span])
                text_start, start, end = offsets - np.searchsorted(
                    continuations, offsets
                )
                matches[row].append(
                    (name, coverage, start - text_start, end - text_start)
                )
        return {
            "doc_id": rows["doc_id"],
            "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
        }
