"""Texts packed into one byte buffer for vectorized word splitting and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starloom.llm.arrays import (
    lengths_to_offsets,
    extend,
    list_sums,
    mix64,
    slice_by_size,
    concat_ranges,
)

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# Lookup table for UTF-8 continuation bytes (every byte of a character except the first).
UTF8_CONTINUATION = bytes(0x80 <= byte < 0xC0 for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

Rows = pa.RecordBatch | pa.Table


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a ``Texts`` buffer; spans ``bounds[i]:bounds[i+1]`` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer; text i is ``data[bounds[i]:bounds[i+1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow column, treating nulls as empty strings."""
        texts = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"".join(texts),
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts))),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def array(self) -> np.ndarray:
        """A uint8 NumPy view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary Arrow array without copying the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def marks(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class``, a 256-entry lookup table of 0s and 1s."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes matching ``byte_class`` in each text."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(byte_class)), self.bounds)
        )

    def runs(self, byte_class: bytes) -> Spans:
        """Return the maximal runs of bytes matching ``byte_class`` within each text."""
        mask = self.marks(byte_class)
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the word spans, splitting on ASCII whitespace."""
        return self.runs(NOT_WHITESPACE)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self.data + b"\0" * 8, strides=1)
        lengths = spans.ends - spans.starts
        hashes = mix64(blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_counts)
        span_idx = np.repeat(long_spans, tail_counts)
        tail_blocks = blocks[spans.starts[span_idx] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        hashes[long_spans] += list_sums(
            extend(mix64(offsets), tail_blocks), lengths_to_offsets(tail_counts)
        )
        return extend(hashes, lengths)


def hash_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, Spans]:
    """Hash every shingle of ``size`` words within each text; the spans index words, not bytes."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    hashes = word_hashes[starts]
    for step in range(1, size):
        hashes = extend(hashes, word_hashes[starts + step])
    return hashes, Spans(starts, starts + size, lengths_to_offsets(counts))


def iter_text_chunks(
    batches: Iterable[Rows], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield chunks of rows with about ``chunk_bytes`` bytes of ``text``, never splitting a text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, chunk_bytes))


def map_texts(
    docs: DataFrame,
    func: Callable[[Rows], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to size-bounded chunks of rows."""

    def process_batches(batches):
        return (
            pa.record_batch(func(chunk))
            for chunk in iter_text_chunks(batches, chunk_bytes)
        )

    return docs.mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[[Texts], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one value per text, in an Arrow UDF of the given SQL type."""

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.table({"text": texts})])
        return pa.concat_arrays(
            [pa.array(func(Texts.of(chunk["text"]))) for chunk in chunks]
        )

    return arrow_udf(process_texts, return_type)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return make_text_udf(lambda texts: texts.words().counts, "bigint")(text)
