"""Pack tokenized documents into training sequences by vector best-fit (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are placed in descending length order. Each is assigned to the best-fitting
sequence that satisfies all three limits, or to a new sequence if none does.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from starloom.llm.rows import select_id_and_text
from starloom.llm.texts import Rows, Texts, map_texts
from starloom.llm.tokenizing import ID_BYTES, broadcast_encoder
from starloom.runtime import shuffle_partitions

# Pieces per packing window, with a random mix of lengths. Larger windows barely reduce padding.
WINDOW_PIECES = 8192
_ENCODE_CHUNK_BYTES = 8 * 2**20

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the heuristic for choosing among feasible sequences.

    ``rule`` minimises either the weighted norm of the capacity remaining after placement, or the
    weighted dot product of the piece's demand and the capacity remaining before placement. Both are
    normalized by total capacity. The default ``weights`` prioritize token utilization and use the
    other two dimensions to break near ties.
    """

    tokens: int = 2048
    documents: int = 128
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) < 1 or self.rule not in (
            "norm",
            "dot",
        ):
            raise ValueError(
                "Capacities must be positive, and the rule 'norm' or 'dot'."
            )

    @property
    def longest_piece(self) -> int:
        """Maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.attention))

    def best_fit(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's zero-based sequence index and offset. Ties go to the lowest index."""
        limits = np.array([self.tokens, self.documents, self.attention], np.float64)
        weights = np.array(self.weights) / limits**2
        demands = np.stack(
            [lengths, np.ones_like(lengths), lengths**2], axis=1
        ).astype(np.float64)
        remaining = np.tile(limits[:, None], len(lengths))
        sequences, offsets = np.empty((2, len(lengths)), np.int64)
        # Sequences before `first_open` are at the token limit; those from `num_used` on are empty.
        first_open = num_used = 0
        for piece in np.argsort(-lengths, kind="stable"):
            demand = demands[piece]
            feasible = first_open + np.flatnonzero(
                (remaining[:, first_open:num_used] >= demand[:, None]).all(axis=0)
            )
            if len(feasible):
                available = remaining[:, feasible]
                required = demand[:, None]
                costs = (
                    (available - required) ** 2
                    if self.rule == "norm"
                    else available * required
                )
                chosen = feasible[(weights @ costs).argmin()]
            else:
                chosen, num_used = num_used, num_used + 1
            sequences[piece], offsets[piece] = (
                chosen,
                self.tokens - remaining[0, chosen],
            )
            remaining[:, chosen] -= demand
            first_open += chosen == first_open and remaining[0, chosen] == 0
        return sequences, offsets


def tokenize_and_split(
    docs: DataFrame,
    max_length: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it exceeds ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    32-bit integers. Only a document's first piece can be partial. Null or empty texts produce just
    the EOS token. Null and duplicate ids are passed through, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batch(rows: Rows) -> dict:
        ids, bounds = get_encoder().encode(rows["text"])
        ids = np.insert(ids, bounds[1:], eos_id)
        doc_lengths = np.diff(bounds) + 1
        num_pieces = -(-doc_lengths // max_length)
        row = parent_indices(lengths_to_offsets(num_pieces))
        piece = concat_ranges(0, num_pieces)
        ends = doc_lengths[row] - (num_pieces[row] - 1 - piece) * max_length
        starts = np.maximum(ends - max_length, 0)
        return {
            "doc_id": rows["doc_id"].take(row),
            "piece": piece.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": Texts(
                ids.tobytes(), ID_BYTES * lengths_to_offsets(ends - starts)
            ).to_arrow(),
        }

    return map_texts(
        select_id_and_text(docs), tokenize_batch, _PIECES_SCHEMA, _ENCODE_CHUNK_BYTES
    )


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield windows of ``WINDOW_PIECES`` rows, merging a small remainder into the last window."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while (rows := pa.Table.from_batches(buffer)).num_rows >= 1.5 * WINDOW_PIECES:
            yield rows[:WINDOW_PIECES]
            buffer = rows[WINDOW_PIECES:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_pieces(pieces: DataFrame, capacity: Capacity, partitions: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, preserving other columns.

    Pieces are partitioned and sorted by content hash, so placement is deterministic across runs.
    Each task holds one window in memory at a time, regardless of partition size.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for window in _windows(batches):
            lengths = window["length"].to_numpy().astype(np.int64)
            if lengths.max() > capacity.longest_piece:
                raise ValueError(f"A piece of {lengths.max()} tokens fits no sequence.")
            sequences, offsets = capacity.best_fit(lengths)
            window = window.append_column("sequence_id", [next_id + sequences])
            yield from window.append_column("offset", [offsets]).to_batches()
            next_id += int(sequences.max()) + 1

    shuffled = pieces.select(xxhash64("*").alias("lot"), struct("*").alias("piece"))
    shuffled = (
        shuffled.repartition(partitions, "lot")
        .sortWithinPartitions("lot")
        .select("piece.*")
    )
    return shuffled.mapInArrow(
        pack_partition, f"{shuffled.schema.toDDL()}, sequence_id bigint, offset bigint"
    )


def pack_documents(
    docs: DataFrame,
    capacity: Capacity = Capacity(),
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Pack ``tokenize_and_split`` pieces, adding ``ids_crc32``, ``sequence_id`` and ``offset``.

    Offsets are contiguous from 0; sequence ids are not. If ``with_ids`` is false, only the packing
    plan is computed and no tokens are shuffled. Duplicate rows are each packed, and empty input
    produces empty output.
    """
    pieces = tokenize_and_split(docs, capacity.longest_piece, tokenizer_path, eos_id)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    partitions = min(
        docs.count() // WINDOW_PIECES + 1, shuffle_partitions(docs.sparkSession)
    )
    packed = pack_pieces(
        pieces if with_ids else pieces.drop("ids"), capacity, partitions
    )
    return packed.select(*sorted(packed.columns, key="ids".__eq__))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and attention block ``lengths`` for each ``sequence_id``."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            expr("aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids"),
            col("pieces.length").alias("lengths"),
        )
    )
