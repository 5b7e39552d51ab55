"""Join every text position to corpus-wide statistics without exploding to one row per position.

Documents are shuffled once into blocks of bounded size. Each block deduplicates the keys it needs,
these requests are shuffled to shards by key, and each shard's responses are shuffled back. A hot
key therefore reaches its shard only once per block, and nothing is broadcast. Spark reuses the
document shuffle for every subsequent request in the same query.

Block assignment and row order depend only on row contents, so a retried task sends the same
requests in the same order.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from starloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lookup_sorted,
    records,
    run_offsets,
    run_starts,
)
from starloom.runtime import shuffle_partitions

# A task needs up to 15x a block's text size in memory. Larger blocks mean smaller shuffles.
BLOCK_BYTES_SETTING = "spark.starloom.blockBytes"
DEFAULT_BLOCK_BYTES = 20 * 2**20
_ROW_OVERHEAD_BYTES = 64

_SHARD_PAYLOAD_SCHEMA = "block int, shard int, records binary"
_TABLE_BLOCK_ID = -1
_MIN_COMPRESS_BYTES = 512
_KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])


def _has_key_field(dtype: np.dtype) -> bool:
    return "key" in (dtype.names or ())


def _compress_records(values: np.ndarray) -> bytes:
    """Compress records, delta-encoding their sorted keys.

    Bytes are grouped into planes by their offset in a record, and each plane is entropy-coded
    separately.
    """
    if _has_key_field(values.dtype):
        values = values.copy()
        values["key"][1:] = np.diff(values["key"])
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    stream = zstandard.ZstdCompressor(1).compressobj(len(planes))
    chunks = []
    for start in range(0, len(planes), step := max(len(values), _MIN_COMPRESS_BYTES)):
        chunks.append(stream.compress(planes[start : start + step]))
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def _decompress_records(
    payloads: Iterable[pa.Scalar], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress payloads and return the concatenated records with each payload's offsets."""
    frames = [payload.as_buffer() for payload in payloads]
    offsets = lengths_to_offsets(
        [zstandard.frame_content_size(frame) // dtype.itemsize for frame in frames]
    )
    record_bytes = np.empty((offsets[-1], dtype.itemsize), np.uint8)
    values = record_bytes.reshape(-1).view(dtype)
    for frame, start, stop in zip(frames, offsets, offsets[1:]):
        planes = np.frombuffer(zstandard.decompress(frame), np.uint8)
        record_bytes[start:stop] = planes.reshape(dtype.itemsize, -1).T
        if _has_key_field(dtype):
            values["key"][start:stop] = np.cumsum(values["key"][start:stop])
    return values, offsets


def _shard_records(values: np.ndarray, block_id: int, num_shards: int) -> pa.Table:
    """Partition records sorted by ``key`` into one compressed row per shard."""
    shard_ids = ((values["key"] >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)
    offsets = run_offsets(run_starts(shard_ids))
    payloads = [
        _compress_records(values[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "block": np.full(len(payloads), block_id, np.int32),
            "shard": shard_ids[offsets[:-1]],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _sum_counts(asked: np.ndarray) -> np.ndarray:
    _, key_indices = distinct(asked["key"])
    return np.bincount(key_indices, asked["count"]).astype(np.int64)[key_indices]


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into blocks, with the responses to all requests made so far.

    Each per-block callback receives the block's rows as an Arrow table, followed by one response
    array per previous request, in the order in which the block listed its keys.
    """

    rows: DataFrame
    count: int
    partitions: int
    answers: tuple[tuple[DataFrame, np.dtype], ...] = ()

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Hash-partition rows into enough blocks for their total size. ``text`` must be non-null."""
        spark = docs.sparkSession
        total_bytes = (
            docs.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
        )
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
        num_partitions = shuffle_partitions(spark)
        num_blocks = max(num_partitions, math.ceil(total_bytes / block_bytes))
        rows = docs.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), num_blocks).cast("int")
        )
        return cls(
            rows.repartition(num_partitions, "block"), num_blocks, num_partitions
        )

    @property
    def filter_mask(self) -> np.uint64:
        """Bit mask for truncating hashes where a 0.1% false positive rate is acceptable."""
        return ~np.uint64(2 ** (32 - self.count.bit_length()) - 1)

    def apply(self, func: Callable[..., dict | pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block. It must return an Arrow table or a dict of columns."""
        dtypes = [dtype for _, dtype in self.answers]

        def process_block(docs: pa.Table, payloads: pa.Table | None) -> pa.Table:
            responses = []
            for step, dtype in enumerate(dtypes):
                indices = np.flatnonzero(payloads["step"].to_numpy() == step)
                indices = indices[np.argsort(payloads["shard"].to_numpy()[indices])]
                responses.append(
                    _decompress_records(
                        (payloads["records"][i] for i in indices), dtype
                    )[0]
                )
            docs = docs.sort_by([(name, "ascending") for name in docs.column_names])
            return pa.table(func(docs, *responses))

        blocks = self.rows.toDF(*self.rows.columns).groupBy("block")
        if not self.answers:
            return blocks.applyInArrow(lambda docs: process_block(docs, None), schema)
        responses = reduce(DataFrame.union, (payloads for payloads, _ in self.answers))
        responses_by_block = responses.toDF(*responses.columns).groupBy("block")
        return blocks.cogroup(responses_by_block).applyInArrow(process_block, schema)

    def ask(
        self,
        request_fn: Callable[..., np.ndarray],
        request_dtype: np.dtype,
        response_fn: Callable[..., np.ndarray],
        response_dtype: np.dtype,
        table: tuple[DataFrame, np.dtype] | None = None,
    ) -> "Blocks":
        """Shuffle each block's request records to shards by key and attach the responses.

        ``request_fn`` must return records sorted by their 64-bit hash ``key``. ``response_fn``
        receives all records of a shard and returns one value per record. If a lookup ``table`` of
        payloads is given, it also receives that shard's table entries.
        """
        num_shards = self.count
        table_dtype = table[1] if table else None

        def shard_requests(docs: pa.Table, *prior_responses: np.ndarray) -> pa.Table:
            return _shard_records(
                request_fn(docs, *prior_responses), docs["block"][0].as_py(), num_shards
            )

        def process_shard(payloads: pa.Table) -> pa.Table:
            table_args = []
            if table_dtype is not None:
                is_table_row = payloads["block"].to_numpy() == _TABLE_BLOCK_ID
                table_args = [
                    _decompress_records(
                        payloads["records"].filter(is_table_row), table_dtype
                    )[0]
                ]
                payloads = payloads.filter(~is_table_row)
            requests, offsets = _decompress_records(payloads["records"], request_dtype)
            values = np.ascontiguousarray(
                response_fn(requests, *table_args), response_dtype
            )
            compressed = [
                _compress_records(values[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ]
            return payloads.set_column(2, "records", pa.array(compressed, pa.binary()))

        shard_inputs = self.apply(shard_requests, _SHARD_PAYLOAD_SCHEMA)
        shard_inputs = shard_inputs.union(table[0]) if table else shard_inputs
        responses = (
            shard_inputs.repartition(self.partitions, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, _SHARD_PAYLOAD_SCHEMA)
            .withColumn("step", lit(len(self.answers)))
            .repartition(self.partitions, "block")
        )
        return replace(
            self, answers=(*self.answers, (responses, np.dtype(response_dtype)))
        )

    def totals(
        self, key_counts_fn: Callable[..., tuple[np.ndarray, np.ndarray]]
    ) -> "Blocks":
        """Request corpus-wide totals for each block's sorted keys, given its local counts."""

        def build_request(docs: pa.Table, *prior_responses: np.ndarray) -> np.ndarray:
            keys, counts = key_counts_fn(docs, *prior_responses)
            return records(_KEY_COUNT_DTYPE, key=keys, count=counts)

        return self.ask(build_request, _KEY_COUNT_DTYPE, _sum_counts, np.int64)

    def look_up(
        self,
        keys_fn: Callable[..., np.ndarray],
        table: DataFrame,
        value_dtype: np.dtype,
    ) -> "Blocks":
        """Look up each block's sorted keys in ``table``. Missing keys get zero values.

        Each row of ``table`` holds a sorted ``key`` array and one array per ``value_dtype`` field.
        """
        num_shards = self.count
        key_dtype = np.dtype([("key", "<u8")])
        entry_dtype = np.dtype(key_dtype.descr + value_dtype.descr)

        def shard_table(batches):
            for batch in batches:
                for row in range(len(batch)):
                    arrays = {
                        name: batch[name][row].values.to_numpy()
                        for name in entry_dtype.names
                    }
                    yield from _shard_records(
                        records(entry_dtype, **arrays), _TABLE_BLOCK_ID, num_shards
                    ).to_batches()

        def look_up_values(asked: np.ndarray, entries: np.ndarray) -> np.ndarray:
            entries = entries[np.argsort(entries["key"], kind="stable")]
            found, indices = lookup_sorted(entries["key"], asked["key"])
            values = np.zeros(len(asked), value_dtype)
            values[found] = entries[list(value_dtype.names)][indices]
            return values

        def build_request(docs: pa.Table, *prior_responses: np.ndarray) -> np.ndarray:
            return keys_fn(docs, *prior_responses).view(key_dtype)

        table_payloads = table.mapInArrow(shard_table, _SHARD_PAYLOAD_SCHEMA)
        return self.ask(
            build_request,
            key_dtype,
            look_up_values,
            value_dtype,
            (table_payloads, entry_dtype),
        )
