"""Mix sources to target weights by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples its
number of slots per source. A source's k-th slot is mapped to a block by a pseudorandom permutation
that changes each epoch, so blocks are sampled without replacement within an epoch. Slots are then
joined to blocks by index. No text is shuffled until ``Mix.documents`` needs it.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
)

from starloom.llm.arrays import extend, mix64, concat_ranges
from starloom.llm.rows import (
    select_id_and_text,
    text_hash,
    join_decisions,
    replace_text,
)
from starloom.llm.texts import Texts, word_count
from starloom.operators.ordered import Ordered, running_count, running_sum
from starloom.runtime import create_metrics_df, pin, shuffle_partitions

# Bounds the size of the plan, which stores a few numbers per source and is sent to every task.
MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 6

Weights = Mapping[str | None, float] | Callable[[list[str | None]], list[float]]


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = (np.frexp(np.maximum(sizes - 1, 1))[1].astype(np.int64) + 1) // 2
    values = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = extend(keys[pending] + np.uint64(round_index), right).view(
                np.int64
            )
            left, right = right, left ^ (round_hash & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values


@dataclass(frozen=True)
class _MixPlan:
    """Available and target word counts per source, plus the output block and shard sizes."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """Number of blocks per source. The last block may be partial."""
        return -(-self.sizes // self.block_words)

    @property
    def quotas(self) -> np.ndarray:
        """Number of slots per source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        """Number of output shards. The last shard may be partial."""
        return math.ceil(self.quotas.sum() / self.shard_blocks)

    def shard_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all preceding shards and for this shard.

        The shard range is bisected repeatedly. The lower half samples its counts from a multinomial
        over the range's counts, resampling any excess, and the upper half gets the remainder. A
        shard only needs the samples on its own bisection path, and the totals match the quotas
        exactly.
        """
        low = 0
        high = self.shards
        counts = self.quotas
        prior_counts = np.zeros_like(self.sizes)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            sampled = np.zeros_like(counts)
            while shortfall := (middle - low) * self.shard_blocks - sampled.sum():
                remaining = counts - sampled
                sampled += np.minimum(
                    rng.multinomial(shortfall, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                high, counts = middle, sampled
            else:
                low = middle
                counts = counts - sampled
                prior_counts = prior_counts + sampled
        return prior_counts, counts

    def slots(self, shard: int) -> dict:
        """Assign a block to each slot of a shard.

        A partial block comes last in its epoch. A source's last slot is truncated to its target.
        """
        prior_counts, counts = self.shard_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, index = np.divmod(
            concat_ranges(prior_counts, counts), self.blocks[source]
        )
        size = self.sizes[source]
        word_offset = index * self.block_words
        remaining_words = (
            np.minimum(size, self.wanted[source] - epoch * size) - word_offset
        )
        keys = extend(extend(mix64(np.array([self.seed])), source), epoch)
        is_full = index < size // self.block_words
        index[is_full] = permute(
            index[is_full], size[is_full] // self.block_words, keys[is_full]
        )
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(source)
            ),
            "source_number": source,
            "epoch": epoch,
            "block": index,
            "words": np.minimum(remaining_words, self.block_words),
        }


def _sample_slots(spark: SparkSession, plan: _MixPlan) -> DataFrame:
    """Sample the slot assignments for all shards in parallel."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(plan.slots(shard)) for shard in batch["id"].to_pylist()
            )

    shards = spark.range(
        0, plan.shards, 1, min(plan.shards, shuffle_partitions(spark)) or 1
    )
    columns = ("shard", "slot", "source_number", "epoch", "block", "words")
    return shards.mapInArrow(
        sample_partition, ", ".join(f"{name} bigint" for name in columns)
    )


@dataclass(frozen=True)
class Mix:
    """Result of ``mix_sources``: each document's blocks joined to their assigned slots."""

    docs: DataFrame
    overlaps: DataFrame

    def pieces(self) -> DataFrame:
        """Return the sampled spans with their ``shard``, ``slot`` and ``offset`` within the slot.

        Each span covers ``length`` words of ``doc_id`` from word ``start``, sampled in ``epoch``.
        """
        position_cols = ("shard", "slot", "offset")
        doc_cols = ("doc_id", "text_hash", "source")
        return self.overlaps.filter("length > 0").select(
            *position_cols, *doc_cols, "epoch", "start", "length"
        )

    def tally(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, sampled words (``taken``) and source totals."""
        stat_cols = ("doc_id", "size", "source_size", "target")
        sampled_words = expr("sum(greatest(length, 0)) AS taken")
        doc_stats = self.overlaps.groupBy("source", "place", *stat_cols).agg(
            sampled_words
        )
        return doc_stats.select(*stat_cols, "taken", "source")

    def documents(self) -> DataFrame:
        """Return the mix with the input's columns, one row per sampled document and epoch.

        Copies keep the original id. A partially sampled document contains only its sampled spans,
        joined by newlines. Rows with the same id, text and source are emitted as copies of one of
        those rows.
        """

        @arrow_udf("string")
        def extract_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
            excerpts = [None] * len(texts)
            for row in np.flatnonzero(texts.is_valid()):
                excerpts[row] = _excerpt(
                    Texts.of(texts[row : row + 1]), spans[row].as_py()
                )
            return pa.array(excerpts, pa.string())

        sampled = self.overlaps.filter("length > 0")
        sampled = sampled.groupBy(
            "doc_id", "text_hash", "source", "place", "epoch"
        ).agg(
            expr("sort_array(collect_list(array(start, start + length))) AS stretches"),
            expr("sum(length) < max(size) AS in_part"),
        )
        joined = join_decisions(
            self.docs, sampled, "inner", also_by=["source"], once=True
        )
        partial_text = extract_spans(when(col("in_part"), col("row.text")), "stretches")
        return replace_text(joined, coalesce(partial_text, "row.text"))


def _excerpt(text: Texts, spans: list[list[int]]) -> bytes:
    words = text.words()
    starts, stops = (set(endpoints) for endpoints in zip(*spans))
    merged = zip(sorted(starts - stops), sorted(stops - starts))
    return b"\n".join(
        text.data[words.starts[start] : words.ends[stop - 1]] for start, stop in merged
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Sample ``total_share`` times the corpus word count, weighted by ``source``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0), or a function
    that takes the sorted sources, null last, and returns their weights. No word is sampled more
    than ``max_epochs`` times, and a source's shortfall is redistributed to the others. Each source
    meets its target to the nearest word. The result is deterministic given the rows and ``seed``.

    Words are split on ASCII whitespace, so null or blank texts have size 0 and are never sampled.
    A null source is treated as its own source. Null and duplicate ids get no special handling.
    Other columns are ignored, and empty input produces an empty mix.
    """
    spark = docs.sparkSession
    doc_sizes = select_id_and_text(
        docs, text_hash(), col("source").cast("string").alias("source")
    )
    doc_sizes = pin(
        doc_sizes.select(
            "doc_id", "text_hash", "source", word_count("text").alias("size")
        )
    )
    totals = dict(doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )

    names = sorted(totals, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    sizes = np.array([totals[name] for name in names], np.int64)
    targets = allocate_capped_targets(
        np.array(source_weights, float), max_epochs * sizes, total_share * sizes.sum()
    )
    plan = _MixPlan(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    sources = create_metrics_df(
        spark,
        list(zip(names, range(len(names)), sizes.tolist(), targets.tolist())),
        "name string, source_number bigint, source_size bigint, target double",
    )

    ordered = Ordered.by(doc_sizes, ["source"], ["doc_id", "text_hash"])
    ordered = ordered.scan(place=running_count(), stop=running_sum(col("size"))).rows
    first_block = f"(stop - size) div {block_words}"
    last_block = f"(stop - 1) div {block_words}"
    blocks = ordered.join(broadcast(sources), expr("source <=> name")).withColumn(
        "block",
        expr(
            f"explode_outer(if(size > 0, sequence({first_block}, {last_block}), NULL))"
        ),
    )
    block_start = col("block") * block_words
    span_start = greatest(expr("stop - size"), block_start)
    span_end = least("stop", block_start + coalesce("words", lit(0)))
    slots = _sample_slots(spark, plan).hint("merge")
    overlaps = blocks.join(slots, ["source_number", "block"], "left")
    start_in_doc = span_start - expr("stop - size")
    span_cols = {
        "offset": span_start - block_start,
        "start": start_in_doc,
        "length": span_end - span_start,
    }
    return Mix(docs, overlaps.withColumns(span_cols))
