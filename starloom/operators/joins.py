"""Many-to-one joins that handle large tables and skewed join keys.

A table is broadcast only after its measured size has been checked against the session's
``spark.sql.autoBroadcastJoinThreshold``. Larger tables use a sort-merge join, and any key that
would overload a partition is salted across several.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from starloom.functions.text import identifier
from starloom.operators.bitmaps import BITMAP_SLOTS, KeyBitmap, split_by_keys
from starloom.runtime import broadcast_limit, shuffle_partitions

# Number of salts a hot key gets for each partition that it would fill.
SALTS_PER_PARTITION = 8
# Number of frequent values per top-k sketch. Adaptive query execution handles skew in rarer ones.
SKETCH_CAPACITY = 2048

# A batch's keys are covered by up to KEY_RANGES ranges, derived from _RANGE_STEPS equal-width bins.
KEY_RANGES = 32
_RANGE_STEPS = 4096


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on the join key ``on``, and the join type to use.

    ``size`` is the table's ``total_bytes``, if the caller has already computed it.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    size: int | None = None


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating uncompressed size: eight bytes per value plus text lengths."""
    variable_types = ("string", "binary", "array", "struct", "map")
    variable_cols = [
        identifier(name)
        for name, dtype in df.dtypes
        if dtype.startswith(variable_types)
    ]
    length_terms = "".join(
        f" + coalesce(octet_length(string({name})), 0)" for name in variable_cols
    )
    return expr(f"coalesce(sum({8 * len(df.columns)}L{length_terms}), 0)")


def _check_broadcastable(lookups: Sequence[Lookup]) -> list[bool]:
    """Return whether each table fits the broadcast threshold, measuring unknown sizes in one job.

    Spark's own estimates are unreliable because they are based on compressed file sizes.
    """
    limit = broadcast_limit(lookups[0].table.sparkSession)
    if limit <= 0:
        return [False] * len(lookups)
    sizes = {index: spec.size for index, spec in enumerate(lookups)}
    size_queries = [
        spec.table.agg(lit(index).alias("place"), total_bytes(spec.table).alias("size"))
        for index, spec in enumerate(lookups)
        if spec.size is None
    ]
    if size_queries:
        sizes.update(union_by_name(size_queries).collect())
    return [size <= limit for size in sizes.values()]


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether the DataFrame is within the broadcast threshold."""
    return _check_broadcastable([Lookup(df, [], size=size_bytes)])[0]


def _key_hash(key: Sequence[str]) -> str:
    """Return SQL that hashes a join key, namespaced by its first column name."""
    return f"xxhash64('{key[0]}', {', '.join(key)})"


def _sketch_frequent_values(hashes: DataFrame, threshold_divisor: int) -> DataFrame:
    """Return each ``item`` and ``count`` above ``1 / threshold_divisor`` of the rows in a ``part``."""
    sketch = expr(
        f"approx_top_k(hash, {SKETCH_CAPACITY}, {4 * SKETCH_CAPACITY}) AS sketch"
    )
    # A sentinel entry with a null item holds the total row count.
    entries = expr(f"""
        array_append(filter(sketch, entry -> entry.count > total / {threshold_divisor}),
                     named_struct('item', bigint(NULL), 'count', total)) AS entries""")
    sketches = hashes.groupBy("part").agg(sketch, F.count("*").alias("total"))
    return sketches.select(entries).selectExpr("inline(entries)")


def find_hot_keys(df: DataFrame, join_keys: Sequence[Sequence[str]]) -> dict[int, int]:
    """Map the hash of each key value with more rows than an average partition to its salt count.

    Frequent values are sketched in one pass without shuffling the input rows. A join key has fewer
    hot values than there are partitions. Each sketch emits only its frequent values, which
    undercounts a value by at most the rows of one salt.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    hashes = df.selectExpr(
        f"spark_partition_id() % {num_partitions} AS part",
        f"explode(array({', '.join(map(_key_hash, join_keys))})) AS hash",
    )
    entries = _sketch_frequent_values(
        hashes, SALTS_PER_PARTITION * num_partitions * len(join_keys)
    )
    most_frequent = (
        entries.groupBy("item").agg(F.sum("count").alias("rows")).orderBy(desc("rows"))
    )
    row_counts = dict(most_frequent.take(SKETCH_CAPACITY))
    rows_per_partition = max(
        row_counts.pop(None, 0) / len(join_keys) / num_partitions, 1
    )
    return {
        key_hash: math.ceil(SALTS_PER_PARTITION * row_count / rows_per_partition)
        for key_hash, row_count in row_counts.items()
        if row_count > rows_per_partition
    }


def join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: str,
    get_hot_keys: Callable[[], dict[int, int]] | None = None,
) -> DataFrame:
    """Join ``df`` to each lookup table in order. Null keys never match.

    ``spread_by`` names a column that varies within a hot key, such as the row ID. Salts are derived
    from it rather than from a random number, so partitioning is deterministic across task retries.
    Callers that join the same rows repeatedly can pass ``get_hot_keys`` to reuse the result of
    ``find_hot_keys``.
    """
    broadcastable = _check_broadcastable(lookups)
    hot_keys = {}
    if shuffle_keys := [
        spec.on
        for spec, can_broadcast in zip(lookups, broadcastable)
        if not can_broadcast
    ]:
        hot_keys = get_hot_keys() if get_hot_keys else find_hot_keys(df, shuffle_keys)
    for spec, can_broadcast in zip(lookups, broadcastable):
        if can_broadcast:
            df = df.join(broadcast(spec.table), list(spec.on), spec.how)
        else:
            df = _salted_join(df, spec, hot_keys, spread_by)
    return df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a single lookup table; see ``join_lookups``."""
    return join_lookups(df, [Lookup(lookup_df, on, how)], spread_by)


def sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    num_slots: int = BITMAP_SLOTS,
) -> DataFrame:
    """Left join a lookup table, using a bitmap filter to shuffle only the rows that may match.

    The last column of ``on`` must be a bigint. Both sides are read several times.
    """
    size_bytes = lookup_df.agg(total_bytes(lookup_df)).first()[0]
    lookups = [Lookup(lookup_df, on, size=size_bytes)]
    if fits_broadcast(lookup_df, size_bytes):
        return join_lookups(df, lookups, spread_by)
    candidates, unmatched = split_by_keys(df, lookup_df, on[-1], num_slots)
    return union_by_name([join_lookups(candidates, lookups, spread_by), unmatched])


def _salted_join(
    df: DataFrame, spec: Lookup, hot_keys: dict[int, int], spread_by: str
) -> DataFrame:
    if not hot_keys:
        return df.join(spec.table.hint("merge"), list(spec.on), spec.how)
    hash_expr = _key_hash(spec.on)
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in hot_keys.items()
    )
    num_salts = f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
    replicated = spec.table.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    salted = df.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({spread_by}), {num_salts}))")
    )
    return salted.join(replicated.hint("merge"), [*spec.on, "_salt"], spec.how).drop(
        "_salt"
    )


def _covering_ranges(
    intervals: DataFrame, min_key: int, max_key: int
) -> list[tuple[int, int]]:
    """Cover disjoint ``intervals`` with up to ``KEY_RANGES`` ranges, excluding the widest gaps."""
    bin_id = expr(f"least div {(max_key - min_key) // _RANGE_STEPS + 1}")
    bins = (
        intervals.dropna()
        .groupBy(bin_id)
        .agg(F.min("least"), F.max("greatest"))
        .collect()
    )
    gaps = [(prev_bin[2], next_bin[1]) for prev_bin, next_bin in pairwise(sorted(bins))]
    widest_gaps = sorted(
        nlargest(KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_key, *chain.from_iterable(widest_gaps), max_key]
    return list(zip(bounds[::2], bounds[1::2]))


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose nullable bigint key occurs in ``batch``.

    The batch's key ranges are pushed down to the scan, where Parquet statistics enable data
    skipping if the table is clustered by the key. Ranges and matches both come from a materialised
    bitmap, so ``batch`` is read once however often the result is evaluated. If the key range is too
    wide for an exact bitmap, the keys are reread and joined, so ``batch`` should still be
    materialised.
    """
    bitmap = KeyBitmap.of(batch, key)
    batch_keys = batch.select(col(key).alias("_wanted"))
    ranges = []
    if bitmap.least is not None:
        point_intervals = batch_keys.selectExpr(
            "_wanted AS least", "_wanted AS greatest"
        )
        intervals = bitmap.words if bitmap.is_exact else point_intervals
        ranges = _covering_ranges(intervals, bitmap.least, bitmap.greatest)
    predicates = [f"{key} >= {low}L AND {key} <= {high}L" for low, high in ranges]
    predicates.append(f"{key} IS NULL" if bitmap.has_null else "false")
    in_range = df.filter(" OR ".join(predicates))
    join_condition = expr(f"{key} <=> _wanted")
    if not bitmap.is_exact and fits_broadcast(batch_keys, 8 * bitmap.count):
        return in_range.join(broadcast(batch_keys), join_condition, "left_semi")
    if broadcast_limit(df.sparkSession) > 0:
        in_range = bitmap.candidates(in_range)
        if bitmap.is_exact:
            return in_range
    return in_range.join(
        batch_keys.distinct().hint("merge"), join_condition, "left_semi"
    )
