"""Window functions for groups that are too large for one task.

A regular window sends all rows of a key to one task, and an unpartitioned window sends the whole
dataset to one task. Here rows are range-partitioned by key and sort order into evenly sized
partitions, called slices, so a hot key spans many slices. Each window runs within a slice. The state
carried across slice boundaries is computed from one summary row per key and slice, and at most one
key crosses each boundary.

Each slice is materialised in its own bucket, so the rows are shuffled only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from starloom.runtime import pin, pin_bucketed, shuffle_partitions

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_INDEX_IN_SLICE = f"(_position & {2**33 - 1})"
# Candidate IDs to hash per bucket; enough that every bucket almost certainly gets at least one.
_TRIES_PER_BUCKET = 40


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into a per-slice step and a cross-slice step.

    ``within`` evaluates the function over a key's rows in one slice, and ``summary`` aggregates
    those rows to one value. ``across`` computes this slice's carry from the summaries of the key's
    other slices, and ``combine`` merges the carry into the result of ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of a non-null column, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_through_current_row(window)),
        summary=F.sum(value),
        across=lambda totals, window: F.sum(totals).over(_before_current_row(window)),
        combine=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def running_count() -> Scan:
    """Return a scan for the 1-based row number within each key."""
    return running_sum(lit(1))


def lag_value(value: Column) -> Scan:
    """Return a scan for the previous row's value; nullable columns must be wrapped in a struct."""
    return Scan(
        within=lambda window: lag(value).over(window),
        summary=max_by(value, "_position"),
        across=lambda last_values, window: lag(last_values).over(window),
    )


def lead_value(value: Column) -> Scan:
    """Return a scan for the next row's value; the column must not contain nulls."""
    return Scan(
        within=lambda window: lead(value).over(window),
        summary=min_by(value, "_position"),
        across=lambda first_values, window: lead(first_values).over(window),
    )


def last_non_null(value: Column) -> Scan:
    """Return a scan that forward-fills the latest non-null value, including the current row."""
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        summary=max_by(value, when(value.isNotNull(), col("_position"))),
        across=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _before_current_row(window)
        ),
    )


def _range_partition(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_slice`` and ``_position`` columns.

    Spark resamples the partition boundaries for every action, so the result must be materialised.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return partitioned.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _position",
    )


@cache
def _bucket_of_slice(spark: SparkSession, buckets: int) -> str:
    """Return SQL that maps each slice to an ID that hashes to a distinct bucket.

    Hashing the slice numbers directly would often cause bucket collisions.
    """
    candidates = spark.range(_TRIES_PER_BUCKET * buckets)
    bucket_keys = (
        candidates.groupBy(pmod(F.hash("id"), buckets))
        .agg(F.min("id").alias("id"))
        .collect()
    )
    literals = ", ".join(
        f"{bucket_key}L" for bucket_key in sorted(row.id for row in bucket_keys)
    )
    return f"array({literals})[_slice % {len(bucket_keys)}]"


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute carry values for keys that cross a slice boundary, at most two rows per slice."""
    summaries = sliced.groupBy("_bucket", "_slice", *keys).agg(
        F.min("_position").alias("_first"),
        *(scan.summary.alias(name) for name, scan in scans.items()),
    )
    slice_window = Window.partitionBy("_bucket", "_slice").orderBy("_first")
    is_boundary = (
        lag("_first").over(slice_window).isNull()
        | lead("_first").over(slice_window).isNull()
    )
    summaries = summaries.withColumn("_at_edge", is_boundary).filter("_at_edge")
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = {
        name: scan.across(col(name), key_window) for name, scan in scans.items()
    }
    return (
        summaries.withColumns(carry_cols)
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in scans))
        .select(struct("_slice", *keys, *scans).alias("_carry"))
    )


@dataclass(frozen=True)
class Ordered:
    """Rows sorted within each key and range-partitioned into slices."""

    sliced: DataFrame
    keys: tuple[str, ...]
    buckets: int

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> "Ordered":
        """Range-partition, sort and materialise ``df``."""
        buckets = shuffle_partitions(df.sparkSession)
        bucket_key = expr(_bucket_of_slice(df.sparkSession, buckets))
        sliced = _range_partition(df, [*keys, *order]).withColumn("_bucket", bucket_key)
        return cls(pin_bucketed(sliced, "_bucket", buckets), tuple(keys), buckets)

    @property
    def rows(self) -> DataFrame:
        """The rows without the internal partitioning columns."""
        return self.sliced.drop("_bucket", "_slice", "_position")

    def keep(self, condition: str | Column) -> "Ordered":
        """Filter and materialise the rows, preserving their slices for the next scan."""
        filtered = pin_bucketed(self.sliced.filter(condition), "_bucket", self.buckets)
        return replace(self, sliced=filtered)

    def scan(self, **scans: Scan) -> "Ordered":
        """Add a column for each named window function."""
        window = Window.partitionBy("_bucket", "_slice", *self.keys).orderBy(
            "_position"
        )
        df = self.sliced.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        carries = broadcast(_compute_slice_carries(self.sliced, self.keys, scans))
        join_condition = " AND ".join(
            f"{key} <=> _carry.{key}" for key in ("_slice", *self.keys)
        )
        df = df.join(carries, expr(join_condition), "left").withColumns(
            {
                name: s.combine(col(name), col(f"_carry.{name}"))
                for name, s in scans.items()
            }
        )
        return replace(self, sliced=df.drop("_carry"))


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in ``order``, starting at ``after + 1``."""
    sliced = pin(_range_partition(df, order))
    preceding_count = F.sum("count").over(_before_current_row(Window.orderBy("_slice")))
    offsets = (
        sliced.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_earlier"))
    )
    row_number = expr(f"{after}L + coalesce(_earlier, 0) + {_INDEX_IN_SLICE} + 1")
    with_offsets = sliced.join(broadcast(offsets), "_slice", "left")
    return with_offsets.select(row_number.alias(output_col), *df.columns)
