"""Deduplicate DataFrames by key, keeping one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from starloom.operators.bitmaps import split_by_keys


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order``. Null keys are grouped together.

    Spark optimizes this pattern into a window group limit that also runs before the shuffle, so a
    skewed key sends one row per input partition rather than all of its rows to one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def keep_last(rows: DataFrame, key: str, *position: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``position``."""
    return first_row_per_key(rows, [key], [desc(column) for column in position])


def keep_last_wide(rows: DataFrame, key: str, *position: str) -> DataFrame:
    """Apply ``keep_last`` on a bigint key, shuffling full rows only for potential duplicates.

    ``rows`` is read three times, so it should be materialized first.
    """
    candidate_rows, unique_rows = split_by_keys(
        rows, rows.groupBy(key).count().filter("count > 1"), key
    )
    return unique_rows.unionByName(keep_last(candidate_rows, key, *position))


def keep_first(rows: DataFrame, key: str, *position: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``position``."""
    return first_row_per_key(rows, [key], [asc(column) for column in position])
