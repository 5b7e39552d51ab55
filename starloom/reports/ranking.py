"""Ranking helpers for reports.

These windows are unpartitioned, so use them only on aggregated data: one row per market, month,
shipping mode or category, regardless of the size of the fact table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, rank


def sort_and_rank(df: DataFrame, *order: Column) -> DataFrame:
    """Sort report rows and add their rank as ``place``. Ties share a rank."""
    rank_col = rank().over(Window.orderBy(*order)).cast("bigint")
    return df.withColumn("place", rank_col).orderBy("place")


def rank_by(column: str) -> Column:
    """Rank by ``column`` in descending order, with nulls last. Ties share a rank."""
    return rank().over(Window.orderBy(desc_nulls_last(column))).cast("bigint")
