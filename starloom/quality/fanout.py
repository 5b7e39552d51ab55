"""Pre-load check for join fan-out, where duplicate dimension keys would duplicate order lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from starloom.errors import DataQualityError
from starloom.model import (
    CUSTOMER,
    GEOGRAPHY,
    LOOKUP_DIMENSIONS,
    PRODUCT,
    SHIPPING,
    Dimension,
)
from starloom.operators.joins import Lookup, join_lookups, union_by_name
from starloom.reporting import report, report_rows
from starloom.runtime import pin
from starloom.staging.lines import read_staged
from starloom.star.schema import Star, export_name

MAX_REPORTED_ITEMS = 10

_MATCH_COUNT_COLUMNS = {
    CUSTOMER: "customer_matches",
    PRODUCT: "product_matches",
    GEOGRAPHY: "geography_matches",
    SHIPPING: "shipping_matches",
}


def _find_dimension_duplicates(star: Star, dimension: Dimension) -> DataFrame:
    key_parts_sql = ", ".join(
        f"coalesce(string({column}), '')" for column in dimension.lookup_key
    )
    key_counts = (
        star.dimension(dimension)
        .groupBy(*dimension.lookup_key)
        .agg(
            expr("count(*) AS occurrences"),
            expr(f"min({dimension.key}) AS first_id"),
            expr(f"max({dimension.key}) AS last_id"),
        )
    )
    return key_counts.filter("occurrences > 1").selectExpr(
        f"'{export_name(dimension.table)}' AS table_name",
        f"concat_ws('|', {key_parts_sql}) AS lookup_key",
        "occurrences",
        "first_id",
        "last_id",
    )


def find_duplicate_keys(
    star: Star, dimensions: Iterable[Dimension] = LOOKUP_DIMENSIONS
) -> DataFrame:
    """Return the duplicate lookup keys in each dimension, treating nulls as equal."""
    return union_by_name(
        _find_dimension_duplicates(star, dimension) for dimension in dimensions
    )


def find_fanout_lines(staged: DataFrame, star: Star) -> DataFrame:
    """Return lines that would produce multiple fact rows, with their match count per dimension.

    Multiplies per-key counts instead of running the full join, so a location with 400 duplicates
    costs no more than a unique one.
    """
    lookups = [
        Lookup(
            star.dimension(d).groupBy(*d.lookup_key).agg(count("*").alias(name)),
            d.lookup_key,
        )
        for d, name in _MATCH_COUNT_COLUMNS.items()
    ]
    join_keys = [
        column for dimension in _MATCH_COUNT_COLUMNS for column in dimension.lookup_key
    ]
    lines = staged.withColumnRenamed("product_card_id", "product_id")
    lines = pin(lines.select("order_item_id", *join_keys))
    match_counts = join_lookups(lines, lookups, "order_item_id").fillna(
        0, list(_MATCH_COUNT_COLUMNS.values())
    )
    return match_counts.selectExpr(
        "order_item_id",
        """customer_matches * product_matches
           * greatest(geography_matches, 1) * greatest(shipping_matches, 1) AS match_count""",
        *_MATCH_COUNT_COLUMNS.values(),
    ).filter("match_count > 1")


def passes_fanout_check(fanout_lines: DataFrame) -> bool:
    """Log the lines with the highest fan-out and return True only if no line fans out."""
    sorted_lines = fanout_lines.orderBy(desc("match_count"), "order_item_id")
    passed = not report_rows("multiplied item", sorted_lines.limit(MAX_REPORTED_ITEMS))
    report("fan-out gate", verdict="passed" if passed else "fact load blocked")
    return passed


def require_no_fanout(staged: DataFrame, star: Star) -> None:
    """Raise if any line would fan out. Skips scanning the lines if all lookup keys are unique."""
    if find_duplicate_keys(star).isEmpty():
        report("fan-out gate", verdict="passed")
    elif not passes_fanout_check(find_fanout_lines(staged, star)):
        raise DataQualityError("Repeated dimension keys would multiply order lines.")


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged lines that would fan out and the stored dimensions that cause it."""
    fanout_lines = find_fanout_lines(
        read_staged(spark, data_dir), Star.from_folder(spark, data_dir)
    )
    fanout_lines = pin(fanout_lines)
    passes_fanout_check(fanout_lines)
    return fanout_lines


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate lookup keys, which cause fan-out, and log the most frequent per dimension."""
    duplicates = pin(find_duplicate_keys(Star.from_folder(spark, data_dir)))
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("occurrences"), "first_id"
    )
    ranked = duplicates.withColumn("place", row_number().over(rank_window))
    top_duplicates = ranked.filter(col("place") <= MAX_REPORTED_ITEMS)
    report_rows("repeated key", top_duplicates.orderBy("table_name", "place"))
    return duplicates
