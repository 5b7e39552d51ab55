"""Reports on customer segment and product price changes, which SCD Type 1 dimensions overwrite."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, expr, year

from starloom.functions.decimals import mean
from starloom.model import ORDER_TIME
from starloom.operators.history import detect_changes
from starloom.operators.joins import union_by_name
from starloom.operators.ordered import Ordered, lag_value, running_sum
from starloom.runtime import pin
from starloom.staging.lines import read_staged
from starloom.star.dimensions import list_price
from starloom.star.history import deduplicate_observations

IMPACT_DAYS = 28


def segment_transitions(staged: DataFrame) -> DataFrame:
    """Count transitions per year and segment pair, with the mean days in the previous segment."""
    observations = deduplicate_observations(
        staged.filter("customer_segment IS NOT NULL"), "customer_id"
    )
    segment_history = detect_changes(
        observations, "customer_id", ORDER_TIME, ["customer_segment"]
    )
    transitions = segment_history.scan(since=lag_value(col(ORDER_TIME))).rows.filter(
        "before IS NOT NULL"
    )
    return transitions.groupBy(
        year(ORDER_TIME).alias("year"),
        col("before.customer_segment").alias("from_segment"),
        col("customer_segment").alias("to_segment"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("customer_id").alias("customers"),
        mean(f"datediff({ORDER_TIME}, since)", places=1).alias("avg_stay_days"),
    )


def _price_changes(lines: DataFrame) -> DataFrame:
    observations = deduplicate_observations(
        lines.filter("price IS NOT NULL"), "product_id"
    )
    changes = detect_changes(
        observations, "product_id", ORDER_TIME, ["price"]
    ).rows.filter("before IS NOT NULL")
    return changes.selectExpr(
        "product_id",
        f"{ORDER_TIME} AS changed_at",
        "before.price AS old_price",
        "price AS new_price",
    )


def sales_around_price_changes(
    staged: DataFrame, window_days: int = IMPACT_DAYS
) -> DataFrame:
    """Return line and unit counts for the ``window_days`` before and after each price change.

    A range join of changes to lines grows quadratically for a high-volume product. Instead, look up
    the product's running totals at three boundaries per change and subtract to get period totals.
    """
    lines = pin(
        staged.dropna(subset=["product_card_id", ORDER_TIME]).select(
            col("product_card_id").alias("product_id"),
            ORDER_TIME,
            "order_item_id",
            "order_item_quantity",
            list_price().alias("price"),
        )
    )
    sales = lines.groupBy("product_id", col(ORDER_TIME).alias("moment")).agg(
        count("*").alias("lines"), F.sum("order_item_quantity").alias("units")
    )
    price_changes = _price_changes(lines)
    boundaries = price_changes.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS side"
    ).withColumn("moment", expr(f"changed_at + side * INTERVAL {window_days} DAYS"))
    # Boundaries sort before sales with the same timestamp, so periods are half-open: [start, end).
    events = union_by_name([sales, boundaries]).fillna(0, ["lines", "units"])
    timeline = Ordered.by(events, ["product_id"], ["moment", asc_nulls_last("side")])
    running_totals = timeline.scan(
        lines_so_far=running_sum(col("lines")), units_so_far=running_sum(col("units"))
    )

    def get_total_at(measure: str, boundary: int) -> Column:
        return expr(f"max({measure}_so_far) FILTER (WHERE side = {boundary})")

    return (
        running_totals.rows.filter("side IS NOT NULL")
        .groupBy(*price_changes.columns)
        .agg(
            (get_total_at("lines", 0) - get_total_at("lines", -1)).alias(
                "lines_before"
            ),
            (get_total_at("lines", 1) - get_total_at("lines", 0)).alias("lines_after"),
            (get_total_at("units", 0) - get_total_at("units", -1)).alias(
                "units_before"
            ),
            (get_total_at("units", 1) - get_total_at("units", 0)).alias("units_after"),
        )
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers move between each pair of segments per year."""
    return segment_transitions(read_staged(spark, data_dir))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a product's sales in the four weeks before and after each price change."""
    return sales_around_price_changes(read_staged(spark, data_dir))
