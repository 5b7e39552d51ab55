"""Marts that roll order lines up to the order and customer grains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, min_by

from starloom.functions.decimals import MONEY_TOTAL, money_sum, money_sum_or_zero
from starloom.model import CUSTOMER
from starloom.operators.ordered import Ordered, running_count, running_sum
from starloom.reporting import report
from starloom.runtime import run_concurrently
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.schema import Star

ORDER_MART = Table("marts", "mart_order_summary")
CUSTOMER_MART = Table("marts", "mart_customer_profitability")

# Columns that should have the same value on every line of an order.
_ORDER_LEVEL_COLUMNS = ("customer_sk", "date_id", "order_status", "payment_type")


def order_summary(facts: DataFrame) -> DataFrame:
    """Return one row per order, with its totals and a flag for whether its lines are consistent.

    Products are counted with ``collect_set``, whose size is bounded by the catalogue. With a
    distinct count, every other aggregate would be shuffled twice.
    """
    lines = facts.filter("order_id IS NOT NULL")
    is_consistent = " AND ".join(
        f"min({column}) <=> max({column})" for column in _ORDER_LEVEL_COLUMNS
    )
    return lines.groupBy("order_id").agg(
        F.min("date_id").alias("date_id"),
        F.min("customer_sk").alias("customer_sk"),
        count("*").alias("line_count"),
        expr("bigint(size(collect_set(product_sk))) AS product_count"),
        F.sum("quantity").alias("units"),
        money_sum("sales").alias("revenue"),
        money_sum("discount_amount").alias("discount"),
        money_sum("profit").alias("profit"),
        expr("any(late_delivery_risk <=> 1)").alias("any_late"),
        expr(is_consistent).alias("consistent"),
    )


def customer_profitability(star: Star) -> DataFrame:
    """Rank customers that have facts by descending profit, with cumulative profit at each rank.

    The ranking covers all customers, so it uses range partitions rather than one global window.
    """
    facts = star.join({CUSTOMER: ["customer_id"]}).filter("customer_id IS NOT NULL")
    totals = facts.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count"),
        count("*").alias("line_count"),
        money_sum_or_zero("sales").alias("revenue"),
        money_sum_or_zero("profit").alias("profit"),
    )
    first_segment = min_by("segment", "customer_sk").alias("segment")
    segments = star.dimension(CUSTOMER).groupBy("customer_id").agg(first_segment)
    customers = segments.join(totals, "customer_id")
    ranking = Ordered.by(customers, keys=[], order=[desc("profit"), "customer_id"])
    ranked = ranking.scan(
        place=running_count(), running_profit=running_sum(col("profit"))
    ).rows
    return ranked.withColumn("running_profit", col("running_profit").cast(MONEY_TOTAL))


def mart_order_summary(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish order-level profit and late delivery status, flagging inconsistent orders."""
    target, facts = (
        target or Warehouse.scratch(spark),
        Star.from_folder(spark, data_dir).facts,
    )
    mart, null_order_id_count = run_concurrently(
        spark,
        lambda: target.store(ORDER_MART, order_summary(facts)),
        facts.filter("order_id IS NULL").count,
    )
    report(ORDER_MART.name, lines_without_order=null_order_id_count)
    return mart


def mart_customer_profitability(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish the ranking of all customers for profit concentration analysis."""
    ranking = customer_profitability(Star.from_folder(spark, data_dir))
    return (target or Warehouse.scratch(spark)).store(CUSTOMER_MART, ranking)
