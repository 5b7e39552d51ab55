"""Core marts built by every load: delivery performance, product profitability, monthly revenue.

Each inner-joins only the dimensions it groups by, so facts with no match in those are dropped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from starloom.functions.decimals import mean, mean_percent, money_sum
from starloom.model import (
    DATE,
    DELIVERY_MART,
    GEOGRAPHY,
    MONTHLY_MART,
    PRODUCT,
    PRODUCT_MART,
    SHIPPING,
)
from starloom.runtime import run_concurrently
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.schema import Star


def money_totals() -> list[Column]:
    """Return the total revenue and profit aggregates. Revenue is sales before discount."""
    return [
        money_sum("sales").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    ]


def _mean_ratios() -> list[Column]:
    """Return the average margin and discount over order lines, not weighted by sales."""
    return [
        mean_percent("profit_ratio").alias("avg_margin_pct"),
        mean_percent("discount_rate").alias("avg_discount_pct"),
    ]


def delivery_performance(star: Star) -> DataFrame:
    """Aggregate delivery delays by market, region, mode and status. "Orders" are order lines."""
    geo_columns = ["market", "order_region"]
    shipping_columns = ["shipping_mode", "delivery_status"]
    facts = star.join(
        {GEOGRAPHY: geo_columns, SHIPPING: [*shipping_columns, "delay_days"]}
    )
    return facts.groupBy(*geo_columns, *shipping_columns).agg(
        F.count("*").alias("total_orders"),
        F.sum("late_delivery_risk").alias("late_orders"),
        mean_percent("late_delivery_risk").alias("late_rate_pct"),
        mean("delay_days", places=2).alias("avg_delay_days"),
        F.min("delay_days").alias("min_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def product_profitability(star: Star) -> DataFrame:
    """Aggregate units, amounts and ratios by department and category. "Orders" are order lines."""
    category_columns = ["department_name", "category_name"]
    facts = star.join({PRODUCT: category_columns})
    return facts.groupBy(*category_columns).agg(
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        *money_totals(),
        mean("profit", places=2).alias("avg_profit_per_order"),
        *_mean_ratios(),
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Aggregate orders, amounts and ratios by month and market. Orders are distinct order ids."""
    month_columns = ["year", "month", "trim(month_name) AS month_name", "quarter"]
    facts = star.join({DATE: month_columns, GEOGRAPHY: ["market"]})
    return facts.groupBy("year", "month", "month_name", "quarter", "market").agg(
        count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_line_items"),
        *money_totals(),
        *_mean_ratios(),
        F.sum("late_delivery_risk").alias("late_deliveries"),
    )


MART_BUILDERS = {
    DELIVERY_MART: delivery_performance,
    PRODUCT_MART: product_profitability,
    MONTHLY_MART: monthly_revenue,
}

# The column that holds the fact row count in each mart.
LINE_COUNT_COLUMNS = {
    DELIVERY_MART: "total_orders",
    PRODUCT_MART: "total_orders",
    MONTHLY_MART: "total_line_items",
}


def refresh_mart(target: Warehouse, mart: Table, tag: str | None = None) -> int:
    """Fully refresh one mart from the target's star schema. Returns its row count."""
    return target.replace(
        mart, MART_BUILDERS[mart](Star.from_warehouse(target)), tag=tag
    )


def refresh_marts(target: Warehouse) -> dict[str, int]:
    """Refresh the core marts and return row counts. Readers see each old version until replaced."""
    refresh_tasks = (partial(refresh_mart, target, mart) for mart in MART_BUILDERS)
    counts = run_concurrently(target.spark, *refresh_tasks)
    return {mart.name: count for mart, count in zip(MART_BUILDERS, counts)}


def _publish(
    spark: SparkSession, data_dir: str, target: Warehouse | None, mart: Table
) -> DataFrame:
    df = MART_BUILDERS[mart](Star.from_folder(spark, data_dir))
    return (target or Warehouse.scratch(spark)).store(mart, df)


def mart_delivery_performance(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish the mart that tells where and by which shipping mode orders arrive late."""
    return _publish(spark, data_dir, target, DELIVERY_MART)


def mart_product_profitability(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish the mart of profitability by department and category."""
    return _publish(spark, data_dir, target, PRODUCT_MART)


def mart_monthly_revenue(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish the mart of monthly revenue and profit by market."""
    return _publish(spark, data_dir, target, MONTHLY_MART)
