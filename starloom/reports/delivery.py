"""Reports on late delivery rates and delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_first, grouping

from starloom.functions.decimals import mean, mean_percent
from starloom.marts.core import delivery_performance
from starloom.model import SHIPPING
from starloom.reports.ranking import sort_and_rank
from starloom.star.schema import Star


def late_delivery_ranking(delivery_mart: DataFrame) -> DataFrame:
    """Rank mart rows by descending late rate without regrouping; a market/mode pair can repeat."""
    rates = delivery_mart.select(
        "market", "shipping_mode", "late_rate_pct", "avg_delay_days"
    )
    return sort_and_rank(rates, desc_nulls_first("late_rate_pct"))


def shipping_mode_summary(delivery_mart: DataFrame) -> DataFrame:
    """The mart by shipping mode, worst first.

    Rate and delay are plain means of the mart's rounded rows, so a small region weighs as much as
    a large one. ``delivery_risk`` weighs by lines instead.
    """
    mode_summary = delivery_mart.groupBy("shipping_mode").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("late_orders").alias("late_orders"),
        mean("late_rate_pct", places=1).alias("late_rate_pct"),
        mean("avg_delay_days", places=2).alias("avg_delay"),
    )
    return sort_and_rank(mode_summary, desc_nulls_first("late_rate_pct"))


def delivery_risk(star: Star) -> DataFrame:
    """The share of all lines at risk and their mean delay, per shipping mode and in total."""
    facts = star.join({SHIPPING: ["shipping_mode", "delay_days"]}, how="left")
    risk = facts.rollup("shipping_mode").agg(
        (grouping("shipping_mode") == 1).alias("is_total"),
        count("*").alias("line_count"),
        F.sum("late_delivery_risk").alias("late_lines"),
        mean_percent("late_delivery_risk").alias("late_rate_pct"),
        mean("delay_days", places=2).alias("avg_delay_days"),
    )
    return risk.select("is_total", *risk.drop("is_total").columns)


def report_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which markets and shipping modes have the highest late rates and the longest delays?"""
    return late_delivery_ranking(
        delivery_performance(Star.from_folder(spark, data_dir))
    )


def report_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """How does each shipping mode do across the rows of the delivery mart?"""
    return shipping_mode_summary(
        delivery_performance(Star.from_folder(spark, data_dir))
    )


def finding_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is a line to be late, and do the faster shipping modes keep their promise?"""
    return delivery_risk(Star.from_folder(spark, data_dir))
