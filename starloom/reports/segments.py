"""Revenue and late rate by market, year and customer segment, from staging or the star schema.

Results can differ. The flat report uses the market and segment on each order line. The star report
uses the geography dimension's market and the customer's current segment, and only has loaded lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_first, year

from starloom.functions.decimals import (
    MONEY_TOTAL,
    mean_percent,
    money_sum,
    aggregate_partial_sums,
    percent,
    exact_decimal_sum,
)
from starloom.model import CUSTOMER, DATE, GEOGRAPHY, ORDER_TIME
from starloom.staging.lines import read_staged
from starloom.star.schema import Star

SEGMENT_GROUP = ("market", "year", "customer_segment")


def _sort_report(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(*SEGMENT_GROUP, "revenue", "late_rate_pct").orderBy(
        "year",
        asc_nulls_last("market"),
        desc_nulls_first("revenue"),
        "customer_segment",
    )


def flat_segment_totals(staged_df: DataFrame) -> DataFrame:
    """Compute count, revenue and late rate for dated lines. Sales are summed before rounding."""
    dated_df = staged_df.filter(f"{ORDER_TIME} IS NOT NULL").withColumn(
        "year", year(ORDER_TIME)
    )
    partial_sums_df = aggregate_partial_sums(
        dated_df,
        SEGMENT_GROUP,
        ["sales"],
        count("*").alias("lines"),
        F.sum("late_delivery_risk").alias("late"),
        count("late_delivery_risk").alias("rated"),
    )
    return partial_sums_df.groupBy(*SEGMENT_GROUP).agg(
        F.sum("lines").alias("line_count"),
        exact_decimal_sum("sales").try_cast(MONEY_TOTAL).alias("revenue"),
        percent("sum(late)", "sum(rated)").alias("late_rate_pct"),
    )


def segment_report_from_lines(staged_df: DataFrame) -> DataFrame:
    """Build the report from staged lines, sorted by year, market and descending revenue."""
    return _sort_report(flat_segment_totals(staged_df))


def segment_report_from_star(star: Star) -> DataFrame:
    """Build the sorted report from facts that match the date, geography and customer dimensions."""
    facts_df = star.join(
        {
            DATE: ["year"],
            GEOGRAPHY: ["market"],
            CUSTOMER: ["segment AS customer_segment"],
        }
    )
    totals_df = facts_df.groupBy(*SEGMENT_GROUP).agg(
        money_sum("sales").alias("revenue"),
        mean_percent("late_delivery_risk").alias("late_rate_pct"),
    )
    return _sort_report(totals_df)


def market_segment_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and late rate by market, year and the customer's segment at order time."""
    return segment_report_from_lines(read_staged(spark, data_dir))


def market_segment_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and late rate by market, year and the customer's current segment."""
    return segment_report_from_star(Star.from_folder(spark, data_dir))
