"""Revenue and profit reports by period and market."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc_nulls_first,
    expr,
    lag,
    struct,
    when,
)

from starloom.functions.decimals import MONEY_TOTAL, money_sum, percent
from starloom.marts.core import money_totals
from starloom.model import DATE, GEOGRAPHY
from starloom.reports.ranking import sort_and_rank, rank_by
from starloom.star.schema import Star

_MONTHLY_COLUMNS = ("year", "month", "market", "total_revenue", "total_profit")


def monthly_market_totals(star: Star) -> DataFrame:
    """Compute the monthly mart's monetary totals, skipping the extra shuffle for order counts."""
    facts_df = star.join({DATE: ["year", "month"], GEOGRAPHY: ["market"]})
    return facts_df.groupBy("year", "month", "market").agg(*money_totals())


def monthly_trend(monthly_mart: DataFrame) -> DataFrame:
    """Sort and rank monthly market totals chronologically, then by descending revenue."""
    sort_keys = [asc("year"), asc("month"), desc_nulls_first("total_revenue")]
    return sort_and_rank(monthly_mart.select(*_MONTHLY_COLUMNS), *sort_keys)


def stored_monthly_trend(monthly_mart: DataFrame) -> DataFrame:
    """Build the trend from the full mart, re-aggregating months that have multiple labels."""
    agg_exprs = [money_sum(name).alias(name) for name in _MONTHLY_COLUMNS[3:]]
    return monthly_trend(monthly_mart.groupBy(*_MONTHLY_COLUMNS[:3]).agg(*agg_exprs))


def month_over_month(monthly_mart: DataFrame) -> DataFrame:
    """Compute month-over-month changes per market; null if the previous month is missing."""
    months_df = monthly_mart.filter("month BETWEEN 1 AND 12").withColumn(
        "serial", expr("year * 12L + month")
    )
    previous_row = lag(struct("serial", "total_revenue", "total_profit")).over(
        Window.partitionBy("market").orderBy("serial")
    )
    changes_df = months_df.withColumn(
        "before", when(previous_row["serial"] == col("serial") - 1, previous_row)
    ).selectExpr(
        "market",
        "year",
        "month",
        "total_revenue",
        "total_profit",
        f"CAST(total_revenue - before.total_revenue AS {MONEY_TOTAL}) AS revenue_change",
        f"CAST(total_profit - before.total_profit AS {MONEY_TOTAL}) AS profit_change",
        "before.total_revenue AS base",
    )
    return changes_df.withColumn(
        "revenue_change_pct", percent("revenue_change", "base")
    ).drop("base")


def yearly_totals(star: Star) -> DataFrame:
    """Compute line counts, revenue and profit per calendar year, rounded to whole units."""
    yearly_df = (
        star.join({DATE: ["year"]})
        .groupBy("year")
        .agg(
            count("*").alias("orders"),
            F.sum("sales").cast("decimal(22,0)").alias("total_revenue"),
            F.sum("profit").cast("decimal(22,0)").alias("total_profit"),
        )
    )
    return yearly_df.orderBy("year")


def market_ranking(star: Star) -> DataFrame:
    """Rank markets by revenue, with each market's revenue share and gap to the leader."""
    markets_df = (
        star.join({DATE: [], GEOGRAPHY: ["market"]})
        .groupBy("market")
        .agg(*money_totals())
    )
    comparison_df = markets_df.selectExpr(
        "*",
        "sum(total_revenue) OVER () AS all_revenue",
        "max(total_revenue) OVER () AS leader",
    )
    return comparison_df.select(
        *markets_df.columns,
        percent("total_revenue", "all_revenue").alias("revenue_share_pct"),
        expr(f"CAST(leader - total_revenue AS {MONEY_TOTAL})").alias("gap_to_leader"),
        rank_by("total_revenue").alias("revenue_rank"),
    )


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and profit for each market."""
    return monthly_trend(monthly_market_totals(Star.from_folder(spark, data_dir)))


def finding_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in revenue and profit for each market."""
    return month_over_month(monthly_market_totals(Star.from_folder(spark, data_dir)))


def report_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly totals to check that every year was loaded with plausible values."""
    return yearly_totals(Star.from_folder(spark, data_dir))


def finding_market_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's revenue rank and its gap to the leading market."""
    return market_ranking(Star.from_folder(spark, data_dir))
