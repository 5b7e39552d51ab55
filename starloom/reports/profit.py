"""Profitability reports by product category and order status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr, row_number

from starloom.functions.decimals import mean, percent, safe_divide
from starloom.marts.core import money_totals, product_profitability
from starloom.model import PRODUCT
from starloom.reports.ranking import sort_and_rank, rank_by
from starloom.star.schema import Star

_CATEGORY_COLUMNS = ("category_name", "total_profit", "avg_margin_pct")


def category_profit_ranking(product_mart: DataFrame) -> DataFrame:
    """Rank mart rows by descending profit. A category appears once per department."""
    return sort_and_rank(
        product_mart.select(*_CATEGORY_COLUMNS), desc_nulls_first("total_profit")
    )


def top_categories(product_mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` mart rows by profit, breaking ties by name for determinism."""
    sort_keys = [
        desc_nulls_first("total_profit"),
        asc_nulls_last("department_name"),
        asc_nulls_last("category_name"),
    ]
    rank_col = row_number().over(Window.orderBy(*sort_keys)).alias("place")
    return (
        product_mart.orderBy(*sort_keys)
        .limit(count)
        .select(rank_col, *_CATEGORY_COLUMNS)
    )


def category_leaders(star: Star) -> DataFrame:
    """Rank categories across departments by revenue, profit and average profit per line."""
    category_totals_df = (
        star.join({PRODUCT: ["category_name"]})
        .groupBy("category_name")
        .agg(
            F.count("*").alias("line_count"),
            *money_totals(),
            mean("profit", places=2).alias("avg_profit"),
        )
    )
    return category_totals_df.withColumns(
        {
            "revenue_rank": rank_by("total_revenue"),
            "profit_rank": rank_by("total_profit"),
            "avg_profit_rank": rank_by("avg_profit"),
        }
    )


def status_profile(facts_df: DataFrame) -> DataFrame:
    """Compute each order status's share of lines and compare its mean profit to the overall mean."""
    status_totals_df = facts_df.groupBy("order_status").agg(
        F.count("*").alias("line_count"),
        F.sum("profit").alias("profit"),
        F.count("profit").alias("with_profit"),
    )
    with_grand_totals_df = status_totals_df.selectExpr(
        "*",
        "sum(line_count) OVER () AS all_lines",
        "sum(profit) OVER () AS all_profit",
        "sum(with_profit) OVER () AS all_with_profit",
    )
    return with_grand_totals_df.select(
        "order_status",
        "line_count",
        percent("line_count", "all_lines").alias("line_share_pct"),
        safe_divide("profit", "with_profit", places=2).alias("avg_profit"),
        safe_divide("all_profit", "all_with_profit", places=2).alias(
            "overall_avg_profit"
        ),
    ).withColumn("above_average", expr("avg_profit > overall_avg_profit"))


def report_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories ranked by total profit, with their average margins."""
    return category_profit_ranking(
        product_profitability(Star.from_folder(spark, data_dir))
    )


def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most profitable categories."""
    return top_categories(product_profitability(Star.from_folder(spark, data_dir)))


def finding_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category rankings by revenue, profit and average profit per line."""
    return category_leaders(Star.from_folder(spark, data_dir))


def finding_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether any order status, notably suspected fraud, has above-average line profit."""
    return status_profile(Star.from_folder(spark, data_dir).facts)
