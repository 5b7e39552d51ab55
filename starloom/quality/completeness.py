"""Completeness checks: rejected lines, date coverage gaps and revenue reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lag, lit, year

from starloom.functions.decimals import MONEY_TOTAL, money_sum_or_zero
from starloom.model import (
    DATE,
    DELIVERY_MART,
    GEOGRAPHY,
    MONTHLY_MART,
    ORDER_TIME,
    GEOGRAPHY_KEY,
    PRODUCT,
    PRODUCT_MART,
    SHIPPING,
    Dimension,
)
from starloom.operators.joins import Lookup, join_lookups, union_by_name
from starloom.reporting import report
from starloom.reports.segments import SEGMENT_GROUP, flat_segment_totals
from starloom.runtime import create_metrics_df, with_observation, pin, pin_columnar
from starloom.staging.lines import read_staged
from starloom.star.dimensions import get_latest_lines
from starloom.star.facts import fact_value, rejection_reason
from starloom.star.schema import Star

MART_DIMENSIONS = {
    DELIVERY_MART.name: (GEOGRAPHY, SHIPPING),
    PRODUCT_MART.name: (PRODUCT,),
    MONTHLY_MART.name: (DATE, GEOGRAPHY),
}
OUTCOMES = ("included", "null_key", "dangling_key")


def report_rejected_lines(staged: DataFrame) -> DataFrame:
    """Return the staged lines a fact load rejects, and report staged, loaded and rejected counts."""
    validated, observation = with_observation(
        staged.select(
            "source_row",
            "order_item_id",
            "order_id",
            "sales",
            rejection_reason().alias("reason"),
        ),
        staged=expr("count(*)"),
        loaded=expr("count(*) - count(reason)"),
        lost=expr("count(reason)"),
    )
    rejected = pin(validated.filter("reason IS NOT NULL"))
    report("order lines", **observation.get)
    return rejected


def find_coverage_gaps(star: Star) -> DataFrame:
    """Return every range of consecutive calendar days in which a market has no facts.

    Sentinel dates just outside the calendar count as covered, so leading gaps, trailing gaps and
    markets with no facts need no special handling. The window has at most one row per market and day.
    """
    days = star.dimension(DATE)
    markets = star.dimension(GEOGRAPHY).select(
        "market",
        days.selectExpr("date_sub(min(full_date), 1)").scalar().alias("day_before"),
        days.selectExpr("date_add(max(full_date), 1)").scalar().alias("day_after"),
    )
    sentinels = markets.selectExpr(
        "market", "explode(array(day_before, day_after)) AS full_date"
    )
    facts = star.join({DATE: ["full_date"], GEOGRAPHY: ["market"]}).select(
        "market", "full_date"
    )
    covered_days = facts.unionByName(sentinels).dropna().distinct()
    previous_day = lag("full_date").over(
        Window.partitionBy("market").orderBy("full_date")
    )
    return (
        covered_days.withColumn("previous", previous_day)
        .selectExpr(
            "market",
            "date_add(previous, 1) AS first_day",
            "date_sub(full_date, 1) AS last_day",
            "datediff(full_date, previous) - 1 AS day_count",
        )
        .filter("day_count > 0")
    )


def _outcome_index_sql(dimensions: tuple[Dimension, ...]) -> str:
    has_null = " OR ".join(f"{dimension.key} IS NULL" for dimension in dimensions)
    all_found = " AND ".join(f"{dimension.key}_found" for dimension in dimensions)
    return f"CASE WHEN {all_found} THEN 0 WHEN {has_null} THEN 1 ELSE 2 END"


def reconcile_marts(star: Star) -> DataFrame:
    """Total the facts per mart by outcome: included, or excluded for a null or dangling key."""
    facts = star.with_found_flags((PRODUCT, DATE, GEOGRAPHY, SHIPPING))
    outcome_columns = [
        expr(f"{_outcome_index_sql(dims)} AS {mart}")
        for mart, dims in MART_DIMENSIONS.items()
    ]
    by_outcome = facts.groupBy(*outcome_columns).agg(
        count("*").alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )
    by_mart = by_outcome.unpivot(
        ["lines", "sales", "profit"], list(MART_DIMENSIONS), "mart", "fate"
    )
    zero_counts = create_metrics_df(
        facts.sparkSession,
        [
            (mart, outcome_index, 0)
            for mart in MART_DIMENSIONS
            for outcome_index in range(len(OUTCOMES))
        ],
        "mart string, fate int, lines bigint",
    )
    outcome = get(lit(list(OUTCOMES)), "fate").alias("outcome")
    return (
        union_by_name([by_mart, zero_counts])
        .groupBy("mart", outcome)
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum_or_zero("sales").alias("revenue"),
            money_sum_or_zero("profit").alias("profit"),
        )
    )


def compare_flat_and_star(staged: DataFrame) -> DataFrame:
    """Compare the market and segment report between the flat lines and the star schema.

    Surrogate keys do not affect the totals, so the star side joins on natural keys instead of loading
    a warehouse. It uses each place's minimum market, each customer's latest segment and only
    loadable lines.
    """
    lines = pin_columnar(
        staged.select(
            "order_item_id",
            ORDER_TIME,
            "customer_id",
            "customer_segment",
            *GEOGRAPHY_KEY,
            "market",
            "sales",
            "late_delivery_risk",
            rejection_reason().isNull().alias("loadable"),
        )
    )
    markets = lines.groupBy(*GEOGRAPHY_KEY).agg(F.min("market").alias("market"))
    segments = get_latest_lines(lines, "customer_id").select(
        "customer_id", "customer_segment"
    )
    facts = join_lookups(
        lines.filter(f"loadable AND {ORDER_TIME} IS NOT NULL").drop(
            "market", "customer_segment"
        ),
        [
            Lookup(pin(markets), GEOGRAPHY_KEY, "inner"),
            Lookup(pin(segments), ["customer_id"], "inner"),
        ],
        spread_by="order_item_id",
    )
    star_view = facts.select(
        "market",
        year(ORDER_TIME).alias("year"),
        "customer_segment",
        lit(1).alias("star_line"),
        fact_value("sales"),
    )
    comparison = (
        union_by_name([flat_segment_totals(lines), star_view])
        .groupBy(*SEGMENT_GROUP)
        .agg(
            expr("coalesce(sum(line_count), 0) AS flat_lines"),
            expr("count(star_line) AS star_lines"),
            money_sum_or_zero("revenue").alias("flat_revenue"),
            money_sum_or_zero("sales").alias("star_revenue"),
        )
    )
    difference = expr(f"try_cast(star_revenue - flat_revenue AS {MONEY_TOTAL})")
    return comparison.withColumn("difference", difference)


def check_lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged lines rejected by the fact load, which fact table checks cannot detect."""
    return report_rejected_lines(read_staged(spark, data_dir))


def check_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a market has no facts, which suggests a missing source batch."""
    return find_coverage_gaps(Star.from_folder(spark, data_dir))


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's line count and revenue against the fact table."""
    return reconcile_marts(Star.from_folder(spark, data_dir))


def reconcile_flat_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the star schema reattributes or drops revenue compared with the flat lines."""
    return compare_flat_and_star(read_staged(spark, data_dir))
