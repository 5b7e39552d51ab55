"""Full and incremental (per-month) refreshes that keep the marts in sync with the fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from starloom.marts.core import LINE_COUNT_COLUMNS, monthly_revenue, refresh_marts
from starloom.model import (
    CORE_MARTS,
    DATE,
    FACT_ORDERS,
    GEOGRAPHY,
    MONTHLY_MART,
    PRODUCT,
    SHIPPING,
)
from starloom.operators.joins import union_by_name
from starloom.reporting import report
from starloom.runtime import run_concurrently, pin
from starloom.sources.warehouse import Warehouse
from starloom.staging.lines import read_staged
from starloom.star.facts import fact_value
from starloom.star.schema import Star

_MONTH_PARTITION_EXPR = "concat(year, '-', month)"
MONTHLY_MART_BY_MONTH = replace(
    MONTHLY_MART, partition=_MONTH_PARTITION_EXPR, gather_by=_MONTH_PARTITION_EXPR
)

_CORRECTED_COLUMNS = ("order_id", "sales", "profit")


def count_mart_rows(target: Warehouse) -> DataFrame:
    """Return each core mart's row count and the number of fact rows it aggregates."""
    return union_by_name(
        target.read(mart).selectExpr(
            f"'{mart.name}' AS mart",
            "count(*) AS row_count",
            f"coalesce(sum({LINE_COUNT_COLUMNS[mart]}), 0) AS line_count",
        )
        for mart in CORE_MARTS
    )


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest year's load in a scratch warehouse and return mart counts at each stage.

    The marts are counted when ``built`` from the earlier years, when ``stale`` after the remaining
    facts are appended, and when ``refreshed``. Only the refresh changes what readers see.
    """
    source = Star.from_folder(spark, data_dir)
    target = Warehouse.scratch(spark)
    latest_year = source.dimension(DATE).select(F.max("year")).scalar()
    facts = source.join({DATE: ["year"]}, how="left").select(
        *source.facts.columns,
        coalesce(col("year") < latest_year, lit(False)).alias("earlier"),
    )

    def snapshot_counts(stage: str) -> DataFrame:
        return pin(count_mart_rows(target).withColumn("stage", lit(stage)))

    run_concurrently(
        spark,
        lambda: source.copy_to(
            target, [d.table for d in (DATE, GEOGRAPHY, SHIPPING, PRODUCT)]
        ),
        lambda: target.replace(FACT_ORDERS, facts.filter("earlier").drop("earlier")),
    )
    refresh_marts(target)
    snapshots = [snapshot_counts("built")]
    target.append(FACT_ORDERS, facts.filter("NOT earlier").drop("earlier"))
    snapshots.append(snapshot_counts("stale"))
    refresh_marts(target)
    snapshots.append(snapshot_counts("refreshed"))
    return union_by_name(snapshots).select("mart", "stage", "row_count", "line_count")


def changed_facts(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return facts whose order id, sales or profit differ in ``staged``, with the new values."""
    new_values = struct("order_id", fact_value("sales"), fact_value("profit"))
    updates = staged.select("order_item_id", new_values.alias("resent"))
    changed = facts.join(updates, "order_item_id").filter(
        ~struct(*_CORRECTED_COLUMNS).eqNullSafe(col("resent"))
    )
    corrected = changed.withColumns(
        {name: col(f"resent.{name}") for name in _CORRECTED_COLUMNS}
    )
    return corrected.drop("resent")


def get_month_partitions(star: Star) -> list[str]:
    """Return the monthly mart partitions that the facts in ``star`` contribute to."""
    facts = star.join({DATE: ["year", "month"], GEOGRAPHY: []})
    months = facts.select(MONTHLY_MART_BY_MONTH.partition_value()).distinct()
    return [month for (month,) in months.collect()]


def refresh_months(target: Warehouse, star: Star, months: list[str]) -> None:
    """Overwrite the given month partitions (e.g. ``2024-3``), leaving the others untouched.

    Distinct order counts cannot be updated from a delta, so the months are rebuilt from their
    facts. A range filter on the date key lets the scan skip the rest of the fact table. If the mart
    does not exist yet, it is built in full.
    """
    if not target.exists(MONTHLY_MART):
        target.replace(MONTHLY_MART_BY_MONTH, monthly_revenue(star))
        return
    dates = star.dimension(DATE).filter(
        MONTHLY_MART_BY_MONTH.partition_value().isin(months)
    )
    min_date_id, max_date_id = dates.agg(F.min("date_id"), F.max("date_id")).first()
    facts = star.facts.filter(col("date_id").between(min_date_id, max_date_id))
    rebuilt = monthly_revenue(
        star.with_table(DATE.table, dates).with_table(FACT_ORDERS, facts)
    )
    target.append(MONTHLY_MART_BY_MONTH, rebuilt, replacing=months)
    report(MONTHLY_MART.name, months_rewritten=len(months))


def mart_monthly_incremental(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Store the monthly mart, apply an extract's corrections, and rewrite the affected months."""
    target = target or Warehouse.scratch(spark)
    star = Star.from_folder(spark, data_dir)
    _, changed = run_concurrently(
        spark,
        lambda: target.replace(MONTHLY_MART_BY_MONTH, monthly_revenue(star)),
        lambda: pin(changed_facts(star.facts, read_staged(spark, data_dir))),
    )
    months = get_month_partitions(star.with_table(FACT_ORDERS, changed))
    corrected = star.facts.join(changed, "order_item_id", "left_anti").unionByName(
        changed
    )
    refresh_months(target, star.with_table(FACT_ORDERS, corrected), months)
    return target.read(MONTHLY_MART_BY_MONTH).select(
        "year",
        "month",
        "month_name",
        "quarter",
        "market",
        "total_orders",
        "total_line_items",
        "total_revenue",
        "total_profit",
        MONTHLY_MART_BY_MONTH.partition_value().isin(months).alias("rewritten"),
    )
