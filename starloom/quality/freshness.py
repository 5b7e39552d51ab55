"""Freshness checks that compare the stored marts with the current star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from starloom.maintenance.corrections import merge_staged
from starloom.maintenance.dimensions import upsert_dimension
from starloom.marts.core import LINE_COUNT_COLUMNS, MART_BUILDERS, refresh_marts
from starloom.model import (
    CORE_MARTS,
    DELIVERY_MART,
    FACT_ORDERS,
    MONTHLY_MART,
    PRODUCT,
    PRODUCT_MART,
    STAR_TABLES,
)
from starloom.operators.joins import union_by_name
from starloom.reporting import report_rows
from starloom.runtime import create_metrics_df, pin, pin_columnar
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.star.schema import Star

FRESHNESS_STATES = ("current", "stale", "missing", "surplus")

_MART_KEYS = {
    DELIVERY_MART: ("market", "order_region", "shipping_mode", "delivery_status"),
    PRODUCT_MART: ("department_name", "category_name"),
    MONTHLY_MART: ("year", "month", "month_name", "quarter", "market"),
}
_COUNT_COLUMNS = ("row_count", "stored_lines", "fresh_lines")


def _compute_key_freshness(target: Warehouse, star: Star, mart: Table) -> DataFrame:
    fresh = MART_BUILDERS[mart](star)
    stored = (
        target.read(mart).select(*fresh.columns)
        if target.exists(mart)
        else fresh.limit(0)
    )
    join_key = struct(*_MART_KEYS[mart]).alias("key")
    joined = stored.select(join_key, struct("*").alias("stored")).join(
        fresh.select(join_key, struct("*").alias("fresh")), "key", "full"
    )
    return joined.selectExpr(
        f"'{mart.name}' AS mart",
        """CASE WHEN stored IS NULL THEN 'missing' WHEN fresh IS NULL THEN 'surplus'
                WHEN stored = fresh THEN 'current' ELSE 'stale'
           END AS state""",
        "1L AS row_count",
        f"stored.{LINE_COUNT_COLUMNS[mart]} AS stored_lines",
        f"fresh.{LINE_COUNT_COLUMNS[mart]} AS fresh_lines",
    )


def mart_freshness(target: Warehouse) -> DataFrame:
    """Compare each stored mart with a recomputed one and count its keys by freshness state.

    A key is current if all values match, stale if any differs, missing if only the star has it, or
    surplus if only the mart does. A nonexistent mart is treated as empty. This check is read-only.
    """
    star = Star.from_warehouse(target)
    zero_counts = create_metrics_df(
        target.spark,
        [
            (mart.name, state, 0, 0, 0)
            for mart in CORE_MARTS
            for state in FRESHNESS_STATES
        ],
        f"mart string, state string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}",
    )
    states = union_by_name(
        [
            zero_counts,
            *(_compute_key_freshness(target, star, mart) for mart in CORE_MARTS),
        ]
    )
    return states.groupBy("mart", "state").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def summarize_freshness(freshness: DataFrame) -> DataFrame:
    """Return each mart's stored and recomputed row counts, and whether it is up to date."""
    return freshness.groupBy(col("mart").alias("table_name")).agg(
        expr("sum(if(state = 'missing', 0, row_count)) AS stored_rows"),
        expr("sum(if(state = 'surplus', 0, row_count)) AS fresh_rows"),
        expr("bool_and(state = 'current' OR row_count = 0) AS is_current"),
    )


def _ensure_loaded(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> Warehouse:
    """Return the target, loading the exported star and building marts if it has no fact table."""
    target = target or Warehouse.scratch(spark)
    if not target.exists(FACT_ORDERS):
        Star.from_folder(spark, data_dir).copy_to(target, STAR_TABLES)
        refresh_marts(target)
    return target


def check_mart_counts(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Compare stored and recomputed mart row counts in the target or a loaded copy of the star."""
    return summarize_freshness(mart_freshness(_ensure_loaded(spark, data_dir, target)))


def check_mart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure mart staleness after merging an extract's products and order lines."""
    target = _ensure_loaded(spark, data_dir)
    staged = pin_columnar(deduplicate_wide_lines(read_extract(spark, data_dir)))
    upsert_dimension(target, staged, PRODUCT)
    merge_staged(target, staged)
    freshness = pin(mart_freshness(target))
    report_rows("mart", summarize_freshness(freshness).orderBy("table_name"))
    return freshness
