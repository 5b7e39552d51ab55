"""Run reports by name on a loaded warehouse and export them for dashboards."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.model import CORE_MARTS, DELIVERY_MART, MONTHLY_MART, PRODUCT_MART
from starloom.operators.joins import union_by_name
from starloom.plans.load import rebuild_warehouse
from starloom.quality.sanity import check_warehouse
from starloom.reports import delivery, profit, revenue, segments
from starloom.runtime import run_concurrently, create_scratch_folder, write_single_file
from starloom.sources.tables import table_path
from starloom.sources.warehouse import Warehouse
from starloom.staging.load import restore_files
from starloom.star.schema import Star

# Reports that depend only on a single stored mart.
MART_REPORTS = {
    "report_late_delivery": (DELIVERY_MART, delivery.late_delivery_ranking),
    "report_category_profit": (PRODUCT_MART, profit.category_profit_ranking),
    "report_monthly_trend": (MONTHLY_MART, revenue.stored_monthly_trend),
    "report_top_categories": (PRODUCT_MART, profit.top_categories),
    "report_shipping_mode": (DELIVERY_MART, delivery.shipping_mode_summary),
}

STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "report_yearly_totals": revenue.yearly_totals,
    "market_segment_star": segments.segment_report_from_star,
    "finding_delivery_risk": delivery.delivery_risk,
    "finding_category_leaders": profit.category_leaders,
    "finding_market_revenue": revenue.market_ranking,
    "finding_order_status": lambda star: profit.status_profile(star.facts),
    "finding_month_over_month": lambda star: revenue.month_over_month(
        revenue.monthly_market_totals(star)
    ),
}


def stored_report(target: Warehouse, name: str) -> DataFrame:
    """Build a report in ``MART_REPORTS`` or ``STAR_REPORTS`` from the target's published tables."""
    if name in STAR_REPORTS:
        return STAR_REPORTS[name](Star.from_warehouse(target))
    mart, build_report = MART_REPORTS[name]
    return build_report(target.read(mart))


def export_warehouse(target: Warehouse, output_dir: str) -> bool:
    """Check a warehouse, and write its three marts and their five reports as ``<name>.parquet``.

    Each is written as a single file that preserves row order and overwrites any previous export.
    Other files in ``output_dir`` are left unchanged. Returns whether the sanity check passed.
    """
    tables = {mart.name: target.read(mart) for mart in CORE_MARTS}
    tables |= {name: stored_report(target, name) for name in MART_REPORTS}
    write_tasks = (
        partial(write_single_file, df, table_path(output_dir, name))
        for name, df in tables.items()
    )
    result, *_ = run_concurrently(
        target.spark, partial(check_warehouse, target), *write_tasks
    )
    return result.passed


def warehouse_report_export(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Build a warehouse from the raw files, export it, and read back the exported reports."""
    target = target or Warehouse.scratch(spark)
    output_dir = create_scratch_folder(spark, "export")
    rebuild_warehouse(restore_files(spark, data_dir), target)
    export_warehouse(target, output_dir)
    return union_by_name(
        spark.read.parquet(table_path(output_dir, name)).withColumn("report", lit(name))
        for name in MART_REPORTS
    ).select(
        *(
            "report",
            "place",
            "year",
            "month",
            "market",
            "shipping_mode",
            "category_name",
        ),
        *(
            "total_orders",
            "late_orders",
            "late_rate_pct",
            "avg_delay_days",
            "avg_delay",
        ),
        *("total_revenue", "total_profit", "avg_margin_pct"),
    )
