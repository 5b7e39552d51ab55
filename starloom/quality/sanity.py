"""Post-load checks for row counts, orphans and duplicate keys, plus three summary reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.marts.core import MART_BUILDERS
from starloom.model import (
    CORE_TABLES,
    CUSTOMER,
    DELIVERY_MART,
    DIMENSIONS,
    FACT_ORDERS,
    GEOGRAPHY,
    PRODUCT,
    PRODUCT_MART,
    STAGED_ORDERS,
)
from starloom.operators.joins import union_by_name
from starloom.quality.fanout import find_duplicate_keys
from starloom.quality.keys import find_dangling_keys, find_orphaned_facts
from starloom.reporting import report, report_rows
from starloom.reports.delivery import shipping_mode_summary
from starloom.reports.profit import top_categories
from starloom.reports.revenue import yearly_totals
from starloom.runtime import run_concurrently, pin_with_metrics
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.star.schema import Star, export_name


@dataclass(frozen=True)
class SanityResult:
    """The overall pass/fail status and one result row per check."""

    passed: bool
    checks: DataFrame


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table, including empty tables."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def count_warehouse_rows(staged: DataFrame, star: Star) -> DataFrame:
    """Return row counts for the staging, dimension and fact tables."""
    tables = (*(dimension.table for dimension in DIMENSIONS), FACT_ORDERS)
    return count_table_rows(
        {STAGED_ORDERS.name: staged} | {export_name(t): star.read(t) for t in tables}
    )


def _as_check(check_name: str, counts: DataFrame, pass_condition: str) -> DataFrame:
    return counts.selectExpr(
        f"'{check_name}' AS check_name",
        "table_name",
        "row_count AS found",
        f"{pass_condition} AS passed",
    )


def integrity_checks(star: Star) -> DataFrame:
    """Count orphaned facts and duplicate customer, product and geography keys; each should be 0."""
    orphan_counts = count_table_rows(
        {export_name(FACT_ORDERS): find_orphaned_facts(star.facts)}
    )
    duplicate_counts = count_table_rows(
        {
            export_name(d.table): find_duplicate_keys(star, [d])
            for d in (CUSTOMER, PRODUCT, GEOGRAPHY)
        }
    )
    return _as_check("orphans", orphan_counts, "row_count = 0").unionByName(
        _as_check("duplicate_keys", duplicate_counts, "row_count = 0")
    )


def _evaluate_checks(
    row_counts: DataFrame,
    checks: DataFrame,
    star: Star,
    stored_tables: dict[Table, DataFrame],
) -> SanityResult:
    """Run all checks, even if some fail, and log summary reports for manual review."""

    def get_or_build_mart(table: Table) -> DataFrame:
        return (
            stored_tables[table]
            if table in stored_tables
            else MART_BUILDERS[table](star)
        )

    checks = _as_check("row_count", row_counts, "boolean(NULL)").unionByName(checks)
    (checks, metrics), *_ = run_concurrently(
        row_counts.sparkSession,
        lambda: pin_with_metrics(checks, passed=F.min("passed")),
        lambda: report_rows("year", yearly_totals(star)),
        lambda: report_rows(
            "top category", top_categories(get_or_build_mart(PRODUCT_MART))
        ),
        lambda: report_rows(
            "shipping mode", shipping_mode_summary(get_or_build_mart(DELIVERY_MART))
        ),
    )
    report("sanity check", **metrics)
    return SanityResult(metrics["passed"], checks)


def sanity_check(staged: DataFrame, star: Star) -> SanityResult:
    """Run sanity checks on a star schema and the staged lines it was loaded from."""
    return _evaluate_checks(
        count_warehouse_rows(staged, star), integrity_checks(star), star, {}
    )


def check_warehouse(target: Warehouse) -> SanityResult:
    """Run sanity checks on a stored warehouse, including its marts, and check for dangling keys."""
    star = Star.from_warehouse(target)
    stored_tables = {
        table: target.read(table) for table in CORE_TABLES if target.exists(table)
    }
    dangling_counts = count_table_rows(
        {export_name(FACT_ORDERS): find_dangling_keys(star)}
    )
    checks = union_by_name(
        [
            integrity_checks(star),
            _as_check("dangling_keys", dangling_counts, "row_count = 0"),
        ]
    )
    row_counts = count_table_rows(
        {table.name: df for table, df in stored_tables.items()}
    )
    result = _evaluate_checks(row_counts, checks, star, stored_tables)
    report_rows("check", result.checks.coalesce(1))
    return result


def _read_staged_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir).select("order_item_id").distinct()


def warehouse_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a completed load: row counts, orphaned facts and duplicate dimension keys."""
    return sanity_check(
        _read_staged_item_ids(spark, data_dir), Star.from_folder(spark, data_dir)
    ).checks


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the staging, dimension and fact tables as a quick check on a load."""
    return count_warehouse_rows(
        _read_staged_item_ids(spark, data_dir), Star.from_folder(spark, data_dir)
    )
