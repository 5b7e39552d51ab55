"""Full load pipeline: staging, dimensions, quality gate and facts, marts, integrity checks."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starloom.errors import DataQualityError
from starloom.functions.decimals import money_sum
from starloom.marts.core import refresh_mart
from starloom.model import (
    CORE_MARTS,
    CORE_TABLES,
    DIMENSIONS,
    FACT_ORDERS,
    MONTHLY_MART,
    PRODUCT_MART,
    STAGED_ORDERS,
    Dimension,
)
from starloom.operators.joins import union_by_name
from starloom.plans.reset import require_no_foreign_tables, reset_warehouse
from starloom.quality.sanity import integrity_checks
from starloom.reporting import report
from starloom.runtime import run_concurrently
from starloom.sources.csv_files import CsvFolder
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.staging.load import load_staging, restore_files
from starloom.star.dimensions import load_dimension
from starloom.star.facts import load_facts
from starloom.star.schema import Star

PHASES = ("staging", "dimensions", "facts", "marts")

# The revenue and profit columns of the tables that have them.
_MONEY_COLUMNS = {
    FACT_ORDERS: ("sales", "profit"),
    PRODUCT_MART: ("total_revenue", "total_profit"),
    MONTHLY_MART: ("total_revenue", "total_profit"),
}


def get_completed_steps(target: Warehouse, run_id: str) -> dict[Table, int]:
    """Return the tables published by a run, with their row counts.

    The run id and row count are written by the same statement that publishes the table, so a step
    is marked complete atomically with its output.
    """
    publications = {table: target.publication(table) for table in CORE_TABLES}
    return {
        table: metadata.rows
        for table, metadata in publications.items()
        if metadata and metadata.tag == run_id
    }


def _run_phases(
    target: Warehouse,
    staging_step: Callable,
    run_id: str,
    stop_after: str | None = None,
) -> None:
    def run_dimension_step(dimension: Dimension) -> None:
        load_dimension(target, target.read(STAGED_ORDERS), dimension, run_id)

    steps = {
        "staging": {STAGED_ORDERS: staging_step},
        "dimensions": {d.table: partial(run_dimension_step, d) for d in DIMENSIONS},
        "facts": {
            FACT_ORDERS: lambda: load_facts(target, target.read(STAGED_ORDERS), run_id)
        },
        "marts": {
            mart: partial(refresh_mart, target, mart, run_id) for mart in CORE_MARTS
        },
    }
    completed = get_completed_steps(target, run_id)
    for phase in PHASES:
        pending = [
            step for table, step in steps[phase].items() if table not in completed
        ]
        run_concurrently(target.spark, *pending)
        report(
            f"run {run_id}, {phase}",
            ran=len(pending),
            skipped=len(steps[phase]) - len(pending),
        )
        if pending:
            # Downstream tables are now stale and must be rebuilt.
            completed = {}
        if phase == stop_after:
            return


def resume_load(
    target: Warehouse, extract: DataFrame, run_id: str, stop_after: str | None = None
) -> dict[Table, int]:
    """Start or resume run ``run_id`` from a typed extract, skipping completed steps.

    ``stop_after`` names the last of ``PHASES`` to run. Returns the steps completed so far.
    """
    staging_step = partial(
        target.replace, STAGED_ORDERS, deduplicate_wide_lines(extract), tag=run_id
    )
    _run_phases(target, staging_step, run_id, stop_after)
    return get_completed_steps(target, run_id)


def rebuild_warehouse(folder: CsvFolder, target: Warehouse) -> None:
    """Reset a warehouse and reload it from raw files. Raises if the final integrity checks fail."""
    # Validate preconditions first, so the rebuild fails before any table is dropped.
    folder.scan(target.spark.read)
    require_no_foreign_tables(target)
    run_id = uuid.uuid4().hex
    reset_warehouse(target)
    _run_phases(target, partial(load_staging, folder, target, run_id), run_id)
    if (
        failed_checks := integrity_checks(Star.from_warehouse(target))
        .filter("NOT passed")
        .collect()
    ):
        raise DataQualityError(
            f"The rebuilt warehouse fails its final checks: {failed_checks}"
        )


def table_summary(
    target: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return each stored table's row count, with revenue and profit totals where applicable."""

    def summarise_table(table: Table) -> DataFrame:
        revenue, profit = _MONEY_COLUMNS.get(table, ("int(NULL)", "int(NULL)"))
        return target.read(table).agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            money_sum(revenue).alias("revenue"),
            money_sum(profit).alias("profit"),
        )

    return union_by_name(map(summarise_table, tables))


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild the warehouse from the archived raw files in one run and return a table summary."""
    target = target or Warehouse.scratch(spark)
    rebuild_warehouse(restore_files(spark, data_dir), target)
    return table_summary(target)


def warehouse_resume(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load an extract, stopping before the facts and then resuming, and return the monthly mart.

    This exercises failure recovery: the resumed run must skip completed steps, preserve their
    surrogate keys, and produce the same marts as an uninterrupted run.
    """
    target = target or Warehouse.scratch(spark)
    run_id = uuid.uuid4().hex
    extract = read_extract(spark, data_dir)
    resume_load(target, extract, run_id, stop_after="dimensions")
    resume_load(target, extract, run_id)
    excluded_columns = ("month_name", "quarter", "avg_margin_pct", "avg_discount_pct")
    return target.read(MONTHLY_MART).drop(*excluded_columns)
