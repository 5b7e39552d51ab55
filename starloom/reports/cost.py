"""Benchmark the same report on the flat staging table and on the star schema."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import CORE_TABLES, STAGED_ORDERS
from starloom.operators.joins import union_by_name, total_bytes
from starloom.reports.segments import (
    segment_report_from_lines,
    segment_report_from_star,
)
from starloom.runtime import create_metrics_df
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import read_staged
from starloom.star.dimensions import load_dimensions
from starloom.star.facts import load_facts
from starloom.star.schema import Star

TIMED_RUNS = 3


@dataclass(frozen=True)
class _FileScan:
    table: Table
    columns: list[str]
    files: int
    file_bytes: int
    rows: int


@dataclass(frozen=True)
class _RunMetrics:
    seconds: float
    result_rows: int
    scans: list[_FileScan]


def _file_scans(plan) -> Iterator[_FileScan]:
    """Yield Spark's metrics for each file scan in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        physical_name = plan.tableIdentifier().get().table()
        (table,) = (
            table
            for table in CORE_TABLES
            if physical_name.startswith(f"{table.name}__")
        )
        metrics = map(plan.metrics().apply, ("numFiles", "filesSize", "numOutputRows"))
        columns = list(plan.requiredSchema().fieldNames())
        yield _FileScan(table, columns, *(metric.value() for metric in metrics))
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _file_scans(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _file_scans(plan.plan())
    else:
        children = plan.children()
        for index in range(children.size()):
            yield from _file_scans(children.apply(index))


def _measure_report(build_report: Callable[[], DataFrame]) -> _RunMetrics:
    """Time report planning and execution, counting rows on the executors without column pruning."""
    start_time = time.perf_counter()
    execution = build_report()._jdf.queryExecution()
    result_rows = execution.toRdd().count()
    elapsed_seconds = time.perf_counter() - start_time
    return _RunMetrics(
        elapsed_seconds, result_rows, list(_file_scans(execution.executedPlan()))
    )


def _summarize_run(warehouse: Warehouse, run: _RunMetrics) -> tuple:
    projections = [
        warehouse.read(scan.table).select(*scan.columns) for scan in run.scans
    ]
    decoded_sizes = [df.agg(total_bytes(df).alias("bytes")) for df in projections]
    return (
        run.seconds,
        len(run.scans),
        sum(scan.files for scan in run.scans),
        sum(scan.file_bytes for scan in run.scans),
        sum(scan.rows for scan in run.scans),
        (
            union_by_name(decoded_sizes).agg(F.sum("bytes")).first()[0]
            if decoded_sizes
            else 0
        ),
        run.result_rows,
    )


def compare_costs(warehouse: Warehouse, num_runs: int = TIMED_RUNS) -> DataFrame:
    """Benchmark the flat and star variants of the market and segment report on a loaded warehouse.

    The variants alternate to avoid warm-cache bias, and each one's median run is reported.
    ``file_bytes`` is the size of the files opened, of which Parquet reads only some columns;
    ``bytes_read`` is the decoded size of those columns.
    """
    variants = {
        "flat": lambda: segment_report_from_lines(warehouse.read(STAGED_ORDERS)),
        "star": lambda: segment_report_from_star(Star.from_warehouse(warehouse)),
    }
    trials = [
        {variant: _measure_report(build) for variant, build in variants.items()}
        for _ in range(num_runs)
    ]
    metrics = []
    for variant in variants:
        sorted_runs = sorted(
            (trial[variant] for trial in trials), key=lambda run: run.seconds
        )
        metrics.append(
            (variant, *_summarize_run(warehouse, sorted_runs[num_runs // 2]))
        )
    return create_metrics_df(
        warehouse.spark,
        metrics,
        """form string, seconds double, tables_read int, files_read bigint, file_bytes bigint,
           rows_read bigint, bytes_read bigint, result_rows bigint""",
    )


def flat_star_cost_comparison(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Stage an extract, build its star, and compare one report's runtime and I/O on both."""
    target = target or Warehouse.scratch(spark)
    staged = target.store(STAGED_ORDERS, read_staged(spark, data_dir))
    load_dimensions(target, staged)
    load_facts(target, staged)
    return compare_costs(target)
