"""Scheduled daily load: update dimensions and facts, audit, refresh marts, advance the watermark."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, localtimestamp

from starloom.errors import DataQualityError
from starloom.maintenance.corrections import merge_staged
from starloom.maintenance.dimensions import update_dimensions
from starloom.maintenance.incremental import (
    import_warehouse,
    locate_batch,
    filter_pending_deliveries,
    record_watermark,
    get_watermark,
)
from starloom.marts.core import refresh_marts
from starloom.model import CORE_MARTS, CORE_TABLES, DIMENSIONS, FACT_ORDERS
from starloom.operators.joins import union_by_name
from starloom.plans.load import table_summary
from starloom.quality.constraints import IS_ORPHAN, is_dangling
from starloom.quality.fanout import find_duplicate_keys
from starloom.reporting import warn_nonzero
from starloom.runtime import run_concurrently, create_metrics_df, pin, pin_columnar
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.star.schema import Star

RUN_AUDITS = Table("audit", "daily_run_audits")

_AUDIT_SCHEMA = (
    "check_name string, inherited bigint, found bigint, passed boolean, detail string"
)

ViolationCounts = dict[str, int]


def _count_violations(star: Star) -> ViolationCounts:
    """Count facts with a missing or dangling foreign key, and duplicate lookup keys."""
    count_tasks = _bad_facts(star).count, find_duplicate_keys(star).count
    bad_fact_count, duplicate_key_count = run_concurrently(
        star.facts.sparkSession, *count_tasks
    )
    return {"bad_facts": bad_fact_count, "repeated_lookup_keys": duplicate_key_count}


def _bad_facts(star: Star) -> DataFrame:
    is_invalid = " OR ".join([IS_ORPHAN, *map(is_dangling, DIMENSIONS)])
    return star.with_found_flags(DIMENSIONS).filter(is_invalid)


def _update_and_audit(
    target: Warehouse,
    draft: Warehouse,
    deliveries: DataFrame,
    known_violations: ViolationCounts | None,
) -> list[tuple]:
    """Update the draft's dimensions and facts and return one ``RUN_AUDITS`` row per check."""
    baseline, staged = run_concurrently(
        target.spark,
        lambda: known_violations or _count_violations(Star.from_warehouse(target)),
        lambda: pin_columnar(deduplicate_wide_lines(deliveries)),
    )
    warn_nonzero("inherited faults", baseline)
    try:
        update_dimensions(draft, staged)
        merge_staged(draft, staged)
    except DataQualityError as error:
        return [("written_rows", None, None, False, str(error))]
    violations = _count_violations(Star.from_warehouse(draft))
    checks = [
        (name, baseline[name], n, n <= baseline[name], None)
        for name, n in violations.items()
    ]
    return [("written_rows", None, None, True, None), *checks]


def load_through(
    target: Warehouse,
    extract: DataFrame,
    last_day: date | None = None,
    faults: ViolationCounts | None = None,
) -> ViolationCounts | None:
    """Load the rows received after the watermark, up to and including ``last_day``.

    A run that adds violations raises and publishes only its ``audit.daily_run_audits`` rows.
    Pre-existing violations only trigger a warning. Every step is idempotent and the watermark
    advances last, so an interrupted run is safe to retry.

    Returns the audit's violation counts, or ``faults`` if there was nothing to load. Pass them to
    the next run to avoid a recount, unless another job has modified the star schema in between.
    """
    deliveries = filter_pending_deliveries(target, extract)
    if last_day:
        deliveries = deliveries.filter(
            f"received_at < TIMESTAMP_NTZ '{last_day + timedelta(1)}'"
        )
    batch = locate_batch(deliveries)
    if not batch.count:
        if not all(map(target.exists, CORE_MARTS)):
            refresh_marts(target)
        return faults
    with target.together() as draft:
        checks = _update_and_audit(target, draft, batch.rows, faults)
        run_metadata = {
            "last_day": lit(last_day).cast("date"),
            "audited_at": localtimestamp(),
        }
        results = create_metrics_df(target.spark, checks, _AUDIT_SCHEMA).withColumns(
            run_metadata
        )
        target.append(RUN_AUDITS, results.coalesce(1))
        if failed_checks := [
            detail or name for name, _, _, passed, detail in checks if not passed
        ]:
            raise DataQualityError(
                f"The daily load fails its audit: {'; '.join(failed_checks)}"
            )
        refresh_marts(draft)
        record_watermark(draft, batch.latest)
    return {name: count for name, _, count, _, _ in checks if count is not None}


def _run_summary(target: Warehouse, run_number: int, bad_facts: int) -> DataFrame:
    summary, watermark = run_concurrently(
        target.spark,
        lambda: pin(table_summary(target, CORE_TABLES[1:]).drop("layer")),
        lambda: get_watermark(target),
    )
    return summary.select(
        lit(run_number).alias("run"),
        "*",
        expr(f"if(table_name = '{FACT_ORDERS.name}', {bad_facts}L, NULL) AS bad_facts"),
        lit(watermark).cast("timestamp_ntz").alias("high_water"),
    )


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Update a warehouse copy in three incremental runs: the backlog, then the last two arrival dates.

    Returns each table's row count and totals after each run.
    """
    target = target or Warehouse.scratch(spark)
    extract = read_extract(spark, data_dir)
    import_warehouse(spark, data_dir, target)
    pending_days = (
        filter_pending_deliveries(target, extract)
        .selectExpr("date(received_at) AS day")
        .distinct()
    )
    latest_days = [row.day for row in pending_days.orderBy(desc("day")).take(2)]
    cutoff_days = [None] * 3
    if latest_days:
        cutoff_days = [
            latest_days[-1] - timedelta(1),
            latest_days[0] - timedelta(1),
            latest_days[0],
        ]
    summaries = []
    violations = _count_violations(Star.from_warehouse(target))
    for run_number, last_day in enumerate(cutoff_days, 1):
        violations = load_through(target, extract, last_day, violations)
        summaries.append(_run_summary(target, run_number, violations["bad_facts"]))
    return union_by_name(summaries)
