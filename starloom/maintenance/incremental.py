"""Incremental loads of the deliveries received after the last successful watermark.

Each step is idempotent and the watermark is updated last, so a run that fails at any point can
safely be retried.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, localtimestamp, when

from starloom.maintenance.dimensions import extend_calendar, extend_dimension, time_span
from starloom.maintenance.inserts import quarantine_once
from starloom.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    LOOKUP_DIMENSIONS,
    ORDER_TIME,
    PASS_THROUGH_COLUMNS,
    PRODUCT,
)
from starloom.operators.joins import filter_by_batch_keys
from starloom.reporting import report
from starloom.runtime import (
    run_concurrently,
    create_metrics_df,
    with_observation,
    pin_columnar,
)
from starloom.sources.tables import SCHEMAS, read_extract, read_table
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.star.facts import (
    audit_added_facts,
    fact_columns,
    loadable_lines,
    pin_for_star,
    rejection_reason,
    rejected_lines,
    with_dimension_keys,
)
from starloom.star.schema import Star

REJECTED_DELIVERIES = Table("audit", "refused_deliveries")

# Below this fraction of a batch's items, materializing their lines is cheaper than two more scans.
_MAX_MATERIALIZE_FRACTION = 0.1


def _read_run_history(target: Warehouse) -> DataFrame:
    if target.exists(LOAD_WATERMARKS):
        return target.read(LOAD_WATERMARKS)
    return create_metrics_df(target.spark, [], SCHEMAS["load_watermarks"])


def get_watermark(target: Warehouse) -> str | None:
    """Return the fact table's watermark, as a string to avoid time zone conversion.

    Failed and unfinished runs are ignored.
    """
    successful_runs = _read_run_history(target).filter(
        f"target_table = '{FACT_ORDERS.name}' AND run_status = 'succeeded'"
    )
    return successful_runs.selectExpr("string(max(high_water))").first()[0]


def filter_pending_deliveries(target: Warehouse, extract: DataFrame) -> DataFrame:
    """Return the rows received after the watermark, or all rows if there is no watermark."""
    watermark = get_watermark(target)
    return (
        extract.filter(f"received_at > TIMESTAMP_NTZ '{watermark}'")
        if watermark
        else extract
    )


@dataclass(frozen=True)
class Batch:
    """A batch of deliveries: its ``rows``, row ``count`` and ``latest`` received timestamp."""

    rows: DataFrame
    count: int
    latest: DataFrame


def locate_batch(deliveries: DataFrame) -> Batch:
    """Find the batch's ``source_row`` range in one narrow scan, so later scans can skip data.

    Spark does not push filters on ``received_at``, a TIMESTAMP_NTZ, down to Parquet. It does push
    down a ``source_row`` range, which is selective when the extract is stored in delivery order.
    """
    count, min_row, max_row, max_received_at = deliveries.selectExpr(
        "count(*)", "min(source_row)", "max(source_row)", "string(max(received_at))"
    ).first()
    rows = deliveries.filter(
        col("source_row").between(min_row, max_row) | isnull("source_row")
    )
    received_at = lit(max_received_at).cast("timestamp_ntz").alias("received_at")
    return Batch(
        rows,
        count,
        deliveries.sparkSession.range(1, numPartitions=1).select(received_at),
    )


def _filter_new_items(target: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose item id is null or not in the fact table, aggregating only the ids.

    Staging reads the result three times, so it is materialized when small, e.g. after a restart.
    """
    existing_facts = filter_by_batch_keys(
        target.read(FACT_ORDERS), deliveries, "order_item_id"
    )
    items = deliveries.selectExpr("order_item_id", "false AS is_fact").union(
        existing_facts.selectExpr("order_item_id", "order_item_id IS NOT NULL")
    )
    items = items.groupBy("order_item_id").agg(expr("bool_or(is_fact) AS is_fact"))
    items, counts = with_observation(
        items, delivered=F.count("*"), unseen=expr("count_if(NOT is_fact)")
    )
    lines = filter_by_batch_keys(
        deliveries, pin_columnar(items.filter("NOT is_fact")), "order_item_id"
    )
    should_materialize = (
        counts.get["unseen"] < _MAX_MATERIALIZE_FRACTION * counts.get["delivered"]
    )
    return pin_for_star(lines) if should_materialize else lines


def append_deliveries(target: Warehouse, deliveries: DataFrame) -> int:
    """Extend the dimensions for items not yet in the fact table, then append their facts.

    Neither change is published if the new facts fail their audit.
    """
    is_loadable = rejection_reason().isNull()
    new_lines, loadable_metrics = with_observation(
        deduplicate_wide_lines(_filter_new_items(target, deliveries)).drop(
            *PASS_THROUGH_COLUMNS
        ),
        count=count_if(is_loadable),
        ordered=time_span(when(is_loadable, col(ORDER_TIME))),
    )
    new_lines = pin_for_star(new_lines)
    valid_lines = loadable_lines(new_lines)
    quarantine = partial(
        quarantine_once,
        target,
        REJECTED_DELIVERIES,
        rejected_lines(new_lines),
        "source_row",
    )
    if not loadable_metrics.get["count"]:
        quarantine()
        return 0
    with target.together() as draft:
        dim_tasks = (
            partial(extend_dimension, draft, valid_lines, d) for d in LOOKUP_DIMENSIONS
        )
        calendar_task = partial(extend_calendar, draft, loadable_metrics.get["ordered"])
        run_concurrently(target.spark, quarantine, calendar_task, *dim_tasks)
        star = Star.from_warehouse(draft)
        facts = with_dimension_keys(valid_lines, star).select(*fact_columns())
        return draft.append(
            FACT_ORDERS, facts, audit=audit_added_facts(star, valid_lines)
        )


def record_watermark(target: Warehouse, deliveries: DataFrame) -> None:
    """Record a successful run with the latest ``received_at`` as its watermark, if there is one."""
    last_run_id = (
        _read_run_history(target).selectExpr("coalesce(max(run_id), 0)").scalar()
    )
    run = (
        deliveries.agg(F.max("received_at").alias("high_water"))
        .dropna()
        .select(
            (last_run_id + 1).alias("run_id"),
            lit(FACT_ORDERS.name).alias("target_table"),
            localtimestamp().alias("started_at"),
            lit("succeeded").alias("run_status"),
            "high_water",
        )
    )
    target.append(LOAD_WATERMARKS, run)


def load_increment(target: Warehouse, extract: DataFrame) -> int:
    """Load an extract's new deliveries into a warehouse. Returns the number of facts appended."""
    batch = locate_batch(filter_pending_deliveries(target, extract))
    appended = append_deliveries(target, batch.rows)
    record_watermark(target, batch.latest)
    report("incremental load", facts_appended=appended)
    return appended


def import_warehouse(spark: SparkSession, data_dir: str, target: Warehouse) -> None:
    """Copy an exported star schema and its watermarks into a warehouse, unless already present."""
    watermarks = read_table(spark, data_dir, "load_watermarks")
    source = Star.from_folder(spark, data_dir).with_table(LOAD_WATERMARKS, watermarks)
    source.copy_to(
        target, [FACT_ORDERS, *(d.table for d in DIMENSIONS), LOAD_WATERMARKS]
    )


def incremental_fact_load(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Load the deliveries after the watermark into a copy of the warehouse and flag the new facts.

    The job also simulates failure recovery: the first attempt stops between the append and the
    watermark update, and the retry must finish the load without duplicating any fact.
    """
    target = target or Warehouse.scratch(spark)
    extract = read_extract(spark, data_dir)
    import_warehouse(spark, data_dir, target)
    append_deliveries(target, filter_pending_deliveries(target, extract))
    load_increment(target, extract)
    exported = Star.from_folder(spark, data_dir).facts.selectExpr(
        "order_item_id", "true AS old"
    )
    facts = Star.from_warehouse(target).join(
        {CUSTOMER: ["customer_id"], PRODUCT: ["product_id"]}, how="left"
    )
    return facts.join(exported, "order_item_id", "left").selectExpr(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "sales",
        "old IS NULL AS is_new",
    )
