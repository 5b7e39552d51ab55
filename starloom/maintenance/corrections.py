"""Fact table upserts: re-sent lines update existing facts and new lines are inserted."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    year,
)

from starloom.functions.text import identifier
from starloom.maintenance.dimensions import extend_calendar, time_span, upsert_dimension
from starloom.maintenance.inserts import line_hash
from starloom.model import (
    CUSTOMER,
    DATE,
    FACT_ORDERS,
    FACT_VALUE_COLUMNS,
    ORDER_TIME,
    PRODUCT,
    STAR_TABLES,
)
from starloom.operators.bitmaps import split_by_keys, with_label
from starloom.operators.joins import lookup, filter_by_batch_keys, union_by_name
from starloom.quality.constraints import require_keys
from starloom.reporting import report
from starloom.runtime import (
    run_concurrently,
    with_observation,
    pin_columnar,
    pin_parquet_with_count,
)
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.star.facts import (
    FACT_KEYS,
    audit_added_facts,
    fact_columns,
    has_out_of_range_measure,
    pin_for_star,
    unknown_member_reason,
    with_dimension_keys,
)
from starloom.star.schema import Star

# Full lines plus `line_hash`, `reason` and `superseded` (true once a later delivery replaces them).
QUARANTINED_LINES = Table("audit", "held_back_lines")

# The replay job splits deliveries into two extracts; the second starts in this year.
SECOND_EXTRACT_YEAR = 2025

_ACTIONS = ("inserted", "updated", "unchanged", "held_back")
_QUARANTINE_REASONS = (
    None,
    "no_item_id",
    "unfit_number",
    "unknown_customer",
    "unknown_product",
)


def plan_merge(staged: DataFrame, star: Star) -> DataFrame:
    """Map materialized staged lines to facts with a merge ``action`` and any quarantine ``reason``.

    An existing item keeps its order and dimension keys; only its value columns are updated. A new
    item requires a known customer and product. Only lines that may match an existing item are
    joined to the facts.
    """
    existing = filter_by_batch_keys(star.facts, staged, "order_item_id").select(
        "order_item_id",
        struct(*FACT_KEYS).alias("stored_keys"),
        struct(*FACT_VALUE_COLUMNS).alias("stored_values"),
    )
    reason = (
        when(isnull("order_item_id"), "no_item_id")
        .when(col("is_unfit"), "unfit_number")
        .when(isnull("stored_keys"), unknown_member_reason())
    )
    incoming = with_dimension_keys(staged, star, spread_by="source_row").select(
        *fact_columns(), ORDER_TIME, has_out_of_range_measure().alias("is_unfit")
    )
    existing, existing_count = pin_parquet_with_count(existing)
    resent, new = incoming.filter("false"), incoming
    if existing_count:
        resent, new = split_by_keys(incoming, existing, "order_item_id")
    joined = union_by_name(
        [resent.join(existing.hint("merge"), "order_item_id", "left"), new]
    ).withColumns(
        {"keys": coalesce("stored_keys", struct(*FACT_KEYS)), "reason": reason}
    )
    action = expr(f"""
        CASE WHEN reason IS NOT NULL THEN 'held_back'
             WHEN stored_keys IS NULL THEN 'inserted'
             WHEN stored_values = struct({", ".join(FACT_VALUE_COLUMNS)}) THEN 'unchanged'
             ELSE 'updated'
        END AS action""")
    return joined.select("keys.*", *FACT_VALUE_COLUMNS, ORDER_TIME, action, "reason")


def _apply_merge_plan(target: Warehouse, star: Star, plan: DataFrame) -> None:
    """Extend the date dimension, then write and audit a materialized plan's inserts and updates.

    Only month partitions with an updated fact are rewritten; inserts into others are appended.
    """
    inserted = plan.filter("action = 'inserted'")
    updated = plan.filter("action = 'updated'")
    known_dates = target.read(DATE.table).selectExpr("date_id", "true AS known_day")
    has_new_date = expr(
        "action = 'inserted' AND date_id IS NOT NULL AND known_day IS NULL"
    )
    updated_month = when(col("action") == "updated", FACT_ORDERS.partition_value())
    summary = lookup(plan, known_dates, ["date_id"], "order_item_id").agg(
        *(
            expr(f"count_if(action = '{a}') AS {a}")
            for a in ("inserted", "updated", "held_back")
        ),
        count_if(has_new_date).alias("on_days_the_calendar_lacked"),
        collect_set(updated_month).alias("months"),
        time_span(when(col("action") == "inserted", col(ORDER_TIME))).alias("ordered"),
    )
    metrics = summary.first().asDict()
    extend_calendar(target, metrics.pop("ordered"))
    star = star.with_table(DATE.table, target.read(DATE.table))
    audit_inserts = audit_added_facts(star, inserted)

    def audit(facts: DataFrame) -> None:
        run_concurrently(
            target.spark,
            lambda: audit_inserts(facts),
            lambda: require_keys("order_item_id")(
                filter_by_batch_keys(facts, updated, "order_item_id")
            ),
        )

    months = metrics.pop("months")
    partition_rows = target.read_partitions(FACT_ORDERS, months)
    unchanged = partition_rows.join(updated, "order_item_id", "left_anti")
    changes = plan.filter("action IN ('inserted', 'updated')").select(
        *FACT_KEYS, *FACT_VALUE_COLUMNS
    )
    target.append(
        FACT_ORDERS, union_by_name([unchanged, changes]), replacing=months, audit=audit
    )
    report("fact_orders merge", **metrics, months_rewritten=len(months))


def _quarantine_lines(target: Warehouse, staged: DataFrame, plan: DataFrame) -> None:
    """Quarantine the plan's rejected lines and mark older lines of re-sent items as superseded."""
    hash_col = line_hash(staged).alias("line_hash")
    quarantined = with_label(
        staged, plan, "order_item_id", "reason", _QUARANTINE_REASONS
    ).filter("reason IS NOT NULL")
    quarantined = quarantined.select(
        *map(identifier, staged.columns), hash_col, "reason"
    )
    quarantined = quarantined.withColumn("superseded", lit(False))
    if target.exists(QUARANTINED_LINES):
        existing = target.read(QUARANTINED_LINES)
        incoming, _ = split_by_keys(staged, existing, "order_item_id")
        incoming = pin_columnar(
            incoming.select("order_item_id", "source_row", hash_col)
        )
        older, unaffected = split_by_keys(existing, incoming, "order_item_id")
        older = older.join(incoming, ["source_row", "line_hash"], "anti")
        resent = incoming.selectExpr("order_item_id", "true AS resent")
        older = lookup(pin_columnar(older), resent, ["order_item_id"], "line_hash")
        superseded = expr("superseded OR resent IS NOT NULL")
        quarantined = union_by_name(
            [
                quarantined,
                unaffected,
                older.withColumn("superseded", superseded).drop("resent"),
            ]
        )
    target.replace(QUARANTINED_LINES, quarantined)


def merge_facts(
    target: Warehouse, extract: DataFrame, dimensions: Star | None = None
) -> DataFrame:
    """Deduplicate an extract and merge it into the target fact table; see ``merge_staged``."""
    return merge_staged(
        target, pin_columnar(deduplicate_wide_lines(extract)), dimensions
    )


def merge_staged(
    target: Warehouse, staged: DataFrame, dimensions: Star | None = None
) -> DataFrame:
    """Merge materialized staged lines into the fact table and return each changed item's action.

    Lines that cannot be merged are quarantined in ``audit.held_back_lines`` for
    ``replay_quarantined_lines``. Nothing is published if the audit fails. Keys are looked up in
    ``dimensions``, which defaults to the target's; the date dimension is always the target's.
    """
    star = dimensions or Star.from_warehouse(target)
    plan = pin_columnar(
        plan_merge(staged, star.with_table(FACT_ORDERS, target.read(FACT_ORDERS)))
    )
    with target.together() as txn:
        _quarantine_lines(txn, staged, plan)
        _apply_merge_plan(txn, star, plan)
    return plan.filter("action IN ('inserted', 'updated')").select(
        "order_item_id", "action"
    )


def replay_quarantined_lines(
    target: Warehouse, columns: Sequence[str] | None = None
) -> DataFrame:
    """Load the quarantined lines whose customer and product now exist in the dimensions.

    Returns every quarantined line with its ``outcome``: loaded, superseded or still_held. A replay
    never updates an existing fact, which can only have come from a later delivery. Loaded and
    superseded lines leave quarantine after the facts are written, so an interrupted replay is safe
    to rerun. Pass the ``columns`` to return to avoid materializing a copy of the full lines.
    """
    star = Star.from_warehouse(target)
    quarantined = target.read(QUARANTINED_LINES)
    is_retryable = expr("NOT superseded AND order_item_id IS NOT NULL")
    plan = pin_columnar(plan_merge(quarantined.filter(is_retryable), star))
    outcome = expr("""
        CASE WHEN superseded OR action = 'updated' THEN 'superseded'
             WHEN action IN ('inserted', 'unchanged') THEN 'loaded'
             ELSE 'still_held'
        END AS outcome""")
    retried = with_label(
        quarantined.filter(is_retryable), plan, "order_item_id", "action", _ACTIONS
    )
    lines = (
        union_by_name([retried, quarantined.filter(~is_retryable)])
        .select("*", outcome)
        .drop("action")
    )
    result, observation = with_observation(
        lines.select(*(columns or quarantined.columns), "outcome"),
        **{
            o: expr(f"count_if(outcome = '{o}')")
            for o in ("loaded", "superseded", "still_held")
        },
    )
    result = pin_columnar(result)
    counts = observation.get
    if counts["loaded"]:
        with target.together() as txn:
            _apply_merge_plan(txn, star, plan.filter("action = 'inserted'"))
    if counts["loaded"] or counts["superseded"]:
        target.replace(
            QUARANTINED_LINES, lines.filter("outcome = 'still_held'").drop("outcome")
        )
    report("held lines", **counts)
    return result


def fact_corrections_merge(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Upsert an extract into the fact table and return every fact with its merge action."""
    target = target or Warehouse.scratch(spark)
    source = Star.from_folder(spark, data_dir)
    source.copy_to(target, [FACT_ORDERS, DATE.table])
    actions = merge_facts(target, read_extract(spark, data_dir), source)
    return (
        target.read(FACT_ORDERS)
        .join(actions, "order_item_id", "left")
        .selectExpr(
            "order_item_id",
            "customer_sk",
            "product_sk",
            "date_id",
            "quantity",
            "sales",
            "profit",
            "order_status",
            "coalesce(action, 'unchanged') AS action",
        )
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Merge two extracts, upsert their customers and products, and replay the quarantined lines.

    Returns the outcome of every line that was quarantined. Loaded lines also include the customer,
    product and sales of their stored fact.
    """
    target, extract = target or Warehouse.scratch(spark), read_extract(spark, data_dir)
    Star.from_folder(spark, data_dir).copy_to(target, STAR_TABLES)
    is_first_extract = year("received_at") < SECOND_EXTRACT_YEAR
    for batch in (extract.filter(is_first_extract), extract.filter(~is_first_extract)):
        merge_facts(target, batch)
    staged = pin_for_star(deduplicate_wide_lines(extract))
    upserts = (
        partial(upsert_dimension, target, staged, d) for d in (CUSTOMER, PRODUCT)
    )
    run_concurrently(spark, *upserts)
    lines = replay_quarantined_lines(target, ["source_row", "order_item_id", "reason"])

    dim_columns = {CUSTOMER: ["customer_id"], PRODUCT: ["product_id"]}
    star = Star.from_warehouse(target)
    facts = filter_by_batch_keys(
        star.facts, lines.filter("outcome = 'loaded'"), "order_item_id"
    )
    facts = pin_columnar(facts.select(*FACT_KEYS, "sales"))
    facts = (
        star.with_table(FACT_ORDERS, facts)
        .join(dim_columns)
        .withColumn("outcome", lit("loaded"))
    )
    loaded = facts.select(
        "order_item_id", "outcome", "customer_id", "product_id", "sales"
    )
    return lines.join(loaded, ["order_item_id", "outcome"], "left").selectExpr(
        "source_row",
        "order_item_id",
        "reason AS held_for",
        "outcome",
        *loaded.columns[2:],
    )
