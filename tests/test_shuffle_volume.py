"""Test that loads shuffle only the columns they need rather than full order lines."""

import pytest
from pyspark.sql import functions as F

from starloom.maintenance.corrections import (
    QUARANTINED_LINES,
    merge_facts,
    plan_merge,
    replay_quarantined_lines,
)
from starloom.maintenance.dimensions import extend_dimension
from starloom.maintenance.incremental import append_deliveries
from starloom.model import CUSTOMER, FACT_ORDERS, STAR_TABLES
from starloom.plans.daily import load_through
from starloom.quality.freshness import check_mart_freshness
from starloom.runtime import pin_columnar
from starloom.sources.tables import table_path
from starloom.star.dimensions import load_dimensions
from starloom.star.facts import load_facts
from starloom.star.schema import Star, export_name
from tests.helpers import (
    assert_same_rows,
    make_extract,
    session_settings,
    shuffled_bytes,
)

NUM_LINES = 2000
# 4 KB of synthetic text per order line that Spark's shuffle compression cannot shrink.
PADDING_SQL = (
    "array_join(transform(sequence(1, 64), n -> sha2(concat(id, ' ', n), 256)), '')"
)
PADDING_BYTES = NUM_LINES * 4096


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with a single fact row, for order item 1."""
    load_dimensions(warehouse, make_extract(spark, {}))
    load_facts(warehouse, make_extract(spark, {}))
    return warehouse


def generate_order_lines(spark, **overrides):
    """Generate default order lines with item IDs from 1. Overrides are SQL expressions on ``id``."""
    overrides = {"source_row": "id", "order_item_id": "id"} | overrides
    lines_df = make_extract(spark, {}).withColumn(
        "id", F.expr(f"explode(sequence(1L, {NUM_LINES}L))")
    )
    return pin_columnar(
        lines_df.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
        ).drop("id")
    )


def test_quarantine_and_replay_do_not_shuffle_full_rows(spark, loaded):
    lines_df = generate_order_lines(spark, customer_id="9L", order_note=PADDING_SQL)

    def quarantine_and_replay():
        merge_facts(loaded, lines_df.filter("source_row % 2 = 0"))
        merge_facts(loaded, lines_df.filter("source_row % 2 = 1"))
        assert (
            loaded.read(QUARANTINED_LINES).filter("length(order_note) = 4096").count()
            == NUM_LINES - 1
        )
        extend_dimension(loaded, lines_df, CUSTOMER)
        replay_quarantined_lines(loaded)

    assert shuffled_bytes(spark, quarantine_and_replay) < PADDING_BYTES / 4
    assert loaded.read(FACT_ORDERS).count() == NUM_LINES


def test_daily_run_does_not_shuffle_full_rows(spark, loaded):
    lines_df = generate_order_lines(spark, order_note=PADDING_SQL)
    assert (
        shuffled_bytes(spark, lambda: load_through(loaded, lines_df))
        < PADDING_BYTES / 4
    )
    assert loaded.read(FACT_ORDERS).count() == NUM_LINES


def test_foreign_key_check_against_large_dimension_does_not_shuffle_facts(spark):
    num_rows = 100_000
    facts_df = spark.range(-2, num_rows).selectExpr(
        "id AS order_item_id", "nullif(id, 7) AS customer_sk"
    )
    customers_df = spark.range(-1, num_rows).filter("id != 63").toDF("customer_sk")
    star = Star({FACT_ORDERS: facts_df, CUSTOMER.table: customers_df}.get)

    def check_foreign_keys():
        unmatched_df = star.with_found_flags([CUSTOMER]).filter(
            "customer_sk_found IS NULL"
        )
        assert_same_rows(unmatched_df.select("order_item_id"), [(-2,), (7,), (63,)])

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert shuffled_bytes(spark, check_foreign_keys) < num_rows


def test_incremental_load_and_restart_do_not_shuffle_full_rows(spark, loaded):
    lines_df = generate_order_lines(spark, product_name=PADDING_SQL)

    def load_twice():
        assert [append_deliveries(loaded, lines_df) for _ in range(2)] == [
            NUM_LINES - 1,
            0,
        ]

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert shuffled_bytes(spark, load_twice) < PADDING_BYTES / 4


def test_only_redelivered_lines_are_joined_to_existing_facts(spark, loaded):
    lines_df = generate_order_lines(spark, order_status=PADDING_SQL)

    def check_merge_plan():
        action_counts_df = (
            plan_merge(lines_df, Star.from_warehouse(loaded)).groupBy("action").count()
        )
        assert_same_rows(
            action_counts_df, [("updated", 1), ("inserted", NUM_LINES - 1)]
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert shuffled_bytes(spark, check_merge_plan) < PADDING_BYTES / 4


def test_freshness_check_does_not_shuffle_full_rows(spark, loaded, tmp_path):
    input_dir = str(tmp_path)
    generate_order_lines(spark, order_note=PADDING_SQL).write.parquet(
        table_path(input_dir, "order_extract")
    )
    for table in STAR_TABLES:
        loaded.read(table).write.parquet(table_path(input_dir, export_name(table)))

    def check_freshness():
        freshness_df = (
            check_mart_freshness(spark, input_dir).filter("row_count > 0").drop("mart")
        )
        assert_same_rows(freshness_df, [("stale", 1, 1, NUM_LINES)] * 3)

    assert shuffled_bytes(spark, check_freshness) < PADDING_BYTES / 4
