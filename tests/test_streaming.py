"""Test that streaming matches batch results regardless of batch size, arrival order or restarts."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom import Warehouse
from starloom.model import FACT_ORDERS, ORDER_TIME, REJECTED_RECORDS, STAGED_ORDERS
from starloom.sources.csv_files import CsvFolder
from starloom.sources.tables import read_extract
from starloom.sql_definitions import load_definition
from starloom.star.dimensions import load_dimensions
from starloom.streaming import tables, totals
from starloom.streaming.runner import StreamSettings
from tests.helpers import (
    assert_matches_definition,
    assert_same_rows,
    parametrize_jobs,
    make_extract,
    run_sql,
)


class CrashingWarehouse(Warehouse):
    """Warehouse that fails after each write of the second micro-batch, before Spark commits it."""

    def _publish(self, *args):
        change = super()._publish(*args)
        if change.tag and change.tag.endswith("batch 1"):
            raise ConnectionError("crash made up for the test")
        return change


def run_with_restarts(start_query):
    """Restart a streaming query until it completes and return the number of crashes."""
    for crash_count in range(4):
        try:
            start_query().awaitTermination()
            return crash_count
        except StreamingQueryException as error:
            assert "crash made up for the test" in str(error)
    raise AssertionError("The stream repeats writes that it has already made.")


def stream_batches_with_crashes(start_query, batches, base_dir):
    input_dir = str(base_dir / "inbox")
    settings = StreamSettings(str(base_dir / "progress"))
    crash_count = 0
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = (
            settings.reader(batch_df.sparkSession)
            .schema(batch_df.schema)
            .parquet(input_dir)
        )
        crash_count += run_with_restarts(partial(start_query, stream_df, settings))
    assert crash_count > 0


@pytest.fixture
def crashing(spark):
    return CrashingWarehouse.scratch(spark)


@pytest.mark.parametrize(
    ("definition", "follow", "table"),
    [
        (
            "stream_monthly_revenue",
            totals.follow_monthly_revenue,
            totals.LIVE_MONTHLY_REVENUE,
        ),
        (
            "stream_late_delivery_window",
            totals.follow_late_rates,
            totals.LATE_RATE_WINDOWS,
        ),
        ("stream_load_monitor", totals.follow_deliveries, totals.DAILY_DELIVERIES),
    ],
)
def test_aggregates_tolerate_crashes_and_out_of_order_data(
    spark, hostile_dir, crashing, tmp_path, definition, follow, table
):
    extract_df = read_extract(spark, hostile_dir)
    batches = [
        extract_df.filter(f"pmod(hash(source_row), 3) = {bucket}")
        for bucket in range(3)
    ]
    stream_batches_with_crashes(partial(follow, crashing), batches, tmp_path)
    expected, columns = run_sql(hostile_dir, load_definition(definition))
    assert_same_rows(crashing.read(table).select(*dict(columns)), expected)


def test_order_date_correction_removes_empty_month(spark, crashing, tmp_path):
    correction = {"order_item_id": 1, ORDER_TIME: datetime(2024, 7, 1), "sales": None}
    batches = [make_extract(spark, {}), make_extract(spark, correction, first_row=2)]
    stream_batches_with_crashes(
        partial(totals.follow_monthly_revenue, crashing), batches, tmp_path
    )
    monthly_df = crashing.read(totals.LIVE_MONTHLY_REVENUE)
    assert_same_rows(
        monthly_df.select("month", "total_orders", "total_revenue"), [(7, 1, None)]
    )


@parametrize_jobs("stream_dim_customer")
def test_customer_stream_keeps_latest_records(outcome, data_dir):
    customers_df = outcome.result
    assert_matches_definition(
        customers_df.drop("customer_sk"), "latest_customers", data_dir
    )
    surrogate_keys = sorted(row[0] for row in customers_df.collect())
    assert surrogate_keys == list(range(1, len(surrogate_keys) + 1))


def test_customer_upsert_preserves_surrogate_keys_and_ignores_stale_orders(
    spark, crashing, tmp_path
):
    newer_order = {
        "customer_id": 5,
        ORDER_TIME: datetime(2024, 6, 1),
        "customer_segment": "Club",
    }
    stale_order = {
        "customer_id": 5,
        ORDER_TIME: datetime(2020, 1, 1),
        "customer_segment": "Gone",
    }
    batches = [
        make_extract(spark, {"customer_id": 5}),
        make_extract(spark, newer_order, {"customer_id": 2}, first_row=2),
        make_extract(spark, stale_order, first_row=4),
    ]
    stream_batches_with_crashes(
        partial(tables.follow_customers, crashing), batches, tmp_path
    )
    customers_df = crashing.read(tables.LIVE_CUSTOMERS).select(
        "customer_sk", "customer_id", "segment"
    )
    assert_same_rows(customers_df, [(1, 5, "Club"), (2, 2, "Household")])


def test_micro_batch_writes_only_changed_customers(spark, crashing, tmp_path):
    stale_order = {"customer_id": 8, ORDER_TIME: datetime(2020, 1, 1)}
    batches = [
        make_extract(
            spark, *({"customer_id": customer_id} for customer_id in range(300))
        ),
        make_extract(spark, {"customer_id": 7}, stale_order, first_row=301),
    ]
    stream_batches_with_crashes(
        partial(tables.follow_customers, crashing), batches, tmp_path
    )
    customers_df = crashing.read_marking_last_load(tables.LIVE_CUSTOMERS, "is_new")
    assert crashing.publication(tables.LIVE_CUSTOMERS).sizes == [300, 1]
    assert customers_df.count() == 300
    assert_same_rows(
        customers_df.filter("is_new").select("customer_id", "source_row"), [(7, 301)]
    )


def test_facts_and_quarantined_rows_are_appended_exactly_once(
    spark, crashing, tmp_path
):
    batches = [
        make_extract(spark, {}, {"customer_id": 9}),
        make_extract(
            spark,
            {"order_item_id": 1},
            {"order_item_id": 2},
            {"sales": 1e10},
            first_row=3,
        ),
    ]
    load_dimensions(crashing, make_extract(spark, {}))
    stream_batches_with_crashes(
        partial(tables.follow_facts, crashing), batches, tmp_path
    )
    assert_same_rows(
        crashing.read(FACT_ORDERS).select("order_item_id", "source_row"),
        [(1, 1), (2, 4)],
    )
    assert_same_rows(
        crashing.read(tables.REJECTED_STREAM_ROWS).select("source_row", "reason"),
        [(2, "unknown_customer"), (5, "unfit_number")],
    )


def test_out_of_order_files_are_staged_exactly_once_with_schema_evolution(
    crashing, tmp_path
):
    # Synthetic CSV files; one deliberately contains an unclosed quote.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "2.csv").write_text("Order Item Id,Sales\n1,20\n2,20\n")
    (input_dir / "1.csv").write_text('Sales,Order Item Id\n10,1\n10,3\n"cut off\n')
    (input_dir / "4.csv").write_text("Order Item Id\n")
    (input_dir / "3.csv").write_text("Order Item Id,Sales,Gift\n2,30,yes\n")
    settings = StreamSettings(str(tmp_path / "progress"), files_per_batch=1)
    start_query = partial(
        tables.follow_order_files, crashing, CsvFolder(str(input_dir)), settings
    )
    assert run_with_restarts(start_query) > 0
    assert sorted(crashing.publication(STAGED_ORDERS).sizes) == [0, 1, 2, 2]
    assert_same_rows(
        crashing.read(STAGED_ORDERS).select("order_item_id", "sales", "gift"),
        [(1, 20, None), (2, 30, "yes"), (3, 10, None)],
    )
    assert_same_rows(
        crashing.read(REJECTED_RECORDS).select("line_id", "problem"),
        [(4, "unclosed_quote")],
    )
