"""Test that loads limit scans of their input and stored tables. All order lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from starloom import DataQualityError
from starloom.maintenance.corrections import (
    QUARANTINED_LINES,
    merge_facts,
    replay_quarantined_lines,
)
from starloom.maintenance.dimensions import extend_dimension
from starloom.maintenance.incremental import (
    REJECTED_DELIVERIES,
    append_deliveries,
    load_increment,
    record_watermark,
    get_watermark,
)
from starloom.model import CUSTOMER, DATE, FACT_ORDERS, ORDER_TIME, STAR_TABLES
from starloom.operators.bitmaps import BITMAP_SLOTS, with_label
from starloom.operators.joins import filter_by_batch_keys
from starloom.plans import daily
from starloom.runtime import create_metrics_df, pin_columnar
from starloom.sources.tables import SCHEMAS, table_path
from starloom.star.dimensions import load_dimensions
from starloom.star.facts import load_facts
from starloom.star.schema import export_name
from tests.helpers import assert_same_rows, make_extract, rows_read, session_settings

NUM_LINES = 20_000


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with a single fact row, for order item 1."""
    load_dimensions(warehouse, make_extract(spark, {}))
    load_facts(warehouse, make_extract(spark, {}))
    return warehouse


def write_order_lines(spark, **overrides):
    """Write ten files of order lines with item IDs from 1. Overrides are SQL expressions on ``id``."""
    overrides = {"source_row": "id", "order_item_id": "id"} | overrides
    lines_df = spark.range(1, NUM_LINES + 1, numPartitions=10).join(
        broadcast(make_extract(spark, {}))
    )
    return pin_columnar(
        lines_df.withColumns(
            {name: F.expr(expr) for name, expr in overrides.items()}
        ).drop("id")
    )


@pytest.mark.parametrize("load", [daily.load_through, load_increment])
def test_load_scans_earlier_deliveries_once(spark, loaded, load):
    record_watermark(loaded, make_extract(spark, {}))
    received_at_expr = (
        f"if(id > {NUM_LINES - 5}, received_at + INTERVAL 1 DAY, received_at)"
    )
    lines_df = write_order_lines(spark, received_at=received_at_expr)
    assert rows_read(spark, lambda: load(loaded, lines_df)) < 2 * NUM_LINES
    assert (loaded.read(FACT_ORDERS).count(), get_watermark(loaded)) == (
        6,
        "2024-03-10 02:00:00",
    )


def test_daily_runs_count_bad_facts_once_per_warehouse_state(
    spark, loaded, tmp_path, monkeypatch
):
    def received_on(day, hour=0):
        return {"received_at": datetime(2024, 3, day, hour)}

    # The most recently received line is superseded but still advances the watermark.
    lines = [
        received_on(10) | {"order_item_id": None},
        received_on(10) | {"order_item_id": 7, "source_row": None},
        received_on(11, 9) | {"order_item_id": 8, "sales": 1.0},
        *[received_on(11) | {"order_item_id": 8, "source_row": 5, "sales": 2.0}] * 2,
        {"received_at": None},
    ]
    loaded.append(FACT_ORDERS, spark.sql("SELECT 99L AS order_item_id"))
    tables = {export_name(table): loaded.read(table) for table in STAR_TABLES} | {
        "order_extract": make_extract(spark, *lines),
        "load_watermarks": create_metrics_df(spark, [], SCHEMAS["load_watermarks"]),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tmp_path), name))
    calls, original_bad_facts = [], daily._bad_facts
    monkeypatch.setattr(
        daily, "_bad_facts", lambda star: calls.append(star) or original_bad_facts(star)
    )

    runs_df = daily.warehouse_daily_run(spark, str(tmp_path), loaded).filter(
        "bad_facts IS NOT NULL"
    )
    assert_same_rows(
        runs_df.selectExpr(
            "run", "row_count", "revenue", "bad_facts", "string(high_water)"
        ),
        [
            (1, 2, 10, 1, None),
            (2, 3, 20, 1, "2024-03-10 00:00:00"),
            (3, 4, 22, 1, "2024-03-11 09:00:00"),
        ],
    )
    audits_df = loaded.read(daily.RUN_AUDITS).filter("check_name = 'bad_facts'")
    assert_same_rows(audits_df.select("inherited", "found"), [(1, 1)] * 2)
    assert_same_rows(loaded.read(QUARANTINED_LINES).select("reason"), [("no_item_id",)])
    assert len(calls) == 3


def test_run_with_baseline_counts_detects_new_violations(spark, loaded, monkeypatch):
    def append_duplicate_customer(draft, staged_df):
        draft.append(
            CUSTOMER.table, spark.sql("SELECT 99L AS customer_sk, 1L AS customer_id")
        )

    monkeypatch.setattr(daily, "update_dimensions", append_duplicate_customer)
    baseline_counts = {"bad_facts": 0, "repeated_lookup_keys": 0}
    with pytest.raises(DataQualityError, match="repeated_lookup"):
        daily.load_through(
            loaded, make_extract(spark, {}, first_row=2), faults=baseline_counts
        )


def test_batch_key_filter_scans_batch_once_across_actions(spark):
    batch_df = write_order_lines(spark)
    stored_df = make_extract(spark, {}, {"order_item_id": -1})

    def run_filter():
        matched_df = filter_by_batch_keys(stored_df, batch_df, "order_item_id")
        assert (matched_df.count(), matched_df.first().order_item_id) == (1, 1)

    assert rows_read(spark, run_filter) < 1.5 * NUM_LINES


@pytest.mark.parametrize("limit", ["10m", "1", "-1"])
def test_batch_key_filter_is_exact_for_null_duplicate_and_sparse_keys(spark, limit):
    batches = [
        [],
        [None],
        [-1, 0, 0, 63, 64, None],
        [5, 7, BITMAP_SLOTS - 60],
        [5, 7, BITMAP_SLOTS + 1, BITMAP_SLOTS + 3],
        [-(2**63), 1, 2**63 - 1, None],
        list(range(0, 9000, 70)),
    ]
    stored_keys = [key for batch in batches for key in batch] + [
        3,
        6,
        BITMAP_SLOTS,
        BITMAP_SLOTS + 5,
    ]

    def make_keys_df(keys):
        return create_metrics_df(spark, [(key,) for key in keys], "id bigint")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for batch in batches:
            matched_df = filter_by_batch_keys(
                make_keys_df(stored_keys), make_keys_df(batch), "id"
            )
            assert_same_rows(
                matched_df, [(key,) for key in stored_keys if key in batch]
            )


def test_labelling_without_slot_collisions_takes_one_pass(spark):
    lines_df = write_order_lines(spark)
    labels_df = lines_df.selectExpr(
        "order_item_id", "if(source_row % 4 = 0, 'fourth', NULL) AS label"
    )

    def apply_labels():
        labelled_df = with_label(
            lines_df, labels_df, "order_item_id", "label", [None, "fourth"]
        )
        expected = [("fourth", NUM_LINES // 4), (None, NUM_LINES // 4 * 3)]
        assert_same_rows(labelled_df.groupBy("label").count(), expected)

    assert rows_read(spark, apply_labels) < 2.5 * NUM_LINES


def test_quarantine_and_replay_have_bounded_read_volume(spark, loaded):
    lines_df = write_order_lines(spark, customer_id="9L")
    assert rows_read(spark, lambda: merge_facts(loaded, lines_df)) < 10 * NUM_LINES
    extend_dimension(loaded, lines_df, CUSTOMER)
    assert (
        rows_read(spark, lambda: replay_quarantined_lines(loaded, ["source_row"]))
        < 12 * NUM_LINES
    )
    assert (
        loaded.read(FACT_ORDERS).count(),
        loaded.read(QUARANTINED_LINES).count(),
    ) == (NUM_LINES, 0)


def test_replay_with_column_subset_preserves_full_quarantined_rows(spark, loaded):
    unknown_customer = {"customer_id": 9, "order_note": "note"}
    lines = [
        unknown_customer | {"order_item_id": None},
        unknown_customer
        | {"order_item_id": 20, "customer_id": None, ORDER_TIME: datetime(2030, 1, 1)},
        unknown_customer | {"order_item_id": 21, ORDER_TIME: None},
        *[
            unknown_customer
            | {"order_item_id": 22, "source_row": 9, ORDER_TIME: datetime(2024, 3, 10)}
        ]
        * 2,
    ]
    for batch in (lines, lines, []):
        merge_facts(loaded, make_extract(spark, *batch))
    expected_quarantined = (
        loaded.read(QUARANTINED_LINES).filter("source_row <= 2").collect()
    )
    extend_dimension(loaded, make_extract(spark, unknown_customer), CUSTOMER)
    assert_same_rows(
        replay_quarantined_lines(loaded, ["order_item_id"]),
        [(None, "still_held"), (20, "still_held"), (21, "loaded"), (22, "loaded")],
    )
    assert_same_rows(loaded.read(QUARANTINED_LINES), expected_quarantined)
    assert loaded.read(DATE.table).count() == 10


def test_restart_stages_only_remaining_lines(spark, loaded):
    lines_df = write_order_lines(spark, customer_id="if(id % 500 = 0, NULL, 1L)")
    assert append_deliveries(loaded, lines_df) == NUM_LINES - 41
    assert rows_read(spark, lambda: load_increment(loaded, lines_df)) < 6 * NUM_LINES
    assert loaded.read(FACT_ORDERS).count() == NUM_LINES - 40
    assert loaded.read(REJECTED_DELIVERIES).count() == 40


def test_rejected_and_superseded_lines_update_watermark_but_not_date_dimension(
    spark, loaded
):
    future_order = {
        ORDER_TIME: datetime(2030, 1, 1),
        "received_at": datetime(2024, 3, 10, 2, 30, 0, 1),
    }
    latest_version = {
        "order_item_id": 22,
        "source_row": 9,
        ORDER_TIME: datetime(2024, 3, 3),
    }
    lines = [
        future_order | {"order_item_id": None},
        future_order | {"order_item_id": 20, "customer_id": None},
        future_order | {"order_item_id": 22},
        {"order_item_id": 21, "source_row": None, ORDER_TIME: None, "order_city": None},
        latest_version,
        latest_version,
    ]
    assert (load_increment(loaded, make_extract(spark)), get_watermark(loaded)) == (
        0,
        None,
    )
    assert load_increment(loaded, make_extract(spark, *lines)) == 2
    assert (get_watermark(loaded), loaded.read(DATE.table).count()) == (
        "2024-03-10 02:30:00.000001",
        3,
    )
    rejected_df = loaded.read(REJECTED_DELIVERIES).select("order_item_id", "reason")
    assert_same_rows(rejected_df, [(None, "no_item_id"), (20, "no_customer")])
