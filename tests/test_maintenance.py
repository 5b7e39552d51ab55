"""Test warehouse maintenance for idempotency, recovery from interruption and minimal rewrites."""

from datetime import datetime

import pytest
from pyspark.sql.functions import count_distinct, lit

from starloom import DataQualityError
from starloom.jobs import JOBS
from starloom.maintenance import corrections, incremental
from starloom.maintenance.corrections import (
    QUARANTINED_LINES,
    merge_facts,
    replay_quarantined_lines,
)
from starloom.maintenance.dimensions import extend_dimension
from starloom.maintenance.incremental import (
    REJECTED_DELIVERIES,
    append_deliveries,
    import_warehouse,
    load_increment,
    filter_pending_deliveries,
)
from starloom.maintenance.inserts import ORDER_ITEMS, get_null_key_table
from starloom.maintenance.repair import repair_geography
from starloom.marts.refresh import MONTHLY_MART_BY_MONTH, refresh_months
from starloom.model import (
    CUSTOMER,
    DATE,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    MONTHLY_MART,
    ORDER_TIME,
)
from starloom.quality.keys import find_dangling_keys
from starloom.sources.tables import read_extract
from starloom.star.dimensions import load_dimensions
from starloom.star.facts import load_facts
from starloom.star.layout import fetch_facts, store_by_key
from starloom.star.schema import Star
from tests.helpers import assert_matches_definition, assert_same_rows, make_extract


@pytest.fixture
def small_star(spark, warehouse):
    """Return a warehouse with one fact row in February 2024 and two in March."""
    initial_df = make_extract(spark, {ORDER_TIME: datetime(2024, 2, 1)}, {}, {})
    load_dimensions(warehouse, initial_df)
    load_facts(warehouse, initial_df)
    return warehouse


@pytest.mark.parametrize(
    ("job", "is_change"),
    [
        ("dim_customer_upsert", "action != 'unchanged'"),
        ("dim_product_upsert", "action != 'unchanged'"),
        ("dim_geography_extend", "is_new"),
        ("fact_corrections_merge", "action != 'unchanged'"),
        ("insert_skip_conflicts", "inserted"),
    ],
)
def test_maintenance_job_is_idempotent(spark, hostile_dir, warehouse, job, is_change):
    def run_job():
        result_df = JOBS[job](spark, hostile_dir, warehouse)
        quarantine_tables = (QUARANTINED_LINES, get_null_key_table(ORDER_ITEMS))
        quarantine_counts = [
            warehouse.read(t).count() for t in quarantine_tables if warehouse.exists(t)
        ]
        return result_df.filter(is_change).count(), result_df.count(), quarantine_counts

    change_count, *row_counts = run_job()
    assert change_count > 0
    assert run_job() == (0, *row_counts)


def test_geography_repair_is_idempotent(spark, tiny_dir, warehouse):
    JOBS["geography_fanout_repair"](spark, tiny_dir, warehouse)
    assert (
        repair_geography(warehouse)
        .filter("moved_facts > 0 OR merged_rows > 1")
        .isEmpty()
    )


def test_restart_before_watermark_update_creates_no_duplicates(
    spark, tiny_dir, warehouse
):
    import_warehouse(spark, tiny_dir, warehouse)
    extract_df = read_extract(spark, tiny_dir)
    run_count = warehouse.read(LOAD_WATERMARKS).count()
    assert (
        append_deliveries(warehouse, filter_pending_deliveries(warehouse, extract_df))
        > 0
    )
    appended_df = warehouse.read_marking_last_load(FACT_ORDERS, "is_new").filter(
        "is_new"
    )
    assert find_dangling_keys(
        Star.from_warehouse(warehouse).with_table(FACT_ORDERS, appended_df)
    ).isEmpty()
    rejected_count = warehouse.read(REJECTED_DELIVERIES).count()
    assert rejected_count > 0 and warehouse.read(LOAD_WATERMARKS).count() == run_count

    rerun_df = JOBS["incremental_fact_load"](spark, tiny_dir, warehouse)
    assert_matches_definition(rerun_df, "incremental_fact_load", tiny_dir)
    assert warehouse.read(REJECTED_DELIVERIES).count() == rejected_count
    assert filter_pending_deliveries(warehouse, extract_df).isEmpty()
    assert load_increment(warehouse, extract_df) == 0
    assert warehouse.read(LOAD_WATERMARKS).count() == run_count + 1


def test_merge_rewrites_only_changed_partition(spark, small_star):
    february_files = small_star.read_partitions(FACT_ORDERS, ["202402"]).inputFiles()
    correction = {
        "order_item_id": 2,
        "sales": 7.0,
        "customer_id": None,
        ORDER_TIME: datetime(2020, 1, 1),
    }
    new_lines = [
        {"order_city": "Natal", ORDER_TIME: datetime(2024, 3, 3)},
        {"customer_id": 9},
    ]
    merge_facts(small_star, make_extract(spark, correction, *new_lines, first_row=4))
    assert (
        february_files
        == small_star.read_partitions(FACT_ORDERS, ["202402"]).inputFiles()
        != []
    )
    assert_same_rows(
        small_star.read(FACT_ORDERS).select(
            "order_item_id", "date_id", "geography_id", "sales"
        ),
        [
            (1, 20240201, 1, 10),
            (2, 20240301, 1, 7),
            (3, 20240301, 1, 10),
            (5, 20240303, None, 10),
        ],
    )
    assert small_star.read(DATE.table).count() == 29 + 3
    quarantined_df = small_star.read(QUARANTINED_LINES).select(
        "order_item_id", "customer_id", "reason"
    )
    assert_same_rows(quarantined_df, [(6, 9, "unknown_customer")])


def test_quarantined_lines_are_kept_and_replayed_when_source_row_numbers_overlap(
    spark, small_star
):
    for customer_by_item in ({50: 9, 51: 9, 52: 8}, {60: 9, 51: 1}):
        lines = (
            {"order_item_id": item_id, "customer_id": customer_id}
            for item_id, customer_id in customer_by_item.items()
        )
        merge_facts(small_star, make_extract(spark, *lines))
    extend_dimension(small_star, make_extract(spark, {"customer_id": 9}), CUSTOMER)
    outcomes = [(50, "loaded"), (51, "superseded"), (60, "loaded"), (52, "still_held")]
    for expected in (outcomes, outcomes[-1:]):
        assert_same_rows(
            replay_quarantined_lines(small_star).select("order_item_id", "outcome"),
            expected,
        )
        facts_df = small_star.read(FACT_ORDERS).select("order_item_id", "customer_sk")
        assert_same_rows(
            facts_df.filter("order_item_id > 3"), [(50, 2), (51, 1), (60, 2)]
        )


def test_rejected_lines_are_kept_when_source_row_numbers_overlap(spark, small_star):
    for item_id in (50, 60, 50):
        append_deliveries(
            small_star, make_extract(spark, {"order_item_id": item_id, "sales": 1e30})
        )
    assert_same_rows(
        small_star.read(REJECTED_DELIVERIES).select("order_item_id"), [(50,), (60,)]
    )


def test_invalid_new_facts_block_merge_and_incremental_load(
    spark, small_star, monkeypatch
):
    faults = {
        "repeated": lambda df: df.union(df),
        "orphans": lambda df: df.withColumn("product_sk", lit(None).cast("bigint")),
        "dangling": lambda df: df.withColumn("shipping_id", lit(99).cast("bigint")),
    }
    extract_df = make_extract(spark, {}, first_row=4)
    original_key_lookup = corrections.with_dimension_keys
    tables = (FACT_ORDERS, DATE.table, QUARANTINED_LINES)
    initial_publications = list(map(small_star.publication, tables))
    for module, load_fn, fault in [
        (corrections, merge_facts, "repeated"),
        (corrections, merge_facts, "dangling"),
        (incremental, load_increment, "orphans"),
    ]:
        monkeypatch.setattr(
            module,
            "with_dimension_keys",
            lambda *args, **_: faults[fault](original_key_lookup(*args)),
        )
        with pytest.raises(DataQualityError, match=fault):
            load_fn(small_star, extract_df)
        assert list(map(small_star.publication, tables)) == initial_publications


def test_new_geography_keys_continue_from_max_despite_dangling_fact_keys(
    spark, tiny_dir, warehouse
):
    import_warehouse(spark, tiny_dir, warehouse)
    extended_df = JOBS["dim_geography_extend"](spark, tiny_dir, warehouse)
    assert_matches_definition(extended_df, "dim_geography_extend", tiny_dir)


def test_refresh_months_builds_full_mart_when_missing(spark, tiny_dir, warehouse):
    refresh_months(warehouse, Star.from_folder(spark, tiny_dir), ["2021-3"])
    assert_matches_definition(
        warehouse.read(MONTHLY_MART), "mart_monthly_revenue", tiny_dir
    )


def test_incremental_refresh_rewrites_only_affected_months(spark, tiny_dir, warehouse):
    mart_df = JOBS["mart_monthly_incremental"](spark, tiny_dir, warehouse)
    stored_df = warehouse.read_marking_last_load(MONTHLY_MART_BY_MONTH, "rewritten")
    assert_same_rows(mart_df, stored_df.select(*mart_df.columns))
    assert mart_df.select(count_distinct("rewritten")).first()[0] == 2


def test_yearly_report_prunes_partitions_to_one_year(spark, tiny_dir):
    files = JOBS["fact_partitioned_read"](spark, tiny_dir).inputFiles()
    assert files and all("_part=2022" in file for file in files)


def test_key_lookup_reads_single_partition(spark, tiny_dir, warehouse):
    facts_df = Star.from_folder(spark, tiny_dir).facts
    store_by_key(warehouse, facts_df, "shipping_id")
    fetched_df = fetch_facts(warehouse, "shipping_id", [21])
    assert {file.split("/")[-2] for file in fetched_df.inputFiles()} == {
        "starloom_part=5"
    }
    assert_same_rows(fetched_df, facts_df.filter("shipping_id = 21"))
