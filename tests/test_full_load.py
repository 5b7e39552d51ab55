"""Test full loads: hand-computed results for a small extract, interruptions and failures."""

import logging
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from starloom import DataQualityError, Warehouse
from starloom.jobs import JOBS
from starloom.model import (
    CORE_TABLES,
    CUSTOMER,
    DATE,
    DELIVERY_MART,
    FACT_ORDERS,
    GEOGRAPHY,
    MONTHLY_MART,
    PRODUCT,
    PRODUCT_MART,
    REJECTED_RECORDS,
    SHIPPING,
    STAGED_ORDERS,
    REJECTED_LINES,
)
from starloom.plans import assertions
from starloom.plans.load import (
    get_completed_steps,
    rebuild_warehouse,
    resume_load,
    table_summary,
)
from starloom.plans.reset import reset_warehouse
from starloom.quality.freshness import mart_freshness, summarize_freshness
from starloom.quality.sanity import sanity_check
from starloom.reports.delivery import shipping_mode_summary
from starloom.reports.export import MART_REPORTS, export_warehouse, stored_report
from starloom.reports.segments import (
    segment_report_from_lines,
    segment_report_from_star,
)
from starloom.sources.csv_files import CsvFolder
from starloom.sources.tables import read_extract
from starloom.sources.warehouse import Table
from starloom.staging.load import load_staging
from starloom.star import facts
from starloom.star.dimensions import build_dimension, load_dimensions
from starloom.star.schema import Star
from tests.helpers import (
    assert_matches_definition,
    assert_same_rows,
    make_extract,
    session_settings,
)

# Synthetic orders: item 1 is duplicated, and items 4 to 7 each have a missing or invalid value.
CSV_HEADER = (
    "Order Item Id,Order Id,order date (DateOrders),Customer Id,Customer Lname,Customer Segment,"
    "Customer Zipcode,Product Card Id,Category Name,Order City,Order State,Latitude,"
    "Delivery Status,Days for shipping (real),Late_delivery_risk,Sales,Order Profit Per Order,"
    "Customer Fname,Order Country,Order Region,Market,Shipping Mode,Days for shipment (scheduled)"
)
ORDERS_CSV = """\
1,10,12/30/2016 9:05,1,Ruiz,Consumer,,100,Golf,São Paulo,SP,1.0,Late,6,1,999.00,99.00
2,10,12/30/2016 9:05,1,Ruiz,Consumer,,200,Camping,São Paulo,RJ,1.5,Late,6,1,20.00,-1.005
3,11,1/2/2017 18:30,1,Ruiz,Corporate,00725,100,Fishing,São Paulo,SP,2.0,On time,4,0,30.00,2.675
4,12,1/2/2017 8:00,2,,Consumer,,200,Camping,,SP,3.0,Late,6,1,40.00,4.00
5,13,not a date,3,Lima,Home Office,,200,Camping,Recife,PE,8.0,Late,6,1,50.00,5.00
6,14,1/1/2017 0:00,3,Lima,Consumer,,200,Camping,Recife,PE,8.0,Canceled,,0,60.00,6.00
7,15,1/1/2017 12:00,,Melo,Consumer,,200,Camping,Recife,PE,8.0,Early,2,0,70.00,7.00
1,10,12/30/2016 9:05,1,Ruiz,Consumer,,100,Golf,São Paulo,SP,1.0,Late,6,1,10.00,1.00"""


@pytest.fixture(scope="module")
def order_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("orders")
    lines = [
        CSV_HEADER,
        *(f"{line},Ana,Brasil,South,West,Ground,4" for line in ORDERS_CSV.splitlines()),
    ]
    (folder / "orders.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    return CsvFolder(str(folder))


@pytest.fixture(scope="module")
def loaded(spark, order_folder):
    warehouse = Warehouse.scratch(spark)
    rebuild_warehouse(order_folder, warehouse)
    return warehouse


def test_full_load_builds_dimensions(loaded):
    assert_same_rows(
        loaded.read(DATE.table).select(
            "date_id", "full_date", "day_of_week", "day_name"
        ),
        [
            (20161230, date(2016, 12, 30), 5, "Friday"),
            (20161231, date(2016, 12, 31), 6, "Saturday"),
            (20170101, date(2017, 1, 1), 0, "Sunday"),
            (20170102, date(2017, 1, 2), 1, "Monday"),
        ],
    )
    assert_same_rows(
        loaded.read(CUSTOMER.table).select("customer_name", "segment", "zipcode"),
        [
            ("Ana Ruiz", "Corporate", "725"),
            (None, "Consumer", None),
            ("Ana Lima", "Home Office", None),
        ],
    )
    assert_same_rows(
        loaded.read(PRODUCT.table).select("product_id", "category_name"),
        [(100, "Fishing"), (200, "Camping")],
    )
    assert_same_rows(
        loaded.read(GEOGRAPHY.table).drop(
            "order_country", "order_region", "market", "longitude"
        ),
        [(1, "Recife", "PE", 8), (2, "São Paulo", "RJ", Decimal("1.5"))],
    )


def test_full_load_builds_facts(loaded):
    assert_same_rows(
        loaded.read(FACT_ORDERS).selectExpr(
            "order_item_id",
            "date_id",
            "geography_id",
            "shipping_id IS NULL",
            "sales",
            "profit",
        ),
        [
            (1, 20161230, 2, False, 10, 1),
            (2, 20161230, 2, False, 20, Decimal("-1.01")),
            (3, 20170102, 2, False, 30, Decimal("2.68")),
            (4, 20170102, None, False, 40, 4),
            (5, None, 1, False, 50, 5),
            (6, 20170101, 1, True, 60, 6),
        ],
    )
    assert len(loaded.read(FACT_ORDERS).columns) == 19
    rejected_df = loaded.read(REJECTED_LINES).select(
        "order_item_id", "_source_line", "reason"
    )
    assert_same_rows(rejected_df, [(7, 8, "no_customer")])


def test_full_load_builds_marts_and_reports(loaded):
    assert_same_rows(
        loaded.read(PRODUCT_MART).select(
            "category_name", "total_orders", "avg_profit_per_order"
        ),
        [("Camping", 4, Decimal("3.50")), ("Fishing", 2, Decimal("1.84"))],
    )
    assert_same_rows(
        loaded.read(MONTHLY_MART).select(
            "month", "total_orders", "total_revenue", "total_profit"
        ),
        [(12, 1, 30, Decimal("-0.01")), (1, 2, 90, Decimal("8.68"))],
    )
    assert_same_rows(
        shipping_mode_summary(loaded.read(DELIVERY_MART)), [("Ground", 4, 3, 50, 1, 1)]
    )

    staged_df = loaded.read(STAGED_ORDERS)
    star = Star.from_warehouse(loaded)
    flat_rows = [row[1:4] for row in segment_report_from_lines(staged_df).collect()]
    assert flat_rows == [
        (2016, "Consumer", 30),
        (2017, "Consumer", 170),
        (2017, "Corporate", 30),
    ]
    star_rows = [row[1:4] for row in segment_report_from_star(star).collect()]
    assert star_rows == [
        (2016, "Corporate", 30),
        (2017, "Home Office", 60),
        (2017, "Corporate", 30),
    ]
    assert sanity_check(staged_df, star).passed


def test_exported_reports_preserve_order_and_read_only_from_marts(
    spark, loaded, tmp_path
):
    initial_publications = list(map(loaded.publication, CORE_TABLES))
    (tmp_path / "report_late_delivery.parquet").write_text("an earlier export")
    (tmp_path / "notes.txt").write_text("someone else's")
    assert export_warehouse(loaded, str(tmp_path))
    for name in MART_REPORTS:
        report_df = stored_report(loaded, name)
        assert all("/marts/" in file for file in report_df.inputFiles())
        assert (
            spark.read.parquet(str(tmp_path / f"{name}.parquet")).collect()
            == report_df.collect()
        )
    assert len(list(tmp_path.glob("[!.]*"))) == 9
    assert list(map(loaded.publication, CORE_TABLES)) == initial_publications
    assert all(
        row.is_current for row in summarize_freshness(mart_freshness(loaded)).collect()
    )


def test_sanity_check_logs_every_shipping_mode(spark, tiny_dir, caplog):
    star = Star.from_folder(spark, tiny_dir)
    facts_df = star.facts.withColumn("shipping_id", col("order_item_id"))
    shipping_df = facts_df.selectExpr(
        "shipping_id",
        "string(shipping_id) AS shipping_mode",
        "'' AS delivery_status",
        "0 AS delay_days",
    )
    with caplog.at_level(logging.INFO, "starloom"):
        sanity_check(
            facts_df,
            star.with_table(FACT_ORDERS, facts_df).with_table(
                SHIPPING.table, shipping_df
            ),
        )
    logged_count = sum(
        message.startswith("shipping mode") for message in caplog.messages
    )
    assert logged_count == star.join({GEOGRAPHY: []}).count() > 300


def test_rebuild_is_independent_of_existing_state(
    spark, loaded, order_folder, warehouse
):
    warehouse.replace(MONTHLY_MART, spark.range(5))
    warehouse.replace(CUSTOMER.table, spark.range(5))
    rebuild_warehouse(order_folder, warehouse)
    assert_same_rows(table_summary(warehouse), table_summary(loaded))


def test_rebuild_fails_before_reset_when_source_is_missing(loaded, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        rebuild_warehouse(CsvFolder(str(tmp_path / "mistyped")), loaded)
    assert all(map(loaded.exists, CORE_TABLES))


def test_deduplication_keeps_last_record_across_splits_and_files(
    spark, warehouse, tmp_path
):
    # Synthetic records; one is deliberately malformed with an extra field.
    records = [f"{i % 3},{i}" for i in range(3000)]
    records[2500] = "1,2,too many"
    (tmp_path / "a.csv").write_text("\n".join(["Order Item Id,Sales", "", *records]))
    (tmp_path / "b.csv").write_text(
        ' SALES ,Gift (Y/N),Order Item Id\n-1,"a,""b""",0\n'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        load_staging(CsvFolder(str(tmp_path)), warehouse)
    assert_same_rows(
        warehouse.read(STAGED_ORDERS).select("order_item_id", "sales", "gift_yn"),
        [(0, -1, 'a,"b"'), (1, 2998, None), (2, 2999, None)],
    )
    assert_same_rows(
        warehouse.read(REJECTED_RECORDS).drop("file_name"),
        [(2503, "surplus_fields", b"1,2,too many")],
    )


@pytest.mark.parametrize(
    ("options", "days"),
    [
        ({}, [None, None, (2, 3)]),
        ({"date_format": "iso"}, [(3, 7), None, None]),
        ({"date_format": "infer"}, [(3, 7), (1, 25), (3, 2)]),
    ],
)
def test_date_format_is_configured_or_inferred_per_file(
    warehouse, tmp_path, options, days
):
    header = "\nOrder Item Id,order date (DateOrders)\n"
    (tmp_path / "a.csv").write_text(f"{header}1,2026-03-07\n")
    (tmp_path / "b.csv").write_text(f"{header}2,25/1/2026 0:00\n3,2/3/2026 0:00\n")
    load_staging(CsvFolder(str(tmp_path), **options), warehouse)
    expected = [
        (item_id, day and datetime(2026, *day)) for item_id, day in enumerate(days, 1)
    ]
    staged_df = warehouse.read(STAGED_ORDERS).select(
        "order_item_id", "order_date_dateorders"
    )
    assert_same_rows(staged_df, expected)


def test_load_fails_when_normalized_column_names_collide(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("Order Id,order (id)\n1,2\n")
    with pytest.raises(DataQualityError, match="same name"):
        load_staging(CsvFolder(str(tmp_path)), warehouse)
    assert not warehouse.exists(STAGED_ORDERS)


def test_load_resumes_after_interrupted_fact_step(
    spark, tiny_dir, warehouse, monkeypatch
):
    def raise_interrupt(star):
        raise KeyboardInterrupt

    extract_df = read_extract(spark, tiny_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(facts, "audit_facts", raise_interrupt)
        resume_load(warehouse, extract_df, "night")
    assert warehouse.data_files(FACT_ORDERS) and not warehouse.exists(FACT_ORDERS)
    publications = {
        table: warehouse.publication(table)
        for table in get_completed_steps(warehouse, "night")
    }
    assert len(publications) == 6

    row_counts = resume_load(
        Warehouse(spark, warehouse.location, warehouse.prefix), extract_df, "night"
    )
    assert publications == {
        table: warehouse.publication(table) for table in publications
    }
    assert row_counts == {table: warehouse.read(table).count() for table in CORE_TABLES}
    mart_df = warehouse.read(MONTHLY_MART).drop(
        "month_name", "quarter", "avg_margin_pct", "avg_discount_pct"
    )
    assert_matches_definition(mart_df, "warehouse_resume", tiny_dir)


def test_invalid_dimensions_block_fact_load_and_oversized_values_only_warn(
    spark, warehouse, caplog
):
    staged_df = make_extract(
        spark, {"customer_city": "x" * 101, "product_price": 1e9, "type": "y" * 51}
    )
    load_dimensions(warehouse, staged_df)
    faults = [
        (GEOGRAPHY, lambda df: df.union(df), "multiply"),
        (CUSTOMER, lambda df: df.limit(0), "orphans"),
        (DATE, lambda df: df.limit(0), "dangling_date_id"),
    ]
    for dimension, inject_fault, error_pattern in faults:
        valid_df = build_dimension(staged_df, dimension)
        warehouse.replace(dimension.table, inject_fault(valid_df))
        with pytest.raises(DataQualityError, match=error_pattern):
            facts.load_facts(warehouse, staged_df)
        assert not warehouse.exists(FACT_ORDERS)
        warehouse.replace(dimension.table, valid_df)

    facts.load_facts(warehouse, staged_df)
    assert warehouse.read(FACT_ORDERS).first().payment_type == "y" * 51
    warnings = " ".join(
        r.message for r in caplog.records if r.levelno == logging.WARNING
    )
    assert all(
        f"{column}=1" in warnings
        for column in ("city", "product_price", "payment_type")
    )


def test_blocking_assertion_is_recorded_and_aborts_load(spark, warehouse, monkeypatch):
    def build_with_duplicate_products(staged_df, dimension):
        df = build_dimension(staged_df, dimension)
        return df.union(df) if dimension == PRODUCT else df

    monkeypatch.setattr(assertions, "build_dimension", build_with_duplicate_products)
    with pytest.raises(DataQualityError, match="product_once"):
        assertions.load_with_assertions(
            warehouse, make_extract(spark, {}, {"customer_id": None}), "r"
        )
    failed_df = warehouse.read(assertions.ASSERTION_RESULTS).filter("NOT passed")
    assert_same_rows(
        failed_df.select("run_id", "assertion"),
        [("r", "customer_filled"), ("r", "product_once")],
    )
    assert not warehouse.exists(FACT_ORDERS)


def test_reset_drops_owned_tables_and_raises_on_unowned_tables(
    spark, warehouse, order_folder
):
    reset_warehouse(warehouse)
    owned_tables = (
        MONTHLY_MART,
        STAGED_ORDERS,
        Table("marts", "orders"),
        Table("state", "journal"),
    )
    for table in owned_tables:
        warehouse.replace(table, spark.range(2))
    spark.sql(f"DROP VIEW {warehouse.view(MONTHLY_MART)}")
    unowned_table = f"{warehouse.database('marts')}.budget"
    spark.range(2).write.saveAsTable(unowned_table)

    with pytest.raises(DataQualityError, match=r"others: marts\.budget\.$"):
        rebuild_warehouse(order_folder, warehouse)
    assert warehouse.exists(STAGED_ORDERS)
    with pytest.raises(DataQualityError, match=r"still hold marts\.budget\.$"):
        reset_warehouse(warehouse)
    assert (
        not any(map(warehouse.data_files, owned_tables))
        and spark.table(unowned_table).count() == 2
    )


def test_cost_comparison_measures_flat_table_and_star_schema(
    spark, tiny_dir, warehouse
):
    flat, star = JOBS["flat_star_cost_comparison"](spark, tiny_dir, warehouse).collect()
    assert (flat.form, flat.tables_read, star.form, star.tables_read) == (
        "flat",
        1,
        "star",
        4,
    )
    assert flat.rows_read == warehouse.read(STAGED_ORDERS).count()
    assert star.rows_read > warehouse.read(FACT_ORDERS).count()
    assert all(
        min(row.seconds, row.bytes_read, row.result_rows) > 0 for row in (flat, star)
    )
