"""Test incremental warehouse jobs against equivalent plain SQL updates."""

from datetime import date, datetime

import pytest

from starloom import DataQualityError
from starloom.maintenance.incremental import get_watermark
from starloom.model import (
    CORE_TABLES,
    CUSTOMER,
    FACT_ORDERS,
    LOAD_WATERMARKS,
    MONTHLY_MART,
    SHIPPING_KEY,
)
from starloom.plans import daily
from starloom.sql_definitions import load_definition
from starloom.star.dimensions import load_dimensions
from starloom.star.facts import load_facts
from tests.helpers import assert_same_rows, database, parametrize_jobs, make_extract

MART_KEYS = {
    "mart_delivery_performance": "market, order_region, shipping_mode, delivery_status",
    "mart_product_profitability": "department_name, category_name",
    "mart_monthly_revenue": "year, month, month_name, quarter, market",
}


class ReferenceWarehouse:
    """DuckDB copy of the exported star schema. Steps use the batch last selected by ``deliver``."""

    def __init__(self, data_dir):
        self.connection = database(data_dir)
        self.store("deliveries", "FROM order_extract")

    def rows(self, sql):
        return self.connection.execute(sql).fetchall()

    def store(self, table_name, sql):
        self.rows(f"CREATE OR REPLACE TABLE {table_name} AS {sql}")

    def deliver(self, condition):
        self.store("order_extract", f"FROM deliveries WHERE {condition}")

    def upsert(self, dimension):
        key = f"{dimension}_sk"
        extra_columns = ", stored_price" if dimension == "product" else ""
        self.store(
            f"wh_dim_{dimension}",
            f"""SELECT coalesce(stored_sk, (SELECT coalesce(max({key}), 0) FROM wh_fact_orders)
                                           + {key}) AS {key},
                       * EXCLUDE ({key}, stored_sk, action{extra_columns})
                FROM ({load_definition(f"dim_{dimension}_upsert")})""",
        )

    def extend(self, dimension, key, natural_key):
        self.rows(f"""
            INSERT INTO wh_dim_{dimension}
            SELECT * REPLACE ({key} + greatest((SELECT max({key}) FROM wh_fact_orders),
                                               (SELECT max({key}) FROM wh_dim_{dimension}), 0) AS {key})
            FROM ({load_definition(f"dim_{dimension}")})
            WHERE json_array({natural_key})
                  NOT IN (SELECT json_array({natural_key}) FROM wh_dim_{dimension})
        """)

    def extend_calendar(self, item_filter):
        self.rows(
            f"""
            INSERT INTO wh_dim_date
            WITH spanned AS (SELECT order_date_dateorders FROM ({load_definition("staged_lines")})
                             WHERE {item_filter} UNION SELECT full_date FROM wh_dim_date),
                 order_extract AS (SELECT *, 1 AS source_row, 1 AS order_item_id FROM spanned)
            FROM ({load_definition("dim_date")}) ANTI JOIN wh_dim_date USING (date_id)"""
        )

    def merge(self):
        self.store("merged", load_definition("merged_facts"))
        self.store("wh_fact_orders", "SELECT * EXCLUDE (action) FROM merged")
        inserted_ids_sql = "SELECT order_item_id FROM merged WHERE action = 'inserted'"
        self.extend_calendar(f"order_item_id IN ({inserted_ids_sql})")


@parametrize_jobs("warehouse_daily_run")
def test_daily_runs_match_reference(outcome, data_dir):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    watermark_sql = """SELECT max(high_water) FROM load_watermarks
              WHERE target_table = 'fact_orders' AND run_status = 'succeeded'"""
    reference.store(
        "runs",
        f"""SELECT source_row, received_at,
                   greatest(4 - dense_rank() OVER (ORDER BY date(received_at) DESC), 1) AS run
            FROM deliveries WHERE coalesce(received_at > ({watermark_sql}), true)""",
    )
    dimension_keys = {"customer": "customer_sk", "product": "product_sk"}
    dimension_keys |= {name: f"{name}_id" for name in ("date", "geography", "shipping")}
    dangling_condition = " OR ".join(
        f"{key} NOT IN (SELECT {key} FROM wh_dim_{dim})"
        for dim, key in dimension_keys.items()
    )
    metrics_sql = {
        f"dim_{name}": f"NULL, NULL, NULL FROM wh_dim_{name}" for name in dimension_keys
    }
    metrics_sql["fact_orders"] = f"""
        sum(sales), sum(profit),
        count(*) FILTER (customer_sk IS NULL OR product_sk IS NULL OR {dangling_condition})
        FROM wh_fact_orders"""
    for mart in MART_KEYS:
        totals_sql = (
            "NULL, NULL"
            if "delivery" in mart
            else "sum(total_revenue), sum(total_profit)"
        )
        metrics_sql[mart] = f"{totals_sql}, NULL FROM ({load_definition(mart)})"

    for run in (1, 2, 3):
        reference.deliver(
            f"source_row IN (SELECT source_row FROM runs WHERE run = {run})"
        )
        reference.upsert("customer")
        reference.upsert("product")
        reference.extend(
            "geography", "geography_id", "order_city, order_country, order_region"
        )
        reference.extend("shipping", "shipping_id", ", ".join(SHIPPING_KEY))
        reference.extend_calendar("true")
        reference.merge()
        processed_sql = f"runs WHERE run <= {run}"
        (watermark_row,) = reference.rows(
            f"SELECT coalesce(max(received_at), ({watermark_sql})) FROM {processed_sql}"
        )
        for name, sql in metrics_sql.items():
            expected.append(
                (
                    run,
                    name,
                    *reference.rows(f"SELECT count(*), {sql}")[0],
                    *watermark_row,
                )
            )
    assert_same_rows(outcome.result, expected)


@parametrize_jobs("quarantine_replay")
def test_replay_reports_outcome_of_every_quarantined_line(outcome, data_dir):
    reference = ReferenceWarehouse(data_dir)
    batch_filters = {
        "early": "year(received_at) < 2025",
        "late": "year(received_at) >= 2025",
    }
    for batch_name, condition in batch_filters.items():
        reference.deliver(condition)
        reference.merge()
        reference.store(
            batch_name,
            f"""SELECT source_row, order_item_id,
                       CASE WHEN order_item_id IS NULL THEN 'no_item_id'
                            WHEN is_unfit THEN 'unfit_number'
                            WHEN customer_sk IS NULL THEN 'unknown_customer'
                            ELSE 'unknown_product' END AS held_for
                FROM ({load_definition("keyed_deliveries")})
                WHERE is_staged AND (order_item_id IS NULL OR is_unfit
                                     OR order_item_id NOT IN (SELECT order_item_id FROM merged))""",
        )
    reference.deliver("true")
    expected = reference.rows(f"""
        SELECT held.*,
               CASE WHEN year(received_at) < 2025 AND last_year >= 2025 THEN 'superseded'
                    WHEN reason IS NULL THEN 'loaded' ELSE 'still_held' END AS outcome,
               if(outcome = 'loaded', customer_id, NULL),
               if(outcome = 'loaded', product_card_id, NULL), if(outcome = 'loaded', sales, NULL)
        FROM (FROM early UNION ALL FROM late) held
        JOIN ({load_definition("typed_deliveries")}) USING (source_row)
        LEFT JOIN (SELECT order_item_id AS item, max(year(received_at)) AS last_year
                   FROM deliveries GROUP BY ALL) ON item = held.order_item_id""")
    assert_same_rows(outcome.result, expected)


@parametrize_jobs("check_mart_freshness")
def test_mart_freshness_matches_reference(outcome, data_dir):
    reference = ReferenceWarehouse(data_dir)
    expected = []

    def get_rows_by_key(mart):
        count_column = "total_line_items" if "monthly" in mart else "total_orders"
        key = f"json_array({MART_KEYS[mart]})"
        rows = reference.rows(
            f"SELECT {key}, {count_column}, * FROM ({load_definition(mart)})"
        )
        return {key: row for key, *row in rows}

    snapshots = {mart: get_rows_by_key(mart) for mart in MART_KEYS}
    reference.upsert("product")
    reference.merge()
    for mart, old_rows in snapshots.items():
        new_rows = get_rows_by_key(mart)
        unchanged_keys = {key for key in old_rows if old_rows[key] == new_rows.get(key)}
        for state, keys in [
            ("current", unchanged_keys),
            ("stale", (old_rows.keys() & new_rows.keys()) - unchanged_keys),
            ("missing", new_rows.keys() - old_rows.keys()),
            ("surplus", old_rows.keys() - new_rows.keys()),
        ]:
            line_counts = [
                sum(rows[key][0] for key in keys & rows.keys())
                for rows in (old_rows, new_rows)
            ]
            expected.append((mart, state, len(keys), *line_counts))
    assert_same_rows(outcome.result, expected)


def test_daily_run_can_be_retried_after_audit_failure_or_interruption(
    spark, warehouse, monkeypatch
):
    def get_publications():
        return list(map(warehouse.publication, (*CORE_TABLES, LOAD_WATERMARKS)))

    def append_duplicate_customer(draft, staged_df):
        draft.append(
            CUSTOMER.table, spark.sql("SELECT 99L AS customer_sk, 1L AS customer_id")
        )

    load_dimensions(warehouse, make_extract(spark, {}))
    load_facts(warehouse, make_extract(spark, {}))
    next_day_line = {"received_at": datetime(2024, 3, 10)}
    extract_df = make_extract(spark, {"customer_id": 2}, next_day_line, first_row=2)
    initial_publications = get_publications()
    cutoff_date = date(2024, 3, 9)
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="repeated_lookup"
    ):
        patch.setattr(daily, "update_dimensions", append_duplicate_customer)
        daily.load_through(warehouse, extract_df, cutoff_date)
    assert get_publications() == initial_publications
    assert warehouse.read(daily.RUN_AUDITS).filter("NOT passed").count() == 1

    with monkeypatch.context() as patch:
        patch.setattr(daily, "record_watermark", lambda *_: None)
        daily.load_through(warehouse, extract_df, cutoff_date)
    daily.load_through(warehouse, extract_df, cutoff_date)
    assert (warehouse.read(FACT_ORDERS).count(), get_watermark(warehouse)) == (
        2,
        "2024-03-09 02:00:00",
    )
    assert warehouse.read(MONTHLY_MART).first().total_line_items == 2
    final_publications = get_publications()
    daily.load_through(warehouse, extract_df, cutoff_date)
    assert get_publications() == final_publications
