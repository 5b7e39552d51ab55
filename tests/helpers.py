"""Test helpers for comparing results and building small inputs."""

import math
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from starloom import Warehouse
from starloom.model import ORDER_COLUMNS
from starloom.runtime import create_metrics_df
from starloom.sources.tables import SCHEMAS, table_path
from starloom.sql_definitions import load_definition

CLUSTER_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# A synthetic order line; tests override only the columns they need.
DEFAULT_LINE = {
    "received_at": datetime(2024, 3, 9, 2),
    "order_id": 1,
    "order_date_dateorders": datetime(2024, 3, 1, 12),
    "shipping_date_dateorders": datetime(2024, 3, 5, 12),
    "order_status": "COMPLETE",
    "type": "DEBIT",
    "customer_id": 1,
    "customer_fname": "Ana",
    "customer_lname": "Ruiz",
    "customer_segment": "Household",
    "product_card_id": 100,
    "product_name": "Tent",
    "category_name": "Camping",
    "department_name": "Outdoors",
    "product_price": 10.0,
    "order_city": "Recife",
    "order_state": "PE",
    "order_country": "Brasil",
    "order_region": "South",
    "market": "West",
    "latitude": 1.0,
    "longitude": 2.0,
    "shipping_mode": "Ground",
    "delivery_status": "On time",
    "days_for_shipment_scheduled": 4,
    "days_for_shipping_real": 4,
    "late_delivery_risk": 0,
    "order_item_quantity": 1,
    "sales": 10.0,
    "order_profit_per_order": 1.0,
}


def parametrize_jobs(*job_names):
    """Parametrize a test to run on the ``outcome`` of each named job."""
    return pytest.mark.parametrize("job", job_names)


def make_extract(spark, *row_overrides, first_row=1):
    """Build an extract from per-row ``DEFAULT_LINE`` overrides; IDs are sequential by default."""
    columns = ["source_row", "received_at", *ORDER_COLUMNS]
    records = [
        DEFAULT_LINE
        | {"source_row": row_number, "order_item_id": row_number}
        | overrides
        for row_number, overrides in enumerate(row_overrides, first_row)
    ]
    rows = [tuple(record.get(name) for name in columns) for record in records]
    return create_metrics_df(spark, rows, SCHEMAS["order_extract"])


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def shuffled_bytes(spark, action):
    """Run ``action`` and return the total shuffle bytes written by its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def rows_read(spark, action):
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


@contextmanager
def only_scalable_plans():
    """Fail any checkpoint, write or action whose plan does not scale.

    Rejects Cartesian products, nested loop joins and row-at-a-time Python UDFs.
    """

    def add_plan_check(monkeypatch, cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            plan = get_df(*args)._jdf.queryExecution().sparkPlan().toString()
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython", plan
            ), plan
            return original_method(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    with pytest.MonkeyPatch.context() as monkeypatch:
        for method_name in (
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toLocalIterator",
        ):
            add_plan_check(monkeypatch, DataFrame, method_name, lambda df, *_: df)
        for method_name in ("parquet", "saveAsTable", "text"):
            add_plan_check(
                monkeypatch, DataFrameWriter, method_name, lambda writer, *_: writer._df
            )
        add_plan_check(
            monkeypatch,
            Warehouse,
            "_write",
            lambda target, table, retained, df, load: df,
        )
        yield


def to_multiset(rows):
    """Convert rows to a multiset in which NaN values compare equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows {sorted(unexpected, key=str)[:3]}; "
            f"{len(missing)} missing rows {sorted(missing, key=str)[:3]}"
        )


def table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def database(data_dir, **table_overrides):
    """Return a DuckDB connection with the input tables loaded."""
    connection = duckdb.connect()
    for name in SCHEMAS.keys() - table_overrides.keys():
        connection.execute(
            f"CREATE TABLE {name} AS FROM '{table_path(data_dir, name)}'"
        )
    for name, table in table_overrides.items():
        connection.register(name, table)
    return connection


def run_sql(data_dir, sql, **table_overrides):
    """Query the input tables with DuckDB and return the rows and (name, Spark type) pairs."""
    with database(data_dir, **table_overrides) as connection:
        result = connection.execute(sql)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return result.fetchall(), [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ]


def assert_matches_definition(result, definition, data_dir, **table_overrides):
    expected_rows, expected_dtypes = run_sql(
        data_dir, load_definition(definition), **table_overrides
    )
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)
