"""Shared fixtures: the Spark session, input data directories and job results."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from starloom import Warehouse
from starloom.jobs import JOBS
from starloom.runtime import build_session, pin
from tests.datasets import write_empty_tables, write_adversarial_tables
from tests.helpers import (
    CLUSTER_PLAN_SETTINGS,
    only_scalable_plans,
    physical_plan,
    session_settings,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Far from UTC and with daylight saving, to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_plans(spark):
    """Disable auto-broadcast and partition coalescing so small data gets cluster-scale plans."""
    with session_settings(spark, CLUSTER_PLAN_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def usual_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tiny_dir, tmp_path_factory):
    return write_adversarial_tables(tiny_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual", "hostile", "empty"])
def input_kind(request):
    return request.param


@pytest.fixture
def data_dir(request, input_kind):
    return request.getfixturevalue(f"{input_kind}_dir")


class JobOutcome(NamedTuple):
    result: DataFrame
    warehouse: Warehouse
    plan: str


def run_job(spark, job, data_dir):
    warehouse = Warehouse.scratch(spark)
    accepts_target = "target" in inspect.signature(JOBS[job]).parameters
    result = (
        JOBS[job](spark, data_dir, warehouse)
        if accepts_target
        else JOBS[job](spark, data_dir)
    )
    return JobOutcome(pin(result), warehouse, physical_plan(result))


@pytest.fixture(scope="session")
def job_runs():
    return {}


@pytest.fixture
def outcome(request, spark, job_runs, job, input_kind, data_dir):
    """Return a job's result, warehouse and plan. Adversarial inputs use cluster-scale plans.

    A job fails if any plan it executes is not scalable. Small jobs spend most of their time
    waiting, so all jobs that the selected tests need for this input run concurrently.
    """
    if input_kind not in job_runs:
        cases = [
            item.callspec.params
            for item in request.session.items
            if "outcome" in item.fixturenames
        ]
        job_names = sorted(
            {case["job"] for case in cases if case["input_kind"] == input_kind}
        )
        settings = CLUSTER_PLAN_SETTINGS if input_kind == "hostile" else {}
        with (
            session_settings(spark, settings),
            only_scalable_plans(),
            ThreadPoolExecutor(6) as pool,
        ):
            job_runs[input_kind] = {
                name: pool.submit(run_job, spark, name, data_dir) for name in job_names
            }
    return job_runs[input_kind][job].result()
