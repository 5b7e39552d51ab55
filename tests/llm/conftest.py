"""Run these tests with cluster-scale plans: no auto-broadcast and multiple shuffle partitions."""

import pytest

from tests.helpers import CLUSTER_PLAN_SETTINGS, session_settings


@pytest.fixture(scope="module", autouse=True)
def several_partitions(spark):
    with session_settings(
        spark, CLUSTER_PLAN_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        yield
