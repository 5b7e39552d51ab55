"""Test that physical plans use operators that scale to large datasets."""

import re

import pytest

from starloom.jobs import JOBS
from starloom.marts.core import MART_BUILDERS
from starloom.model import MONTHLY_MART
from starloom.runtime import pin, pin_columnar
from tests.helpers import parametrize_jobs, only_scalable_plans, physical_plan


@parametrize_jobs(*JOBS)
def test_plans_avoid_cross_joins_and_python_udfs(outcome):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", outcome.plan)


@pytest.mark.parametrize("step", [pin, pin_columnar, lambda df: df])
def test_cross_join_in_materialized_job_is_detected(spark, tiny_dir, monkeypatch, step):
    def with_cross_join(star):
        return step(star.facts.crossJoin(spark.range(2)))

    monkeypatch.setitem(MART_BUILDERS, MONTHLY_MART, with_cross_join)
    with only_scalable_plans(), pytest.raises(AssertionError, match="NestedLoopJoin"):
        JOBS["mart_monthly_revenue"](spark, tiny_dir)


def test_star_report_prunes_columns_and_aggregates_before_shuffle(spark, usual_dir):
    plan = physical_plan(JOBS["report_yearly_totals"](spark, usual_dir))
    assert "struct<date_id:bigint,sales:decimal(12,2),profit:decimal(12,2)>" in plan
    assert "BroadcastHashJoin" in plan
    assert plan.rindex("Exchange hashpartitioning") < plan.index("partial_sum")
