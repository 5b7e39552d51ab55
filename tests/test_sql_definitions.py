"""Test that each job with a SQL definition matches its columns, types and rows exactly."""

from starloom.jobs import JOBS
from starloom.sql_definitions import has_definition
from tests.helpers import assert_matches_definition, parametrize_jobs


@parametrize_jobs(*filter(has_definition, JOBS))
def test_job_matches_sql_definition(outcome, data_dir, job):
    assert_matches_definition(outcome.result, job, data_dir)


@parametrize_jobs(*(name for name in JOBS if name.startswith("report_")))
def test_reports_are_sorted(outcome):
    sort_column = "place" if "place" in outcome.result.columns else "year"
    values = [row[sort_column] for row in outcome.result.collect()]
    assert values == sorted(values)
