"""Test the CLI using the shared test Spark session."""

from datetime import datetime

import pytest

from starloom.cli import main
from starloom.model import FACT_ORDERS, MONTHLY_MART
from tests.helpers import make_extract


def test_warehouse_lifecycle(spark, warehouse, tmp_path, capsys):
    def run_cli(*args):
        return main(["--prefix", warehouse.prefix, *args])

    def get_revenue():
        return warehouse.read(MONTHLY_MART).first().total_revenue

    initial_path = str(tmp_path / "first")
    increment_path = str(tmp_path / "second")
    target = warehouse.location
    make_extract(spark, {}).write.parquet(initial_path)
    new_customer_line = {"customer_id": 2, "received_at": datetime(2024, 4, 1)}
    correction = {"order_item_id": 1, "sales": 5.0}
    make_extract(spark, new_customer_line, correction, first_row=2).write.parquet(
        increment_path
    )

    assert run_cli("load", initial_path, target, "first-night") == 0
    assert run_cli("increment", increment_path, target) == 0 and get_revenue() == 10
    assert run_cli("refresh", target) == 0 and get_revenue() == 20
    assert run_cli("merge", increment_path, target) == 0
    assert run_cli("check", target) == 1
    assert (
        run_cli("refresh", target, "--months", "2024-03") == 0 and get_revenue() == 15
    )
    assert (
        run_cli("refresh", target)
        == run_cli("compact", target)
        == run_cli("check", target)
        == 0
    )
    assert (
        run_cli(
            "sql",
            f"SELECT month_name FROM {warehouse.prefix}marts.mart_monthly_revenue",
        )
        == 0
    )
    assert "March" in capsys.readouterr().out
    assert (
        run_cli("sql", "SELECT * FROM range(125)", "--output", str(tmp_path / "all"))
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 125
    assert run_cli("report", "report_monthly_trend", target) == 0
    assert capsys.readouterr().out.splitlines()[1:] == ["2024,3,West,15.00,2.00,1"]
    assert run_cli("drill", target, "customer_sk", "2") == 0
    assert capsys.readouterr().out.splitlines()[1].startswith("2,1,2,")
    assert (
        run_cli("daily", increment_path, target, "--through", "2024-04-01")
        == run_cli("replay", target)
        == 0
    )
    assert run_cli("export", target, str(tmp_path / "export")) == 0
    assert run_cli("reset", target) == 0 and not warehouse.exists(FACT_ORDERS)


def test_failed_check_returns_exit_code_1(spark, warehouse, tiny_dir):
    assert (
        main(["--prefix", warehouse.prefix, "import", tiny_dir, warehouse.location])
        == 0
    )
    assert main(["--prefix", warehouse.prefix, "check", warehouse.location]) == 1


def test_run_writes_job_output(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "years")
    assert main(["run", "report_yearly_totals", tiny_dir, "--output", output_path]) == 0
    assert sorted(row.year for row in spark.read.parquet(output_path).collect()) == [
        2020,
        2021,
        2022,
    ]


def test_report_job_rejects_target_option(tiny_dir):
    with pytest.raises(SystemExit):
        main(["run", "report_yearly_totals", tiny_dir, "--target", "anywhere"])
