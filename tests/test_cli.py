from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from subtally import cli
from subtally.days import RUN_DAY_VARIABLE
from subtally.jobs import discover_jobs
from subtally.sources import Warehouse
from tests.support import collect_rows, make_subscription


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch, caplog):
    caplog.set_level("INFO", "subtally")
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_internal_job_parameters_are_not_cli_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refund_rate_by_plan", "--help"])
    assert "--hot" not in capsys.readouterr().out


def test_options_are_passed_to_job(tables, tmp_path):
    source = tables(
        subscriptions=[
            make_subscription(1),
            make_subscription(2, start_date="2025-01-02"),
        ]
    )
    cli.main(
        ["renewals_due", source, "--run-day", "2025-03-02", "--save", f"{tmp_path}/due"]
    )
    assert collect_rows(pq.read_table(tmp_path / "due"), "subscription_id") == [(2,)]


def test_run_day_defaults_to_today(spark, tables, root, capsys, monkeypatch):
    monkeypatch.delenv(RUN_DAY_VARIABLE)
    source = tables(
        subscriptions=[make_subscription(1, start_date=date.today() - timedelta(3))]
    )
    cli.main(["fact_subscriptions", source, "--warehouse", root])
    assert "subscription_days" in capsys.readouterr().out
    stored_df = Warehouse(spark, root).table("fact_subscriptions")
    assert collect_rows(stored_df, "subscription_days") == [(3,)]
    assert collect_rows(
        discover_jobs()["fact_subscriptions"](spark, source), "subscription_days"
    ) == [(3,)]
