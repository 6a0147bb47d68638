import pytest

from revtally import cli
from revtally.plans.catalog import get_all_jobs
from revtally.sources.stored import StoredTable
from tests.building import make_customer, make_event, write_dataset


@pytest.fixture
def data(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return write_dataset(
        tmp_path / "in",
        billing_events=[make_event("1", "a", "2020-01-05", 99)],
        customer_snapshot=[make_customer("p", None, 10, "Yes")],
    )


def test_list_shows_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert set(get_all_jobs()) <= {
        name for name, description in listed_jobs if description.endswith(".")
    }


def test_run_prints_and_writes_report(spark, data, tmp_path, capsys):
    assert (
        cli.main(["run", "mrr_waterfall", "--data", data, "--out", str(tmp_path)]) == 0
    )
    assert "109.00" in capsys.readouterr().out
    assert StoredTable(spark, f"{tmp_path}/reports/mrr_waterfall").read().count() == 2


def test_sql_runs_against_published_views(data, capsys):
    assert (
        cli.main(["sql", "SELECT current_arr FROM arr_forecast", "--data", data]) == 0
    )
    assert "1308.00" in capsys.readouterr().out


def test_failed_strict_load_exits_with_error(data, capsys):
    assert cli.main(["run", "stage_snapshot_events", "--data", data, "--strict"]) == 1
    assert "no date" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "status"), [("check_duplicate_ids", 0), ("ledger_census", 1)]
)
def test_expect_empty_fails_only_when_job_returns_rows(data, job, status):
    assert cli.main(["run", job, "--data", data, "--expect-empty"]) == status


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["mrr_waterfall", "--strict"],
        ["arr_forecast", "--trailing-months", "0"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", *arguments, "--data", "unused"])
