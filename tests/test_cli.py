import pandas as pd
import pytest

from formcast import cli
from formcast.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_stage_runs_standalone(league, tmp_path):
    cli.main(["stage", "ingest", league, str(tmp_path), "--seasons", "2024"])
    assert [path.name for path in tmp_path.glob("raw/schedules.parquet/season=*")] == [
        "season=2024"
    ]
