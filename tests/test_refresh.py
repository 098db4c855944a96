"""Test the refresh pipeline, which chains several jobs, using their SQL definitions as the reference."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formcast.plans.refresh import refresh_forecasts
from formcast.schema import GAME_KEYS, TEAM_WEEK_KEYS
from tests.league import read_rows, write_rows
from tests.support import run_definition

# Synthetic downloads. Each includes a row whose key already exists in the target table.
GAMES = [(2025, 20, "A", "FRESH", "REG", "-150"), (2025, 20, "B", "NOBODY", "REG", "0")]
GAMES += [(2025, 2, "A", "A", "REG", "1")]
STATS = [
    (2025, 1, "FRESH", "REG", 400),
    (2025, 15, "C", "REG", 90),
    (2025, 11, "ONCE", "REG", 1),
]
HEADERS = {
    "schedules": (*GAME_KEYS, "game_type", "home_moneyline"),
    "team_stats": (*TEAM_WEEK_KEYS, "season_type", "yards"),
}


def get_definition_rows(name, folder):
    columns, rows = run_definition(name, str(folder))
    return [dict(zip(columns, row)) for row in rows]


def get_expected_forecasts(folder):
    return {
        tuple(row[name] for name in GAME_KEYS): row["p_home"]
        for row in get_definition_rows("score_upcoming_games", folder)
    }


@pytest.fixture(scope="module")
def given(league, tmp_path_factory):
    folder = shutil.copytree(league, tmp_path_factory.mktemp("refresh") / "given")
    template = read_rows(league, "raw_files")[0]
    files = [
        template
        | {
            "file_id": n,
            "dataset": name,
            "body": "\n".join(",".join(map(str, row)) for row in (header, *rows)),
        }
        for n, ((name, header), rows) in enumerate(zip(HEADERS.items(), (GAMES, STATS)))
    ]
    write_rows(folder / "raw_files.parquet", files)
    updates = read_rows(league, "schedule_updates")
    corrections = read_rows(league, "stat_corrections")
    new_updates = [
        updates[0]
        | dict(zip(GAME_KEYS, game))
        | {"update_id": 2000 + n, "change_type": change_type, "away_score": 3.0}
        for n, (game, change_type) in enumerate(
            zip(sorted(get_expected_forecasts(league)), ("delete", "upsert"))
        )
    ]
    write_rows(folder / "schedule_updates.parquet", updates + new_updates)
    correction = (
        corrections[0]
        | dict(zip(TEAM_WEEK_KEYS, STATS[0]))
        | {"correction_id": 2000, "metric": "yards", "new_value": "250"}
    )
    write_rows(folder / "stat_corrections.parquet", [*corrections, correction])
    return folder


def test_strict_mode_fails_before_writing_forecasts(spark, given, tmp_path):
    with pytest.raises(ValueError, match="NEW, NOBODY"):
        refresh_forecasts(spark, str(given), strict=True, out_dir=str(tmp_path))
    assert not (tmp_path / "forecasts").exists()
