import shutil

import pytest
from pyspark.sql import functions as F

from formcast.catalog import JOBS
from formcast.operators.feature_stats import find_correlated_pairs
from formcast.packing import pack_columns
from tests.support import assert_matches_definition, assert_rows_equal


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("matchup_features", "model_terms"),
        ("bracket_paths", "bundle_features"),
        ("ranking_quality", "bundle_features"),
    ],
)
def test_job_runs_when_unused_registry_table_is_missing(
    spark, league, tmp_path, name, unread
):
    data_dir = shutil.copytree(
        league, tmp_path / "data", ignore=shutil.ignore_patterns(f"{unread}.parquet")
    )
    assert_matches_definition(JOBS[name](spark, str(data_dir)), name, league)


@pytest.mark.parametrize("name", ["score_matchups", "forecast_brackets"])
def test_strict_mode_raises_on_unknown_teams_and_writes_no_forecast(
    spark, league, tmp_path, name
):
    with pytest.raises(ValueError, match="NOBODY"):
        JOBS[name](spark, league, strict=True, out_dir=str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} <= {"snapshot"}


def test_detects_correlated_feature_with_near_zero_variance(spark):
    games = spark.range(50).withColumns(
        {"tiny": F.col("id") * 1e-9, "constant": F.lit(1e9 + 0.1)}
    )
    assert_rows_equal(
        find_correlated_pairs(pack_columns(games, games.columns), 0.95),
        [("id", "tiny", 1.0)],
    )
