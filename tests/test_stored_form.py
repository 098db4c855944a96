"""Bucketed form features must match recomputed features and must never be shuffled."""

import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formcast.operators import lookup
from formcast.operators.form import FORM_MEANS, means_from_totals, rolling_features
from formcast.operators.stored_form import attach_stored_form, store_form
from formcast.operators.training_set import add_team_form
from formcast.packing import get_packed_names
from formcast.plans.inputs import InputTables
from formcast.schema import GAME_KEYS, TEAM_WEEK_KEYS
from formcast.sources import bucketed
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def data(spark, league):
    return InputTables(spark, league)


@pytest.fixture(scope="module")
def path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("form") / "the team's form")


@pytest.fixture(scope="module")
def form(data, path):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bucketed, "BUCKET_BYTES", 2**14)
        return store_form(data.team_stats, path)


def assert_bucketed_join(games, form, data):
    """Assert that the result matches the unbucketed join and that each bucketed scan is sorted but not shuffled."""
    joined = attach_stored_form(games, form)
    expected = add_team_form(games, rolling_features(data.team_stats))
    assert get_packed_names(joined, "away_form") == get_packed_names(
        expected, "away_form"
    )
    assert_rows_equal(
        joined, collect_rows(expected.select(*joined.columns)), tolerance=0
    )
    lines = get_physical_plan(joined).splitlines()
    scan_indices = [
        idx
        for idx, line in enumerate(lines)
        if "FileScan" in line and "form_means" in line
    ]
    assert len(scan_indices) == 2
    for scan_idx in scan_indices:
        sort_idx = max(idx for idx in range(scan_idx) if " Sort [" in lines[idx])
        assert "Bucketed: true" in lines[scan_idx] and not [
            line for line in lines[sort_idx:scan_idx] if "Exchange" in line
        ]
    return joined


def test_stored_form_is_not_shuffled(data, form):
    assert form.n_buckets > 4 and len(form.rows.inputFiles()) == form.n_buckets
    joined = assert_bucketed_join(data.schedules.select(*GAME_KEYS), form, data)
    assert get_physical_plan(joined).count("Exchange") == 2


def test_bucketing_is_restored_when_table_is_missing_from_catalog(
    spark, data, form, path
):
    for catalog_table in spark.catalog.listTables(pattern="formcast_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    upcast_games = data.schedules.select(*GAME_KEYS).withColumn(
        "week", F.col("week").cast("long")
    )
    assert_bucketed_join(upcast_games, bucketed.read_bucketed(spark, path), data)


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, -1])
def test_skewed_team_weeks_are_distributed_across_all_buckets(
    spark, data, form, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 100)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    week = str(
        form.rows.filter("season = 2024 AND team = 'A' AND week > 3").first().week
    )
    skewed_games = spark.range(3000).selectExpr(
        "2024", week, "concat('host', id)", "if(id % 2 = 0, 'A', 'without form')"
    )
    joined = assert_bucketed_join(
        data.schedules.select(*GAME_KEYS).union(skewed_games), form, data
    )
    assert joined.filter("home_team = 'host0' AND away_form IS NOT NULL").count() == 1
    sizes = [
        n_games
        for _, n_games in collect_rows(
            joined.groupBy(F.spark_partition_id()).agg(F.count("home_team"))
        )
    ]
    assert max(sizes) < 1.5 * sum(sizes) / form.n_buckets


def test_form_is_null_when_stats_are_empty(data, tmp_path):
    empty_form = store_form(data.team_stats.filter(F.lit(False)), str(tmp_path))
    joined = attach_stored_form(data.schedules.select(*GAME_KEYS), empty_form)
    assert (
        joined.filter("home_form IS NULL AND away_form IS NULL").count()
        == data.schedules.count()
    )


def test_form_is_written_without_extra_shuffle(data, tmp_path, monkeypatch):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    stored = store_form(data.team_stats, str(tmp_path))
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert len(stored.rows.inputFiles()) == stored.n_buckets
    means = stored.rows.withColumn(FORM_MEANS, means_from_totals(F.col(FORM_MEANS)))
    assert_rows_equal(
        means, collect_rows(rolling_features(data.team_stats)), tolerance=0
    )


def test_form_bucketed_by_team_week_is_rewritten(data, tmp_path):
    bucketed.write_bucketed(
        rolling_features(data.team_stats),
        str(tmp_path),
        TEAM_WEEK_KEYS,
        4,
        basis="same",
    )
    assert_bucketed_join(
        data.schedules.select(*GAME_KEYS),
        store_form(data.team_stats, str(tmp_path), "same"),
        data,
    )
