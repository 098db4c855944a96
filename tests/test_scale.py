"""Test query plan and storage properties that only matter at scale."""

import re
import time
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from formcast.operators import lookup
from formcast.operators.form import (
    deduplicate_metrics,
    rolling_features,
    season_histories,
)
from formcast.operators.lookup import Lookup
from formcast.operators.ordering import deduplicate_by_key
from formcast.operators.ratings import elo_ratings, margin_ratings
from formcast.operators.training_set import add_team_form, build_training_set
from formcast.plans.inputs import InputTables
from formcast.schema import TEAM_SEASON_KEYS
from formcast.session import (
    checkpoint_to_parquet,
    materialize,
    materialize_wide,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    sample_data_dir,
    table,
)


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch, configure):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 5)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_key_is_split_across_partitions_without_losing_rows(
    spark, nothing_fits_a_broadcast, many_slices, how
):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 9, F.col("id"))
    )
    lookup_df = spark.range(2000).selectExpr("id as key", "-id as value")
    joined = Lookup(lookup_df).attach(df, ["key"], how)
    assert_rows_equal(joined, collect_rows(df.join(lookup_df, "key", how)))
    assert (
        max(
            size
            for _, size in collect_rows(joined.groupBy(F.spark_partition_id()).count())
        )
        < 400
    )


def test_broadcast_size_estimate_includes_arrays_and_strings(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)
    exprs = ["id", "array_repeat(0d, 282)", "named_struct('text', repeat('x', 2000))"]
    assert [
        Lookup(spark.range(10).selectExpr(f"{expr} as v")).is_small for expr in exprs
    ] == [True, False, False]


def test_skewed_team_week_is_split_without_aqe(spark, configure, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 20)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    )
    games = spark.range(3000).selectExpr(
        "2024 as season", "3 as week", "string(id) as home_team", "'A' as away_team"
    )
    form = table(
        spark,
        "season int, week int, team string, form_means array<double>",
        [(2024, 3, "A", [1.5])],
    )
    joined = add_team_form(materialize(games), form).select(
        F.spark_partition_id(), F.col("away_form")[0]
    )
    partition_ids, means = zip(*collect_rows(joined))
    assert means == (1.5,) * 3000
    assert max(Counter(partition_ids).values()) < 600


@pytest.mark.parametrize("rate", [elo_ratings, margin_ratings])
def test_join_based_ratings_match_single_task_ratings_under_skew(
    spark, nothing_fits_a_broadcast, rate
):
    schema = "season int, week int, game_type string, league string, home_team string, away_team string"
    games = [
        (2024, 1 + n % 2, "REG", "L", "A", f"T{n}", float(n), 7.0) for n in range(20)
    ]
    schedules = table(spark, f"{schema}, home_score double, away_score double", games)
    assert_rows_equal(
        rate(schedules, max_games_per_task=1), collect_rows(rate(schedules))
    )


def test_skewed_team_week_is_split_by_aqe(spark, league, configure):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{name}": "1k" for name in size_settings})
    games = spark.range(20_000).selectExpr(
        "2024 as season", "3 as week", "'A' as home_team", "string(id) as away_team"
    )
    form = rolling_features(InputTables(spark, league).team_stats, only=["s_yards"])
    # Materialize the input so the optimizer cannot constant-fold the join keys.
    joined = add_team_form(materialize(games), form)
    assert len(collect_rows(joined)) == 20_000
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize("only", [None, ["w3_yards"]])
def test_rolling_features_deduplicate_before_single_shuffle(spark, only):
    plan = get_physical_plan(
        rolling_features(
            InputTables(spark, sample_data_dir("sf0.001")).team_stats, only=only
        )
    )
    assert plan.count("Exchange") == 1
    assert "partial_collect_set" in plan


def test_duplicate_keys_are_dropped_before_shuffle(spark):
    plan = get_physical_plan(
        deduplicate_by_key(spark.range(10).selectExpr("id % 2 as key"), ["key"])
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_training_set_computes_form_and_skewed_keys_once_for_home_and_away(spark):
    inputs = InputTables(spark, sample_data_dir("sf0.001"))
    games = build_training_set(inputs.schedules, inputs.team_stats)
    collect_rows(games)
    # One MapInArrow computes home and away form, and the other computes their difference.
    assert get_physical_plan(games).count("MapInArrow") == 2
    assert get_physical_plan(games).count("partial_collect_set") == 1
    assert "SortMergeJoin" not in get_physical_plan(games)
    assert get_physical_plan(games).count("TakeOrderedAndProject") <= 1


def test_scans_push_down_season_filter_and_prune_unused_metrics(
    spark, league, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    inputs = InputTables(spark, league)
    scan = get_physical_plan(
        inputs.snapshot_for(inputs.bundle("live"), 2025)
    ).partition("PushedFilters")[2]
    assert "EqualTo(season,2025)" in scan
    assert "turnovers" in scan
    assert "pass_yards" not in scan
    plan = get_physical_plan(inputs.train_matrix())
    assert plan.count("LessThan(season,2025)") == plan.count("PushedFilters") >= 3


def test_small_change_set_filters_stats_before_shuffle(spark, league):
    changed_keys = Lookup(table(spark, "season int, team string", [(2025, "A")]))
    plan = get_physical_plan(
        changed_keys.keep(
            season_histories(InputTables(spark, league).team_stats), TEAM_SEASON_KEYS
        )
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_size_estimates_do_not_compound_in_a_loop(spark, capsys):
    state = spark.range(100)
    for _ in range(3):
        state = checkpoint_to_parquet(state.join(state, "id"))
    state.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


def test_output_dir_resolves_under_configured_checkpoint_dir(spark, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    get_checkpoint_dir(spark)
    configure({"spark.checkpoint.dir": "hdfs://example/shared/"})
    assert resolve_output_dir(spark, "job").startswith(
        "hdfs://example/shared/formcast/job-"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_wide_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        files = (
            spark._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString(" ")
        )
        return set(re.findall(r"shuffle_\w+\.data", files))

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    df = spark.range(100).repartition(3)
    materialized = materialize_wide(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert_rows_equal(materialized, collect_rows(df))
    assert spark.conf.getAll == initial_conf


def test_metrics_are_deduplicated_without_sorting_input_splits(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    stats = spark.range(60).selectExpr(
        "2025 AS season", "id % 3 AS week", "if(id < 50, 'A', NULL) AS team"
    )
    deduplicated = deduplicate_metrics(stats.withColumn("yards", F.col("week") * 10))
    map_side_plan = get_physical_plan(deduplicated).partition("Exchange")[2]
    assert (
        "MapInArrow" in map_side_plan
        and "Sort" not in map_side_plan
        and "Exchange" not in map_side_plan
    )
    assert_rows_equal(
        deduplicated,
        [
            (2025, week, team, [10.0 * week])
            for week in range(3)
            for team in ("A", None)
        ],
    )
