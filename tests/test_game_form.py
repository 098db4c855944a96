"""Tests that computing form on games grouped by team and season exactly matches joining to a form table."""

import math

import pytest
from pyspark.sql import functions as F

from formcast import kernels
from formcast.catalog import JOBS
from formcast.operators import form, lookup
from formcast.operators.game_form import with_form_differences
from formcast.operators.training_set import FORM_DIFFS, add_team_form, add_form_diffs
from formcast.packing import get_packed_names
from formcast.plans.inputs import InputTables
from formcast.session import materialize
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    get_shuffled_columns,
    table,
)

GAMES_SCHEMA = "season int, week int, home_team string, away_team string"
STATS_SCHEMA = "season bigint, week bigint, team string, yards double, punts int"
SAMPLE_STATS = [
    *[(2025, week, "A", 100.1 * week, None) for week in (1, 2, 2, 4)],
    *[
        (2025, week, "B", math.inf if week == 1 else 7.0, week)
        for week in (None, 1, 2, 3, 4)
    ],
    *[
        (season, week, team, 1.0, 1)
        for season, team in ((None, "A"), (None, "B"), (2025, None))
        for week in (1, 2)
    ],
]
SAMPLE_GAMES = [
    *[
        (2025, week, *teams)
        for week in (None, 1, 2, 3, 4)
        for teams in ("AB", "BA", "AA", "AZ", (None, "B"))
    ],
    (None, 2, "A", "B"),
    (2024, 2, "A", "B"),
]


def reference_form_diffs(games, stats):
    joined_df = add_form_diffs(add_team_form(games, form.rolling_features(stats)))
    return collect_rows(joined_df.select(*games.columns, FORM_DIFFS))


@pytest.mark.parametrize(
    ("games", "stats"),
    [(SAMPLE_GAMES, SAMPLE_STATS), (SAMPLE_GAMES, []), ([], SAMPLE_STATS)],
)
def test_edge_case_rows_match_join_across_batch_boundaries(
    spark, configure, monkeypatch, games, stats
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(kernels, "GAMES_AT_A_TIME", 2)
    games = table(spark, GAMES_SCHEMA, games)
    stats = table(spark, STATS_SCHEMA, stats)
    assert_rows_equal(
        with_form_differences(games, stats, FORM_DIFFS),
        reference_form_diffs(games, stats),
        tolerance=0,
    )


def test_skewed_home_team_is_split_into_small_groups(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 100)
    games = materialize(
        table(
            spark,
            GAMES_SCHEMA,
            [(2025, 4, "A", team) for team in ["B", *map(str, range(3000))]],
        )
    )
    stats = table(spark, STATS_SCHEMA, SAMPLE_STATS)
    inputs = []
    map_in_arrow = type(games).mapInArrow
    monkeypatch.setattr(
        type(games),
        "mapInArrow",
        lambda df, *args: inputs.append(df) or map_in_arrow(df, *args),
    )
    assert_rows_equal(
        with_form_differences(games, stats, FORM_DIFFS),
        reference_form_diffs(games, stats),
        tolerance=0,
    )
    assert inputs[0].agg(F.max(F.size("games"))).first()[0] < 150


def test_holdout_season_filter_is_pushed_down(spark, league, monkeypatch, configure):
    monkeypatch.setattr(form, "MAX_WINDOW_COLUMNS", 0)
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(InputTables(spark, league).train_matrix())
    assert plan.count("LessThan(season,2025)") == plan.count("PushedFilters") >= 3


@pytest.fixture
def kernel_inputs(spark, monkeypatch):
    inputs, dataframe_cls = [], type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, *args: inputs.append(df) or map_in_arrow(df, *args),
    )
    return inputs


def test_count_metric_shuffle_payload_is_smaller_than_float64_means(
    spark, kernel_inputs
):
    stats = table(
        spark,
        STATS_SCHEMA,
        [
            (2025, week, team, 30.0 * week, week % 5)
            for week in range(16)
            for team in "AB"
        ],
    )
    games = table(
        spark,
        GAMES_SCHEMA,
        [(2025, week, *("AB" if week % 2 else "BA")) for week in range(16)],
    )
    with_form_differences(games, stats, FORM_DIFFS)
    n_bytes = sum(
        len(value)
        for row in collect_rows(kernel_inputs[1])
        for value in row
        if isinstance(value, bytes)
    )
    assert n_bytes < 16 * 2 * 8 * len(form.form_names(stats)) / 3


def test_downcasting_is_lossless_at_type_boundaries(spark):
    edge_cases = [
        255.0,
        -0.0,
        255.01,
        254.0,
        256.0,
        -1.0,
        2049.0,
        65520.0,
        0.1,
        5e-324,
        math.nan,
        1e308,
        1e308,
        -1e308,
        1.0,
    ]
    rows = [(2025, week, "A", value, 85) for week, value in enumerate(edge_cases)]
    stats = table(
        spark,
        STATS_SCHEMA,
        rows + [(2025, week, "B", 0.0, 0) for week in range(len(edge_cases))],
    )
    games = table(
        spark,
        GAMES_SCHEMA,
        [
            (2025, week, *teams)
            for week in range(len(edge_cases))
            for teams in ("AB", "BA")
        ],
    )
    assert_rows_equal(
        with_form_differences(games, stats, FORM_DIFFS),
        reference_form_diffs(games, stats),
        tolerance=0,
    )


def test_skewed_away_team_is_spread_across_partitions(spark, monkeypatch, many_slices):
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 20)
    games = materialize(
        table(spark, GAMES_SCHEMA, [(2025, 4, str(i), "A") for i in range(3000)])
    )
    diffs = with_form_differences(
        games, table(spark, STATS_SCHEMA, SAMPLE_STATS), FORM_DIFFS
    )
    partition_sizes = [
        size for _, size in collect_rows(diffs.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600


@pytest.mark.parametrize("only", [None, ["s_yards", "w3_punts"]])
def test_form_computed_per_game_matches_join(spark, configure, monkeypatch, only):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    games = table(spark, GAMES_SCHEMA, SAMPLE_GAMES)
    stats = table(spark, STATS_SCHEMA, SAMPLE_STATS)
    games = games.withColumn("kickoff", F.timestamp_seconds("week"))
    joined_df = add_team_form(games, form.rolling_features(stats, only=only))
    monkeypatch.setattr(form, "MAX_WINDOW_COLUMNS", 0)
    computed_df = add_team_form(games, form.RollingForm(stats, only))
    assert get_packed_names(computed_df, "away_form") == get_packed_names(
        joined_df, "away_form"
    )
    assert_rows_equal(
        computed_df, collect_rows(joined_df.select(*computed_df.columns)), tolerance=0
    )


def test_evaluate_bundles_does_not_shuffle_form_or_unused_columns(
    spark, league, monkeypatch, kernel_inputs
):
    monkeypatch.setattr(form, "MAX_WINDOW_COLUMNS", 0)
    report = JOBS["evaluate_bundles"](spark, league)
    assert not {"home_form", "away_form"} & get_shuffled_columns(report)
    assert "game_notes" not in kernel_inputs[1].schema.simpleString()
    assert_matches_definition(report, "evaluate_bundles", league)


def test_encoded_stats_history_is_smaller_than_float64_values(spark, kernel_inputs):
    stats = table(
        spark,
        STATS_SCHEMA,
        [(2025, week, "A", 30.0 * week, week % 5 or None) for week in range(16)],
    )
    with_form_differences(
        table(spark, GAMES_SCHEMA, [(2025, 9, "A", "A")]), stats, FORM_DIFFS
    )
    ((weeks,),) = collect_rows(kernel_inputs[0].select("history.metric_values"))
    assert len(weeks) == 16
    assert (
        sum(len(encoded) for week in weeks for encoded in week.values())
        < 16 * 2 * 8 / 4
    )


def test_conflicting_rows_for_same_week_are_ordered_by_value(spark):
    conflicts = [
        (2025, week, "A", yards, 1)
        for week in (None, 2)
        for yards in (3.0, None, -7.0, 900.0, 300.5, 0.1)
    ]
    stats = table(
        spark,
        STATS_SCHEMA,
        conflicts
        + [(2025, week, team, 2.0, 1) for week in (0, 1, 3, 4) for team in "AB"],
    )
    games = table(
        spark,
        GAMES_SCHEMA,
        [(2025, week, *teams) for week in (1, 3, 4) for teams in ("AB", "BA")],
    )
    assert_rows_equal(
        with_form_differences(games, stats, FORM_DIFFS),
        reference_form_diffs(games, stats),
        tolerance=0,
    )
