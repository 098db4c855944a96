import csv
import gzip
import logging
import math

import pytest
from pyspark.sql import functions as F

from formcast.operators.form import team_snapshot
from formcast.operators.market import resolve_moneylines
from formcast.operators.matchups import matchup_features
from formcast.operators.splits import ordered_split, temporal_split
from formcast.operators.training_set import (
    build_training_set,
    build_feature_matrix,
    sanitize_features,
)
from formcast.packing import get_packed_names, unpack
from tests.support import assert_rows_equal, table

GAME_SCHEMA = "season int, week int, home_team string, away_team string"
SCHEDULE_SCHEMA = f"{GAME_SCHEMA}, game_type string, home_score double, away_score double, home_rest int, away_rest int, div_game int"


@pytest.fixture
def stats(spark):
    rows = [
        (2025, week, team, "REG", value)
        for week in (1, 2)
        for team, value in (("A", 12), ("B", None))
    ]
    return table(
        spark,
        "season int, week int, team string, season_type string, home_yards int",
        rows,
    )


@pytest.fixture
def game(spark):
    return table(
        spark, SCHEDULE_SCHEMA, [(2025, 2, "A", "B", "REG", 24.0, 17.0, 9, 7, None)]
    )


def test_labels_only_completed_regular_season_games_and_treats_ties_as_losses(
    spark, stats
):
    results = [
        ("REG", 24, 17),
        ("REG", 20, 20),
        ("REG", 10, 13),
        ("SF", 3, 0),
        ("REG", 3, None),
        ("REG", math.nan, 0),
    ]
    schedules = table(
        spark,
        SCHEDULE_SCHEMA,
        [
            (2025, week, "A", "B", *result, 7, 7, 0)
            for week, result in enumerate(results)
        ],
    )
    assert_rows_equal(
        build_training_set(schedules, stats).select("week", "home_win"),
        [(0, 1), (1, 0), (2, 0)],
    )


def test_missing_betting_lines_and_division_flag_default_to_zero(game, stats):
    features = build_training_set(game, stats).select(
        "rest_diff", "div_game", "spread_line_home", "market_prob_diff"
    )
    assert_rows_equal(features, [(2.0, 0, 0.0, 0.0)])


def test_market_prob_diff_equals_home_probability_when_away_moneyline_is_missing(
    game, stats
):
    aliased = game.withColumn("moneyline_home", F.lit(-150))
    assert_rows_equal(
        build_training_set(aliased, stats).select("market_prob_diff"), [(0.6,)]
    )


def test_first_moneyline_alias_takes_precedence_even_when_null(spark):
    games = table(
        spark,
        "home_moneyline string, home_ml int, away_money_line string",
        [(None, -150, "+130")],
    )
    assert_rows_equal(
        resolve_moneylines(games).select("home_moneyline", "away_moneyline"),
        [(None, 130.0)],
    )


def test_diff_with_null_away_stat_is_zero_in_training_and_home_value_in_serving(
    game, stats
):
    assert_rows_equal(
        unpack(build_training_set(game, stats)).select("w3_home_yards_diff"), [(0.0,)]
    )
    request = game.withColumn("home_field", F.lit(0.5))
    serving_df = matchup_features(
        request,
        team_snapshot(stats, 2025),
        ["rest_diff", "home_field", "w3_home_yards_diff"],
    )
    assert_rows_equal(serving_df.select("features"), [([0.0, 0.5, 12.0],)])


def test_error_lists_missing_required_columns(game, stats):
    with pytest.raises(ValueError, match="away_score, home_rest"):
        build_training_set(game.drop("home_rest", "away_score"), stats)


def test_columns_except_keys_and_label_become_finite_features(spark):
    schema = f"a double, {GAME_SCHEMA}, home_win int, b int, c double, d double"
    training_df = table(
        spark, schema, [(math.nan, 2025, 1, "A", "B", 1, None, -math.inf, 2.5)]
    )
    matrix = build_feature_matrix(training_df)
    assert get_packed_names(matrix) == ["a", "b", "c", "d"]
    assert_rows_equal(matrix, [(2025, 1, "A", "B", 1, [0.0, 0.0, 0.0, 2.5])])
    assert_rows_equal(
        sanitize_features(training_df, ["a", "b"]).select("a", "b", "c"),
        [(0.0, 0.0, -math.inf)],
    )


@pytest.mark.parametrize(("n_games", "n_train"), [(0, 0), (1, 0), (7, 5), (35, 28)])
def test_single_season_is_split_in_key_order(spark, many_slices, n_games, n_train):
    keys = sorted(
        (2025, n % 3, ["b", "B", " B", "Ä"][n % 4], str(n)) for n in range(n_games)
    )
    games = table(spark, GAME_SCHEMA, reversed(keys))
    splits = ["train"] * n_train + ["val"] * (n_games - n_train)
    assert_rows_equal(
        ordered_split(games),
        [
            (*key, row_number, split)
            for row_number, (key, split) in enumerate(zip(keys, splits), start=1)
        ],
    )
    assert_rows_equal(
        temporal_split(games), [(*key, split) for key, split in zip(keys, splits)]
    )
