"""Tests that sketch and bootstrap estimates are within their stated error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from formcast.catalog import JOBS
from formcast.operators import feature_stats
from formcast.packing import pack_columns
from tests.brute_force import load_training_games
from tests.league import read_rows
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_definition,
)


def distribution_distance(left, right):
    left, right = np.sort(np.round(left, 9)), np.sort(np.round(right, 9))
    points = np.concatenate([left, right])
    cdfs = [
        np.searchsorted(values, points, side="right") / len(values)
        for values in (left, right)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())


def check_profile(profile, games, features):
    rows = collect_rows(profile)
    assert len(rows) == games.season.nunique() * len(features.columns)
    for season, name, n_games, min_value, *quartiles, max_value, zero_share in rows:
        values = features[name][games.season == season]
        exact = (len(values), min(values), max(values), np.mean(values == 0))
        assert_rows_equal([(n_games, min_value, max_value, zero_share)], [exact])
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < quartile).sum() <= (fraction + 0.001) * n_games + 1
            assert (values <= quartile).sum() >= (fraction - 0.001) * n_games - 1


def check_drift(drift, games, features):
    train = features[games.split == "train"]
    val = features[games.split == "val"]
    rows = collect_rows(drift)
    assert_rows_equal(
        [row[:2] for row in rows],
        [(name, distribution_distance(train[name], val[name])) for name in features],
        0.005,
    )
    zero_shares = [
        (name, np.mean(train[name] == 0), np.mean(val[name] == 0)) for name in features
    ]
    assert_rows_equal([(name, *shares) for name, _, *shares in rows], zero_shares)


def test_profile_and_drift_on_dirty_league_data(spark, league):
    games, features = load_training_games(league)
    check_profile(JOBS["approx_feature_profile"](spark, league), games, features)
    check_drift(JOBS["feature_drift"](spark, league), games, features)


def test_profile_and_drift_beyond_sketch_capacity(spark):
    is_val = F.col("id") % 4 == 0
    columns = {
        "shifted": F.randn(1) + is_val.cast("int") / 10,
        "lumpy": F.floor(F.rand(2) * F.when(is_val, 4).otherwise(3)),
    }
    df = spark.range(200_000).withColumns(
        {
            "season": F.lit(2025),
            "split": F.when(is_val, "val").otherwise("train"),
            **columns,
        }
    )
    games = df.toArrow().to_pandas()
    matrix = pack_columns(df, list(columns))
    check_profile(feature_stats.feature_profile(matrix), games, games[list(columns)])
    check_drift(feature_stats.feature_drift(matrix), games, games[list(columns)])
    val_only_drift = feature_stats.feature_drift(matrix.where(is_val)).select(
        "feature", "distance", "train_zero_share"
    )
    assert_rows_equal(val_only_drift, [(name, None, None) for name in columns])


def test_approx_matchup_demand_is_within_tolerance(spark, league):
    matchups_by_week = defaultdict(set)
    for request in read_rows(league, "matchups"):
        day = request["requested_at"].date()
        matchup = (request["home_team"], request["away_team"])
        if None not in matchup:
            matchups_by_week[day - timedelta(days=day.weekday())].add(matchup)
    rows = collect_rows(JOBS["approx_matchup_demand"](spark, league))
    assert sorted(row[0] for row in rows) == sorted(matchups_by_week)
    for week_start, *estimates in rows:
        cumulative = set().union(
            *[
                matchups
                for week, matchups in matchups_by_week.items()
                if week <= week_start
            ]
        )
        exact = (
            len(matchups_by_week[week_start]),
            len(set().union(*matchups_by_week[week_start])),
            len(cumulative),
        )
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimates, exact)
        )


def test_brier_intervals_match_normal_approximation_and_are_reproducible(spark, league):
    columns, rows = run_definition("score_past_games", league)
    games = pd.DataFrame(rows, columns=columns)
    intervals = collect_rows(JOBS["brier_confidence_intervals"](spark, league))
    assert len(intervals) == games.season.nunique()
    for season, n_games, brier, low, high in intervals:
        losses = ((games.p_home - games.home_win) ** 2)[games.season == season]
        std_error = losses.std(ddof=0) / np.sqrt(n_games)
        assert_rows_equal([(n_games, brier)], [(len(losses), losses.mean())])
        assert abs(low - (brier - 1.96 * std_error)) < std_error / 2
        assert abs(high - (brier + 1.96 * std_error)) < std_error / 2
    assert_rows_equal(
        JOBS["brier_confidence_intervals"](spark, league), intervals, tolerance=1e-12
    )


def get_plan_below_coalesce(spark, monkeypatch, summary_fn):
    plans, materialize = [], feature_stats.materialize
    monkeypatch.setattr(
        feature_stats,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    input_df = spark.range(100).selectExpr(
        "id % 2 AS season", "'train' AS split", "id AS edge"
    )
    games = pack_columns(input_df, ["edge"]).repartition("season")
    summary_fn(games.mapInArrow(lambda batches: batches, games.schema))
    return plans[-1].partition("Coalesce")[2]


def test_profile_plan_scans_without_shuffle_below_coalesce(spark, monkeypatch):
    subplan = get_plan_below_coalesce(spark, monkeypatch, feature_stats.feature_profile)
    assert "Scan" in subplan and "Exchange" not in subplan


def test_drift_plan_scans_without_shuffle_below_coalesce(spark, monkeypatch):
    subplan = get_plan_below_coalesce(spark, monkeypatch, feature_stats.feature_drift)
    assert "Scan" in subplan and "Exchange" not in subplan
