"""Compare logistic regression fits with a dense Newton solver, which converges to the same unique minimum."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from formcast.functions import numbers
from formcast.models.linear import LinearModel
from formcast.models.logistic import MAX_NEWTON_FEATURES, fit_logistic
from formcast.packing import FEATURES_COL, alias_packed
from formcast.plans.training import jobs
from tests.brute_force import (
    log_loss_and_brier,
    logistic_probs,
    fit_logistic_newton,
    sigmoid,
    load_training_games,
)
from tests.league import read_rows, write_rows
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_definition,
    sample_data_dir,
    table,
)

FIT_TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def matrix(league):
    return load_training_games(league)


@pytest.fixture(scope="module")
def scores(league):
    columns, rows = run_definition("live_game_scores", league)
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize("tables", ["flawed", "barely more games than features"])
def test_probabilities_match_reference_solver(spark, league, tables):
    data_dir = league if tables == "flawed" else sample_data_dir("sf0.001")
    games, features = load_training_games(data_dir)
    expected = games.assign(
        p_home=logistic_probs(features, games.home_win, games.split == "train")
    )
    assert_rows_equal(
        jobs.fit_logistic(spark, data_dir),
        expected.itertuples(index=False),
        FIT_TOLERANCE,
    )


def test_fit_with_many_collinear_features_matches_reference_solver(spark):
    rng = np.random.default_rng(1)
    n_games = 300
    n_features = 5_000
    values = np.repeat(rng.normal(size=(n_games, n_features // 4)), 4, axis=1)
    values = (values + 0.2 * rng.normal(size=values.shape)) * rng.uniform(
        0.01, 100, n_features
    )
    values[:, -1] = 1.0
    labels = (rng.random(n_games) < sigmoid(values[:, 0])).astype(int)
    names = [f"f{n}" for n in range(n_features)]
    df = table(
        spark,
        "number int, home_win int, values array<double>",
        zip(range(n_games), labels, values),
    )
    games = df.select(
        "number", "home_win", alias_packed(F.col("values"), FEATURES_COL, names)
    ).repartition(2)
    assert n_features > MAX_NEWTON_FEATURES
    model = fit_logistic(games)

    # The optimal weights lie in the row space of the feature matrix, so an SVD gives a smaller, equivalent problem.
    scales = np.append(values[:, :-1].std(axis=0), 1.0)
    u, singular_values, vt = np.linalg.svd(values / scales, full_matrices=False)
    *reduced_weights, intercept = fit_logistic_newton(u * singular_values, labels)
    assert [model.weights[name] for name in names] * scales == pytest.approx(
        reduced_weights @ vt, abs=FIT_TOLERANCE
    )
    expected = enumerate(
        sigmoid(u * singular_values @ reduced_weights + intercept).tolist()
    )
    assert_rows_equal(
        model.predict(games, "prob").select("number", "prob"), expected, FIT_TOLERANCE
    )


def test_wide_model_batch_scoring_exactly_matches_column_expression(spark):
    rng = np.random.default_rng(1)
    names = [f"f{n}" for n in range(287)]
    model = LinearModel(
        0.25, dict(zip(names[1:], (rng.normal(size=286) / 10).tolist()))
    )
    values = rng.normal(size=(40, len(names))).tolist()
    values += [
        None,
        [],
        values[0][1:],
        *[[*values[0][1:], invalid] for invalid in (None, np.nan, np.inf)],
    ]
    df = spark.createDataFrame([(vector,) for vector in values], "values array<double>")
    scored = model.predict(
        df.select(alias_packed(F.col("values"), FEATURES_COL, names)), "prob"
    )
    assert "zip_with" not in get_physical_plan(scored)
    probs, expected = zip(
        *collect_rows(
            scored.select(
                "prob", numbers.sigmoid(model.log_odds(names)).alias("expected")
            )
        )
    )
    assert len(probs) == len(values) and repr(probs) == repr(expected)


def test_walk_forward_backtest(spark, league, matrix):
    games, features = matrix
    expected = []
    for season in sorted(set(games.season))[1:]:
        is_train = games.season < season
        is_test = games.season == season
        labels = games.home_win[is_test]
        probs = logistic_probs(features, games.home_win, is_train)[is_test]
        baseline_brier = np.mean((labels - games.home_win[is_train].mean()) ** 2)
        expected.append(
            (
                season,
                is_train.sum(),
                is_test.sum(),
                *log_loss_and_brier(labels, probs),
                baseline_brier,
            )
        )
    assert_rows_equal(
        jobs.walk_forward_backtest(spark, league), expected, FIT_TOLERANCE
    )


def test_tune_logistic_penalty(spark, league, matrix):
    games, features = matrix
    is_train = games.split == "train"
    labels = games.home_win
    rows = []
    for penalty in (1, 10, 100, 1000):
        probs = logistic_probs(features, labels, is_train, penalty)
        train_loss, _ = log_loss_and_brier(labels[is_train], probs[is_train])
        rows.append(
            (
                penalty,
                train_loss,
                *log_loss_and_brier(labels[~is_train], probs[~is_train]),
            )
        )
    min_loss = min(row[2] for row in rows)
    assert_rows_equal(
        jobs.tune_logistic_penalty(spark, league),
        [(*row, row[2] == min_loss) for row in rows],
        FIT_TOLERANCE,
    )


def test_feature_group_ablation(spark, league, matrix):
    games, features = matrix
    drop_patterns = {
        "none": "$",
        "w3": "w3_",
        "w8": "w8_",
        "s": "s_",
        "form": "w3_|w8_|s_",
    }
    drop_patterns |= {
        "context": "rest_diff|div_game|home_field",
        "market": "spread_line_home|market_prob_diff",
    }
    is_train, expected = games.split == "train", []
    for group, pattern in drop_patterns.items():
        subset = features.loc[:, ~features.columns.str.match(pattern)]
        probs = logistic_probs(subset, games.home_win, is_train)
        expected.append(
            (
                group,
                len(subset.columns),
                *log_loss_and_brier(games.home_win[~is_train], probs[~is_train]),
            )
        )
    assert_rows_equal(
        jobs.feature_group_ablation(spark, league), expected, FIT_TOLERANCE
    )


def test_fit_calibrator(spark, league, scores):
    train = scores[scores.season < 2025]
    val = scores[scores.season == 2025]
    slope, intercept = fit_logistic_newton(train.p_raw, train.home_win)
    losses = log_loss_and_brier(val.home_win, sigmoid(slope * val.p_raw + intercept))
    assert_rows_equal(
        jobs.fit_calibrator(spark, league),
        [(len(train), len(val), slope, intercept, *losses)],
        FIT_TOLERANCE,
    )


def test_fits_one_calibrator_per_league(spark, league, scores):
    expected = [
        (
            name,
            len(games),
            games.home_win.sum(),
            *fit_logistic_newton(games.p_raw, games.home_win),
        )
        for name, games in scores[scores.season < 2025].groupby("league")
    ]
    assert_rows_equal(jobs.league_calibrators(spark, league), expected, FIT_TOLERANCE)


def test_fitting_requires_both_labels(spark, league, tmp_path):
    for name in ("team_stats", "model_terms", "bundle_features"):
        write_rows(tmp_path / f"{name}.parquet", read_rows(league, name))
    game = {
        **read_rows(league, "schedules")[0],
        "game_type": "REG",
        "home_score": 9.0,
        "away_score": 0.0,
    }
    write_rows(
        tmp_path / "schedules.parquet",
        [{**game, "season": season} for season in (2023, 2024, 2025)],
    )
    for job in (jobs.fit_logistic, jobs.fit_forest):
        with pytest.raises(ValueError, match="both labels"):
            job(spark, str(tmp_path))
    assert_rows_equal(
        jobs.fit_calibrator(spark, str(tmp_path)), [(2, 1, None, None, None, None)]
    )
    assert_rows_equal(jobs.walk_forward_backtest(spark, str(tmp_path)), [])
