"""Naive reference implementations for library results that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.models.bundle import Bundle
from formcast.models.linear import Calibrator, LinearModel
from formcast.operators.form import FORM_MEANS
from formcast.packing import alias_packed
from tests.support import run_definition, table

SIMPLE_FORM = ["w3_yards", "w8_yards", "s_yards"]
SIMPLE_BUNDLE = Bundle(
    {
        "first": LinearModel(0.2, {"w3_yards_diff": 0.01}),
        "second": LinearModel(0.1, {"w8_yards_diff": 0.008, "s_turnovers_diff": -0.1}),
        "third": LinearModel(0.0, {"s_yards_diff": 0.012, "home_field": 0.25}),
    },
    Calibrator(slope=4.0, intercept=-2.0),
    [
        "w3_yards_diff",
        "w8_yards_diff",
        "s_yards_diff",
        "s_turnovers_diff",
        "home_field",
    ],
)


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def make_simple_snapshot(
    spark: SparkSession, means_by_team: Mapping[str, list[float]]
) -> DataFrame:
    """Build a snapshot from each team's three yardage means."""
    df = table(spark, "team string, means array<double>", means_by_team.items())
    return df.select("team", alias_packed(F.col("means"), FORM_MEANS, SIMPLE_FORM))


def simple_win_probability(
    home_means: list[float], away_means: list[float], home_field: float
) -> float:
    """Return the home win probability that `SIMPLE_BUNDLE` predicts from two teams' yardage means."""
    w3_diff, w8_diff, season_diff = np.subtract(home_means, away_means)
    raw_prob = np.mean(
        sigmoid(
            np.array(
                [
                    0.2 + 0.01 * w3_diff,
                    0.1 + 0.008 * w8_diff,
                    0.012 * season_diff + 0.25 * home_field,
                ]
            )
        )
    )
    return float(sigmoid(4 * raw_prob - 2))


def load_training_games(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load the training games from the SQL definitions as two DataFrames: keys, split and label; and features."""
    columns, rows = run_definition("split_feature_values", data_dir)
    keys = ["season", "week", "home_team", "away_team", "split", "home_win"]
    features = pd.DataFrame(rows, columns=columns).pivot(
        index=keys, columns="feature", values="value"
    )
    return features.index.to_frame(index=False), features.reset_index(drop=True)


def fit_logistic_newton(features, labels, penalty: float = 1.0) -> np.ndarray:
    """Minimise summed log loss plus an L2 weight penalty by Newton's method. Return the weights, then the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.append(np.full(design.shape[1] - 1, penalty), 0.0)
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        prob = sigmoid(design @ weights)
        hessian = (design.T * (prob * (1 - prob))) @ design + np.diag(ridge)
        weights -= np.linalg.solve(
            hessian, design.T @ (prob - np.asarray(labels)) + ridge * weights
        )
    return weights


def logistic_probs(
    features: pd.DataFrame,
    labels: pd.Series,
    train_mask: pd.Series,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression on the scaled `train_mask` rows and return the predicted probability for every game."""
    scaled = features / features[train_mask].std(ddof=0).where(
        features[train_mask].nunique() > 1, 1.0
    )
    weights = fit_logistic_newton(scaled[train_mask], labels[train_mask], penalty)
    return sigmoid(scaled.to_numpy() @ weights[:-1] + weights[-1])


def log_loss_and_brier(labels, probs) -> tuple[float, float]:
    pairs = list(zip(labels, probs))
    log_loss = np.mean(
        [-math.log(max(prob if label else 1 - prob, 1e-15)) for label, prob in pairs]
    )
    return float(log_loss), float(
        np.mean([(prob - label) ** 2 for label, prob in pairs])
    )
