"""Logistic fits share a few passes over the materialized training data without caching or checkpointing it."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from formcast.models.logistic import fit_logistic
from formcast.packing import pack_columns
from formcast.session import materialize
from tests.brute_force import fit_logistic_newton
from tests.support import collect_rows, table

FEATURE_NAMES = [
    "w3_yards_diff",
    "w8_yards_diff",
    "s_yards_diff",
    "rest_diff",
    "market_prob_diff",
]
MAX_EXPECTED_PASSES = 8


@pytest.fixture(scope="module")
def games(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(400, len(FEATURE_NAMES))).tolist()
    rows = [
        (2022 + n % 4, int(vector[0] + rng.logistic() > 0), *vector)
        for n, vector in enumerate(values)
    ]
    games = table(
        spark,
        ", ".join(
            ["season int, home_win int", *[f"{name} double" for name in FEATURE_NAMES]]
        ),
        rows,
    )
    return materialize(
        pack_columns(games, FEATURE_NAMES)
        .withColumn("split", F.expr("if(season < 2025, 'train', 'val')"))
        .coalesce(2)
    )


@pytest.fixture
def passes(games, monkeypatch):
    calls, map_in_arrow = [], type(games).mapInArrow
    monkeypatch.setattr(
        type(games), "mapInArrow", lambda *args: calls.append(1) or map_in_arrow(*args)
    )
    for name in ("persist", "cache", "checkpoint"):
        monkeypatch.setattr(
            type(games), name, lambda *_: pytest.fail("the games were copied")
        )
    return calls


def test_single_fit_converges_in_few_passes_without_copying_input(games, passes):
    model = fit_logistic(games, scales=dict.fromkeys(FEATURE_NAMES, 1.0))
    values, labels = map(
        np.array, zip(*collect_rows(games.select("features", "home_win")))
    )
    assert [*model.weights.values(), model.intercept] == pytest.approx(
        fit_logistic_newton(values, labels), abs=1e-9
    )
    assert 0 < len(passes) <= MAX_EXPECTED_PASSES
    with pytest.raises(ValueError, match="0 of the 0 training games"):
        fit_logistic(games.filter(F.lit(False)))
