"""Tests for calibration on out-of-fold scores, using hand-computed folds and curves."""

from dataclasses import replace

import numpy as np
import pytest
from formcast.operators.splits import assign_folds
from formcast.plans.inputs import InputTables
from formcast.session import materialize
from tests.brute_force import sigmoid
from tests.support import assert_rows_equal, table


@pytest.fixture(scope="module")
def matrix(spark, league):
    return materialize(InputTables(spark, league).split_matrix())


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("cross_fitted"))


@pytest.mark.parametrize("n_games", [0, 2, 7])
def test_folds_are_balanced_and_contiguous_in_key_order(spark, many_slices, n_games):
    keys = [(2021 + i // 4, 1, "aZé𝔸"[i % 4], "") for i in range(n_games)]
    games = table(
        spark, "season int, week int, home_team string, away_team string", keys
    )
    expected = [(*key, 3 * i // n_games) for i, key in enumerate(sorted(keys))]
    assert_rows_equal(games.withColumn("fold", assign_folds(games, 3)), expected)
