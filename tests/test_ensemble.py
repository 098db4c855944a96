"""Ensemble tests. Tree models have no exact reference, so they are checked on holdout accuracy and invariants."""

import json
import shutil

import numpy as np
import pytest

from formcast.models import store
from formcast.plans.forecasts.jobs import (
    bracket_picks,
    explain_matchups,
    forecast_brackets,
)
from formcast.plans.inputs import InputTables
from formcast.session import materialize
from tests.brute_force import SIMPLE_BUNDLE, load_training_games


@pytest.fixture(scope="module")
def matrix(spark, league):
    return materialize(InputTables(spark, league).split_matrix())


@pytest.fixture(scope="module")
def base_brier(league):
    games, _ = load_training_games(league)
    return np.mean(
        (
            games.home_win[games.split == "val"]
            - games.home_win[games.split == "train"].mean()
        )
        ** 2
    )


def test_bundle_round_trips_and_incomplete_bundle_error_lists_found_keys(
    spark, league, tmp_path
):
    inputs = InputTables(spark, league)
    for bundle in (inputs.bundle("live"), SIMPLE_BUNDLE):
        store.save_model_bundle(spark, bundle, str(tmp_path))
        assert store.load_model_bundle(spark, str(tmp_path)) == bundle

    manifest = json.loads((tmp_path / "bundle.json").read_text())
    del manifest["calibrator"]
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "bundle.json").write_text(json.dumps(manifest))
    expected_keys = {
        f"{tmp_path}/broken": "models, feature_cols",
        "uncalibrated": "models, feature_cols",
        "featureless": "models, calibrator",
        "unheard of": "nothing",
    }
    for name, keys in expected_keys.items():
        with pytest.raises(KeyError, match=f"found: {keys}"):
            inputs.bundle(name)
