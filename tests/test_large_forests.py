"""Tests for random forests trained branch by branch, using an exhaustive split search as the reference."""

import math
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast import tree_kernels
from formcast.packing import pack_columns
from formcast.schema import GAME_KEYS
from formcast.session import materialize

FEATURE_NAMES = ["edge", "lumpy", "constant", *[f"noise_{i}" for i in range(4)]]


def make_games(spark, n_games):
    def hash_noise(salt):
        return F.xxhash64("id", F.lit(salt)) / 2.0**63

    keys = dict(
        zip(GAME_KEYS, (F.lit(2025), F.lit(1), F.col("id").cast("string"), F.lit("Z")))
    )
    features = {name: hash_noise(name) for name in FEATURE_NAMES} | {
        "lumpy": F.round(hash_noise("lumpy")),
        "constant": F.lit(1.0),
    }
    label = (features["edge"] + features["lumpy"] / 2 > hash_noise("luck")).cast("int")
    df = spark.range(n_games, numPartitions=3).withColumns(
        keys | features | {"home_win": label}
    )
    return materialize(pack_columns(df, FEATURE_NAMES))


@pytest.fixture(scope="module")
def games(spark):
    return make_games(spark, 3000)


def test_bootstrap_and_feature_sampling_are_unbiased_and_bins_are_balanced():
    counts = tree_kernels.compute_bootstrap_counts(
        np.arange(100_000), tree_kernels.derive_tree_seed(42, 0)
    )
    assert (counts.mean(), counts.var(), np.mean(counts == 0)) == pytest.approx(
        (1, 1, 1 / math.e), abs=0.02
    )
    feature_ids = tree_kernels.SplitParams(287, math.inf, 2).tried_slots(
        {"lot": np.arange(50_000, dtype=np.uint64)}
    )
    assert feature_ids.shape == (50_000, 17) and np.diff(np.sort(feature_ids)).all()
    assert np.bincount(feature_ids.ravel()) == pytest.approx(
        [feature_ids.size / 287] * 287, rel=0.1
    )
    assert tree_kernels.bin_edges(np.array([0.0] * 999 + [1.0, 3.0])) == [0.5, 2.0]
    assert tree_kernels.bin_edges(np.arange(320.0)) == [
        10 * n - 0.5 for n in range(1, 32)
    ]
