"""Shallow gradient-boosted trees for large datasets, following MLlib's algorithm at a fraction of the cost.

Each tree level takes one pass, in which Spark sums the per-task residual histograms. Only the smaller of two siblings
needs its histogram computed, since the other's follows by subtraction from the parent's. The training data stays
cached in compact blocks, and only histograms leave the executors.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast import boosting_kernels
from formcast.boosting_kernels import RESIDUAL_UNIT, Tree
from formcast.models.groves import (
    BINNED_BOOSTED,
    FitResult,
    TreeGroup,
    TreeGroupStore,
    unique_folder_name,
)
from formcast.models.large_forests import compute_bin_edges, materialize_keyed_games
from formcast.sources.folders import read_json, write_text
from formcast.tree_kernels import N_BINS, derive_tree_seed

if TYPE_CHECKING:
    from formcast.models.trees import BoostingSettings

# The number of histograms per pass doubles with each level.
MAX_DEPTH = 6
# Cached margins are refreshed after this many trees. In between, each pass applies the newer trees on the fly.
TREES_PER_REFRESH = 25


def fit_tree_group(
    train: DataFrame, n_games: int, settings: BoostingSettings, store: TreeGroupStore
) -> FitResult:
    """Fit boosted trees and save them to the store, unless they are already cached there."""
    if min(settings.n_trees, settings.min_leaf_games) < 1:
        raise ValueError("boosting needs a tree, and a game in each leaf")
    if not (0 < settings.rate <= 1 and 0 < settings.sampled_share <= 1):
        raise ValueError("rate and sampled_share must be above 0 and at most 1")
    spark = train.sparkSession
    edges = compute_bin_edges(train)
    games, digest = materialize_keyed_games(train, n_games, edges)

    def fit_and_save() -> dict:
        rdd = games.coalesce(spark.sparkContext.defaultParallelism).rdd
        trees, gains = _fit_boosted_trees(
            rdd.mapPartitions(boosting_kernels.blocks_of), len(edges), settings
        )
        name = unique_folder_name(BINNED_BOOSTED)
        write_text(
            spark, f"{store.folder}/{name}/bins.json", json.dumps({"edges": edges})
        )
        write_text(
            spark, f"{store.folder}/{name}/trees.json", json.dumps({"trees": trees})
        )
        depths = [
            (node + 1).bit_length()
            for _, cuts, _ in trees
            for node, cut in enumerate(cuts)
            if cut < N_BINS - 1
        ]
        group = TreeGroup(
            BINNED_BOOSTED,
            name,
            len(trees),
            len(trees) + 2 * len(depths),
            max(depths, default=0),
        )
        return {
            "grove": vars(group),
            "importances": (gains / (gains.sum() or 1)).tolist(),
            "gain": float(gains.sum()),
        }

    return store.keep([digest, edges, asdict(settings)], fit_and_save)


def write_votes(
    tree_group: TreeGroup, binned_df: DataFrame, full_vote: int, path: str
) -> None:
    """Score the rows with the tree group and write them to Parquet, replacing `bins` with `votes`."""
    schema = binned_df.drop("bins").withColumn("votes", F.lit(None).cast("long")).schema
    score = partial(
        boosting_kernels.vote_batches,
        trees=_load_trees(tree_group, binned_df),
        full_vote=full_vote,
    )
    binned_df.mapInArrow(score, schema).write.parquet(path)


def log_loss_by_tree_count(tree_group: TreeGroup, binned_df: DataFrame) -> list[float]:
    """Return the mean log loss of the (label, bins) rows after each boosting iteration."""
    compute_losses = partial(
        boosting_kernels.loss_batches, trees=_load_trees(tree_group, binned_df)
    )
    sums = binned_df.mapInArrow(
        compute_losses, "n_trees long, n_games long, loss double"
    )
    return [
        loss
        for _, loss in sorted(
            sums.groupBy("n_trees").agg(F.sum("loss") / F.sum("n_games")).collect()
        )
    ]


def _load_trees(tree_group: TreeGroup, df: DataFrame) -> list[Tree]:
    return read_json(df.sparkSession, f"{tree_group.folder}/trees.json")["trees"]


def _fit_boosted_trees(
    blocks: RDD, n_features: int, settings: BoostingSettings
) -> tuple[list[Tree], np.ndarray]:
    """Return the trees and each feature's squared error reduction. The first tree fits the labels at full weight."""
    trees, gains = [], np.zeros(n_features)
    cached_rdd, n_cached = blocks.persist(StorageLevel.MEMORY_AND_DISK), 0

    def build_histograms(new_tree: Tree, nodes: list[int]) -> np.ndarray:
        kwargs = {
            "lot": tree_seed,
            "share": settings.sampled_share,
            "is_first": not trees,
        }
        kernel = partial(
            boosting_kernels.residual_tally,
            trees=trees[n_cached:],
            begun=new_tree,
            nodes=nodes,
            **kwargs,
        )
        return cached_rdd.map(kernel).reduce(operator.add)[:, :, :n_features]

    try:
        for tree_idx in range(settings.n_trees):
            if tree_idx == n_cached + TREES_PER_REFRESH:
                if n_cached:
                    cached_rdd.unpersist()
                cached_rdd, n_cached = (
                    blocks.map(
                        partial(boosting_kernels.advanced, trees=trees[:tree_idx])
                    ),
                    tree_idx,
                )
                cached_rdd.persist(StorageLevel.MEMORY_AND_DISK)
            tree_seed = int(derive_tree_seed(settings.seed, tree_idx))
            features, cuts, means, split_gains = _grow_tree(
                build_histograms, settings, np.random.default_rng(tree_seed)
            )
            trees.append(
                (features, cuts, (means * (settings.rate if tree_idx else 1)).tolist())
            )
            gains += np.bincount(features, split_gains, n_features)
    finally:
        cached_rdd.unpersist()
        blocks.unpersist()
    return trees, gains


def _grow_tree(
    build_histograms: Callable, settings: BoostingSettings, rng: np.random.Generator
) -> tuple:
    """Grow one tree and return its split feature indices, cut points, mean leaf residuals and split gains.

    A node without a split sends all of its rows to the left child.
    """
    features, cuts, gains, hists, is_active = (
        [],
        [],
        [],
        build_histograms(([], [], []), [0]),
        [True],
    )
    for depth in range(1, settings.depth + 1):
        splits = [
            _find_best_split(hist, settings, rng) if active else (0, N_BINS - 1, 0.0)
            for hist, active in zip(hists, is_active)
        ]
        features, cuts, gains = (
            [*old, *new] for old, new in zip((features, cuts, gains), zip(*splits))
        )
        left_stats = np.array(
            [
                hist[:, feature, : cut + 1].sum(axis=1)
                for hist, (feature, cut, _) in zip(hists, splits)
            ]
        )
        counts, sums = (
            np.stack([left_stats, hists[:, :, 0].sum(axis=2) - left_stats], axis=1)
            .reshape(-1, 2)
            .T
        )
        if depth < settings.depth:
            smaller = 2 * np.arange(len(hists)) + (counts[1::2] < counts[::2])
            smaller_hists = build_histograms((features, cuts, []), smaller.tolist())
            hists = np.concatenate([smaller_hists, hists - smaller_hists])[
                np.argsort([*smaller, *smaller ^ 1])
            ]
            is_active = (counts[1::2] > 0).repeat(2)
    return features, cuts, sums * RESIDUAL_UNIT / np.maximum(counts, 1), gains


def _find_best_split(
    hist: np.ndarray, settings: BoostingSettings, rng: np.random.Generator
) -> tuple[int, int, float]:
    """Return the (feature index, cut point, gain) that most reduces a node's squared error among sampled features."""
    candidates = np.sort(
        rng.permutation(hist.shape[1])[
            : math.ceil(settings.sampled_share * hist.shape[1])
        ]
    )
    n_left, sums = hist[:, candidates].cumsum(axis=2).astype(float)
    n_games, total = n_left[0, -1], sums[0, -1]
    gains = np.square(sums * n_games - total * n_left) / np.maximum(
        n_games * n_left * (n_games - n_left), 1
    )
    gains *= (
        np.minimum(n_left, n_games - n_left) >= settings.min_leaf_games
    ) * RESIDUAL_UNIT**2
    best_idx, cut = divmod(int(gains.argmax()), N_BINS)
    return (
        (int(candidates[best_idx]), cut, gains[best_idx, cut])
        if gains[best_idx, cut] > 0
        else (0, N_BINS - 1, 0.0)
    )
