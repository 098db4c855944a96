"""Random forests for large datasets, with subtrees grown locally within tasks.

A fully grown tree has a node for every few games, and MLlib has every task send a histogram for every node, so network
traffic is quadratic in the number of games. Here only the few large nodes in a tree's top levels are split using
histograms aggregated across tasks. Spark then groups each tree's bootstrap sample by the leaves of those levels, and
each group is small enough for one task to grow the whole subtree. Both phases use the same rules for bootstrapping,
binning, feature subsampling and split selection.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast import tree_kernels
from formcast.models.groves import (
    BINNED,
    NODE_BUDGET,
    FitResult,
    TreeGroup,
    TreeGroupStore,
    unique_folder_name,
)
from formcast.packing import FEATURES_COL
from formcast.schema import GAME_KEYS, LABEL_COL
from formcast.session import (
    materialize,
    materialize_with_aggregates,
    run_concurrently,
    shuffles_released,
)
from formcast.sources.folders import read_json, write_text
from formcast.tree_kernels import NODE_DTYPE, SplitParams

# Nodes with more sampled games than this are split using aggregated histograms; smaller ones within a single task.
GAMES_PER_SUBTREE = 150_000
# Maximum combined bootstrap sample size of a tree group, unless it has only one tree. Bounds shuffle and model size.
GAMES_PER_TREE_GROUP = 8_000_000
# As in MLlib, bin edges are quantiles of a sample of about this many games. All games are then binned and trained on.
BINNING_SAMPLE_SIZE = 10_000
# Each node's histogram takes about 9 kB of memory per task.
NODES_PER_PASS = 4096

# Each tree group keeps its shuffle files on disk while training, so concurrency is limited across fits.
_TREE_GROUP_SEMAPHORE = threading.BoundedSemaphore(2)
_TREES_SCHEMA = "tree long, n_nodes long, depth long, gains array<double>, nodes binary"

BinEdges = list[list[float]]


def fit_tree_groups(
    train: DataFrame,
    n_games: int,
    n_trees: int,
    params: SplitParams,
    seed: int,
    store: TreeGroupStore,
) -> list[FitResult]:
    """Fit and store a forest's tree groups, reusing cached ones. A smaller forest is a prefix of a larger one."""
    edges = compute_bin_edges(train)
    games, digest = materialize_keyed_games(train, n_games, edges)
    group_size = max(1, GAMES_PER_TREE_GROUP // n_games)
    tree_ranges = [
        range(start, min(start + group_size, n_trees))
        for start in range(0, n_trees, group_size)
    ]
    cache_keys = {
        trees: [digest, edges, params, seed, trees.start, trees.stop]
        for trees in tree_ranges
    }
    missing_trees = [
        tree
        for trees in tree_ranges
        if not store.has(cache_keys[trees])
        for tree in trees
    ]
    tops = _grow_top_levels(games, missing_trees, params, seed)

    def fit_group(trees: range) -> FitResult:
        return store.keep(
            cache_keys[trees],
            lambda: _grow_tree_group(
                games, {n: tops[n] for n in trees}, params, edges, store
            ),
        )

    return run_concurrently(
        train.sparkSession, [partial(fit_group, trees) for trees in tree_ranges]
    )


def bin_features(tree_group: TreeGroup, games: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` and convert `features` to `bins` using the bin edges of the tree group's forest."""
    return _apply_bin_edges(
        games.select(*keep_cols, FEATURES_COL),
        read_json(games.sparkSession, f"{tree_group.folder}/bins.json")["edges"],
    )


def write_votes(
    tree_group: TreeGroup, binned_df: DataFrame, full_vote: int, path: str
) -> None:
    """Score the rows with the tree group and write them to Parquet, replacing `bins` with `votes`."""
    spark = binned_df.sparkSession
    schema = binned_df.drop("bins").withColumn("votes", F.lit(None).cast("long")).schema
    score = partial(tree_kernels.vote_batches, full_vote=full_vote)
    with NODE_BUDGET.holding(tree_group.n_nodes):
        trees_df = spark.read.schema(_TREES_SCHEMA).parquet(
            f"{tree_group.folder}/trees"
        )
        broadcast_trees = spark.sparkContext.broadcast(
            [row.nodes for row in trees_df.select("nodes").collect()]
        )
        try:
            binned_df.mapInArrow(
                lambda batches: score(batches, broadcast_trees.value), schema
            ).write.parquet(path)
        finally:
            broadcast_trees.destroy()


def compute_bin_edges(train: DataFrame) -> BinEdges:
    """Compute each feature's bin edges from a deterministic sample: the games with the lowest key hashes."""
    hashed_df = train.select(F.xxhash64(*GAME_KEYS).alias("lot"), FEATURES_COL)
    (max_hash,) = (
        hashed_df.select("lot")
        .orderBy("lot")
        .limit(BINNING_SAMPLE_SIZE)
        .agg(F.max("lot"))
        .first()
    )
    sample = (
        hashed_df.filter(F.col("lot") <= max_hash)
        .orderBy("lot", FEATURES_COL)
        .limit(BINNING_SAMPLE_SIZE)
        .toArrow()
    )
    values = (
        sample[FEATURES_COL]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(sample.num_rows, -1)
    )
    return [tree_kernels.bin_edges(column[np.isfinite(column)]) for column in values.T]


def _apply_bin_edges(df: DataFrame, edges: BinEdges) -> DataFrame:
    schema = df.drop(FEATURES_COL).withColumn("bins", F.lit(None).cast("binary")).schema
    return df.mapInArrow(partial(tree_kernels.binned_batches, edges=edges), schema)


def materialize_keyed_games(
    train: DataFrame, n_games: int, edges: BinEdges
) -> tuple[DataFrame, str]:
    """Materialize (key, label, bins) rows and return them with their digest.

    Duplicate games get distinct keys so that they are sampled independently.
    """
    n_partitions = max(
        train.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_games / GAMES_PER_SUBTREE),
    )
    df = train.select(
        F.xxhash64(*GAME_KEYS).alias("key"),
        F.col(LABEL_COL).cast("int").alias("label"),
        FEATURES_COL,
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("label", "bins"))
    games = (
        _apply_bin_edges(df, edges)
        .repartition(n_partitions, "key")
        .withColumn("key", F.xxhash64("key", row_num))
    )
    games, hash_sum = materialize_with_aggregates(
        games, F.sum(F.xxhash64(*games.columns).cast("decimal(20)"))
    )
    return games, str(hash_sum)


def _grow_top_levels(
    games: DataFrame, trees: Sequence[int], params: SplitParams, seed: int
) -> dict[int, np.ndarray]:
    """Split the trees' large nodes, processing one level of many trees in each pass over the data."""
    tops = {tree: np.zeros(1, NODE_DTYPE) for tree in trees}
    pending = {tree: np.arange(1) for tree in trees}
    for tree, top in tops.items():
        top["lot"] = tree_kernels.derive_tree_seed(seed, tree)
    games = games.coalesce(games.sparkSession.sparkContext.defaultParallelism)
    while pending:
        batch_size = max(
            1,
            np.searchsorted(
                np.cumsum([*map(len, pending.values())]), NODES_PER_PASS, side="right"
            ),
        )
        active_nodes = {tree: pending.pop(tree) for tree in list(pending)[:batch_size]}
        kwargs = {
            "tops": {tree: tops[tree] for tree in active_nodes},
            "opened": active_nodes,
            "rules": params,
        }
        hists_df = games.mapInArrow(
            partial(tree_kernels.top_tallies, **kwargs), "tree long, tally binary"
        )
        expanded_df = _apply_per_group(
            hists_df,
            ["tree"],
            partial(tree_kernels.deeper_top, **kwargs),
            "tree long, nodes binary",
        )
        for tree, nodes in expanded_df.collect():
            n_before, tops[tree] = len(tops[tree]), np.frombuffer(nodes, NODE_DTYPE)
            new_nodes = tops[tree][n_before:]
            large_nodes = np.flatnonzero(
                params.may_split(new_nodes) & (new_nodes["games"] > GAMES_PER_SUBTREE)
            )
            if len(large_nodes):
                pending[tree] = n_before + large_nodes
    return tops


def _grow_tree_group(
    games: DataFrame,
    tops: dict[int, np.ndarray],
    params: SplitParams,
    edges: BinEdges,
    store: TreeGroupStore,
) -> dict:
    """Grow the subtrees below the given top levels, save the complete trees, and return their metadata."""
    spark = games.sparkSession
    name = unique_folder_name(BINNED)
    kwargs = {"tops": tops, "rules": params}
    # A leaf that is still large has no split with positive gain, so its rows need not be shuffled.
    active_nodes = {
        tree: np.flatnonzero(
            (top["left"] == 0)
            & (top["games"] <= GAMES_PER_SUBTREE)
            & params.may_split(top)
        )
        for tree, top in tops.items()
    }
    route_rows = partial(tree_kernels.branch_games, tops=tops, opened=active_nodes)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, sum(map(len, active_nodes.values())) // 4
    )
    routed_df = games.mapInArrow(
        route_rows, "tree long, leaf long, games binary"
    ).repartition(n_partitions, "tree", "leaf")
    grow_subtree = partial(tree_kernels.grown_branch, **kwargs)
    subtrees_df = _apply_per_group(
        routed_df, ["tree", "leaf"], grow_subtree, "tree long, leaf long, nodes binary"
    )
    tree_ids_df = spark.range(min(tops), max(tops) + 1, numPartitions=1).toDF("tree")
    parts_df = subtrees_df.unionByName(tree_ids_df, allowMissingColumns=True)
    trees_df = _apply_per_group(
        parts_df, ["tree"], partial(tree_kernels.whole_tree, **kwargs), _TREES_SCHEMA
    )
    with _TREE_GROUP_SEMAPHORE:
        with shuffles_released(spark):
            trees_df = trees_df.select("*")
        trees_df = materialize(trees_df)
    trees_df.write.parquet(f"{store.folder}/{name}/trees")
    write_text(spark, f"{store.folder}/{name}/bins.json", json.dumps({"edges": edges}))

    _, node_counts, depths, gains = zip(*sorted(trees_df.drop("nodes").collect()))
    total_gains = np.sum(gains, axis=1, keepdims=True)
    importances = np.mean(gains / np.where(total_gains > 0, total_gains, 1), axis=0)
    tree_group = TreeGroup(
        BINNED, name, len(node_counts), sum(node_counts), max(depths)
    )
    return {
        "grove": vars(tree_group),
        "importances": importances.tolist(),
        "gain": float(total_gains.sum()),
    }


def _apply_per_group(
    df: DataFrame, keys: Sequence[str], kernel: Callable, schema: str
) -> DataFrame:
    return df.groupBy(*keys).applyInArrow(lambda group: kernel(group), schema)
