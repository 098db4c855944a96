"""Scoring games with stored trees, partitioned by model as well as by rows.

The games are checkpointed once. Each tree group then scores their features in a separate pass and writes its votes,
so a task holds only one tree group regardless of forest size, and a lost executor costs only part of one pass. Votes
are fixed-point integers, so their sum does not depend on aggregation order.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.models import large_boosting, large_forests
from formcast.models.groves import (
    BINNED,
    BINNED_BOOSTED,
    BOOSTED,
    FOREST,
    VECTOR_COL,
    FitResult,
    TreeGroup,
    SparkTreeModel,
)
from formcast.packing import FEATURES_COL, reindex_packed
from formcast.schema import LABEL_COL
from formcast.session import (
    checkpoint_to_parquet,
    materialize,
    resolve_output_dir,
    run_concurrently,
)

# Fixed-point value of one tree's vote for a home-win probability of 1. A million trees' votes still fit in a long.
_VOTE_SCALE = 2**43
_ROW, _PROBABILITIES = "_row", "_probabilities"


@dataclass(frozen=True)
class TreeModel:
    """An ensemble of stored tree groups, weighted by tree count. A boosted model has a single group.

    `importances` holds each feature's share of the impurity decrease, ordered by the trees' feature indices.
    """

    groves: Sequence[TreeGroup]
    importances: Mapping[str, float]

    @classmethod
    def of(
        cls, fit_results: Sequence[FitResult], feature_names: Sequence[str]
    ) -> TreeModel:
        """Build a model from tree groups fitted on the given features."""
        tree_groups, group_importances, _ = zip(*fit_results)
        importances = np.average(
            group_importances, axis=0, weights=[group.n_trees for group in tree_groups]
        )
        return cls(
            list(tree_groups),
            dict(zip(feature_names, (importances / (importances.sum() or 1)).tolist())),
        )

    @property
    def kind(self) -> str:
        """The ensemble type: forest or boosted trees."""
        return BOOSTED if self.groves[0].kind in (BOOSTED, BINNED_BOOSTED) else FOREST

    @property
    def sizes(self) -> list[int]:
        """The number of trees in each tree group."""
        return [group.n_trees for group in self.groves]

    @property
    def n_nodes(self) -> int:
        """The total number of split and leaf nodes across all trees."""
        return sum(group.n_nodes_in_all for group in self.groves)

    @property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return max(group.depth_in_all for group in self.groves)

    def predict(self, games: DataFrame, output_col: str) -> DataFrame:
        """Add the home-win probability as `output_col`."""
        return with_tree_probs({output_col: self}, games)

    def log_loss_by_size(self, games: DataFrame) -> list[float]:
        """Return a boosted model's mean log loss after each boosting iteration."""
        (boosted_group,), vectors = self.groves, self.vectors(games, LABEL_COL)
        if boosted_group.kind == BINNED_BOOSTED:
            return large_boosting.log_loss_by_tree_count(boosted_group, vectors)
        # MLlib's boosting loss is twice the usual log loss.
        return boosted_group.use(
            lambda trees: [loss / 2 for loss in trees.evaluateEachIteration(vectors)]
        )

    def vectors(self, games: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the features in the input format the trees expect, along with `passthrough_cols`."""
        games = reindex_packed(games, list(self.importances))
        if self.groves[0].kind in (BINNED, BINNED_BOOSTED):
            return materialize(
                large_forests.bin_features(self.groves[0], games, *passthrough_cols)
            )
        return games.select(
            *passthrough_cols, array_to_vector(FEATURES_COL).alias(VECTOR_COL)
        )


def with_tree_probs(models: Mapping[str, TreeModel], games: DataFrame) -> DataFrame:
    """Add one home-win probability column per model, named by its key. `games` must have a `features` column.

    The scoring passes run eagerly. The result only sums stored votes, so it can be re-read without loading any trees.
    """
    if not models:
        return games
    spark = games.sparkSession
    folder = resolve_output_dir(games.sparkSession, "votes")
    indexed_games = checkpoint_to_parquet(
        games.withColumn(_ROW, F.monotonically_increasing_id())
    )
    scoring_jobs = []
    for model_index, model in enumerate(models.values()):
        vectors = model.vectors(indexed_games, _ROW)
        scoring_jobs += [
            partial(
                _write_tree_group_votes, group, vectors, f"{folder}/model={model_index}"
            )
            for group in model.groves
        ]
    run_concurrently(spark, scoring_jobs)

    votes = spark.read.schema(
        f"{_ROW} long, votes long, model int, grove string"
    ).parquet(folder)
    prob_cols = [
        (
            F.sum(F.when(F.col("model") == model_index, F.col("votes")))
            / (_VOTE_SCALE * sum(model.sizes))
        ).alias(name)
        for model_index, (name, model) in enumerate(models.items())
    ]
    return (
        indexed_games.drop(*models)
        .join(votes.groupBy(_ROW).agg(*prob_cols), _ROW)
        .drop(_ROW)
    )


def _write_tree_group_votes(grove: TreeGroup, vectors: DataFrame, folder: str) -> None:
    """Write a tree group's votes. Each branch scores only the rows routed to it."""
    path = f"{folder}/grove={uuid.uuid4().hex}"
    if grove.branches:
        routed_rows = grove.route(vectors, vectors.columns).items()
        run_concurrently(
            vectors.sparkSession,
            [
                partial(_write_tree_group_votes, grove.branches[n], rows, folder)
                for n, rows in routed_rows
            ],
        )
    elif grove.kind == BINNED:
        large_forests.write_votes(grove, vectors, _VOTE_SCALE, path)
    elif grove.kind == BINNED_BOOSTED:
        large_boosting.write_votes(grove, vectors, _VOTE_SCALE, path)
    else:
        grove.use(partial(_write_model_votes, vectors, path))


def _write_model_votes(vectors: DataFrame, path: str, trees: SparkTreeModel) -> None:
    scored = (
        trees.setRawPredictionCol("")
        .setPredictionCol("")
        .setProbabilityCol(_PROBABILITIES)
        .transform(vectors)
    )
    votes = F.rint(
        vector_to_array(_PROBABILITIES)[1] * (_VOTE_SCALE * trees.getNumTrees)
    ).cast("long")
    scored.select(_ROW, votes.alias("votes")).write.parquet(path)
