"""Tree models persisted to shared storage instead of being held in driver memory.

A fully grown tree has a node for every few games, so a forest exceeds one machine's memory long before its training
data exceeds a cluster's. MLlib keeps a model's nodes in one process and sends all of them to every scoring task.
Trees are therefore fitted, stored and applied in groups. A group is in memory only during fitting or scoring, and
all loaded groups share one node budget. The rest of the time, it is represented by a lightweight handle.
"""

from __future__ import annotations

import gc
import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from formcast.schema import LABEL_COL
from formcast.session import resolve_output_dir
from formcast.sources.folders import (
    list_folder,
    copy_folder,
    qualified,
    read_json,
    write_text,
)

# Maximum number of nodes in memory at once, across all fits and scoring passes. A tree group that exceeds
# the limit by itself, as very deep boosted trees can, is loaded alone.
MAX_NODES_IN_MEMORY = 1_500_000

FOREST = "forest"
BOOSTED = "boosted"
TREE_TOP = "top"
# Tree groups from `large_forests` and `large_boosting`, which split on binned features and are not MLlib models.
BINNED = "binned"
BINNED_BOOSTED = "binned_boosted"
VECTOR_COL = "_vector"

_LEAF_COL = "_leaves"
# The subset of a saved MLlib model's node schema that this module reads.
_SAVED_NODES_SCHEMA = "nodeData struct<gain: double, rawCount: long>"
_MODEL_CLASSES = {
    FOREST: RandomForestClassificationModel,
    BOOSTED: GBTClassificationModel,
    TREE_TOP: RandomForestRegressionModel,
}

TreeEstimator = RandomForestClassifier | GBTClassifier | RandomForestRegressor
SparkTreeModel = (
    RandomForestClassificationModel
    | GBTClassificationModel
    | RandomForestRegressionModel
)
T = TypeVar("T")


class NodeBudget:
    """Blocks threads until the nodes they need fit within `MAX_NODES_IN_MEMORY`."""

    def __init__(self):
        self.n_held = 0
        self._changed = threading.Condition()

    @contextmanager
    def holding(self, n_nodes: int) -> Iterator[None]:
        """Reserve `n_nodes` for the duration of a `with` block. No reference to the nodes may outlive the block."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self.n_held or self.n_held + n_nodes <= MAX_NODES_IN_MEMORY
            )
            self.n_held += n_nodes
        try:
            yield
        finally:
            # The JVM retains a model as long as its Python proxies exist, and those form reference cycles.
            gc.collect()
            with self._changed:
                self.n_held -= n_nodes
                self._changed.notify_all()


NODE_BUDGET = NodeBudget()


@dataclass(frozen=True)
class TreeGroup:
    """A handle to stored trees that reports their size without loading them.

    A group with `branches` holds only the top levels of one large tree, with a child group for each leaf's subtree.
    """

    kind: str
    folder: str
    n_trees: int
    n_nodes: int
    depth: int
    branches: tuple[TreeGroup, ...] = ()

    @property
    def n_nodes_in_all(self) -> int:
        """Total node count including all subtrees, whose roots replace this group's leaves."""
        return self.n_nodes + sum(branch.n_nodes_in_all - 1 for branch in self.branches)

    @property
    def depth_in_all(self) -> int:
        """Total depth including the deepest subtree."""
        return self.depth + max(
            (branch.depth_in_all for branch in self.branches), default=0
        )

    def route(self, df: DataFrame, keep_cols: Sequence[str]) -> dict[int, DataFrame]:
        """Write `keep_cols` partitioned by the leaf each row's vector reaches, and return a DataFrame per leaf."""
        spark = df.sparkSession
        folder = resolve_output_dir(df.sparkSession, "leaves")

        def write_by_leaf(model: SparkTreeModel) -> None:
            routed_df = model.setLeafCol(_LEAF_COL).transform(df)
            leaf = vector_to_array(_LEAF_COL)[0].cast("int").alias("leaf")
            routed_df.select(*keep_cols, leaf).write.partitionBy("leaf").parquet(folder)

        self.use(write_by_leaf)
        reader = spark.read.schema(df.select(*keep_cols).schema)
        names = list_folder(spark, folder)
        leaves = [
            int(name.removeprefix("leaf="))
            for name in names
            if name.startswith("leaf=")
        ]
        return {leaf: reader.parquet(f"{folder}/leaf={leaf}") for leaf in leaves}

    def use(self, action: Callable[[SparkTreeModel], T]) -> T:
        """Load the model, run `action` on it to completion, then release it."""
        with NODE_BUDGET.holding(self.n_nodes):
            return action(_MODEL_CLASSES[self.kind].load(self.folder))


class TrainingData(NamedTuple):
    """Labelled feature vectors in a fixed layout, with a digest that identifies the dataset."""

    rows: DataFrame
    digest: str


class FitResult(NamedTuple):
    """A fitted tree group, its feature importances, and its impurity decrease summed over the training rows."""

    grove: TreeGroup
    importances: Sequence[float]
    gain: float

    def with_branches(self, branches: Sequence[FitResult]) -> FitResult:
        """Combine this fit of a tree's top levels with the subtrees fitted below its leaves."""
        gains = sum(
            result.gain * np.array(result.importances) for result in (self, *branches)
        )
        tree_group = replace(
            self.grove, branches=tuple(branch.grove for branch in branches)
        )
        return FitResult(tree_group, (gains / gains.sum()).tolist(), float(gains.sum()))


class TreeGroupStore:
    """A directory of cached tree groups. Refitting the same estimator on the same data only reads a metadata file.

    This lets an interrupted series of fits resume. Every attempt writes to a new subdirectory and the metadata is
    written last, so nothing is ever overwritten and partially written trees are never used.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualified(spark, folder)

    def fit(
        self, estimator: TreeEstimator, training_data: TrainingData, expected_nodes: int
    ) -> FitResult:
        """Return the cached result for this estimator and training data, fitting it on a cache miss."""
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }

        def fit_and_save() -> dict:
            with NODE_BUDGET.holding(expected_nodes):
                return self._grow(estimator, training_data.rows)

        return self.keep([training_data.digest, params], fit_and_save)

    def keep(self, cache_key: Sequence, fit_and_save: Callable[[], dict]) -> FitResult:
        """Return the result cached under `cache_key`, which identifies the training data and hyperparameters.

        On a cache miss, call `fit_and_save`, which must store the tree group and return its metadata.
        """
        metadata = read_json(self.spark, self._receipt_path(cache_key))
        if not metadata:
            metadata = fit_and_save()
            write_text(self.spark, self._receipt_path(cache_key), json.dumps(metadata))
        return FitResult(
            self.handle(metadata["grove"]), metadata["importances"], metadata["gain"]
        )

    def has(self, cache_key: Sequence) -> bool:
        """Return whether a tree group is cached under `cache_key`."""
        return bool(read_json(self.spark, self._receipt_path(cache_key)))

    def adopt(self, tree_group: TreeGroup) -> dict:
        """Copy a tree group into the store if needed and return its spec, with relative paths so the store can move."""
        parent, _, name = tree_group.folder.rpartition("/")
        if parent != self.folder:
            name = unique_folder_name(tree_group.kind)
            copy_folder(self.spark, tree_group.folder, f"{self.folder}/{name}")
        return vars(tree_group) | {
            "folder": name,
            "branches": [self.adopt(branch) for branch in tree_group.branches],
        }

    def handle(self, spec: dict) -> TreeGroup:
        """Build a tree group handle from a spec returned by `adopt`."""
        branches = tuple(map(self.handle, spec["branches"]))
        return TreeGroup(
            **spec | {"folder": f"{self.folder}/{spec['folder']}", "branches": branches}
        )

    def _receipt_path(self, cache_key: Sequence) -> str:
        return f"{self.folder}/{hashlib.sha256(json.dumps(cache_key, sort_keys=True).encode()).hexdigest()}.json"

    def _grow(self, estimator: TreeEstimator, df: DataFrame) -> dict:
        model = estimator.fit(
            df, {estimator.featuresCol: VECTOR_COL, estimator.labelCol: LABEL_COL}
        )
        kind = next(
            kind
            for kind, model_class in _MODEL_CLASSES.items()
            if isinstance(model, model_class)
        )
        # Wrapping each tree as a Python model would take a hundred calls to the JVM instead of two.
        depth = max(tree.depth() for tree in model._java_obj.trees())
        tree_group = TreeGroup(
            kind,
            unique_folder_name(kind),
            model.getNumTrees,
            model.totalNumNodes,
            depth,
        )
        model.save(f"{self.folder}/{tree_group.folder}")
        nodes = self.spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
            f"{self.folder}/{tree_group.folder}/data"
        )
        gains = nodes.selectExpr(
            "CAST(greatest(nodeData.gain, 0) * nodeData.rawCount AS decimal(24, 9)) AS gain"
        )
        (gain,) = gains.coalesce(1).selectExpr("double(sum(gain))").first()
        # The variance of 0/1 labels is half their Gini impurity.
        gain *= 2 if kind == TREE_TOP else 1
        return {
            "grove": vars(tree_group),
            "importances": model.featureImportances.toArray().tolist(),
            "gain": gain,
        }


def unique_folder_name(kind: str) -> str:
    """Generate a unique directory name for a tree group."""
    return f"{kind}-{uuid.uuid4().hex}"
