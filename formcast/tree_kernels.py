"""NumPy kernels for a large random forest, run on a batch of games or on the bounded group for one subtree.

Features are encoded as bin indices, packed three per 16-bit word. All randomness comes from hashes of the tree, the
game and the path to the node, and all counts are integers, so a tree does not depend on how the data is partitioned.
Like `kernels`, this module is pickled by value and imports nothing else from the package.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
# Games whose bin for feature `slot` is at most `cut` go to node `left`, the rest to `left + 1`. Leaves have `left` = 0.
STORED_NODE_DTYPE = np.dtype(
    [("slot", "<i4"), ("cut", "u1"), ("left", "<i4"), ("games", "<i4"), ("wins", "<i4")]
)
NODE_DTYPE = np.dtype(
    [*STORED_NODE_DTYPE.descr, ("depth", "<i4"), ("lot", "<u8"), ("gain", "<f8")]
)

BIN_BIT_SHIFTS = (0, 5, 10)
# With so few bins, multiplying by this matrix is faster than a cumulative sum and just as exact.
_CUMSUM_MATRIX = np.triu(np.ones((N_BINS, N_BINS)))
# The number of thresholds that a hash exceeds is Poisson-distributed with mean 1.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2.0**64
).astype(np.uint64)
# These batch sizes keep the working arrays in the CPU cache.
_GAME_BATCH_SIZE = 8192
_NODE_BATCH_SIZE = 128
# Games that have reached a leaf are dropped from the traversal after this many steps.
_STEP_BATCH_SIZE = 4


class SplitParams(NamedTuple):
    """Feature sampling and stopping criteria for node splits."""

    n_features: int
    depth: float
    min_leaf_games: int

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are impure, have enough games for two leaves and are under the depth limit."""
        is_impure = (nodes["wins"] > 0) & (nodes["wins"] < nodes["games"])
        return (
            is_impure
            & (nodes["games"] >= 2 * self.min_leaf_games)
            & (nodes["depth"] < self.depth)
        )

    def tried_slots(self, nodes: np.ndarray) -> np.ndarray:
        """Sample ceil(sqrt(n_features)) candidate features per node without replacement, using Floyd's algorithm."""
        upper_bounds = np.arange(
            self.n_features - math.ceil(math.sqrt(self.n_features)),
            self.n_features,
            dtype=np.uint64,
        )
        features = (
            splitmix64(nodes["lot"] ^ splitmix64(upper_bounds)[:, None])
            % (upper_bounds[:, None] + 1)
        ).astype(np.intp)
        for i, upper_bound in enumerate(upper_bounds):
            features[i, (features[:i] == features[i]).any(axis=0)] = upper_bound
        return np.ascontiguousarray(features.T)


def bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints between distinct values, only those nearest the quantiles if there are over `N_BINS` values."""
    distinct, counts = np.unique(values, return_counts=True)
    edge_indices = np.arange(len(distinct) - 1)
    if len(distinct) > N_BINS:
        ranks = np.arange(1, N_BINS) * len(values) / N_BINS
        edge_indices = np.unique(
            np.rint(np.interp(ranks, np.cumsum(counts)[:-1], edge_indices)).astype(int)
        )
    return (distinct[edge_indices] / 2 + distinct[edge_indices + 1] / 2).tolist()


def binned_batches(
    batches: Iterable[pa.RecordBatch], edges: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a feature array, with a `bins` column of packed bin indices."""
    n_words = math.ceil(len(edges) / len(BIN_BIT_SHIFTS))
    for batch in batches:
        values = (
            batch.columns[-1]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, len(edges))
        )
        words = np.zeros((n_words, batch.num_rows), "<u2")
        for feature, feature_edges in enumerate(edges):
            words[feature % n_words] |= (
                np.searchsorted(feature_edges, values[:, feature]).astype("<u2")
                << BIN_BIT_SHIFTS[feature // n_words]
            )
        passthrough = batch.remove_column(batch.num_columns - 1)
        yield passthrough.append_column(
            "bins", _to_binary_array(words.T, np.arange(batch.num_rows))
        )


def derive_tree_seed(seed: int, tree: int) -> np.uint64:
    """Derive the seed that determines all random sampling for one tree."""
    return splitmix64(
        splitmix64(np.array([seed % 2**64], np.uint64)) + np.uint64(tree)
    )[0]


def compute_bootstrap_counts(keys: np.ndarray, tree_seed: np.uint64) -> np.ndarray:
    """Return each game's count in a tree's Poisson bootstrap sample, given the seed from `derive_tree_seed`."""
    return np.searchsorted(
        _POISSON_THRESHOLDS, splitmix64(keys.view(np.uint64) ^ tree_seed)
    )


def top_tallies(
    batches: Iterable[pa.RecordBatch],
    tops: Mapping[int, np.ndarray],
    opened: Mapping[int, np.ndarray],
    rules: SplitParams,
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's histograms, as `tally`, for the `opened` leaves of each partial tree in `tops`."""
    features = {
        tree: rules.tried_slots(tops[tree][leaves]) for tree, leaves in opened.items()
    }
    histograms = {}
    for batch in batches:
        bins = _unpack_bins(decode_bin_words(batch["bins"]))
        labels = batch["label"].to_numpy()
        for tree, leaves in opened.items():
            rows, weights, row_nodes = _partition_rows_by_leaf(
                batch["key"].to_numpy(), bins, tops[tree], leaves
            )
            histograms[tree] = histograms.get(tree, 0) + _build_histograms(
                bins, rows, labels[rows], weights, row_nodes, features[tree]
            )
    for tree, histogram in histograms.items():
        yield pa.record_batch({"tree": [tree], "tally": [histogram.tobytes()]})


def deeper_top(
    tallies: pa.Table,
    tops: Mapping[int, np.ndarray],
    opened: Mapping[int, np.ndarray],
    rules: SplitParams,
) -> pa.Table:
    """Sum the per-partition histograms for one partial tree and use them to split its `opened` leaves."""
    tree = tallies["tree"][0].as_py()
    partial_tree = tops[tree].copy()
    leaves = tops[tree][opened[tree]]
    histograms = sum(np.frombuffer(blob.as_py()) for blob in tallies["tally"]).reshape(
        len(leaves), 2, -1, N_BINS
    )
    children = _apply_splits(
        leaves,
        rules.tried_slots(leaves),
        [_find_best_splits(histograms, rules)],
        len(partial_tree),
        rules,
    )
    partial_tree[opened[tree]] = leaves
    return pa.table(
        {"tree": [tree], "nodes": [partial_tree.tobytes() + children.tobytes()]}
    )


def branch_games(
    batches: Iterable[pa.RecordBatch],
    tops: Mapping[int, np.ndarray],
    opened: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled games at the `opened` leaves of each partial tree, as (tree, leaf, games).

    The last word of each game packs its bootstrap count and label.
    """
    for batch in batches:
        words = decode_bin_words(batch["bins"])
        bins = _unpack_bins(words)
        labelled_words = np.column_stack(
            [words, batch["label"].to_numpy().astype("<u2")]
        )
        for tree, partial_tree in tops.items():
            rows, weights, row_nodes = _partition_rows_by_leaf(
                batch["key"].to_numpy(), bins, partial_tree, opened[tree]
            )
            starts = np.flatnonzero(np.diff(row_nodes, prepend=-1))
            games = labelled_words.take(rows, axis=0)
            leaves = opened[tree][row_nodes[starts]]
            games[:, -1] |= weights.astype("<u2") << 1
            yield pa.record_batch(
                {
                    "tree": np.full(len(leaves), tree),
                    "leaf": leaves,
                    "games": _to_binary_array(games, starts),
                }
            )


def grown_branch(
    group: pa.Table, tops: Mapping[int, np.ndarray], rules: SplitParams
) -> pa.Table:
    """Grow the subtree rooted at one leaf of a partial tree, level by level, from its `branch_games` output."""
    tree = group["tree"][0].as_py()
    leaf = group["leaf"][0].as_py()
    words = np.concatenate(
        [np.frombuffer(blob.as_buffer(), "<u2") for blob in group["games"]]
    )
    words = words.reshape(-1, math.ceil(rules.n_features / len(BIN_BIT_SHIFTS)) + 1)
    bins = _unpack_bins(words[:, :-1])
    labels = words[:, -1] & 1
    weights = words[:, -1] >> 1
    levels = [tops[tree][[leaf]]]
    frontier = np.zeros(1, np.intp)
    n_nodes = 1
    rows = np.arange(len(words))
    row_nodes = np.zeros(len(words), np.intp)
    while len(rows):
        nodes = levels[-1][frontier]
        features = rules.tried_slots(nodes)
        node_offsets = range(0, len(nodes), _NODE_BATCH_SIZE)
        splits = []
        row_bounds = np.searchsorted(row_nodes, [*node_offsets, len(nodes)])
        for offset, start, end in zip(node_offsets, row_bounds, row_bounds[1:]):
            batch_rows = rows[start:end]
            batch_features = features[offset : offset + _NODE_BATCH_SIZE]
            splits.append(
                _find_best_splits(
                    _build_histograms(
                        bins,
                        batch_rows,
                        labels[batch_rows],
                        weights[batch_rows],
                        row_nodes[start:end] - offset,
                        batch_features,
                    ),
                    rules,
                )
            )
        children = _apply_splits(nodes, features, splits, n_nodes, rules)
        levels[-1][frontier] = nodes

        # Order all left children before all right children to keep each node's rows contiguous without sorting.
        is_splittable = np.zeros((2, len(nodes)), bool)
        is_splittable[:, nodes["left"] > 0] = rules.may_split(children).reshape(-1, 2).T
        goes_right = bins.take(
            rows * bins.shape[1] + nodes["slot"].take(row_nodes)
        ) > nodes["cut"].take(row_nodes)
        row_nodes = row_nodes + goes_right * len(nodes)
        is_active = is_splittable.take(row_nodes)
        order = np.concatenate(
            [
                np.flatnonzero(is_active & ~goes_right),
                np.flatnonzero(is_active & goes_right),
            ]
        )
        rows = rows[order]
        row_nodes = (np.cumsum(is_splittable) - 1)[row_nodes[order]]
        frontier = (nodes["left"] - n_nodes + np.arange(2)[:, None])[is_splittable]
        levels.append(children)
        n_nodes += len(children)
    return pa.table(
        {
            "tree": [tree],
            "leaf": [leaf],
            "nodes": [b"".join(level.tobytes() for level in levels)],
        }
    )


def whole_tree(
    branches: pa.Table, tops: Mapping[int, np.ndarray], rules: SplitParams
) -> pa.Table:
    """Merge a partial tree with its subtrees and compute its node count, depth and impurity decrease per feature."""
    tree = branches["tree"][0].as_py()
    branches = branches.drop_null().sort_by("leaf")
    parts = [tops[tree].copy()]
    n_nodes = len(tops[tree])
    for leaf, blob in zip(branches["leaf"].to_pylist(), branches["nodes"]):
        subtree = np.frombuffer(blob.as_buffer(), NODE_DTYPE).copy()
        subtree["left"][subtree["left"] > 0] += n_nodes - 1
        parts[0][leaf] = subtree[0]
        parts.append(subtree[1:])
        n_nodes += len(subtree) - 1
    gains = sum(
        np.bincount(part["slot"], part["gain"], rules.n_features) for part in parts
    )
    depth = max(int(part["depth"].max(initial=0)) for part in parts)
    nodes = b"".join(
        part[list(STORED_NODE_DTYPE.names)].astype(STORED_NODE_DTYPE).tobytes()
        for part in parts
    )
    return pa.table(
        {
            "tree": [tree],
            "n_nodes": [n_nodes],
            "depth": [depth],
            "gains": [gains],
            "nodes": [nodes],
        }
    )


def vote_batches(
    batches: Iterable[pa.RecordBatch], trees: Sequence[bytes], full_vote: int
) -> Iterator[pa.RecordBatch]:
    """Replace `bins` with `votes`: each game's leaf win rates summed over all trees, in units of 1 / `full_vote`."""
    decoded_trees = [np.frombuffer(tree, STORED_NODE_DTYPE) for tree in trees]
    estimators = [
        (
            _encode_nodes(nodes),
            np.rint(nodes["wins"] / nodes["games"] * full_vote).astype(np.int64),
        )
        for nodes in decoded_trees
    ]
    for batch in batches:
        bins, rows = _unpack_bins(decode_bin_words(batch["bins"])), np.arange(
            batch.num_rows
        )
        votes = sum(
            node_votes.take(_find_leaves(encoded_nodes, bins, rows))
            for encoded_nodes, node_votes in estimators
        )
        yield batch.drop_columns("bins").append_column("votes", pa.array(votes))


def _build_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    bootstrap_counts: np.ndarray,
    row_nodes: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Count sampled games by node, label, candidate feature and bin. Rows must be sorted by node (`row_nodes`)."""
    histograms = np.zeros((len(features), 2, features.shape[1], N_BINS))
    features_t = np.ascontiguousarray(features.T)
    feature_offsets = np.arange(len(features_t))[:, None] * N_BINS
    weights = bootstrap_counts.astype(float)
    row_offsets = np.arange(_GAME_BATCH_SIZE) * bins.shape[1]
    label_offsets = (2 * row_nodes + labels) * histograms[0, 0].size
    for start in range(0, len(rows), _GAME_BATCH_SIZE):
        batch = slice(start, start + _GAME_BATCH_SIZE)
        batch_nodes = row_nodes[batch]
        indices = features_t[:, batch_nodes[0] : batch_nodes[-1] + 1].repeat(
            np.bincount(batch_nodes - batch_nodes[0]), axis=1
        )
        indices += row_offsets[: len(batch_nodes)]
        indices[:] = bins.take(rows[batch], axis=0).take(indices, mode="wrap")
        indices += feature_offsets
        indices += label_offsets[batch] - batch_nodes[0] * histograms[0].size
        sums = np.bincount(
            indices.ravel(),
            weights[None, batch].repeat(len(features_t), axis=0).ravel(),
        )
        histograms[batch_nodes[0] :].reshape(-1)[: len(sums)] += sums
    return histograms


def _find_best_splits(histograms: np.ndarray, rules: SplitParams) -> np.ndarray:
    """Return each node's best split: flat (feature, bin) index, Gini gain, and left and total losses and wins."""
    left_losses, left_wins = (
        (histograms.reshape(-1, N_BINS) @ _CUMSUM_MATRIX)
        .reshape(len(histograms), 2, -1)
        .transpose(1, 0, 2)
    )
    total_losses = left_losses[:, -1:]
    total_wins = left_wins[:, -1:]
    n_games = total_losses + total_wins
    n_left = left_losses + left_wins
    size_products = n_left * (n_games - n_left)
    scores = np.square(left_wins * total_losses - left_losses * total_wins)
    scores *= size_products >= rules.min_leaf_games * (n_games - rules.min_leaf_games)
    scores /= np.maximum(size_products, 1, out=size_products)
    best = np.arange(len(histograms)), scores.argmax(axis=1)
    gains = 2 * scores[best] / np.maximum(n_games[:, 0], 1)
    return np.column_stack(
        [best[1], gains, left_losses[best], left_wins[best], total_losses, total_wins]
    )


def _apply_splits(
    nodes: np.ndarray,
    features: np.ndarray,
    splits: Sequence[np.ndarray],
    child_offset: int,
    rules: SplitParams,
) -> np.ndarray:
    """Apply positive-gain `_find_best_splits` results in place and return the children, indexed from `child_offset`."""
    flat_indices, gains, left_losses, left_wins, losses, wins = np.concatenate(splits).T
    nodes["games"], nodes["wins"] = losses + wins, wins
    parents = np.flatnonzero((gains > 0) & rules.may_split(nodes))
    best_candidates, nodes["cut"][parents] = np.divmod(
        flat_indices[parents].astype(np.intp), N_BINS
    )
    nodes["slot"][parents], nodes["gain"][parents] = (
        features[parents, best_candidates],
        gains[parents],
    )
    nodes["left"][parents] = child_offset + 2 * np.arange(len(parents))
    children = np.zeros((len(parents), 2), NODE_DTYPE)
    children["wins"] = np.column_stack([left_wins, wins - left_wins])[parents]
    children["games"] = (
        np.column_stack([left_losses, losses - left_losses])[parents] + children["wins"]
    )
    children["depth"] = nodes["depth"][parents, None] + 1
    children["lot"] = splitmix64(
        nodes["lot"][parents, None] + np.arange(2, dtype=np.uint64)
    )
    return children.ravel()


def _partition_rows_by_leaf(
    keys: np.ndarray, bins: np.ndarray, partial_tree: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sampled rows reaching `leaves`, sorted by leaf, with their bootstrap counts and index in `leaves`."""
    weights = compute_bootstrap_counts(keys, partial_tree["lot"][0])
    leaf_positions = np.full(
        len(partial_tree), len(leaves), np.min_scalar_type(len(partial_tree))
    )
    rows, leaf_positions[leaves] = np.flatnonzero(weights), np.arange(len(leaves))
    row_nodes = leaf_positions[_find_leaves(_encode_nodes(partial_tree), bins, rows)]
    order = np.argsort(row_nodes, kind="stable")[
        : np.count_nonzero(row_nodes < len(leaves))
    ]
    return rows[order], weights[rows[order]], row_nodes[order].astype(np.intp)


def _encode_nodes(nodes: np.ndarray) -> np.ndarray:
    """Pack each node's left child, feature index and threshold into one int64. Leaves point to themselves."""
    encoded_splits = (
        nodes["left"].astype(np.int64) << 32
        | nodes["slot"].astype(np.int64) << 8
        | nodes["cut"]
    )
    return np.where(
        nodes["left"] > 0, encoded_splits, np.arange(len(nodes)) << 32 | N_BINS
    )


def _find_leaves(
    encoded_nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    node_ids = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    while len(active):
        current_ids = node_ids[active]
        row_offsets = rows[active] * bins.shape[1]
        for _ in range(min(_STEP_BATCH_SIZE, len(encoded_nodes))):
            current_nodes = encoded_nodes.take(current_ids)
            thresholds = current_nodes.astype(np.uint8)
            current_ids = (current_nodes >> 32) + (
                bins.take(row_offsets + (current_nodes >> 8 & 0xFFFFFF)) > thresholds
            )
        node_ids[active] = current_ids
        active = active[np.flatnonzero(thresholds < N_BINS)]
    return node_ids


def _to_binary_array(words: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array, beginning a new value at each row index in `starts`."""
    offsets = (np.append(starts, len(words)) * words.shape[1] * words.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(words.ravel())],
    )


def decode_bin_words(packed_bins: pa.Array) -> np.ndarray:
    """Decode a `bins` column into a matrix of 16-bit words, with one row per game."""
    fixed_width = packed_bins.cast(pa.binary(len(packed_bins[0].as_py())))
    byte_width = fixed_width.type.byte_width
    return np.ndarray(
        (len(fixed_width), byte_width // 2),
        "<u2",
        fixed_width.buffers()[1],
        fixed_width.offset * byte_width,
    )


def _unpack_bins(words: np.ndarray) -> np.ndarray:
    bins = np.empty((len(words), len(BIN_BIT_SHIFTS), words.shape[1]), np.uint8)
    for i, shift in enumerate(BIN_BIT_SHIFTS):
        np.right_shift(words, shift, out=bins[:, i], casting="unsafe")
    bins &= N_BINS - 1
    return bins.reshape(len(words), -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of each value."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
