"""NumPy kernels for distributed gradient boosting, run on blocks of games binned as in `tree_kernels`.

Residuals are summed in fixed point, so the trees do not depend on how the games are partitioned into blocks.
This module and `tree_kernels` are both pickled by value.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from formcast.tree_kernels import N_BINS, BIN_BIT_SHIFTS, decode_bin_words, splitmix64

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block's game count (low bits) and residual sum are packed into one double. Each residual's magnitude is below 4.
RESIDUAL_UNIT = 2.0**-18
_COUNT_BITS = 16
MAX_GAMES_PER_BLOCK = 2**_COUNT_BITS - 1

# A complete tree: feature slots and split thresholds of its internal nodes in level order, then its leaf values.
Tree = tuple[Sequence[int], Sequence[int], Sequence[float]]
# Keys, labels (-1 or 1), packed bins (one column per game) and margins (half the log-odds of a home win).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def blocks_of(games: Iterator[tuple[int, int, bytes]]) -> Iterator[Block]:
    """Batch (key, label, bins) rows into blocks."""
    while rows := list(itertools.islice(games, MAX_GAMES_PER_BLOCK)):
        keys, labels, bins = zip(*rows)
        words = np.frombuffer(b"".join(bins), "<u2").reshape(len(rows), -1)
        yield np.array(keys).view(np.uint64), 2 * np.array(
            labels, np.int8
        ) - 1, words.T.copy(), np.zeros(len(rows))


def advanced(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with the trees' predictions added to its margins."""
    keys, signs, words, margins = block
    return keys, signs, words, sum(_predict_per_tree(words, trees), margins)


def residual_tally(
    block: Block,
    trees: Sequence[Tree],
    begun: Tree,
    nodes: Sequence[int],
    lot: int,
    share: float,
    is_first: bool,
) -> np.ndarray:
    """Build histograms of game counts and residual sums by feature and bin, after applying `trees`.

    `nodes` are leaves of the partial tree `begun`. Games are subsampled at rate `share`, with `lot` as the hash seed.
    """
    keys, signs, words, margins = advanced(block, trees)
    residuals = signs if is_first else 2 * (signs - np.tanh(margins))
    weights = np.rint(residuals / RESIDUAL_UNIT) * 2**_COUNT_BITS + 1
    leaf_indices = np.where(
        splitmix64(keys ^ np.uint64(lot)) <= share * 2.0**64, _leaves(words, begun), -1
    )
    sums = np.zeros((len(nodes), len(BIN_BIT_SHIFTS), len(words), N_BINS), np.int64)
    for hist, node in zip(sums, nodes):
        rows = np.flatnonzero(leaf_indices == node)
        node_weights = weights[rows]
        # A joint histogram of each word's three features needs only a third as many passes over the games.
        for i, word in enumerate(words if len(rows) else ()):
            joint = np.bincount(word.take(rows), node_weights, N_BINS**3).reshape(
                N_BINS, -1
            )
            marginal = joint.sum(axis=0).reshape(N_BINS, N_BINS)
            hist[0, i], hist[1, i], hist[2, i] = (
                marginal.sum(axis=0),
                marginal.sum(axis=1),
                joint.sum(axis=1),
            )
    sums = sums.reshape(len(nodes), -1, N_BINS)
    return np.stack([sums & (2**_COUNT_BITS - 1), sums >> _COUNT_BITS], axis=1)


def vote_batches(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree], full_vote: int
) -> Iterator[pa.RecordBatch]:
    """Replace `bins` with `votes`: the home-win probability, scaled by `full_vote * len(trees)` and rounded."""
    for batch in batches:
        probs = (
            1
            + np.tanh(
                sum(_predict_per_tree(decode_bin_words(batch["bins"]).T.copy(), trees))
            )
        ) / 2
        votes = np.rint(probs * (full_vote * len(trees))).astype(np.int64)
        yield batch.drop_columns("bins").append_column("votes", pa.array(votes))


def loss_batches(
    batches: Iterable[pa.RecordBatch], trees: Sequence[Tree]
) -> Iterator[pa.RecordBatch]:
    """Aggregate (label, bins) rows into (n_trees, n_games, loss): the total log loss after each boosting round."""
    for batch in batches:
        signs, tree_preds = 2 * batch[0].to_numpy() - 1, _predict_per_tree(
            decode_bin_words(batch["bins"]).T.copy(), trees
        )
        losses = [
            np.logaddexp(0, -2 * signs * margins).sum()
            for margins in itertools.accumulate(tree_preds)
        ]
        counts = {
            "n_trees": np.arange(len(trees)) + 1,
            "n_games": np.full(len(trees), len(signs)),
        }
        yield pa.record_batch(counts | {"loss": losses})


def _predict_per_tree(words: np.ndarray, trees: Sequence[Tree]) -> Iterator[np.ndarray]:
    return (np.take(tree[2], _leaves(words, tree)) for tree in trees)


def _leaves(words: np.ndarray, tree: Tree) -> np.ndarray:
    """Return each game's leaf index. For shallow trees, vectorized comparisons are faster than per-row traversal."""
    (slots, thresholds, _), positions = tree, np.zeros(words.shape[1], np.uint8)
    for level in range(len(slots).bit_length()):
        goes_right = np.zeros(len(positions), bool)
        for position, node in enumerate(range(2**level - 1, 2 ** (level + 1) - 1)):
            field, word = divmod(slots[node], len(words))
            is_above = (words[word] & ((N_BINS - 1) << BIN_BIT_SHIFTS[field])) > (
                thresholds[node] << BIN_BIT_SHIFTS[field]
            )
            goes_right |= is_above & (positions == position)
        positions = positions + positions + goes_right
    return positions
