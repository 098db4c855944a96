"""Set similarity join of two bounded blocks: index one in a prefix tree and probe it with the other in one traversal."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from formcast.llm.arrays import Ragged, lengths_to_offsets


class TokenSets(NamedTuple):
    """Sets of weighted tokens. Tokens are encoded as their global rank and sorted ascending within each set.

    A set's size may exceed the total weight of its tokens because it also counts elements unique to that set.
    `precedence` orders sets by size and breaks ties.
    """

    tokens: Ragged
    sizes: np.ndarray
    precedence: np.ndarray


@dataclass
class _Node:
    """A tree node holding a token sequence shared by all sets in its subtree, with pruning bounds for those sets."""

    edge: np.ndarray
    most_remaining: int
    least_size: int
    least_precedence: int
    ending: list[int]
    children: list[_Node] = field(default_factory=list)


def find_similar_pairs(
    indexed: TokenSets,
    probes: TokenSets,
    weights: np.ndarray,
    is_owned_token: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Return an (indexed, probes) boolean matrix of the pairs with a Jaccard similarity of at least `min_percent`.

    To avoid duplicates across blocks, a pair is marked only if the indexed set precedes the probe and
    their first common token is flagged in `is_owned_token`.

    The overlap with a prefix is computed once for all sets that share it. A probe is pruned from a subtree once
    its overlap plus the smaller remaining weight of the two sides cannot meet the threshold for any set in it.
    """
    n_probes = len(probes.sizes)
    n_tokens = len(weights)
    probe_indices = probes.tokens.owners
    has_token = np.zeros((n_tokens, n_probes), dtype=bool)
    has_token[probes.tokens.values, probe_indices] = True
    probe_token_keys = probe_indices * n_tokens + probes.tokens.values
    cumulative_weights = lengths_to_offsets(weights[probes.tokens.values])
    end_weights = cumulative_weights[probes.tokens.offsets[1:]]

    def is_match(
        overlap: np.ndarray, candidates: np.ndarray, size: int, precedence: int
    ) -> np.ndarray:
        is_similar = (100 + min_percent) * overlap >= min_percent * (
            probes.sizes[candidates] + size
        )
        return is_similar & (probes.precedence[candidates] > precedence)

    pairs = np.zeros((len(indexed.sizes), n_probes), dtype=bool)
    stack = [
        (
            _build_tree(indexed, weights),
            np.arange(n_probes),
            np.zeros(n_probes, dtype=np.int64),
        )
    ]
    while stack:
        node, candidates, overlap = stack.pop()
        if len(node.edge):
            hits = has_token[node.edge][:, candidates]
            edge_overlap = weights[node.edge] @ hits
            may_own_pair = (
                (overlap > 0)
                | (edge_overlap == 0)
                | is_owned_token[node.edge[hits.argmax(axis=0)]]
            )
            suffix_starts = np.searchsorted(
                probe_token_keys, candidates * n_tokens + node.edge[-1], side="right"
            )
            remaining = np.minimum(
                end_weights[candidates] - cumulative_weights[suffix_starts],
                node.most_remaining,
            )
            overlap = overlap + edge_overlap
            keep_mask = may_own_pair & is_match(
                overlap + remaining, candidates, node.least_size, node.least_precedence
            )
            candidates, overlap = candidates[keep_mask], overlap[keep_mask]
        if len(candidates):
            for set_id in node.ending:
                pairs[set_id, candidates] = is_match(
                    overlap,
                    candidates,
                    indexed.sizes[set_id],
                    indexed.precedence[set_id],
                )
            stack += [(child, candidates, overlap) for child in node.children]
    return pairs


def _build_tree(sets: TokenSets, weights: np.ndarray) -> _Node:
    """Build a path-compressed prefix tree from one or more sets."""
    tokens = np.split(sets.tokens.values, sets.tokens.offsets[1:-1])
    set_weights = sets.tokens.sums(weights[sets.tokens.values])
    roots: list[_Node] = []
    stack = [
        (
            sorted(
                range(len(tokens)),
                key=lambda set_id: tokens[set_id].astype(">u4").tobytes(),
            ),
            0,
            0,
            roots,
        )
    ]
    while stack:
        set_ids, depth, prefix_weight, siblings = stack.pop()
        first = tokens[set_ids[0]][depth:]
        last = tokens[set_ids[-1]][depth:]
        mismatches = np.flatnonzero(first[: len(last)] != last[: len(first)])
        edge = first[: mismatches[0]] if len(mismatches) else first
        depth, prefix_weight = depth + len(edge), prefix_weight + weights[edge].sum()
        terminal_ids = [set_id for set_id in set_ids if len(tokens[set_id]) == depth]
        bounds = (
            set_weights[set_ids].max() - prefix_weight,
            sets.sizes[set_ids].min(),
            sets.precedence[set_ids].min(),
        )
        siblings.append(node := _Node(edge, *bounds, terminal_ids))
        for _, branch in groupby(
            set_ids[len(terminal_ids) :], key=lambda set_id: tokens[set_id][depth]
        ):
            stack.append((list(branch), depth, prefix_weight, node.children))
    return roots[0]
