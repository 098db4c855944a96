"""Build Burrows-Wheeler transforms (BWTs) of string shards and merge them without a global suffix sort.

The merge refines an interleave of the shards' rows (Holt and McMillan, 2014). After pass h, rows are grouped
into blocks whose suffixes share their first h + 1 symbols, so the pass in which a boundary appears gives the
longest common prefix (LCP) length at that boundary (Egidi and Manzini, 2017). Only a newly split block can
split another (Beller, Gog, Ohlebusch and Schnattinger, 2013), so each pass visits only those blocks and long
repeats add no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from formcast.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

# Byte b is encoded as symbol b + 1. Every string ends in a terminator that matches nothing, even other terminators.
_TERMINATOR = 0
_SYMBOL_BITS = 9
_N_SYMBOLS = 257


class Shard(NamedTuple):
    """The BWT of one shard of strings, with one row per suffix.

    `positions` is the suffix array: the start of each row's suffix in the concatenated strings, terminators
    included. `offsets` holds the start of each string. `before` is the BWT itself: the symbol preceding each suffix.
    """

    offsets: np.ndarray
    positions: np.ndarray
    before: np.ndarray


class MergedBwt(NamedTuple):
    """A merged BWT, holding each row's source shard (`interleave`) and LCP with the previous row (`common`)."""

    interleave: np.ndarray
    common: np.ndarray


def transform(strings: Sequence[bytes], depth: int) -> Shard:
    """Build one shard's BWT, using prefix doubling to sort suffixes by at least their first `depth` symbols."""
    offsets = lengths_to_offsets(
        np.array([len(string) + 1 for string in strings], dtype=np.int64)
    )
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[offsets[1:] - 1] = _TERMINATOR
    n, prefix_len = len(symbols), 63 // _SYMBOL_BITS

    padded = np.append(symbols, np.zeros(prefix_len, np.uint16))
    keys = np.zeros(n, dtype=np.int64)
    for shift in range(prefix_len):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + n]
    suffix_lengths = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(n)
    short_suffixes = np.flatnonzero(suffix_lengths < prefix_len)
    keys[short_suffixes] &= -1 << _SYMBOL_BITS * (
        prefix_len - suffix_lengths[short_suffixes]
    )

    # A suffix's rank is the first row of its group of tied suffixes. Only tied rows are re-sorted.
    positions = np.arange(n)
    ranks = np.empty(n, dtype=np.int64)
    rows = np.arange(n)
    while len(rows):
        order = np.argsort(keys)
        positions[rows] = tied = positions[rows][order]
        is_group_start = mark_run_starts(keys[order])
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        is_tied &= (prefix_len < depth) | (suffix_lengths[tied] < prefix_len)
        rows, tied = rows[is_tied], tied[is_tied]
        keys = ranks[tied] * n + np.where(
            suffix_lengths[tied] < prefix_len,
            tied,
            ranks[np.minimum(tied + prefix_len, n - 1)],
        )
        prefix_len *= 2 if prefix_len < depth else 1
    return Shard(offsets, positions, symbols[positions - 1])


def merge_shards(shards: Sequence[Shard], depth: int) -> MergedBwt:
    """Interleave the shards' rows in order of their first `depth` symbols, using only their BWTs.

    LCP values are capped at `depth` and are exact below it.
    """
    sizes = np.array([[len(shard.before)] for shard in shards])
    n_rows = int(sizes.sum())
    # LF mapping: sorting (preceding symbol, row) pairs gives the order of the suffixes extended left by one symbol.
    lf_keys = [
        np.sort((shard.before.astype(np.int64) << 32) | np.arange(len(shard.before)))
        for shard in shards
    ]

    def extend_left(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.searchsorted(keys, symbols | bound)
                for keys, bound in zip(lf_keys, bounds)
            ]
        )

    # A block is a row range [low, high) in each shard. Start with one block per terminator and one per symbol.
    n_strings = [len(shard.offsets) - 1 for shard in shards]
    terminators = np.cumsum(
        np.repeat(np.eye(len(shards), dtype=np.int64), n_strings, axis=1), axis=1
    )
    high = np.hstack([terminators, extend_left(np.arange(1, _N_SYMBOLS) << 32, sizes)])
    high = high[:, mark_run_starts(high.sum(axis=0))]
    low = np.hstack([np.zeros_like(sizes), high[:, :-1]])

    lcp = np.full(n_rows + 1, depth, dtype=np.int32)
    rows_before = np.zeros((len(shards), n_rows + 1), dtype=np.int32)
    lcp[0] = 0
    for prefix_len in range(depth):
        ends = high.sum(axis=0)
        lcp[ends], rows_before[:, ends] = prefix_len, high
        if not len(ends) or prefix_len == depth - 1:
            break
        blocks, counts = np.arange(len(ends)), high - low
        pairs = np.concatenate(
            [
                (shard.before[concat_ranges(starts, lengths)].astype(np.int64) << 32)
                | np.repeat(blocks, lengths)
                for shard, starts, lengths in zip(shards, low, counts)
            ]
        )
        pairs.sort()
        pairs = pairs[np.searchsorted(pairs, (_TERMINATOR + 1) << 32) :]
        pairs = pairs[mark_run_starts(pairs)]
        symbols, blocks = pairs & (-1 << 32), pairs & (2**32 - 1)
        high = extend_left(symbols, high.take(blocks, axis=1))
        new_blocks = np.flatnonzero(lcp[high.sum(axis=0)] == depth)
        low, high = extend_left(
            symbols[new_blocks], low.take(blocks[new_blocks], axis=1)
        ), high.take(new_blocks, axis=1)

    counts = np.diff(rows_before[:, lcp < depth], axis=1)
    shard_ids = np.tile(np.arange(len(shards), dtype=np.uint16), counts.shape[1])
    return MergedBwt(np.repeat(shard_ids, counts.T.ravel()), lcp[:-1])


def find_repeated_runs(
    strings: Sequence[bytes], length: int, n_shards: int = 2
) -> np.ndarray:
    """Find the start positions of substrings of `length` bytes that occur more than once across the strings.

    Returns a three-row array with one column per run of consecutive positions: the string index, the first
    position and the number of positions. Strings are assigned to shards round-robin, so adjacent near-duplicates
    end up in different shards. This keeps each sort fast and defers their long common prefixes to the merge.
    """
    shards = [
        transform(strings[shard_id::n_shards], length)
        for shard_id in range(min(n_shards, len(strings)))
    ]
    interleave, lcp = merge_shards(shards, length)
    is_repeated = lcp >= length
    is_repeated[:-1] |= is_repeated[1:].copy()
    runs = []
    for shard_id, shard in enumerate(shards):
        positions = np.sort(shard.positions[is_repeated[interleave == shard_id]])
        run_starts = np.flatnonzero(
            mark_run_starts(positions - np.arange(len(positions)))
        )
        string_ids = (
            np.searchsorted(shard.offsets, positions[run_starts], side="right") - 1
        )
        run_lengths = np.diff(run_starts, append=len(positions))
        runs.append(
            np.stack(
                [
                    shard_id + n_shards * string_ids,
                    positions[run_starts] - shard.offsets[string_ids],
                    run_lengths,
                ]
            )
        )
    return np.hstack(runs)
