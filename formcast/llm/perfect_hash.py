"""A minimal perfect hash function using multi-level bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from __future__ import annotations

import numpy as np

from formcast.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps n known 128-bit keys to unique slots from 0 to n - 1, using about 3.3 bits per key.

    At each level, keys that hash without a collision set their bit, and colliding keys move to the next
    level. A key's slot is its bit's rank (the number of set bits before it). A lookup checks 1.6 levels on
    average. Keys are the rows of an (n, 2) uint64 array.
    """

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self.level_words = level_words.astype(np.int64)
        self.words = words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash function for `keys`. Raises ValueError on duplicate keys."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_words = -(-_BITS_PER_KEY * len(keys) // 64)
            bit_positions = _hash_to_bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(bit_positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_positions]]
        return cls(
            np.array([len(level) for level in levels]),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> PerfectHash:
        values = np.frombuffer(content, "<u8")
        header_length = 1 + int(values[0])
        return cls(values[1:header_length], values[header_length:])

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit integers: the level count, each level's word count, then the words."""
        return (
            np.array([len(self.level_words), *self.level_words], "<u8").tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        unresolved = np.arange(len(keys))
        for level, (level_offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words)
        ):
            if not len(unresolved):
                break
            bit_positions = _hash_to_bit_positions(keys[unresolved], level, n_words)
            word_index = level_offset + (bit_positions >> 6)
            bit_mask = np.uint64(1) << (bit_positions & 63).astype(np.uint64)
            is_set = self.words[word_index] & bit_mask != 0
            rank = self._bits_before[word_index] + np.bitwise_count(
                self.words[word_index] & (bit_mask - np.uint64(1))
            )
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _hash_to_bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)
