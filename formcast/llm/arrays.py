"""NumPy views of Arrow text columns, and hashes of their words, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some tens of bytes per byte of text, whatever Arrow's batch size is.
CHUNK_BYTES = 2**20

_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Rows of different lengths: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Per row, the sum of one integer amount per value."""
        return np.diff(lengths_to_offsets(amounts)[self.offsets])

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """Per row, how many of its values are marked."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold about `n_bytes` of the non-null column."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        cuts = [*np.flatnonzero(mark_run_starts(starts // n_bytes)), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            yield batch.slice(first, last - first)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, then the running total."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it, and the first."""
    marks = np.ones(len(values), dtype=bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """The order of unsigned 64-bit keys by all but their last few bits.

    Each key's place is put into those bits, because sorting values is several times as fast as sorting places.
    """
    low_bits = np.uint64(2 ** len(keys).bit_length() - 1)
    tagged = (keys & ~low_bits) | np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    return (tagged & low_bits).view(np.int64)


def sum_by_key(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """A place of each distinct unsigned 64-bit key, in ascending order, and the key's sum of each amount."""
    order = approximate_argsort(keys)
    order = order[np.argsort(keys[order], kind="stable")]
    firsts = np.flatnonzero(mark_run_starts(keys[order]))
    return order[firsts], *[
        np.add.reduceat(amount[order], firsts) for amount in amounts
    ]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int
) -> np.ndarray:
    """Look up by binary search in sorted `keys`."""
    if not len(keys):
        return np.full(len(wanted), default, dtype=values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array) -> Ragged:
    """The bytes of non-null strings or binaries, without a copy."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that separate words: the space, and tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def find_word_bounds(content: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts among the bytes of some texts, and its length."""
    inside = np.concatenate([[False], ~is_space(content.values), [False]])
    is_edge = inside[1:] != inside[:-1]
    is_edge[content.offsets] = True
    starts = np.flatnonzero(is_edge & inside[1:])
    ends = np.flatnonzero(is_edge & inside[:-1])
    return starts, ends - starts


def hash_words(texts: pa.Array) -> Ragged:
    """A 64-bit hash of each word of each text."""
    content = text_bytes(texts)
    starts, lengths = find_word_bounds(content)
    return Ragged(
        hash_slices(content.values, starts, lengths),
        np.searchsorted(starts, content.offsets),
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """A hash of each run of `width` words, in order. A shorter text with any word has one, of all its words."""
    lengths = words.lengths
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(lengths))
    padded = np.zeros(len(words.values) + (width - 1) * len(lengths), dtype=np.uint64)
    padded[concat_ranges(padded_starts, lengths)] = words.values
    hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        hashes *= ODD_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return Ragged(
        mix64(hashes[concat_ranges(padded_starts, counts)]), lengths_to_offsets(counts)
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each slice of the bytes."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * ODD_MULTIPLIER
    hashes = mix64(
        hashes ^ (eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[rest] - done
        hashes[rest] = mix64(
            hashes[rest]
            ^ (
                eight_bytes_at[starts[rest] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
        )
        rest = rest[left > 8]
    for word in rest:
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + lengths[word]]
        )
    return hashes
