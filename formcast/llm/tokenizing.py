"""Pretrained tokenizers, read from file once and deserialized once per Python worker."""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from formcast.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, text_bytes

Encode = Callable[[pa.Array], Ragged]

_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
# Limit the segment cache to about 100 MB. Eviction keeps the oldest entries, as frequent segments tend to appear early.
_MAX_REMEMBERED = 600_000
_NEVER_FORGOTTEN = 450_000
_MAX_CACHED_SEGMENT_LENGTH = 32
_PUNCTUATION = b",.!?;:"

# Latin, Greek and Cyrillic letters, which are classified the same way in every Unicode version.
_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſα-ωА-я]+")
# A byte-level vocabulary maps each byte that is not a printable Latin-1 character to a code point from U+0100 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class TokenizerFile:
    """A `tokenizers` .json file or a `sentencepiece` .model file.

    Texts are encoded without truncation and without BOS, EOS or padding tokens. Special token strings
    inside a text follow the library's default behavior.
    """

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read the file `name`. Relative paths resolve against `folder`, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: file content, library name and library version."""
        library = _LIBRARIES[self.suffix]
        return hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + self.content
        ).hexdigest()

    @property
    def largest_id(self) -> int:
        if self.suffix == ".model":
            return (
                sentencepiece.SentencePieceProcessor(
                    model_proto=self.content
                ).vocab_size()
                - 1
            )
        return max(tokenizers.Tokenizer.from_buffer(self.content).get_vocab().values())

    def encoder(self) -> Encode:
        """Return a function that encodes non-null texts to token ids. It is single-threaded, as a task has one core.

        Each process caches its latest encoder, so a worker's next task reuses it with a warm segment cache.
        """
        return _load_encoder(self)


@lru_cache(maxsize=1)
def _load_encoder(file: TokenizerFile) -> Encode:
    if file.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda texts: _to_ragged(
            processor.encode(texts.to_pylist(), num_threads=1)
        )
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_at_words(tokenizer):
        return _SegmentEncoder(tokenizer)
    return lambda texts: _to_ragged(_encode(tokenizer, texts.to_pylist()))


class _SegmentEncoder(dict):
    """Encoder that splits texts at pre-tokenizer boundaries and caches each segment's packed token ids."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.tokenize_word = tokenizer.model.tokenize

    def __call__(self, texts: pa.Array) -> Ragged:
        data, offsets = text_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        segment_tokens = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False)
        )
        segment_indices = segments.indices.to_numpy()
        lengths = segment_tokens.lengths[segment_indices]
        ids = segment_tokens.values[
            concat_ranges(segment_tokens.offsets[segment_indices], lengths)
        ]
        return Ragged(
            ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )

    def _ids_of(self, segments: np.ndarray) -> Ragged:
        if len(self) > _MAX_REMEMBERED:
            for _ in range(len(self) - _NEVER_FORGOTTEN):
                self.popitem()
        packed_ids, offsets = text_bytes(
            pa.array(list(map(self.__getitem__, segments)), pa.binary())
        )
        return Ragged(packed_ids.view(np.uint32), offsets // 4)

    def __missing__(self, segment: str) -> bytes:
        if _ONE_WORD.fullmatch(segment):
            # The pre-tokenizer regex would not split this segment, so call the model directly at a third of the cost.
            byte_level_word, _ = codecs.charmap_decode(
                segment.encode(), "strict", _BYTE_LEVEL_ALPHABET
            )
            ids = [token.id for token in self.tokenize_word(byte_level_word)]
        else:
            (ids,) = _encode(self.tokenizer, [segment])
        packed_ids = array("I", ids).tobytes()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = packed_ids
        return packed_ids


def _splits_at_words(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer whose tokens never span a boundary from `_find_safe_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(
        pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
    ):
        return False
    spans_boundaries = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content.encode()) & set(b" \n" + _PUNCTUATION)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_dropout = bool(getattr(tokenizer.model, "dropout", None))
    return pre_tokenizer.use_regex and not (
        pre_tokenizer.add_prefix_space or spans_boundaries or has_dropout
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points over the len(data) + 1 byte offsets of UTF-8 text.

    These are a subset of the positions where the byte-level regex always splits: at the start of whitespace,
    after an isolated line feed, and between a letter and punctuation.
    """
    padded = np.concatenate([np.zeros(4, np.uint8), data, np.zeros(1, np.uint8)])
    # Non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    ends_non_space = (
        (padded[2:-1] > 0x20)
        & (padded[1:-2] != 0xC2)
        & (padded[:-3] - np.uint8(0xE1) > 2)
    )
    prev_byte, next_byte = padded[3:-1], padded[4:]
    starts_non_space = (
        (next_byte > 0x20) & (next_byte != 0xC2) & (next_byte - np.uint8(0xE1) > 2)
    )
    is_punctuation = np.logical_or.reduce([next_byte == mark for mark in _PUNCTUATION])
    return (
        (ends_non_space[1:] & ((next_byte == 0x20) | (next_byte == 0x0A)))
        | (ends_non_space[:-1] & (prev_byte == 0x0A) & starts_non_space)
        | (((prev_byte | np.uint8(0x20)) - np.uint8(ord("a")) < 26) & is_punctuation)
    )


def _encode(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _to_ragged(lists: list[list[int]]) -> Ragged:
    offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
    return Ragged(
        np.fromiter(chain.from_iterable(lists), np.uint32, offsets[-1]), offsets
    )
