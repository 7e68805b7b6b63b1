"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from marketlens.llm.workers import (
    to_utf8_bytes,
    slice_buffer,
    lengths_to_offsets,
    prepare_workers,
)

CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 64
_CACHE_SCHEMA = pa.schema(
    {"piece": pa.large_binary(), "ids": pa.large_list(pa.int32())}
)

# Tokenizer normalizers and split patterns that never operate across a word boundary.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PATTERNS = (
    {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    {
        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    },
)

_OTHER, _WIDE, _LETTER, _MARK, _SPACE = range(5)
_BYTES_BY_CLASS = {
    _WIDE: bytes(range(0x80, 0x100)),
    _LETTER: string.ascii_letters.encode(),
    _MARK: b'!"#$%&()*,.:;?',
    _SPACE: string.whitespace.encode(),
}
_BYTE_CLASS_TABLE = bytes(
    next((kind for kind, members in _BYTES_BY_CLASS.items() if byte in members), _OTHER)
    for byte in range(256)
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_pipeline_steps(definition: dict, part: str) -> list[dict]:
    """Return the steps of a tokenizer's ``normalizer`` or ``pre_tokenizer``, in order."""
    step = definition[part]
    return (
        []
        if step is None
        else step.get("normalizers") or step.get("pretokenizers") or [step]
    )


def is_plain(added_token: dict) -> bool:
    """Return whether an added token is matched literally, regardless of context."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting a text at word boundaries and encoding each piece preserves its token ids."""
    splits_words = False
    for step in get_pipeline_steps(definition, "pre_tokenizer"):
        if (
            step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            and (splits_words or step["use_regex"])
        ):
            splits_words = True
        elif step.get("pattern") in _WORDWISE_PATTERNS and step["behavior"] in (
            "Isolated",
            "Removed",
        ):
            splits_words = True
        else:
            return False
    added_tokens = definition["added_tokens"]
    added_pieces, _ = split_at_word_boundaries(
        pa.array(
            [token["content"].encode() for token in added_tokens], pa.large_binary()
        )
    )
    return (
        splits_words
        and not definition["model"].get("dropout")
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_pipeline_steps(definition, "normalizer")
        )
        and all(map(is_plain, added_tokens))
        and len(added_pieces) == len(added_tokens)
    )


def split_at_word_boundaries(
    texts: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into pieces, returning the pieces and each text's offset into them.

    Only unambiguous boundaries are used: ASCII whitespace after non-whitespace, and punctuation after an ASCII letter.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    candidates = np.flatnonzero(byte_classes >= _MARK)
    prev_class = byte_classes.take(candidates - 1, mode="clip")
    second_prev_byte = data.take(candidates - 2, mode="clip")
    follows_space = (prev_class == _SPACE) | (prev_class == _WIDE) & np.isin(
        second_prev_byte, _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        byte_classes[candidates] == _SPACE, ~follows_space, prev_class == _LETTER
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return slice_buffer(data, starts), np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _load_encoder(kind: type[Encoder], definition: str) -> Encoder:
    return kind(definition)


class Encoder(ABC):
    """Executor-side tokenizer with a bounded cache of per-word token ids that persists across batches.

    Texts are split into words only if the tokenizer definition guarantees the same token ids. Invalid UTF-8 bytes are
    decoded as U+FFFD.
    """

    def __init__(self, definition: str):
        self._wordwise = _supports_word_splitting(json.loads(definition))
        self._known = _CACHE_SCHEMA.empty_table()

    @classmethod
    def distribute(cls, spark: SparkSession, path: str) -> Callable[[], Self]:
        """Broadcast a ``tokenizers`` JSON file and return a function that loads the encoder inside a task."""
        prepare_workers(spark)
        definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        return lambda: _load_encoder(cls, definition.value)

    @abstractmethod
    def _encode_pieces(self, pieces: list[str]) -> pa.LargeListArray:
        """Encode each piece as a list of int32 token ids."""

    def _ids_of(self, pieces: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Look up or encode distinct pieces. The cache is an Arrow table, which is far smaller than a dict."""
        indices = pc.index_in(self._known["piece"], pieces)
        hit_indices = indices.drop_null().to_numpy()
        is_missing = np.ones(len(pieces), bool)
        is_missing[hit_indices] = False
        missing = pieces.filter(is_missing)
        encoded = self._encode_pieces(
            [piece.decode(errors="replace") for piece in missing.to_numpy(False)]
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, encoded]
        )

        new_entries = pa.table([missing, encoded], schema=_CACHE_SCHEMA)
        new_entries = new_entries.filter(
            pc.less_equal(pc.binary_length(missing), _MAX_CACHED_PIECE_LENGTH)
        )
        # Evict the newest batches first, since frequent words tend to be cached early.
        cached_batches = self._known.to_batches()
        while (
            cached_batches
            and sum(map(len, cached_batches)) + len(new_entries) > CACHED_PIECES
        ):
            cached_batches.pop()
        self._known = pa.Table.from_batches(
            filter(len, cached_batches + new_entries.to_batches()), _CACHE_SCHEMA
        )
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_missing)]))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        texts = to_utf8_bytes(texts)
        pieces, offsets = (
            split_at_word_boundaries(texts)
            if self._wordwise
            else (texts, np.arange(len(texts) + 1))
        )
        distinct = pieces.dictionary_encode()
        ids = self._ids_of(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets).cast(pa.int32()), ids.values
        )


class LibraryEncoder(Encoder):
    """Encoder backed by the ``tokenizers`` library. It does not truncate, pad or add special tokens."""

    # Joins pieces into batches, since the library is much faster on a few dozen at once. The separator contains a word
    # boundary, so it cannot occur within a piece.
    _SEPARATOR = "<| |>"
    _PIECES_AT_ONCE = 48

    def __init__(self, definition: str):
        super().__init__(definition)
        # Default to a single thread, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._wordwise:
            self._tokenizer.add_special_tokens(
                [AddedToken(self._SEPARATOR, normalized=False)]
            )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.LargeListArray:
        if not self._wordwise or not pieces:
            return pa.array(map(self._encode, pieces), pa.large_list(pa.int32()))
        batches = (
            pieces[i : i + self._PIECES_AT_ONCE]
            for i in range(0, len(pieces), self._PIECES_AT_ONCE)
        )
        ids = np.concatenate(
            [self._encode(self._SEPARATOR.join([*batch, ""])) for batch in batches]
        )
        is_separator = ids == self._tokenizer.token_to_id(self._SEPARATOR)
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), ids[~is_separator]
        )
