"""Byte-pair encoding (BPE) using forced token boundaries, and the corresponding decoding.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can join them, so
a word can safely be split between them. Merges are applied to each fragment independently and the token IDs are
concatenated. The output matches the ``tokenizers`` library, which is used here only for normalization and
pre-tokenization.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.encoding import Encoder, is_plain, get_pipeline_steps
from marketlens.llm.workers import lengths_to_offsets

# Fragments up to this length use vectorized merging, which is quadratic in the fragment length.
_SHORT_FRAGMENT_LENGTH = 48
_TOMBSTONE = -1
_EMPTY_VOCABULARY = {
    "added_tokens": [],
    "model": {"type": "BPE", "vocab": {}, "merges": []},
}


def _byte_alphabet() -> dict[str, int]:
    """Map each byte-level character to its byte value. Printable non-space bytes keep their own code point."""
    substitutes = map(chr, count(256))
    return {
        (
            chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        ): byte
        for byte in range(256)
    }


def _require_supported(config: dict) -> None:
    model = config["model"]
    steps = get_pipeline_steps(config, "pre_tokenizer")
    if model["type"] != "BPE" or not steps or steps[-1]["type"] != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level BPE")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"the tokenizer's option {option} is not supported")
    suffixes = {"", model["end_of_word_suffix"] or ""}
    if any(
        char + suffix not in model["vocab"]
        for char in _byte_alphabet()
        for suffix in suffixes
    ):
        raise ValueError("the vocabulary must have a token for every byte")
    if not all(map(is_plain, config["added_tokens"])):
        raise ValueError("added tokens must be matched as they are written")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {config['decoder']['type']} is not supported")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class MergeTable:
    """BPE merge rules. Within a fragment, the lowest rank is applied first, with ties broken left to right."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, self._results = np.array(merges, np.int64).reshape(-1, 3).T
        self._no_rank = len(merges)
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._rank_of_pair = {merge[:2]: rank for rank, merge in enumerate(merges)}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_rank
        )

    def apply(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Apply merges in place within each fragment of ``ids``. Unused slots are set to ``_TOMBSTONE``."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        for i in np.flatnonzero(lengths > _SHORT_FRAGMENT_LENGTH):
            self._merge_long(ids[offsets[i] : offsets[i + 1]])
        self._merge_short(ids, starts, lengths)

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Batch equal-length fragments as matrix rows. After one merge, a row moves to the next shorter batch."""
        row_starts = rows = ranks = np.empty(0, np.int64)
        for length in range(_SHORT_FRAGMENT_LENGTH, 1, -1):
            columns = np.arange(length)
            new_starts = starts[lengths == length]
            new_rows = ids[new_starts[:, None] + columns]
            ids[new_starts[:, None] + columns] = _TOMBSTONE
            row_starts = np.append(row_starts, new_starts)
            rows = np.append(rows, new_rows).reshape(-1, length)
            ranks = np.append(
                ranks, self._ranks_of(new_rows[:, :-1], new_rows[:, 1:])
            ).reshape(-1, length - 1)

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks < self._no_rank
            ids[row_starts[~can_merge, None] + columns] = rows[~can_merge]
            rows = rows[can_merge[:, None] & (columns != merge_pos[:, None])].reshape(
                -1, length - 1
            )
            ranks = ranks[
                can_merge[:, None] & (columns[:-1] != merge_pos[:, None])
            ].reshape(len(rows), length - 2)
            row_starts = row_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            rows[np.arange(len(merge_pos)), merge_pos] = self._results[
                min_ranks[can_merge]
            ]
            for pair_pos in (merge_pos - 1, merge_pos):
                idx = np.flatnonzero((pair_pos >= 0) & (pair_pos < length - 2))
                ranks[idx, pair_pos[idx]] = self._ranks_of(
                    rows[idx, pair_pos[idx]], rows[idx, pair_pos[idx] + 1]
                )
        ids[row_starts] = rows.ravel()

    def _merge_long(self, fragment: np.ndarray) -> None:
        """Apply merges using a min-heap of adjacent pairs in a doubly linked list.

        The trailing ``_TOMBSTONE`` is the sentinel for both ends, since index -1 wraps around to it.
        """
        ids = [*fragment.tolist(), _TOMBSTONE]
        ranks = [
            *self._ranks_of(fragment[:-1], fragment[1:]).tolist(),
            self._no_rank,
            self._no_rank,
        ]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank < self._no_rank]
        heapify(heap)
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = (
                int(self._results[rank]),
                _TOMBSTONE,
                self._no_rank,
            )
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = self._rank_of_pair.get(
                    (ids[left], ids[right]), self._no_rank
                )
                if ranks[left] < self._no_rank:
                    heappush(heap, (ranks[left], left))
        fragment[:] = ids[:-1]


class ForcedBoundaryCodec(Encoder):
    """Executor-side byte-level BPE codec that holds the vocabulary and merges. End-of-word suffixes are optional."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        _require_supported(config)
        tokenizer = Tokenizer.from_str(json.dumps(config | _EMPTY_VOCABULARY))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        model = config["model"]
        alphabet = _byte_alphabet()
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [
                tuple(vocabulary[token] for token in (*pair, "".join(pair)))
                for pair in merges
            ]
        )

        # Represent each added token as a one-character word, using a unique placeholder outside the byte alphabet.
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_letters = dict(
            zip(added_tokens, map(chr, count(ord(max(alphabet)) + 1)))
        )
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})").split
        chars = list(map(chr, range(ord(max(alphabet)) + 1)))
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(
                        vocabulary.get(char + token_suffix, _TOMBSTONE)
                        for char in chars
                    ),
                    *added_tokens.values(),
                ]
            )
            for token_suffix in ("", suffix)
        )
        # The newline separator is not in the alphabet, so pairs containing it are never looked up.
        byte_tokens = (
            token.removesuffix(suffix)
            for token in vocabulary
            if alphabet.keys() >= set(token)
        )
        code_points = _code_points("\n".join(byte_tokens))
        self._joinable = np.zeros((len(self._inner_ids),) * 2, bool)
        self._joinable[code_points[:-1], code_points[1:]] = True

        self._writes_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        id_to_bytes = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            is_byte_level = self._writes_bytes and alphabet.keys() >= set(token)
            id_to_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.large_binary())

    def _words(self, chunk: str) -> Iterator[str]:
        for part in self._around_added(chunk):
            if part in self._added_letters:
                yield self._added_letters[part]
            else:
                for word, _ in self._split(self._normalize(part)):
                    yield word

    def forced_boundaries(self, chars: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the byte boundaries that no token can span, including both ends of the input."""
        boundaries = np.ones(len(chars) + 1, bool)
        boundaries[1:-1] = ~self._joinable[chars[:-1], chars[1:]]
        return boundaries

    def _encode_pieces(self, chunks: list[str]) -> pa.LargeListArray:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            words += self._words(chunk)
            chunk_offsets.append(len(words))
        chars = _code_points("".join(words))
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        ids = self._inner_ids[chars]
        word_ends = word_offsets[1:] - 1
        ids[word_ends] = self._final_ids[chars[word_ends]]
        boundaries = self.forced_boundaries(chars)
        boundaries[word_offsets] = True
        self._merges.apply(ids, np.flatnonzero(boundaries))
        offsets = lengths_to_offsets(ids != _TOMBSTONE)[word_offsets[chunk_offsets]]
        return pa.LargeListArray.from_arrays(
            offsets, ids[ids != _TOMBSTONE].astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text. If the tokenizer has no decoder, join the tokens with spaces."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        separator = pa.scalar(b"" if self._writes_bytes else b" ", pa.large_binary())
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class BytePairCodec:
    """Column functions for encoding and decoding with a byte-level BPE loaded from a ``tokenizers`` JSON file.

    The functions run row by row without a shuffle, so row IDs, other columns and duplicate rows do not affect them.
    They do not truncate, pad or add tokens. Special token strings in the text are encoded as those tokens.
    Unsupported tokenizers raise a ``ValueError`` in the first task.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._codec = ForcedBoundaryCodec.distribute(spark, path)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs. Null or empty text returns an empty array."""
        get_codec = self._codec

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return get_codec().encode(texts)

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, keeping special tokens and skipping null or unknown IDs. A null array gives ''."""
        get_codec = self._codec

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return get_codec().decode(ids)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF pass, returning a struct of ``token_ids`` and ``decoded`` text."""
        get_codec = self._codec

        @F.arrow_udf("token_ids array<int>, decoded string")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
            )

        return round_trip(text)
