"""Document-level text features for any language that separates words with spaces."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.llm.workers import to_utf8_bytes

# Byte classes whose relative frequencies are used as features. The last covers all non-ASCII characters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for chars in _BYTE_CLASSES] for byte in range(256)], np.float64
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_PUNCTUATION = string.punctuation.encode()


def _sqrt_ratio(count: float, total: int) -> float:
    """Return the square root of a ratio, which makes small values easier to distinguish from zero."""
    return math.sqrt(count / total) if total > 0 else 0.0


def describe(text: bytes) -> list[float]:
    """Compute length features, byte and word class ratios, and repetition rates for words, bigrams and lines.

    All features are 0 for an empty text.
    """
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    bigram_count = max(len(words) - 1, 0)
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / max(len(words), 1)),
        math.log1p(len(words) / max(len(lines), 1)),
        *(_sqrt_ratio(count, len(text)) for count in byte_counts.tolist()),
        _sqrt_ratio(sum(map(bytes.isupper, words)), len(words)),
        _sqrt_ratio(
            len(words) - len(text.translate(None, _PUNCTUATION).split()), len(words)
        ),
        _sqrt_ratio(len(words) - len(word_counts), len(words)),
        _sqrt_ratio(max(word_counts.values(), default=1) - 1, len(words)),
        _sqrt_ratio(sum(map(operator.eq, words, words[1:])), bigram_count),
        _sqrt_ratio(bigram_count - len(set(pairwise(words))), bigram_count),
        _sqrt_ratio(len(lines) - len(set(lines)), len(lines)),
        _sqrt_ratio(
            sum(not line.endswith(_SENTENCE_ENDS) for line in lines), len(lines)
        ),
    ]


def text_features(text: Column) -> Column:
    """Return the features from ``describe`` as an array column."""

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(describe, to_utf8_bytes(texts).to_pylist()), pa.list_(pa.float32())
        )

    return extract_features(text)
