"""Deterministic sampling by seed and row key, independent of row order, partitioning and task retries."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.scratch import materialize

_DOUBLE_BITS = 53
_OVERSAMPLING_FACTOR = 16


def uniform_hash(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(salt), F.lit(seed), *key_cols)
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def sample_rows(df: DataFrame, key_cols: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement by lowest hash value, or all rows if there are fewer.

    Without a prefilter, every task would send ``n`` rows to the final merge. Counting first gives a threshold
    that keeps slightly more than ``n`` rows in total. The probability of keeping too few is below 1e-30.
    """
    expected_count = n + 12 * math.sqrt(n) + 150
    threshold = df.agg(F.try_divide(F.lit(expected_count), F.count("*"))).scalar()
    candidates = df.withColumn("_draw", uniform_hash(key_cols, seed, "sample")).filter(
        F.col("_draw") < threshold
    )
    return candidates.orderBy("_draw", *key_cols).limit(n).drop("_draw")


def sample_eligible(
    df: DataFrame,
    filter_func: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    n: int,
    seed: int,
) -> DataFrame:
    """Return the same rows as ``sample_rows(filter_func(df), ...)``, optimized for expensive filters such as joins.

    Only the lowest-hash rows are filtered: about ``2 * n`` at first, then more until enough pass or none are left.
    """
    threshold = 2 * n / max(df.count(), 1)
    while True:
        eligible = materialize(
            filter_func(
                materialize(
                    df.filter(uniform_hash(key_cols, seed, "sample") < threshold)
                )
            )
        )
        if threshold >= 1 or eligible.count() >= n:
            return eligible.orderBy(
                uniform_hash(key_cols, seed, "sample"), *key_cols
            ).limit(n)
        threshold *= _OVERSAMPLING_FACTOR
