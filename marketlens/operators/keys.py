"""Skew-tolerant joins, deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.sql_text import Sql, column_list, is_in, quoted
from marketlens.operators.frames import aggregate_by
from marketlens.operators.ids import pack_ids, unpack_ids

# Maximum number of IDs to push down as an IN filter. A longer list would match nearly every row group anyway.
MAX_PUSHDOWN_IDS = 500

# Maximum number of keys to broadcast directly, and maximum size in 64-bit words of the Bloom filter used above that.
MAX_BROADCAST_KEYS = 200_000
BLOOM_FILTER_WORDS = 1 << 20


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join to a lookup table with one row per key, usually an aggregate.

    Adaptive query execution splits a skewed key only if both sides of a join come directly from a shuffle,
    but a plain join to an aggregate reuses the aggregate's partitioning. Null-safe equality forces a
    separate shuffle on each side, unless Spark finds one of them small enough to broadcast.

    With no key columns, ``lookup_df`` must be a single row and is added through a scalar subquery.
    """
    if not key_cols:
        lookup_row = lookup_df.select(F.struct("*")).scalar()
        return df.withColumn("_only", lookup_row).select(*df.columns, "_only.*")
    aliases = {name: f"_key_{name}" for name in key_cols}
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(alias)}" for name, alias in aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def left_join_by_id(df: DataFrame, lookup_df: DataFrame, id_col: str) -> DataFrame:
    """Left-join to a lookup table with one row per ID. All IDs are packed for the shuffle; null IDs never match."""
    return unpack_ids(
        join_lookup(
            pack_ids(df),
            pack_ids(lookup_df.filter(F.isnotnull(id_col))),
            [id_col],
            "left",
        )
    )


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return rows whose key may be in ``keys_df``, or the rest with ``left_anti``, without shuffling ``df``.

    Each key in ``keys_df`` sets one bit in a bounded-size bitmap, so the false positive rate grows with the key count.
    """
    # Cast to a common type, because equal values of different types hash differently.
    common_dtypes = df.select(*key_cols).union(keys_df.select(*key_cols)).dtypes
    key_hash = f"xxhash64({', '.join(f'CAST({quoted(name)} AS {dtype})' for name, dtype in common_dtypes)})"
    word = f"pmod(shiftright({key_hash}, 6), {BLOOM_FILTER_WORDS})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = aggregate_by(
        keys_df.selectExpr(f"{word} AS _word", f"{bit} AS _bit"),
        ["_word"],
        _bits="bit_or(_bit)",
    )
    return df.join(
        F.broadcast(bitmap), F.expr(f"{word} = _word AND ({bit} & _bits) != 0"), how
    )


def join_sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` ``join_lookup`` against a materialized table that few rows match.

    Only candidate matches are shuffled.
    """
    key_count = lookup_df.count()
    if key_count <= MAX_BROADCAST_KEYS:
        return join_lookup(
            df,
            F.broadcast(lookup_df) if key_count else lookup_df.limit(0),
            key_cols,
            how,
        )
    candidates, unmatched = (
        bloom_filter_rows(df, lookup_df, key_cols, mode)
        for mode in ("left_semi", "left_anti")
    )
    return join_lookup(candidates, lookup_df, key_cols, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def with_placeholders(
    details: DataFrame, parents: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a key-only placeholder row for each parent that has no detail rows.

    An inner join to the parents is then equivalent to a left join from them. Spark can split a skewed key
    in an inner join, but not on the right side of a left join.
    """
    missing_keys = parents.select(*key_cols).join(
        details.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )
    return details.unionByName(missing_keys, allowMissingColumns=True)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Sql], keep: int = 1
) -> DataFrame:
    """Return the first ``keep`` rows per key, ordered by sort expressions such as ``answered NULLS LAST``.

    Spark applies a ``row_number`` limit both before and after the shuffle, so each task shuffles at most
    ``keep`` rows per key, however many duplicates it holds.
    """
    row_number = f"row_number() OVER (PARTITION BY {column_list(key_cols)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _position")
        .filter(f"_position <= {keep}")
        .drop("_position")
    )


def find_duplicate_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Sql],
    position_cols: Sequence[str],
) -> DataFrame:
    """Return the unique ``position_cols`` of each row that ``first_per_key`` would drop. Scans ``df`` three times.

    Only key hashes are shuffled at first. Rows with a duplicate hash are then compared on the full key.
    """
    hashed = df.selectExpr("*", f"xxhash64({column_list(key_cols)}) AS _hash")
    candidates = bloom_filter_rows(
        hashed, find_duplicate_rows(hashed.select("_hash")), ["_hash"]
    )
    return candidates.select(*position_cols).join(
        first_per_key(candidates, key_cols, order_by), list(position_cols), "left_anti"
    )


def prefilter_by_ids(existing: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """Prefilter ``existing`` before a join to the rows whose ID may be in ``batch``. False positives are possible.

    The IDs of a small batch are pushed down to the scan, which then skips row groups that cannot contain them. Larger
    batches use ``bloom_filter_rows``.
    """
    ids = [
        value for (value,) in batch.select(id_col).dropna().take(MAX_PUSHDOWN_IDS + 1)
    ]
    return (
        existing.filter(is_in(id_col, ids))
        if len(ids) <= MAX_PUSHDOWN_IDS
        else bloom_filter_rows(existing, batch, [id_col])
    )


def matching_keys(
    existing: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``existing`` that also occur in ``batch``, whose keys should be unique.

    If the batch is small enough to broadcast, Spark pushes the join below the ``distinct`` and only scans the
    existing keys. Otherwise they are deduplicated before the shuffle, and a bucketed table avoids that shuffle.
    """
    return (
        existing.select(*key_cols)
        .distinct()
        .join(batch.select(*key_cols), list(key_cols), "left_semi")
    )


def find_new_rows(
    batch: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose full key is not in ``existing``. Scans the batch twice."""
    return join_lookup(
        batch, matching_keys(existing, batch, key_cols), key_cols, "left_anti"
    )


def upsert_by_key(
    existing: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates``, plus the existing rows whose key is not in ``updates``."""
    combined = existing.selectExpr("*", "false AS _newer").unionByName(
        updates.selectExpr("*", "true AS _newer")
    )
    recency_rank = (
        f"rank() OVER (PARTITION BY {column_list(key_cols)} ORDER BY _newer DESC)"
    )
    return (
        combined.selectExpr("*", f"{recency_rank} AS _age")
        .filter("_age = 1")
        .drop("_newer", "_age")
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its count in ``copies``. Nulls compare as equal."""
    return aggregate_by(df, df.columns, copies="count(*)").filter("copies > 1")


def require_unique(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise ``DuplicateKeyError`` with an example key if any key is duplicated."""
    duplicate = find_duplicate_rows(df.select(*key_cols)).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"{table_name} repeats its key: {duplicate.asDict()}")
