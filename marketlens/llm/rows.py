"""Helpers for passing input columns through an operator and for skew-safe joins of rows to their groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.sql_text import quoted
from marketlens.operators.frames import named

MAX_HOT_KEYS = 1000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def content_hash(row: Column) -> Column:
    """Hash a row's content for use as a deterministic tiebreaker."""
    return F.xxhash64(row.cast("string"))


def pack_rows(df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(
        F.struct(*map(column, df.columns)).alias("row"), *named(extra_columns)
    )


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_columns``, which replace input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *extra_columns
    )


def join_groups(
    members: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_col: str,
) -> DataFrame:
    """Left join ``members`` to ``groups``, handling skewed join keys.

    ``groups`` has one row per key with its member count in ``size_col``, and is read three times. Hot keys, which
    hold more than ``1 / MAX_HOT_KEYS`` of the members, use a broadcast join; there are always fewer than
    ``MAX_HOT_KEYS`` of them. Their members are already matched by the time the remaining groups are joined, so they
    are salted by ``salt_col`` to spread them across partitions.
    """
    keys = list(keys)
    value_cols = [name for name in groups.columns if name not in keys]
    is_hot = F.col(size_col) * MAX_HOT_KEYS > groups.agg(F.sum(size_col)).scalar()
    hot = groups.filter(is_hot).select(*keys, F.struct(*value_cols).alias("_hot"))
    cold = groups.select(
        F.struct(*keys, F.lit(0).alias("salt")).alias("_route"),
        F.struct(*value_cols).alias("_other"),
    )
    salt = (
        F.when(F.col("_hot").isNotNull(), F.hash(salt_col)).otherwise(0).alias("salt")
    )
    salted = members.join(F.broadcast(hot), keys, "left").withColumn(
        "_route", F.struct(*keys, salt)
    )
    group_values = [
        F.coalesce("_hot", "_other")[name].alias(name) for name in value_cols
    ]
    return salted.join(cold, "_route", "left").select(*members.columns, *group_values)
