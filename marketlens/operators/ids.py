"""Compact binary encoding of ID columns to reduce shuffle size.

IDs make up most of the data shuffled by joins, and shuffle compression is ineffective on random digits. Lowercase hex
strings are therefore packed into half as many bytes. Other strings keep their bytes, and a trailing tag byte identifies
the encoding, so packed values are equal if and only if the original strings are. Sort order is not preserved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlens.functions.sql_text import Sql, quoted


def packed(text: Sql) -> Sql:
    """Return a SQL expression that packs a string into binary. Nulls stay null."""
    is_hex = f"octet_length({text}) % 2 = 0 AND NOT {text} RLIKE '[^0-9a-f]'"
    return f"if({is_hex}, concat(unhex({text}), X'00'), concat(binary({text}), X'01'))"


def unpacked(value: Sql) -> Sql:
    """Return a SQL expression that decodes a ``packed`` value to its original string."""
    payload = f"substring({value}, 1, length({value}) - 1)"
    return (
        f"if(substring({value}, -1) = X'00', lower(hex({payload})), string({payload}))"
    )


def _convert_id_columns(
    df: DataFrame, source_type: str, convert: Callable[[Sql], Sql]
) -> DataFrame:
    is_id = {
        quoted(name): name.endswith("_id") and dtype == source_type
        for name, dtype in df.dtypes
    }
    return df.selectExpr(
        *(f"{convert(name)} AS {name}" if is_id[name] else name for name in is_id)
    )


def pack_ids(df: DataFrame) -> DataFrame:
    """Pack the string columns whose names end in ``_id``."""
    return _convert_id_columns(df, "string", packed)


def unpack_ids(df: DataFrame) -> DataFrame:
    """Decode the columns packed by ``pack_ids`` back to strings."""
    return _convert_id_columns(df, "binary", unpacked)
