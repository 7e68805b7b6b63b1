"""Helpers for creating, combining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.functions.sql_text import Sql, quoted


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill`` is set, missing columns are filled with nulls."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=fill)
    return result_df


def named(columns: Mapping[str, Column | Sql]) -> list[Column]:
    """Alias each column or SQL expression with its key in the mapping."""
    return [
        (
            F.expr(f"{column} AS {quoted(name)}")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def aggregate_by(
    df: DataFrame, by: Sequence[Column | str], /, **aggregations: Column | Sql
) -> DataFrame:
    """Return one row per group with the named aggregations."""
    return df.groupBy(*by).agg(*named(aggregations))


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame of literals. Using Arrow gives Spark size statistics and avoids a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
