"""Integrity checks for the key, column and foreign key constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.cells import first_violation
from marketlens.operators.frames import aggregate_by, union_all
from marketlens.operators.keys import find_duplicate_rows
from marketlens.operators.parsing import WHOLE_RECORD
from marketlens.schema import EXPORT_TABLES, Table
from marketlens.sources.tables import Source, Tables


def _count_orphans(tables: Tables, child: Table, parent: Table) -> DataFrame:
    (join_key,) = parent.key
    parent_keys = tables.read(parent).selectExpr(join_key, "true AS known")
    return (
        aggregate_by(tables.read(child), [join_key], children="count(*)")
        .join(parent_keys, join_key, "left")
        .selectExpr(
            f"'{child.name}' AS child_table",
            f"'{join_key}' AS child_column",
            f"'{parent.name}' AS parent_table",
            "zeroifnull(sum(children)) AS child_rows",
            "zeroifnull(sum(children) FILTER (WHERE known IS NULL)) AS orphan_rows",
            "count_if(known IS NULL) AS missing_keys",
            f"min({join_key}) FILTER (WHERE known IS NULL) AS first_missing_key",
        )
    )


def foreign_key_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphan rows for each foreign key in the export tables.

    Child rows are aggregated by key before the join to avoid skew from high-volume sellers or products.
    """
    tables = Tables(spark, source)
    return union_all(
        _count_orphans(tables, child, parent)
        for child in EXPORT_TABLES
        for parent in child.parents
    )


def _find_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per invalid cell, with its first failed rule, and one row per duplicate key.

    For a duplicate key, ``violations`` is the number of rows beyond the first.
    """
    stack_args = ", ".join(
        f"'{field.name}', {first_violation(field)}" for field in table.fields
    )
    cell_checks = df.selectExpr(
        f"stack({len(table.fields)}, {stack_args}) AS (column_name, rule)",
        "1L AS violations",
    )
    duplicate_keys = find_duplicate_rows(df.select(*table.key)).selectExpr(
        f"'{WHOLE_RECORD}'", "'key'", "copies - 1"
    )
    return (
        cell_checks.filter("rule IS NOT NULL")
        .union(duplicate_keys)
        .selectExpr(f"'{table.name}' AS table_name", "*")
    )


def stored_rule_violations(
    spark: SparkSession,
    source: Source,
    tables_to_check: Sequence[Table] = EXPORT_TABLES,
) -> DataFrame:
    """Count violations by table, column and rule, to validate stored tables before using them as a warehouse."""
    tables = Tables(spark, source)
    violations = union_all(
        _find_violations(tables.read(table), table) for table in tables_to_check
    )
    return aggregate_by(
        violations, ["table_name", "column_name", "rule"], violations="sum(violations)"
    )
