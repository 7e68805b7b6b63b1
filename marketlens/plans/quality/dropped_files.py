"""Data quality checks for CSV file drops landed in the ``drop_files`` and ``drop_records`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.sql_text import array_literal, is_in
from marketlens.operators.frames import aggregate_by, literal_table, union_all
from marketlens.operators.keys import join_lookup
from marketlens.operators.parsing import (
    IS_VALID,
    WHOLE_RECORD,
    explode_violations,
    extra_columns,
    missing_columns,
    parse_records,
)
from marketlens.schema import (
    DROP_FILES,
    DROP_RECORDS,
    EXPORT_TABLES,
    ORDER_TABLES,
    ORDERS,
    Table,
)
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import Source, Tables

FILE_KEY = ["drop_date", "table_name"]


class LandedFiles:
    """Landed files that belong to one of the export tables, and their records.

    ``files`` lists each file with arrays of its ``missing`` and ``extra`` header columns. There is at most one
    file per table per day, so the file IDs are safe to collect to the driver. Filtering on them lets each
    table's parser skip the record ranges that belong to other tables.
    """

    def __init__(self, tables: Tables):
        expected_schemas = literal_table(
            tables.spark,
            [(table.name, table.columns) for table in EXPORT_TABLES],
            "table_name string, declared array<string>",
        )
        self._listing = tables.read(DROP_FILES)
        self.files = self._listing.join(expected_schemas, "table_name").selectExpr(
            "file_id",
            *FILE_KEY,
            f"{missing_columns('declared')} AS missing",
            f"{extra_columns('declared')} AS extra",
        )
        self.records = tables.read(DROP_RECORDS)
        self._complete = (
            self.files.filter("size(missing) = 0")
            .select("table_name", "file_id")
            .collect()
        )

    def parsed(self, table: Table) -> DataFrame:
        """Parse the records of the table's files that have a complete header."""
        file_filter = is_in(
            "file_id",
            [file_id for name, file_id in self._complete if name == table.name],
        )
        return parse_records(self.records.filter(file_filter), self._listing, table)


def parse_dropped_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Parse order files with differing headers into one typed table, flagging parse failures.

    Unparseable timestamps become null and are counted in ``bad_cells``. No other validation rules are applied.
    """
    parsed = LandedFiles(Tables(spark, source)).parsed(ORDERS)
    bad_cells = "regexp_count(violations, ':type') AS bad_cells"
    return parsed.selectExpr(
        "record_id", "drop_date", *ORDERS.columns, "malformed", bad_cells
    )


def drop_file_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each file's validation status: absent, bad_header, empty, rejected or accepted.

    One invalid record rejects the whole file. The four order files are expected on every date that has any file.
    """
    tables = Tables(spark, source)
    landed = LandedFiles(tables)
    flagged = (
        landed.parsed(table).selectExpr("file_id", f"NOT {IS_VALID} AS invalid")
        for table in EXPORT_TABLES
    )
    counts = aggregate_by(
        union_all(
            [landed.records.selectExpr("file_id", "true AS listed"), *flagged],
            fill=True,
        ),
        ["file_id"],
        records="count(listed)",
        invalid="count_if(invalid)",
    )
    received = landed.files.join(counts, "file_id", "left").selectExpr(
        *FILE_KEY,
        "zeroifnull(records) AS records",
        "array_join(missing, ',') AS missing_columns",
        "array_join(extra, ',') AS extra_columns",
        "if(size(missing) = 0, zeroifnull(invalid), NULL) AS invalid_records",
    )
    daily_tables = array_literal(table.name for table in ORDER_TABLES)
    expected = (
        tables.read(DROP_FILES)
        .selectExpr("drop_date", f"explode({daily_tables}) AS table_name")
        .distinct()
    )
    status_expr = """CASE
        WHEN records IS NULL THEN 'absent'
        WHEN missing_columns != '' THEN 'bad_header'
        WHEN records = 0 THEN 'empty'
        WHEN invalid_records > 0 THEN 'rejected'
        ELSE 'accepted'
    END"""
    return received.join(expected, FILE_KEY, "full").withColumn(
        "verdict", F.expr(status_expr)
    )


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count warehouse constraint violations by table, column and rule, with the first failing record's ID.

    A valid record that duplicates the key of an earlier valid record in its file violates the ``key`` rule.
    """
    landed = LandedFiles(Tables(spark, source))

    def parse_with_key(table: Table) -> DataFrame:
        key_exprs = ", ".join(f"string({name})" for name in table.key)
        return landed.parsed(table).selectExpr(
            "table_name",
            "file_id",
            "record_id",
            "violations",
            f"array({key_exprs}) key",
        )

    parsed = materialize(union_all(map(parse_with_key, EXPORT_TABLES)))
    valid = parsed.filter(IS_VALID)
    key_counts = aggregate_by(
        valid, ["file_id", "key"], original="min(record_id)", copies="count(*)"
    )
    duplicates = join_lookup(
        valid, key_counts.filter("copies > 1"), ["file_id", "key"]
    ).filter("record_id > original")
    duplicates = duplicates.select(parsed.columns).withColumn(
        "violations", F.lit(f"{WHOLE_RECORD}:key")
    )
    violations = explode_violations(parsed.unionByName(duplicates))
    return aggregate_by(
        violations,
        ["table_name", "column_name", "rule"],
        violations="count(*)",
        first_record_id="min(record_id)",
    )
