"""Parse raw CSV records into typed, validated rows using each file's own header."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.functions import cells
from marketlens.functions.sql_text import Sql, array_literal, column_list
from marketlens.schema import Table

# Placeholder column name for record-level validation rules.
WHOLE_RECORD = "*"

HEADER_NAMES: Sql = cells.normalized_header_names("header_line")

# True if a parsed record passes all of its table's validation rules.
IS_VALID: Sql = "violations = ''"


def missing_columns(expected: Sql) -> Sql:
    """Return the sorted names in the ``expected`` array that ``header_line`` lacks, or all if there is no header."""
    return f"array_sort(coalesce(array_except({expected}, {HEADER_NAMES}), {expected}))"


def extra_columns(expected: Sql) -> Sql:
    """Return the sorted, distinct raw names in ``header_line`` that match no column in the ``expected`` array."""
    raw_names = f"coalesce({cells.raw_header_names('header_line')}, {expected})"
    unmatched = f"filter({raw_names}, name -> NOT array_contains({expected}, {cells.normalize_header_name('name')}))"
    return f"array_sort(array_distinct({unmatched}))"


def _violations(table: Table) -> Sql:
    rules = {
        field.name: cells.first_violation(field, f"_text_{field.name}")
        for field in table.fields
    }
    violation_exprs = ", ".join(f"'{name}:' || {rule}" for name, rule in rules.items())
    return (
        f"if(_cells IS NULL, '{WHOLE_RECORD}:shape', concat_ws(',', {violation_exprs}))"
    )


def parse_records(
    records: DataFrame,
    files: DataFrame,
    table: Table,
    time_format: str = cells.WHOLE_SECONDS_FORMAT,
) -> DataFrame:
    """Parse ``record_text`` into the table's schema for each record whose ``file_id`` is in ``files``.

    Column positions come from each file's ``header_line``, so different layouts are parsed in a single pass.
    The other columns of both inputs are kept. Adds the table's columns, ``malformed`` (the text is not a single
    record with the header's column count) and ``violations``, a comma-separated list such as
    ``price:type,seller_id:required`` that is empty for a valid record. Invalid data never raises an error.
    """
    positions = f"transform({array_literal(table.columns)}, wanted -> int(array_position({HEADER_NAMES}, wanted)) - 1)"
    layouts = files.selectExpr(
        "* EXCEPT (header_line)",
        f"size({HEADER_NAMES}) AS _width",
        f"{positions} AS _at",
    )
    parsed = records.join(layouts, "file_id")
    passthrough_cols = [name for name in parsed.columns if not name.startswith("_")]

    # Use one projection per step, otherwise Spark would split the record again for every cell reference.
    for projection in (
        [f"{cells.split_record('record_text')} AS _split"],
        ["if(array_size(_split) = _width, _split, NULL) AS _cells"],
        [
            f"get(_cells, _at[{index}]) AS _cell_{name}"
            for index, name in enumerate(table.columns)
        ],
        [
            f"{cells.unquote_cell(f'_cell_{name}')} AS _text_{name}"
            for name in table.columns
        ],
        [
            f"{cells.parse_value(f'_text_{field.name}', field, time_format)} AS {field.name}"
            for field in table.fields
        ],
    ):
        parsed = parsed.selectExpr("*", *projection)
    row = f"struct({column_list(table.columns)}, _cells IS NULL AS malformed, {_violations(table)} AS violations)"
    # The generator blocks predicate pushdown, which would copy the projections above into every downstream filter.
    return parsed.selectExpr(*passthrough_cols, f"inline(array({row}))")


def explode_violations(records: DataFrame) -> DataFrame:
    """Explode ``violations`` into one row per violation, with its ``column_name`` and ``rule``."""
    entry = "struct(split_part(entry, ':', 1) AS column_name, split_part(entry, ':', 2) AS rule)"
    entries = f"transform(split(violations, ','), entry -> {entry})"
    return records.filter(f"NOT {IS_VALID}").selectExpr(
        "* EXCEPT (violations)", f"inline({entries})"
    )
