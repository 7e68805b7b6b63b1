"""Sequential, record-by-record reference implementation of the load rules, used to verify the Spark loads."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from marketlens import schema
from tests.comparing import connect_duckdb
from tests.shops import ALL_TABLES


class InvalidRecord(ValueError):
    pass


def read_shop(folder: str) -> dict[str, list[tuple]]:
    connection = connect_duckdb(folder)
    return {
        table.name: connection.execute(f"FROM {table.name}").fetchall()
        for table in ALL_TABLES
    }


def _require(condition) -> None:
    if not condition:
        raise InvalidRecord


def _parsed(text: str, field: schema.Field):
    if text == "" or field.type == schema.STRING:
        return text
    if field.type == schema.TIMESTAMP:
        _require(len(text) == 19)
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if field.type == schema.INT:
        _require(re.fullmatch("-?[0-9]+", text) and -(2**31) <= int(text) < 2**31)
        return int(text)
    _require(re.fullmatch(r"-?[0-9]{1,20}(\.[0-9]+)?", text))
    precision, scale = map(int, re.findall("[0-9]+", field.type))
    value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    _require(abs(value) < 10 ** (precision - scale))
    return value


def _validate_value(value, field: schema.Field):
    if value in (None, ""):
        _require(not field.required)
        return None
    value = value.rjust(5, "0") if field.is_zip else value
    _require(field.max_length is None or len(value) <= field.max_length)
    _require(field.pattern is None or re.fullmatch(field.pattern, value))
    _require(not field.allowed or value in field.allowed)
    _require(field.minimum is None or value >= field.minimum)
    return value


def _validate_row(table: schema.Table, values) -> tuple | None:
    try:
        return tuple(map(_validate_value, values, table.fields))
    except ValueError:
        return None


def _parse_record(table: schema.Table, header: list[str], text: str) -> tuple | None:
    cells = next(csv.reader(io.StringIO(text, newline="")), [""])
    has_stray_quote = '"' in re.sub(r'(?<![^,])"(?:[^"]|"")*"(?![^,])', "", text)
    if has_stray_quote or len(cells) != len(header):
        return None
    return _validate_row(
        table,
        (_parsed(cells[header.index(field.name)], field) for field in table.fields),
    )


def _select_columns(table: schema.Table, row: tuple, columns) -> tuple:
    values = dict(zip(table.columns, row, strict=True))
    return tuple(
        values[name].rjust(5, "0") if name in table.zip_columns else values[name]
        for name in columns
    )


def _load_file(
    warehouse: dict[str, list],
    table: schema.Table,
    rows: list,
    on_orphan=lambda orphan: None,
) -> Counter:
    match_columns = table.loaded_once_per or table.key
    existing_keys = {
        _select_columns(table, row, match_columns) for row in warehouse[table.name]
    }
    parent_keys = {
        parent: {
            _select_columns(parent, row, parent.key) for row in warehouse[parent.name]
        }
        for parent in table.parents
    }
    outcome_counts, seen_keys = Counter(), set()
    for row in rows:
        if row is None:
            outcome_counts["invalid"] += 1
            continue
        if _select_columns(table, row, table.key) in seen_keys:
            outcome_counts["duplicate"] += 1
        elif _select_columns(table, row, match_columns) in existing_keys:
            outcome_counts["present"] += 1
        elif any(
            _select_columns(table, row, parent.key) not in keys
            for parent, keys in parent_keys.items()
        ):
            outcome_counts["orphan"] += 1
            on_orphan(row)
        else:
            outcome_counts["inserted"] += 1
            warehouse[table.name].append(row)
        seen_keys.add(_select_columns(table, row, table.key))
    return outcome_counts
