"""Retry orphan records that arrived before their parent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.functions.cells import MICROSECONDS_FORMAT
from marketlens.functions.sql_text import column_list
from marketlens.operators.frames import literal_table, union_all
from marketlens.operators.parsing import IS_VALID, parse_records
from marketlens.plans.warehouse.fates import (
    INSERTED,
    ORPHAN,
    PRESENT,
    mentioned_keys,
    screened,
    with_parents_checked,
)
from marketlens.plans.warehouse.load_log import LOAD_LOG, LOADED, REJECTED_RECORDS
from marketlens.schema import LOAD_STAGES, ORDERS, Table
from marketlens.session import run_concurrently
from marketlens.sources.scratch import materialize
from marketlens.sources.warehouse import Warehouse

_RECORD_KEY = list(REJECTED_RECORDS.key)

# Rejected records that a retry inserted or found already present. They are excluded from later retries.
RESOLVED_RECORDS = Table(
    "settled_records",
    tuple(field for field in REJECTED_RECORDS.fields if field.name in _RECORD_KEY),
    REJECTED_RECORDS.key,
)


def get_pending_orphans(warehouse: Warehouse) -> DataFrame:
    """Return unresolved orphan records, excluding those from rolled-back files, which need a corrected file instead."""
    successful_loads = warehouse.read(LOAD_LOG).filter(f"status = '{LOADED}'")
    orphans = (
        warehouse.read(REJECTED_RECORDS)
        .filter(f"fate = '{ORPHAN}'")
        .join(successful_loads, "delivery_id", "left_semi")
    )
    return orphans.join(warehouse.read(RESOLVED_RECORDS), _RECORD_KEY, "left_anti")


def _reclassify_orphans(
    warehouse: Warehouse, table: Table, orphans: DataFrame
) -> DataFrame:
    """Recompute ``fate`` for a table's orphans. A key has at most one orphan per file, so window partitions are small."""
    header = ",".join(table.columns)
    record_key_expr = f"struct({column_list(_RECORD_KEY)}) AS kept"
    headers = literal_table(
        warehouse.spark, [(table.name, header)], "file_id string, header_line string"
    )
    raw_records = orphans.selectExpr(
        "table_name AS file_id", "drop_date", record_key_expr, "record_text"
    )
    records = parse_records(raw_records, headers, table, MICROSECONDS_FORMAT).select(
        *table.columns, "drop_date", "kept"
    )
    records = materialize(records)
    existing_keys = {
        t: mentioned_keys(warehouse.read(t), t, [records])
        for t in (table, *table.parents)
    }
    flagged = screened(records, records, table, existing_keys.get)
    validated = with_parents_checked(
        flagged, records, table, existing_keys.get, new_parents={}
    )
    key_window = f"PARTITION BY {column_list(table.key)} ORDER BY drop_date, kept"
    preceding_window = f"{key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    outcome_expr = f"""CASE
        WHEN known OR bool_or({IS_VALID}) OVER ({preceding_window}) THEN '{PRESENT}'
        WHEN {IS_VALID} THEN '{INSERTED}'
        ELSE '{ORPHAN}'
    END"""
    return materialize(
        validated.selectExpr(
            *table.columns, "drop_date", "kept.*", f"{outcome_expr} AS fate"
        )
    )


def retry_orphans(warehouse: Warehouse) -> DataFrame:
    """Retry all pending orphans, orders first and in drop date order, and return each outcome as ``fate``.

    A record is marked present if its key already exists, remains an orphan if a parent is still missing, and is
    otherwise inserted with its source file's lineage. ``child_key`` is the sequence number or review id, and is
    empty for an order. Remaining orphans stay pending for the next retry. Rows inserted by an interrupted run
    are reported as present on the rerun.
    """
    orphans = materialize(get_pending_orphans(warehouse))

    def retry_table(table: Table) -> DataFrame:
        classified = _reclassify_orphans(warehouse, table, orphans)
        warehouse.append(
            table,
            classified.filter(f"fate = '{INSERTED}'").select(
                *table.columns, "drop_date", "delivery_id"
            ),
        )
        child_key = "''" if table is ORDERS else f"string({table.key[-1]})"
        id_exprs = (
            f"'{table.name}' AS table_name",
            "order_id",
            f"{child_key} AS child_key",
        )
        return classified.selectExpr("drop_date", *id_exprs, "fate", *_RECORD_KEY)

    outcomes = union_all(
        df
        for tables in LOAD_STAGES[1:]
        for df in run_concurrently(warehouse.spark, retry_table, tables)
    )
    warehouse.append(
        RESOLVED_RECORDS, outcomes.filter(f"fate != '{ORPHAN}'").select(_RECORD_KEY)
    )
    return outcomes.drop(*_RECORD_KEY)
