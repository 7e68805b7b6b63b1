"""Incrementally update a warehouse's KPI table from newly loaded rows, without rescanning the order history.

Loads only append whole Parquet files, so new rows are found by tracking processed files. Narrow ledger tables hold
the state they are joined to: orders and payments by purchase month, and each unique customer's first purchases.
Each entry records its effective load date (``night``), so a backlog is joined once but can be applied date by date.
Every step is idempotent, and a load date is checkpointed only after the KPI table is updated, so an interrupted run
loses no data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from datetime import date, datetime, timedelta
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import date_of
from marketlens.functions.numbers import MONEY, null_to_zero
from marketlens.functions.sql_text import all_not_null, column_list, literal, is_in
from marketlens.operators.frames import aggregate_by, literal_table, union_all
from marketlens.operators.ids import pack_ids, unpack_ids
from marketlens.operators.keys import left_join_by_id, prefilter_by_ids
from marketlens.plans.facts import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from marketlens.plans.warehouse.kpis import (
    KPI_METRICS,
    KPI_DATE,
    KPI_DDL,
    PAYMENT_LEDGER,
    kpi_table,
    aggregate_ledger_by_day,
)
from marketlens.schema import CUSTOMERS, ORDERS, PAYMENTS, Field, Table
from marketlens.session import run_concurrently
from marketlens.sources.files import join_path
from marketlens.sources.folders import empty_dataframe
from marketlens.sources.ledgers import Ledger, distinct_days
from marketlens.sources.scratch import materialize, scratch_scope
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.warehouse import Warehouse

# Lookback window for matching payments to orders. Older months are scanned only for payments that remain unmatched.
RECENT_WINDOW = timedelta(days=62)

_KPI_DATE_FIELD = Field(KPI_DATE, "date")
_LOAD_DATE_FIELD = Field("night", "date")
_PURCHASES = Table(
    "purchases", (Field("order_id"), _KPI_DATE_FIELD, _LOAD_DATE_FIELD), ORDERS.key
)
_PAYMENTS = Table(
    PAYMENT_LEDGER.name, (*PAYMENT_LEDGER.fields, _LOAD_DATE_FIELD), PAYMENTS.key
)
_FIRST_PURCHASES = Table(
    "first_purchases",
    (Field(CUSTOMER_UNIQUE_ID), _KPI_DATE_FIELD, _LOAD_DATE_FIELD),
    (CUSTOMER_UNIQUE_ID, KPI_DATE, "night"),
)

# Rows imported from existing tables can be orphans. They are staged here in case their parent arrives in a later load.
_UNMATCHED_ORDERS = Table(
    "unclaimed_orders",
    (Field("order_id"), Field("customer_id"), _KPI_DATE_FIELD),
    ORDERS.key,
)
_UNMATCHED_PAYMENTS = Table("unclaimed_payments", PAYMENT_LEDGER.fields, PAYMENTS.key)

_PREVIOUS_METRICS = ("previous_orders", "previous_gmv", "previous_new_customers")
_METRIC_FIELDS = map(
    Field, (*KPI_METRICS, *_PREVIOUS_METRICS), 2 * ("bigint", MONEY, "bigint")
)
REVISIONS = Table(
    "kpi_revisions",
    (Field("drop_date", "date"), _KPI_DATE_FIELD, *_METRIC_FIELDS),
    ("drop_date", KPI_DATE),
)

_SOURCE_TABLES = (ORDERS, PAYMENTS, CUSTOMERS)
_PROGRESS_SCHEMA = "table_name string, file string, night date, done boolean"

# Sentinel load date for rows that did not come from a landed file.
_MIN_DATE = date.min
_DROP_DATE_EXPR = f"coalesce(drop_date, {literal(_MIN_DATE)})"

# A ledger entry with a null load date is always in effect.
_LOAD_DATE_EXPR = f"coalesce(night, {literal(_MIN_DATE)})"

_MetricsByDay = dict[date, tuple]


def _date_range(dates: Collection[date]) -> set[date]:
    """Return every date from the earliest to the latest of ``dates``, inclusive."""
    ordinals = [day.toordinal() for day in dates]
    return set(
        map(
            date.fromordinal,
            range(min(ordinals, default=1), max(ordinals, default=0) + 1),
        )
    )


def _keep_first_arrivals(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep only the rows from each key's earliest load date. Rows with a null in any key column are always kept."""
    earliest_load_expr = (
        f"min(night) OVER (PARTITION BY {column_list(key_columns)}) AS _earliest"
    )
    return (
        df.selectExpr("*", earliest_load_expr)
        .filter(f"night = _earliest OR NOT ({all_not_null(key_columns)})")
        .drop("_earliest")
    )


class IncrementalKpiUpdater:
    """Maintains a warehouse's ``daily_kpis`` table so that it matches a full recomputation.

    The first update scans the whole warehouse, as does the first update after a deletion.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        version_key = "-".join(
            (warehouse.edition(table) or "0")[:8] for table in _SOURCE_TABLES
        )
        state_dir = join_path(warehouse.folder, "kpi_ledgers", version_key)
        self._purchases, self._payments, self._firsts = (
            Ledger(self._spark, state_dir, table, KPI_DATE)
            for table in (_PURCHASES, _PAYMENTS, _FIRST_PURCHASES)
        )
        self._unclaimed = Warehouse(self._spark, state_dir)
        self._progress = SnapshotTable(
            self._spark, state_dir, "progress", own_versions_kept=2
        )
        self._revisions = SnapshotTable(
            self._spark, warehouse.folder, REVISIONS.name, REVISIONS.key
        )
        self._kpis = kpi_table(self._spark, warehouse.folder)

    def revisions(self) -> DataFrame:
        """Return the change log: new and previous metrics for each KPI date that a drop date added or changed."""
        return (
            self._revisions.read()
            if self._revisions.exists()
            else empty_dataframe(self._spark, REVISIONS)
        )

    def revise(self, run_time: datetime, night_by_night: bool = False) -> DataFrame:
        """Process all new rows, set ``updated_at`` to ``run_time`` on changed dates, and return the KPI table.

        A backlog is processed as one batch and logged under its last drop date, unless ``night_by_night`` is set.
        """
        is_first_run = not self._progress.exists()
        saved_progress = [] if is_first_run else self._progress.read().collect()
        progress = self._with_new_files({row[:3]: row.done for row in saved_progress})
        pending_dates = {
            load_date for (_, _, load_date), done in progress.items() if not done
        }
        load_dates = sorted(
            pending_dates | {_MIN_DATE} if is_first_run else pending_dates
        )
        watermark = max(
            (load_date for (_, _, load_date), done in progress.items() if done),
            default=_MIN_DATE,
        )
        # Late-arriving files all take effect at the watermark, so each late load date needs its own batch.
        late_batches = [
            [load_date] for load_date in load_dates if load_date <= watermark
        ]
        for batch_dates in filter(
            None,
            (
                [*late_batches, load_dates[len(late_batches) :]]
                if night_by_night
                else [load_dates]
            ),
        ):
            pending_entries = [
                entry
                for entry, done in progress.items()
                if not done and entry[2] in batch_dates
            ]
            revision_dates = batch_dates if night_by_night else batch_dates[-1:]
            effective_from = max(revision_dates[0], watermark)
            with scratch_scope(self._spark):
                affected_dates, deltas = self._take_in(
                    batch_dates,
                    None if is_first_run else pending_entries,
                    effective_from,
                )
            for load_date in self._revise_in_turn(
                revision_dates,
                effective_from,
                affected_dates,
                deltas,
                run_time,
                from_scratch=is_first_run,
            ):
                progress |= {
                    entry: True for entry in pending_entries if entry[2] <= load_date
                }
                progress_rows = [(*entry, done) for entry, done in progress.items()]
                self._progress.publish(
                    literal_table(
                        self._spark, progress_rows, _PROGRESS_SCHEMA
                    ).coalesce(1)
                )
            is_first_run = False
        return self._kpis.read()

    def _with_new_files(
        self, progress: dict[tuple[str, str, date], bool]
    ) -> dict[tuple[str, str, date], bool]:
        """Return ``progress`` with pending (table, file, load date) entries added for newly discovered files."""
        seen_files = {file for _, file, _ in progress}
        new_entries = []
        for table in _SOURCE_TABLES:
            paths_by_name = {
                file.rpartition("/")[2]: file
                for file in self._warehouse.appended(table).inputFiles()
            }
            if new_files := [
                file for file in paths_by_name.values() if file not in seen_files
            ]:
                file_dates_df = (
                    self._warehouse.appended(table, new_files)
                    .selectExpr("_metadata.file_name", _DROP_DATE_EXPR)
                    .distinct()
                )
                new_entries += [
                    (table.name, paths_by_name[name], load_date)
                    for name, load_date in file_dates_df.collect()
                ]
        return progress | dict.fromkeys(new_entries, False)

    def _take_in(
        self,
        load_dates: list[date],
        pending_entries: list[tuple[str, str, date]] | None,
        effective_from: date,
    ) -> tuple[set[date], dict[date, _MetricsByDay]]:
        """Ingest rows for ``load_dates`` into the ledgers from the files in ``pending_entries``, or all files if None.

        No row takes effect before ``effective_from``. Returns the affected KPI dates and, if there are later
        load dates, the metric deltas for each load date.
        """

        def read_new_rows(table: Table) -> DataFrame:
            files = sorted(
                {file for name, file, _ in pending_entries or () if name == table.name}
            )
            df = (
                self._warehouse.read(table)
                if pending_entries is None
                else self._warehouse.appended(table, files)
            )
            return df.filter(is_in(_DROP_DATE_EXPR, load_dates))

        is_first_run = pending_entries is None
        is_backlog = load_dates[-1] > effective_from
        effective_date = F.expr(f"greatest(drop_date, {literal(effective_from)})")
        orders_df, payments_df, customers_df = (
            read_new_rows(table).withColumn("night", effective_date)
            for table in _SOURCE_TABLES
        )
        orders_df = orders_df.select(
            "order_id", "customer_id", date_of(PURCHASED_AT).alias(KPI_DATE), "night"
        )
        # Skip materializing on the first run: a copy of all orders is no cheaper to read than the source table.
        orders_df = orders_df if is_first_run else materialize(orders_df)
        order_dates = distinct_days(orders_df, KPI_DATE)
        buyers_df = (
            customers_df
            if is_first_run
            else prefilter_by_ids(
                self._warehouse.read(CUSTOMERS), orders_df, "customer_id"
            )
        )
        steps = [
            lambda: self._record_payments(
                orders_df,
                payments_df,
                max([load_dates[-1], *order_dates]),
                is_first_run,
                is_backlog,
            ),
            lambda: self._record_buyers(
                orders_df,
                customers_df,
                buyers_df.select("customer_id", CUSTOMER_UNIQUE_ID),
                effective_from,
                is_backlog,
            ),
        ]
        self._purchases.record(
            (
                _keep_first_arrivals(orders_df, ["order_id", KPI_DATE])
                if is_backlog
                else orders_df
            ),
            order_dates,
        )
        paid_order_dates, (first_purchase_dates, customer_deltas_df) = run_concurrently(
            self._spark, lambda step: step(), steps
        )
        for ledger, dates in (
            (self._purchases, order_dates),
            (self._payments, paid_order_dates),
            (self._firsts, first_purchase_dates),
        ):
            ledger.compact(dates)
        deltas = (
            self._changes(
                orders_df,
                customer_deltas_df,
                order_dates | paid_order_dates,
                effective_from,
            )
            if is_backlog
            else {}
        )
        return order_dates | paid_order_dates | first_purchase_dates, deltas

    def _record_payments(
        self,
        orders_df: DataFrame,
        payments_df: DataFrame,
        latest_date: date,
        from_scratch: bool,
        is_backlog: bool,
    ) -> set[date]:
        """Write payments to the ledger under their orders' purchase dates, and return those dates."""
        # A payment takes effect only once both it and its order have been loaded.
        effective_date = F.greatest("night", "order_night")
        order_load_dates_df = aggregate_by(orders_df, ["order_id"], night="min(night)")
        resolved_df = (
            self._unclaimed.read(_UNMATCHED_PAYMENTS)
            .drop(KPI_DATE)
            .join(order_load_dates_df, "order_id")
        )
        pending_df = payments_df.select(resolved_df.columns).union(resolved_df)
        affected_dates = set()
        if is_backlog:
            pending_df = materialize(_keep_first_arrivals(pending_df, PAYMENTS.key))
        lookback_start = (
            max(latest_date, _MIN_DATE + RECENT_WINDOW) - RECENT_WINDOW
        ).replace(day=1)
        # In a full rebuild few payments are recent, so trying the lookback window first would join most of them twice.
        for month_range in (
            [(date.min, date.max)]
            if from_scratch
            else [(lookback_start, date.max), (date.min, lookback_start)]
        ):
            purchases_df = self._purchases.between(*month_range)
            candidates_df = (
                purchases_df
                if from_scratch
                else prefilter_by_ids(purchases_df, pending_df, "order_id")
            )
            joined_df = left_join_by_id(
                pending_df,
                candidates_df.withColumnRenamed("night", "order_night"),
                "order_id",
            )
            joined_df = materialize(
                joined_df.withColumn("night", effective_date).drop("order_night")
            )
            purchase_dates = distinct_days(joined_df, KPI_DATE)
            self._payments.record(joined_df, purchase_dates - {None})
            affected_dates |= purchase_dates - {None}
            if None not in purchase_dates:
                return affected_dates
            pending_df = joined_df.filter(F.isnull(KPI_DATE)).drop(KPI_DATE)
        self._unclaimed.insert_absent(
            _UNMATCHED_PAYMENTS, joined_df.filter(F.isnull(KPI_DATE))
        )
        return affected_dates

    def _record_buyers(
        self,
        orders_df: DataFrame,
        new_customers_df: DataFrame,
        buyers_df: DataFrame,
        effective_from: date,
        is_backlog: bool,
    ) -> tuple[set[date], DataFrame]:
        """Record new first purchases per unique customer, and return their dates and the dates they supersede.

        Also returns the resulting ``new_customers`` deltas for each KPI date and load date (``night``).
        """
        resolved_df = self._unclaimed.read(_UNMATCHED_ORDERS).join(
            new_customers_df, "customer_id"
        )
        columns = [*_UNMATCHED_ORDERS.columns, CUSTOMER_UNIQUE_ID, "night"]
        purchases_df = union_all(
            df.select(columns)
            for df in (
                left_join_by_id(orders_df, buyers_df, "customer_id"),
                resolved_df,
            )
        )
        purchases_df = materialize(purchases_df)
        if not (
            unmatched_df := purchases_df.filter(F.isnull(CUSTOMER_UNIQUE_ID))
        ).isEmpty():
            self._unclaimed.insert_absent(_UNMATCHED_ORDERS, unmatched_df)

        matched_df = pack_ids(purchases_df.filter(F.isnotnull(CUSTOMER_UNIQUE_ID)))
        existing_df = pack_ids(
            prefilter_by_ids(
                self._firsts.between().filter(
                    f"{_LOAD_DATE_EXPR} <= {literal(effective_from)}"
                ),
                purchases_df,
                CUSTOMER_UNIQUE_ID,
            )
        )
        if is_backlog:
            prior_loads_window = f"PARTITION BY {CUSTOMER_UNIQUE_ID} ORDER BY night ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            earliest_df = aggregate_by(
                matched_df, [CUSTOMER_UNIQUE_ID, "night"], earliest=f"min({KPI_DATE})"
            )
            previous_date_expr = (
                f"least(array_min(entered), min(earliest) OVER ({prior_loads_window}))"
            )
        else:
            earliest_df = aggregate_by(
                matched_df,
                [CUSTOMER_UNIQUE_ID],
                earliest=f"min({KPI_DATE})",
                night=literal(effective_from),
            )
            previous_date_expr = "array_min(entered)"
        # On a retry the customer's entry already exists, but the date it superseded still needs recomputing.
        candidates_df = earliest_df.join(
            aggregate_by(
                existing_df, [CUSTOMER_UNIQUE_ID], entered=f"collect_list({KPI_DATE})"
            ),
            CUSTOMER_UNIQUE_ID,
            "left",
        )
        candidates_df = candidates_df.withColumn("replaced", F.expr(previous_date_expr))
        first_purchases_df = materialize(
            unpack_ids(candidates_df.filter("replaced IS NULL OR earliest <= replaced"))
        )
        dates_expr = "array_union(nvl(entered, array()), array(earliest, nvl(replaced, earliest)))"
        customer_delta = F.expr(
            f"int({KPI_DATE} = earliest) - int({KPI_DATE} <=> replaced)"
        )
        customer_deltas_df = first_purchases_df.selectExpr(
            "*", f"explode({dates_expr}) AS {KPI_DATE}"
        ).withColumn("new_customers", customer_delta)
        affected_dates = distinct_days(customer_deltas_df, KPI_DATE)
        self._firsts.record(
            first_purchases_df.withColumnRenamed("earliest", KPI_DATE), affected_dates
        )
        return affected_dates, customer_deltas_df

    def _changes(
        self,
        orders_df: DataFrame,
        customer_deltas_df: DataFrame,
        kpi_dates: set[date],
        effective_from: date,
    ) -> dict[date, _MetricsByDay]:
        """Return metric deltas by load date and KPI date, for loads from ``effective_from`` onward.

        Both keys are calendar dates, so the result is small enough to collect to the driver.
        """
        payments_df = self._payments.on(kpi_dates)
        paid_orders_df = aggregate_by(
            pack_ids(payments_df),
            [KPI_DATE, "order_id"],
            night=f"min({_LOAD_DATE_EXPR})",
        )
        delta_dfs = (
            orders_df.select("night", KPI_DATE),
            paid_orders_df.selectExpr("night", KPI_DATE, "1 AS total_orders"),
            payments_df.selectExpr("night", KPI_DATE, "payment_value AS gmv"),
            customer_deltas_df.select("night", KPI_DATE, "new_customers"),
        )
        combined_df = union_all(delta_dfs, fill=True).filter(
            f"night >= {literal(effective_from)}"
        )
        totals_df = aggregate_by(
            combined_df,
            ["night", KPI_DATE],
            **{name: f"zeroifnull(sum({name}))" for name in KPI_METRICS},
        )
        deltas = defaultdict(dict)
        for row in totals_df.collect():
            deltas[row.night][row[KPI_DATE]] = row[2:]
        return deltas

    def figures(
        self,
        kpi_dates: Collection[date],
        as_of: date = date.max,
        all_buyers: bool = False,
    ) -> DataFrame:
        """Compute the KPIs for ``kpi_dates`` from the ledgers as of a load date, reading only those months' payments.

        First purchases are prefiltered to the buyers on those dates. Set ``all_buyers`` to skip the prefilter when
        the dates are known to cover every buyer.
        """
        as_of_filter = f"{_LOAD_DATE_EXPR} <= {literal(as_of)}"
        buyers_df = self._firsts.between().filter(as_of_filter)
        buyers_df = pack_ids(
            buyers_df
            if all_buyers
            else prefilter_by_ids(
                buyers_df, self._firsts.on(kpi_dates), CUSTOMER_UNIQUE_ID
            )
        )
        first_purchases_df = aggregate_by(
            buyers_df, [CUSTOMER_UNIQUE_ID], **{KPI_DATE: f"min({KPI_DATE})"}
        )
        return (
            literal_table(
                self._spark, [(day,) for day in kpi_dates], f"{KPI_DATE} date"
            )
            .join(
                aggregate_ledger_by_day(
                    self._payments.on(kpi_dates).filter(as_of_filter)
                ),
                KPI_DATE,
                "left",
            )
            .join(
                aggregate_by(first_purchases_df, [KPI_DATE], new_customers="count(*)"),
                KPI_DATE,
                "left",
            )
            .withColumns({metric: null_to_zero(metric) for metric in KPI_METRICS})
        )

    def _revise_in_turn(
        self,
        load_dates: list[date],
        effective_from: date,
        affected_dates: set[date],
        deltas: dict[date, _MetricsByDay],
        run_time: datetime,
        from_scratch: bool,
    ) -> Iterator[date]:
        """Update the affected KPI dates, fill any date gaps, and yield each load date once it is published.

        Metrics are computed as of ``effective_from``, then the ``deltas`` of later loads are applied. This runs on
        the driver, as there is only one row per day.
        """
        stored_rows = (
            {row[KPI_DATE]: row for row in self._kpis.read().collect()}
            if self._kpis.exists()
            else {}
        )

        def get_dates_to_update(dates: set[date]) -> set[date]:
            return (
                _date_range(dates)
                if from_scratch
                else dates
                | _date_range(dates | stored_rows.keys()) - stored_rows.keys()
            )

        metrics = {
            row[0]: row[1:]
            for row in self.figures(
                get_dates_to_update(affected_dates),
                effective_from,
                all_buyers=from_scratch,
            ).collect()
        }
        for load_date in load_dates:
            load_deltas = deltas.get(load_date, {})
            if load_date > effective_from:
                metrics |= {
                    day: tuple(map(add, metrics[day], delta))
                    for day, delta in load_deltas.items()
                }
            dates = get_dates_to_update(
                affected_dates if load_date == load_dates[-1] else set(load_deltas)
            )
            stored_rows = self._publish(
                stored_rows,
                {day: metrics[day] for day in dates},
                load_date,
                run_time,
                from_scratch,
            )
            yield load_date

    def _publish(
        self,
        stored_rows: _MetricsByDay,
        new_metrics: _MetricsByDay,
        load_date: date,
        run_time: datetime,
        from_scratch: bool,
    ) -> _MetricsByDay:
        """Write changed metrics to the change log and the KPI table, and return the table's resulting rows."""
        previous_metrics = {day: row[1:-1] for day, row in stored_rows.items()}
        changed_metrics = {
            day: metrics
            for day, metrics in new_metrics.items()
            if metrics != previous_metrics.get(day)
        }
        if changed_metrics and load_date != _MIN_DATE:
            revisions = [
                (
                    load_date,
                    day,
                    *changed_metrics[day],
                    *previous_metrics.get(day, [None] * len(KPI_METRICS)),
                )
                for day in changed_metrics
            ]
            self._revisions.upsert(literal_table(self._spark, revisions, REVISIONS.ddl))
        rows = stored_rows | {
            day: (day, *metrics, run_time) for day, metrics in changed_metrics.items()
        }
        rows = {day: rows[day] for day in sorted(new_metrics if from_scratch else rows)}
        if changed_metrics or from_scratch:
            self._kpis.publish(
                literal_table(self._spark, rows.values(), KPI_DDL).coalesce(1)
            )
        return rows
