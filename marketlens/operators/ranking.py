"""Distributed ranks, ntiles and running totals for data too large to sort in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.sql_text import column_list, literal, quoted
from marketlens.operators.frames import aggregate_by, named
from marketlens.operators.keys import join_lookup
from marketlens.sources.scratch import materialize


class RangePartitionedRows:
    """Rows sorted globally into range partitions of similar size.

    A window function would process each group in a single task. Range partitioning splits large groups, so
    partitions are processed independently and exchange only their subtotals. The partitions are materialized
    because their boundaries are sampled and must be the same on every read.

    ``by`` and ``order`` together should uniquely identify a row, so that ties can be split across partitions.
    """

    def __init__(
        self, df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ):
        self._by = list(by)
        self._columns = [quoted(name) for name in df.columns]
        sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
        self._slices = materialize(
            sorted_df.selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _serial",
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, for reuse without recomputing the input."""
        return self._slices.selectExpr(self._columns)

    def numbered(self) -> DataFrame:
        """Add ``place``, a 1-based row number across all groups, and ``row_count``, without shuffling the rows."""
        offsets = aggregate_by(
            self._slices, ["_slice"], size="count(*)", last_serial="max(_serial)"
        ).selectExpr(
            "_slice",
            "sum(size) OVER (ORDER BY _slice) - last_serial AS _shift",
            "sum(size) OVER () AS row_count",
        )
        # Only one row per partition is broadcast.
        with_offsets = self._slices.join(F.broadcast(offsets), "_slice")
        return with_offsets.selectExpr(
            *self._columns, "_serial + _shift AS place", "row_count"
        )

    def accumulated(self, *columns: str) -> DataFrame:
        """Add ``running_<column>`` (cumulative sum including the current row) and ``total_<column>`` per column.

        Both are computed within the row's group. The columns must not contain nulls.
        """
        subgroup_cols = ["_slice", *self._by]
        group = f"PARTITION BY {column_list(self._by)}" if self._by else ""
        preceding_window = f"({group} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        local_window = f"PARTITION BY {column_list(subgroup_cols)} ORDER BY _serial ROWS BETWEEN UNBOUNDED PRECEDING AND"
        subtotals, offset_exprs, sums = {}, [], {}
        for index, name in enumerate(columns):
            total = subtotals[name] = f"sum({quoted(name)})"
            offset = f"_before_{index}"
            overall = f"_overall_{index}"
            offset_exprs += [
                f"{total} OVER {preceding_window} AS {offset}",
                f"{total} OVER ({group}) AS {overall}",
            ]
            sums[f"running_{name}"] = (
                f"zeroifnull({offset}) + {total} OVER ({local_window} CURRENT ROW)"
            )
            sums[f"total_{name}"] = (
                f"coalesce({overall}, {total} OVER ({local_window} UNBOUNDED FOLLOWING))"
            )
        offsets = (
            aggregate_by(self._slices, subgroup_cols, **subtotals)
            .selectExpr(
                *map(quoted, subgroup_cols),
                f"count(*) OVER ({group}) AS _pieces",
                *offset_exprs,
            )
            .filter("_pieces > 1")
        )
        # Only a partition's first and last groups can span partitions, so at most two rows per partition are
        # broadcast, regardless of the number of groups.
        return join_lookup(
            self._slices, F.broadcast(offsets), subgroup_cols, "left"
        ).select(*self._columns, *named(sums))


def _sort_key(measure: Column) -> Column:
    return F.coalesce(measure.cast("double"), F.lit(math.inf))


def _unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Unpivot the measures into a ``_measure`` index and a ``_value``, so that a single sort covers them all."""
    return df.select(
        *id_cols,
        F.posexplode(F.array(*map(_sort_key, measures.values()))).alias(
            "_measure", "_value"
        ),
    )


def with_ntiles(
    df: DataFrame, key: str, measures: Mapping[str, Column], tiles: int
) -> DataFrame:
    """Add an ntile column per numeric measure: ascending, nulls last, with ties broken by the unique ``key``.

    As in ``ntile``, tile sizes differ by at most one and larger tiles come first. The sort is only used to find
    each tile's upper boundary, against which every row is then compared. Scans ``df`` twice.
    """
    numbered = RangePartitionedRows(
        _unpivot_measures(df, [key], measures), ["_measure", "_value", key]
    ).numbered()
    size = f"(row_count div {len(measures)})"
    end_positions = (
        f"{size} div {tiles} * {tile} + least({size} % {tiles}, {tile})"
        for tile in range(1, tiles + 1)
    )
    # Only one row per measure and tile is collected to the driver.
    boundary_rows = numbered.filter(
        f"place - _measure * {size} IN ({', '.join(end_positions)})"
    ).collect()
    for index, (name, measure) in enumerate(measures.items()):
        bounds = [
            (literal(row["_value"]), literal(row[key]))
            for row in boundary_rows
            if row["_measure"] == index
        ]
        exceeds_bounds = [
            f"int(_value > {value} OR _value = {value} AND {quoted(key)} > {last_key})"
            for value, last_key in bounds
        ]
        df = df.withColumn("_value", _sort_key(measure)).withColumn(
            name, F.expr(" + ".join(["1", *exceeds_bounds]))
        )
    return df.drop("_value")


def with_dense_ranks(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a dense rank column per numeric measure: ascending, nulls last. Scans ``df`` twice."""
    distinct_values = _unpivot_measures(df, [], measures).distinct()
    numbered = RangePartitionedRows(distinct_values, ["_measure", "_value"]).numbered()
    start_positions = dict(
        aggregate_by(numbered, ["_measure"], first_place="min(place)").collect()
    )
    for index, (name, measure) in enumerate(measures.items()):
        rank_expr = f"place - {start_positions.get(index, 1)} + 1 AS {quoted(name)}"
        ranks = numbered.filter(f"_measure = {index}").selectExpr("_value", rank_expr)
        df = join_lookup(
            df.withColumn("_value", _sort_key(measure)), ranks, ["_value"]
        ).drop("_value")
    return df
