"""Post-processing helpers for aggregated tables with one row per month, label, state or category.

These tables do not grow with the data, so the helpers can safely process all rows in a single task, which
avoids a second scan of the underlying facts. For ranks and totals over tables with one row per order,
customer or seller, use ``marketlens.operators.ranking`` instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import money_sum_or_zero, divide
from marketlens.functions.sql_text import literal, quoted
from marketlens.operators.frames import aggregate_by, literal_table, union_all


def grand_total(value: Column | str) -> Column:
    """Return the sum over all rows of the report."""
    return F.sum(value).over(Window.partitionBy())


def row_number_by(*order_by: Column | str) -> Column:
    """Return the 1-based row number over the whole report."""
    return F.row_number().over(Window.orderBy(*order_by))


def min_max_scaled(value: Column) -> Column:
    """Min-max scale a column to [0, 1] over the report's non-null values. Returns null if they are all equal."""
    min_value, max_value = (
        agg_func(value).over(Window.partitionBy()) for agg_func in (F.min, F.max)
    )
    return divide(value - min_value, max_value - min_value)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Safe for tables of any size."""
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number_by(*order_by))


def top_n_with_other(
    df: DataFrame, label: str, amount: str, n: int, other_label: str
) -> DataFrame:
    """Return the ``n`` largest amounts ranked by ``place``, plus one row, always present, that sums the rest."""
    ranked = df.select(
        label,
        amount,
        F.least(row_number_by(F.desc(amount), label), F.lit(n + 1)).alias("place"),
    )
    other_row = literal_table(df.sparkSession, [(n + 1,)], "place int")
    return (
        ranked.unionByName(other_row, allowMissingColumns=True)
        .groupBy(
            "place",
            F.when(F.col("place") > n, other_label)
            .otherwise(F.col(label))
            .alias(label),
        )
        .agg(money_sum_or_zero(amount).alias(amount))
    )


def combine_metrics(
    metrics: Mapping[str, Iterable[DataFrame]], label: str
) -> DataFrame:
    """Merge each name's single-row DataFrames into one row, with the name in column ``label``. Nulls become 0."""
    combined = union_all(
        (
            df.selectExpr(f"{literal(name)} AS {quoted(label)}", "*")
            for name in metrics
            for df in metrics[name]
        ),
        fill=True,
    )
    return aggregate_by(
        combined,
        [label],
        **{col: f"zeroifnull(max({quoted(col)}))" for col in combined.columns[1:]},
    )


def row_share_aggregates(
    column: str, pivot_values: Mapping[str, object]
) -> list[Column]:
    """Build crosstab aggregates: each pivot value's share of the group's rows that match any pivot value."""
    total = F.count_if(F.col(column).isin(*pivot_values.values()))
    return [
        divide(F.count_if(F.col(column) == value), total).alias(name)
        for name, value in pivot_values.items()
    ]
