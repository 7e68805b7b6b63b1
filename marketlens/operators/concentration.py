"""Concentration metrics: top shares, the Lorenz curve and the Gini coefficient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import MONEY, percent, divide
from marketlens.functions.sql_text import Sql
from marketlens.operators import distribution
from marketlens.operators.distribution import Distribution, count_values
from marketlens.operators.ranking import RangePartitionedRows

# Number of rows with an amount greater than the current CDF step's value.
_WEIGHT_ABOVE = "(n - below - weight)"


def top_shares(df: DataFrame, amount_col: str, pcts: Sequence[int]) -> DataFrame:
    """Return ``row_count``, ``amount`` and ``share_pct`` of the top floor(n * pct / 100) rows for each ``top_pct``.

    Only distinct amounts are ranked. Rows tied at the cutoff are included up to the row limit.
    """

    def build_share_expr(pct: int) -> Sql:
        quota = f"n * {pct} div 100 - {_WEIGHT_ABOVE}"
        top_sum = f"CAST(zeroifnull(sum(value * least({quota}, weight)) FILTER (WHERE {quota} > 0)) AS {MONEY})"
        return f"struct({pct} AS top_pct, {distribution.count()} * {pct} div 100 AS row_count, {top_sum} AS amount)"

    return (
        Distribution.of(df, amount_col)
        .summarize(
            total="sum(value * weight)",
            shares=f"array({', '.join(map(build_share_expr, pcts))})",
        )
        .selectExpr("inline(shares)", "total")
        .withColumn("share_pct", percent("amount", "total"))
        .drop("total")
    )


def top_fraction(df: DataFrame, amount_col: str, key_col: str, pct: int) -> DataFrame:
    """Return the top floor(n * pct / 100) rows by amount, breaking ties by ascending key."""
    ranked_df = RangePartitionedRows(df, [F.desc(amount_col), key_col]).numbered()
    return ranked_df.filter(f"place * 100 <= row_count * {pct}").select(df.columns)


def lorenz_curve(df: DataFrame, amount_col: str, key_col: str) -> DataFrame:
    """Add ``place`` (largest amount first), ``cumulative_amount``, ``row_pct`` and ``cumulative_pct``."""
    ordered = RangePartitionedRows(
        df.withColumn("rows", F.lit(1)), [F.desc(amount_col), key_col]
    )
    return ordered.accumulated("rows", amount_col).select(
        *df.columns,
        F.col("running_rows").alias("place"),
        F.col(f"running_{amount_col}").cast(MONEY).alias("cumulative_amount"),
        percent("running_rows", "total_rows").alias("row_pct"),
        percent(f"running_{amount_col}", f"total_{amount_col}").alias("cumulative_pct"),
    )


def inequality_metrics(df: DataFrame, amount_col: str, target_pct: int) -> DataFrame:
    """Summarize the inequality of an amount column in a single row.

    Returns ``row_count``, ``total``, ``mean``, ``median``, ``pareto_pct``, ``gini``, ``skewness`` and ``kurtosis``.
    ``pareto_pct`` is the smallest percentage of rows, largest first, that accounts for ``target_pct`` of the total.
    It and the Gini coefficient are null unless the total is positive.
    """
    counts_df = count_values(df, amount_col).selectExpr(
        "*", f"CAST(value * weight AS {MONEY}) AS held"
    )
    # Shortfall against the target after all larger amounts (times 100), and the rows of this amount needed to cover it.
    shortfall = f"CAST(running_held AS {MONEY}) * 100 - CAST(total_held AS {MONEY}) * {100 - target_pct}"
    needed = f"ceil(try_divide({shortfall}, value * 100))"
    summary_df = Distribution.from_counts(counts_df, accumulate=["held"]).summarize(
        row_count=distribution.count(),
        total=f"CAST(zeroifnull(sum(held)) AS {MONEY})",
        median=distribution.quantile(50),
        pareto_rows=f"min({_WEIGHT_ABOVE} + {needed}) FILTER (WHERE value > 0 AND {needed} >= 1 AND {needed} <= weight)",
        differences=f"sum(mass * (below - {_WEIGHT_ABOVE}))",
        skewness=distribution.skewness(),
        kurtosis=distribution.kurtosis(),
    )
    return summary_df.withColumn("mean", divide("total", "row_count")).selectExpr(
        "row_count",
        "total",
        "mean",
        "median",
        "if(total > 0, double(pareto_rows) / row_count * 100, NULL) AS pareto_pct",
        "if(total > 0, differences / (row_count * double(total)), NULL) AS gini",
        "skewness",
        "kurtosis",
    )
