"""Exact quantiles, moments and box plots for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. A ``Distribution`` instead counts
each value and ranks the values across the cluster, so every statistic is an ordinary aggregate over the CDF
steps. The functions in this module build those aggregate expressions for ``Distribution.summarize``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.sql_text import Sql, column_list, quoted
from marketlens.operators.frames import aggregate_by
from marketlens.operators.keys import join_lookup
from marketlens.operators.ranking import RangePartitionedRows
from marketlens.sources.scratch import materialize

WHISKER_IQR_FACTOR = 1.5

# Relative tolerance for floating-point error when comparing a value with a computed boundary.
ROUNDING_TOLERANCE = 1e-13

_TOTAL_WEIGHT = "double(sum(weight))"
_HAS_VARIANCE = "min(x) < max(x)"


def count_values(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each distinct non-null ``value`` per group, with its row count as ``weight``.

    For pre-aggregated input, ``weight`` names the column that holds the counts.
    """
    non_null_df = df.withColumn("value", F.expr(quoted(value_col))).filter(
        "value IS NOT NULL"
    )
    return aggregate_by(
        non_null_df,
        [*by, "value"],
        weight=f"sum({quoted(weight)})" if weight else "count(*)",
    )


def _with_mass(counts_df: DataFrame, numeric_expr: Sql = "value") -> DataFrame:
    return counts_df.selectExpr("*", f"double({numeric_expr}) AS x").selectExpr(
        "*", "x * weight AS mass"
    )


def _with_cdf_steps(cumulative_df: DataFrame) -> DataFrame:
    return cumulative_df.selectExpr(
        "*",
        "running_weight - weight AS below",
        "total_weight AS n",
        "total_mass / total_weight AS centre",
    )


@dataclass(frozen=True)
class Distribution:
    """The empirical distribution of each group's values.

    ``counts`` has one row per group and value: ``value`` in its original type, ``x`` (the value as a double),
    ``weight`` and ``mass`` (``x * weight``). ``steps`` adds ``below`` (the number of rows with a smaller value),
    ``n`` (the group's row count) and ``centre`` (the group's mean).
    """

    counts: DataFrame
    steps: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_col: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Distribution:
        """Build the distribution of a numeric column, ignoring nulls."""
        return cls.from_counts(count_values(df, value_col, by, weight), by)

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        by: Sequence[str] = (),
        numeric_expr: Sql = "value",
        accumulate: Sequence[str] = (),
    ) -> Distribution:
        """Rank the output of ``count_values``. ``numeric_expr`` converts a non-numeric ``value`` to a number.

        Extra columns are preserved, and those in ``accumulate`` get running and group totals.
        """
        ordered = RangePartitionedRows(
            _with_mass(counts_df, numeric_expr), ["value"], by
        )
        return cls(
            ordered.rows,
            _with_cdf_steps(ordered.accumulated("weight", "mass", *accumulate)),
            by,
        )

    @classmethod
    def of_few_values(
        cls, df: DataFrame, value_col: str, by: Sequence[str]
    ) -> Distribution:
        """Build the distribution of a low-cardinality column, such as whole days.

        Each group has few distinct values regardless of its row count, so a window function can rank them.
        """
        counts_df = _with_mass(count_values(df, value_col, by))
        partition_clause = f"PARTITION BY {column_list(by)}"
        cumulative_df = counts_df.selectExpr(
            "*",
            f"sum(weight) OVER ({partition_clause} ORDER BY value) AS running_weight",
            f"sum(weight) OVER ({partition_clause}) AS total_weight",
            f"sum(mass) OVER ({partition_clause}) AS total_mass",
        )
        return cls(counts_df, _with_cdf_steps(cumulative_df), by)

    def summarize(self, **statistics: Sql | Column) -> DataFrame:
        """Return one row per group with the named statistics."""
        return aggregate_by(self.steps, self.by, **statistics)

    def cumulative(self) -> DataFrame:
        """Return the empirical CDF: each value's ``cumulative_count`` and cumulative ``share`` of rows."""
        cumulative_exprs = [
            "running_weight AS cumulative_count",
            "running_weight / n AS share",
        ]
        return self.steps.selectExpr(
            *map(quoted, self.by), "value", "weight", *cumulative_exprs
        )

    def capped(self, caps_df: DataFrame) -> Distribution:
        """Return the distribution with values clipped to an upper ``cap``, for a box plot or histogram.

        ``caps_df`` has a single row or one per group; groups without a cap are dropped. Capping preserves the
        sort order, so no re-sort is needed. The result supports quantiles but not moments.
        """
        join_keys = [name for name in self.by if name in caps_df.columns]
        counts_df, steps_df = (
            join_lookup(df, caps_df, join_keys).withColumn("x", F.least("x", "cap"))
            for df in (self.counts, self.steps)
        )
        return Distribution(
            counts_df.drop("mass"), steps_df.drop("mass", "centre"), self.by
        )

    def caps(self, pct: float) -> DataFrame:
        """Return a materialized DataFrame with each group's ``pct`` percentile as ``cap``."""
        return materialize(self.summarize(cap=quantile(pct)))

    def box(self) -> DataFrame:
        """Return box plot statistics per group: ``value_count``, quartiles, whiskers and the number of ``outliers``.

        Each whisker ends at the most extreme value within 1.5 interquartile ranges of the box.
        """
        quartiles = {"q1": quantile(25), "median": quantile(50), "q3": quantile(75)}
        fence_distance = f"((q3 - q1) * {WHISKER_IQR_FACTOR} + (abs(q1) + abs(q3)) * {ROUNDING_TOLERANCE})"
        within_fences = f"(x >= q1 - {fence_distance} AND x <= q3 + {fence_distance})"
        return aggregate_by(
            join_lookup(self.counts, self.summarize(**quartiles), self.by),
            self.by,
            value_count=count(),
            **{name: f"max({name})" for name in quartiles},
            whisker_low=f"min(x) FILTER (WHERE {within_fences})",
            whisker_high=f"max(x) FILTER (WHERE {within_fences})",
            outliers=count(f"NOT {within_fences}"),
        )


def _sum(column: str, condition: Sql | None) -> Sql:
    return (
        f"sum({column}) FILTER (WHERE {condition})" if condition else f"sum({column})"
    )


def count(condition: Sql | None = None) -> Sql:
    """Return SQL for the row count, optionally filtered by a condition on ``x``."""
    return f"zeroifnull({_sum('weight', condition)})"


def mean(condition: Sql | None = None) -> Sql:
    """Return SQL for the mean, optionally filtered by a condition on ``x``."""
    return f"({_sum('mass', condition)} / {_sum('weight', condition)})"


def minimum() -> Sql:
    """Return SQL for the minimum value."""
    return "min(x)"


def maximum() -> Sql:
    """Return SQL for the maximum value."""
    return "max(x)"


def quantile(pct: float) -> Sql:
    """Return SQL for the ``pct`` percentile, interpolated at position pct/100 * (n - 1) of the sorted values."""
    # Scale positions to integers so rounding error cannot affect which two values are interpolated.
    numerator, denominator = (Fraction(str(pct)) / 100).as_integer_ratio()
    distance = f"below * {denominator} - (n - 1) * {numerator}"
    lower = f"max(x) FILTER (WHERE {distance} <= 0)"
    upper = f"max(x) FILTER (WHERE {distance} < {denominator})"
    return f"({lower} + ({upper} - {lower}) * ((max(n) - 1) * {numerator} % {denominator} / {denominator}))"


def percentiles(pcts: Iterable[int]) -> dict[str, Sql]:
    """Return SQL for several percentiles, keyed by ``p5``, ``p50`` and so on."""
    return {f"p{pct}": quantile(pct) for pct in pcts}


def _central_moment(order: int) -> Sql:
    return f"(sum(pow(x - centre, {order}) * weight) / {_TOTAL_WEIGHT})"


def std() -> Sql:
    """Return SQL for the sample standard deviation; null for fewer than two rows."""
    n = _TOTAL_WEIGHT
    return f"CASE WHEN {_HAS_VARIANCE} THEN sqrt({_central_moment(2)} * {n} / ({n} - 1)) WHEN {n} > 1 THEN 0 END"


def skewness() -> Sql:
    """Return SQL for the bias-corrected sample skewness G1; null for constant values or fewer than three rows."""
    n = _TOTAL_WEIGHT
    biased = f"try_divide({_central_moment(3)}, pow({_central_moment(2)}, 1.5))"
    return f"if({_HAS_VARIANCE} AND {n} > 2, {biased} * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL)"


def kurtosis() -> Sql:
    """Return SQL for the bias-corrected excess kurtosis G2; null for constant values or fewer than four rows."""
    n = _TOTAL_WEIGHT
    biased = f"(try_divide({_central_moment(4)}, pow({_central_moment(2)}, 2)) - 3)"
    return f"if({_HAS_VARIANCE} AND {n} > 3, (({n} + 1) * {biased} + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3)), NULL)"


def quantile_bin(bins: int) -> Column:
    """Return the 1-based bin of each CDF step, using evenly spaced quantiles as bin edges.

    Equal values share a bin and each bin includes its upper edge. An edge is strictly below a value if and
    only if its position is, so the edges themselves do not need to be computed.
    """
    return F.expr(
        " + ".join(
            [
                "1",
                *(f"int(below * {bins} > (n - 1) * {edge})" for edge in range(1, bins)),
            ]
        )
    )


def with_cap(
    df: DataFrame, value_col: str, pct: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cap`` (the group's ``pct`` percentile) and ``capped_<value_col>``. The input is scanned twice."""
    caps_df = Distribution.of(df, value_col, by).caps(pct)
    capped_value = F.expr(f"if({quoted(value_col)} > cap, cap, {quoted(value_col)})")
    return join_lookup(df, caps_df, by, "left").withColumn(
        f"capped_{value_col}", capped_value
    )
