"""Association between two columns: linear regression, point-biserial correlation and the Kruskal-Wallis test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.tails import chi_square_tail, student_two_sided_tail
from marketlens.operators.distribution import Distribution, count_values
from marketlens.operators.frames import aggregate_by
from marketlens.operators.keys import join_lookup
from marketlens.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05


def _with_significance(stats_df: DataFrame, p_value: float | None) -> DataFrame:
    p = F.lit(p_value).cast("double")
    return stats_df.withColumns({"p_value": p, "significant": p < SIGNIFICANCE_LEVEL})


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the least-squares ``slope`` and ``intercept`` of y on x over the ``row_count`` non-null pairs."""
    has_variance = F.min(x) < F.max(x)
    return df.dropna(subset=[x, y]).agg(
        F.count("*").alias("row_count"),
        F.when(has_variance, F.regr_slope(y, x)).alias("slope"),
        F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
    )


def point_biserial(df: DataFrame, flag: Column, value: Column) -> DataFrame:
    """Test the point-biserial correlation between a boolean flag and a numeric value.

    Returns ``row_count``, ``correlation``, ``t_statistic``, the two-sided ``p_value`` and ``significant``.
    The statistics are null for fewer than three rows or if either column is constant. A perfect correlation
    has a null t-statistic and a p-value of 0.
    """
    pairs_df = df.select(
        flag.cast("double").alias("flag"), value.cast("double").alias("value")
    ).dropna()
    is_testable = "count(*) > 2 AND min(flag) < max(flag) AND min(value) < max(value)"
    pearson_r = (
        "try_divide(covar_pop(flag, value), stddev_pop(flag) * stddev_pop(value))"
    )
    # Detect a perfect correlation from the values, since rounding error would leave it just below 1.
    group_values = (f"if(flag = {flag_value}, value, NULL)" for flag_value in (0, 1))
    is_perfect = " AND ".join(
        f"min({values}) = max({values})" for values in group_values
    )
    correlation = f"CASE WHEN {is_testable} THEN if({is_perfect}, signum({pearson_r}), {pearson_r}) END"
    t_statistic = (
        "correlation * sqrt((row_count - 2) / (1 - correlation * correlation))"
    )
    corr_df = aggregate_by(pairs_df, [], row_count="count(*)", correlation=correlation)
    stats_df = materialize(
        corr_df.selectExpr(
            "*", f"if(abs(correlation) < 1, {t_statistic}, NULL) AS t_statistic"
        )
    )
    result = stats_df.first()
    if result.t_statistic is None:
        return _with_significance(stats_df, None if result.correlation is None else 0.0)
    return _with_significance(
        stats_df, student_two_sided_tail(result.t_statistic, result.row_count - 2)
    )


def kruskal_wallis(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Run the Kruskal-Wallis H test for rank differences between groups. Tied values get their average rank.

    Returns ``row_count``, ``group_count``, ``h_statistic``, ``p_value`` and ``significant``; the last three
    are null for a single group or distinct value. H is (n - 1) times the between-group share of the rank
    variance, a form that includes the tie correction and avoids subtracting large numbers.
    """
    counts_df = materialize(count_values(df, value_col, by=[group_col]))
    pooled = Distribution.of(counts_df, "value", weight="weight")
    ranks_df = pooled.steps.selectExpr(
        "value", "below + (weight - n) / 2 AS centred_rank"
    )
    groups_df = aggregate_by(
        join_lookup(counts_df, ranks_df, ["value"]),
        [group_col],
        size="sum(weight)",
        explained="pow(sum(centred_rank * weight), 2) / sum(weight)",
        overall="sum(centred_rank * centred_rank * weight)",
    )
    h_statistic = "if(count(*) > 1, (sum(size) - 1) * try_divide(sum(explained), sum(overall)), NULL)"
    stats_df = materialize(
        aggregate_by(
            groups_df,
            [],
            row_count="zeroifnull(sum(size))",
            group_count="count(*)",
            h_statistic=h_statistic,
        )
    )
    result = stats_df.first()
    if result.h_statistic is None:
        return _with_significance(stats_df, None)
    return _with_significance(
        stats_df, chi_square_tail(result.h_statistic, result.group_count - 1)
    )
