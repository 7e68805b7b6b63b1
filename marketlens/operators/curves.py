"""Histograms and kernel density estimates computed from the output of ``count_values``.

Each function scans the counts more than once, so they should be materialized first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.functions.sql_text import quoted
from marketlens.operators.distribution import ROUNDING_TOLERANCE
from marketlens.operators.frames import aggregate_by
from marketlens.operators.keys import join_lookup
from marketlens.sources.scratch import materialize

GRID_MARGIN = 2
MIN_DENSITY = 1e-12

# Beyond this many bandwidths, a kernel is below 1e-31 of its peak and negligible at the reported precision.
KERNEL_CUTOFF = 12


def histogram(counts_df: DataFrame, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Return ``bins`` equal-width bins per group, from the minimum to the maximum value, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant group gets a range of 1.
    """
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = aggregate_by(
        counts_df, by, low=f"min(value) - {margin}", high=f"max(value) + {margin}"
    )
    ranges_df = materialize(ranges_df.filter("low IS NOT NULL"))
    position = f"((value - low) / (high - low) + {ROUNDING_TOLERANCE}) * {bins}"
    binned_df = join_lookup(counts_df, ranges_df, by).selectExpr(
        "*", f"int(least(floor({position}) + 1, {bins})) AS bin"
    )
    bin_counts_df = aggregate_by(binned_df, [*by, "bin"], value_count="sum(weight)")
    all_bins_df = ranges_df.selectExpr(
        "*", f"(high - low) / {bins} AS width", f"explode(sequence(1, {bins})) AS bin"
    )
    return join_lookup(all_bins_df, bin_counts_df, [*by, "bin"], "left").selectExpr(
        *map(quoted, by),
        "bin",
        "low + (bin - 1) * width AS lower_edge",
        f"if(bin = {bins}, high, low + bin * width) AS upper_edge",
        "zeroifnull(value_count) AS value_count",
    )


def _density_grids(counts_df: DataFrame, points: int, by: Sequence[str]) -> DataFrame:
    """Return ``n``, ``bandwidth`` (Scott's rule) and the grid's origin and step for each non-constant group."""
    means_df = aggregate_by(counts_df, by, centre="sum(value * weight) / sum(weight)")
    stats_df = aggregate_by(
        join_lookup(counts_df, means_df, by),
        by,
        n="sum(weight)",
        squares="sum(pow(value - centre, 2) * weight)",
        low="min(value)",
        high="max(value)",
    )
    origin = f"(low - bandwidth * {GRID_MARGIN})"
    end = f"(high + bandwidth * {GRID_MARGIN})"
    return (
        stats_df.filter("low < high")
        .selectExpr("*", "sqrt(squares / (n - 1)) * pow(n, -0.2) AS bandwidth")
        .selectExpr(
            *map(quoted, by),
            "n",
            "bandwidth",
            f"{origin} AS origin",
            f"({end} - {origin}) / {points - 1} AS step",
        )
    )


def density_curve(
    counts_df: DataFrame, points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` at evenly spaced ``x``, indexed by ``grid_point``.

    The grid extends two bandwidths beyond the data. Every value contributes, but only to grid points within
    the kernel cutoff. The bandwidth shrinks as the data grows, which reduces the work per value.
    """
    grids_df = materialize(_density_grids(counts_df, points, by))
    x = "(origin + (grid_point - 1) * step)"
    nearby_points_df = (
        join_lookup(counts_df, grids_df, by)
        .selectExpr(
            "*",
            f"int(greatest(ceil((value - bandwidth * {KERNEL_CUTOFF} - origin) / step) + 1, 1)) AS first_point",
            f"int(least(floor((value + bandwidth * {KERNEL_CUTOFF} - origin) / step) + 1, {points})) AS last_point",
        )
        .selectExpr(
            "*",
            "explode(if(first_point <= last_point, sequence(first_point, last_point), NULL)) grid_point",
        )
    )
    kernel = f"exp(pow(({x} - value) / bandwidth, 2) / -2)"
    kernel_sums_df = aggregate_by(
        nearby_points_df, [*by, "grid_point"], height=f"sum({kernel} * weight)"
    )
    all_points_df = grids_df.selectExpr(
        "*", f"explode(sequence(1, {points})) AS grid_point"
    )
    density = "height / (n * bandwidth * sqrt(2 * pi()))"
    return join_lookup(
        all_points_df, kernel_sums_df, [*by, "grid_point"], "left"
    ).selectExpr(
        *map(quoted, by),
        "grid_point",
        "bandwidth",
        f"{x} AS x",
        f"if({density} >= {MIN_DENSITY}, {density}, 0) AS density",
    )
