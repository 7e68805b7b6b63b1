"""Tests for the generic operators against brute-force, pandas and hand-calculated results."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marketlens.functions.sql_text import literal
from marketlens.operators import distribution
from marketlens.operators.association import (
    kruskal_wallis,
    linear_trend,
    point_biserial,
)
from marketlens.operators.baskets import co_occurrences
from marketlens.operators.concentration import inequality_metrics, top_shares
from marketlens.operators.curves import density_curve, histogram
from marketlens.operators.distribution import (
    Distribution,
    count_values,
    quantile,
    quantile_bin,
    with_cap,
)
from marketlens.operators.frames import literal_table
from marketlens.operators.ranking import (
    RangePartitionedRows,
    with_dense_ranks,
    with_ntiles,
)
from marketlens.operators.sampling import sample_eligible, sample_rows
from tests.comparing import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def observed() -> pd.DataFrame:
    """Return skewed data with one dominant group, several small groups, many ties and some nulls."""
    rng = random.Random(3)
    groups = rng.choices(["hot", "a", "b", None], weights=[12, 2, 1, 1], k=600)
    values = [
        rng.choice([None, 4, 4, rng.randrange(-20, 50), int(rng.expovariate(0.01))])
        for _ in groups
    ]
    return pd.DataFrame(
        {"id": range(600), "team": groups, "points": pd.array(values, dtype="Int64")}
    )


@pytest.fixture(scope="module")
def scores(spark, observed):
    rows = observed.astype(object).where(observed.notna(), None).itertuples(index=False)
    return literal_table(spark, rows, "id int, team string, points int")


def make_amounts_df(spark, *values):
    return literal_table(
        spark, [(Decimal(value),) for value in values], "amount decimal(20,2)"
    )


def make_grouped_values_df(spark, rows):
    return literal_table(spark, rows, "side int, value double")


def test_running_totals_and_row_numbers_match_window_functions(scores):
    df = scores.dropna(subset="points")
    sort_keys = [F.desc("points"), "id"]
    team_window = Window.partitionBy("team")
    expected_totals = df.select(
        "*",
        F.sum("points").over(team_window.orderBy(sort_keys)),
        F.sum("points").over(team_window),
    )
    expected_row_numbers = df.select(
        "*", F.row_number().over(Window.orderBy(sort_keys)), F.lit(df.count())
    )

    assert collect_sorted_rows(
        RangePartitionedRows(df, sort_keys, by=["team"]).accumulated("points")
    ) == collect_sorted_rows(expected_totals)
    assert collect_sorted_rows(
        RangePartitionedRows(df, sort_keys).numbered()
    ) == collect_sorted_rows(expected_row_numbers)


@pytest.mark.parametrize("size", [3, 13, 600])
def test_ntiles_and_dense_ranks_match_window_functions(scores, size):
    df = scores.where(F.col("id") < size)
    measures = {"up": F.col("points"), "down": -F.col("points")}
    sort_keys = [measure.asc_nulls_last() for measure in measures.values()]

    expected_ntiles = df.select(
        "*",
        *[F.ntile(5).over(Window.orderBy(sort_key, "id")) for sort_key in sort_keys],
    )
    expected_ranks = df.select(
        "*", *[F.dense_rank().over(Window.orderBy(sort_key)) for sort_key in sort_keys]
    )

    assert collect_sorted_rows(
        with_ntiles(df, "id", measures, tiles=5)
    ) == collect_sorted_rows(expected_ntiles)
    assert collect_sorted_rows(with_dense_ranks(df, measures)) == collect_sorted_rows(
        expected_ranks
    )


def test_summary_statistics_match_pandas(scores, observed):
    summary = Distribution.of(scores, "points", by=["team"]).summarize(
        n=distribution.count(),
        mean=distribution.mean(),
        std=distribution.std(),
        skewness=distribution.skewness(),
        kurtosis=distribution.kurtosis(),
        **{
            f"q{index}": quantile(pct)
            for index, pct in enumerate([0, 10, 50, 97.5, 100])
        },
    )
    points_by_team = (
        observed.dropna(subset="points")
        .astype({"points": float})
        .groupby("team", dropna=False)["points"]
    )
    expected = [
        (None if pd.isna(team) else team, len(x), x.mean(), x.std(), x.skew(), x.kurt())
        + tuple(x.quantile([0, 0.1, 0.5, 0.975, 1]))
        for team, x in points_by_team
    ]
    assert_rows_equal(summary, expected)


def test_undefined_statistics_are_null(spark):
    df = make_grouped_values_df(
        spark, [(1, 0.1)] + [(2, 0.1), (2, 0.3)] + [(3, 0.1)] * 7
    )
    summary = Distribution.of(df, "value", by=["side"]).summarize(
        std=distribution.std(),
        skewness=distribution.skewness(),
        kurtosis=distribution.kurtosis(),
    )
    assert_rows_equal(
        summary,
        [(1, None, None, None), (2, math.sqrt(0.02), None, None), (3, 0.0, None, None)],
    )


def test_quantile_bin_assigns_ties_to_same_bin(scores, observed):
    values = observed["points"].dropna().to_numpy(float)
    edges = np.quantile(values, [0.25, 0.5, 0.75])
    binned_df = Distribution.of(scores, "points").steps.select("value", quantile_bin(4))
    assert dict(collect_sorted_rows(binned_df)) == {
        value: 1 + (edges < value).sum() for value in values
    }


def test_value_on_whisker_boundary_is_not_outlier(spark):
    df = make_grouped_values_df(
        spark, [(1, x) for x in (-9.0, 0.1, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6, 0.61)]
    )
    box_stats = Distribution.of(df, "value").box()
    assert_rows_equal(box_stats, [(9, 0.1, 0.2, 0.3, 0.1, 0.6, 2)])


def test_capping_preserves_rows_and_nulls(spark):
    capped_df = with_cap(
        make_grouped_values_df(spark, [(1, 1.0), (1, 2.0), (1, 9.0), (1, None)]),
        "value",
        75,
    )
    assert collect_sorted_rows(capped_df, "capped_value") == [
        (None,),
        (1.0,),
        (2.0,),
        (5.5,),
    ]


@pytest.mark.parametrize("values", [[0.0, 0.25, 0.25, 0.5, 0.9, 1.0], [3.0, 3.0]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=4)
    result = histogram(
        count_values(
            make_grouped_values_df(spark, [(1, value) for value in values]), "value"
        ),
        bins=4,
    )
    assert_rows_equal(result, zip(range(1, 5), edges, edges[1:], counts, strict=False))


def test_density_curve_matches_brute_force_kde(spark):
    values = np.append(np.random.default_rng(5).exponential(size=400).round(1), 90)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 40)
    densities = (
        np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / math.sqrt(math.tau)
    )

    curve = density_curve(
        count_values(
            make_grouped_values_df(spark, [(1, value) for value in values]), "value"
        ),
        points=40,
    )

    assert_rows_equal(
        curve,
        [
            (n + 1, bandwidth, grid[n], densities[n] * (densities[n] >= 1e-12))
            for n in range(40)
        ],
    )


def test_concentration_matches_hand_calculated_values(spark):
    df = make_amounts_df(spark, 1, 2, 3, 4, 20)
    assert inequality_metrics(df, "amount", 80).first() == pytest.approx(
        (5, 30, 6, 3, 40, 0.533333, 2.125051, 4.60608), 1e-5
    )
    assert_rows_equal(
        top_shares(df, "amount", [10, 20]), [(10, 0, 0, 0.0), (20, 1, 20, 200 / 3)]
    )


def test_concentration_splits_ties_at_cutoff(spark):
    df = make_amounts_df(spark, *[7] * 10)
    assert collect_sorted_rows(
        inequality_metrics(df, "amount", 80), "pareto_pct", "gini", "skewness"
    ) == [(80, 0, None)]
    assert_rows_equal(top_shares(df, "amount", [35]), [(35, 3, 21, 30.0)])


TWO_GROUPS = [(0, 1.0), (0, 2.0), (0, 3.0), (1, 4.0), (1, 5.0), (1, 6.0)]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (TWO_GROUPS, (6, 0.878310, 3.674235, 0.0213116, True)),
        ([(0, 0.7), (1, 0.1), (1, 0.1)], (3, -1, None, 0, True)),
        ([(0, 0.1), (1, 0.1), (1, 0.1)], (3, None, None, None, None)),
        ([(0, 1.0), (1, 2.0)], (2, None, None, None, None)),
        ([], (0, None, None, None, None)),
    ],
)
def test_point_biserial(spark, rows, expected):
    result = point_biserial(
        make_grouped_values_df(spark, rows), F.col("side") == 1, F.col("value")
    )
    assert result.first() == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (TWO_GROUPS, (6, 2, 3.857143, 0.0495346, True)),
        ([(0, 1.0), (1, 1.0)], (2, 2, None, None, None)),
        ([(0, 1.0), (0, 2.0)], (2, 1, None, None, None)),
        ([], (0, 0, None, None, None)),
    ],
)
def test_kruskal_wallis(spark, rows, expected):
    assert kruskal_wallis(
        make_grouped_values_df(spark, rows), "side", "value"
    ).first() == pytest.approx(expected, abs=1e-6)


def test_linear_trend_requires_two_distinct_x_values(spark):
    assert collect_sorted_rows(
        linear_trend(
            make_grouped_values_df(spark, [(1, 2.0), (1, 3.0), (2, None)]),
            "side",
            "value",
        )
    ) == [(2, None, None)]


@pytest.mark.parametrize("block_size", [2, 128])
def test_co_occurrences_match_brute_force_pair_counts(spark, block_size):
    rng = random.Random(9)
    rows = [(rng.choice([0, rng.randrange(40)]), rng.randrange(25)) for _ in range(200)]
    expected = Counter(
        (min(a, b), max(a, b))
        for (basket_a, a), (basket_b, b) in combinations(rows, 2)
        if basket_a == basket_b and a != b
    )
    basket_items = literal_table(spark, rows, "basket int, good int")
    pair_counts = co_occurrences(basket_items, "basket", "good", block_size=block_size)
    assert {(a, b): count for a, b, count in pair_counts.collect()} == expected


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    sample = collect_sorted_rows(sample_rows(df, ["id"], 100, seed=1))
    assert len(set(sample)) == 100
    assert sample == collect_sorted_rows(
        sample_rows(
            df.repartition(3).sortWithinPartitions(F.desc("id")), ["id"], 100, seed=1
        )
    )
    assert sample != collect_sorted_rows(sample_rows(df, ["id"], 100, seed=2))
    assert sample_rows(spark.range(7), ["id"], 100, seed=1).count() == 7


@pytest.mark.parametrize("condition", ["id % 10 > 0", "id % 40 = 0", "id < 3", "false"])
def test_sample_eligible_matches_filtering_before_sampling(spark, condition):
    df = spark.range(20_000)
    sample_df = sample_eligible(
        df, lambda candidates: candidates.where(condition), ["id"], 100, seed=1
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sample_rows(df.where(condition), ["id"], 100, seed=1)
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\u0041",
        "${java.home} ${env:HOME}",
        "a\nb",
        0.1,
        math.inf,
        -7,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
