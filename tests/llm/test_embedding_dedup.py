"""Tests for embedding deduplication, checked against brute-force cosine similarity in double precision."""

import numpy as np
import pytest

from marketlens.llm import embedding_dedup, queries
from marketlens.llm.embedding_dedup import (
    Tile,
    cosines,
    find_embedding_duplicates,
    quantise,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import components, table, with_conflicting_columns

VECTOR_SCHEMA_TEMPLATE = "vec_id long, embedding array<{}>, label int"


def make_clustered_vectors(count: int, dim: int, num_clusters: int) -> np.ndarray:
    """Generate clustered vectors with varied norms and many cosine similarities near 0.93."""
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(num_clusters, dim))[np.arange(count) % num_clusters]
    return (
        (vectors + 0.29 * rng.normal(size=(count, dim)))
        * rng.lognormal(size=(count, 1))
    ).astype("f4")


def close_pairs(vectors: np.ndarray, threshold: float) -> set[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            ).tolist(),
        )
    )


def tile_similar_pairs(vectors: np.ndarray, threshold: float) -> set[tuple[int, int]]:
    tile = Tile(
        {"serials": None, "copies": None, "vectors": vectors, **quantise(vectors)}
    )
    return {
        pair
        for left, right in tile.links(tile, threshold)
        for pair in zip(left, right, strict=True)
    }


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_tile_matches_brute_force_with_few_recomputed_cosines(width, monkeypatch):
    recomputed_counts = []

    def cosines_spy(left, right):
        recomputed_counts.append(len(left))
        return cosines(left, right)

    monkeypatch.setattr(embedding_dedup, "cosines", cosines_spy)
    vectors = make_clustered_vectors(600, width, 20)
    assert tile_similar_pairs(vectors, 0.93) == close_pairs(vectors, 0.93)
    assert 0 < sum(recomputed_counts) < 0.06 * 600 * 599 / 2


def test_pairs_near_threshold_are_classified_correctly():
    angles = [0, np.arccos(0.93 + 1e-12), -np.arccos(0.93 - 1e-12)]
    assert tile_similar_pairs(
        np.column_stack([np.cos(angles), np.sin(angles)]), 0.93
    ) == {(0, 1)}


def expected_rows(vectors: np.ndarray, labels: list[int]) -> list[tuple]:
    edges = [
        (left, right)
        for left, right in close_pairs(vectors, 0.93)
        if labels[left] == labels[right]
    ]
    group_by_id = components(range(len(vectors)), edges)
    return [
        (i, sum(i in edge for edge in edges), min(group), i == min(group))
        for i, group in group_by_id.items()
    ]


def test_multiple_tiles_with_skewed_label_and_exact_duplicates(spark, many_slices):
    vectors = make_clustered_vectors(300, 16, 12)
    vectors[200:] = vectors[0]
    labels = [int(i % 5 == 1) for i in range(300)]
    df = table(
        spark,
        zip(range(300), vectors.tolist(), labels, strict=True),
        VECTOR_SCHEMA_TEMPLATE.format("float"),
    )
    actual = find_embedding_duplicates(
        df, 0.93, min_tile_vectors=20, label_column="label"
    )
    assert_rows_equal(actual, expected_rows(vectors, labels))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors, 100)
    ]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    duplicates = [
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (4, [1e-300, 1e-300], 1),
    ]
    df = table(
        spark,
        [*rows, *duplicates, (None, [1.0, 1.0], 1), (4, [-1.0, 0.0], 1)],
        VECTOR_SCHEMA_TEMPLATE.format("double"),
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 2, row[0] == 2) for row in duplicates
    ]
    actual = find_embedding_duplicates(
        with_conflicting_columns(df), 0.93, label_column="label"
    )
    assert_rows_equal(actual, [*expected, (None, 0, None, True), (4, 0, 4, True)])


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            table(spark, [], VECTOR_SCHEMA_TEMPLATE.format("float")), 0.93
        ).collect()
        == []
    )


def test_embedding_components_query_matches_brute_force(spark, tmp_path):
    vectors = make_clustered_vectors(90, 64, 9)
    labels = [i % 2 for i in range(90)]
    df = table(
        spark,
        zip(range(90), vectors.tolist(), labels, strict=True),
        VECTOR_SCHEMA_TEMPLATE.format("float"),
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows_equal(
        queries.embedding_components(spark, str(tmp_path)),
        expected_rows(vectors, labels),
    )
