"""Near-duplicate detection by cosine similarity, using an error-bounded int8 prefilter and float64 verification.

A unit vector ``u`` is quantised to int8 codes and a scale, with a quantisation error of known norm ``e_u``. By the
Cauchy-Schwarz inequality, the dot product of two quantised vectors differs from the true cosine by at most
``e_u + e_v + e_u * e_v``. This bound resolves nearly all pairs. Only pairs that could fall on either side of the
threshold are recomputed at full precision, so the result is identical to an all-pairs comparison in float64.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import cached_property
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import duplicate_groups, union_sets
from marketlens.llm.rows import column, join_groups
from marketlens.llm.workers import prepare_workers, get_shuffle_partitions
from marketlens.operators.frames import aggregate_by
from marketlens.sources.executors import resolve_filesystem
from marketlens.sources.files import HadoopFileSystem, join_path
from marketlens.sources.scratch import materialize, scratch_path

MIN_TILE_VECTORS = 2048

# Beyond this many tiles per label, tiles grow in size rather than number until they reach the per-task size limit.
_TARGET_TILE_COUNT = 64
_MAX_TILE_COMPONENTS = 1 << 22

_QUANTISATION_LEVELS = 127
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 2048
_COMPONENTS_PER_BATCH = 1 << 21

# Safety margin added to every error. It far exceeds the float32 rounding error of scaling and comparing dot products.
_ROUNDING_TOLERANCE = 1e-5


def _rescale_to_float64(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two to avoid overflow or underflow on squaring. Cosines are unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in float64."""
    left = _rescale_to_float64(left)
    right = _rescale_to_float64(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def quantise(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """L2-normalize and quantise vectors, returning their int8 ``codes``, ``scales`` and quantisation ``errors``."""
    unit_vectors = _rescale_to_float64(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales[:, None])
    errors = (
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        + _ROUNDING_TOLERANCE
    )
    return {
        "codes": codes.astype(np.int8),
        "scales": scales,
        "errors": errors.astype(np.float32),
    }


class Tile:
    """Distinct vectors of equal dimension, with their serial ids, duplicate counts and ``quantise`` output."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays
        self.serials = arrays["serials"]
        self.copies = arrays["copies"]
        self.scales = arrays["scales"]
        self.errors = arrays["errors"]
        codes = arrays["codes"]
        # NumPy has no fast integer matmul, but dot products of the codes are exact in a wide enough float type.
        self.codes = codes.astype(
            np.float32
            if codes.shape[1] * _QUANTISATION_LEVELS**2 < 1 << 24
            else np.float64
        )

    @classmethod
    @contextmanager
    def open(cls, uri: str) -> Iterator[Tile]:
        fs, path = resolve_filesystem(uri)
        with fs.open_input_file(path) as file, np.load(file) as arrays:
            yield cls(arrays)

    @cached_property
    def vectors(self) -> np.ndarray:
        """The full-precision vectors, loaded lazily when a borderline pair needs verification."""
        return self._arrays["vectors"]

    def links(
        self, other: Tile, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of pairs that meet the threshold, block by block. Pairs within a tile are yielded once."""
        for row in range(0, len(self.codes), _BLOCK_ROWS):
            for col in range(
                row if other is self else 0, len(other.codes), _BLOCK_COLUMNS
            ):
                yield self._block(
                    other,
                    slice(row, row + _BLOCK_ROWS),
                    slice(col, col + _BLOCK_COLUMNS),
                    threshold,
                )

    def _block(
        self, other: Tile, rows: slice, columns: slice, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        estimates = self.codes[rows] @ other.codes[columns].T
        estimates *= self.scales[rows, None]
        estimates *= other.scales[columns]
        is_candidate = estimates >= threshold - _cosine_error_bound(
            self.errors[rows, None], other.errors[columns].max()
        )
        indices = np.flatnonzero(
            np.triu(is_candidate, rows.start - columns.start + 1)
            if other is self
            else is_candidate
        )
        left, right = np.divmod(indices, is_candidate.shape[1]) + np.array(
            [[rows.start], [columns.start]]
        )
        margins = estimates.ravel()[indices] - threshold
        bounds = _cosine_error_bound(self.errors[left], other.errors[right])
        is_match = margins > bounds
        borderline = np.flatnonzero(np.abs(margins) <= bounds)
        batch_size = max(1, _COMPONENTS_PER_BATCH // self.codes.shape[1])
        for start in range(0, len(borderline), batch_size):
            batch = borderline[start : start + batch_size]
            is_match[batch] = (
                cosines(self.vectors[left[batch]], other.vectors[right[batch]])
                >= threshold
            )
        return left[is_match], right[is_match]


def _cosine_error_bound(errors: np.ndarray, other_errors: np.ndarray) -> np.ndarray:
    return errors + other_errors + errors * other_errors


def _summarize_tile_matches(
    left_tile: Tile, right_tile: Tile, threshold: float
) -> pa.RecordBatch:
    """Return the matching row count and component root serial for each matched vector in two tiles.

    This preserves match counts and connected components in one row per vector, however dense the matches are.
    """
    tiles = [left_tile] if right_tile is left_tile else [left_tile, right_tile]
    serials, copies = np.concatenate(
        [(tile.serials, tile.copies) for tile in tiles], axis=1
    )
    roots = np.arange(len(serials))
    match_counts = np.zeros(len(serials), np.int64)
    for left, right in left_tile.links(right_tile, threshold):
        right = right + len(serials) - len(right_tile.serials)
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        union_sets(roots, left, right)
    return pa.record_batch(
        {"left": serials, "right": serials[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _write_tiles(distinct_df: DataFrame, min_tile_vectors: int) -> DataFrame:
    """Hash-partition the vectors of each ``space`` (label and dimension) into tile files and return a manifest."""
    spark = distinct_df.sparkSession
    tile_dir = HadoopFileSystem(spark).qualified(scratch_path(spark, "tiles"))
    HadoopFileSystem(spark).create_folder(tile_dir)

    def write_tile(group: pa.Table) -> pa.Table:
        vectors = (
            group["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        serials = group["serial"].to_numpy()
        copies = group["copies"].to_numpy()
        # Each task attempt writes a unique file. Only the attempt that Spark accepts appears in the manifest.
        uri = join_path(tile_dir, f"{uuid4().hex}.npz")
        fs, path = resolve_filesystem(uri)
        with fs.open_output_stream(path) as file:
            np.savez(
                file,
                serials=serials,
                copies=copies,
                vectors=vectors,
                **quantise(vectors),
            )
        return group.select(["space", "tiles", "number"])[:1].append_column(
            "file", pa.array([uri])
        )

    vectors_df = distinct_df.selectExpr(
        "label", "size(vector) AS width", "serial", "copies", "vector"
    )
    spaces_df = aggregate_by(
        vectors_df, ["label", "width"], space="min(serial)", size="count(*)"
    )
    num_tiles = f"ceil(greatest(least(size / {min_tile_vectors}, {_TARGET_TILE_COUNT}), size * width / {_MAX_TILE_COMPONENTS}))"
    tiled_df = join_groups(
        vectors_df, materialize(spaces_df), ["label", "width"], "size", "serial"
    ).selectExpr(
        "space",
        f"{num_tiles} AS tiles",
        "pmod(xxhash64(serial), tiles) AS number",
        "serial",
        "copies",
        "vector",
    )
    by_tile = tiled_df.groupBy("space", "tiles", "number")
    return materialize(
        by_tile.applyInArrow(
            write_tile, "space long, tiles long, number long, file string"
        )
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare each tile with itself and all later tiles in the same space. Only file paths are shuffled."""
    left_df = tiles.selectExpr(
        "space",
        "file AS earlier_file",
        "explode(sequence(number, tiles - 1)) AS number",
    )
    tile_pairs_df = left_df.join(tiles, ["space", "number"]).select(
        "earlier_file", "file"
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri, other_uri in chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        ):
            with Tile.open(uri) as tile, (
                nullcontext(tile) if other_uri == uri else Tile.open(other_uri)
            ) as other_tile:
                yield _summarize_tile_matches(tile, other_tile, threshold)

    partitioned_df = tile_pairs_df.repartition(
        get_shuffle_partitions(tiles.sparkSession)
    )
    return materialize(
        partitioned_df.mapInArrow(
            compare_tile_pairs, "left long, right long, links long"
        )
    )


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float,
    *,
    min_tile_vectors: int = MIN_TILE_VECTORS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Match rows with the same label and cosine similarity of at least ``threshold``, and cluster the matches.

    Returns, for each row, its integer id, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether its id is the component id). Without a label
    column, all rows are compared.

    Identical vectors are deduplicated first and always match. Distinct vectors are written once to bounded-size tiles
    on shared storage, and each task reads the codes of two tiles at a time. The search is exact and therefore
    quadratic in the distinct vectors per label, but the work is evenly distributed regardless of label skew. Vectors
    are not replicated for the comparison, and tasks never emit the list of matching pairs.

    A row has no matches if its id or label is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. Vectors of different dimensions never match. Duplicate rows match each other; rows that
    only share an id are evaluated on their own vectors. Empty input produces an empty result.
    """
    prepare_workers(df.sparkSession)
    input_df = df.select(
        column(id_column).cast("long").alias("id"),
        (column(label_column) if label_column else F.lit(0)).alias("label"),
        column(vector_column).alias("vector"),
        F.unhex(F.sha2(column(vector_column).cast("string"), 256)).alias("digest"),
    )
    is_valid = F.expr(
        "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    ) & _is_valid_vector(F.col("vector"))
    aggregations = {
        "vector": "any_value(vector)",
        "least": "min(id)",
        "copies": "count(*)",
    }
    distinct_df = aggregate_by(
        input_df.filter(is_valid), ["label", "digest"], **aggregations
    )
    distinct_df = materialize(
        distinct_df.withColumn("serial", F.monotonically_increasing_id())
    )

    matches_df = _compare_tiles(_write_tiles(distinct_df, min_tile_vectors), threshold)
    counts_df = aggregate_by(
        matches_df, [F.col("left").alias("serial")], links="sum(links)"
    )
    groups_df = materialize(
        duplicate_groups(distinct_df.drop("vector"), matches_df, "serial").join(
            counts_df, "serial", "left"
        )
    )
    joined_df = join_groups(
        input_df.filter(is_valid).drop("vector"),
        groups_df,
        ["label", "digest"],
        "copies",
        "id",
    )
    return joined_df.unionByName(
        input_df.filter(~is_valid), allowMissingColumns=True
    ).select(
        F.col("id").alias(id_column),
        F.expr("zeroifnull(links) + zeroifnull(copies - 1) AS n_links"),
        F.expr("coalesce(leader, id) AS component_id"),
        F.expr("coalesce(leader = id, true) AS kept"),
    )
