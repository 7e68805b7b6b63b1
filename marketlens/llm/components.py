"""Distributed connected components for graphs too large for a single task or machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import join_groups
from marketlens.llm.workers import prepare_workers
from marketlens.operators.frames import aggregate_by
from marketlens.sources.scratch import materialize

EDGE_BATCH_SIZE = 1 << 20


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets containing each pair of indices, updating ``roots`` in place.

    Both before and after the call, ``roots`` maps each index to the smallest index in its set.
    """
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the smallest node in its component."""
    endpoints = np.concatenate(
        [
            batch[column].to_numpy()
            for column in ("node", "root")
            for batch in edge_batches
        ]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(indices, 2))
    non_root = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[non_root], "root": nodes[roots[non_root]]})


def _contract_edges(edges_df: DataFrame, at_once: int) -> DataFrame:
    """Contract edges into star graphs, buffering about ``at_once`` edges at a time to bound task memory.

    Consecutive edges from the same node always collapse into one, even across batches.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= at_once:
                star_edges = _to_star_edges(buffer)
                is_last_node = pc.equal(star_edges["node"], batch["node"][-1])
                yield star_edges.filter(pc.invert(is_last_node))
                buffer = [star_edges.filter(is_last_node)]
        if buffer:
            yield _to_star_edges(buffer)

    return edges_df.mapInArrow(contract_partition, "node long, root long")


def connected_components(
    edges_df: DataFrame, at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Compute connected components from edges between the integer columns ``left`` and ``right``.

    Return each ``node`` with its ``root``, the smallest node in its component. Roots have no row of their own.
    Self-loops, duplicate edges and edges with a null endpoint do not affect the result.

    Edges always point to the smaller endpoint. Each iteration assigns every node one parent using union-find within
    each partition, then redirects edges to the parent's parent (pointer jumping). This halves path lengths, so the
    iteration count is logarithmic in the path length, and the edge count never grows. To avoid skew, edges into a
    large component's root are counted before the shuffle and are never gathered in a single task.
    """
    prepare_workers(edges_df.sparkSession)
    endpoint_exprs = "bigint(`left`) AS node", "bigint(`right`) AS root"
    # Also contract before the first shuffle, so that each node contributes at most one edge per task.
    edges_df = _contract_edges(
        edges_df.filter("`left` <> `right`").selectExpr(*endpoint_exprs), at_once
    )
    while True:
        edges_df = materialize(
            _contract_edges(
                edges_df.repartition("node").sortWithinPartitions("node"), at_once
            )
        )
        endpoints_df = edges_df.unionByName(
            edges_df.selectExpr("root AS node", "bigint(NULL) AS root")
        )
        nodes_df = aggregate_by(
            endpoints_df, ["node"], onward="min(root)", mentions="count(*)"
        )
        hop_df = materialize(
            nodes_df.filter("onward IS NOT NULL AND mentions > 1").selectExpr(
                "node AS root", "onward"
            )
        )
        if hop_df.isEmpty():
            return edges_df
        edges_df = edges_df.join(hop_df, "root", "left").select(
            "node", F.coalesce("onward", "root").alias("root")
        )


def duplicate_groups(
    classes_df: DataFrame, edges_df: DataFrame, node_col: str
) -> DataFrame:
    """Return the equivalence classes in multi-row components, with each component's ``leader`` and ``group_size``.

    Each class of identical rows is a graph node identified by ``node_col``. ``copies`` is its row count and
    ``least`` is its best candidate for leader. Most rows have no duplicates and are excluded, so the result is
    small. The result is materialized.
    """
    roots_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    labeled_df = classes_df.join(roots_df, node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )
    groups_df = aggregate_by(
        labeled_df,
        ["root"],
        leader="min(least)",
        group_size="sum(copies)",
        classes="count(*)",
    )
    joined_df = join_groups(
        labeled_df,
        materialize(groups_df.filter("group_size > 1")),
        ["root"],
        "classes",
        node_col,
    )
    return materialize(joined_df.filter("group_size > 1").drop("root", "classes"))
