"""Find all pairs of 64-bit values within a given Hamming distance using a binary trie self-join.

Pairs of nodes are traversed together while accumulating the Hamming distance between their prefixes. Once it exceeds
the maximum distance, no pair of descendant values can match and the node pair is pruned. Spark traverses the top of
the trie as a DataFrame of node pairs until the subtrees are small; tasks then process one subtree pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workers import prepare_workers
from marketlens.operators.frames import aggregate_by, literal_table, union_all
from marketlens.sources.scratch import materialize

SUBTREE_VALUES = 1 << 20

_BITS = 64
_STRIDE = 4
_BRANCHES = 1 << _STRIDE
_PAIR_BATCH_SIZE = 1 << 15


class Trie:
    """A path-compressed binary trie over sorted, distinct, unsigned values.

    Nodes are array indices. For each node, ``value`` is a representative value from its subtree, ``shared`` masks the
    subtree's common prefix, and the children are ``child`` and ``child + 1``. For leaves, ``child`` is 0 (the root).
    """

    def __init__(self, values: np.ndarray):
        levels, num_nodes = [], 1
        start = np.array([0])
        end = np.array([len(values)])
        while len(start):
            suffix_mask = values[start] ^ values[end - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_branch = suffix_mask != 0
            levels.append(
                (
                    values[start],
                    ~suffix_mask,
                    np.where(is_branch, num_nodes + 2 * np.cumsum(is_branch) - 2, 0),
                )
            )
            start, end = start[is_branch], end[is_branch]
            middle = np.searchsorted(
                values, values[end - 1] & ~(suffix_mask[is_branch] >> 1)
            )
            start = np.column_stack([start, middle]).ravel()
            end = np.column_stack([middle, end]).ravel()
            num_nodes += len(start)
        self.value, self.shared, self.child = map(
            np.concatenate, zip(*levels, strict=True)
        )

    def close_pairs(
        self, branch_nodes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield value pairs within ``max_distance`` whose lowest common ancestor is in ``branch_nodes``.

        Traversal is depth-first over bounded batches of node pairs, so memory does not grow with the number of pairs.
        """
        stack = [(self.child[branch_nodes], self.child[branch_nodes] + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIR_BATCH_SIZE:
                stack += zip(
                    np.array_split(left, 2), np.array_split(right, 2), strict=True
                )
                continue
            left_mask = self.shared[left]
            right_mask = self.shared[right]
            distances = np.bitwise_count(
                (self.value[left] ^ self.value[right]) & left_mask & right_mask
            )
            candidates = np.flatnonzero(distances <= max_distance)
            left = left[candidates]
            right = right[candidates]
            expand_left = (left_mask <= right_mask)[candidates]
            shallower = np.where(expand_left, left, right)
            deeper = np.where(expand_left, right, left)
            children = self.child[shallower]
            if not children.all():
                is_leaf = children == 0
                yield self.value[shallower[is_leaf]], self.value[deeper[is_leaf]]
                children = children[~is_leaf]
                deeper = deeper[~is_leaf]
            if len(children):
                stack.append(
                    (
                        np.concatenate([children, children + 1]),
                        np.concatenate([deeper, deeper]),
                    )
                )


def _links(
    subtree: np.ndarray, other_subtree: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches within a subtree passed twice, or across two subtrees, where pairs diverge at the common root."""
    values = np.sort(
        (
            subtree
            if subtree[0] in other_subtree
            else np.concatenate([subtree, other_subtree])
        ).view(np.uint64)
    )
    trie = Trie(values)
    branch_nodes = (
        np.flatnonzero(trie.child) if len(values) == len(subtree) else np.array([0])
    )
    for left, right in trie.close_pairs(branch_nodes, max_distance):
        left = left.view(np.int64)
        right = right.view(np.int64)
        yield pa.record_batch(
            {"left": np.minimum(left, right), "right": np.maximum(left, right)}
        )


def _expand_child_pairs(
    pairs_df: DataFrame, children_df: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs into child pairs within ``max_distance``. Nodes that were not split are carried forward."""
    for side in ("one", "other"):
        branches_df = children_df.selectExpr(
            f"node div {_BRANCHES} AS {side}", f"node AS {side}_child"
        )
        pairs_df = pairs_df.join(branches_df, side, "left")
    child_pairs_df = pairs_df.filter(
        "one <> other OR coalesce(one_child <= other_child, true)"
    ).selectExpr(
        "coalesce(one_child, one) AS one",
        "coalesce(other_child, other) AS other",
        f"errors + zeroifnull(bit_count((one_child ^ other_child) % {_BRANCHES})) AS errors",
    )
    return child_pairs_df.filter(f"errors <= {max_distance}")


def _partition_subtrees(
    values_df: DataFrame, max_distance: int, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Partition values into subtrees of at most ``capacity`` values, and return them with the candidate subtree pairs.

    A node's id is its bit prefix with a leading 1. Only oversized nodes are split, so a dense cluster of values is
    partitioned more deeply than the rest, into as many subtrees as it needs.
    """
    pairs_df = literal_table(
        values_df.sparkSession, [(1, 1, 0)], "one long, other long, errors int"
    )
    active_df = values_df.selectExpr("value", "1L AS node")
    completed_dfs = []
    for depth in range(_STRIDE, _BITS, _STRIDE):
        branch = F.shiftrightunsigned("value", _BITS - depth) % _BRANCHES
        active_df = active_df.withColumn("node", F.col("node") * _BRANCHES + branch)
        children_df = materialize(aggregate_by(active_df, ["node"], size="count(*)"))
        pairs_df = materialize(_expand_child_pairs(pairs_df, children_df, max_distance))
        oversized_df = children_df.filter(f"size > {capacity}")
        if oversized_df.isEmpty():
            break
        completed_dfs.append(active_df.join(oversized_df, "node", "left_anti"))
        active_df = materialize(active_df.join(oversized_df, "node", "left_semi"))
    return (
        aggregate_by(
            union_all([*completed_dfs, active_df]),
            ["node"],
            members="collect_list(value)",
        ),
        pairs_df,
    )


def find_hamming_pairs(
    values_df: DataFrame, max_distance: int, capacity: int = SUBTREE_VALUES
) -> DataFrame:
    """Return each pair of longs ``left`` < ``right`` within Hamming distance ``max_distance``, exactly once.

    The input must have a single column without nulls or duplicates, and is read twice. A task holds at most two
    subtrees of ``capacity`` values. Each value has a fixed number of possible neighbours (2,080 within distance 2), so
    the output grows linearly with the input regardless of skew. The result is materialized.
    """
    if capacity < _BRANCHES:
        raise ValueError(f"a subtree must be able to hold {_BRANCHES} values")
    prepare_workers(values_df.sparkSession)
    subtrees_df, pairs_df = _partition_subtrees(
        values_df.toDF("value"), max_distance, capacity
    )
    for side in ("one", "other"):
        pairs_df = pairs_df.join(
            subtrees_df.selectExpr(f"node AS {side}", f"members AS {side}_members"),
            side,
        )

    def compare_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                yield from _links(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )

    return materialize(
        pairs_df.select("one_members", "other_members").mapInArrow(
            compare_subtrees, "left long, right long"
        )
    )
