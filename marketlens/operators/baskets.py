"""Item co-occurrence counts for market basket analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.keys import join_lookup
from marketlens.sources.scratch import materialize

BLOCK_SIZE = 128


def co_occurrences(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    extra_cols: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """For each pair of distinct items, count the row pairs in which they share a basket.

    Returns ``<item_col>_1`` < ``<item_col>_2``, their ``extra_cols`` with the same suffixes, and
    ``times_together``. Repeated items are pre-aggregated and their counts multiplied, so a basket produces
    only the pairs the result needs. To avoid skew, a basket with more than ``block_size`` items is hashed
    into blocks of about that size. Each pair of blocks is a separate join key, so no single task has to
    process a whole large basket.
    """
    items_df = materialize(
        df.groupBy(basket_col, item_col, *extra_cols).agg(F.count("*").alias("units"))
    )
    blocks_df = (
        items_df.groupBy(basket_col)
        .count()
        .filter(F.col("count") > 1)
        .select(basket_col, F.ceil(F.col("count") / block_size).alias("blocks"))
    )
    salted_df = join_lookup(items_df, blocks_df, [basket_col]).withColumn(
        "own", F.pmod(F.xxhash64(item_col), "blocks")
    )
    # Repartition by block before exploding, or a single task would expand a whole large basket.
    salted_df = salted_df.filter("blocks = 1").union(
        salted_df.filter("blocks > 1").repartition(basket_col, "own")
    )
    salted_df = salted_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )

    def build_join_side(side: int) -> DataFrame:
        return salted_df.select(
            basket_col,
            F.col("own").alias(f"block_{side}"),
            F.col("other").alias(f"block_{3 - side}"),
            *[
                F.col(name).alias(f"{name}_{side}")
                for name in (item_col, *extra_cols, "units")
            ],
        )

    # Force a sort-merge join: a broadcast join would leave a large basket's rows in the tasks that read them.
    return (
        build_join_side(1)
        .join(build_join_side(2).hint("merge"), [basket_col, "block_1", "block_2"])
        .filter(F.col(f"{item_col}_1") < F.col(f"{item_col}_2"))
        .groupBy(
            *[f"{name}_{side}" for side in (1, 2) for name in (item_col, *extra_cols)]
        )
        .agg(F.sum(F.col("units_1") * F.col("units_2")).alias("times_together"))
    )
