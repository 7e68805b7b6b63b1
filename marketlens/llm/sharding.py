"""Deterministic shuffling of rows into shards with balanced row counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.permutation import Permutation
from marketlens.llm.positions import file_position, lookup_by_position
from marketlens.llm.rows import (
    column,
    content_hash,
    join_groups,
    pack_rows,
    unpack_rows,
)
from marketlens.llm.workers import prepare_workers, get_shuffle_partitions
from marketlens.operators.frames import aggregate_by
from marketlens.operators.ranking import RangePartitionedRows
from marketlens.sources.files import escape_glob
from marketlens.sources.scratch import materialize


class Sharding:
    """Assigns rows to ``shards`` shards in a seeded random order. Shard row counts differ by at most one.

    Rows are numbered from 0 in id order, using a range sort of the ids only. A Feistel permutation maps each row number
    to a shuffled index ``p`` (the ``place`` column), which is slot ``p div shards`` of shard ``p mod shards``. Reading
    the shards round-robin therefore gives the same order regardless of shard count or input partitioning. The input
    is read more than once and must be deterministic.

    Every row gets a unique slot. Null ids are numbered first, rows with duplicate ids are ordered by content hash,
    and exact duplicate rows are interchangeable. An empty table produces empty shards.

    Set ``in_parquet`` if the input is a Parquet scan with only filters or projections applied. Shuffled indices are
    then looked up by file position, so full rows are shuffled only once, on write. The shards are the same either way.
    """

    def __init__(
        self,
        df: DataFrame,
        shards: int,
        id_column: str = "doc_id",
        seed: int = 0,
        in_parquet: bool = False,
    ):
        if shards < 1:
            raise ValueError("there must be at least one shard")
        self._spark = df.sparkSession
        prepare_workers(self._spark)
        self.shards, self._in_parquet = shards, in_parquet
        position = file_position(df) if in_parquet else F.lit(None)
        # Wrap the id in a struct to make joins on it null-safe.
        self._rows = pack_rows(
            df, id=F.struct(column(id_column).alias("value")), position=position
        )
        id_counts = aggregate_by(
            self._rows, ["id"], copies="count(*)", singles="bigint(count(*) = 1)"
        )
        ids = RangePartitionedRows(id_counts, ["id"])
        row_count, singleton_count = ids.rows.selectExpr(
            "zeroifnull(sum(copies))", "zeroifnull(sum(singles))"
        ).first()
        self._order = Permutation(row_count, seed)
        self._ids_repeat = singleton_count < row_count
        numbered = ids.accumulated("copies", "singles").withColumn(
            "row_number", F.col("running_copies") - 1
        )
        self._ids = materialize(
            self._with_places(
                numbered.select("id", "copies", "running_singles", "row_number")
            )
        )

    def _with_places(self, numbered: DataFrame) -> DataFrame:
        permutation = self._order

        @F.arrow_udf("long")
        def permute(row_numbers: pa.Array) -> pa.Array:
            return pa.array(permutation(row_numbers.to_numpy()))

        return numbered.withColumn("place", permute("row_number"))

    def _placed(self) -> DataFrame:
        """Return the rows with their shuffled indices. For Parquet input, join file positions instead of full rows."""
        hashed = self._rows.withColumn("tie", content_hash(F.col("row")))
        if not self._in_parquet:
            return self._joined(hashed.drop("position"))
        indices = self._joined(hashed.selectExpr("position AS row", "id", "tie"))
        lookup = lookup_by_position(
            indices.selectExpr("row AS position", "struct(row_number, place) AS value"),
            F.col("position"),
        )
        return self._rows.select("row", lookup.alias("found")).select("row", "found.*")

    def _joined(self, hashed: DataFrame) -> DataFrame:
        """Join rows to their shuffled indices by id. Only rows with duplicate ids need an additional sort."""
        columns = "row", "row_number", "place"
        if not self._ids_repeat:
            return hashed.join(self._ids, "id").select(*columns)
        joined = join_groups(hashed, self._ids, ["id"], "copies", "tie")
        dupes = RangePartitionedRows(
            joined.filter("copies > 1").drop("row_number", "place"), ["id", "tie"]
        ).numbered()
        dupes = self._with_places(
            dupes.selectExpr("row", "running_singles + place - 1 AS row_number")
        )
        return joined.filter("copies = 1").select(*columns).unionByName(dupes)

    def rows(self) -> DataFrame:
        """Return the rows with ``row_number``, ``shard`` and ``slot`` (index in the shard), all consecutive from 0."""
        shard = f"int(place % {self.shards}) AS shard"
        slot = f"place div {self.shards} AS slot"
        return unpack_rows(
            self._placed().selectExpr("*", shard, slot), "row_number", "shard", "slot"
        )

    def row_numbers(self, shard: int, slots: np.ndarray) -> np.ndarray:
        """Compute the row numbers at the given slots of a shard without reading any data."""
        return self._order.inverse(np.asarray(slots) * self.shards + shard)

    def write(self, path: str, rows_per_file: int = 100_000) -> DataFrame:
        """Write each shard to a new folder ``<path>/shard=<n>`` and return the stored rows.

        Reading a shard's files in name order yields its rows in slot order. Each file has at most ``rows_per_file``
        rows and is written by its own task, so a few large shards still use the session's full parallelism.
        """
        slots = max(1, math.ceil(self._order.size / self.shards))
        rows_per_file = min(
            rows_per_file,
            math.ceil(
                slots / math.ceil(get_shuffle_partitions(self._spark) / self.shards)
            ),
        )
        files_per_shard = math.ceil(slots / rows_per_file)
        file_id = F.expr(f"int(shard * {files_per_shard} + slot div {rows_per_file})")
        df = (
            self.rows()
            .repartitionById(self.shards * files_per_shard, file_id)
            .sortWithinPartitions("shard", "slot")
        )
        df.write.partitionBy("shard").parquet(path, compression="zstd")
        stored = self._spark.read.schema(df.schema).parquet(escape_glob(path))
        return stored.select(*map(column, df.columns))
