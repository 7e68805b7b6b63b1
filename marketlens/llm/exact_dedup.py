"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by a hash of its bytes. The key's leading bits select a directory slot, which points to a bucket.
Each bucket is owned by one task, which chains entries with the same key and compares their bytes, so a hash
collision never merges different texts. Entries store the retained rows, so the index is itself the deduplicated
corpus, and building it shuffles each text at most once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import (
    column,
    content_hash,
    join_groups,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from marketlens.llm.workers import (
    BATCH_BYTES,
    to_utf8_bytes,
    lengths_to_offsets,
    prepare_workers,
    get_shuffle_partitions,
)
from marketlens.operators.frames import aggregate_by
from marketlens.sources.files import escape_glob, join_path
from marketlens.sources.scratch import materialize
from marketlens.sources.snapshots import SnapshotTable

BUCKET_BYTES = 128 << 20

# The directory is collected and broadcast, so it is capped at about a million slots. Beyond that, buckets exceed their
# target size, which only affects runtime because tasks stream them.
MAX_DEPTH = 20

_KEY_BITS = 63
_BUCKETS_PER_OWNER = 4


def split_overflowing_buckets(
    depths: np.ndarray, range_bytes: np.ndarray, capacity: int
) -> np.ndarray:
    """Split buckets until none exceeds ``capacity``, doubling the directory to split a bucket with a single slot.

    ``depths`` holds the local depth (key prefix length) of each slot's bucket. ``range_bytes`` holds the byte counts of
    equal-width key ranges, and its length is a power of two. Buckets are never split below a single range.
    """
    max_depth = len(range_bytes).bit_length() - 1
    offsets = lengths_to_offsets(range_bytes)
    while True:
        global_depth = len(depths).bit_length() - 1
        num_ranges = 1 << max_depth - depths
        starts = np.arange(len(depths)) << max_depth - global_depth & -num_ranges
        needs_split = (offsets[starts + num_ranges] - offsets[starts] > capacity) & (
            depths < max_depth
        )
        if not needs_split.any():
            return depths
        if (depths[needs_split] == global_depth).any():
            depths = np.repeat(depths, 2)
            needs_split = np.repeat(needs_split, 2)
        depths = depths + needs_split


def _slot_bucket_ids(depths: np.ndarray) -> np.ndarray:
    """Return the bucket id of each slot: the bucket's key prefix with a leading 1 bit."""
    return (len(depths) + np.arange(len(depths))) >> len(
        depths
    ).bit_length() - 1 - depths


def _leading_bits(num_bits: int) -> Column:
    return F.shiftright("key", _KEY_BITS - num_bits)


@dataclass(frozen=True)
class _HashChains:
    """Deduplicates batches of index entries within a task, resolving hash collisions by chaining."""

    text_column: str
    id_order: str

    def _merged(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        """Keep the first entry per text and sum the duplicate counts. Entries must be sorted by key, then priority."""
        texts = to_utf8_bytes(entries["row"].field(self.text_column)).to_pylist()
        copies = entries["copies"].to_numpy().copy()
        chain, chain_key = [], None
        for i, key in enumerate(entries["key"].to_pylist()):
            if key != chain_key:
                chain, chain_key = [], key
            match_index = next((j for j in chain if texts[j] == texts[i]), None)
            if match_index is None:
                chain.append(i)
            else:
                copies[match_index], copies[i] = copies[match_index] + copies[i], 0
        updated = entries.set_column(
            entries.schema.names.index("copies"),
            entries.field("copies"),
            pa.array(copies),
        )
        return updated.filter(copies > 0)

    def combine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Combine duplicates map-side before the shuffle. Repeated texts are buffered so a task emits them once."""
        buffered = []
        for batch in batches:
            order = [("key", "ascending"), ("id", self.id_order), ("tie", "ascending")]
            merged = self._merged(
                pa.concat_batches([*buffered, batch]).sort_by(order)
            ).sort_by([("copies", "descending")])
            sizes = pc.binary_length(
                to_utf8_bytes(merged["row"].field(self.text_column))
            ).to_numpy()
            num_buffered = np.count_nonzero(
                (merged["copies"].to_numpy() > 1) & (np.cumsum(sizes) <= BATCH_BYTES)
            )
            buffered = [merged[:num_buffered]]
            yield merged[num_buffered:]
        yield from buffered

    def own(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate the sorted entries of a key range. Only the last key's chain is buffered between batches."""
        buffered = []
        for batch in batches:
            merged = self._merged(pa.concat_batches([*buffered, batch]))
            keys = merged["key"].to_numpy()
            last_key_start = np.searchsorted(keys, keys[-1])
            buffered = [merged[last_key_start:]]
            yield self._with_chain_lengths(merged[:last_key_start])
        yield from map(self._with_chain_lengths, buffered)

    @staticmethod
    def _with_chain_lengths(entries: pa.RecordBatch) -> pa.RecordBatch:
        lengths = np.unique(entries["key"].to_numpy(), return_counts=True)[1]
        return entries.append_column(
            "chain_length", pa.array(np.repeat(lengths, lengths))
        )


class TextIndex:
    """Index of a corpus's distinct texts, stored at ``path`` with the retained row and duplicate count for each.

    Among rows with identical text, the one with the largest id is retained (smallest if ``keep_largest=False``). Null
    and empty texts are equal. A row with a null id is retained only if none of its duplicates has an id. Identical rows
    count as ordinary duplicates, and ties are broken by a content hash. Empty input produces an empty index.

    An index must always be opened with the same arguments and written with the same Arrow-compatible schema, by one
    writer at a time. Lowering ``key_bits`` truncates the keys, which only lengthens the collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        keep_largest: bool = True,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = _KEY_BITS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        prepare_workers(spark)
        self._spark, self._path = spark, path
        self._keep_largest = keep_largest
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits
        self._id_column = id_column
        self._text_column = text_column
        self._directory = SnapshotTable(spark, path, "directory")

    def _text(self) -> Column:
        return F.coalesce(F.col("row")[self._text_column], F.lit(""))

    def _keyed(self, docs: DataFrame) -> DataFrame:
        hash_prefix = F.shiftrightunsigned(
            F.xxhash64(text_or_empty(self._text_column)), 64 - self._key_bits
        )
        return pack_rows(
            docs,
            key=F.shiftleft(hash_prefix, _KEY_BITS - self._key_bits),
            id=column(self._id_column),
        )

    def directory(self) -> DataFrame:
        """Return the hash directory, mapping each ``slot`` to its ``bucket``, local ``depth`` and data ``folder``."""
        return self._directory.read()

    def _entries(self, slots_df: DataFrame) -> DataFrame:
        """Read the bucket entries for the given slots, skipping superseded bucket versions in older folders."""
        folders = [
            folder
            for (folder,) in self.directory().select("folder").distinct().collect()
        ]
        entries_df = self._spark.read.parquet(
            *(escape_glob(join_path(self._path, folder)) for folder in folders)
        )
        return entries_df.join(
            F.broadcast(slots_df.select("folder", "bucket")),
            ["folder", "bucket"],
            "left_semi",
        )

    def _grown(self, depths: np.ndarray, sizes_df: DataFrame) -> np.ndarray:
        """Return the slot depths needed to fit entries with the given ``key`` and ``bytes``. Duplicates count once."""
        total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
        required_depth = math.ceil(total_bytes / self._bucket_bytes).bit_length() + 2
        max_depth = min(MAX_DEPTH, max(required_depth, len(depths).bit_length() - 1))
        distinct_df = aggregate_by(sizes_df, ["key"], bytes="max(bytes)")
        histogram = aggregate_by(
            distinct_df, [_leading_bits(max_depth).alias("range")], bytes="sum(bytes)"
        ).toArrow()
        range_bytes = np.zeros(1 << max_depth, np.int64)
        range_bytes[histogram["range"].to_numpy()] = histogram["bytes"].to_numpy()
        return split_overflowing_buckets(depths, range_bytes, self._bucket_bytes)

    def add(self, docs: DataFrame) -> TextIndex:
        """Insert a batch of rows, rewriting only the affected buckets. The input is read twice.

        Buckets are written to a new folder and committed by publishing the directory, so a failed run has no effect.
        """
        spark = self._spark
        chains = _HashChains(
            self._text_column, "descending" if self._keep_largest else "ascending"
        )
        num_partitions = get_shuffle_partitions(spark)
        size = F.octet_length(self._text()).alias("bytes")
        incoming_df = self._keyed(docs).withColumns(
            {"tie": content_hash(F.col("row")), "copies": F.lit(1).cast("long")}
        )
        sizes_df = materialize(incoming_df.select("key", size))
        schema = incoming_df.schema.toNullable()
        entries_df = incoming_df.mapInArrow(chains.combine, schema)

        folder = f"entries-{uuid4().hex}"
        if self._directory.exists():
            slots_df = self.directory()
            incoming_slots_df = sizes_df.select(
                _leading_bits(slots_df.count().bit_length() - 1).alias("slot")
            ).distinct()
            affected_df = materialize(
                slots_df.join(incoming_slots_df, "slot")
                .select("folder", "bucket")
                .distinct()
            )
            existing_df = self._entries(affected_df).select(schema.names)
            entries_df = entries_df.unionByName(existing_df)
            sizes_df = sizes_df.unionByName(existing_df.select("key", size))
            old_slots = slots_df.toArrow().sort_by("slot")
            depths = old_slots["depth"].to_numpy()
            folders = pc.if_else(
                pc.is_in(old_slots["bucket"], affected_df.toArrow()["bucket"]),
                folder,
                old_slots["folder"],
            )
        else:
            # Start a new index with a bucket for every shuffle partition.
            depth = min(MAX_DEPTH, (num_partitions - 1).bit_length())
            depths = np.full(1 << depth, depth)
            folders = pa.array([folder])

        depths = self._grown(depths, sizes_df)
        slot_ids = np.arange(len(depths))
        folders = folders.take(slot_ids * len(folders) // len(depths))
        slots_df = spark.createDataFrame(
            pa.table(
                {
                    "slot": slot_ids,
                    "bucket": _slot_bucket_ids(depths),
                    "depth": depths,
                    "folder": folders,
                }
            )
        )
        self._write_buckets(entries_df, depths, chains, folder, num_partitions)
        self._directory.publish(slots_df)
        return self

    def _write_buckets(
        self,
        entries_df: DataFrame,
        depths: np.ndarray,
        chains: _HashChains,
        folder: str,
        num_partitions: int,
    ) -> None:
        """Repartition entries so each task owns a contiguous range of buckets, then deduplicate and write them."""
        buckets = _slot_bucket_ids(depths)
        bucket_indices = np.cumsum(np.diff(buckets, prepend=buckets[0]) != 0)
        num_buckets = int(bucket_indices[-1]) + 1
        buckets_per_partition = min(
            _BUCKETS_PER_OWNER, max(1, num_buckets // num_partitions)
        )
        partition_ids = (bucket_indices // buckets_per_partition).astype(np.int32)
        routing_table = pa.table(
            {"slot": np.arange(len(depths)), "bucket": buckets, "owner": partition_ids}
        )
        with_slot_df = entries_df.withColumn(
            "slot", _leading_bits(len(depths).bit_length() - 1)
        )
        routed_df = with_slot_df.join(
            F.broadcast(self._spark.createDataFrame(routing_table)), "slot"
        )
        id_order = (
            F.desc_nulls_last("id") if self._keep_largest else F.asc_nulls_last("id")
        )
        sorted_df = routed_df.repartitionById(
            int(partition_ids[-1]) + 1, "owner"
        ).sortWithinPartitions("key", id_order, "tie")
        sorted_df = sorted_df.drop("slot", "owner")
        deduped_df = sorted_df.mapInArrow(
            chains.own, sorted_df.schema.toNullable().add("chain_length", "long")
        )
        deduped_df.withColumn("folder", F.lit(folder)).write.parquet(
            join_path(self._path, folder), compression="zstd"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated corpus: one row per distinct text, with all original columns."""
        return unpack_rows(self._entries(self.directory()))

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Annotate already indexed rows with ``keep_id``, ``group_size`` and ``kept`` (whether their id is retained).

        Every indexed text has already been compared with its whole chain, so a key with a single-entry chain identifies
        the text. The text itself is shuffled as part of the join key only when hashes collide.
        """
        entries_df = self._entries(self.directory())
        collisions_df = materialize(
            entries_df.filter("chain_length > 1")
            .select("key", "chain_length")
            .distinct()
        )
        has_collision = (
            F.lit(False) if collisions_df.isEmpty() else F.col("chain_length") > 1
        )
        text_key = (
            F.when(has_collision, self._text())
            .otherwise("")
            .cast("binary")
            .alias("proof")
        )
        groups_df = entries_df.filter("copies > 1").select(
            "key", text_key, F.col("id").alias("keep_id"), "copies"
        )
        keyed_df = (
            self._keyed(docs)
            .join(collisions_df, "key", "left")
            .select("row", "key", "id", text_key)
        )
        joined_df = join_groups(
            keyed_df, materialize(groups_df), ["key", "proof"], "copies", "id"
        ).withColumns(
            {
                "keep_id": F.when(F.col("copies").isNull(), F.col("id")).otherwise(
                    F.col("keep_id")
                ),
                "group_size": F.coalesce("copies", F.lit(1)),
            }
        )
        return unpack_rows(
            joined_df.withColumn("kept", F.expr("id <=> keep_id")),
            "keep_id",
            "group_size",
            "kept",
        )
