"""Near-duplicate detection with SimHash: similar texts have fingerprints with a small Hamming distance."""

from __future__ import annotations

from functools import cached_property
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.components import duplicate_groups
from marketlens.llm.hamming_trie import SUBTREE_VALUES, find_hamming_pairs
from marketlens.llm.rows import (
    column,
    content_hash,
    join_groups,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from marketlens.llm.workers import to_utf8_bytes, prepare_workers
from marketlens.operators.frames import aggregate_by
from marketlens.operators.keys import first_per_key
from marketlens.sources.scratch import materialize

HASH_SEED = 42

# The largest batch that cannot overflow the uint16 per-bit counters.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle; a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(HASH_SEED)
    )
    hashes = np.fromiter(hashes, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


class SimHashGroups:
    """Groups documents into connected components of similar SimHash fingerprints.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so exact duplicates add no search cost, and ``find_hamming_pairs`` finds every matching pair.

    Texts with no words have fingerprint 0 and are grouped like any other. Each row is grouped by its own text,
    regardless of its id. A group is identified by its smallest id, which is null only if all its ids are null. An
    empty table has no groups.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = 3,
        max_distance: int = 2,
        subtree_values: int = SUBTREE_VALUES,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        prepare_workers(docs.sparkSession)

        @F.arrow_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    fingerprint(text, shingle_words)
                    for text in to_utf8_bytes(texts).to_pylist()
                ],
                pa.int64(),
            )

        self._id_column = id_column
        doc_id = column(id_column)
        text = text_or_empty(text_column)
        identity = F.struct(
            doc_id.isNull().alias("unnamed"),
            doc_id.alias("id"),
            F.xxhash64(text).alias("text_hash"),
        )
        self._docs = pack_rows(
            docs, identity=identity, fingerprint=compute_fingerprints(text)
        )
        self._prints = materialize(self._docs.select("identity", "fingerprint"))
        self._classes = materialize(
            aggregate_by(
                self._prints, ["fingerprint"], least="min(identity)", copies="count(*)"
            )
        )
        self._links = find_hamming_pairs(
            self._classes.select("fingerprint"), max_distance, subtree_values
        )

    def links(self) -> DataFrame:
        """Return the pairs of distinct fingerprints within ``max_distance``, with ``left`` < ``right``."""
        return self._links

    @cached_property
    def _grouped(self) -> DataFrame:
        """Each row with its group's ``leader`` and size. Both are null for singletons, which make up most rows."""
        groups = duplicate_groups(self._classes, self._links, "fingerprint")
        return join_groups(self._prints, groups, ["fingerprint"], "copies", "identity")

    def members(self) -> DataFrame:
        """Return each row's id, ``fingerprint`` (a signed long), ``component_id`` and ``group_size``."""
        return self._grouped.select(
            F.col("identity.id").alias(self._id_column),
            "fingerprint",
            F.coalesce("leader", "identity")["id"].alias("component_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one full row per group, keeping the smallest id and breaking ties by text hash.

        The texts are not shuffled if the list of rows to drop is small enough for Spark to broadcast.
        """
        duplicates = self._grouped.filter("group_size > 1")
        identity_stats = aggregate_by(
            duplicates,
            ["identity"],
            copies="count(*)",
            leads="bool_or(identity = leader)",
        )
        drop_candidates = materialize(
            identity_stats.filter("copies > 1 OR NOT leads").select("identity", "leads")
        )
        docs = self._docs.select("row", "identity")
        duplicate_leaders = drop_candidates.filter("leads")
        deduplicated = docs.join(drop_candidates, "identity", "left_anti")
        if not duplicate_leaders.isEmpty():
            leader_rows = docs.join(duplicate_leaders, "identity", "left_semi")
            leader_rows = leader_rows.withColumn("tie", content_hash(F.col("row")))
            deduplicated = deduplicated.unionByName(
                first_per_key(leader_rows, ["identity"], ["tie"]).drop("tie")
            )
        return unpack_rows(deduplicated)
