"""Mix sources to target weights using exact quotas, distributed across shards as in a uniform random shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.permutation import Permutation
from marketlens.llm.rows import column, pack_rows, text_or_empty, unpack_rows
from marketlens.llm.workers import prepare_workers, get_shuffle_partitions
from marketlens.operators.frames import aggregate_by, literal_table
from marketlens.operators.keys import join_lookup
from marketlens.operators.ranking import RangePartitionedRows
from marketlens.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float]

# Each use of the seed gets an independent random stream.
_SPLITTING, _DRAWING, _SHUFFLING = range(3)


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate a total by weight, capping each source at ``max_epochs`` times its size and redistributing the excess.

    Sources are processed in the order they would reach their cap, so a single pass is enough.
    """
    if min(weights, default=0) < 0:
        raise ValueError("weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[i] = min(
            Fraction(max_epochs) * sizes[i], remaining * weights[i] / remaining_weight
        )
        remaining -= targets[i]
        remaining_weight -= weights[i]
    return targets


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the count per category among ``sample_size`` items drawn without replacement.

    NumPy's sampler is limited to a billion items. This one repeatedly adds or removes each item with the probability
    that gives the requested size in expectation, until the size is exact. All items are treated symmetrically, so
    every subset is equally likely. Each iteration reduces the error to roughly its square root.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all earlier shards and to this shard.

    Quotas are split recursively between the two halves of the shard range by a multivariate hypergeometric draw.
    Each draw is seeded by its range, so shards compute their quotas independently with consistent results.
    """
    total = int(quotas.sum())
    offsets, counts = np.zeros_like(quotas), quotas
    start, end = 0, num_shards
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, _SPLITTING, start, end])
        left_counts = sample_hypergeometric(
            rng, counts, total * middle // num_shards - total * start // num_shards
        )
        if shard < middle:
            counts, end = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            start = middle
    return offsets, counts


def shard_blocks(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> pa.RecordBatch:
    """Return one shard's blocks: its slice of each source's permuted blocks, assigned to random slots."""
    offsets, counts = shard_quotas(quotas, num_shards, shard, seed)
    blocks = [
        Permutation(int(quotas[source]), [seed, _DRAWING, source])(
            offsets[source] + np.arange(counts[source])
        )
        for source in np.flatnonzero(counts).tolist()
    ]
    slots = np.random.default_rng([seed, _SHUFFLING, shard]).permutation(counts.sum())
    return pa.record_batch(
        {
            "stream": np.repeat(np.arange(len(counts), dtype=np.int32), counts),
            "block": np.concatenate([np.empty(0, np.int64), *blocks]),
            "shard": np.full(len(slots), shard, np.int32),
            "slot": slots,
        }
    )


class Mix:
    """A training mix of weighted sources, sized at ``share`` times the corpus word count.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sorted sources (null
    last). Null is treated as a regular source, and sources without a weight are excluded. Each source is used for at
    most ``max_epochs`` epochs.

    Each source's documents are randomly ordered and repeated as needed to form a stream that ends at the source's
    target, so their repeat counts differ by at most one. The stream is split into blocks of ``block_words`` words,
    and the block count is the source's quota. ``shard_quotas`` divides the quotas among at least ``min_shards``
    shards of at most ``max_shard_blocks`` blocks. Only one row per source is collected to the driver, and a large
    source is spread across all tasks.

    Documents without words have size 0 and are never sampled. Rows with the same id and source (including nulls)
    count as one document with their combined size and are sampled together. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[list[str | None]], Weights],
        *,
        share: float = 1.0,
        max_epochs: float = 3,
        block_words: int = 2048,
        min_shards: int = 8,
        max_shard_blocks: int = 16_384,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        self._spark = docs.sparkSession
        prepare_workers(self._spark)
        self._block_words, self._seed = block_words, seed
        self._names = {"id": id_column, "source": source_column}
        word_count = F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN))
        self._docs = pack_rows(
            docs,
            id=column(id_column),
            source=column(source_column).cast("string"),
            size=word_count,
        )
        doc_sizes = materialize(
            aggregate_by(self._docs, ["id", "source"], size="sum(size)")
        )

        totals = dict(aggregate_by(doc_sizes, ["source"], size="sum(size)").collect())
        sources = sorted(totals, key=lambda source: (source is None, source))
        weights = weights(sources) if callable(weights) else weights
        sizes = [totals[source] for source in sources]
        targets = allocate_capped_targets(
            sizes,
            [weights.get(name, 0) for name in sources],
            share * sum(sizes),
            max_epochs,
        )
        lengths = [round(target) for target in targets]
        self._quotas = -(-np.array(lengths, np.int64) // block_words)
        self.shards = max(min_shards, math.ceil(self._quotas.sum() / max_shard_blocks))

        plan = zip(
            sources,
            range(len(sources)),
            sizes,
            map(float, targets),
            lengths,
            strict=True,
        )
        schema = (
            "source string, stream int, source_size long, target double, length long"
        )
        self._planned = join_lookup(
            doc_sizes, literal_table(self._spark, plan, schema), ["source"]
        )
        eligible_docs = self._planned.filter("size > 0 AND length > 0").withColumn(
            "lot", F.xxhash64(F.lit(seed), "id")
        )
        self._streams = RangePartitionedRows(
            eligible_docs, ["lot", "id"], by=["stream"]
        )

    def _blocks(self) -> DataFrame:
        quotas = self._quotas
        num_shards = self.shards
        seed = self._seed

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    shard_blocks(quotas, num_shards, shard, seed)
                    for shard in batch["id"].to_pylist()
                )

        return self._spark.range(num_shards).mapInArrow(
            assign_blocks, "stream int, block long, shard int, slot long"
        )

    def _copies(self) -> DataFrame:
        """Return one row per occurrence of a document in its stream, with its ``epoch`` and starting ``position``."""
        doc_offsets = self._streams.accumulated("size").selectExpr(
            "*", "running_size - size AS first"
        )
        epoch_expr = (
            "explode(sequence(0, (length - 1 - first) div source_size)) AS epoch"
        )
        copies = doc_offsets.filter("first < length").selectExpr("*", epoch_expr)
        return copies.selectExpr("*", "epoch * source_size + first AS position")

    def spans(self) -> DataFrame:
        """Return the mix as word-level spans for sequence packing, one row per document segment in a block.

        Each row has the id and source, and covers ``words`` words from word ``start`` of the document in a given
        ``epoch``. The span is placed at ``offset`` within the block at ``slot`` of ``shard``. Each source's word
        counts sum to its rounded target.
        """
        block_size = self._block_words
        ranges = self._copies().selectExpr(
            "*", "least(position + size, length) AS stop"
        )
        segments = ranges.selectExpr(
            "*",
            f"explode(sequence(position div {block_size}, (stop - 1) div {block_size})) AS block",
        )
        start_expr = f"greatest(position, block * {block_size})"
        spans = segments.join(self._blocks(), ["stream", "block"]).selectExpr(
            "id",
            "source",
            "epoch",
            f"{start_expr} - position AS start",
            f"least(stop, (block + 1) * {block_size}) - {start_expr} AS words",
            "shard",
            "slot",
            f"{start_expr} % {block_size} AS offset",
        )
        return spans.withColumnsRenamed(self._names)

    def documents(self, with_places: bool = True) -> DataFrame:
        """Return the mix as full rows in read order, with one or more partitions per shard.

        ``shard``, ``slot`` and ``offset`` are defined as in ``spans``. Each document is placed by its middle word, so
        a source deviates from its target by at most half a document.
        """
        block_size = self._block_words
        midpoints = (
            self._copies()
            .selectExpr("*", "position + size div 2 AS middle")
            .filter("middle < length")
        )
        doc_blocks = midpoints.selectExpr(
            "*", f"middle div {block_size} AS block", f"middle % {block_size} AS offset"
        )
        positions = doc_blocks.join(self._blocks(), ["stream", "block"]).select(
            "id", "source", "shard", "slot", "offset"
        )
        sampled = join_lookup(self._docs, materialize(positions), ["id", "source"])
        partitions_per_shard = math.ceil(
            get_shuffle_partitions(self._spark) / self.shards
        )
        slots_per_shard = max(1, math.ceil(self._quotas.sum() / self.shards))
        partition_id = F.expr(
            f"int(shard * {partitions_per_shard} + slot * {partitions_per_shard} div {slots_per_shard})"
        )
        ordered = sampled.repartitionById(
            self.shards * partitions_per_shard, partition_id
        ).sortWithinPartitions("shard", "slot", "offset")
        return (
            unpack_rows(ordered, "shard", "slot", "offset")
            if with_places
            else unpack_rows(ordered)
        )

    def usage(self) -> DataFrame:
        """Return ``size``, ``source_size``, the source's ``target`` and words ``taken`` by spans, per id and source."""
        join_keys = list(self._names.values())
        sampled_words = aggregate_by(
            self.spans(), list(map(column, join_keys)), taken="sum(words)"
        )
        sizes = self._planned.select(
            "id", "source", "size", "source_size", "target"
        ).withColumnsRenamed(self._names)
        return join_lookup(sizes, sampled_words, join_keys, "left").withColumn(
            "taken", F.zeroifnull("taken")
        )
