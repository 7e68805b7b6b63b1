"""Compact binary files that store a corpus as a single stream of token ids, with random access to any token.

    <path>/part-<task>-<attempt>.dac   concatenated segments of whole documents
    <path>/manifest.parquet            one row per file, with its stream offset and its segments

A segment is a sequence of little-endian 64-bit words: ``MAGIC``, the document count, the count of leading null ids,
the document ids, the token offsets (document count + 1), and the tokens encoded by ``marketlens.llm.dac``.

Only files listed in the manifest belong to the corpus. Spark writes the manifest last, so orphan files from failed or
retried tasks are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm import dac
from marketlens.llm.encoding import LibraryEncoder
from marketlens.llm.rows import column
from marketlens.llm.workers import (
    slice_buffer,
    lengths_to_offsets,
    prepare_workers,
    get_shuffle_partitions,
)
from marketlens.sources.executors import resolve_filesystem
from marketlens.sources.files import HadoopFileSystem, escape_glob, join_path

MAGIC = int.from_bytes(b"DACTOK01", "little")
SEGMENT_TOKENS = 1 << 21

_MANIFEST = "manifest.parquet"
_SEGMENT_ENTRY = pa.struct(
    dict.fromkeys(["offset", "bytes", "first_token", "tokens"], pa.int64())
)
_FILE_ENTRY = pa.schema(
    {
        "part": pa.int64(),
        "file": pa.string(),
        "tokens": pa.int64(),
        "segments": pa.list_(_SEGMENT_ENTRY),
    }
)
_TOKEN_BATCH_SIZE = 1 << 17


def _encode_segment(documents: pa.RecordBatch, end_id: int | None) -> np.ndarray:
    lengths = documents["tokens"].value_lengths().fill_null(0).to_numpy()
    tokens = documents["tokens"].flatten().to_numpy()
    if end_id is not None:
        tokens = np.insert(tokens, np.cumsum(lengths), end_id)
        lengths = lengths + 1
    header = [MAGIC, len(documents), documents["id"].null_count]
    index = np.concatenate(
        [header, documents["id"].fill_null(0).to_numpy(), lengths_to_offsets(lengths)]
    )
    return np.concatenate([index.astype(dac.WORD_DTYPE), dac.encode(tokens)])


class Segment:
    """A token file segment, exposing its document ``ids``, token ``offsets`` and ``tokens``."""

    def __init__(self, words: np.ndarray):
        magic, doc_count, null_id_count = words[:3].tolist()
        if magic != MAGIC:
            raise ValueError("this is no segment of a token file")
        ids, self.offsets = np.split(
            words[3 : 4 + 2 * doc_count].view("<i8"), [doc_count]
        )
        self.ids = pa.array(ids, mask=np.arange(doc_count) < null_id_count)
        self.tokens = dac.DacArray(words[4 + 2 * doc_count :])

    @classmethod
    def open(cls, uri: str, offset: int, size: int) -> Segment:
        """Memory-map a segment of a local or mounted file, or fetch it from a remote store."""
        filesystem, path = resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            file.seek(offset)
            return cls(np.frombuffer(file.read_buffer(size), dac.WORD_DTYPE, size // 8))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], segment_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per segment, ending with the document that fills it. An empty document counts as one token."""
    buffered, remaining = [], segment_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(
                batch["tokens"].value_lengths().fill_null(0).to_numpy() + 1
            )
            split_index = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, len(batch)
            )
            buffered.append(batch[:split_index])
            batch = batch[split_index:]
            remaining = remaining - cumulative_tokens[split_index - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], segment_tokens
    if buffered:
        yield pa.concat_batches(buffered)


def _write_file(
    folder: str, segments: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Write a task's segments, if any, to one file and yield its manifest row."""
    first = next(segments, None)
    if first is None:
        return
    part = TaskContext.get().partitionId()
    name = f"part-{part:06d}-{uuid4().hex}.dac"
    filesystem, path = resolve_filesystem(join_path(folder, name))
    entries, tokens = [], 0
    with filesystem.open_output_stream(path) as file:
        for words in chain([first], segments):
            count = len(Segment(words).tokens)
            entries.append(
                {
                    "offset": file.tell(),
                    "bytes": words.nbytes,
                    "first_token": tokens,
                    "tokens": count,
                }
            )
            file.write(words)
            tokens += count
    yield pa.RecordBatch.from_pylist(
        [{"part": part, "file": name, "tokens": tokens, "segments": entries}],
        _FILE_ENTRY,
    )


class TokenFiles:
    """Reads and writes token files in the folder ``path``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self._spark = spark
        self.path = HadoopFileSystem(spark).qualified(path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        *,
        end_id: int | None = None,
        segment_tokens: int = SEGMENT_TOKENS,
        id_column: str = "doc_id",
        content_column: str = "text",
    ) -> TokenFiles:
        """Create the folder and write the documents ordered by integer id, each followed by ``end_id``.

        If ``tokenizer_path`` is set, the content is text to encode with that ``tokenizers`` file; otherwise it is an
        array of token ids. Texts are sorted before encoding because they are smaller than their token ids.

        Null or empty content produces a document with no content tokens, and null array elements are skipped. Every
        row is written, including duplicates: null ids sort first, and duplicate ids are ordered by content hash.
        An empty table produces an empty manifest and no data files.
        """
        HadoopFileSystem(self._spark).create_folder(self.path)
        folder = self.path
        encoder = tokenizer_path and LibraryEncoder.distribute(
            self._spark, tokenizer_path
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if encoder:
                batches = (
                    batch.set_column(1, "tokens", encoder().encode(batch[1]))
                    for batch in batches
                )
            segment_batches = _split_into_segments(batches, segment_tokens)
            return _write_file(
                folder,
                (_encode_segment(documents, end_id) for documents in segment_batches),
            )

        content = (
            column(content_column)
            if encoder
            else F.array_compact(column(content_column)).cast("array<long>")
        )
        df = docs.select(
            column(id_column).cast("long").alias("id"), content.alias("tokens")
        )
        sort_keys = "id", F.xxhash64("tokens")
        sorted_docs = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        files = sorted_docs.mapInArrow(write_partition, from_arrow_schema(_FILE_ENTRY))
        # The unpartitioned window is safe because it processes only one row per task.
        manifest = files.selectExpr(
            "file",
            "sum(tokens) OVER (ORDER BY part) - tokens AS start",
            "tokens",
            "segments",
        )
        manifest.write.parquet(join_path(folder, _MANIFEST))
        return self

    def segments(self) -> DataFrame:
        """Return each segment's location (``file``, ``offset``, ``bytes``) and stream range (``start``, ``tokens``)."""
        manifest = self._spark.read.parquet(
            escape_glob(join_path(self.path, _MANIFEST))
        )
        entries = manifest.selectExpr("file", "start", "inline(segments)")
        return entries.selectExpr(
            "file", "offset", "bytes", "start + first_token AS start", "tokens"
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``token_ids``.

        ``token_ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
        """
        folder = self.path

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                segment = Segment.open(
                    join_path(folder, entry["file"]), entry["offset"], entry["bytes"]
                )
                offsets = segment.offsets
                ids = np.empty(entry["tokens"], "<u4")
                for i in range(0, len(ids), _TOKEN_BATCH_SIZE):
                    ids[i : i + _TOKEN_BATCH_SIZE] = segment.tokens.between(
                        i, min(i + _TOKEN_BATCH_SIZE, len(ids))
                    )
                ids = (
                    slice_buffer(ids, 4 * offsets)
                    if as_bytes
                    else pa.ListArray.from_arrays(offsets, np.int64(ids))
                )
                starts = entry["start"] + offsets[:-1]
                lengths = np.diff(offsets)
                yield pa.record_batch(
                    {
                        "doc_id": segment.ids,
                        "start": starts,
                        "n_tokens": lengths,
                        "token_ids": ids,
                    }
                )

        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<long>'}"
        # Repartition explicitly: each small row expands to megabytes, so input size is a poor guide to parallelism.
        return (
            self.segments()
            .repartition(get_shuffle_partitions(self._spark))
            .mapInArrow(read_segments, schema)
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct, in-range stream ``position`` in a single-column DataFrame.

        Each token is read directly through the rank directories, without decoding the surrounding tokens.
        """
        folder = self.path

        def fetch_tokens(lookups: pa.Table) -> pa.Table:
            file, offset, size, start = (
                lookups[name][0].as_py()
                for name in ("file", "offset", "bytes", "start")
            )
            segment = Segment.open(join_path(folder, file), offset, size)
            tokens = segment.tokens.at(lookups["position"].to_numpy() - start)
            return pa.table(
                {"position": lookups["position"], "token": tokens.astype(np.int64)}
            )

        bucket_expr = f"explode(sequence(start div {SEGMENT_TOKENS}, (start + tokens) div {SEGMENT_TOKENS})) AS stretch"
        lookups = (
            positions.toDF("position")
            .selectExpr("bigint(position) AS position")
            .distinct()
        )
        lookups = lookups.selectExpr(
            "position", f"position div {SEGMENT_TOKENS} AS stretch"
        )
        candidates = lookups.join(
            self.segments().selectExpr("*", bucket_expr), "stretch"
        )
        matches = candidates.where("position >= start AND position < start + tokens")
        return matches.groupBy("file", "offset").applyInArrow(
            fetch_tokens, "position long, token long"
        )
