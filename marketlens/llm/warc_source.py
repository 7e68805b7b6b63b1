"""The ``warc`` Spark data source. See ``marketlens.llm.warc`` for registration and usage."""

from __future__ import annotations

import io
import math
import operator
import posixpath
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.warc_format import (
    Record,
    WarcError,
    gzip_member,
    parse_http_message,
    read_records,
    serialize_record,
)
from marketlens.llm.workers import BATCH_BYTES
from marketlens.sources.executors import resolve_filesystem

PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20

# Standard WARC headers that are exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

_TEXT_MAP = pa.map_(pa.string(), pa.string())
_HEAD_TYPES = {"file": pa.string(), "content_length": pa.int64(), "headers": _TEXT_MAP}
_BLOCK_TYPES = {
    "http_status": pa.int32(),
    "http_headers": _TEXT_MAP,
    "payload": pa.binary(),
}
_HEAD_BYTES = 1 << 10

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a predicate on a row using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(predicate, source.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    match predicate:
        case source.IsNull():
            return value is None
        case source.IsNotNull():
            return value is not None
        case source.EqualNullSafe():
            return value == predicate.value
        case _ if value is None:
            return None
        case source.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass(frozen=True)
class FileRange:
    """The byte range ``[start, end)`` of a file."""

    path: str
    start: int
    end: int


@dataclass
class FileGroup(source.InputPartition):
    """The file ranges read by a single task."""

    ranges: list[FileRange]


def _list_archives(uri: str) -> list[fs.FileInfo]:
    """List the file at ``uri`` or, for a directory, all archives under it recursively, sorted by path."""
    filesystem, root = resolve_filesystem(uri)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    files = (
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
    )
    archives = (
        file
        for file in files
        if file.base_name.removesuffix(".gz").endswith((".warc", ".wet", ".wat"))
    )
    return sorted(archives, key=lambda file: file.path)


def _ranges(file: fs.FileInfo, max_bytes: int) -> Iterator[FileRange]:
    """Split a gzipped file evenly into ranges of at most ``max_bytes``. Plain files have no detectable split points."""
    num_splits = math.ceil(file.size / max_bytes) if file.extension == "gz" else 1
    for index in range(num_splits):
        yield FileRange(
            file.path,
            file.size * index // num_splits,
            file.size * (index + 1) // num_splits,
        )


class WarcReader(source.DataSourceReader):
    """Reads the columns in ``schema``. A block is read only if its headers match the filters and a column needs it.

    Spark 4.1 caches one reader per ``load()``, with the most recently pushed filters. A loaded DataFrame must
    therefore always be scanned with the same filters, which ``read_warc`` ensures.
    """

    def __init__(
        self,
        uri: str,
        schema: pa.Schema,
        header_columns: dict[str, str],
        partition_bytes: int,
    ):
        self._uri = uri
        self._layout = schema
        self._partition_bytes = partition_bytes
        self._header_columns = {
            name: header.lower() for name, header in header_columns.items()
        }
        self._conditions: list[source.Filter] = []

    def _can_decide(self, predicate: source.Filter) -> bool:
        if isinstance(predicate, source.Not):
            return self._can_decide(predicate.child)
        supported = (
            *_COMPARISONS,
            source.IsNull,
            source.IsNotNull,
            source.EqualNullSafe,
            source.In,
        )
        return isinstance(predicate, supported) and predicate.attribute[0] in {
            *self._header_columns,
            "content_length",
        }

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._conditions = [
            predicate for predicate in filters if self._can_decide(predicate)
        ]
        return [predicate for predicate in filters if not self._can_decide(predicate)]

    def partitions(self) -> list[FileGroup]:
        """Plan size-limited partitions from the file listing alone, splitting large files and packing small ones."""
        groups = [FileGroup([])]
        remaining_bytes = self._partition_bytes
        for split in chain.from_iterable(
            _ranges(file, self._partition_bytes) for file in _list_archives(self._uri)
        ):
            if split.end - split.start > remaining_bytes and groups[-1].ranges:
                groups.append(FileGroup([]))
                remaining_bytes = self._partition_bytes
            groups[-1].ranges.append(split)
            remaining_bytes -= split.end - split.start
        return groups

    def _row(self, path: str, record: Record, include_block: bool) -> dict | None:
        headers = record.headers
        row = {
            name: headers.get(header) for name, header in self._header_columns.items()
        }
        row |= {
            "file": path,
            "content_length": int(headers["content-length"]),
            "headers": headers,
        }
        if not all(_evaluate_filter(predicate, row) for predicate in self._conditions):
            return None
        if include_block:
            is_http = (
                headers.get("content-type", "").lower().startswith("application/http")
            )
            block_values = (
                parse_http_message(record.block())
                if is_http
                else (None, None, record.block())
            )
            row.update(zip(_BLOCK_TYPES, block_values, strict=True))
        return row

    def _rows(self, ranges: list[FileRange]) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self._uri)
        include_block = any(name in _BLOCK_TYPES for name in self._layout.names)
        for split in ranges:
            with io.BufferedReader(
                filesystem.open_input_file(split.path), BATCH_BYTES
            ) as file:
                records = read_records(file, split.start, split.end)
                try:
                    yield from filter(
                        None,
                        (
                            self._row(split.path, record, include_block)
                            for record in records
                        ),
                    )
                except (WarcError, zlib.error) as error:
                    raise WarcError(f"{split.path}: {error}") from error

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for row in self._rows(partition.ranges):
            rows.append(row)
            estimated_bytes += _HEAD_BYTES + len(row.get("payload", b""))
            if estimated_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._layout)
                rows, estimated_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._layout)


@dataclass
class WrittenFiles(source.WriterCommitMessage):
    """Commit message with the final paths of the files a task wrote."""

    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes rows of ``headers`` and ``block``. A temporary suffix hides files from readers until the job commits."""

    _PENDING = ".pending"
    _RENAMES_AT_ONCE = 64

    def __init__(self, uri: str, compress: bool, file_bytes: int):
        self._uri = uri
        self._compress = compress
        self._file_bytes = file_bytes

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for headers, block in zip(
                batch["headers"].to_pylist(), batch["block"].to_pylist(), strict=True
            ):
                record = serialize_record(dict(headers), block or b"")
                yield gzip_member(record) if self._compress else record

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        path_prefix = posixpath.join(
            output_dir, f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}"
        )
        records, paths = self._records(iterator), []
        for first_record in records:
            paths.append(f"{path_prefix}-{len(paths):04d}.warc{'.gz' * self._compress}")
            with filesystem.open_output_stream(
                paths[-1] + self._PENDING, buffer_size=BATCH_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, _ = resolve_filesystem(self._uri)
        paths = [path for message in messages for path in message.paths]
        # Object stores implement rename as a copy, which is too slow to run sequentially.
        with ThreadPoolExecutor(self._RENAMES_AT_ONCE) as pool:
            list(
                pool.map(
                    filesystem.move, [path + self._PENDING for path in paths], paths
                )
            )


class WarcDataSource(source.DataSource):
    """Read options: ``columns``, ``extra_headers``, ``partition_bytes``. Write options: ``compress``, ``file_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _listed(self, option: str) -> list[str]:
        return [name for name in self.options.get(option, "").split(",") if name]

    def _header_columns(self) -> dict[str, str]:
        return HEADER_COLUMNS | {
            header.lower().replace("-", "_"): header
            for header in self._listed("extra_headers")
        }

    def _layout(self, columns: list[str]) -> pa.Schema:
        column_types = (
            dict.fromkeys(self._header_columns(), pa.string())
            | _HEAD_TYPES
            | _BLOCK_TYPES
        )
        return pa.schema({name: column_types[name] for name in columns or column_types})

    def schema(self) -> StructType:
        return from_arrow_schema(self._layout(self._listed("columns")))

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", PARTITION_BYTES))
        return WarcReader(
            self.options["path"],
            self._layout(schema.names),
            self._header_columns(),
            partition_bytes,
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or write to another folder"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("file_bytes", FILE_BYTES)),
        )
