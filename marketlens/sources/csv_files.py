"""Read and write RFC 4180 CSV files of any size, with headers and multiline records.

Spark's CSV source reads a file with multiline records in a single task, applies one schema to all files
and does not preserve record order. Loads need parallel reads, per-file headers and ordered records, so files
are read as text, which Spark splits into blocks, and each line is parsed as a record during the scan. The few
multiline records are then reassembled by line number and parsed again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.cells import MICROSECONDS_FORMAT, WRITER_OPTIONS
from marketlens.functions.sql_text import Sql, column_list
from marketlens.operators.frames import aggregate_by, literal_table
from marketlens.operators.keys import join_sparse_lookup
from marketlens.operators.parsing import HEADER_NAMES, IS_VALID, parse_records
from marketlens.schema import Table
from marketlens.sources import csv_spans
from marketlens.sources.files import escape_glob
from marketlens.sources.scratch import materialize

LINE_END = "\n"


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing columns from the table schema."""


def write_csv(df: DataFrame, path: str, **options: str | int) -> None:
    """Write RFC 4180 part files with headers, preserving surrounding whitespace and microsecond precision.

    ``options`` are passed to the writer.
    """
    writer = df.write.options(
        **WRITER_OPTIONS, **options, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, header=True, lineSep=LINE_END)


def with_line_locations(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their ``file_id`` and ``block`` offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        "value AS text",
    )


def _strip_carriage_return(text: Sql) -> Sql:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


@dataclass(frozen=True, order=True)
class Header:
    """A file's path, raw header line and parsed column names."""

    file_id: str
    header_line: str
    names: list[str]


@dataclass(frozen=True)
class CsvFiles:
    """CSV files backed by ``with_line_locations`` output, which must not be shuffled or filtered within a file."""

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
        """Read files or directories of part files."""
        return cls(
            with_line_locations(
                spark.read.text([escape_glob(path) for path in paths], lineSep=LINE_END)
            )
        )

    @cached_property
    def headers(self) -> list[Header]:
        """The header of each non-empty file, sorted by path."""
        first_lines = aggregate_by(
            self.lines.filter("block = 0"), ["file_id"], text="first(text)"
        )
        headers = first_lines.selectExpr(
            "file_id", f"{_strip_carriage_return('text')} AS header_line"
        )
        return sorted(
            Header(*row) for row in headers.selectExpr("*", HEADER_NAMES).collect()
        )

    def listing(self) -> DataFrame:
        """Return one row per file with its ``part`` index, ``file_id`` and ``header_line``."""
        rows = [
            (part, header.file_id, header.header_line)
            for part, header in enumerate(self.headers)
        ]
        return literal_table(
            self.lines.sparkSession,
            rows,
            "part int, file_id string, header_line string",
        )

    def records(
        self,
        table: Table,
        listing: DataFrame,
        time_format: str = MICROSECONDS_FORMAT,
        keep_text: bool = False,
    ) -> DataFrame:
        """Return materialized ``parse_records`` output for the files in ``listing``, passing its extra columns through.

        ``record_id`` is the record's starting line number. ``record_text`` may be null for a valid record
        unless ``keep_text`` is set.

        An unmatched quote invalidates only its own line. Lines are merged only if they form one record with as many
        fields as the header. The merge is discarded if that record has a type, value or length violation and one
        of its lines is a valid record on its own.
        """
        raw_lines = self.lines.selectExpr(
            "file_id",
            "block",
            "monotonically_increasing_id() AS serial",
            r"endswith(text, '\r') AS has_return",
            "length(text) AS characters",
            f"{csv_spans.has_odd_quotes('text')} AS odd",
            f"{_strip_carriage_return('text')} AS record_text",
        )
        text_expr = f"""if({keep_text} OR NOT {IS_VALID} OR contains(record_text, '"'), record_text, NULL) AS record_text"""
        parsed = parse_records(raw_lines, listing, table, time_format)
        # Materialize, because a second scan could split the files into different blocks if the cluster is resized.
        materialized = materialize(
            parsed.selectExpr("* EXCEPT (file_id, record_text)", text_expr)
        )
        lines, has_candidates = csv_spans.numbered(materialized)
        passthrough_columns = [
            name for name in listing.columns if name not in ("file_id", "header_line")
        ]
        columns = [
            *passthrough_columns,
            "record_id",
            "record_text",
            *table.columns,
            "malformed",
            "violations",
        ]
        if not has_candidates:
            return lines.selectExpr(columns)

        field_counts = listing.selectExpr(
            "part", "file_id", f"size({HEADER_NAMES}) AS width"
        )
        max_chars = sum(field.max_length or 0 for field in table.fields) or None
        spans = csv_spans.assemble_multiline_records(
            lines.selectExpr("*", f"{IS_VALID} AS sound"), field_counts, max_chars
        )
        merged = parse_records(spans.drop("part"), listing, table, time_format)
        merged = materialize(
            merged.filter(
                "NOT (hides_record AND violations RLIKE ':(type|value|length)')"
            )
        )
        has_missing_text, may_overlap = merged.selectExpr(
            "bool_or(lacks_text)", "bool_or(may_overlap)"
        ).first()
        if has_missing_text:
            return self.records(table, listing, time_format, keep_text=True)
        merged = csv_spans.drop_overlapping_spans(merged) if may_overlap else merged
        merged_line_ids = merged.selectExpr(
            "part", "explode(sequence(record_id, last_line)) AS record_id"
        )
        # Only lines with non-null text can have been merged, so exclude the rest from the anti join.
        unmerged = join_sparse_lookup(
            lines.filter("record_text IS NOT NULL"),
            merged_line_ids,
            ["part", "record_id"],
            "left_anti",
        )
        all_lines, unmerged, merged = (
            df.selectExpr(columns) for df in (lines, unmerged, merged)
        )
        return all_lines.filter("record_text IS NULL").union(
            materialize(unmerged.union(merged))
        )


def read_csv_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV columns by name and cast them to the table's types, without enforcing constraints or padding zip prefixes.

    Missing columns raise ``MissingColumnsError`` immediately. An unparseable record fails the query that reads it.
    """
    files = CsvFiles.read(spark, [path])
    for header in files.headers:
        if missing := sorted(set(table.columns) - set(header.names)):
            raise MissingColumnsError(f"{header.file_id} lacks {', '.join(missing)}")
    listing = files.listing().selectExpr("*", "file_id AS path")
    error_message = (
        "format_string('line %d of %s is unreadable: %s', record_id, path, violations)"
    )
    return (
        files.records(table.without_rules(), listing)
        .selectExpr(
            f"if({IS_VALID}, struct({column_list(table.columns)}), raise_error({error_message})) AS checked"
        )
        .select("checked.*")
    )
