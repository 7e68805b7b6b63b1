"""Streaming ingestion of order files from a drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.warehouse.loads import load_drops
from marketlens.schema import ORDERS
from marketlens.sources.csv_files import LINE_END, CsvFiles, with_line_locations
from marketlens.sources.deliveries import DATE_FOLDER_GLOB, file_name
from marketlens.sources.files import escape_glob, join_path
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.batches import file_stream_reader, start


def ingest_order_drops(
    warehouse: Warehouse,
    drop_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch a drop folder, loading and then archiving each orders file with the same rules as the daily load.

    Files are streamed as raw lines so that each is parsed with its own header. The stream never reads a path twice,
    so a rejected file that is later corrected is picked up by the daily load instead.
    """

    def load_batch(lines_df: DataFrame) -> None:
        load_drops(warehouse, drop_dir, archive_dir, [ORDERS], CsvFiles(lines_df))

    pattern = join_path(escape_glob(drop_dir), DATE_FOLDER_GLOB, file_name(ORDERS))
    text_df = file_stream_reader(warehouse.spark).text(pattern, lineSep=LINE_END)
    return start(with_line_locations(text_df), load_batch, checkpoint_dir, interval)
