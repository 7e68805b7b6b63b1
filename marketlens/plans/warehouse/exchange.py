"""Round-trip tables through CSV, the warehouse's import and export format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schema import REVIEWS
from marketlens.sources.csv_files import read_csv_table, write_csv
from marketlens.sources.scratch import scratch_path
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import Source, Tables


def csv_review_round_trip(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export reviews to CSV with headers, load them back into typed Parquet, and return the stored rows.

    Review text contains the usual CSV edge cases: line breaks, quotes, backslashes and leading or trailing
    whitespace. All of these are preserved, but empty strings are read back as null.
    """
    csv_dir = scratch_path(spark, "reviews-csv")
    write_csv(Tables(spark, source).reviews, csv_dir)
    output_table = SnapshotTable(
        spark, output_dir or scratch_path(spark, "reviews"), REVIEWS.name
    )
    return output_table.publish(read_csv_table(spark, csv_dir, REVIEWS))
