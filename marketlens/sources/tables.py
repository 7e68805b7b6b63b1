"""Read the marketplace tables from any supported source."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens import schema
from marketlens.session import run_concurrently
from marketlens.sources.csv_files import read_csv_table
from marketlens.sources.deliveries import file_name
from marketlens.sources.files import HadoopFileSystem, join_path
from marketlens.sources.folders import TableFolder
from marketlens.sources.snapshots import SnapshotTable

Source = str | os.PathLike | Mapping[str, DataFrame]


class Tables:
    """Lazy access to the tables of a source.

    A source is a folder (an export in Parquet or as raw ``<table>.csv`` files, a warehouse or the output of a job)
    or a mapping from table name to DataFrame, for tables that live in a catalog or a database.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
        self._parsed: dict[schema.Table, DataFrame] = {}

    def read(self, table: schema.Table) -> DataFrame:
        """Read the declared columns of a table."""
        if isinstance(self.source, Mapping):
            return self.source[table.name].selectExpr(table.columns)
        folder = os.fspath(self.source)
        table_folder = TableFolder(self.spark, folder, table)
        if table_folder.exists():
            return table_folder.read()
        csv_path = join_path(folder, file_name(table))
        if HadoopFileSystem(self.spark).exists(csv_path):
            if table not in self._parsed:
                self._parsed[table] = read_csv_table(self.spark, csv_path, table)
            return self._parsed[table]
        return SnapshotTable(self.spark, folder, table.name).read()

    def export(self) -> dict[str, DataFrame]:
        """Return all nine shop tables, keyed by name."""
        return dict(
            zip(
                schema.SHOP_TABLES,
                run_concurrently(self.spark, self.read, schema.EXPORT_TABLES),
                strict=True,
            )
        )

    @property
    def orders(self) -> DataFrame:
        return self.read(schema.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.read(schema.ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.read(schema.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(schema.REVIEWS)

    @property
    def customers(self) -> DataFrame:
        return self.read(schema.CUSTOMERS)

    @property
    def sellers(self) -> DataFrame:
        return self.read(schema.SELLERS)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.PRODUCTS)

    @property
    def translations(self) -> DataFrame:
        return self.read(schema.TRANSLATIONS)

    @property
    def geolocation(self) -> DataFrame:
        return self.read(schema.GEOLOCATION)
