"""Read and write warehouse tables in a relational database over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.keys import find_new_rows, first_per_key
from marketlens.schema import EXPORT_TABLES, SHOP_TABLES, Table
from marketlens.sources.scratch import materialize, scratch_scope
from marketlens.sources.tables import Tables

logger = logging.getLogger(__name__)

# Ids are hexadecimal, so these split the key space into 16 ranges of similar size. Non-hex keys are still covered.
HEX_BOUNDARIES = tuple("123456789abcdef")

# Spark settings with this prefix are forwarded as JDBC options, which keeps passwords off the command line.
OPTION_PREFIX = "spark.marketlens.jdbc.option."


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class DatabaseTable:
    """An existing database table whose first primary key column is a string.

    ``options``, such as ``user``, ``password`` and ``driver``, are passed to Spark's JDBC source. Reads use
    one partition per key range defined by the ascending ``boundaries``, and writes use at most
    ``writers`` connections.
    """

    spark: SparkSession
    url: str
    name: str
    key: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    boundaries: Sequence[str] = HEX_BOUNDARIES
    writers: int = 8

    def _ranges(self) -> list[str]:
        column = self.key[0]
        bounds = [_quote_literal(boundary) for boundary in self.boundaries]
        inner_predicates = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]}",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def read(self) -> DataFrame:
        """Read all rows, normalizing column names to lowercase regardless of the database's case folding."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=self._ranges(), properties=properties
        )
        return df.toDF(*[name.lower() for name in df.columns])

    def insert_absent(self, batch: DataFrame, max_attempts: int = 3) -> int:
        """Insert rows whose key is not yet in the table and return their count. Existing rows are left unchanged.

        The batch must not contain duplicate keys. Each task commits independently, so a task rerun after its
        commit causes a primary key violation. The write is then retried with only the rows that are still missing.
        """
        new_rows = materialize(find_new_rows(batch, self.read(), self.key))
        insert_count = new_rows.count()
        for attempts_left in reversed(range(max_attempts if insert_count else 0)):
            try:
                self._append(new_rows)
                break
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise
                logger.warning(
                    "writing to %s failed; retrying the absent rows",
                    self.name,
                    exc_info=True,
                )
                new_rows = materialize(find_new_rows(new_rows, self.read(), self.key))
        return insert_count

    def _append(self, df: DataFrame) -> None:
        # Each connection inserts its own key range in sorted order to avoid lock contention on the index.
        partitioned = df.repartitionByRange(
            self.writers, *self.key
        ).sortWithinPartitions(*self.key)
        partitioned.write.jdbc(
            self.url, self.name, "append", {"batchsize": "10000", **self.options}
        )


class Database(Mapping[str, DataFrame]):
    """A mapping of shop table names to JDBC-backed DataFrames, usable as the source of any query.

    The tables must already exist. ``names`` maps table names to their database names where they differ.
    """

    def __init__(
        self, spark: SparkSession, url: str, names: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._url = url
        self._names = names or {}
        self._options = {
            setting.removeprefix(OPTION_PREFIX): value
            for setting, value in spark.conf.getAll.items()
            if setting.startswith(OPTION_PREFIX)
        }

    def __getitem__(self, name: str) -> DataFrame:
        table = SHOP_TABLES[name]
        cast_exprs = [
            f"CAST({column.name} AS {column.type}) AS {column.name}"
            for column in table.fields
        ]
        return self.table(table).read().selectExpr(cast_exprs)

    def __iter__(self) -> Iterator[str]:
        return iter(SHOP_TABLES)

    def __len__(self) -> int:
        return len(SHOP_TABLES)

    def table(self, table: Table) -> DatabaseTable:
        """Return the ``DatabaseTable`` for a shop table."""
        return DatabaseTable(
            self._spark,
            self._url,
            self._names.get(table.name, table.name),
            table.key,
            self._options,
        )

    def insert_absent(
        self, source: Tables, tables: Sequence[Table] = EXPORT_TABLES
    ) -> dict[str, int]:
        """Deduplicate and insert new rows from ``source``, parent tables first, and return the insert count per table."""
        insert_counts = {}
        for table in sorted(tables, key=EXPORT_TABLES.index):
            with scratch_scope(self._spark):
                deduplicated = first_per_key(
                    source.read(table), table.key, table.least_first
                )
                insert_counts[table.name] = self.table(table).insert_absent(
                    deduplicated
                )
        return insert_counts
