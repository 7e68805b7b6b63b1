"""Small test datasets and brute-force reference implementations for verifying results."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.frames import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names the operators use internally, plus a dotted name that can be misparsed as a nested field.
CONFLICTING_COLUMNS = (
    "row id key tie size place node root identity features strength fingerprint copies bucket proof digest page"
    " label vector serial tokens block stream _hot _route _slice _position dotted.name"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "an er in on th st re le ou ch é ü mi ka lo".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )


def low_quality_text(seed: int, words: int = 120) -> str:
    """Generate text that is deliberately degraded in one of three ways, selected by the seed."""
    tokens = prose(seed, words).split()
    variants = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(word for word in tokens[:6] for _ in range(20)),
    ]
    return variants[seed % 3]


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the given rows spread across multiple partitions."""
    return literal_table(spark, rows, ddl).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long text, duplicate rows and a duplicate ID."""
    return [
        (1, prose(1), "a"),
        (1, prose(1), "a"),
        (2, prose(2), None),
        (2, prose(3), "b"),
        (None, prose(4), "a"),
        (None, prose(1), "b"),
        (3, None, "b"),
        (4, "", "a"),
        (5, " \t\n", "c"),
        (-6, prose(6, 70_000), "b"),
        (None, None, None),
    ]


def read_parquet_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_duckdb_query(sql: str, folder: str, name: str) -> list[tuple]:
    """Run a SQL query against a single Parquet table in DuckDB and return the rows."""
    connection = duckdb.connect()
    connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return connection.execute(sql).fetchall()


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
