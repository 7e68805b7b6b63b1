"""Tests for the seeded permutation and the shard assignment based on it."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import positions, queries
from marketlens.llm.permutation import Permutation
from marketlens.llm.sharding import Sharding
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    edge_case_documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.measuring import task_metrics


@given(st.integers(0, 3000), st.integers(0, 99))
def test_permutation_is_bijective_and_inverse_round_trips(size, seed):
    permutation = Permutation(size, seed)
    indices = np.arange(size)
    assert (
        sorted(permutation(indices))
        == permutation.inverse(permutation(indices)).tolist()
        == indices.tolist()
    )


def test_large_permutation_is_uniform_and_decorrelates_adjacent_indices():
    size = 10**15 + 37
    permuted = Permutation(size, 0)(np.arange(size - 10_000, size))
    assert np.bincount(permuted * 10 // size) == pytest.approx(1000, rel=0.15)
    assert abs(np.corrcoef(permuted[:-1], permuted[1:])[0, 1]) < 0.05


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(
    spark, many_slices
):
    docs = with_conflicting_columns(
        table(spark, edge_case_documents())
    ).withColumnRenamed("tie", "Shard")
    sharding = Sharding(docs, 4)
    assert sharding.rows().columns == [
        *docs.drop("Shard").columns,
        "row_number",
        "shard",
        "slot",
    ]
    assignments = collect_sorted_rows(
        sharding.rows(), "shard", "slot", "row_number", "doc_id", "text"
    )
    assert [row[:2] for row in assignments] == sorted(
        (pos % 4, pos // 4) for pos in range(len(edge_case_documents()))
    )
    assert all(
        sharding.row_numbers(shard, [slot]) == row_number
        for shard, slot, row_number, *_ in assignments
    )
    assert assignments == collect_sorted_rows(
        Sharding(docs.repartition(7), 4).rows(),
        "shard",
        "slot",
        "row_number",
        "doc_id",
        "text",
    )
    assert assignments != collect_sorted_rows(
        Sharding(docs, 4, seed=1).rows(),
        "shard",
        "slot",
        "row_number",
        "doc_id",
        "text",
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    Sharding(spark.range(50), 3, "id").write(f"{tmp_path}/shards", rows_per_file=5)
    for shard, row_count in enumerate([17, 17, 16]):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(row_count))
        assert len(files) == 4


def test_row_numbers_follow_id_order_with_skewed_and_null_ids(
    spark, many_slices, tmp_path
):
    df = spark.range(3000).selectExpr(
        "id AS serial", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 1000 END AS doc_id"
    )
    written_df = Sharding(df, 4).write(f"{tmp_path}/shards")
    row_numbers, ids, serials = zip(
        *collect_sorted_rows(written_df, "row_number", "doc_id", "serial"), strict=True
    )
    assert list(row_numbers) == sorted(serials) == list(range(3000))
    assert [(doc_id,) for doc_id in ids] == collect_sorted_rows(df, "doc_id")


def test_empty_input_produces_empty_shards(spark, tmp_path):
    sharding = Sharding(table(spark, []), 8)
    assert (
        sharding.rows().collect()
        == sharding.write(f"{tmp_path}/shards").collect()
        == []
    )


def test_document_shards_query_assigns_every_document(spark, small_shop):
    rows = read_parquet_rows(small_shop, "documents", "doc_id", "text")
    sharded_df = queries.document_shards(spark, small_shop)
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == sorted(expected)
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(pos, 8) for pos in range(len(rows))
    ]


@pytest.mark.parametrize("kept", ["true", "doc_id % 2 = 0", "false"])
def test_parquet_sharding_matches_join_based_sharding(
    spark, many_slices, tmp_path, monkeypatch, kept
):
    monkeypatch.setattr(positions, "STRETCH_ROWS", 3)
    edge_case_df = with_conflicting_columns(
        table(spark, edge_case_documents())
    ).selectExpr("*", "1 AS _metadata")
    edge_case_df.repartition(2).write.parquet(f"{tmp_path}/odd docs")
    docs = spark.read.parquet(f"{tmp_path}/odd docs").filter(kept)
    written_df = Sharding(docs, 4, in_parquet=True).write(f"{tmp_path}/shards")
    assert (
        written_df.orderBy("row_number").collect()
        == Sharding(docs, 4).rows().orderBy("row_number").collect()
    )


def test_texts_are_shuffled_once_when_ids_cannot_be_broadcast(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use synthetic random hex strings so shuffle compression cannot shrink them.
    texts = [np.random.default_rng(seed).bytes(2000).hex() for seed in range(1000)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert queries.document_shards(spark, str(tmp_path)).count() == len(texts)
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    ) < 1.3 * sum(map(len, texts))
