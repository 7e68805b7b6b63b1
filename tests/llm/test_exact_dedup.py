"""Tests for the exact deduplication hash index, checked against grouping by text in Python and SQL."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.exact_dedup import TextIndex, split_overflowing_buckets
from marketlens.llm.rows import join_groups
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    edge_case_documents,
    prose,
    run_duckdb_query,
    table,
    with_conflicting_columns,
)

CORPUS = [
    (doc_id, prose(0 if doc_id % 3 == 0 else doc_id % 170, 12), "a")
    for doc_id in range(400)
]


def expected_dedup_rows(rows: list[tuple], pick) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: pick((id_ for id_ in ids if id_ is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return [
        (id_, keep_ids[text], len(ids), id_ == keep_ids[text])
        for text, ids in ids_by_text.items()
        for id_ in ids
    ]


def lookup_dedup_results(index: TextIndex, docs):
    return index.look_up(docs).select("doc_id", "keep_id", "group_size", "kept")


def test_splits_only_overflowing_buckets_and_doubles_directory_as_needed():
    loads = np.array([1, 1, 1, 1, 2, 2, 4, 9])
    assert split_overflowing_buckets(np.array([0]), loads, 4).tolist() == [
        1,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert split_overflowing_buckets(np.array([1, 1, 2, 2]), loads, 99).tolist() == [
        1,
        1,
        2,
        2,
    ]
    assert split_overflowing_buckets(
        np.array([1, 1, 2, 2]), loads[::-1], 13
    ).tolist() == [2, 2, 2, 2]


@pytest.mark.parametrize(("key_bits", "pick"), [(7, max), (1, min)])
def test_hash_collisions_do_not_merge_distinct_texts(
    spark, settings, tmp_path, key_bits, pick
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    docs = table(spark, CORPUS)
    index = TextIndex(
        spark,
        str(tmp_path),
        keep_largest=pick is max,
        key_bits=key_bits,
        bucket_bytes=500,
    ).add(docs)
    assert_rows_equal(
        lookup_dedup_results(index, docs), expected_dedup_rows(CORPUS, pick)
    )
    assert_rows_equal(
        index.survivors(),
        [CORPUS[row[0]] for row in expected_dedup_rows(CORPUS, pick) if row[3]],
    )


def test_index_supports_incremental_batches(spark, tmp_path):
    def add_batch(rows: list[tuple]) -> TextIndex:
        return TextIndex(spark, str(tmp_path), bucket_bytes=600).add(table(spark, rows))

    initial_slot_count = add_batch(CORPUS[:20]).directory().count()
    assert add_batch(CORPUS[20:-1]).directory().count() > initial_slot_count
    index = add_batch(CORPUS[-1:])
    bucket_counts = (
        index.directory()
        .groupBy("folder")
        .agg(F.count_distinct("bucket").alias("buckets"))
    )
    assert bucket_counts.count() == 2 and collect_sorted_rows(bucket_counts, "buckets")[
        0
    ] == (1,)
    assert_rows_equal(
        lookup_dedup_results(index, table(spark, CORPUS)),
        expected_dedup_rows(CORPUS, max),
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        (7, prose(1).upper(), "a"),
        (8, prose(1) + " ", "a"),
    ]
    extra_columns = {
        "kept": F.create_map(F.lit("a"), F.current_date()),
        "untyped": F.lit(None),
    }
    docs = with_conflicting_columns(table(spark, rows)).withColumns(extra_columns)
    index = TextIndex(spark, str(tmp_path)).add(docs)
    assert_rows_equal(lookup_dedup_results(index, docs), expected_dedup_rows(rows, max))
    assert index.survivors().dtypes == docs.dtypes
    assert collect_sorted_rows(index.survivors(), "doc_id") == [
        (None,),
        (-6,),
        (1,),
        (2,),
        (2,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path)).add(table(spark, []))
    assert (
        index.survivors().collect() == index.look_up(table(spark, [])).collect() == []
    )


def test_join_spreads_hot_key_across_partitions(spark, settings, many_slices):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined = join_groups(
        members, members.groupBy("key").count(), ["key"], "count", "id"
    )
    assert collect_sorted_rows(
        joined.groupBy(F.col("count").alias("size")).count()
    ) == [(1, 6000), (3000, 3000)]
    partition_sizes = joined.groupBy(F.spark_partition_id()).agg(
        F.count("count").alias("rows")
    )
    assert collect_sorted_rows(partition_sizes, "rows")[-1][0] < 1.2 * 9000 / 8


def test_exact_duplicates_query_matches_reference_sql(spark, medium_shop):
    expected = run_duckdb_query(queries.EXACT_DUPLICATES_SQL, medium_shop, "documents")
    assert_rows_equal(queries.exact_duplicates(spark, medium_shop), expected)
