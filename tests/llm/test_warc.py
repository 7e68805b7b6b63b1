"""Tests for the WARC format, the Spark data source and page round trips."""

import gzip
import io
import random
import zlib
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.warc import archive_pages, read_pages, read_warc, write_warc
from marketlens.llm.warc_format import (
    WarcError,
    gzip_member,
    parse_http_message,
    read_records,
    serialize_record,
)
from tests.comparing import assert_rows_equal, physical_plan, collect_sorted_rows
from tests.llm.corpora import prose, run_duckdb_query, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 3\r\n\r\n",
    prose(1, 9000).encode(),
    b"\x1f\x8b\x00",
]
RECORDS = [
    serialize_record({"WARC-Type": "resource", "N": str(i)}, block)
    for i, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(map(gzip_member, RECORDS)),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
    "both kinds of member": gzip_member(RECORDS[0])
    + gzip.compress(b"".join(RECORDS[1:3]))
    + gzip_member(RECORDS[3]),
}


def read_records_from_bytes(content: bytes, *byte_range: int):
    return read_records(io.BufferedReader(io.BytesIO(content)), *byte_range)


def blocks_by_range(content: bytes, split_size: int) -> list[list[bytes]]:
    return [
        [
            record.block()
            for record in read_records_from_bytes(content, start, start + split_size)
        ]
        for start in range(0, len(content), split_size)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_blocks_can_be_read_or_skipped(layout):
    assert [
        record.block() for record in read_records_from_bytes(LAYOUTS[layout])
    ] == BLOCKS
    assert [
        record.block()
        for record in read_records_from_bytes(LAYOUTS[layout])
        if record.headers["n"] == "3"
    ] == BLOCKS[3:]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_even_when_blocks_are_skipped(layout):
    with pytest.raises(WarcError):
        list(read_records_from_bytes(LAYOUTS[layout][: len(LAYOUTS[layout]) // 2]))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("width", [1, 2, 97, 5000])
def test_byte_range_splits_yield_each_record_once(layout, width):
    assert sum(blocks_by_range(LAYOUTS[layout], width), []) == BLOCKS


@pytest.mark.parametrize(
    "compress", [gzip_member, gzip.compress, partial(gzip.compress, compresslevel=0)]
)
def test_nested_archive_is_not_treated_as_split_boundary(compress):
    rng = random.Random(1)
    nested_members = [
        gzip_member(serialize_record({}, rng.randbytes(3000))) for _ in range(60)
    ]
    blocks = [
        b"first",
        b"".join(nested_members),
        nested_members[0],
        b"between",
        b"".join(nested_members[:5]),
    ]
    splits = blocks_by_range(
        b"".join(compress(serialize_record({}, block)) for block in blocks), 2000
    )
    assert sum(splits, []) == blocks
    assert sum(map(bool, splits)) >= 3


@pytest.mark.parametrize("compress", [gzip_member, gzip.compress])
def test_split_reads_raise_on_corrupt_gzip_member(compress):
    members = [compress(record) for record in RECORDS]
    # Deliberately corrupt the third member's magic number so the split boundary search cannot find it.
    members[2] = b"??" + members[2][2:]
    with pytest.raises(zlib.error):
        blocks_by_range(b"".join(members), 50)


def test_gzip_members_are_readable_by_standard_gzip():
    assert gzip.decompress(LAYOUTS["members with lengths"]) == LAYOUTS["plain"]


def test_parses_http_messages():
    head = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nA: 1\r\n 2\r\na: 3\r\n\r\n"
    expected = 404, {"transfer-encoding": "chunked", "a": "1 2, 3"}, b"ab\r\n\r\nc"
    assert (
        parse_http_message(head + b"2\r\nab\r\n5;x\r\n\r\n\r\nc\r\n0\r\n\r\n")
        == expected
    )
    assert parse_http_message(head + b"<html>")[2] == b"<html>"
    assert parse_http_message(b"GET / HTTP/1.1\r\nHost: a\r\n\r\n") == (
        None,
        {"host": "a"},
        b"",
    )


@pytest.fixture(scope="module")
def crawl(tmp_path_factory) -> str:
    crawl_dir = tmp_path_factory.mktemp("crawl")
    specs = [
        ("response", "http://a/1"),
        ("request", "http://a/1"),
        ("response", "http://b/2"),
        ("warcinfo", None),
    ]
    for i, (record_type, uri) in enumerate(specs):
        member = gzip_member(
            serialize_record(
                {"WARC-Type": record_type, "WARC-Target-URI": uri, "N": str(i)},
                BLOCKS[2],
            )
        )
        # Deliberately corrupt the request's block so a read succeeds only if it skips that block.
        (crawl_dir / f"{i}.warc.gz").write_bytes(
            member[:-99] + bytes(99) if record_type == "request" else member
        )
    return str(crawl_dir)


@pytest.mark.parametrize(
    ("where", "numbers"),
    [
        ("record_type = 'response' AND content_length > 10", "02"),
        (
            "record_type IN ('response', 'warcinfo') AND target_uri NOT LIKE 'http://a%'",
            "2",
        ),
        ("NOT target_uri <=> 'http://a/1' AND int(n) % 2 = 1", "3"),
    ],
)
def test_header_predicates_are_pushed_down_before_block_decompression(
    spark, crawl, where, numbers
):
    records = read_warc(spark, crawl, where, extra_headers=["N"])
    assert collect_sorted_rows(records, "n", "payload") == [
        (number, BLOCKS[2]) for number in numbers
    ]
    assert "PushedFilters: []" not in physical_plan(records)


def test_dataframe_can_be_reused_with_different_filters(spark, crawl):
    records = read_warc(spark, crawl, columns=["record_type"])
    filtered_dfs = [
        records.filter(F.col("record_type") == record_type)
        for record_type in ("request", "response")
    ]
    assert collect_sorted_rows(filtered_dfs[0].union(filtered_dfs[1])) == [
        ("request",),
        ("response",),
        ("response",),
    ]
    assert records.count() == 4


def test_reading_corrupt_block_raises_with_file_name(spark, crawl):
    with pytest.raises(Exception, match="1.warc.gz"):
        read_warc(spark, crawl).collect()


def test_files_roll_over_and_are_packed_into_partitions(spark, settings, tmp_path):
    records = spark.range(0, 12, 1, 1).selectExpr(
        "map('N', string(id)) AS headers", "binary(space(960)) AS block"
    )
    write_warc(records, str(tmp_path), compress=False, file_bytes=1500)
    assert len(list(Path(tmp_path).glob("*.warc"))) == 6
    settings({"spark.sql.files.maxPartitionBytes": "4500"})
    df = read_warc(spark, str(tmp_path), columns=["n"], extra_headers=["N"])
    assert_rows_equal(
        df.selectExpr("int(n)", "spark_partition_id()"),
        [(i, i // 4) for i in range(12)],
    )


def test_large_file_is_split_across_partitions(spark, settings, tmp_path):
    blocks = [random.Random(seed).randbytes(2000) for seed in range(400)]
    (tmp_path / "large.warc.gz").write_bytes(
        b"".join(gzip.compress(serialize_record({}, block)) for block in blocks)
    )
    settings({"spark.sql.files.maxPartitionBytes": "110000"})
    df = read_warc(spark, f"{tmp_path}/large.warc.gz", columns=["payload"])
    payloads, partition_ids = zip(
        *df.selectExpr("payload", "spark_partition_id()").collect(), strict=True
    )
    assert list(payloads) == blocks
    assert [partition_ids.count(partition_id) for partition_id in range(8)] == [50] * 8


def test_edge_case_pages_round_trip(spark, tmp_path):
    at_limit = "é" * 50
    below_limit = "x" * 99
    long_text = prose(2, 200_000)
    rows = [
        (5, "u5", at_limit),
        (2, "u2", at_limit),
        (2, "u2", at_limit),
        (None, "u", at_limit),
        (9, None, at_limit),
    ]
    rows += [
        (3, "u3", below_limit),
        (4, "u4", below_limit),
        (6, "u6", None),
        (7, "u7", ""),
        (8, "a\r\nWARC-Type: b", long_text),
    ]
    archive_pages(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)),
        f"{tmp_path}/an archive",
    )
    expected = [
        ("5", "u5", "revisit", "2"),
        ("2", "u2", "response", None),
        ("2", "u2", "response", None),
    ]
    expected += [(None, "u", "revisit", "2"), ("9", None, "revisit", "2")]
    expected += [
        (str(page_id), f"u{page_id}", "response", None) for page_id in (3, 4, 6, 7)
    ]
    expected += [("8", "a%0D%0AWARC-Type: b", "response", None)]
    pages = read_pages(
        spark, f"{tmp_path}/an archive", html=F.col("payload").cast("string")
    )
    assert_rows_equal(
        pages,
        [
            (*metadata, row[2] or "")
            for metadata, row in zip(expected, rows, strict=True)
        ],
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_warc_round_trip_query_matches_reference_sql(
    spark, small_shop, tmp_path, copies
):
    pages = queries.read_table(spark, small_shop, "pages")
    id_expr = f"explode(slice(sequence(page_id * 9, page_id * 9 + 8), 1, least({copies}, int(page_id % 4)))) AS page_id"
    pages.selectExpr(id_expr, "url", "html").write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_duckdb_query(queries.ARCHIVED_PAGES_SQL, str(tmp_path), "pages")
    assert_rows_equal(queries.warc_round_trip(spark, str(tmp_path)), expected)
