"""Tests for reading and writing CSV. The malformed records are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlens.functions.cells import parse_value
from marketlens.operators.frames import literal_table
from marketlens.schema import AMOUNT, INT, REVIEWS, TIMESTAMP, TRANSLATIONS, Field
from marketlens.sources.csv_files import (
    CsvFiles,
    MissingColumnsError,
    read_csv_table,
    write_csv,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.shops import csv_record, make_review, write_csv_file


def random_csv_text(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ['"', ",", "\n", "\n", "\r\n", "\r", "\\", " ", "a", "#"],
            k=rng.randrange(6),
        )
    )


def read_raw_records(files: CsvFiles) -> list[tuple]:
    return collect_sorted_rows(
        files.records(TRANSLATIONS, files.listing(), keep_text=True),
        "record_id",
        "record_text",
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", [61, 1 << 20])
def test_reads_records_across_split_boundaries(
    spark, settings, tmp_path, line_end, block_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.maxPartitionNum": "16",
        }
    )
    rng = random.Random(block_bytes)
    records = [
        csv_record([random_csv_text(rng), random_csv_text(rng)]) for _ in range(300)
    ]
    records.insert(100, csv_record(["spans many blocks", "line\n" * 80]))
    write_csv_file(tmp_path / "names.csv", TRANSLATIONS, records, line_end=line_end)

    files = CsvFiles.read(spark, [str(tmp_path / "names.csv")])

    assert [header.header_line for header in files.headers] == [
        ",".join(TRANSLATIONS.columns)
    ]
    assert [text for _, text in read_raw_records(files)] == records


def test_stray_quote_affects_only_its_own_line(spark, tmp_path):
    records = [
        'a,5" nail',
        'b,"never closed',
        "c,fine",
        'd,"two\nlines"',
        'e,never opened"',
        'f,"x\ny"',
        'g,"last',
    ]
    write_csv_file(tmp_path / "names.csv", TRANSLATIONS, records)

    actual = read_raw_records(CsvFiles.read(spark, [str(tmp_path)]))

    assert actual == list(zip([2, 3, 4, 5, 7, 8, 10], records, strict=True))


def test_multiline_record_is_not_split_when_inner_line_resembles_record(
    spark, tmp_path
):
    rows = [
        ("a", "first\nlooks,like one\nlast"),
        ("\n", "\n"),
        ("\n", "\n"),
        ("b", "c"),
    ]
    write_csv_file(tmp_path / "names.csv", TRANSLATIONS, rows)
    files = CsvFiles.read(spark, [str(tmp_path)])
    assert_rows_equal(
        files.records(TRANSLATIONS, files.listing()).select(TRANSLATIONS.columns), rows
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    local_col, english_col = TRANSLATIONS.columns
    write_csv_file(
        tmp_path / "1.csv",
        TRANSLATIONS,
        ["bola,ball"],
        header=f'\N{BOM}"{local_col}","{english_col}"',
    )
    write_csv_file(
        tmp_path / "2.csv",
        TRANSLATIONS,
        ["x,bed,cama,y"],
        header=f"extra,{english_col},{local_col},{local_col}",
    )

    assert collect_sorted_rows(read_csv_table(spark, str(tmp_path), TRANSLATIONS)) == [
        ("bola", "ball"),
        ("cama", "bed"),
    ]


def test_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_csv_text(rng) for _ in range(300)]
    texts += ["NA", "null", "\\N", "\0", "\N{PACKAGE}" * 9000, '""' * 9000]
    dst_gap_timestamp = datetime(2017, 10, 15, 0, 30, 0, 1)
    min_timestamp = datetime(1, 1, 1)
    rows = [
        (f"#{n}", "o1", -n, text, None, dst_gap_timestamp, min_timestamp)
        for n, text in enumerate(texts)
    ] * 2
    write_csv(literal_table(spark, rows, REVIEWS.ddl), str(tmp_path / "reviews"))

    actual_df = read_csv_table(spark, str(tmp_path / "reviews"), REVIEWS)

    assert_rows_equal(actual_df, [(*row[:3], row[3] or None, *row[4:]) for row in rows])


def test_strict_read_reports_missing_columns_and_type_errors(spark, tmp_path):
    write_csv_file(tmp_path / "narrow.csv", REVIEWS, [], header="review_id")
    with pytest.raises(MissingColumnsError, match="order_id"):
        read_csv_table(spark, str(tmp_path / "narrow.csv"), REVIEWS)

    write_csv_file(
        tmp_path / "spoilt.csv",
        REVIEWS,
        [make_review("r1", "o1"), make_review("r2", "o1", "five")],
    )
    with pytest.raises(
        PySparkException,
        match="line 3 of .*spoilt.csv is unreadable: review_score:type",
    ):
        read_csv_table(spark, str(tmp_path / "spoilt.csv"), REVIEWS).collect()


PARSE_CASES = {
    INT: {
        "007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "2147483648": None,
        "+1": None,
        " 1": None,
        "1.0": None,
    },
    AMOUNT: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0." + "4" * 60: Decimal("0.44"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 60, "1e2", ".5", "5.", "1,5", "NaN", "1\n"]
        ),
    },
    TIMESTAMP: {
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2018-02-29 00:00:00",
                "2018-01-01 24:00:00",
                "2018-01-01 23:59:60",
                "0000-01-01 00:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2018-01-01",
                "2018-1-1 0:00:00",
                "2018-01-01T00:00:00",
                "2018-01-01 00:00:00.5",
            ]
        ),
    },
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_value_requires_exact_format(spark, kind):
    raw_df = literal_table(
        spark, [(text,) for text in PARSE_CASES[kind]], "text string"
    )
    parsed_df = raw_df.withColumn(
        "value", F.expr(parse_value("text", Field("value", kind)))
    )
    assert dict(collect_sorted_rows(parsed_df)) == PARSE_CASES[kind]
