"""Tests that ID packing is lossless."""

from marketlens.operators.frames import literal_table
from marketlens.operators.ids import pack_ids, unpack_ids
from tests.comparing import assert_rows_equal, collect_sorted_rows

# Synthetic IDs chosen to expose collisions: the raw bytes of some equal the packed bytes of others.
EDGE_CASE_IDS = [
    None,
    "",
    "\0",
    "00",
    "0",
    "61",
    "a",
    "a\0",
    "0a",
    "0A",
    "0a\n",
    "abc\n",
    "é",
    "٠١",
    "f" * 32,
]


def test_packed_ids_stay_distinct_and_round_trip(spark):
    rows = [(value, value) for value in EDGE_CASE_IDS]
    packed_df = pack_ids(literal_table(spark, rows, "order_id string, note string"))
    assert packed_df.select("order_id").distinct().count() == len(EDGE_CASE_IDS)
    assert collect_sorted_rows(
        packed_df.selectExpr("max(length(order_id))", "max(length(note))")
    ) == [(17, 32)]
    assert_rows_equal(unpack_ids(packed_df), rows)
