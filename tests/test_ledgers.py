"""Tests that small-file compaction preserves a ledger's rows, even when interrupted."""

from datetime import date
from itertools import count

import pytest

from marketlens.operators.frames import literal_table
from marketlens.schema import Field, Table
from marketlens.sources import ledgers
from marketlens.sources.files import HadoopFileSystem
from marketlens.sources.ledgers import Ledger
from tests.comparing import collect_sorted_rows

VISITS = Table("visits", (Field("visit_id"), Field("day", "date")), ("visit_id",))
MAY, JUNE, JULY = (date(2018, month, 9) for month in (5, 6, 7))
BATCHES = [
    [("a", MAY), ("b", JUNE), ("c", JULY)],
    [("d", MAY), ("e", JUNE), ("f", JULY)],
    [("g", MAY), ("h", JULY)],
]
ROWS = sum(BATCHES, [])


@pytest.fixture
def ledger(spark, tmp_path, monkeypatch) -> Ledger:
    monkeypatch.setattr(ledgers, "SMALL_FILES", 3)
    visits = Ledger(spark, str(tmp_path), VISITS, "day")
    for batch in BATCHES:
        visits.record(
            literal_table(spark, batch, VISITS.ddl), {day for _, day in batch}
        )
    return visits


def count_files_per_month(folder) -> list[int]:
    return [
        len(list(partition.glob("part-*")))
        for partition in sorted(folder.glob("visits/month=*"))
    ]


def test_compacts_only_requested_partitions_with_enough_small_files(
    spark, ledger, tmp_path
):
    ledger.compact([MAY, JUNE])
    ledger.record(literal_table(spark, ROWS, VISITS.ddl), [MAY])
    assert count_files_per_month(tmp_path) == [1, 2, 3]
    assert collect_sorted_rows(ledger.between()) == ROWS
    assert len(list(tmp_path.glob("retired/*/month=*/part-*"))) == 3


def test_compaction_skips_large_files(ledger, tmp_path, monkeypatch):
    monkeypatch.setattr(ledgers, "SMALL_FILE_BYTES", 10)
    ledger.compact([MAY, JUNE, JULY])
    assert count_files_per_month(tmp_path) == [3, 2, 3]


@pytest.mark.parametrize("moves", [0, 1, 3, 4, 5])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, ledger, tmp_path, monkeypatch, moves
):
    original_move = HadoopFileSystem.move
    call_counter = count()

    def move_with_injected_failure(*args):
        if next(call_counter) == moves:
            raise RuntimeError("power cut")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(HadoopFileSystem, "move", move_with_injected_failure)
        ledger.compact([MAY])
    assert (
        collect_sorted_rows(Ledger(spark, str(tmp_path), VISITS, "day").between())
        == ROWS
    )
    assert count_files_per_month(tmp_path) == [1 if moves else 3, 2, 3]
