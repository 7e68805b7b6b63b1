"""Tests for the command-line interface."""

from marketlens.cli import main
from marketlens.schema import ORDERS
from marketlens.sources.snapshots import SnapshotTable
from tests.shops import make_order, write_csv_file


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "monthly_gmv: Orders and merchandise value" in capsys.readouterr().out


def test_query_prints_and_publishes_result(spark, odd_shop, tmp_path, capsys):
    assert (
        main(["query", "basket_mix", "--source", odd_shop, "--publish", str(tmp_path)])
        == 0
    )
    assert "Multi Item" in capsys.readouterr().out
    assert SnapshotTable(spark, str(tmp_path), "basket_mix").read().count() == 2


def test_kpis_for_one_date(spark, odd_shop, tmp_path):
    assert (
        main(
            [
                "kpis",
                "--source",
                odd_shop,
                "--output",
                str(tmp_path),
                "--date",
                "2018-06-30",
            ]
        )
        == 0
    )
    assert SnapshotTable(spark, str(tmp_path), "daily_kpis").read().count() == 1


def test_load_exits_nonzero_when_files_are_missing(spark, odd_shop, tmp_path, capsys):
    write_csv_file(
        tmp_path / "input/2018-09-01/shop_orders.csv", ORDERS, [make_order("fresh")]
    )
    folder_args = [
        arg
        for name in ("input", "warehouse", "archive")
        for arg in (f"--{name}", str(tmp_path / name))
    ]
    assert main(["load-orders", *folder_args, "--base", odd_shop]) == 1
    assert "absent" in capsys.readouterr().out
    assert main(["load-orders", *folder_args, "--base", odd_shop]) == 0
