"""Tests for the JDBC source and sink, using an in-memory Derby database in Spark's JVM."""

import os
from uuid import uuid4

import pytest

from marketlens.cli import main
from marketlens.operators.frames import literal_table
from marketlens.plans.reports.customers import second_order_gap
from marketlens.schema import CUSTOMERS, EXPORT_TABLES, ORDERS, STRING, TIMESTAMP, Table
from marketlens.sources.database import OPTION_PREFIX, Database, DatabaseTable
from marketlens.sources.tables import Tables
from tests.comparing import collect_sorted_rows
from tests.shops import customer, make_order, write_shop


def create_database(spark, *statements: str) -> str:
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()
    return url


def columns(table: Table) -> str:
    column_ddl = table.ddl.replace(STRING, "VARCHAR(60)").replace(
        TIMESTAMP, "TIMESTAMP"
    )
    return f"{column_ddl}, PRIMARY KEY ({', '.join(table.key)})"


@pytest.fixture
def database_table(spark) -> DatabaseTable:
    url = create_database(
        spark, "CREATE TABLE stock (code VARCHAR(9) PRIMARY KEY, units INTEGER)"
    )
    return DatabaseTable(spark, url, "stock", key=["code"])


def stock(spark, codes, units):
    return literal_table(
        spark, [(code, units) for code in codes], "code string, units int"
    )


def test_insert_absent_does_not_overwrite_existing_rows(spark, database_table):
    assert database_table.insert_absent(stock(spark, ["", "1", "A", "f"], 1)) == 4
    assert database_table.insert_absent(stock(spark, ["1", "a", "z'"], 2)) == 2
    assert database_table.insert_absent(stock(spark, ["1", "a", "z'"], 3)) == 0
    assert collect_sorted_rows(database_table.read()) == [
        ("", 1),
        ("1", 1),
        ("A", 1),
        ("a", 2),
        ("f", 1),
        ("z'", 2),
    ]


def test_insert_absent_recovers_from_duplicate_task_commit(
    spark, database_table, monkeypatch
):
    original_append = DatabaseTable._append

    def append_after_partial_commit(table, df):
        monkeypatch.setattr(DatabaseTable, "_append", original_append)
        original_append(table, df.filter("code = '3'"))
        original_append(table, df)

    monkeypatch.setattr(DatabaseTable, "_append", append_after_partial_commit)
    assert database_table.insert_absent(stock(spark, "123456", 1)) == 6
    assert collect_sorted_rows(database_table.read()) == [
        (code, 1) for code in "123456"
    ]


def test_database_loads_parent_tables_first_and_serves_queries(spark, tmp_path):
    url = create_database(
        spark,
        f"CREATE TABLE customers ({columns(CUSTOMERS)})",
        f"CREATE TABLE sales ({columns(ORDERS)}, FOREIGN KEY (customer_id) REFERENCES customers)",
    )
    dst_gap_timestamp = "2017-10-15 00:30:00.000001"
    orders = [
        make_order("a1", purchased=dst_gap_timestamp),
        make_order("f2"),
        make_order("f2", status="shipped"),
    ]
    shop = Tables(
        spark, write_shop(tmp_path, shop_orders=orders, customers=[customer("c1")])
    )
    database = Database(spark, url, names={ORDERS.name: "sales"})

    assert database.insert_absent(shop, [ORDERS, CUSTOMERS]) == {
        "customers": 1,
        "shop_orders": 2,
    }
    assert database.insert_absent(shop, [ORDERS]) == {"shop_orders": 0}
    assert collect_sorted_rows(database[ORDERS.name]) == collect_sorted_rows(
        shop.orders.filter("order_status = 'delivered'")
    )
    assert collect_sorted_rows(
        second_order_gap(spark, database)
    ) == collect_sorted_rows(second_order_gap(spark, shop.source))


def test_cli_loads_and_queries_database(spark, tmp_path, capsys):
    url = create_database(
        spark,
        *[f"CREATE TABLE {table.name} ({columns(table)})" for table in EXPORT_TABLES],
    )
    shop = write_shop(
        tmp_path, customers=[customer("c1", state="RJ"), customer("c2", state="RJ")]
    )

    assert main(["to-database", "--source", shop, "--url", url]) == 0
    assert "customers: 2 inserted" in capsys.readouterr().out
    assert main(["query", "customers_by_state", "--source", url]) == 0
    assert "RJ|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_reads_connection_options_from_session_config(spark, settings):
    settings({f"{OPTION_PREFIX}driver": "no.such.Connector"})
    with pytest.raises(Exception, match="no.such.Connector"):
        Database(spark, create_database(spark))[CUSTOMERS.name]
