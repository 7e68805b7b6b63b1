"""Reports on payment methods and orders with multiple payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import money_sum, divide_half_up
from marketlens.functions.sql_text import Sql
from marketlens.operators.frames import aggregate_by
from marketlens.operators.keys import join_lookup, find_duplicate_rows
from marketlens.sources.scratch import materialize
from marketlens.sources.tables import Source, Tables

SEPARATOR = ", "
PAYMENTS_PER_CHUNK = 4096


def payment_method_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the payment count, total value and mean number of installments per payment method."""
    mean_installments = divide_half_up(F.sum("payment_installments"), F.count("*"))
    return (
        Tables(spark, source)
        .payments.groupBy("payment_type")
        .agg(
            F.count("*").alias("payment_type_count"),
            money_sum("payment_value").alias("total_value"),
            mean_installments.alias("average_number_of_installments"),
        )
    )


def _ordered_string_agg(value_col: str, sort_col: str) -> Sql:
    return f"array_join(sort_array(collect_list(struct({sort_col}, {value_col}))).{value_col}, '{SEPARATOR}')"


def multi_payment_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the methods, payment sequence, total and maximum installments of orders paid with multiple methods.

    Lists are collected only for the few orders with multiple payments. Long sequences are pre-aggregated in
    chunks across tasks, so the final aggregation for an order receives little more than its output string.
    """
    payments = Tables(spark, source).payments
    multi_payments = join_lookup(
        payments,
        find_duplicate_rows(payments.select("order_id")),
        ["order_id"],
        "left_semi",
    )
    chunks = aggregate_by(
        multi_payments.selectExpr(
            "*", f"floor(payment_sequential / {PAYMENTS_PER_CHUNK}) AS stretch"
        ),
        ["order_id", "stretch"],
        methods="collect_set(payment_type)",
        chain=_ordered_string_agg("payment_type", "payment_sequential"),
        payments="count(*)",
        paid="sum(payment_value)",
        installments="max(payment_installments)",
    )
    orders = aggregate_by(
        chunks,
        ["order_id"],
        payment_types="sort_array(array_distinct(flatten(collect_set(methods))))",
        payment_sequence=_ordered_string_agg("chain", "stretch"),
        payment_count="sum(payments)",
        total_payment_value=money_sum("paid"),
        maximum_installment_count="max(installments)",
    )
    multi_method_orders = materialize(
        orders.filter("size(payment_types) > 1").withColumn(
            "payment_types", F.array_join("payment_types", SEPARATOR)
        )
    )
    return multi_method_orders.withColumn(
        "total_orders", multi_method_orders.agg(F.count("*")).scalar()
    )
