"""Streams over order and payment extracts: current order state, daily sales, payment dedup.

Rows can arrive in any order and batch split, repeated, and in several
versions per id. Each micro-batch appends its own newest rows to a log (see
`orderstar.streaming.sinks`); the newest version per id is resolved when the
result is read, so an older version never wins over a newer one. A run with
``compact`` folds the log's rows into one set afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.columns import line_amount
from orderstar.operators.current import current_rows
from orderstar.operators.reports import currency_codes
from orderstar.schemas import TOTAL
from orderstar.streaming.sinks import collected


def _newest(orders: DataFrame) -> DataFrame:
    return current_rows(orders, "sales_order_id")


def latest_order_state(spark: SparkSession, orders: DataFrame, result_root: str, checkpoint: str,
                       compact: bool = False) -> DataFrame:
    """Newest version (greatest ``last_updated``) of every sales order, kept from the order stream."""
    return collected(spark, orders, _newest, _newest, result_root, checkpoint, compact)


def sales_of_orders(orders: DataFrame) -> DataFrame:
    """What the newest version of each order adds to its day and currency."""
    return _newest(orders).select(
        "sales_order_id", "last_updated", F.col("created_at").cast("date").alias("day"), "currency_id",
        line_amount("units_sold", "unit_price").alias("amount"))


def daily_sales(spark: SparkSession, orders: DataFrame, currency: DataFrame, result_root: str,
                checkpoint: str, compact: bool = False) -> DataFrame:
    """Daily order count and revenue per currency code from the order stream, newest versions only.

    Revenue is null for a day and currency none of whose orders has units and a price.
    """
    sales = collected(spark, orders, sales_of_orders, _newest, result_root, checkpoint, compact)
    return sales.join(currency_codes(currency), "currency_id", "left").groupBy("day", "currency_code").agg(
        F.count("*").alias("order_count"), F.sum("amount").cast(TOTAL).alias("revenue"))


def payment_dedup(spark: SparkSession, payments: DataFrame, result_root: str, checkpoint: str,
                  compact: bool = False) -> DataFrame:
    """Every distinct payment version once: rows equal in payment_id and last_updated are identical."""
    distinct = lambda rows: rows.dropDuplicates(["payment_id", "last_updated"])
    return collected(spark, payments, distinct, distinct, result_root, checkpoint, compact)


def _newest_transactions(txn: DataFrame) -> DataFrame:
    return current_rows(txn, "transaction_id")


def order_invoices(spark: SparkSession, orders: DataFrame, txn: DataFrame, result_root: str, checkpoint: str,
                   wait: dt.timedelta = dt.timedelta(days=30), compact: bool = False) -> DataFrame:
    """Sales orders with the invoices that followed within ``wait``, and those that have none.

    Either stream may be weeks ahead of the other, and an amended transaction
    may leave its order, so no row is final. Both streams therefore keep their
    newest rows in a log each, under the two folders given, and are matched when the result is read.
    """
    placed = collected(spark, orders, lambda rows: _newest(rows).select("sales_order_id", "last_updated", "created_at"),
                       _newest, f"{result_root}/orders", f"{checkpoint}/orders", compact)
    billed = collected(spark, txn, lambda rows: _newest_transactions(rows).select(
        "transaction_id", "last_updated", "sales_order_id", "created_at"),
        _newest_transactions, f"{result_root}/transactions", f"{checkpoint}/transactions", compact)
    placed = placed.select("sales_order_id", F.col("created_at").alias("ordered_at"))
    billed = billed.where("sales_order_id is not null").select(
        F.col("sales_order_id").alias("billed_order"), "transaction_id", F.col("created_at").alias("invoiced_at"))
    in_time = F.col("invoiced_at").between(F.col("ordered_at"), F.col("ordered_at") + F.lit(wait))
    return placed.join(billed, (F.col("sales_order_id") == F.col("billed_order")) & in_time, "left").drop("billed_order")
