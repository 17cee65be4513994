"""Which sales orders a customer's receipts pay, oldest order first.

Laid end to end in their order, a customer's orders and receipts are two rows
of ranges on one scale of money; a receipt pays the orders whose ranges it
overlaps. Neither step needs a customer in one piece: running totals are taken
within an hour of a customer's rows and on top of all earlier hours, and ranges
meet in slices of the scale that hold some dozens of average orders each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.columns import line_amount
from orderstar.operators.current import current_source
from orderstar.schemas import TOTAL
from orderstar.sources.tables import read_source

ACCOUNT = ["counterparty_id", "currency_id"]
SALES_RECEIPT = 1
#: Average orders in one slice of a customer's scale of money.
SLICE_ORDERS = 64


def money_ranges(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (key, account, created_at, amount) with ``low`` and ``high``, the account's total before and after each."""
    hour = F.date_trunc("hour", "created_at")
    rows = rows.where("amount > 0 and counterparty_id is not null and currency_id is not null").withColumn("hour", hour)
    earlier = Window.partitionBy(*ACCOUNT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*ACCOUNT, "hour").agg(F.sum("amount").cast(TOTAL).alias("in_hour")).withColumn(
        "before", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).cast(TOTAL)).drop("in_hour")
    within = Window.partitionBy(*ACCOUNT, "hour").orderBy("created_at", key)
    running = F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    high = (F.col("before") + F.col("running")).cast(TOTAL)
    return (
        rows.withColumn("running", running).join(hours, [*ACCOUNT, "hour"])
        .select(key, *ACCOUNT, (high - F.col("amount")).cast(TOTAL).alias("low"), high.alias("high"))
    )


def payment_allocation_of(sales_order: DataFrame, payment: DataFrame) -> DataFrame:
    """One row per order and receipt that share an amount, with that amount."""
    orders = current_source(sales_order, "sales_order").select(
        "sales_order_id", *ACCOUNT, "created_at", line_amount("units_sold", "unit_price").alias("amount"))
    receipts = current_source(payment, "payment").where((F.col("payment_type_id") == SALES_RECEIPT) & F.col("paid")).select(
        "payment_id", *ACCOUNT, "created_at", F.col("payment_amount").cast(TOTAL).alias("amount"))
    orders, receipts = money_ranges(orders, "sales_order_id"), money_ranges(receipts, "payment_id")

    scales = orders.groupBy(*ACCOUNT).agg(F.max("high").alias("total"), F.count(F.lit(1)).alias("n")).select(
        *ACCOUNT, "total", F.greatest(F.lit("0.01").cast(TOTAL), (F.col("total") / F.ceil(F.col("n") / SLICE_ORDERS)).cast(TOTAL))
        .alias("width"))

    def sliced(ranges: DataFrame) -> DataFrame:
        # What receipts hold beyond all orders pays nothing.
        last = F.expr("least(high, total) div width")
        return ranges.join(scales, ACCOUNT).where("low < total").withColumn(
            "slice", F.explode(F.sequence(F.expr("low div width"), last)))

    low, high = F.greatest("o.low", "r.low"), F.least("o.high", "r.high")
    met = sliced(orders).alias("o").join(sliced(receipts).alias("r"), [*ACCOUNT, "slice"])
    # A pair may meet in several slices; it counts in the one where it begins.
    return met.where(low < high).where(F.col("slice") == F.expr("greatest(o.low, r.low) div o.width")).select(
        "sales_order_id", "payment_id", *ACCOUNT, (high - low).cast(TOTAL).alias("allocated"))


def payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Which sales orders each customer's receipts pay, oldest order first."""
    return payment_allocation_of(read_source(spark, root, "sales_order"), read_source(spark, root, "payment"))
