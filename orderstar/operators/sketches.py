"""Distinct customers of any range of days, answered from one stored summary per day.

A summary is a HyperLogLog sketch of at most 16 kB. Sketches of several days
combine in any order into that of all their customers, so a new day needs only
its own orders and a question reads no orders at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.current import current_source
from orderstar.session import work_dir
from orderstar.sources.tables import read_source

#: Base-2 logarithm of a sketch's registers: a standard error below 1%.
REGISTERS = 14


def store_daily_customers(sales_order: DataFrame, path: str) -> None:
    """Add the summary of each day on which ``sales_order`` has current orders to those stored at ``path``.

    Storing a day again changes no estimate.
    """
    orders = current_source(sales_order, "sales_order").where("counterparty_id is not null")
    orders.groupBy(F.col("created_at").cast("date").alias("day")).agg(
        F.hll_sketch_agg("counterparty_id", REGISTERS).alias("customers")).write.mode("append").parquet(path)


def customers_of_last_days(sketches: DataFrame, days: int = 90) -> DataFrame:
    """For each day from the first to the last stored one: distinct customers of the ``days`` days that end with it."""
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counted = sketches.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "customers").groupBy(
        "day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("estimate"))
    return calendar.join(counted, "day", "left").select("day", F.coalesce("estimate", F.lit(0.0)).alias("customers"))


def customer_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers of the 90 days up to each day, from stored daily summaries."""
    path = work_dir(spark, "daily-customers")
    store_daily_customers(read_source(spark, root, "sales_order"), path)
    return customers_of_last_days(spark.read.parquet(path))
