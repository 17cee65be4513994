"""Approximate answers from mergeable sketches.

Distinct counts use HyperLogLog++ and quantiles a Greenwald-Khanna style
summary; both are built per task and merged, so their memory per group is
fixed however many rows a group holds (one customer can place a tenth of all
orders and still costs one register set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.columns import month_text
from orderstar.operators.current import current_source
from orderstar.operators.reports import currency_codes
from orderstar.session import stored
from orderstar.sources.tables import read_source

# Relative standard deviation of the distinct-count sketch (1%), so a 5% bound
# holds with wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 100_000


def approx_distinct_customers_by_month_of(sales_order: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers ordering in each month."""
    so = current_source(sales_order, "sales_order")
    return so.groupBy(month_text(F.col("created_at").cast("date")).alias("month")).agg(
        F.approx_count_distinct("counterparty_id", rsd).cast("long").alias("customers"))


def order_value_quantiles_of(sales_order: DataFrame, currency: DataFrame,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and estimated 50th, 90th and 99th percentile of order value per currency."""
    so = current_source(sales_order, "sales_order").where(
        F.col("units_sold").isNotNull() & F.col("unit_price").isNotNull() & F.col("currency_id").isNotNull())
    v = so.join(currency_codes(currency), "currency_id", "inner").select(
        "currency_code", (F.col("units_sold").cast("double") * F.col("unit_price").cast("double")).alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("currency_code").agg(F.count(F.lit(1)).cast("long").alias("order_count"), q.alias("q")).select(
        "currency_code", "order_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def frequent_item_codes_of(purchase_order: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Item codes making up at least ``min_share`` of current purchase orders.

    Counts come from a combining aggregation per code, which is exact and
    never gathers a heavy code's rows in one task. Orders without a code count
    toward the total only.
    """
    counts = stored(current_source(purchase_order, "purchase_order").groupBy("item_code").agg(
        F.count("*").alias("order_count")), "item-codes")
    n = counts.agg(F.sum("order_count")).first()[0] or 0
    return counts.where(F.col("item_code").isNotNull() & (F.col("order_count") >= F.lit(min_share * n))).select(
        "item_code", "order_count", (F.col("order_count") / F.lit(float(n))).alias("share"))


# ------------------------------------------------------------ query entry points

def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return approx_distinct_customers_by_month_of(read_source(spark, root, "sales_order"))


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated order value percentiles per currency."""
    return order_value_quantiles_of(read_source(spark, root, "sales_order"), read_source(spark, root, "currency"))


def frequent_item_codes(spark: SparkSession, root: str) -> DataFrame:
    """Item codes with at least 1% of current purchase orders."""
    return frequent_item_codes_of(read_source(spark, root, "purchase_order"))
