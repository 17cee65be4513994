"""How much is on order, day by day, and how much of each design may sell next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.columns import parse_iso_date
from orderstar.operators.current import current_source
from orderstar.sources.tables import read_source


def open_orders_by_day_of(sales_order: DataFrame) -> DataFrame:
    """Orders placed but not yet due, and their units, for every day between the first and the last such order.

    An order adds one on its first day and takes it away on its delivery day. Only
    these changes, summed by day, are put in order: no more rows than days.
    """
    orders = current_source(sales_order, "sales_order").select(
        F.col("created_at").cast("date").alias("start"), parse_iso_date("agreed_delivery_date").alias("end"),
        F.coalesce("units_sold", F.lit(0)).alias("units")).where("end > start")
    changes = orders.select(F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("orders"), F.col("units").alias("units")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("orders"), (-F.col("units")).alias("units")))).alias("c"))
    by_day = changes.groupBy("c.day").agg(F.sum("c.orders").alias("orders"), F.sum("c.units").alias("units"))
    days = by_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.expr("sequence(first, date_sub(last, 1))")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(by_day, "day", "left").select(
        "day", F.coalesce(F.sum("orders").over(so_far), F.lit(0)).cast("long").alias("open_orders"),
        F.coalesce(F.sum("units").over(so_far), F.lit(0)).cast("long").alias("open_units"))


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """For every day, the sales orders placed but not yet due for delivery."""
    return open_orders_by_day_of(read_source(spark, root, "sales_order"))


def design_demand_forecast_of(sales_order: DataFrame, weight: float = 0.5) -> DataFrame:
    """Next month's units of each design by exponential smoothing of its monthly sales.

    The level starts with the design's first month; every later month, without
    orders too, moves it by ``weight`` of the difference.
    """
    month = F.year("created_at") * 12 + F.month("created_at") - 1
    orders = current_source(sales_order, "sales_order").select("design_id", month.alias("month"), "units_sold")
    monthly = orders.groupBy("design_id", "month").agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units"))
    # One entry per month with orders.
    designs = monthly.where("design_id is not null").groupBy("design_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))
    series = designs.withColumn("last", monthly.agg(F.max("month")).scalar()).withColumn(
        "series", F.expr("transform(sequence(first, last), m -> coalesce(sold[m], 0L))"))
    level = F.aggregate(F.slice("series", 2, F.size("series")), F.col("series")[0].cast("double"),
                        lambda before, units: units * F.lit(weight) + before * F.lit(1 - weight))
    following = F.format_string("%04d-%02d", F.expr("(last + 1) div 12").cast("int"), (F.col("last") + 1) % 12 + 1)
    return series.select("design_id", following.alias("forecast_month"), F.size("series").alias("months"),
                         F.element_at("series", -1).alias("last_units"), level.alias("forecast_units"))


def design_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's units for each design, recent months weighing most."""
    return design_demand_forecast_of(read_source(spark, root, "sales_order"))
