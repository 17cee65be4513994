"""Sales revenue as each month end knew it, and with subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.columns import exact_sum, line_amount, month_text
from orderstar.operators.current import current_source
from orderstar.operators.joins import bounded_broadcast
from orderstar.operators.reports import currency_codes
from orderstar.schemas import TOTAL
from orderstar.sources.tables import read_source


def _month_number(at: str | Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(at) * 12 + F.month(at) - 1


def _month_name(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), number % 12 + 1)


def revenue_restatement_of(sales_order: DataFrame) -> DataFrame:
    """Orders and revenue of each order month and currency, as known at the end of every month since.

    A version of an order counts from the month of its ``last_updated`` until
    the month of the next one. It adds its amount to its group in the first and
    takes it away in the second. Only these changes, summed by group and month,
    are put in order, so the largest group has one row per month.
    """
    group = ["order_month", "currency_id"]
    versions = Window.partitionBy("sales_order_id").orderBy("last_updated")
    known = sales_order.select(
        "sales_order_id", "last_updated", "currency_id", month_text("created_at").alias("order_month"),
        _month_number("last_updated").alias("month"),
        F.coalesce(line_amount("units_sold", "unit_price"), F.lit(0)).cast(TOTAL).alias("amount"))
    # The last version of a month is the one its end knows; this drops repeats too.
    known = known.withColumn("until", F.lead("month").over(versions)).where("until is null or until > month")
    changes = known.select(*group, F.explode(F.array(
        F.struct("month", F.lit(1).alias("orders"), "amount"),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("orders"), (-F.col("amount")).cast(TOTAL).alias("amount")),
    )).alias("c")).where("c.month is not null")
    by_month = changes.groupBy(*group, "c.month").agg(
        F.sum("c.orders").alias("orders"), F.sum("c.amount").cast(TOTAL).alias("change"))

    in_order = Window.partitionBy(*group).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = sales_order.agg(_month_number(F.max("last_updated"))).scalar()
    steps = by_month.select(
        *group, "month", "change", F.sum("orders").over(so_far).alias("order_count"),
        F.sum("change").over(so_far).cast(TOTAL).alias("revenue"),
        F.coalesce(F.lead("month").over(in_order) - 1, last).alias("through"))
    # Months without a change repeat the figures of the month before.
    every = steps.withColumn("known", F.explode(F.sequence("month", "through")))
    return every.select(
        *group, _month_name(F.col("known")).alias("known_month"), "order_count", "revenue",
        F.when(F.col("known") == F.col("month"), F.col("change")).otherwise(0).cast(TOTAL).alias("change"))


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each month's sales revenue changed after it was first reported."""
    return revenue_restatement_of(read_source(spark, root, "sales_order"))


def sales_cube_of(sales_order: DataFrame, staff: DataFrame, department: DataFrame, currency: DataFrame) -> DataFrame:
    """Orders, units and revenue by quarter and department, by either alone, and in total, always per currency.

    ``all_quarters`` and ``all_departments`` mark subtotals; a null department
    on any other row means that the salesperson's department is unknown. Orders
    are summed by salesperson before the joins, and the subtotals are made from
    those sums.
    """
    orders = current_source(sales_order, "sales_order").groupBy(
        F.concat(F.year("created_at"), F.lit("-Q"), F.quarter("created_at")).alias("quarter"), "staff_id", "currency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units_sold").alias("units"),
        F.sum(line_amount("units_sold", "unit_price")).alias("amount"))
    names = bounded_broadcast(current_source(department, "department").select("department_id", "department_name"),
                              bound_source=department)
    people = current_source(staff, "staff").select("staff_id", "department_id")
    sales = orders.join(people, "staff_id", "left").join(names, "department_id", "left")
    totals = sales.groupingSets(
        [["currency_id", "quarter", "department_name"], ["currency_id", "quarter"], ["currency_id", "department_name"],
         ["currency_id"]], "currency_id", "quarter", "department_name",
    ).agg(F.grouping("quarter").cast("boolean").alias("all_quarters"),
          F.grouping("department_name").cast("boolean").alias("all_departments"),
          F.sum("n").alias("order_count"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
          exact_sum("amount").alias("revenue"))
    return totals.join(currency_codes(currency), "currency_id", "left").select(
        "currency_id", "currency_code", "quarter", "department_name", "all_quarters", "all_departments", "order_count",
        "units", "revenue")


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by quarter, department and currency with subtotals."""
    return sales_cube_of(*[read_source(spark, root, t) for t in ("sales_order", "staff", "department", "currency")])
