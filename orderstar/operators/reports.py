"""Business reports over the current state of the order database.

Pattern used throughout: reduce each raw table to its current rows, then
aggregate the large order or payment table by its foreign keys *before*
joining dimensions. Hash aggregation combines map-side, so a customer holding
a third of all orders becomes one partial row per task instead of a hot
shuffle partition, and the joins that follow see aggregated rows only.
Amounts are exact decimals; money in different currencies is never added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.columns import (
    exact_sum, line_amount, month_text, parse_iso_date, trimmed_lower,
)
from orderstar.operators.current import current_source
from orderstar.operators.joins import bounded_broadcast
from orderstar.schemas import TOTAL
from orderstar.sources.tables import read_source


def currency_codes(currency: DataFrame) -> DataFrame:
    """Current currency id -> code, checked small and broadcast."""
    return bounded_broadcast(current_source(currency, "currency").select("currency_id", "currency_code"),
                             bound_source=currency)


def _with_code(df: DataFrame, currency: DataFrame, how: str = "left") -> DataFrame:
    return df.join(currency_codes(currency), "currency_id", how)


def _sales(so: DataFrame) -> DataFrame:
    return current_source(so, "sales_order").withColumn("__amount", line_amount("units_sold", "unit_price"))


def _sum0(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


# --------------------------------------------------------------------- sales

def sales_revenue_by_quarter_of(sales_order: DataFrame, staff: DataFrame, department: DataFrame,
                                currency: DataFrame) -> DataFrame:
    """Order count, units and revenue per year, quarter, department and currency."""
    so = _sales(sales_order).withColumn("__d", F.col("created_at").cast("date"))
    pre = so.groupBy(F.year("__d").alias("year"), F.quarter("__d").alias("quarter"), "staff_id",
                     "currency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units_sold").alias("u"), F.sum("__amount").alias("r"))
    depts = bounded_broadcast(current_source(department, "department")
                              .select("department_id", "department_name"), bound_source=department)
    staff_dept = current_source(staff, "staff").select("staff_id", "department_id").join(
        depts, "department_id", "left").select("staff_id", "department_name")
    joined = _with_code(pre.join(staff_dept, "staff_id", "left"), currency)
    return joined.groupBy("year", "quarter", "department_name", "currency_code").agg(
        F.sum("n").cast("long").alias("order_count"),
        F.sum("u").cast("long").alias("units"),
        F.sum("r").cast(TOTAL).alias("revenue"),
    )


def monthly_design_sales_of(sales_order: DataFrame, currency: DataFrame) -> DataFrame:
    """Order count, units and revenue per design, month and currency."""
    so = _sales(sales_order)
    pre = so.groupBy("design_id", month_text(F.col("created_at").cast("date")).alias("month"),
                     "currency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units_sold").alias("u"), F.sum("__amount").alias("r"))
    return _with_code(pre, currency).groupBy("design_id", "month", "currency_code").agg(
        F.sum("n").cast("long").alias("order_count"),
        F.sum("u").cast("long").alias("units"),
        F.sum("r").cast(TOTAL).alias("revenue"),
    )


def _top_by_revenue(ranked_input: DataFrame, part: str, score: str, limit: int) -> DataFrame:
    """Keep rows whose rank (1 + rows with strictly greater score) is at most ``limit``.

    ``rank() <= k`` lets Spark insert a per-task group limit before the
    exchange, so each task ships at most about ``k`` rows per partition key.
    """
    w = Window.partitionBy(part).orderBy(F.col(score).desc())
    return ranked_input.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= limit)


def top_designs_by_revenue_of(sales_order: DataFrame, design: DataFrame, currency: DataFrame,
                              limit: int = 10) -> DataFrame:
    """The best-selling designs by revenue in each currency, ties at the cut kept."""
    so = _sales(sales_order).where(F.col("design_id").isNotNull() & F.col("currency_id").isNotNull())
    pre = so.groupBy("design_id", "currency_id").agg(F.sum("__amount").alias("r"))
    per_code = _with_code(pre, currency, "inner").groupBy("currency_code", "design_id").agg(
        F.sum("r").cast(TOTAL).alias("revenue"))
    top = _top_by_revenue(per_code, "currency_code", "revenue", limit)
    names = current_source(design, "design").select("design_id", "design_name")
    return top.join(names, "design_id", "left").select(
        "currency_code", "design_id", "design_name", "revenue", F.col("rank").cast("int"))


def top_counterparties_by_revenue_of(sales_order: DataFrame, counterparty: DataFrame,
                                     currency: DataFrame, limit: int = 20) -> DataFrame:
    """The customers bringing the most revenue in each currency, ties at the cut kept."""
    so = _sales(sales_order).where(F.col("currency_id").isNotNull())
    pre = so.groupBy("counterparty_id", "currency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__amount").alias("r"))
    per_code = _with_code(pre, currency, "inner").groupBy("currency_code", "counterparty_id").agg(
        F.sum("n").cast("long").alias("order_count"), F.sum("r").cast(TOTAL).alias("revenue"))
    top = _top_by_revenue(per_code, "currency_code", "revenue", limit)
    names = current_source(counterparty, "counterparty").select("counterparty_id", "counterparty_legal_name")
    return top.join(names, "counterparty_id", "left").select(
        "currency_code", "counterparty_id", "counterparty_legal_name", "order_count", "revenue",
        F.col("rank").cast("int"))


def staff_sales_leaderboard_of(sales_order: DataFrame, staff: DataFrame, department: DataFrame) -> DataFrame:
    """Units per salesperson, ranked within the department (1 + staff with strictly more units).

    Orders are summed per person first, so the ranked table has one row per salesperson.
    """
    so = current_source(sales_order, "sales_order")
    pre = so.groupBy("staff_id").agg(F.count(F.lit(1)).alias("order_count"),
                                     _sum0("units_sold").cast("long").alias("units"))
    depts = bounded_broadcast(current_source(department, "department")
                              .select("department_id", "department_name"), bound_source=department)
    people = current_source(staff, "staff").select("staff_id", "first_name", "last_name", "department_id")
    per_staff = pre.join(people, "staff_id", "inner").join(depts, "department_id", "left")
    by_units = Window.partitionBy("department_name").orderBy(F.col("units").desc())
    return per_staff.withColumn("rank_in_department", F.rank().over(by_units)).select(
        "staff_id", "first_name", "last_name", "department_name",
        F.col("order_count").cast("long"), "units", "rank_in_department")


def sales_by_delivery_country_of(sales_order: DataFrame, address: DataFrame) -> DataFrame:
    """Orders and units by delivery country, spellings differing in case or outer spaces merged."""
    so = current_source(sales_order, "sales_order")
    pre = so.groupBy("agreed_delivery_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units_sold").alias("u"))
    places = current_source(address, "address").select(
        F.col("address_id").alias("agreed_delivery_location_id"),
        trimmed_lower("country").alias("country"))
    return pre.join(places, "agreed_delivery_location_id", "left").groupBy("country").agg(
        F.sum("n").cast("long").alias("order_count"), F.sum("u").cast("long").alias("units"))


def monthly_revenue_growth_of(sales_order: DataFrame, currency: DataFrame) -> DataFrame:
    """Monthly revenue per currency against the calendar month just before."""
    so = _sales(sales_order).where(F.col("currency_id").isNotNull())
    pre = so.groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("m"), "currency_id").agg(
        F.sum("__amount").alias("r"))
    monthly = _with_code(pre, currency, "inner").groupBy("currency_code", "m").agg(
        F.sum("r").cast(TOTAL).alias("revenue"))
    prev = monthly.select(F.col("currency_code").alias("__code"), F.add_months("m", 1).alias("__m"),
                          F.col("revenue").alias("prev_revenue"))
    j = monthly.join(prev, (monthly["currency_code"].eqNullSafe(prev["__code"])) & (monthly["m"] == prev["__m"]),
                     "left")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)).otherwise(
        ((F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double")))
    return j.select("currency_code", month_text("m").alias("month"), "revenue", "prev_revenue",
                    growth.cast("double").alias("growth"))


def counterparty_running_total_of(sales_order: DataFrame, currency: DataFrame) -> DataFrame:
    """Daily revenue per customer and currency with the running total to date.

    The running window is partitioned by customer and currency over daily
    rows, so even the largest customer contributes one row per day.
    """
    so = _sales(sales_order)
    pre = so.groupBy("counterparty_id", "currency_id", F.col("created_at").cast("date").alias("day")).agg(
        F.sum("__amount").alias("r"))
    daily = _with_code(pre, currency).groupBy("counterparty_id", "currency_code", "day").agg(
        F.sum("r").cast(TOTAL).alias("day_revenue"))
    w = (Window.partitionBy("counterparty_id", "currency_code").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("counterparty_id", "currency_code", "day", "day_revenue",
                        F.sum("day_revenue").over(w).cast(TOTAL).alias("running_revenue"))


def order_amendment_report_of(sales_order: DataFrame) -> DataFrame:
    """Orders held in two or more distinct versions, with their units then and now.

    Rows equal in id and ``last_updated`` are copies, so versions are counted
    as distinct ``last_updated`` values. With one distinct aggregate Spark
    needs a single exchange, on the order id.
    """
    g = sales_order.groupBy("sales_order_id").agg(
        F.countDistinct("last_updated").alias("version_count"),
        F.min("last_updated").alias("first_updated"),
        F.max("last_updated").alias("last_updated"),
        F.min_by("units_sold", "last_updated").alias("first_units"),
        F.max_by("units_sold", "last_updated").alias("last_units"),
    ).where(F.col("version_count") >= 2)
    return g.select("sales_order_id", F.col("version_count").cast("long"), "first_updated", "last_updated",
                    "first_units", "last_units", (F.col("last_units") - F.col("first_units")).alias("units_change"))


def uninvoiced_sales_orders_of(sales_order: DataFrame, txn: DataFrame) -> DataFrame:
    """Current orders that no current transaction names, with their value."""
    so = current_source(sales_order, "sales_order")
    invoiced = current_source(txn, "txn").where(F.col("sales_order_id").isNotNull()).select("sales_order_id")
    return so.join(invoiced, "sales_order_id", "left_anti").select(
        "sales_order_id", "counterparty_id", F.col("created_at").cast("date").alias("created_date"),
        line_amount("units_sold", "unit_price").alias("order_amount"))


# ------------------------------------------------------------------ payments

def _paid_by_order(txn: DataFrame, payment: DataFrame) -> DataFrame:
    """Receipts and refunds paid, per sales order id named by a current transaction."""
    pay = current_source(payment, "payment").where(F.col("paid") & F.col("payment_type_id").isin(1, 2))
    per_txn = pay.groupBy("transaction_id").agg(
        F.sum(F.when(F.col("payment_type_id") == 1, F.col("payment_amount"))).alias("rec"),
        F.sum(F.when(F.col("payment_type_id") == 2, F.col("payment_amount"))).alias("ref"))
    t = current_source(txn, "txn").where(F.col("sales_order_id").isNotNull()).select(
        "transaction_id", "sales_order_id")
    return t.join(per_txn, "transaction_id", "left").groupBy("sales_order_id").agg(
        exact_sum("rec").alias("received"), exact_sum("ref").alias("refunded"))


def order_payment_reconciliation_of(sales_order: DataFrame, txn: DataFrame, payment: DataFrame) -> DataFrame:
    """Ordered amount against receipts and refunds paid, per invoiced sales order.

    Payments are first summed per transaction and then per order, so the
    joins with the order table are one-to-one on near-unique ids.
    """
    so = current_source(sales_order, "sales_order").select(
        "sales_order_id", line_amount("units_sold", "unit_price").alias("order_amount"))
    paid = _paid_by_order(txn, payment)
    j = so.join(paid, "sales_order_id", "inner")
    return j.select("sales_order_id", "order_amount", "received", "refunded",
                    (F.col("order_amount") - F.col("received") + F.col("refunded")).cast(TOTAL).alias("balance"))


def payment_delay_report_of(sales_order: DataFrame, txn: DataFrame, payment: DataFrame) -> DataFrame:
    """Days between agreed and actual payment date of receipts, per customer."""
    pay = current_source(payment, "payment").where(
        (F.col("payment_type_id") == 1) & F.col("paid")).select(
        "transaction_id", parse_iso_date("payment_date").alias("paid_on")).where(F.col("paid_on").isNotNull())
    t = current_source(txn, "txn").where(F.col("sales_order_id").isNotNull()).select(
        "transaction_id", "sales_order_id")
    so = current_source(sales_order, "sales_order").select(
        "sales_order_id", "counterparty_id", parse_iso_date("agreed_payment_date").alias("due_on")
    ).where(F.col("due_on").isNotNull())
    r = pay.join(t, "transaction_id").join(so, "sales_order_id").select(
        "counterparty_id", F.datediff("paid_on", "due_on").alias("days_late"))
    return r.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("days_late").cast("double").alias("avg_days_late"),
        F.max("days_late").cast("int").alias("max_days_late"),
        (F.sum(F.when(F.col("days_late") <= 0, 1).otherwise(0)) / F.count(F.lit(1))).cast("double")
        .alias("on_time_share"))


def payments_by_type_month_of(payment: DataFrame, currency: DataFrame) -> DataFrame:
    """Payment count, total and paid amounts per month, type and currency."""
    pay = current_source(payment, "payment")
    pre = pay.groupBy(month_text(F.col("created_at").cast("date")).alias("month"), "payment_type_id",
                      "currency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_amount").alias("t"),
        F.sum(F.when(F.col("paid"), F.col("payment_amount"))).alias("p"))
    return _with_code(pre, currency).groupBy("month", "payment_type_id", "currency_code").agg(
        F.sum("n").cast("long").alias("payment_count"),
        F.sum("t").cast(TOTAL).alias("total_amount"), exact_sum("p").alias("paid_amount"))


DEFAULT_AGING_AS_OF = dt.date(2023, 5, 31)


def unpaid_receivables_aging_of(payment: DataFrame, currency: DataFrame,
                                as_of: dt.date = DEFAULT_AGING_AS_OF) -> DataFrame:
    """Outstanding sales receipts per customer and currency in buckets of days past due."""
    pay = current_source(payment, "payment").where(
        (F.col("payment_type_id") == 1) & ~F.col("paid") & F.col("payment_amount").isNotNull())
    days = F.datediff(F.lit(as_of), parse_iso_date("payment_date"))
    amt = F.col("payment_amount")

    def bucket(cond: Column) -> Column:
        return F.sum(F.when(cond, amt))

    pre = pay.withColumn("__days", days).groupBy("counterparty_id", "currency_id").agg(
        bucket(F.col("__days") <= 0).alias("b0"),
        bucket(F.col("__days").between(1, 30)).alias("b1"),
        bucket(F.col("__days").between(31, 60)).alias("b2"),
        bucket(F.col("__days").between(61, 90)).alias("b3"),
        bucket(F.col("__days") > 90).alias("b4"),
        bucket(F.col("__days").isNull()).alias("b5"))
    return _with_code(pre, currency).groupBy("counterparty_id", "currency_code").agg(
        exact_sum("b0").alias("not_due"), exact_sum("b1").alias("d1_30"), exact_sum("b2").alias("d31_60"),
        exact_sum("b3").alias("d61_90"), exact_sum("b4").alias("over_90"), exact_sum("b5").alias("no_date"))


def currency_exposure_of(payment: DataFrame, currency: DataFrame) -> DataFrame:
    """Paid money in and out per currency and month of payment, with the net position."""
    on = parse_iso_date("payment_date")
    pay = current_source(payment, "payment").where(
        F.col("paid") & F.col("payment_amount").isNotNull() & F.col("payment_type_id").isin(1, 2, 3, 4)
    ).withColumn("__on", on).where(F.col("__on").isNotNull())
    inflow = F.col("payment_type_id").isin(1, 4)
    pre = pay.groupBy("currency_id", month_text("__on").alias("month")).agg(
        F.sum(F.when(inflow, F.col("payment_amount"))).alias("i"),
        F.sum(F.when(~inflow, F.col("payment_amount"))).alias("o"))
    agg = _with_code(pre, currency).groupBy("currency_code", "month").agg(
        exact_sum("i").alias("inflow"), exact_sum("o").alias("outflow"))
    return agg.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(TOTAL))


def counterparty_mismatch_report_of(payment: DataFrame, txn: DataFrame, sales_order: DataFrame,
                                    purchase_order: DataFrame) -> DataFrame:
    """Payments whose counterparty differs from that of the order they pay."""
    pay = current_source(payment, "payment").where(F.col("counterparty_id").isNotNull()).select(
        "payment_id", "transaction_id", F.col("counterparty_id").alias("payment_counterparty_id"))
    t = current_source(txn, "txn").select("transaction_id", "sales_order_id", "purchase_order_id")
    pt = pay.join(t, "transaction_id")
    sales = current_source(sales_order, "sales_order").where(F.col("counterparty_id").isNotNull()).select(
        F.col("sales_order_id").alias("order_id"), F.col("counterparty_id").alias("order_counterparty_id"))
    purchases = current_source(purchase_order, "purchase_order").where(
        F.col("counterparty_id").isNotNull()).select(
        F.col("purchase_order_id").alias("order_id"), F.col("counterparty_id").alias("order_counterparty_id"))
    cols = ["payment_id", "transaction_id", "order_kind", "order_id", "payment_counterparty_id",
            "order_counterparty_id"]
    s = (pt.where(F.col("sales_order_id").isNotNull()).withColumnRenamed("sales_order_id", "order_id")
         .join(sales, "order_id").withColumn("order_kind", F.lit("sale")).select(*cols))
    p = (pt.where(F.col("purchase_order_id").isNotNull()).withColumnRenamed("purchase_order_id", "order_id")
         .join(purchases, "order_id").withColumn("order_kind", F.lit("purchase")).select(*cols))
    return s.unionByName(p).where(F.col("payment_counterparty_id") != F.col("order_counterparty_id"))


# ----------------------------------------------------------------- purchases

def purchase_spend_by_supplier_month_of(purchase_order: DataFrame, currency: DataFrame) -> DataFrame:
    """Purchase count, quantity and spend per supplier, month and currency."""
    po = current_source(purchase_order, "purchase_order")
    pre = po.groupBy("counterparty_id", month_text(F.col("created_at").cast("date")).alias("month"),
                     "currency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("item_quantity").alias("q"),
        F.sum(line_amount("item_quantity", "item_unit_price")).alias("s"))
    return _with_code(pre, currency).groupBy("counterparty_id", "month", "currency_code").agg(
        F.sum("n").cast("long").alias("order_count"), F.sum("q").cast("long").alias("quantity"),
        F.sum("s").cast(TOTAL).alias("spend"))


# ------------------------------------------------------------------ funnels

def order_to_cash_funnel_of(sales_order: DataFrame, txn: DataFrame, payment: DataFrame,
                            currency: DataFrame) -> DataFrame:
    """Per order month and currency: orders, how many were invoiced, how many received a paid receipt.

    Receipts and refunds are first summed per sales order (via its
    transactions), so the join with the order table is one-to-one on the id.
    """
    so = current_source(sales_order, "sales_order").select(
        "sales_order_id", "currency_id", month_text(F.col("created_at").cast("date")).alias("month"),
        line_amount("units_sold", "unit_price").alias("amount"))
    paid = _paid_by_order(txn, payment)
    per_order = so.join(paid, "sales_order_id", "left").select(
        "month", "currency_id", "amount",
        F.col("received").isNotNull().alias("invoiced"),
        F.coalesce(F.col("received") > 0, F.lit(False)).alias("receipted"),
        F.coalesce("received", F.lit(0)).alias("received"))
    pre = per_order.groupBy("month", "currency_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("invoiced").cast("long")).alias("i"),
        F.sum(F.col("receipted").cast("long")).alias("p"), F.sum("amount").alias("a"),
        F.sum("received").alias("r"))
    return _with_code(pre, currency).groupBy("month", "currency_code").agg(
        F.sum("n").cast("long").alias("orders"), F.sum("i").cast("long").alias("invoiced"),
        F.sum("p").cast("long").alias("receipted"), exact_sum("a").alias("ordered_amount"),
        exact_sum("r").alias("received_amount"))


def purchase_price_trend_of(purchase_order: DataFrame, currency: DataFrame) -> DataFrame:
    """Per item code, month and currency: orders, quantity, spend and quantity-weighted unit price.

    Orders with a null quantity or price count as orders but add nothing to
    quantity or spend; the average is null where no quantity was priced.
    """
    po = current_source(purchase_order, "purchase_order")
    priced = F.col("item_quantity").isNotNull() & F.col("item_unit_price").isNotNull()
    pre = po.groupBy("item_code", month_text(F.col("created_at").cast("date")).alias("month"), "currency_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(priced, F.col("item_quantity"))).alias("q"),
        F.sum(line_amount("item_quantity", "item_unit_price")).alias("s"))
    agg = _with_code(pre, currency).groupBy("item_code", "month", "currency_code").agg(
        F.sum("n").cast("long").alias("order_count"), _sum0("q").cast("long").alias("priced_quantity"),
        exact_sum("s").alias("spend"))
    avg = F.when(F.col("priced_quantity") > 0,
                 F.col("spend").cast("double") / F.col("priced_quantity").cast("double"))
    return agg.withColumn("avg_unit_price", avg)


# ------------------------------------------------------------ query entry points

def _r(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, root, n) for n in names]


def sales_revenue_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Sales revenue by quarter, department and currency."""
    return sales_revenue_by_quarter_of(*_r(spark, root, "sales_order", "staff", "department", "currency"))


def monthly_design_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per design, month and currency."""
    return monthly_design_sales_of(*_r(spark, root, "sales_order", "currency"))


def top_designs_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling designs per currency."""
    return top_designs_by_revenue_of(*_r(spark, root, "sales_order", "design", "currency"))


def top_counterparties_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Twenty customers bringing the most revenue per currency."""
    return top_counterparties_by_revenue_of(*_r(spark, root, "sales_order", "counterparty", "currency"))


def staff_sales_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Units per salesperson ranked within the department."""
    return staff_sales_leaderboard_of(*_r(spark, root, "sales_order", "staff", "department"))


def sales_by_delivery_country(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units by delivery country."""
    return sales_by_delivery_country_of(*_r(spark, root, "sales_order", "address"))


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per currency with month-on-month growth."""
    return monthly_revenue_growth_of(*_r(spark, root, "sales_order", "currency"))


def counterparty_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per customer and currency with the running total."""
    return counterparty_running_total_of(*_r(spark, root, "sales_order", "currency"))


def order_amendment_report(spark: SparkSession, root: str) -> DataFrame:
    """Amended sales orders with their version count and change in units."""
    return order_amendment_report_of(read_source(spark, root, "sales_order"))


def uninvoiced_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Sales orders no transaction refers to."""
    return uninvoiced_sales_orders_of(*_r(spark, root, "sales_order", "txn"))


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ordered amount against receipts and refunds per invoiced sales order."""
    return order_payment_reconciliation_of(*_r(spark, root, "sales_order", "txn", "payment"))


def payment_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """How late each customer pays against the agreed date."""
    return payment_delay_report_of(*_r(spark, root, "sales_order", "txn", "payment"))


def payments_by_type_month(spark: SparkSession, root: str) -> DataFrame:
    """Payment counts and amounts per month, type and currency."""
    return payments_by_type_month_of(*_r(spark, root, "payment", "currency"))


def unpaid_receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding receipts by age bucket, per customer and currency."""
    return unpaid_receivables_aging_of(*_r(spark, root, "payment", "currency"))


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Money in and out per currency and month."""
    return currency_exposure_of(*_r(spark, root, "payment", "currency"))


def counterparty_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose counterparty differs from their order's."""
    return counterparty_mismatch_report_of(*_r(spark, root, "payment", "txn", "sales_order", "purchase_order"))


def purchase_spend_by_supplier_month(spark: SparkSession, root: str) -> DataFrame:
    """Purchase spend per supplier, month and currency."""
    return purchase_spend_by_supplier_month_of(*_r(spark, root, "purchase_order", "currency"))


def order_to_cash_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders, invoiced orders and orders with a paid receipt per month and currency."""
    return order_to_cash_funnel_of(*_r(spark, root, "sales_order", "txn", "payment", "currency"))


def purchase_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quantity-weighted purchase price per item code, month and currency."""
    return purchase_price_trend_of(*_r(spark, root, "purchase_order", "currency"))
