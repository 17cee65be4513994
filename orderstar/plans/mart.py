"""The sales star joined into one flat table for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import dimensions as D
from orderstar.operators.current import current_source
from orderstar.operators.facts import build_fact_sales_order
from orderstar.operators.joins import bounded_broadcast
from orderstar.plans.star import read_extract
from orderstar.schemas import TOTAL
from orderstar.session import stored


def sales_order_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per current sales order with the names its keys stand for.

    Unknown and null keys leave nulls. Currencies come from their own table, so
    a code that is listed with several names does not repeat its orders.
    """
    fact = build_fact_sales_order(sources["sales_order"], numbered=False)
    design = D.build_dim_design(sources["design"]).select("design_id", "design_name")
    customer = D.build_dim_counterparty(sources["counterparty"], sources["address"]).select(
        "counterparty_id", "counterparty_legal_name", "counterparty_legal_country")
    staff = D.build_dim_staff(sources["staff"], sources["department"]).select(
        F.col("staff_id").alias("sales_staff_id"), "first_name", "last_name", "department_name")
    currency = bounded_broadcast(
        current_source(sources["currency"], "currency").select("currency_id", "currency_code"),
        bound_source=sources["currency"])
    place = D.build_dim_location(sources["address"]).select(
        F.col("location_id").alias("agreed_delivery_location_id"),
        F.col("city").alias("delivery_city"), F.col("country").alias("delivery_country"))
    return (
        fact.join(currency, "currency_id", "left").join(design, "design_id", "left")
        .join(staff, "sales_staff_id", "left").join(customer, "counterparty_id", "left")
        .join(place, "agreed_delivery_location_id", "left")
        .select("sales_order_id", "created_date", "agreed_delivery_date", "agreed_payment_date", "units_sold",
                "unit_price", (F.col("units_sold") * F.col("unit_price")).cast(TOTAL).alias("revenue"),
                "design_name", "counterparty_legal_name", "counterparty_legal_country", "first_name", "last_name",
                "department_name", "currency_code", "delivery_city", "delivery_country")
    )


def sales_order_mart(spark: SparkSession, root: str) -> DataFrame:
    """The flat sales table, written and read back."""
    sources, _ = read_extract(spark, root)
    return stored(sales_order_rows(sources), "sales-order-mart")
