"""The eight dimensions of the sales, purchasing and payment stars.

Each builder is a pure function of raw extract tables. Dimensions are type 1:
current state only, rebuilt in full from the current rows of their sources.
Text is copied byte for byte; unmatched joins keep the row with nulls, and
the load checks report such rows before anything reaches a warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.columns import calendar_columns, zero_if_null
from orderstar.operators.current import current_source
from orderstar.operators.joins import bounded_broadcast
from orderstar.schemas import PAYMENT_TYPE_CODES, STAR_SCHEMAS
from orderstar.sources.tables import read_lookup, read_source

# Default calendar range of the date dimension.
DEFAULT_CALENDAR_START = dt.date(2022, 11, 1)
DEFAULT_CALENDAR_END = dt.date(2023, 4, 30)


def _shape(df: DataFrame, table: str) -> DataFrame:
    schema = STAR_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def build_dim_staff(staff: DataFrame, department: DataFrame) -> DataFrame:
    """Staff with their department's name and location; unknown departments give nulls."""
    s = current_source(staff, "staff")
    d = bounded_broadcast(
        current_source(department, "department").select("department_id", "department_name", "location"),
        bound_source=department,
    )
    return _shape(s.join(d, "department_id", "left"), "dim_staff")


def build_dim_counterparty(counterparty: DataFrame, address: DataFrame) -> DataFrame:
    """Counterparties with their legal address under ``counterparty_legal_*`` names.

    Both sides grow with the business, so the join strategy is left to the
    planner: a shuffle join, or a broadcast when adaptive execution measures
    the address side as small.
    """
    cp = current_source(counterparty, "counterparty")
    a = current_source(address, "address").select(
        F.col("address_id").alias("__address_id"),
        F.col("address_line_1").alias("counterparty_legal_address_line_1"),
        F.col("address_line_2").alias("counterparty_legal_address_line_2"),
        F.col("district").alias("counterparty_legal_district"),
        F.col("city").alias("counterparty_legal_city"),
        F.col("postal_code").alias("counterparty_legal_postal_code"),
        F.col("country").alias("counterparty_legal_country"),
        F.col("phone").alias("counterparty_legal_phone_number"),
    )
    joined = cp.join(a, cp["legal_address_id"] == a["__address_id"], "left")
    return _shape(joined, "dim_counterparty")


def build_dim_currency(currency: DataFrame, lookup: DataFrame) -> DataFrame:
    """Currencies with their names, matched on the exact code (case and spaces count).

    A code listed twice in the lookup gives two rows; the key check reports it.
    """
    c = current_source(currency, "currency")
    names = bounded_broadcast(lookup.select(
        F.col("currency_code").alias("__code"), "currency_name"))
    joined = c.join(names, c["currency_code"] == names["__code"], "left")
    return _shape(joined, "dim_currency")


def build_dim_design(design: DataFrame) -> DataFrame:
    """Every current design, sold or not."""
    return _shape(current_source(design, "design"), "dim_design")


def build_dim_location(address: DataFrame) -> DataFrame:
    """Every current address as a location, used or not."""
    a = current_source(address, "address").withColumnRenamed("address_id", "location_id")
    return _shape(a, "dim_location")


def build_dim_transaction(txn: DataFrame) -> DataFrame:
    """Transactions with both order ids, a missing one shown as 0."""
    t = current_source(txn, "txn").select(
        "transaction_id", "transaction_type",
        zero_if_null("sales_order_id").alias("sales_order_id"),
        zero_if_null("purchase_order_id").alias("purchase_order_id"),
    )
    return _shape(t, "dim_transaction")


def payment_type_codes(spark: SparkSession) -> DataFrame:
    """The fixed payment-type codes as a table (payment_type_id, payment_type_name)."""
    return spark.createDataFrame(list(PAYMENT_TYPE_CODES), "payment_type_id long, payment_type_name string")


def build_dim_payment_type(payment_type: DataFrame) -> DataFrame:
    """Payment types: id and name. ``payment_type`` may be a source table or the fixed codes."""
    if "last_updated" in payment_type.columns:
        payment_type = current_source(payment_type, "payment_type")
    return _shape(payment_type, "dim_payment_type")


def build_dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR_START,
                   end: dt.date = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Generated from a range of day offsets, so the days are spread over tasks
    instead of being exploded from one array in a single row.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.createDataFrame([], STAR_SCHEMAS["dim_date"])
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return _shape(d.select(*calendar_columns("d")), "dim_date")


def calendar_bounds_covering(facts: list[DataFrame], date_columns: dict[int, list[str]] | None = None,
                             start: dt.date = DEFAULT_CALENDAR_START,
                             end: dt.date = DEFAULT_CALENDAR_END) -> tuple[dt.date, dt.date]:
    """Widen the default calendar so that it covers every date column of the facts.

    One aggregate per fact returns two dates to the driver; the aggregates
    run as concurrent jobs.
    """
    from orderstar.plans.parallel import run_all

    def bounds(i: int, fact: DataFrame):
        cols = (date_columns or {}).get(i) or [f.name for f in fact.schema.fields
                                                if f.dataType.typeName() == "date"]
        if not cols:
            return None
        return fact.agg(F.least(*[F.min(c) for c in cols]).alias("lo"),
                        F.greatest(*[F.max(c) for c in cols]).alias("hi")).first()

    lo, hi = start, end
    for row in run_all([lambda i=i, f=f: bounds(i, f) for i, f in enumerate(facts)]):
        if row is not None and row["lo"] is not None:
            lo = min(lo, row["lo"])
        if row is not None and row["hi"] is not None:
            hi = max(hi, row["hi"])
    return lo, hi


# ------------------------------------------------------------ query entry points

def dim_staff(spark: SparkSession, root: str) -> DataFrame:
    """Current staff with their department's name and location."""
    return build_dim_staff(read_source(spark, root, "staff"), read_source(spark, root, "department"))


def dim_counterparty(spark: SparkSession, root: str) -> DataFrame:
    """Current counterparties with their legal address spread into prefixed columns."""
    return build_dim_counterparty(read_source(spark, root, "counterparty"),
                                  read_source(spark, root, "address"))


def dim_currency(spark: SparkSession, root: str) -> DataFrame:
    """Currencies named from the lookup, matched on the exact code."""
    return build_dim_currency(read_source(spark, root, "currency"), read_lookup(spark, root))


def dim_design(spark: SparkSession, root: str) -> DataFrame:
    """Current designs."""
    return build_dim_design(read_source(spark, root, "design"))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Every current address as a location."""
    return build_dim_location(read_source(spark, root, "address"))


def dim_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Current payment types and their names, used by a payment or not."""
    return build_dim_payment_type(read_source(spark, root, "payment_type"))


def dim_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions, missing order ids shown as 0."""
    return build_dim_transaction(read_source(spark, root, "txn"))
