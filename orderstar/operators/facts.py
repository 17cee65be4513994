"""The three facts: sales orders, purchase orders and payments.

One fact row per current source row, numbered 1..N by source id, with each
timestamp split into a date and a time-of-day text and agreed dates parsed
strictly (invalid text becomes null; `orderstar.operators.quality` lists it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.columns import date_part_of, pad_whole_second, parse_iso_date, time_part_of
from orderstar.operators.current import current_source
from orderstar.operators.record_id import current_with_record_id
from orderstar.schemas import SOURCE_KEYS, STAR_SCHEMAS
from orderstar.sources.tables import read_source

# Record id column that each fact source is numbered by.
RECORD_IDS = {"sales_order": "sales_record_id", "purchase_order": "purchase_record_id", "payment": "payment_record_id"}


def _split(ts: Column, prefix: str) -> list[Column]:
    return [date_part_of(ts).alias(f"{prefix}_date"), time_part_of(ts).alias(f"{prefix}_time")]


def _shape(df: DataFrame, table: str) -> DataFrame:
    fields = [f for f in STAR_SCHEMAS[table].fields if f.name in df.columns]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in fields])


def numbered_source(raw: DataFrame, table: str, key_stats: tuple[int, int, int] | None = None) -> DataFrame:
    """Current rows of a fact source with the record id that its fact will have.

    Stored once, they serve the fact and the report of invalid dates. The newest
    row without an id stays for that report. Bank account numbers are left out.
    """
    return current_with_record_id(raw.drop("company_ac_number", "counterparty_ac_number"), SOURCE_KEYS[table],
                                  RECORD_IDS[table], key_stats=key_stats, keep_without_id=True)


def _current_numbered(raw: DataFrame, table: str, key: str, out: str, numbered: bool,
                      key_stats: tuple[int, int, int] | None = None, current: bool = False) -> DataFrame:
    """Current rows of a fact source, numbered by id unless ``numbered`` is false.

    ``current`` says that ``raw`` holds nothing else, which saves a shuffle of unnumbered rows. Rows
    of `numbered_source` keep their numbers.
    """
    if numbered and out in raw.columns:
        return raw.where(F.col(out).isNotNull())
    if not numbered:
        return (raw if current else current_source(raw, table)).withColumn(out, F.lit(None).cast("long"))
    return current_with_record_id(raw, key, out, key_stats=key_stats)


def _finish(df: DataFrame, table: str, out: str, numbered: bool) -> DataFrame:
    shaped = _shape(df, table)
    return shaped if numbered else shaped.drop(out)


def sales_fact_columns(pad: bool = True) -> list[Column]:
    """Fact columns of a current sales order row, without the record id.

    Only ``last_updated`` is padded to a fraction; ``created_at`` never moves.
    """
    updated = pad_whole_second("last_updated") if pad else F.col("last_updated")
    return [
        F.col("sales_order_id"),
        *_split(F.col("created_at"), "created"),
        *_split(updated, "last_updated"),
        F.col("staff_id").alias("sales_staff_id"),
        "counterparty_id", "units_sold", "unit_price", "currency_id", "design_id",
        parse_iso_date("agreed_payment_date").alias("agreed_payment_date"),
        parse_iso_date("agreed_delivery_date").alias("agreed_delivery_date"),
        "agreed_delivery_location_id",
    ]


def build_fact_sales_order(sales_order: DataFrame, pad: bool = True, numbered: bool = True,
                           key_stats: tuple[int, int, int] | None = None, current: bool = False) -> DataFrame:
    """One row per current sales order; ``numbered=False`` leaves out the record id.

    ``key_stats`` (least id, greatest id, rows), when known, sizes the
    record-id ranges without a pass over the table.
    """
    rows = _current_numbered(sales_order, "sales_order", "sales_order_id", "sales_record_id", numbered, key_stats,
                             current)
    return _finish(rows.select("sales_record_id", *sales_fact_columns(pad)), "fact_sales_order",
                   "sales_record_id", numbered)


def build_fact_purchase_order(purchase_order: DataFrame, pad: bool = True, numbered: bool = True,
                              key_stats: tuple[int, int, int] | None = None, current: bool = False) -> DataFrame:
    """Both purchase timestamps are padded to a fraction before the split."""
    rows = _current_numbered(purchase_order, "purchase_order", "purchase_order_id", "purchase_record_id", numbered,
                             key_stats, current)
    created = pad_whole_second("created_at") if pad else F.col("created_at")
    updated = pad_whole_second("last_updated") if pad else F.col("last_updated")
    out = rows.select(
        "purchase_record_id", "purchase_order_id",
        *_split(created, "created"), *_split(updated, "last_updated"),
        "staff_id", "counterparty_id", "item_code", "item_quantity", "item_unit_price",
        "currency_id",
        parse_iso_date("agreed_delivery_date").alias("agreed_delivery_date"),
        parse_iso_date("agreed_payment_date").alias("agreed_payment_date"),
        "agreed_delivery_location_id",
    )
    return _finish(out, "fact_purchase_order", "purchase_record_id", numbered)


def build_fact_payment(payment: DataFrame, numbered: bool = True,
                       key_stats: tuple[int, int, int] | None = None, current: bool = False) -> DataFrame:
    """Payments with unpadded timestamps; bank account numbers are left out."""
    rows = _current_numbered(payment, "payment", "payment_id", "payment_record_id", numbered, key_stats, current)
    out = rows.select(
        "payment_record_id", "payment_id",
        *_split(F.col("created_at"), "created"), *_split(F.col("last_updated"), "last_updated"),
        "transaction_id", "counterparty_id", "payment_amount", "currency_id",
        "payment_type_id", "paid",
        parse_iso_date("payment_date").alias("payment_date"),
    )
    return _finish(out, "fact_payment", "payment_record_id", numbered)


# ------------------------------------------------------------ query entry points

def fact_sales_order(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per current sales order."""
    return build_fact_sales_order(read_source(spark, root, "sales_order"))


def fact_purchase_order(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per current purchase order."""
    return build_fact_purchase_order(read_source(spark, root, "purchase_order"))


def fact_payment(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per current payment."""
    return build_fact_payment(read_source(spark, root, "payment"))


def record_id(spark: SparkSession, root: str) -> DataFrame:
    """Record numbers of the three fact sources, side by side: table, source id, number."""
    parts = []
    for table, key in (("sales_order", "sales_order_id"), ("purchase_order", "purchase_order_id"),
                       ("payment", "payment_id")):
        # Distinct ids numbered on one exchange: the id is its own version here.
        ids = read_source(spark, root, table).select(F.col(key).alias("source_id"))
        parts.append(current_with_record_id(ids, "source_id", "record_id", version="source_id").select(
            F.lit(table).alias("table_name"), "source_id", "record_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
