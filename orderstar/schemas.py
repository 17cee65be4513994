"""Schemas of the raw order database and of the star tables built from it.

Every reader and builder binds columns by name against these declarations,
never by position and never by inference: an inferred JSON or CSV type would
turn postal codes into integers or money into binary floats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
INT = T.IntegerType()
PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw tables

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "address": _struct(
        ("address_id", LONG), ("address_line_1", STR), ("address_line_2", STR),
        ("district", STR), ("city", STR), ("postal_code", STR), ("country", STR),
        ("phone", STR), ("created_at", TS), ("last_updated", TS),
    ),
    "counterparty": _struct(
        ("counterparty_id", LONG), ("counterparty_legal_name", STR),
        ("legal_address_id", LONG), ("commercial_contact", STR),
        ("delivery_contact", STR), ("created_at", TS), ("last_updated", TS),
    ),
    "currency": _struct(
        ("currency_id", LONG), ("currency_code", STR), ("created_at", TS),
        ("last_updated", TS),
    ),
    "department": _struct(
        ("department_id", LONG), ("department_name", STR), ("location", STR),
        ("manager", STR), ("created_at", TS), ("last_updated", TS),
    ),
    "staff": _struct(
        ("staff_id", LONG), ("first_name", STR), ("last_name", STR),
        ("department_id", LONG), ("email_address", STR), ("created_at", TS),
        ("last_updated", TS),
    ),
    "design": _struct(
        ("design_id", LONG), ("created_at", TS), ("design_name", STR),
        ("file_location", STR), ("file_name", STR), ("last_updated", TS),
    ),
    "sales_order": _struct(
        ("sales_order_id", LONG), ("created_at", TS), ("last_updated", TS),
        ("design_id", LONG), ("staff_id", LONG), ("counterparty_id", LONG),
        ("units_sold", LONG), ("unit_price", PRICE), ("currency_id", LONG),
        ("agreed_delivery_date", STR), ("agreed_payment_date", STR),
        ("agreed_delivery_location_id", LONG),
    ),
    "purchase_order": _struct(
        ("purchase_order_id", LONG), ("created_at", TS), ("last_updated", TS),
        ("staff_id", LONG), ("counterparty_id", LONG), ("item_code", STR),
        ("item_quantity", LONG), ("item_unit_price", MONEY), ("currency_id", LONG),
        ("agreed_delivery_date", STR), ("agreed_payment_date", STR),
        ("agreed_delivery_location_id", LONG),
    ),
    "txn": _struct(
        ("transaction_id", LONG), ("transaction_type", STR),
        ("sales_order_id", LONG), ("purchase_order_id", LONG),
        ("created_at", TS), ("last_updated", TS),
    ),
    "payment": _struct(
        ("payment_id", LONG), ("created_at", TS), ("last_updated", TS),
        ("transaction_id", LONG), ("counterparty_id", LONG),
        ("payment_amount", MONEY), ("currency_id", LONG), ("payment_type_id", LONG),
        ("paid", BOOL), ("payment_date", STR), ("company_ac_number", LONG),
        ("counterparty_ac_number", LONG),
    ),
    "payment_type": _struct(
        ("payment_type_id", LONG), ("payment_type_name", STR),
        ("created_at", TS), ("last_updated", TS),
    ),
}

# The currency-name lookup is a hand-kept CSV, not a database table.
LOOKUP_SCHEMA = _struct(("currency_code", STR), ("currency_name", STR))
# Header names of the lookup CSV file.
LOOKUP_CSV_HEADER = ("CurrencyCode", "CurrencyName")

# The ten tables an extract copies from the order database, in extract order.
EXTRACT_TABLES = (
    "address", "counterparty", "currency", "department", "design", "staff",
    "sales_order", "purchase_order", "txn", "payment",
)

# What the warehouse is built from: the extract and the payment types' names.
WAREHOUSE_SOURCES = (*EXTRACT_TABLES, "payment_type")

# Source id column of every raw table: its first column.
SOURCE_KEYS = {name: schema.fieldNames()[0] for name, schema in SOURCE_SCHEMAS.items()}

# Payment type codes of the order database (id, name). The source keeps them
# as fixed codes; ids outside this list carry no meaning.
PAYMENT_TYPE_CODES = (
    (1, "SALES_RECEIPT"),
    (2, "SALES_REFUND"),
    (3, "PURCHASE_PAYMENT"),
    (4, "PURCHASE_REFUND"),
)

# Per stage of the pipeline, the token that marks one of its error lines.
STAGE_ERROR_TOKENS = {
    "ingest": "IngestionError",
    "transform": "TransformationError",
    "load": "LoadError",
}

# Per stage, the seconds within which a run's end must have reached the run log.
STAGE_TIME_LIMITS = {"ingest": 60, "transform": 120, "load": 900}

RUN_LOG_SCHEMA = _struct(
    ("ts", TS), ("ingested_at", TS), ("stage", STR), ("log_stream", STR), ("message", STR),
)

# ---------------------------------------------------------------- star tables

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_counterparty": _struct(
        ("counterparty_id", LONG), ("counterparty_legal_name", STR),
        ("counterparty_legal_address_line_1", STR),
        ("counterparty_legal_address_line_2", STR),
        ("counterparty_legal_district", STR), ("counterparty_legal_city", STR),
        ("counterparty_legal_postal_code", STR), ("counterparty_legal_country", STR),
        ("counterparty_legal_phone_number", STR),
    ),
    "dim_currency": _struct(
        ("currency_id", LONG), ("currency_code", STR), ("currency_name", STR),
    ),
    "dim_date": _struct(
        ("date_id", DATE), ("year", INT), ("month", INT), ("day", INT),
        ("day_of_week", INT), ("day_name", STR), ("month_name", STR), ("quarter", INT),
    ),
    "dim_design": _struct(
        ("design_id", LONG), ("design_name", STR), ("file_location", STR), ("file_name", STR),
    ),
    "dim_location": _struct(
        ("location_id", LONG), ("address_line_1", STR), ("address_line_2", STR),
        ("district", STR), ("city", STR), ("postal_code", STR), ("country", STR),
        ("phone", STR),
    ),
    "dim_payment_type": _struct(("payment_type_id", LONG), ("payment_type_name", STR)),
    "dim_staff": _struct(
        ("staff_id", LONG), ("first_name", STR), ("last_name", STR),
        ("department_name", STR), ("location", STR), ("email_address", STR),
    ),
    "dim_transaction": _struct(
        ("transaction_id", LONG), ("transaction_type", STR),
        ("sales_order_id", LONG), ("purchase_order_id", LONG),
    ),
    "fact_sales_order": _struct(
        ("sales_record_id", LONG), ("sales_order_id", LONG),
        ("created_date", DATE), ("created_time", STR),
        ("last_updated_date", DATE), ("last_updated_time", STR),
        ("sales_staff_id", LONG), ("counterparty_id", LONG), ("units_sold", LONG),
        ("unit_price", PRICE), ("currency_id", LONG), ("design_id", LONG),
        ("agreed_payment_date", DATE), ("agreed_delivery_date", DATE),
        ("agreed_delivery_location_id", LONG),
    ),
    "fact_purchase_order": _struct(
        ("purchase_record_id", LONG), ("purchase_order_id", LONG),
        ("created_date", DATE), ("created_time", STR),
        ("last_updated_date", DATE), ("last_updated_time", STR),
        ("staff_id", LONG), ("counterparty_id", LONG), ("item_code", STR),
        ("item_quantity", LONG), ("item_unit_price", MONEY), ("currency_id", LONG),
        ("agreed_delivery_date", DATE), ("agreed_payment_date", DATE),
        ("agreed_delivery_location_id", LONG),
    ),
    "fact_payment": _struct(
        ("payment_record_id", LONG), ("payment_id", LONG),
        ("created_date", DATE), ("created_time", STR),
        ("last_updated_date", DATE), ("last_updated_time", STR),
        ("transaction_id", LONG), ("counterparty_id", LONG),
        ("payment_amount", MONEY), ("currency_id", LONG), ("payment_type_id", LONG),
        ("paid", BOOL), ("payment_date", DATE),
    ),
}

DIMENSIONS = (
    "dim_counterparty", "dim_currency", "dim_date", "dim_design", "dim_location",
    "dim_payment_type", "dim_staff", "dim_transaction",
)
FACTS = ("fact_sales_order", "fact_purchase_order", "fact_payment")
STAR_TABLES = DIMENSIONS + FACTS

# Primary key of every star table: its first column.
STAR_KEYS = {name: schema.fieldNames()[0] for name, schema in STAR_SCHEMAS.items()}

# Columns a warehouse may leave empty; every other star column is required.
NULLABLE_STAR_COLUMNS = {
    ("dim_location", "address_line_2"),
    ("dim_location", "district"),
    ("dim_counterparty", "counterparty_legal_address_line_2"),
    ("dim_counterparty", "counterparty_legal_district"),
    ("dim_transaction", "sales_order_id"),
    ("dim_transaction", "purchase_order_id"),
    ("fact_purchase_order", "purchase_order_id"),
}


def required_columns(table: str) -> list[str]:
    return [c for c in STAR_SCHEMAS[table].fieldNames() if (table, c) not in NULLABLE_STAR_COLUMNS]


@dataclass(frozen=True)
class ForeignKey:
    fact: str
    column: str
    dimension: str
    dimension_key: str
    fact_id: str


def _fks() -> tuple[ForeignKey, ...]:
    ids = {"fact_sales_order": "sales_order_id", "fact_purchase_order": "purchase_order_id",
           "fact_payment": "payment_id"}
    out = []
    date_cols = {
        "fact_sales_order": ("created_date", "last_updated_date", "agreed_payment_date",
                             "agreed_delivery_date"),
        "fact_purchase_order": ("created_date", "last_updated_date", "agreed_payment_date",
                                "agreed_delivery_date"),
        "fact_payment": ("created_date", "last_updated_date", "payment_date"),
    }
    for fact in FACTS:
        for c in date_cols[fact]:
            out.append(ForeignKey(fact, c, "dim_date", "date_id", ids[fact]))
        out.append(ForeignKey(fact, "counterparty_id", "dim_counterparty", "counterparty_id", ids[fact]))
        out.append(ForeignKey(fact, "currency_id", "dim_currency", "currency_id", ids[fact]))
    out += [
        ForeignKey("fact_sales_order", "sales_staff_id", "dim_staff", "staff_id", "sales_order_id"),
        ForeignKey("fact_purchase_order", "staff_id", "dim_staff", "staff_id", "purchase_order_id"),
        ForeignKey("fact_sales_order", "agreed_delivery_location_id", "dim_location", "location_id",
                   "sales_order_id"),
        ForeignKey("fact_purchase_order", "agreed_delivery_location_id", "dim_location",
                   "location_id", "purchase_order_id"),
        ForeignKey("fact_sales_order", "design_id", "dim_design", "design_id", "sales_order_id"),
        ForeignKey("fact_payment", "transaction_id", "dim_transaction", "transaction_id", "payment_id"),
        ForeignKey("fact_payment", "payment_type_id", "dim_payment_type", "payment_type_id",
                   "payment_id"),
    ]
    return tuple(out)


# The warehouse's 24 declared foreign keys.
FOREIGN_KEYS = _fks()


def ddl(schema: T.StructType) -> str:
    """Spark SQL DDL text of a schema, for readers that take a string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
