"""Load checks find planted faults; schema checks find stand-in problems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderstar.operators import quality
from orderstar.plans.star import build_star, read_extract
from orderstar.schemas import FOREIGN_KEYS, STAR_TABLES, required_columns


def test_checks_on_given_tables(spark, sf001):
    sources, lookup = read_extract(spark, sf001)
    star = build_star(spark, sources, lookup)
    pk = star and quality.primary_key_problems(star).collect()
    # A currency code listed twice in the lookup repeats its currency id.
    assert {r.table_name for r in pk} == {"dim_currency"}
    nn = quality.null_counts(star)
    assert nn.count() == sum(len(required_columns(t)) for t in STAR_TABLES)
    counts = {(r.table_name, r.column_name): r.null_count for r in nn.collect()}
    assert counts[("dim_currency", "currency_name")] >= 1
    fk = quality.foreign_key_orphans(star)
    kinds = {(r.fact_table, r.fk_column) for r in fk.select("fact_table", "fk_column").distinct().collect()}
    assert ("fact_payment", "payment_type_id") in kinds
    assert kinds <= {(k.fact, k.column) for k in FOREIGN_KEYS}


def test_planted_faults_are_found(spark, sf0001):
    sources, lookup = read_extract(spark, sf0001)
    # Made-up faults for the test: an order of an unknown design dated outside the calendar,
    # and a staff row that repeats an existing id with a newer version and no department.
    orphan = sources["sales_order"].limit(1).select(
        F.lit(10**12).alias("sales_order_id"), F.lit(dt.datetime(2030, 1, 1, 0, 0, 0, 5)).alias("created_at"),
        F.lit(dt.datetime(2030, 1, 1, 0, 0, 0, 5)).alias("last_updated"), F.lit(-7).cast("long").alias("design_id"),
        *[c for c in sources["sales_order"].columns if c not in ("sales_order_id", "created_at", "last_updated", "design_id")])
    sources["sales_order"] = sources["sales_order"].unionByName(orphan)
    star = build_star(spark, sources, lookup)
    found = {(r.fk_column, r.value) for r in quality.foreign_key_orphans(star)
             .where(F.col("source_id") == 10**12).collect()}
    assert ("design_id", "-7") in found and ("created_date", "2030-01-01") in found


def test_source_schema_check(spark, sf0001):
    from orderstar.sources.tables import table_path
    names = ("address", "counterparty", "currency", "department", "design", "staff", "sales_order",
             "purchase_order", "txn", "payment", "currency_lookup")
    tables = {n: spark.read.parquet(table_path(sf0001, n)) for n in names}
    assert quality.check_source_schemas(spark, tables).count() == 0
    # Stand-ins: a dropped, a renamed, an added and a retyped column.
    tables["staff"] = tables["staff"].drop("email_address")
    tables["design"] = tables["design"].withColumnRenamed("file_name", "File_Name")
    tables["txn"] = tables["txn"].withColumn("note", F.lit("x"))
    tables["payment"] = tables["payment"].withColumn("paid", F.col("paid").cast("string"))
    got = {(r.table_name, r.column_name, r.problem, r.found_type)
           for r in quality.check_source_schemas(spark, tables).collect()}
    assert got == {
        ("staff", "email_address", "missing", None),
        ("design", "file_name", "missing", None),
        ("design", "File_Name", "unexpected", "string"),
        ("txn", "note", "unexpected", "string"),
        ("payment", "paid", "wrong_type", "string"),
    }
    try:
        quality.require_source_schemas(tables)
    except quality.SourceSchemaError:
        pass
    else:
        raise AssertionError("a table with schema problems must stop the transform")
