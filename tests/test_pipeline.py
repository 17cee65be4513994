"""Ingest, transform and load over a small, fully consistent order database.

All rows here are made up for the test. They include the awkward values the
pipeline must carry unchanged: leading zeros in postal codes, accents, null
optional fields, whole-second timestamps, repeated rows and amended rows.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.operators import quality
from orderstar.operators.facts import build_fact_sales_order, numbered_source
from orderstar.operators.quality import SourceSchemaError
from orderstar.plans import jobs
from orderstar.schemas import EXTRACT_TABLES, LOOKUP_SCHEMA, SOURCE_SCHEMAS, STAR_TABLES, WAREHOUSE_SOURCES
from orderstar.session import stored
from orderstar.sources import snapshots, stars
from orderstar.sources.commits import committed_ids
from orderstar.sources.jdbc import ParquetFolderSource
from orderstar.sources.warehouse import FileWarehouse
from orderstar.streaming import triggers
from orderstar.streaming.sinks import ChangeLog

T = dt.datetime


def made_up_tables():
    t0, t1 = T(2022, 11, 3, 14, 20, 52), T(2022, 12, 1, 9, 0, 0, 250000)
    return {
        "address": [
            (1, "1 Main St", None, None, "Zürich", "00123", "Switzerland", "+41 1", t0, t0),
            (2, "2 Rue", "Flat 2", "Centre", "Paris", "75001", " france ", "+33 2", t0, t0),
            (2, "2 Rue", "Flat 2", "Centre", "Paris", "75001", " france ", "+33 2", t0, t0),
            (3, "3 Old Rd", None, "Nord", "Lille", "59000", "France", "+33 3", t0, t0),
            (3, "3 New Rd", None, "Nord", "Lille", "59000", "France", "+33 3", t0, t1),
        ],
        "counterparty": [
            (1, "Ångström AB", 1, "Ann", "Bo", t0, t0),
            (2, "Dupont SA", 3, None, "Cé", t0, t0),
        ],
        "currency": [(1, "GBP", t0, t0), (2, "EUR", t0, t0)],
        "department": [(1, "Sales", "Leeds", "M. One", t0, t0)],
        "staff": [(1, "Zoë", "Smith", 1, "zoe@example.com", t0, t0), (2, "Al", "Jones", 1, "al@example.com", t0, t0)],
        "design": [(1, t0, "Wooden cat", "/designs", "cat.json", t0), (2, t0, "Glass owl", "/designs", "owl.json", t0)],
        "sales_order": [
            (10, t0, t0, 1, 1, 1, 5, Decimal("2.43"), 1, "2022-11-10", "2022-11-30", 1),
            (11, t0, t0, 2, 2, 2, 3, Decimal("10.00"), 2, "2022-12-01", "2022-12-05", 3),
            (11, t0, t1, 2, 2, 2, 4, Decimal("10.00"), 2, "2022-12-01", "2022-12-05", 3),
        ],
        "purchase_order": [
            (20, t0, t0, 1, 2, "AB12345", 7, Decimal("1.50"), 1, "2022-11-20", "2022-12-20", 2),
            (21, t1, t1, 2, 1, "00X9", 1, Decimal("99.99"), 2, "2022-12-10", "2023-01-10", 1),
        ],
        "txn": [(30, "SALE", 10, None, t0, t0), (31, "PURCHASE", None, 20, t0, t0)],
        "payment": [
            (40, t0, t0, 30, 1, Decimal("12.15"), 1, 1, False, "2022-11-30", 11111111, 22222222),
            (40, t0, t1, 30, 1, Decimal("12.15"), 1, 1, True, "2022-11-30", 11111111, 22222222),
            (41, t1, t1, 31, 2, Decimal("10.50"), 1, 3, True, "2022-12-20", 11111111, 33333333),
        ],
    }


@pytest.fixture()
def landed(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    for name, rows in made_up_tables().items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("GBP", "British Pound"), ("EUR", "Euro")], LOOKUP_SCHEMA) \
        .write.parquet(f"{root}/currency_lookup.parquet")
    return root


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_pipeline_loads_and_is_repeatable(spark, scratch_dir, landed):
    raw, processed = f"{scratch_dir}/raw", f"{scratch_dir}/processed"
    warehouse = FileWarehouse(spark, f"{scratch_dir}/warehouse")
    source = ParquetFolderSource(spark, landed, EXTRACT_TABLES)
    counts = dict(bag(jobs.ingest(spark, source, raw)))
    assert counts["address"] == 5 and counts["sales_order"] == 3

    lookup = spark.read.parquet(f"{landed}/currency_lookup.parquet")
    built = dict(bag(jobs.transform(spark, raw, lookup, processed)))
    assert built["fact_sales_order"] == 2 and built["dim_location"] == 3 and built["dim_payment_type"] == 4

    first = {r.table_name: r for r in jobs.load(spark, processed, warehouse).collect()}
    assert {r.status for r in first.values()} == {"loaded"}
    assert first["fact_payment"].rows_after == 2 and first["fact_payment"].rows_before == 0

    fact = warehouse.read("fact_sales_order")
    expected = build_fact_sales_order(source.read("sales_order")).drop("sales_record_id")
    assert bag(fact) == bag(expected)
    loc = {r.location_id: r for r in warehouse.read("dim_location").collect()}
    assert loc[1].postal_code == "00123" and loc[1].city == "Zürich" and loc[1].district is None
    assert loc[3].address_line_1 == "3 New Rd"

    second = {r.table_name: r for r in jobs.load(spark, processed, warehouse).collect()}
    assert all(second[t].rows_after == first[t].rows_after for t in STAR_TABLES)
    assert bag(warehouse.read("fact_sales_order")) == bag(fact)


def with_payment_types(spark, landed, types):
    t0 = T(2022, 11, 3)
    spark.createDataFrame([(i, name, t0, t0) for i, name in types], SOURCE_SCHEMAS["payment_type"]) \
        .write.parquet(f"{landed}/payment_type.parquet")
    return ParquetFolderSource(spark, landed, WAREHOUSE_SOURCES)


def test_payment_types_come_from_the_source(spark, scratch_dir, landed):
    # Made-up types: one renamed, one new.
    types = [(1, "RECEIPT FROM SALE"), (3, "PURCHASE_PAYMENT"), (9, "VOUCHER")]
    raw, processed = f"{scratch_dir}/raw", f"{scratch_dir}/processed"
    jobs.ingest(spark, with_payment_types(spark, landed, types), raw)
    lookup = spark.read.parquet(f"{landed}/currency_lookup.parquet")
    assert dict(bag(jobs.transform(spark, raw, lookup, processed)))["dim_payment_type"] == 3
    assert bag(stars.read_star_table(spark, processed, "dim_payment_type")) == types
    assert jobs.ingest_job(spark, landed).count() == 10
    assert dict(bag(jobs.transform_job(spark, landed)))["dim_payment_type"] == 3


def test_missing_payment_type_column_stops_the_transform(spark, scratch_dir, landed):
    with_payment_types(spark, landed, [(1, "SALES_RECEIPT")])

    class NamelessSource(ParquetFolderSource):
        def read(self, table):
            df = super().read(table)
            return df.drop("payment_type_name") if table == "payment_type" else df

    raw, processed = f"{scratch_dir}/raw", f"{scratch_dir}/processed"
    jobs.ingest(spark, NamelessSource(spark, landed, WAREHOUSE_SOURCES), raw)
    with pytest.raises(SourceSchemaError):
        jobs.transform(spark, raw, spark.read.parquet(f"{landed}/currency_lookup.parquet"), processed)
    assert committed_ids(spark, processed) == []


def test_replayed_loads_keep_their_status(spark, scratch_dir, landed, monkeypatch):
    raw, processed = f"{scratch_dir}/raw", f"{scratch_dir}/processed"
    lookup = spark.read.parquet(f"{landed}/currency_lookup.parquet")
    source, ids = ParquetFolderSource(spark, landed, EXTRACT_TABLES), ["20230101T000000000Z", "20230201T000000000Z"]
    for i in ids:
        jobs.ingest(spark, source, raw, snapshot_id=i)
        jobs.transform(spark, raw, lookup, processed, snapshot_id=i)
    warehouse = FileWarehouse(spark, f"{scratch_dir}/warehouse")
    run = lambda: triggers.stream_load(spark, processed, warehouse, f"{scratch_dir}/result", f"{scratch_dir}/checkpoint")

    def stopped(self, rows, batch_id):
        raise RuntimeError("stopped before the batch commits")

    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(ChangeLog, "append", stopped)
        run()
    versions = {t: warehouse.current_version(t) for t in STAR_TABLES}
    assert bag(run()) == [(i, "loaded") for i in ids]
    assert {t: warehouse.current_version(t) for t in STAR_TABLES} == versions


def test_failed_checks_leave_the_warehouse_untouched(spark, scratch_dir, landed):
    raw, processed = f"{scratch_dir}/raw", f"{scratch_dir}/processed"
    warehouse = FileWarehouse(spark, f"{scratch_dir}/warehouse")
    source = ParquetFolderSource(spark, landed, EXTRACT_TABLES)
    lookup = spark.read.parquet(f"{landed}/currency_lookup.parquet")
    jobs.ingest(spark, source, raw, snapshot_id="20230101T000000000Z")
    jobs.transform(spark, raw, lookup, processed)
    jobs.load(spark, processed, warehouse)
    versions = {t: warehouse.current_version(t) for t in STAR_TABLES}

    # A made-up order of a design that does not exist.
    orphan = spark.createDataFrame(
        [(99, T(2022, 11, 5), T(2022, 11, 5), 777, 1, 1, 1, Decimal("1.00"), 1, "2022-11-06", "2022-11-07", 1)],
        SOURCE_SCHEMAS["sales_order"])
    snapshot = "20230201T000000000Z"
    for t in EXTRACT_TABLES:
        df = source.read(t).unionByName(orphan) if t == "sales_order" else source.read(t)
        snapshots.write_table(df, raw, t, snapshot)
    snapshots.commit_snapshot(spark, raw, snapshot, EXTRACT_TABLES)
    jobs.transform(spark, raw, lookup, processed)
    result = jobs.load(spark, processed, warehouse).collect()
    assert {r.status for r in result} == {"rejected"}
    assert {t: warehouse.current_version(t) for t in STAR_TABLES} == versions


def test_uncommitted_snapshot_is_ignored(spark, scratch_dir, landed):
    raw = f"{scratch_dir}/raw"
    source = ParquetFolderSource(spark, landed, EXTRACT_TABLES)
    jobs.ingest(spark, source, raw, snapshot_id="20230101T000000000Z")
    # A newer snapshot whose run stopped before its marker.
    snapshots.write_table(source.read("txn").limit(1), raw, "txn", "20230301T000000000Z")
    assert snapshots.latest_snapshot_id(spark, raw) == "20230101T000000000Z"
    assert snapshots.read_latest(spark, raw, "txn", SOURCE_SCHEMAS["txn"]).count() == 2
    assert committed_ids(spark, raw) == ["20230101T000000000Z"]


def test_snapshot_round_trip_is_exact(spark, scratch_dir, landed):
    raw = f"{scratch_dir}/raw"
    source = ParquetFolderSource(spark, landed, EXTRACT_TABLES)
    jobs.ingest(spark, source, raw, snapshot_id="20230101T000000000Z")
    for t in EXTRACT_TABLES:
        back = snapshots.read_latest(spark, raw, t, SOURCE_SCHEMAS[t])
        assert bag(back) == bag(source.read(t)), t


def test_failed_write_leaves_previous_version(spark, scratch_dir):
    warehouse = FileWarehouse(spark, f"{scratch_dir}/warehouse")
    good = spark.createDataFrame([(1, "a")], "location_id long, city string")
    warehouse.replace("places", good, "20230101T000000000Z")
    bad = good.withColumn("city", F.when(F.raise_error(F.lit("boom")).isNull(), F.col("city")))
    with pytest.raises(Exception):
        warehouse.replace("places", bad, "20230201T000000000Z")
    assert bag(warehouse.read("places")) == [(1, "a")]


def test_star_set_reader_uses_latest_marker(spark, scratch_dir):
    root = f"{scratch_dir}/processed"
    older = spark.createDataFrame([(1, "x", "y", "d", "l", "e")], stars.STAR_SCHEMAS["dim_staff"])
    stars.write_star_table(older, root, "a", "dim_staff")
    stars.commit_star_set(spark, root, "a", ["dim_staff"], "s1")
    stars.write_star_table(older.withColumn("staff_id", F.lit(2).cast("long")), root, "b", "dim_staff")
    assert [r.staff_id for r in stars.read_star_table(spark, root, "dim_staff").collect()] == [1]
    with pytest.raises(stars.StarSetNotFound):
        stars.read_star_table(spark, root, "dim_design")


def test_schema_problem_stops_the_transform(spark, scratch_dir, landed):
    raw, processed = f"{scratch_dir}/raw", f"{scratch_dir}/processed"

    class RetypedSource(ParquetFolderSource):
        def read(self, table):
            df = super().read(table)
            return df.withColumn("paid", F.col("paid").cast("string")) if table == "payment" else df

    jobs.ingest(spark, RetypedSource(spark, landed, EXTRACT_TABLES), raw)
    lookup = spark.read.parquet(f"{landed}/currency_lookup.parquet")
    with pytest.raises(SourceSchemaError):
        jobs.transform(spark, raw, lookup, processed)
    assert committed_ids(spark, processed) == []


def test_stored_fact_rows_serve_facts_and_date_report(spark, scratch_dir, landed):
    # Made-up damage: a current row and a replaced one with bad dates, and a row that lost its id.
    orders = made_up_tables()["sales_order"]
    bad = [(*r[:9], "2022-02-30", *r[10:]) for r in orders]
    raw = {"sales_order": [bad[0], bad[1], orders[2], (None, *bad[0][1:])], "purchase_order": [], "payment": []}
    raw = {t: spark.createDataFrame(rows, SOURCE_SCHEMAS[t]) for t, rows in raw.items()}
    once = {t: stored(numbered_source(df, t), t) for t, df in raw.items()}
    report = quality.invalid_dates(*once.values(), current=True)
    assert "Exchange" not in report._jdf.queryExecution().toString()
    assert sorted(map(str, report.collect())) == sorted(map(str, quality.invalid_dates(*raw.values()).collect()))
    assert report.count() == 2
    assert bag(build_fact_sales_order(once["sales_order"])) == bag(build_fact_sales_order(raw["sales_order"]))
