"""Lookup CSV, warehouse tables and JSON encoding on made-up edge cases."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from orderstar.schemas import LOOKUP_SCHEMA, STAR_SCHEMAS, STAR_TABLES
from orderstar.sources import stars
from orderstar.sources.lookup import read_lookup_csv, write_lookup_csv
from orderstar.sources.snapshots import row_json
from orderstar.sources.warehouse import FileWarehouse, warehouse_schema


def test_lookup_csv_round_trip(spark, scratch_dir):
    # Made-up names with a comma, a quote, accents, outer spaces and a repeated code.
    rows = [("GBP", "Pound, Sterling"), ("USD", 'US "Dollar"'), ("ISK", " Íslensk króna "),
            ("EUR", "Euro"), ("EUR", "Euro (old)"), ("XXX", None)]
    df = spark.createDataFrame(rows, LOOKUP_SCHEMA)
    path = f"{scratch_dir}/currencies.csv"
    write_lookup_csv(df, path)
    header = spark.read.text(path).first()["value"]
    assert header == "CurrencyCode,CurrencyName"
    assert sorted(map(tuple, read_lookup_csv(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_create_tables_is_typed_and_keeps_contents(spark, scratch_dir):
    warehouse = FileWarehouse(spark, f"{scratch_dir}/warehouse")
    staff = spark.createDataFrame([(1, "A", "B", "D", "L", "e")], STAR_SCHEMAS["dim_staff"])
    warehouse.replace("dim_staff", staff, "20230101T000000000Z")
    created = warehouse.create_tables("20230102T000000000Z")
    assert set(created) == set(STAR_TABLES) - {"dim_staff"}
    for t in created:
        df = warehouse.read(t)
        assert df.count() == 0 and df.schema == warehouse_schema(t)
    assert warehouse.count("dim_staff") == 1
    assert "sales_record_id" not in warehouse.read("fact_sales_order").columns


def test_row_json_keeps_nulls_and_text_forms(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2022, 11, 3, 14, 20, 52), Decimal("552548.62"), None, True),
         (2, dt.datetime(2022, 11, 3, 14, 20, 52, 186000), None, "2022-11-10", None)],
        "payment_id long, created_at timestamp_ntz, payment_amount decimal(18,2), payment_date string, paid boolean")
    objs = [json.loads(r[0]) for r in df.select(row_json(df)).orderBy(df.payment_id).collect()]
    assert objs[0] == {"payment_id": 1, "created_at": "2022-11-03 14:20:52.000000", "payment_amount": "552548.62",
                       "payment_date": None, "paid": True}
    assert objs[1]["created_at"] == "2022-11-03 14:20:52.186000" and objs[1]["payment_amount"] is None


def test_checked_read_catches_a_changed_file(spark, scratch_dir):
    import pytest
    from orderstar.sources.tables import SchemaMismatch, read_source
    root = f"{scratch_dir}/landing"
    good = spark.createDataFrame([(1, "GBP", dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1))],
                                 "currency_id long, currency_code string, created_at timestamp_ntz, "
                                 "last_updated timestamp_ntz")
    good.write.parquet(f"{root}/currency.parquet")
    assert read_source(spark, root, "currency").count() == 1
    assert read_source(spark, root, "currency").count() == 1
    good.drop("currency_code").write.mode("overwrite").parquet(f"{root}/currency.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, root, "currency")


def test_size_check_sees_a_changed_file(spark, scratch_dir):
    from orderstar.operators.joins import bounded_broadcast
    path = f"{scratch_dir}/lookup.parquet"
    spark.range(3).write.parquet(path)

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(spark.read.parquet(path), max_rows=10))
    assert hinted(bounded_broadcast(spark.read.parquet(path), max_rows=10))
    spark.range(50).write.mode("overwrite").parquet(path)
    assert not hinted(bounded_broadcast(spark.read.parquet(path), max_rows=10))


def test_snapshots_are_compressed_and_cut_into_short_files(spark, scratch_dir, monkeypatch):
    import glob
    import gzip
    from orderstar.sources import snapshots
    monkeypatch.setattr(snapshots, "ROWS_PER_FILE", 40)
    rows = spark.range(100).coalesce(1).selectExpr("id", "timestamp_ntz'2023-01-02 03:04:05' AS at", "cast(null AS string) AS note")
    snapshots.write_table(rows, scratch_dir, "t", "1")
    files = glob.glob(f"{snapshots.table_dir(scratch_dir, 't', '1')}/part-*")
    lines = [gzip.open(f, "rt").read().splitlines() for f in files]
    assert sorted(map(len, lines)) == [20, 40, 40]
    assert json.loads(lines[0][0]).keys() == {"id", "at", "note"}
    back = snapshots.read_table(spark, scratch_dir, "t", "1", rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_snapshot_timestamps_have_up_to_six_digits_or_fail(spark, scratch_dir):
    import pytest
    from orderstar.sources import snapshots
    schema = spark.createDataFrame([], "at timestamp_ntz").schema

    def read(text):
        # Made-up snapshot text.
        spark.createDataFrame([(json.dumps({"at": text}),)], "line string").write.mode("overwrite").text(f"{scratch_dir}/t/snapshot_id=1")
        return snapshots.read_table(spark, scratch_dir, "t", "1", schema).first()[0]

    assert read(None) is None and read("2023-01-02 03:04:05") == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert read("2023-01-02 03:04:05.12") == dt.datetime(2023, 1, 2, 3, 4, 5, 120000)
    for wrong in ("2023-01-02", "2023-02-30 00:00:00", "2023-01-02T03:04:05", "soon"):
        with pytest.raises(Exception):
            read(wrong)


def test_star_tables_are_written_with_the_smaller_codec(spark, scratch_dir):
    stars.write_star_table(spark.range(5), scratch_dir, "set", "numbers")
    files = [f for f in os.listdir(stars.star_path(scratch_dir, "set", "numbers")) if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
