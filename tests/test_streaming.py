"""Streams over small made-up inputs: restarts, late lines and out-of-order versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from orderstar.schemas import RUN_LOG_SCHEMA, SOURCE_SCHEMAS
from orderstar.streaming import logs, orders

T = dt.datetime


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_alarm_windows_survive_restart_and_count_late_lines(spark, scratch_dir):
    folder, result, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # Made-up error lines at seconds 59 and 60 of one minute boundary, and one arriving hours late.
    first = [(T(2023, 1, 1, 10, 0, 59), T(2023, 1, 1, 10, 1), "load", "s", "[ERROR]\tx\tr1\tLoadError: a"),
             (T(2023, 1, 1, 10, 1, 0), T(2023, 1, 1, 10, 1), "load", "s", "[ERROR]\tx\tr1\tLoadError: b")]
    late = [(T(2023, 1, 1, 10, 0, 5), T(2023, 1, 1, 13, 0), "load", "s", "[ERROR]\tx\tr2\tLoadError: c"),
            (T(2023, 1, 1, 10, 1, 0), T(2023, 1, 1, 10, 1), "load", "s", "[ERROR]\tx\tr1\tLoadError: b")]
    _arrive(spark, first, RUN_LOG_SCHEMA, folder)
    stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(folder)
    got = {(r.window_start, r.error_count) for r in logs.error_alarm_window(spark, stream, result, ckpt).collect()}
    assert got == {(T(2023, 1, 1, 10, 0), 1), (T(2023, 1, 1, 10, 1), 1)}

    _arrive(spark, late, RUN_LOG_SCHEMA, folder)
    stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(folder)
    got = {(r.window_start, r.window_end, r.error_count)
           for r in logs.error_alarm_window(spark, stream, result, ckpt).collect()}
    assert got == {(T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 1), 2), (T(2023, 1, 1, 10, 1), T(2023, 1, 1, 10, 2), 2)}


def test_late_line_merges_two_incidents(spark, scratch_dir):
    folder, result, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # Made-up error lines 40 minutes apart, then a late one in between.
    _arrive(spark, [(T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 0), "ingest", "s", "[ERROR]\tx\tr1\tIngestionError"),
                    (T(2023, 1, 1, 10, 40), T(2023, 1, 1, 10, 40), "ingest", "s", "[ERROR]\tx\tr2\tIngestionError")],
            RUN_LOG_SCHEMA, folder)
    stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(folder)
    assert logs.error_incidents(spark, stream, result, ckpt).count() == 2
    _arrive(spark, [(T(2023, 1, 1, 10, 30), T(2023, 1, 1, 12, 0), "ingest", "s", "[ERROR]\tx\tr3\tIngestionError")],
            RUN_LOG_SCHEMA, folder)
    stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(folder)
    (incident,) = logs.error_incidents(spark, stream, result, ckpt).collect()
    assert (incident.incident_start, incident.incident_end, incident.error_count, incident.runs) == \
        (T(2023, 1, 1, 10, 0), T(2023, 1, 1, 10, 40), 3, 3)


def test_order_state_keeps_newest_version_whatever_arrives_last(spark, scratch_dir):
    folder, result, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = SOURCE_SCHEMAS["sales_order"]

    def order(version: int, units: int):
        t = T(2023, 1, version)
        return (7, T(2023, 1, 1), t, 1, 1, 1, units, Decimal("1.00"), 1, "2023-01-10", "2023-01-20", 1)

    # Made-up versions of one order: the newest arrives first, an older one afterwards.
    _arrive(spark, [order(3, 30)], schema, folder)
    stream = spark.readStream.schema(schema).parquet(folder)
    orders.latest_order_state(spark, stream, result, ckpt)
    _arrive(spark, [order(2, 20), order(3, 30)], schema, folder)
    stream = spark.readStream.schema(schema).parquet(folder)
    (row,) = orders.latest_order_state(spark, stream, result, ckpt).collect()
    assert (row.last_updated, row.units_sold) == (T(2023, 1, 3), 30)


def test_daily_sales_moves_an_amended_order(spark, scratch_dir):
    folder, result, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = SOURCE_SCHEMAS["sales_order"]
    currency = spark.createDataFrame([(1, "GBP", T(2023, 1, 1), T(2023, 1, 1)), (2, "EUR", T(2023, 1, 1), T(2023, 1, 1))],
                                     SOURCE_SCHEMAS["currency"])
    # Made-up orders: order 1 is later amended to another day, currency and amount; order 2 has no price.
    first = [(1, T(2023, 1, 5), T(2023, 1, 5), 1, 1, 1, 2, Decimal("10.00"), 1, None, None, 1),
             (2, T(2023, 1, 5), T(2023, 1, 5), 1, 1, 1, 3, None, 1, None, None, 1)]
    amended = [(1, T(2023, 1, 6), T(2023, 1, 9), 1, 1, 1, 4, Decimal("10.00"), 2, None, None, 1)]
    _arrive(spark, first, schema, folder)
    stream = spark.readStream.schema(schema).parquet(folder)
    got = {(r.day, r.currency_code): (r.order_count, r.revenue)
           for r in orders.daily_sales(spark, stream, currency, result, ckpt).collect()}
    assert got == {(dt.date(2023, 1, 5), "GBP"): (2, Decimal("20.00"))}
    _arrive(spark, amended, schema, folder)
    stream = spark.readStream.schema(schema).parquet(folder)
    got = {(r.day, r.currency_code): (r.order_count, r.revenue)
           for r in orders.daily_sales(spark, stream, currency, result, ckpt).collect()}
    assert got == {(dt.date(2023, 1, 5), "GBP"): (1, None), (dt.date(2023, 1, 6), "EUR"): (1, Decimal("40.00"))}


def test_new_checkpoint_on_old_results_is_an_error(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    # A made-up error line; the second run would take its first batch for one that is stored already.
    _arrive(spark, [(T(2023, 1, 1, 10), T(2023, 1, 1, 10), "load", "s", "[ERROR]\tx\tr1\tLoadError")], RUN_LOG_SCHEMA, folder)
    stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(folder)
    assert logs.error_alarm_window(spark, stream, f"{scratch_dir}/out", f"{scratch_dir}/one").count() == 1
    with pytest.raises(StreamingQueryException, match="another stream"):
        logs.error_alarm_window(spark, stream, f"{scratch_dir}/out", f"{scratch_dir}/two")


def test_incidents_split_after_more_than_thirty_minutes(spark, scratch_dir):
    start = T(2023, 1, 1, 10)
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, microseconds=1)]
    # Made-up error lines, one of them without tab fields.
    messages = ["[ERROR]\tx\tr1\tLoadError", "LoadError", "[ERROR] LoadError"]
    _arrive(spark, [(t, t, "load", "s", m) for t, m in zip(times, messages)], RUN_LOG_SCHEMA, f"{scratch_dir}/in")
    stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(f"{scratch_dir}/in")
    got = logs.error_incidents(spark, stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").collect()
    assert sorted((r.incident_start, r.incident_end, r.error_count) for r in got) == [
        (times[0], times[1], 2), (times[2], times[2], 1)]
    assert logs.run_summary(spark, stream, f"{scratch_dir}/runs", f"{scratch_dir}/runs-ckpt").count() == 1


def test_folded_results_equal_unfolded_ones(spark, scratch_dir):
    folder, schema = f"{scratch_dir}/in", SOURCE_SCHEMAS["sales_order"]
    # Made-up error lines and order versions, arriving in three runs with a fold after each.
    for run in range(3):
        lines = [(T(2023, 1, 1, 10, run, s), T(2023, 1, 1, 11), "load", "s", f"[ERROR]\tx\tr{run}\tLoadError") for s in (0, 1)]
        _arrive(spark, [*lines, (T(2023, 1, 1, 10), T(2023, 1, 1, 10), "load", "s", "[ERROR]\tx\tr0\tLoadError")],
                RUN_LOG_SCHEMA, f"{folder}/log")
        _arrive(spark, [(i, T(2023, 1, 1), T(2023, 1, 1 + (run + i) % 3), 1, 1, 1, run, Decimal("1.00"), 1, None, None, 1)
                        for i in (1, 2)], schema, f"{folder}/orders")
        for job, kind, columns in ((logs.error_alarm_window, "log", RUN_LOG_SCHEMA), (logs.run_summary, "log", RUN_LOG_SCHEMA),
                                   (logs.late_line_report, "log", RUN_LOG_SCHEMA), (logs.error_incidents, "log", RUN_LOG_SCHEMA),
                                   (orders.latest_order_state, "orders", schema)):
            got = {}
            for fold in (True, False):
                stream, name = spark.readStream.schema(columns).parquet(f"{folder}/{kind}"), f"{job.__name__}-{fold}"
                result = job(spark, stream, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-ckpt", compact=fold)
                got[fold] = sorted(map(str, result.collect()))
            assert got[True] == got[False] and got[True]


def test_unfinished_runs_wait_for_late_lines(spark, scratch_dir):
    start, folder = T(2023, 1, 1, 10), f"{scratch_dir}/in"
    ids = [f"{i:036d}" for i in range(6)]

    def line(kind, run, seen, stage="ingest"):
        return (start, start + dt.timedelta(seconds=seen), stage, "s", f"{kind} RequestId: {ids[run]}")

    def unfinished():
        stream = spark.readStream.schema(RUN_LOG_SCHEMA).parquet(folder)
        return sorted(int(r.request_id) for r in logs.unfinished_runs(spark, stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").collect())

    # Made-up runs: 0 ends in time, 1 too late, 2 never; 3 has no start line, 4 no limit; the end of 5 arrives before its start.
    _arrive(spark, [line("START", 0, 1), line("START", 1, 1), line("START", 2, 1), line("START", 2, 1), line("END", 3, 1),
                    line("START", 4, 1, "other"), line("END", 5, 99, "transform")], RUN_LOG_SCHEMA, folder)
    assert unfinished() == [0, 1, 2]
    _arrive(spark, [line("END", 0, 60), line("END", 1, 61), line("START", 5, 200, "transform")], RUN_LOG_SCHEMA, folder)
    assert unfinished() == [1, 2]


def test_orders_meet_invoices_whichever_arrives_first(spark, scratch_dir):
    day, month = T(2023, 1, 1), dt.timedelta(days=30)

    def order(i):
        return (i, day, day, 1, 1, 1, 1, Decimal("1.00"), 1, None, None, 1)

    def matched():
        streams = [spark.readStream.schema(SOURCE_SCHEMAS[t]).parquet(f"{scratch_dir}/{t}") for t in ("sales_order", "txn")]
        rows = orders.order_invoices(spark, *streams, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").collect()
        return sorted(((r.sales_order_id, r.transaction_id) for r in rows), key=str)

    # Made-up: the invoice of order 2 is there before the order; that of order 3 is a moment too late.
    _arrive(spark, [order(1), order(3)], SOURCE_SCHEMAS["sales_order"], f"{scratch_dir}/sales_order")
    _arrive(spark, [(20, "SALE", 2, None, day + month, day), (30, "SALE", 3, None, day + month + dt.timedelta(microseconds=1), day),
                    (40, "PURCHASE", None, 1, day, day)], SOURCE_SCHEMAS["txn"], f"{scratch_dir}/txn")
    assert matched() == [(1, None), (3, None)]
    # Order 2 arrives, order 1 gets two invoices, and one of them is moved to order 3 afterwards.
    _arrive(spark, [order(2), order(1)], SOURCE_SCHEMAS["sales_order"], f"{scratch_dir}/sales_order")
    _arrive(spark, [(10, "SALE", 1, None, day, day), (11, "SALE", 3, None, day, day + month), (11, "SALE", 1, None, day, day)],
            SOURCE_SCHEMAS["txn"], f"{scratch_dir}/txn")
    assert matched() == [(1, 10), (2, 20), (3, 11)]
