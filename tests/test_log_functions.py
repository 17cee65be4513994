"""Error-line rules and alarm windows on made-up log lines."""

from __future__ import annotations

import datetime as dt

from orderstar.operators.logs import error_lines, run_summary_of
from orderstar.schemas import RUN_LOG_SCHEMA
from orderstar.streaming.logs import error_alarm_counts

T = dt.datetime


def _log(spark, rows):
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def test_error_lines_need_their_own_token_in_its_case(spark):
    # Made-up log lines.
    rows = [
        (T(2023, 1, 1, 0, 0, 59), T(2023, 1, 1, 0, 1), "load", "s", "[ERROR]\tx\tr1\tLoadError: boom"),
        (T(2023, 1, 1, 0, 1, 0), T(2023, 1, 1, 0, 1), "load", "s", "[ERROR]\tx\tr1\tLoadError: again"),
        (T(2023, 1, 1, 0, 1, 1), T(2023, 1, 1, 0, 2), "load", "s", "[WARNING]\tx\tr1\tupstream IngestionError"),
        (T(2023, 1, 1, 0, 1, 2), T(2023, 1, 1, 0, 2), "load", "s", "[ERROR]\tx\tr1\tloaderror lower case"),
        (T(2023, 1, 1, 0, 1, 3), T(2023, 1, 1, 0, 2), "ingest", "s", "Traceback\n  File x\nIngestionError: deep"),
        (T(2023, 1, 1, 0, 1, 4), T(2023, 1, 1, 0, 2), "other", "s", "LoadError"),
    ]
    log = _log(spark, rows)
    assert error_lines(log).count() == 3
    windows = sorted((r.stage, r.window_start.second, r.window_start.minute, r.error_count)
                     for r in error_alarm_counts(log).collect())
    assert windows == [("ingest", 0, 1, 1), ("load", 0, 0, 1), ("load", 0, 1, 1)]


def test_run_summary_counts_distinct_lines(spark):
    rid = "0123456789abcdef0123456789abcdef0123"
    rows = [
        (T(2023, 1, 1, 0, 0, 0), T(2023, 1, 1, 0, 0, 1), "transform", "s", f"START RequestId: {rid} Version: 1"),
        (T(2023, 1, 1, 0, 0, 5), T(2023, 1, 1, 0, 0, 6), "transform", "s", f"[ERROR]\tt\t{rid}\tTransformationError"),
        (T(2023, 1, 1, 0, 0, 5), T(2023, 1, 1, 0, 0, 6), "transform", "s", f"[ERROR]\tt\t{rid}\tTransformationError"),
        (T(2023, 1, 1, 0, 0, 9), T(2023, 1, 1, 0, 0, 9), "transform", "s",
         f"REPORT RequestId: {rid}\tDuration: 1234.50 ms\tBilled Duration: 1235 ms"),
    ]
    (r,) = run_summary_of(_log(spark, rows)).collect()
    assert (r.request_id, r.line_count, r.failed, r.duration_ms) == (rid, 3, True, 1234.5)
    assert r.started_at == T(2023, 1, 1) and r.ended_at == T(2023, 1, 1, 0, 0, 9)
