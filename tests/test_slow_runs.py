"""Slow runs found against the median of the day before, over made-up report lines."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from orderstar.operators.slow_runs import run_duration_outliers_of
from orderstar.schemas import RUN_LOG_SCHEMA

MIDNIGHT = dt.datetime(2023, 1, 2)


def line(run, at, ms, stage="load"):
    text = f"REPORT RequestId: {run:036d}\tDuration: {ms} ms\tBilled Duration: 1.00 ms" if ms else f"REPORT RequestId: {run:036d}"
    return (at, at, stage, "s", text)


def outliers(spark, lines):
    found = run_duration_outliers_of(spark.createDataFrame(lines, RUN_LOG_SCHEMA)).collect()
    return {(r.stage, int(r.request_id)): (r.reported_at, r.duration_ms, r.recent_median_ms) for r in found}


def test_exactly_one_day_counts_and_midnight_changes_nothing(spark):
    late = MIDNIGHT + dt.timedelta(minutes=10)
    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    lines = [
        line(1, late - day, "10.00"), line(2, late - day - tick, "900.00"),  # the second is too old for run 4
        line(3, MIDNIGHT - tick, "20.00"), line(4, late, "15.01"), line(5, late, "15.00"), line(6, late, None),
        line(7, late, "99.00", stage="ingest"),  # nothing to compare it with
        line(3, MIDNIGHT - tick, "19.00"), line(3, MIDNIGHT - 2 * tick, "500.00"),  # earlier or shorter reports of run 3
    ]
    assert outliers(spark, lines) == {("load", 3): (MIDNIGHT - tick, D("20.00"), D("10.00")),
                                      ("load", 4): (late, D("15.01"), D("10.00"))}


def test_equals_comparing_each_run_with_all_others(spark):
    draw = random.Random(5)
    runs = [(i, MIDNIGHT + dt.timedelta(minutes=draw.randrange(4000)), D(draw.choice([0, 5, 100, 101, 180, 400])) / 100)
            for i in range(400)]
    want = {}
    for run, at, ms in runs:
        recent = sorted(m for _, t, m in runs if at - dt.timedelta(days=1) <= t < at)
        if recent and ms > D("1.5") * recent[(len(recent) - 1) // 2]:
            want["load", run] = (at, ms, recent[(len(recent) - 1) // 2])
    assert want and outliers(spark, [line(run, at, f"{ms:.2f}") for run, at, ms in runs]) == want
