"""Runs that took far longer than their stage's runs of the 24 hours before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.logs import DURATION_PATTERN
from orderstar.schemas import MONEY
from orderstar.sources.tables import read_run_log

REPORT = "REPORT RequestId: "
HOUR = 3_600_000_000
DAY = 24 * HOUR


def reported_runs(log: DataFrame) -> DataFrame:
    """One row per stage and request id with the time and duration of its last report line."""
    message = F.col("message")
    # Only the first duration of a line is the run's own; others are what was billed.
    ms = F.regexp_extract(F.regexp_replace(message, r"(?s)^.*?Duration: ", "Duration: "), "^" + DURATION_PATTERN, 1)
    lines = log.where(message.startswith(REPORT)).select(
        "stage", F.substring(message, len(REPORT) + 1, 36).alias("request_id"), "ts",
        F.when(ms != "", ms).cast(MONEY).alias("ms"))
    last = F.max(F.struct("ts", "ms")).alias("last")
    return lines.where("ms is not null").groupBy("stage", "request_id").agg(last).select(
        "stage", "request_id", F.col("last.ts").alias("reported_at"), F.col("last.ms").alias("duration_ms"))


def medians_before(runs: pd.DataFrame) -> pd.Series:
    """For each run of one hour, the lower median of the runs up to 24 hours before it; -1 without any.

    ``runs`` holds the hour's own runs (``role`` 0), those of the same hour a
    day earlier (1), and how many runs in between took how long (2). Going
    through the hour, runs of the day before leave the counts and its own runs
    enter them, and the median moves from one duration to the next.
    """
    own, leaving = (runs[runs["role"] == role].sort_values("at") for role in (0, 1))
    values, index = np.unique(runs["cents"], return_inverse=True)
    place = pd.Series(index, index=runs.index)
    before = runs["role"] > 0
    counts = np.bincount(index[before], weights=runs["n"][before], minlength=len(values)).astype(np.int64)
    entered = np.searchsorted(own["at"], own["at"])
    left = np.searchsorted(leaving["at"], own["at"] - DAY)
    own_places, leaving_places = place[own.index].to_numpy(), place[leaving.index].to_numpy()
    total, below, at, seen, gone = int(counts.sum()), 0, 0, 0, 0
    medians = []
    for enter, leave in zip(entered, left):
        for places, change in ((own_places[seen:enter], 1), (leaving_places[gone:leave], -1)):
            np.add.at(counts, places, change)
            below += change * int((places < at).sum())
            total += change * len(places)
        seen, gone = enter, leave
        half = (total + 1) // 2
        while total and below >= half:
            at -= 1
            below -= counts[at]
        while total and below + counts[at] < half:
            below += counts[at]
            at += 1
        medians.append(values[at] if total else -1)
    return pd.Series(medians, index=own.index, dtype="int64")


def _with_medians(runs: pd.DataFrame) -> pd.DataFrame:
    own = runs[runs["role"] == 0]
    return own.assign(median=medians_before(runs))[["stage", "request_id", "at", "cents", "median"]]


def run_duration_outliers_of(log: DataFrame, factor: float = 1.5) -> DataFrame:
    """Runs above ``factor`` times the lower median of their stage's runs in the 24 hours before.

    Each hour of a stage is a task's work of its own. The 23 hours before it
    come as counts per duration, so a task holds the runs of two hours however
    many a day has.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    runs = reported_runs(log).select(
        "stage", "request_id", F.timestamp_diff("MICROSECOND", epoch, F.col("reported_at")).alias("at"),
        (F.col("duration_ms") * 100).cast("long").alias("cents")).withColumn("hour", F.floor(F.col("at") / HOUR))
    single = runs.withColumn("n", F.lit(1).cast("long")).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("role"))
    single = single.withColumn("hour", F.col("hour") + 24 * F.col("role"))
    between = runs.groupBy("stage", "hour", "cents").agg(F.count(F.lit(1)).alias("n")).select(
        "stage", F.lit(None).cast("string").alias("request_id"), F.lit(0).cast("long").alias("at"), "cents",
        F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + 23)).alias("hour"), "n", F.lit(2).alias("role"))
    # An hour costs time however few runs it has, so hours keep to the session's number of partitions, which adaptive
    # execution would join by size, and those without a run to judge are left out.
    partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = runs.select("stage", "hour").distinct()
    found = single.unionByName(between).repartition(partitions, "stage", "hour").join(judged, ["stage", "hour"], "left_semi").groupBy("stage", "hour").applyInPandas(
        _with_medians, "stage string, request_id string, at long, cents long, median long")
    money = lambda cents: (F.col(cents).cast("decimal(20,0)") / 100).cast(MONEY)
    limit = F.lit(str(factor)).cast("decimal(10,4)") * F.col("median")
    return found.where((F.col("median") >= 0) & (F.col("cents") > limit)).select(
        "stage", "request_id", F.timestamp_add("MICROSECOND", F.col("at"), epoch).alias("reported_at"),
        money("cents").alias("duration_ms"), money("median").alias("recent_median_ms"))


def run_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs that took far longer than their stage's runs of the 24 hours before."""
    return run_duration_outliers_of(read_run_log(spark, root))
