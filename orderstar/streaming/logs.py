"""Streams over the pipeline's run log: alarm windows, run summaries, incidents, lateness.

Each function takes the run log as a streaming DataFrame, a result folder and
a checkpoint folder, runs the stream until everything available is processed,
and returns the result. A micro-batch appends what its own lines add: counts,
distinct lines or error times. These parts are combined when the result is
read, so a line counts however late it arrives, the stream keeps no state, and
no batch reads or rewrites what earlier ones stored. A run with ``compact``
folds the parts stored so far into one afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.logs import (
    error_lines, error_times, grouped_incidents, late_line_counts, merged_bounds, overdue_runs, run_bounds, run_lines,
    summarised_runs,
)
from orderstar.streaming.sinks import collected


def error_alarm_counts(log: DataFrame) -> DataFrame:
    """Error lines per stage in 60-second periods aligned to whole minutes since 1970-01-01."""
    w = F.window("ts", "60 seconds")
    return error_lines(log).groupBy("stage", w.alias("w")).agg(F.count(F.lit(1)).alias("error_count")).select(
        "stage", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("error_count").cast("long"))


def _summed_alarms(parts: DataFrame) -> DataFrame:
    return parts.groupBy("stage", "window_start", "window_end").agg(F.sum("error_count").alias("error_count"))


def error_alarm_window(spark: SparkSession, log_stream: DataFrame, result_root: str, checkpoint: str,
                       compact: bool = False) -> DataFrame:
    """One alert row per stage and minute with at least one error line."""
    return collected(spark, log_stream, error_alarm_counts, _summed_alarms, result_root, checkpoint, compact)


def run_summary(spark: SparkSession, log_stream: DataFrame, result_root: str, checkpoint: str,
                compact: bool = False) -> DataFrame:
    """One row per stage run over all its lines so far; a line that comes again counts once."""
    lines = collected(spark, log_stream, run_lines, DataFrame.dropDuplicates, result_root, checkpoint, compact)
    return summarised_runs(lines)


def _summed_lateness(parts: DataFrame) -> DataFrame:
    return parts.groupBy("stage", "hour").agg(
        F.sum("line_count").alias("line_count"), F.sum("late_count").alias("late_count"),
        F.max("max_lag_ms").alias("max_lag_ms"))


def late_line_report(spark: SparkSession, log_stream: DataFrame, result_root: str, checkpoint: str,
                     compact: bool = False) -> DataFrame:
    """Lines, late lines (lag over a minute) and greatest lag per stage and hour."""
    return collected(spark, log_stream, late_line_counts, _summed_lateness, result_root, checkpoint, compact)


def error_incidents(spark: SparkSession, log_stream: DataFrame, result_root: str, checkpoint: str,
                    compact: bool = False) -> DataFrame:
    """Error incidents per stage, split by more than 30 quiet minutes; a late line may join two of them."""
    every = lambda rows: rows
    return grouped_incidents(collected(spark, log_stream, error_times, every, result_root, checkpoint, compact))


def unfinished_runs(spark: SparkSession, log_stream: DataFrame, result_root: str, checkpoint: str,
                    compact: bool = False) -> DataFrame:
    """Every run whose end was not in the log within its stage's time limit, each once."""
    return overdue_runs(collected(spark, log_stream, run_bounds, merged_bounds, result_root, checkpoint, compact))
