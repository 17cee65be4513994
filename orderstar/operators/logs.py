"""Reading the pipeline's own run log: error lines, runs, incidents and lateness.

Each stage (ingest, transform, load) writes start, progress, warning or error,
end and report lines. An error line of a stage holds that stage's token,
matched case-sensitively anywhere in the message, traces included. The
functions here take a batch or a streaming DataFrame of log lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.columns import contains_token
from orderstar.schemas import STAGE_ERROR_TOKENS, STAGE_TIME_LIMITS
from orderstar.sources.tables import read_run_log

# A request id is the 36-character id written after this marker.
REQUEST_ID_PATTERN = r"RequestId: ([0-9A-Za-z-]{36})"
DURATION_PATTERN = r"Duration: ([0-9]+(?:\.[0-9]+)?)"


def own_stage_token() -> Column:
    """The error token of each line's own stage; null for an unknown stage."""
    expr = None
    for stage, token in STAGE_ERROR_TOKENS.items():
        expr = (F.when(F.col("stage") == stage, F.lit(token)) if expr is None
                else expr.when(F.col("stage") == stage, F.lit(token)))
    return expr


def is_error_line() -> Column:
    """True when the message holds its own stage's token (case-sensitive)."""
    token = own_stage_token()
    return F.coalesce(token.isNotNull() & contains_token(F.col("message"), token), F.lit(False))


def error_lines(log: DataFrame) -> DataFrame:
    """Lines that are error lines of their own stage; repeats kept."""
    return log.where(is_error_line())


def request_id() -> Column:
    """Request id of a START/END/REPORT line, or the third tab field of a ``[LEVEL]`` line."""
    m = F.col("message")
    tagged = F.regexp_extract(m, REQUEST_ID_PATTERN, 1)
    tab_field = F.get(F.split(m, "\t"), F.lit(2))
    return (F.when(m.startswith("START") | m.startswith("END") | m.startswith("REPORT"),
                   F.when(tagged != "", tagged))
            .when(m.startswith("["), tab_field))


def reported_duration_ms() -> Column:
    """The number after 'Duration: ' of a REPORT line, as a double."""
    v = F.regexp_extract(F.col("message"), DURATION_PATTERN, 1)
    return F.when(F.col("message").startswith("REPORT") & (v != ""), v.cast("double"))


def stage_duration_percentiles_of(log: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Exact run count and approximate median and 95th percentile of duration per stage and day.

    ``percentile_approx`` keeps a bounded-size quantile sketch per group and
    merges partial sketches, so a busy day never gathers its raw values in
    one task. Identical repeated report lines count once.
    """
    reports = log.where(F.col("message").startswith("REPORT")).dropDuplicates()
    d = reports.select("stage", F.col("ts").cast("date").alias("day"),
                       reported_duration_ms().alias("ms"))
    return d.groupBy("stage", "day").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.percentile_approx("ms", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("ms", 0.95, accuracy).cast("double").alias("p95"))


def lag_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_at"))


def hour_of(ts: Column) -> Column:
    """A zone-less timestamp truncated to the hour, still zone-less."""
    return F.to_timestamp_ntz(F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")))


def late_line_counts(log: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Lines, late lines and the greatest lag per stage and hour (every row counted)."""
    lag = lag_micros()
    return log.groupBy("stage", hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.sum(F.when(lag > F.lit(late_after_ms * 1000), 1).otherwise(0)).cast("long").alias("late_count"),
        F.floor(F.max(lag) / 1000).cast("long").alias("max_lag_ms"))


def run_lines(log: DataFrame) -> DataFrame:
    """The distinct lines of stage runs: run, time, reported duration, error flag and a hash of the whole line."""
    return log.select(
        "stage", "ts", request_id().alias("request_id"), reported_duration_ms().alias("ms"),
        is_error_line().alias("err"), F.xxhash64(*log.columns).alias("line"),
    ).where(F.col("request_id").isNotNull()).dropDuplicates()


def summarised_runs(lines: DataFrame) -> DataFrame:
    """One row per stage run from its distinct lines: start, end, reported duration, failure flag, lines."""
    return lines.groupBy("stage", "request_id").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.max("ms").alias("duration_ms"), F.max("err").alias("failed"),
        F.count(F.lit(1)).cast("long").alias("line_count"))


def run_summary_of(log: DataFrame) -> DataFrame:
    """One row per stage run: start, end, reported duration, failure flag, distinct lines."""
    return summarised_runs(run_lines(log))


def error_times(log: DataFrame) -> DataFrame:
    """When and in which run (null if the line names none) each error line was written."""
    return error_lines(log).select("stage", "ts", F.get(F.split("message", "\t"), F.lit(2)).alias("rid"))


def error_incidents_of(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Error lines of each stage grouped into incidents split by quiet gaps over ``gap_minutes``."""
    return grouped_incidents(error_times(log), gap_minutes)


def grouped_incidents(errs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Error times (:func:`error_times`) of each stage grouped into incidents split by quiet gaps over ``gap_minutes``.

    Lines in one slot of that length always belong together, so each stage's
    lines are first combined by slot and run. Slots, of which a day has few however many
    lines it has, are then put in order and joined where the quiet between them is
    short enough. A late line simply joins its slot, so it can merge two incidents.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    by_run = errs.groupBy("stage", (at - F.pmod(at, F.lit(gap))).alias("slot"), "rid").agg(
        F.min("ts").alias("s"), F.max("ts").alias("e"), F.count(F.lit(1)).alias("n"))
    slots = by_run.groupBy("stage", "slot").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    stage = Window.partitionBy("stage").orderBy("slot")
    quiet = F.timestamp_diff("MICROSECOND", F.lag("e").over(stage), F.col("s"))
    numbered = slots.withColumn("begins", F.coalesce(quiet > gap, F.lit(True)).cast("int")).select(
        "stage", "slot", F.sum("begins").over(stage.rowsBetween(Window.unboundedPreceding, 0)).alias("incident"))
    per_run = by_run.join(numbered, ["stage", "slot"]).groupBy("stage", "incident", "rid").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"))
    return per_run.groupBy("stage", "incident").agg(
        F.min("s").alias("incident_start"), F.max("e").alias("incident_end"),
        F.sum("n").cast("long").alias("error_count"), F.count("rid").alias("runs")).drop("incident")


def run_bounds(log: DataFrame) -> DataFrame:
    """When each run started, by its start lines, and when the first of its end lines reached the log."""
    def id_after(kind: str) -> Column:
        prefix = f"{kind} RequestId: "
        return F.when(F.col("message").startswith(prefix), F.substring("message", len(prefix) + 1, 36))

    lines = log.select("stage", "ts", "ingested_at", id_after("START").alias("started"), id_after("END").alias("ended"))
    return lines.where("started is not null or ended is not null").groupBy(
        "stage", F.coalesce("started", "ended").alias("request_id")).agg(
        F.min(F.when(F.col("started").isNotNull(), F.col("ts"))).alias("started_at"),
        F.min(F.when(F.col("ended").isNotNull(), F.col("ingested_at"))).alias("end_seen_at"))


def merged_bounds(parts: DataFrame) -> DataFrame:
    """:func:`run_bounds` of several parts of a log as those of the whole log."""
    return parts.groupBy("stage", "request_id").agg(
        F.min("started_at").alias("started_at"), F.min("end_seen_at").alias("end_seen_at"))


def overdue_runs(bounds: DataFrame, limits: dict[str, int] = STAGE_TIME_LIMITS) -> DataFrame:
    """Runs that started and whose end was not in the log by the time limit of their stage (seconds).

    Stages without a limit, and runs without a start line, are left out.
    """
    seconds = F.create_map(*[F.lit(x) for limit in limits.items() for x in limit])[F.col("stage")]
    due = bounds.withColumn("due_at", F.timestamp_add("SECOND", seconds, F.col("started_at"))).where("due_at is not null")
    return due.where("end_seen_at is null or end_seen_at > due_at").select("stage", "request_id", "started_at", "due_at")


# ------------------------------------------------------------ batch entry points

def error_log_filter(spark: SparkSession, root: str) -> DataFrame:
    """Run log lines that are error lines of their own stage."""
    return error_lines(read_run_log(spark, root))


def stage_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of reported run duration per stage and day."""
    return stage_duration_percentiles_of(read_run_log(spark, root))
