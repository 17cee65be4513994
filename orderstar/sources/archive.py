"""An archive that holds each row version once instead of many full snapshots.

A row that stays the same from one snapshot to the next is kept once, with the
first and last snapshot of the unbroken series that holds it. Any snapshot can
be restored by a filter on these two columns.

A series that ended before the archive's newest snapshot never changes again.
It stays in the folder that it was written to; only series still open are
written anew when snapshots are added.

Layout under an archive root, per table::

    <root>/v=<id>/open=<true|false>/part-*.parquet
    <root>/_commits/<id>.json      names the snapshots that can be restored and the folders that hold them
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.sources.commits import child_names, committed_ids, latest_marker, new_id, read_marker, write_marker
from orderstar.sources.snapshots import read_table


class SnapshotLost(ValueError):
    """A snapshot would not come back from the archive as it was."""


def series_of_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Joins the periods (``first``, ``last``: snapshot numbers) of equal rows that follow each other without a gap.

    Rows are grouped by all their columns; a group has at most as many periods
    as there are snapshots. Repeats within a snapshot count once.
    """
    held = F.col("held")
    grouped = rows.groupBy(*columns).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("held"))
    begins = F.filter(held, lambda p, i: (i == 0) | (p["first"] > F.get(held, i - 1)["last"] + 1))
    ends = F.filter(held, lambda p, i: (i == F.size(held) - 1) | (F.get(held, i + 1)["first"] > p["last"] + 1))
    series = F.arrays_zip(F.transform(begins, lambda p: p["first"]).alias("first"),
                          F.transform(ends, lambda p: p["last"]).alias("last"))
    return grouped.select(*columns, F.inline(series).alias("first", "last"))


def restore_snapshot(archive: DataFrame, snapshot_id: str) -> DataFrame:
    """The rows of one snapshot, each once."""
    return archive.where((F.col("first_snapshot") <= snapshot_id) & (F.col("last_snapshot") >= snapshot_id)).drop(
        "first_snapshot", "last_snapshot")


def _contents(rows: DataFrame, columns: list[str]) -> dict[int, tuple]:
    """Per snapshot number, how many different rows it has and the sum of their hashes."""
    hashes = rows.select(F.explode(F.sequence("first", "last")).alias("n"), F.xxhash64(*columns).alias("h")).distinct()
    total = F.sum(F.col("h").cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in hashes.groupBy("n").agg(F.count("*"), total).collect()}


def compact_snapshots(spark: SparkSession, raw_root: str, table: str, schema: T.StructType,
                      archive_root: str) -> DataFrame:
    """Add the committed snapshots of ``table`` that the archive lacks; returns the archive.

    The new version is committed only after every added snapshot is known to
    come back from it unchanged. From then on the full copies of the snapshots
    that the marker names are no longer needed; removing them is left to
    whoever owns the raw folder. Without new snapshots nothing is written.
    """
    marker = latest_marker(spark, archive_root) or {"snapshots": [], "ended": [], "open": []}
    names = marker["snapshots"]
    added = [s for s in committed_ids(spark, raw_root)
             if s not in names and table in read_marker(spark, raw_root, s)["tables"]]
    if names and added and added[0] < names[-1]:
        raise ValueError(f"snapshot {added[0]} is older than the archive's last one, {names[-1]}")
    if not names and not added:
        raise FileNotFoundError(f"no committed snapshot of {table!r} under {raw_root}")
    stored_as = T.StructType([*schema.fields, *[T.StructField(f"{c}_snapshot", T.StringType()) for c in ("first", "last")]])

    def read(folders: list[str]) -> DataFrame:
        paths = [f"{archive_root}/{folder}" for folder in folders]
        return spark.read.schema(stored_as).parquet(*paths) if paths else spark.createDataFrame([], stored_as)

    if added:
        columns, first_added, names = schema.fieldNames(), len(names), names + added
        listed = F.array(*[F.lit(s) for s in names])

        def numbered(rows: DataFrame) -> DataFrame:
            return rows.select(*columns, *[
                (F.array_position(listed, F.col(f"{c}_snapshot")) - 1).cast("int").alias(c) for c in ("first", "last")])

        fresh = reduce(DataFrame.unionByName, [
            read_table(spark, raw_root, table, s, schema).select("*", F.lit(n).alias("first"), F.lit(n).alias("last"))
            for n, s in enumerate(added, first_added)])
        version = new_id()
        series_of_rows(fresh.unionByName(numbered(read(marker["open"]))), columns).select(
            *columns, *[F.get(listed, F.col(c)).alias(f"{c}_snapshot") for c in ("first", "last")],
            (F.col("last") == len(names) - 1).alias("open"),
        ).write.partitionBy("open").parquet(f"{archive_root}/v={version}", compression="zstd")
        written = {state: [f"v={version}/{name}" for name in child_names(spark, f"{archive_root}/v={version}")
                           if name == f"open={state}"] for state in ("true", "false")}
        kept = numbered(read(written["true"] + written["false"])).where(F.col("last") >= first_added)
        if _contents(kept.withColumn("first", F.greatest("first", F.lit(first_added))), columns) != _contents(fresh, columns):
            raise SnapshotLost(f"{table}: {', '.join(added)} cannot be restored from {archive_root}/v={version}")
        marker = {"snapshots": names, "ended": marker["ended"] + written["false"], "open": written["true"]}
        write_marker(spark, archive_root, version, "archive", (table,), extra=marker)
    return read(marker["ended"] + marker["open"])
