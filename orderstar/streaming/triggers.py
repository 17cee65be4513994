"""Event-driven pipeline: commit markers read as streams start the next stage.

A committed raw snapshot starts a transform; a committed star set starts a
load. Markers are read with Spark's file stream source, whose checkpoint
records which markers were handled, so a restart resumes after the last one.
Within a micro-batch markers are handled in id order; star sets are named
after their input snapshot, so an older snapshot handled late never becomes
the newest published set, and the load rejects any set older than the one
the warehouse holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.plans import jobs
from orderstar.sources.commits import MARKER_SCHEMA, marker_dir
from orderstar.sources.warehouse import FileWarehouse
from orderstar.streaming.sinks import ChangeLog, run_to_end

HANDLED_SCHEMA = T.StructType([T.StructField("snapshot_id", T.StringType()),
                               T.StructField("table_count", T.IntegerType())])
LOADED_SCHEMA = T.StructType([T.StructField("snapshot_id", T.StringType()),
                              T.StructField("status", T.StringType())])


def marker_stream(spark: SparkSession, root: str) -> DataFrame:
    """Commit markers under ``root`` as a stream, one row per marker."""
    return spark.readStream.schema(MARKER_SCHEMA).json(marker_dir(root))


def stream_transform(spark: SparkSession, raw_root: str, lookup: DataFrame, processed_root: str,
                     result_root: str, checkpoint: str) -> DataFrame:
    """Rebuild the star set for every committed snapshot, in commit order."""
    handled = ChangeLog(spark, result_root, HANDLED_SCHEMA, checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if handled.committed(batch_id):
            return
        ids = sorted(r["id"] for r in batch.where(F.col("kind") == "snapshot").select("id").collect())
        rows = []
        for snapshot_id in ids:
            counts = jobs.transform(spark, raw_root, lookup, processed_root, snapshot_id=snapshot_id)
            rows.append((snapshot_id, counts.count()))
        handled.append(spark.createDataFrame(rows, HANDLED_SCHEMA), batch_id)

    run_to_end(marker_stream(spark, raw_root).writeStream.foreachBatch(on_batch), checkpoint)
    return handled.read()


def stream_load(spark: SparkSession, processed_root: str, warehouse: FileWarehouse, result_root: str,
                checkpoint: str) -> DataFrame:
    """Load every committed star set that passes its checks, never an older set over a newer one."""
    loaded = ChangeLog(spark, result_root, LOADED_SCHEMA, checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if loaded.committed(batch_id):
            return
        sets = sorted((r["id"], r["input_id"]) for r in
                      batch.where(F.col("kind") == "processed").select("id", "input_id").collect())
        rows = []
        for set_id, snapshot_id in sets:
            earlier = warehouse.load_status(set_id)
            if earlier is not None:  # handled before this batch could commit
                rows.append((snapshot_id, earlier))
                continue
            last = warehouse.last_loaded_set()
            if last is not None and set_id < last:
                rows.append((snapshot_id, "rejected"))
                continue
            result = jobs.load(spark, processed_root, warehouse, set_id=set_id)
            status = result.select("status").first()["status"]
            if status == "loaded":
                warehouse.record_load(set_id, status)
            rows.append((snapshot_id, status))
        loaded.append(spark.createDataFrame(rows, LOADED_SCHEMA), batch_id)

    run_to_end(marker_stream(spark, processed_root).writeStream.foreachBatch(on_batch), checkpoint)
    return loaded.read()
