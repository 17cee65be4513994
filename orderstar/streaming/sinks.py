"""Exactly-once results for ``foreachBatch`` sinks.

A stream may replay its last micro-batch after a failure. Each micro-batch
commits its output under its batch id, with a marker written after the data:
a replayed batch finds its marker and does nothing, and a batch that failed
midway left no marker, so its replay writes it again.

Batch ids start again at zero with a new checkpoint. Markers therefore name
the stream that wrote them, and a stream that meets another's batch stops with
an error instead of taking its own rows for a replay.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.sources.commits import committed_ids, latest_id, path_exists, read_json, read_marker, write_marker


class OtherStream(RuntimeError):
    """The result folder holds batches of a stream with another checkpoint."""


class ChangeLog:
    """An append-only log written by a stream, one committed folder per micro-batch.

    A micro-batch costs a write of its own rows only, however much is stored.
    Readers see only folders whose marker exists and combine the rows
    themselves, for instance into sums or the newest version per key.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, checkpoint: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folded = f"{self.root}/folded"
        self.schema = schema
        self.checkpoint = checkpoint.rstrip("/")

    @cached_property
    def stream_id(self) -> str:
        """The id that Spark gave the stream when it made the checkpoint."""
        return read_json(self.spark, f"{self.checkpoint}/metadata")["id"]

    def committed(self, batch_id: int) -> bool:
        version = f"{batch_id:015d}"
        if not path_exists(self.spark, f"{self.root}/_commits/{version}.json"):
            return False
        if read_marker(self.spark, self.root, version).get("stream") != self.stream_id:
            raise OtherStream(f"{self.root} holds results of another stream; give the new checkpoint a new result folder")
        return True

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows and commit them, unless they are committed already."""
        if self.committed(batch_id):
            return
        version = f"{batch_id:015d}"
        batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("overwrite").parquet(f"{self.root}/batch={version}")
        write_marker(self.spark, self.root, version, "batch", extra={"stream": self.stream_id})

    def read(self) -> DataFrame:
        """Every committed row, or what :meth:`compact` made of the rows it folded."""
        batches = committed_ids(self.spark, self.root)
        through = latest_id(self.spark, self.folded)
        paths = [f"{self.root}/batch={v}" for v in batches if through is None or v > through]
        if through is not None:
            paths.append(f"{self.folded}/through={through}")
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def compact(self, combined: Callable[[DataFrame], DataFrame]) -> None:
        """Fold all committed batches into one folder, so that reads do not grow with their number.

        ``combined`` keeps the columns and may be applied to its own results
        again, with more rows added. The folders of folded batches are no
        longer read and may be deleted; their markers must stay.
        """
        last = latest_id(self.spark, self.root)
        if last is None or last == latest_id(self.spark, self.folded):
            return
        combined(self.read()).write.mode("overwrite").parquet(f"{self.folded}/through={last}")
        write_marker(self.spark, self.folded, last, "folded")


def collected(spark: SparkSession, stream: DataFrame, part: Callable[[DataFrame], DataFrame],
              combined: Callable[[DataFrame], DataFrame], result_root: str, checkpoint: str, compact: bool) -> DataFrame:
    """Run ``stream`` to its end, append ``part`` of each micro-batch to a log and return the log's rows ``combined``.

    With ``compact`` the log is folded afterwards (:meth:`ChangeLog.compact`).
    """
    log = ChangeLog(spark, result_root, part(spark.createDataFrame([], stream.schema)).schema, checkpoint)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, batch_id: log.append(part(batch), batch_id)), checkpoint)
    if compact:
        log.compact(combined)
    return combined(log.read())


def run_to_end(query_writer, checkpoint: str):
    """Start a stream with the available-now trigger and wait until it has processed everything."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
