"""Where jobs keep their working files: under the cluster's shared checkpoint folder.

Snapshots, star sets, warehouse versions and stream checkpoints must live on
storage every executor can reach, so the root is the folder the session names
in ``spark.checkpoint.dir``. Only a local-mode session, whose executors share
one machine, may fall back to a local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    A session in local mode runs every executor in one process on one
    machine, so when it names no folder a new local one is set for it. Any
    other session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderstar-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoCheckpointDir("set spark.checkpoint.dir to a folder shared by the cluster")
    return str(root).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/orderstar/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, for results that are read several times.

    ``compression`` names a Parquet codec; without it the session's own is used.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
