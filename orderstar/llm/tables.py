"""Reading the text tables and naming their rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """One of the tables landed as ``<sf_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Two never-null columns that name a row by its id and text, ids being allowed to repeat."""
    return [
        F.coalesce(doc_id.cast("string"), F.lit("")).alias("_row_id"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("_row_hash"),
    ]


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``keys`` (columns of :func:`row_keys`), one for each name.

    Rows that repeat both id and text count as one document: one of them stays.
    """
    names = ["_row_id", "_row_hash"]
    named = docs.select(F.struct("*").alias("doc"), *row_keys(docs["doc_id"], docs["text"]))
    copy = F.row_number().over(Window.partitionBy(*names).orderBy(*names))
    return (
        named.join(keys.select(*names), names, "left_semi")
        .withColumn("copy", copy)
        .where("copy = 1")
        .select("doc.*")
    )


def row_slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the values of a text or binary ``column`` hold about ``most`` bytes together.

    A row that is larger by itself gets a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column))
        ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, end - at)
            at = end
