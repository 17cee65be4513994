"""A bounded sample of labelled documents to train a small model on, and scoring with the model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int,
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class, in a repeatable order.

    Documents longer than ``max_bytes`` are left out of the sample, so it
    takes at most ``2 * per_class * max_bytes`` on the driver. Rows with a null
    id, a null label or a label other than 0 and 1 are ignored; a document with
    repeated labels counts once.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(label).cast("int")).alias("label"))
    small = docs.where(F.octet_length(F.coalesce("text", F.lit(""))) <= max_bytes).select("doc_id")
    known = known.join(small, "doc_id", "left_semi")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    ids = chosen[0].unionByName(chosen[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).toPandas()
    rows = rows.sort_values("doc_id")
    return [t or "" for t in rows["text"]], rows["label"].to_numpy(dtype=np.int64)


def _scores(score: Callable[[list[bytes]], np.ndarray], texts: pa.Array) -> np.ndarray:
    """Scores of whole texts from their UTF-8 bytes; null texts are empty."""
    return score([t or b"" for t in texts.cast(pa.binary()).to_pylist()])


def with_score(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``docs`` with a column ``_score``, which they must not have yet. All other columns pass through as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(score)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(shared.value, batch.column(at)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "_score"])

    return docs.mapInArrow(run, docs.select("*").schema.add("_score", "double"))


def scoring_at_least(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray], least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with the columns they have, whatever their names."""
    shared = docs.sparkSession.sparkContext.broadcast(score)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(at)) >= least, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
