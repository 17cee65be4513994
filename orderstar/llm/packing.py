"""Packing documents into training sequences that follow a mixture of sources.

Documents become token ids once, are dealt by hash into buckets of bounded
size, and wait there in one queue per source. Deficit round-robin fills window
after window: each window credits every source with its share, sources with
enough credit are served in turn, and what is over or missing is carried to
the next window. The credit a bucket starts with is what its sources are owed
after all buckets before it, so the mixture holds across partitions too.

Every token lands in exactly one piece. A bucket's last tokens, too few for a
whole window, fill shorter windows whose lengths are powers of two, so no
sequence needs padding. Null and empty texts are the end token alone; a null
source is a source of its own; repeated rows are packed as often as they come.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.tables import read
from orderstar.llm.tokens import WordTokenizer, read_ranks, vocabulary_file
from orderstar.session import stored

WINDOW = 1024
END = 0
#: Tokens of one stored row; longer documents take several.
ROW_TOKENS = 2**16
#: Tokens packed together by one task; at two bytes each.
BUCKET_TOKENS = 2**20
#: A source waits until it may add this many tokens, so documents aren't cut to crumbs.
LEAST_SLICE = 128

PIECES = ("doc_id {id}, source string, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def token_rows(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, source, start, length, doc_tokens, ids: the ids of each document, in rows of bounded length."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    rows = docs.select(docs["doc_id"].alias("doc_id"), docs["source"].cast("string").alias("source"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    names = ["doc_id", "source", "start", "length", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(ranks.value)
        end = np.array([END], np.uint16).tobytes()
        for batch in batches:
            row, start, length, total, ids = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = tokenizer.ids(text) + end
                n = len(found) // 2
                for at in range(0, n, ROW_TOKENS):
                    part = found[2 * at:2 * (at + ROW_TOKENS)]
                    row.append(i)
                    start.append(at)
                    length.append(len(part) // 2)
                    total.append(n)
                    ids.append(part)
            kept = [batch.column(c).take(pa.array(row, pa.int64())) for c in names[:2]]
            counts = [pa.array(x, pa.int64()) for x in (start, length, total)]
            yield pa.RecordBatch.from_arrays([*kept, *counts, pa.array(ids, pa.binary())], names)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, source string, start bigint, length bigint, doc_tokens bigint, "
                                "ids binary")


class _Queue:
    """One source's documents in a bucket and the tokens it is owed."""

    def __init__(self, share: float, owed: float) -> None:
        self.share, self.owed = share, owed
        self.rows: deque = deque()
        self.left = 0

    def take(self, n: int) -> Iterator[tuple]:
        """Pieces of n tokens in all: document id, start, ids, the document's tokens."""
        self.left -= n
        self.owed -= n
        while n:
            doc_id, start, total, ids, at = self.rows[0]
            piece = ids[at:at + n]
            n -= len(piece)
            if at + len(piece) == len(ids):
                self.rows.popleft()
            else:
                self.rows[0] = (doc_id, start, total, ids, at + len(piece))
            yield doc_id, start + at, piece, total


def fill(queues: dict[str | None, _Queue], window: int = WINDOW, least: int = LEAST_SLICE) -> Iterator[tuple]:
    """Deficit round-robin over the queues: (window number, offset, source, piece) until all are empty."""
    left, number = sum(q.left for q in queues.values()), 0
    waiting = {s: q for s, q in queues.items() if q.left}
    while left:
        space = size = window if left >= window else 1 << (left.bit_length() - 1)
        whole = sum(q.share for q in waiting.values()) or 1.0
        for q in waiting.values():
            q.owed += size * q.share / whole
        for source, q in sorted(waiting.items(), key=lambda x: -x[1].owed):
            if not space:
                break
            served = min(max(int(q.owed), least), q.left, space)
            for piece in q.take(served):
                yield number, size - space, source, piece
                space -= len(piece[2])
            if not q.left:
                del waiting[source]
        while space:  # the queues served so far had too little: the next windows make up for it
            source, q = max(waiting.items(), key=lambda x: x[1].owed)
            for piece in q.take(min(q.left, space)):
                yield number, size - space, source, piece
                space -= len(piece[2])
            if not q.left:
                del waiting[source]
        left -= size
        number += 1


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each bucket; the rows come sorted by bucket, those with the sources' credits first."""
    bucket, queues, id_type = None, {}, None

    def packed() -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for number, offset, source, (doc_id, start, ids, total) in fill(queues):
            out.append((doc_id, source, start, len(ids), zlib.crc32(ids), total, (bucket << 24) + number, offset))
        if out:
            types = [id_type, pa.string(), *[pa.int64()] * 6]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), types)],
                ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        columns = ["bucket", "source", "share", "owed", "doc_id", "start", "doc_tokens", "ids"]
        for at, source, share, owed, doc_id, start, total, ids in zip(*[batch.column(c).to_pylist() for c in columns]):
            if at != bucket:
                yield from packed()
                bucket, queues = at, {}
            if ids is None:
                queues[source] = _Queue(share, owed)
            else:
                values = np.frombuffer(ids, np.uint16).astype("<u4")
                queues[source].rows.append((doc_id, start, total, values, 0))
                queues[source].left += len(values)
    yield from packed()


def pack(docs: DataFrame, vocabulary: str, targets: dict[str, float] | None = None,
         bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences, for ``docs`` (doc_id, text, source).

    ``targets`` gives the wanted proportion of tokens per source; sources it
    leaves out come last. Without it each source's target is its share of all tokens.
    """
    tokens = stored(token_rows(docs, vocabulary), "tokens")
    total = tokens.agg(F.sum("length")).first()[0] or 0
    buckets = max(1, -(-total // bucket_tokens))
    order = F.xxhash64("doc_id", "start", "ids")
    dealt = tokens.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sums = stored(dealt.groupBy("bucket", "source").agg(F.sum("length").alias("n")), "source-tokens")
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = sums.groupBy("bucket").agg(F.sum("n").alias("all")).withColumn(
        "all_before", F.coalesce(F.sum("all").over(earlier), F.lit(0)))
    shares = sums.groupBy("source").agg((F.sum("n") / F.lit(max(total, 1))).alias("share"))
    if targets is not None:
        wanted = F.lit(0.0)
        for source, share in targets.items():
            wanted = F.when(F.col("source") == source, F.lit(float(share))).otherwise(wanted)
        shares = shares.withColumn("share", wanted)
    mine = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    credits = (
        sums.withColumn("before", F.coalesce(F.sum("n").over(mine), F.lit(0)))
        .join(by_bucket, "bucket").alias("s")
        .join(shares.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("bucket", "s.source", "share", (F.col("share") * F.col("all_before") - F.col("before")).alias("owed"),
                F.lit(None).cast("bigint").alias("order"))
    )
    rows = credits.unionByName(dealt.drop("length"), allowMissingColumns=True)
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return (
        rows.repartition("bucket").sortWithinPartitions("bucket", F.col("order").asc_nulls_first())
        .mapInArrow(_pack, PIECES.format(id=id_type))
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens in the proportions of their sources."""
    return pack(read(spark, sf_dir, "documents"), vocabulary_file())
