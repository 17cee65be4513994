"""Near-duplicate documents by SimHash: exact comparison of fingerprints in tiles.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles. Two documents are linked when their fingerprints differ in at
most ``radius`` bits, and groups are the connected components of the links.

Comparing all fingerprints with all others would grow with the square of the
corpus. Fingerprints that differ in at most ``radius`` bits agree in at least
one of ``radius + 1`` blocks of bits, so only fingerprints that share a block
meet. Those that meet are cut into tiles of bounded size, and each pair of
tiles is compared whole with numpy: exclusive-or, then bit counts. Within a
pair, strips whose population counts differ by more than the radius are
skipped, since so must their fingerprints. No pair is missed and no group,
however large, has to fit into one task.

Null and empty texts have the fingerprint zero and link like any other.
Null ids take part but never name a group unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.components import Groups, connected_components
from orderstar.llm.tables import keep_rows, read, row_keys
from orderstar.session import stored

BITS = 64
HASH_SEED = 42
TILE = 4096
STRIP = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned 64-bit number.

    Letters A-Z are lower-cased and words are runs without ASCII white space.
    A text with fewer words than a shingle is one shingle; one without words
    gives zero. A bit is set when more than half of the hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    ends = ends.tolist()
    last = ends[shingle_words - 1:] or [len(joined)]
    first = [0, *[e + 1 for e in ends]][: len(last)]
    hashes = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(last)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, the row's name and its fingerprint (bigint with the same 64 bits), per row of ``docs``."""
    rows = docs.select(
        docs["doc_id"].alias("doc_id"), *row_keys(docs["doc_id"], docs["text"]),
        F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            columns = [batch.column(i) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints.view(np.int64))],
                                             [*batch.schema.names[:3], "fingerprint"])

    schema = rows.drop("text").schema.add("fingerprint", "long")
    return rows.mapInArrow(run, schema)


def _tile_pairs(prints: DataFrame, radius: int, tile: int) -> DataFrame:
    """Each fingerprint once per pair of tiles it belongs to: block, one, other (tile numbers), own, fingerprint.

    The table of block sizes has at most ``(radius + 1) * 2 ** ceil(64 / (radius + 1))`` rows and
    in practice no more than there are fingerprints; Spark chooses how to join it.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[
        F.struct(F.lit(i).alias("part"), F.shiftright("fingerprint", low).bitwiseAND(
            F.lit((1 << (high - low)) - 1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ])
    routed = stored(
        prints.select("fingerprint", F.explode(blocks).alias("b")).select("fingerprint", "b.part", "b.value"),
        "fingerprint-blocks",
    )
    sizes = stored(routed.groupBy("part", "value").count().where("count > 1"), "block-sizes")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    return (
        routed.join(sizes, ["part", "value"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), tiles).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("part", "value", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"),
                "own", "fingerprint")
    )


def near_pairs(prints: np.ndarray, side: np.ndarray, radius: int, strip: int = STRIP) -> np.ndarray:
    """Links (rows of two fingerprints) that connect what is within ``radius`` bits in one pair of tiles.

    ``side`` tells the two tiles apart; with a single tile it is constant and
    the tile is compared with itself. Instead of all close pairs, which may be
    very many, one link per fingerprint to the first of its local group returns.
    """
    counts = np.bitwise_count(prints)
    order = np.lexsort((counts, side))
    prints, counts, side = prints[order], counts[order], side[order]
    cut = int(np.searchsorted(side, side[0], "right"))
    strips = [(a, min(a + strip, end)) for start, end in ((0, cut), (cut, len(prints))) for a in range(start, end, strip)]
    groups = Groups(len(prints))
    for i, (a, b) in enumerate(strips):
        for c, d in strips[i:]:
            if cut < len(prints) and (a < cut) == (c < cut):
                continue
            if int(counts[c]) - int(counts[b - 1]) > radius or int(counts[a]) - int(counts[d - 1]) > radius:
                continue
            x, y = np.nonzero(np.bitwise_count(prints[a:b, None] ^ prints[None, c:d]) <= radius)
            groups.link(x + a, y + c)
    linked = np.flatnonzero(groups.root != np.arange(len(prints)))
    return np.stack([prints[linked], prints[groups.root[linked]]], axis=1)


def _compare(radius: int):
    """Over rows sorted by tile pair: the links of each pair. Holds one pair of tiles at a time."""
    keys = ["part", "value", "one", "other"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: np.ndarray | None = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in [*keys, "own", "fingerprint"]], axis=1)
            rows = rows if rest is None else np.concatenate([rest, rows])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)]) if len(rows) else []
            if len(starts) > 1:
                yield from links(rows[: starts[-1]], starts)
                rows = rows[starts[-1]:]
            rest = rows
        if rest is not None and len(rest):
            yield from links(rest, np.array([0, len(rest)]))

    def links(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = [
            near_pairs(rows[a:b, 5].view(np.uint64), rows[a:b, 4], radius)
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()) if b - a > 1
        ]
        if found:
            pairs = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def near_copies(docs: DataFrame, shingle_words: int, radius: int, tile: int = TILE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links. ``stays`` marks one row
    of each component, and the row's name (:func:`orderstar.llm.tables.row_keys`) follows.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row_id", "_row_hash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(name).alias("first")), "distinct-fingerprints")
    pairs = _tile_pairs(prints.select("fingerprint"), radius, tile)
    keys = ["part", "value", "one", "other"]
    edges = pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(radius), "a bigint, b bigint")
    roots = connected_components(edges)
    rooted = stored(
        prints.join(roots, prints["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")),
        "fingerprint-roots",
    )
    firsts = stored(rooted.groupBy("root").agg(F.min("first").alias("first")), "component-firsts")
    named = stored(rooted.drop("first").join(firsts, "root").select("fingerprint", "first"), "fingerprint-components")
    return rows.join(named, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        ((F.col("_row_id") == F.col("first._row_id")) & (F.col("_row_hash") == F.col("first._row_hash"))).alias("stays"),
        "_row_id", "_row_hash",
    )


def without_near_copies(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept."""
    return keep_rows(docs, near_copies(docs, shingle_words, radius).where("stays"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: 4-word shingles, at most 4 differing bits."""
    return near_copies(read(spark, sf_dir, "documents"), 4, 4).drop("stays", "_row_id", "_row_hash")
