"""Exact search for the vectors with the largest inner products, over an index of pivots and distances.

Components are scaled and rounded down to whole numbers, so scores are exact.
One more component lifts every vector to the same length (queries get a zero
there); a large inner product then is a small distance. Each vector is keyed by
its nearest pivot and the distance to it. Sorted by that key, the vectors fall
into annuli of bounded size around the pivots.

By the triangle inequality a vector is no nearer to a query than their
distances to the pivot differ. A query takes its first bound from the
vectors stored beside it, goes only to annuli that may still hold a better one,
and there passes through the sorted blocks from the first to the last that its
own distance allows, with a bound that tightens on the way.

Rows without an id and vectors that are null or hold null, NaN or infinite
components take no part. Shorter vectors count as ending in zeros. Every row is
a vector of its own, even if it repeats an id; a query never finds its own row.
Scores beyond 64 bits are cut to the largest or smallest number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.tables import read
from orderstar.session import stored

#: Vectors from which the pivots are chosen, and how many are chosen.
SAMPLE, PIVOTS = 2048, 64
#: Vectors in a stored block, and ranges of keys at most: each query is sent to so many annuli, and one more for each pivot.
BLOCK, RANGES = 4096, 256
#: Queries that one task holds, and scores it computes at once.
QUERIES, SCORES = 2**17, 2**22
LEAST = -(2**63) + 1
#: Rounding errors of distances, as a share of the largest squared length.
SLACK = 1e-6


class Space(NamedTuple):
    """What all tasks must know: components per vector, the largest squared length and the pivots with their last component."""

    size: int
    longest: float
    pivots: np.ndarray
    heights: np.ndarray

    def matrix(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.int64).reshape(-1, self.size)

    def scores(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Exact inner products of all rows of ``one`` and ``other``."""
        if self.longest < 2**53:
            kind = np.float32 if self.longest < 2**24 else np.float64
            return one.astype(kind) @ other.astype(kind).T
        exact = one.astype(object) @ other.astype(object).T
        return np.clip(exact, LEAST, -LEAST).astype(np.int64)

    def distances(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """From each vector to each pivot; ``lifted`` vectors have the last component that queries lack."""
        squares = np.square(vectors.astype(np.float64)).sum(axis=1)
        near = vectors.astype(np.float64) @ self.pivots.astype(np.float64).T
        if lifted:
            near += np.sqrt(np.maximum(self.longest - squares, 0))[:, None] * self.heights
            squares = np.full(len(vectors), self.longest)
        return np.sqrt(np.maximum(squares[:, None] + self.longest - 2 * near, 0))

    def bounds(self, squares: np.ndarray, distances: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest score that a vector between ``low`` and ``high`` from a pivot may have with a query."""
        gap = np.maximum(np.maximum(low - distances, distances - high), 0)
        return (squares + self.longest - gap * gap) / 2 + SLACK * self.longest


def whole_vectors(vectors: DataFrame, scale: int, is_query: Column) -> DataFrame:
    """vec_id, is_query, components as whole numbers, and a number of its own for each row."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(
        vectors["vec_id"].alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).alias("vector"),
        F.monotonically_increasing_id().alias("row"),
    ).where("vector is not null and vec_id is not null")


def choose_pivots(sample: np.ndarray, count: int, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample that lie far apart, each the furthest from those before it, and their last components."""
    heights = np.sqrt(np.maximum(longest - np.square(sample.astype(np.float64)).sum(axis=1), 0))
    lifted = np.column_stack([sample, heights]).astype(np.float64)
    chosen = [0]
    nearest = np.full(len(lifted), np.inf)
    while len(chosen) < min(count, len(lifted)):
        nearest = np.minimum(nearest, np.square(lifted - lifted[chosen[-1]]).sum(axis=1))
        if nearest.max() <= 0:
            break
        chosen.append(int(nearest.argmax()))
    return sample[chosen], heights[chosen]


def _padded(lists: pa.ListArray, size: int) -> np.ndarray:
    """A row for each list, with zeros behind shorter ones."""
    counts = lists.value_lengths().to_numpy()
    table = np.zeros((len(lists), size), np.int64)
    table[np.arange(size) < counts[:, None]] = lists.flatten().to_numpy()
    return table


def _keyed(space: Space):
    """Adds each vector's nearest pivot and its distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _padded(batch.column("vector"), space.size)
            distances = space.distances(vectors, lifted=True)
            pivot = distances.argmin(axis=1)
            packed = pa.array([x.tobytes() for x in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("row"), batch.column("is_query"), packed,
                 pa.array(pivot.astype(np.int32)), pa.array(distances[np.arange(len(pivot)), pivot])],
                ["vec_id", "row", "is_query", "vector", "pivot", "distance"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring vectors around one pivot, from rows sorted by pivot and distance."""
    part = TaskContext.get().partitionId()
    names = ["annulus", "pivot", "low", "high", "vec_ids", "rows", "queries", "vectors"]
    for batch in batches:
        pivots = batch.column("pivot").to_numpy()
        cuts = np.flatnonzero(np.r_[True, pivots[1:] != pivots[:-1]]).tolist() + [len(pivots)]
        rows = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            for at in range(start, end, BLOCK):
                x = batch.slice(at, min(BLOCK, end - at))
                ids, numbers, distances = (x.column(c).to_numpy() for c in ("vec_id", "row", "distance"))
                queries = x.column("is_query").to_numpy(zero_copy_only=False)
                # Equal scores go to the smaller id: in this order a stable sort finds it first.
                order = np.lexsort((numbers, ids))
                vectors = x.column("vector").to_pylist()
                pivot = int(pivots[at])
                rows.append((part * PIVOTS + pivot, pivot, distances[0], distances[-1], ids[order].tobytes(),
                             numbers[order].tobytes(), queries[order].tobytes(), b"".join([vectors[i] for i in order])))
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _visits(space: Space, annuli: tuple[np.ndarray, ...], count: int):
    """The queries of each block, sent to every annulus that may hold something better than what lies beside them."""
    names, pivots, low, high = annuli

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, queries, vectors in zip(*[batch.column(c).to_pylist() for c in ("vec_ids", "rows", "queries", "vectors")]):
                asks = np.flatnonzero(np.frombuffer(queries, bool))
                if not len(asks):
                    continue
                everything = space.matrix(vectors)
                mine = everything[asks]
                bound = np.full(len(asks), LEAST)
                if len(everything) > count:
                    beside = space.scores(mine, everything).astype(np.float64 if space.longest < 2**53 else np.int64)
                    beside[np.arange(len(asks)), asks] = LEAST
                    bound = np.partition(beside, -count, axis=1)[:, -count].astype(np.int64)
                squares = np.square(mine.astype(np.float64)).sum(axis=1)[:, None]
                goes = space.bounds(squares, space.distances(mine, lifted=False)[:, pivots], low, high) >= bound[:, None]
                ids, rows = (np.frombuffer(x, np.int64)[asks] for x in (ids, rows))
                sent = [(int(names[i]), ids[to].tobytes(), rows[to].tobytes(), bound[to].tobytes(), mine[to].tobytes())
                        for i, to in enumerate(goes.T) if to.any()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*sent), [pa.int64(), *[pa.binary()] * 4])],
                    ["annulus", "vec_ids", "rows", "bounds", "vectors"])
    return run


class _Searchers:
    """Queries in one annulus with the best vectors each has found there."""

    def __init__(self, space: Space, count: int, packs: list[tuple[bytes, ...]]) -> None:
        ids, rows, bounds, vectors = (b"".join(x) for x in zip(*packs))
        self.space, self.count = space, count
        self.ids, self.rows, self.bound = (np.frombuffer(x, np.int64) for x in (ids, rows, bounds))
        self.bound = self.bound.copy()
        self.vectors = space.matrix(vectors)
        self.squares = np.square(self.vectors.astype(np.float64)).sum(axis=1)
        self.distances: np.ndarray | None = None
        self.found_scores = np.full((len(self.ids), count), LEAST)
        self.found_ids = np.full((len(self.ids), count), 2**63 - 1)
        self.known = np.zeros((len(self.ids), count), bool)

    def meet(self, pivot: int, low: float, high: float, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
        """Compare a block with the queries that may find something better there."""
        if self.distances is None:
            self.distances = self.space._replace(pivots=self.space.pivots[[pivot]], heights=self.space.heights[[pivot]]
                                                 ).distances(self.vectors, lifted=False)[:, 0]
        near = np.flatnonzero(self.space.bounds(self.squares, self.distances, low, high) >= self.bound)
        for at in range(0, len(near), max(1, SCORES // len(ids))):
            some = near[at:at + max(1, SCORES // len(ids))]
            scores = self.space.scores(self.vectors[some], vectors)
            own = self.rows[some][:, None] == rows if np.isin(self.rows[some], rows).any() else None
            better = scores.max(axis=1) >= self.bound[some]
            some, scores = some[better], scores[better]
            if not len(some):
                continue
            usable = np.ones(scores.shape, bool) if own is None else ~own[better]
            order = np.argsort(np.where(usable, -scores, np.inf if scores.dtype.kind == "f" else -LEAST), axis=1,
                               kind="stable")[:, :self.count]
            new = np.take_along_axis(scores, order, 1).astype(np.int64)
            all_scores = np.concatenate([self.found_scores[some], new], axis=1)
            all_ids = np.concatenate([self.found_ids[some], ids[order]], axis=1)
            known = np.concatenate([self.known[some], np.take_along_axis(usable, order, 1)], axis=1)
            best = np.lexsort((all_ids, -all_scores, ~known))[:, :self.count]
            self.found_scores[some] = np.take_along_axis(all_scores, best, 1)
            self.found_ids[some] = np.take_along_axis(all_ids, best, 1)
            self.known[some] = np.take_along_axis(known, best, 1)
            full = self.known[some].all(axis=1)
            self.bound[some[full]] = np.maximum(self.bound[some[full]], self.found_scores[some[full], -1])

    def results(self) -> pa.RecordBatch:
        who, place = np.nonzero(self.known)
        columns = [self.rows[who], self.ids[who], self.found_ids[who, place], self.found_scores[who, place]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_row", "query_id", "vec_id", "score"])


def _search(space: Space, count: int):
    """Over rows sorted by annulus, queries first and then blocks by distance: the best vectors of each query there."""
    columns = ["annulus", "part", "bounds", "vec_ids", "rows", "vectors", "pivot", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, packs, searchers = None, [], None
        for batch in batches:
            for annulus, part, bounds, ids, rows, vectors, pivot, low, high in zip(*[batch.column(c).to_pylist() for c in columns]):
                if (annulus, part) != now:
                    if searchers:
                        yield searchers.results()
                    now, packs, searchers = (annulus, part), [], None
                if bounds is not None:
                    packs.append((ids, rows, bounds, vectors))
                elif packs:
                    searchers = searchers or _Searchers(space, count, packs)
                    searchers.meet(pivot, low, high, *(np.frombuffer(x, np.int64) for x in (ids, rows)), space.matrix(vectors))
        if searchers:
            yield searchers.results()
    return run


def largest_products(vectors: DataFrame, is_query: Column, count: int, scale: int = 256, ranges: int | None = None) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``count`` vectors with the largest inner products for each query.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are
    searched for among all rows. Equal scores go to the smaller vec_id.
    """
    whole = stored(whole_vectors(vectors, scale, is_query), "whole-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, asking, longest, size = whole.agg(F.count("*"), F.count_if("is_query"), F.max(square), F.max(F.size("vector"))).first()
    size = max(size or 0, 1)
    sample = whole.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    if len(sample):
        pivots, heights = choose_pivots(_padded(sample, size), PIVOTS, longest)
    else:
        pivots, heights, longest = np.zeros((1, size), np.int64), np.zeros(1), 0.0
    space = Space(size, longest, pivots, heights)

    ranges = ranges or min(RANGES, max(1, -(-n // BLOCK)))
    key = ["pivot", "distance", "row"]
    keyed = whole.mapInArrow(_keyed(space), "vec_id bigint, row bigint, is_query boolean, vector binary, pivot int, distance double")
    blocks = stored(
        keyed.repartitionByRange(ranges, *key).sortWithinPartitions(*key).mapInArrow(
            _blocks, "annulus bigint, pivot int, low double, high double, vec_ids binary, rows binary, queries binary, vectors binary"),
        "vector-blocks")
    # No more rows than ranges and pivots together.
    annuli = blocks.groupBy("annulus").agg(F.first("pivot").alias("pivot"), F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
    places = tuple(annuli[c].to_numpy() for c in ("annulus", "pivot", "low", "high"))
    parts = F.lit(max(1, -(-asking // QUERIES)))
    visits = blocks.mapInArrow(_visits(space, places, count),
                               "annulus bigint, vec_ids binary, rows binary, bounds binary, vectors binary")
    visits = visits.withColumn("part", F.pmod(F.xxhash64("rows"), parts))
    spread = blocks.drop("queries").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts.cast("bigint") - 1)))
    met = (
        visits.unionByName(spread, allowMissingColumns=True)
        .repartition("annulus", "part").sortWithinPartitions("annulus", "part", F.col("low").asc_nulls_first())
        .mapInArrow(_search(space, count), "query_row bigint, query_id bigint, vec_id bigint, score bigint")
    )
    best = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner products."""
    vectors = read(spark, sf_dir, "embeddings")
    return largest_products(vectors, vectors["vec_id"] % 50 == 0, 5)
