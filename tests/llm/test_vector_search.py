"""Exact vector search against all inner products, computed plainly."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderstar.llm import vector_search


def expected(rows: list[tuple], count: int) -> set[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for at, (i, q) in enumerate(whole):
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for n, (j, v) in enumerate(whole) if n != at)
            found |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:count], 1)}
    return found


def made_up_vectors(scale: float) -> list[tuple]:
    """Clusters of different lengths, one vector repeated in a third of all rows, and rows that take no part."""
    rng = random.Random(9)
    centres = [[rng.gauss(0, scale) for _ in range(6)] for _ in range(5)]
    near = lambda c: [x + rng.gauss(0, scale / 5) for x in c]
    rows = [(i, near(rng.choice(centres)) if i % 3 else centres[0]) for i in range(400)]
    odd = [None, [1.0, None], [float("nan")], [float("inf"), 1.0], [], [0.5], [-0.0, 0.001, -0.001]]
    return [*rows, *((1000 + i, v) for i, v in enumerate(odd)), (None, centres[1])]


@pytest.mark.parametrize("scale", [0.3, 5000.0, 1e6])
@pytest.mark.parametrize("ranges", [1, 9])
def test_search_equals_all_products(spark, scale, ranges):
    rows = made_up_vectors(scale)
    df = spark.createDataFrame([(*r, 1, "k") for r in rows], "vec_id long, embedding array<double>, row int, annulus string")
    got = vector_search.largest_products(df, F.col("vec_id") % 5 == 0, 5, ranges=ranges).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 5)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    none = spark.createDataFrame([], schema)
    assert vector_search.largest_products(none, F.col("vec_id") % 5 == 0, 5).count() == 0
    few = spark.createDataFrame([(5, [1.0]), (6, [0.5]), (7, [0.5])], schema)
    assert [tuple(r) for r in vector_search.largest_products(few, F.col("vec_id") == 5, 5).orderBy("rank").collect()] == [
        (5, 1, 6, 256 * 128), (5, 2, 7, 256 * 128)]


def test_repeated_ids_are_rows_of_their_own(spark):
    df = spark.createDataFrame([(5, [1.0]), (5, [1.0]), (6, [0.5])], "vec_id long, embedding array<float>")
    got = vector_search.largest_products(df, F.col("vec_id") == 5, 5).collect()
    assert sorted(tuple(r) for r in got) == [(5, 1, 5, 2**16)] * 2 + [(5, 2, 6, 2**15)] * 2
