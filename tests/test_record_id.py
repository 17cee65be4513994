"""Record numbers are 1..N in id order whatever the order, gaps, repeats or partitioning of the input."""

from __future__ import annotations

import random

from orderstar.operators.record_id import current_with_record_id, id_ranges


def numbered(df, **options):
    return {r.k: r.record_id for r in current_with_record_id(df, "k", version="k", **options).collect()}


def ranks(keys):
    return {k: i + 1 for i, k in enumerate(sorted(set(keys)))}


def test_gap_free_and_repeatable(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1, 10_000_000), 5000)
    for parts, size in ((1, 1000), (7, 100), (13, 10_000_000)):
        rng.shuffle(keys)
        df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
        assert numbered(df, rows_per_range=size) == ranks(keys)


def test_one_far_id_does_not_crowd_the_others(spark):
    keys = [*range(1, 5001), 10**15, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    ranges = id_ranges(df, "k", min(keys), max(keys), len(keys), 100)
    assert sum(ranges.sizes.values()) == len(keys) and max(ranges.sizes.values()) <= 200
    assert numbered(df, rows_per_range=100) == ranks(keys)


def test_one_id_with_most_of_the_rows(spark):
    keys = [5] * 900 + list(range(300))
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    assert numbered(df, rows_per_range=100) == ranks(keys)


def test_small_and_empty_tables(spark):
    assert numbered(spark.createDataFrame([(-5,), (3,), (-100,)], "k long"), rows_per_range=1) == {-100: 1, -5: 2, 3: 3}
    assert numbered(spark.createDataFrame([(42,), (None,)], "k long")) == {42: 1}
    empty = current_with_record_id(spark.createDataFrame([], "k long"), "k", version="k")
    assert empty.count() == 0 and "record_id" in empty.columns
