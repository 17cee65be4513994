"""Merges into bucketed tables rewrite the touched buckets only and equal a rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderstar.sources.buckets import BucketedTable

SCHEMA = "id long, seen int, value string"


@pytest.fixture()
def table(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, "id", buckets=8)
    table.replace(spark.createDataFrame([(i, 1, "old") for i in range(100)], SCHEMA), "v1")
    return table


def rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_upsert_rewrites_touched_buckets_only(spark, table):
    changes = spark.createDataFrame([(7, 2, "new"), (7, 2, "new"), (8, 0, "stale"), (500, 1, "added")], SCHEMA)
    table.upsert(changes, [F.col("seen")], "v2")
    want = [(i, 2, "new") if i == 7 else (i, 1, "old") for i in range(100)] + [(500, 1, "added")]
    assert rows(table) == want
    rewritten = [b for b, version in table.places().items() if version == "v2"]
    assert 1 <= len(rewritten) <= 3 and len(table.places()) == 8
    table.upsert(changes, [F.col("seen")], "v3")
    assert rows(table) == want


def test_swap_replaces_and_removes_keys(spark, table):
    table.swap(spark.createDataFrame([(3,), (4,)], "id long"), spark.createDataFrame([(3, 2, "new")], SCHEMA), "v2")
    assert rows(table) == [(i, 2, "new") if i == 3 else (i, 1, "old") for i in range(100) if i != 4]


def test_no_changes_and_empty_tables(spark, table, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    table.upsert(none, [F.col("seen")], "v2")
    assert set(table.places().values()) == {"v1"} and len(rows(table)) == 100
    empty = BucketedTable(spark, f"{scratch_dir}/empty", "id")
    empty.replace(none, "v1")
    assert rows(empty) == []
    empty.upsert(spark.createDataFrame([(1, 1, "first"), (None, 1, "unnamed")], SCHEMA), [F.col("seen")], "v2")
    assert empty.read().count() == 2


def test_buckets_follow_the_number_of_rows(spark, scratch_dir):
    table = BucketedTable(spark, f"{scratch_dir}/grows", "id", bucket_rows=10)
    table.replace(spark.createDataFrame([(i, 1, "old") for i in range(25)], SCHEMA), "v1")
    assert len(table.places()) == 3
    table.upsert(spark.createDataFrame([(i, 2, "new") for i in range(20, 200)], SCHEMA), [F.col("seen")], "v2")
    assert len(table.places()) == 3
    table.upsert(spark.createDataFrame([(7, 2, "new")], SCHEMA), [F.col("seen")], "v3")
    assert len(table.places()) == 20 and set(table.places().values()) == {"v3"}
    table.swap(spark.createDataFrame([(9,)], "id long"), spark.createDataFrame([], SCHEMA), "v4")
    assert list(table.places().values()).count("v4") <= 1
    assert rows(table) == [(i, 2, "new") if i >= 20 or i == 7 else (i, 1, "old") for i in range(200) if i != 9]


def test_changes_are_counted_without_shuffling_whole_rows(spark, scratch_dir):
    table = BucketedTable(spark, f"{scratch_dir}/counted", "id", buckets=2)
    first = [(1, None, "a"), (2, 1, None), (3, 1, "same"), (None, 1, "unnamed")]
    table.replace(spark.createDataFrame(first, SCHEMA), "v1")
    assert table.count_changes(None, "v1") == (4, 0)
    # A null moves to another column, one row is new, one more has no key.
    table.swap(None, spark.createDataFrame([(1, 1, None), (2, 1, None), (4, 1, "new"), (None, 2, "unnamed")], SCHEMA), "v2")
    assert table.count_changes("v1", "v2") == (3, 1)
    assert sorted(map(str, table.changes("v1", "v2").collect())) == sorted(map(str, [
        *spark.createDataFrame([(1, None, "a", -1), (1, 1, None, 1), (4, 1, "new", 1), (None, 2, "unnamed", 1)],
                               SCHEMA + ", added bigint").collect()]))
