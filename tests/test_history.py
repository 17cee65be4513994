"""Histories and archives give back every past state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.operators.history import counterparty_periods
from orderstar.sources import snapshots
from orderstar.sources.archive import compact_snapshots, restore_snapshot


def day(n: int) -> dt.datetime:
    return dt.datetime(2023, 1, n)


def test_periods_follow_names_and_addresses(spark):
    # Made-up counterparty: renamed on day 5 and back on day 7; its address is first known on day 3.
    names = [(1, "Old", 9, None, None, day(1), day(2)), (1, "New", 9, None, None, day(1), day(5)),
             (1, "New", 9, "other contact", None, day(1), day(6)), (1, "Old", 9, None, None, day(1), day(7)),
             (2, "No address", None, None, None, day(1), day(4))]
    places = [(9, "Street 1", None, None, "Ghent", "01", "BE", None, day(1), day(3)),
              (9, "Street 2", None, None, "Ghent", "01", "BE", None, day(1), day(9))]
    got = counterparty_periods(spark.createDataFrame(names + names[:1], schemas.SOURCE_SCHEMAS["counterparty"]),
                               spark.createDataFrame(places, schemas.SOURCE_SCHEMAS["address"]))
    rows = got.select("counterparty_id", "counterparty_legal_name", "counterparty_legal_address_line_1",
                      "valid_from", "valid_to").orderBy("counterparty_id", "valid_from").collect()
    assert [tuple(r) for r in rows] == [
        (1, "Old", None, day(2), day(3)), (1, "Old", "Street 1", day(3), day(5)), (1, "New", "Street 1", day(5), day(7)),
        (1, "Old", "Street 1", day(7), day(9)), (1, "Old", "Street 2", day(9), None),
        (2, "No address", None, day(4), None)]


def test_every_snapshot_comes_back(spark, scratch_dir):
    schema = schemas.SOURCE_SCHEMAS["payment_type"]
    raw, archive = f"{scratch_dir}/raw", f"{scratch_dir}/archive"
    # Made-up states: a row deleted and restored, one renamed, one with nulls.
    a, b, c = (1, "A", day(1), day(1)), (1, "B", day(1), day(2)), (2, None, day(1), None)
    states = {"s1": [a, c], "s2": [c], "s3": [a, c], "s4": [b, c], "s5": []}

    def commit(name):
        snapshots.write_table(spark.createDataFrame(states[name], schema), raw, "payment_type", name)
        snapshots.commit_snapshot(spark, raw, name, ["payment_type"])

    for step in (("s1", "s2"), ("s3", "s4", "s5"), ()):
        for name in step:
            commit(name)
        held = compact_snapshots(spark, raw, "payment_type", schema, archive)
    for name, rows in states.items():
        assert sorted(map(str, map(tuple, restore_snapshot(held, name).collect()))) == sorted(map(str, rows))
    assert held.count() == 4
    states["s0"] = [a]
    commit("s0")
    with pytest.raises(ValueError, match="older"):
        compact_snapshots(spark, raw, "payment_type", schema, archive)


def test_ended_series_are_written_once(spark, scratch_dir):
    schema = schemas.SOURCE_SCHEMAS["payment_type"]
    raw, archive = f"{scratch_dir}/raw", f"{scratch_dir}/archive"
    # Made-up rows: 1 is gone after the first snapshot, 2 stays, 3 comes last.
    places = {}
    for name, ids in (("s1", [1, 2]), ("s2", [2]), ("s3", [2, 3])):
        snapshots.write_table(spark.createDataFrame([(i, "A", day(1), day(1)) for i in ids], schema), raw, "payment_type", name)
        snapshots.commit_snapshot(spark, raw, name, ["payment_type"])
        held = compact_snapshots(spark, raw, "payment_type", schema, archive)
        places[name] = {r[0]: r[1] for r in held.select("payment_type_id", F.input_file_name()).collect()}
    assert places["s2"][1] == places["s3"][1] != places["s1"][1]
    assert places["s2"][2] != places["s3"][2]
    assert sorted((r.payment_type_id, r.first_snapshot, r.last_snapshot) for r in held.collect()) == [
        (1, "s1", "s1"), (2, "s1", "s3"), (3, "s3", "s3")]


def test_archive_is_written_with_the_smaller_codec(spark, scratch_dir):
    schema = schemas.SOURCE_SCHEMAS["payment_type"]
    raw = f"{scratch_dir}/raw"
    snapshots.write_table(spark.createDataFrame([(1, "A", day(1), day(1))], schema), raw, "payment_type", "s1")
    snapshots.commit_snapshot(spark, raw, "s1", ["payment_type"])
    held = compact_snapshots(spark, raw, "payment_type", schema, f"{scratch_dir}/archive")
    assert held.inputFiles() and all(f.endswith(".zstd.parquet") for f in held.inputFiles())
