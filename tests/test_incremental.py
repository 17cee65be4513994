"""The log-structured incremental extract equals a full extract reduced to current rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderstar.operators.current import current_source
from orderstar.plans.merge import compact_state, current_state, incremental_extract
from orderstar.schemas import SOURCE_SCHEMAS
from orderstar.sources.commits import committed_ids, new_id

T = dt.datetime


def _payments(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["payment"])


def test_runs_merge_newest_and_compaction_keeps_state(spark, scratch_dir):
    root = f"{scratch_dir}/state"
    # Made-up payments: one settled later, one repeated identically, one arriving in the last run.
    first = [(1, T(2023, 1, 1), T(2023, 1, 1), 10, 5, Decimal("1.00"), 1, 1, False, "2023-01-05", 1, 2),
             (2, T(2023, 1, 2), T(2023, 1, 2), 11, 5, Decimal("2.00"), 1, 1, True, "2023-01-06", 1, 2),
             (2, T(2023, 1, 2), T(2023, 1, 2), 11, 5, Decimal("2.00"), 1, 1, True, "2023-01-06", 1, 2)]
    later = first + [(1, T(2023, 1, 1), T(2023, 2, 1), 10, 5, Decimal("1.00"), 1, 1, True, "2023-01-05", 1, 2)]
    last = later + [(3, T(2023, 3, 1), T(2023, 3, 1), 12, 6, None, 2, 3, True, None, 1, 3)]
    incremental_extract(spark, _payments(spark, first), root, "payment_id")
    incremental_extract(spark, _payments(spark, later), root, "payment_id")
    compact_state(spark, root, "payment_id")
    got = incremental_extract(spark, _payments(spark, last), root, "payment_id")
    want = current_source(_payments(spark, last), "payment")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    again = incremental_extract(spark, _payments(spark, last), root, "payment_id")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
    assert len(committed_ids(spark, root)) == 5
    assert sorted(map(tuple, current_state(spark, root, "payment_id").collect())) == \
        sorted(map(tuple, want.collect()))


def test_ids_increase_within_a_process():
    ids = [new_id() for _ in range(50)]
    assert ids == sorted(ids) and len(set(ids)) == 50
