"""Property tests: record ids equal their plain definition on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderstar.operators.record_id import current_with_record_id

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.sets(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=300),
       per_range=st.integers(min_value=1, max_value=500))
def test_record_id_is_rank_of_key(spark, keys, per_range):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    numbered = current_with_record_id(df, "k", version="k", rows_per_range=per_range)
    got = {r.k: r.record_id for r in numbered.collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(min_value=0, max_value=40), st.integers(min_value=0, max_value=5)),
                     min_size=1, max_size=200))
def test_current_rows_numbered(spark, rows):
    # Generated versions: (id, version); copies of a version are identical rows.
    df = spark.createDataFrame(rows, "k long, v long")
    got = sorted((r.k, r.v, r.record_id) for r in current_with_record_id(df, "k", version="v").collect())
    newest = {}
    for k, v in rows:
        newest[k] = max(v, newest.get(k, v))
    want = [(k, newest[k], i + 1) for i, k in enumerate(sorted(newest))]
    assert got == want
