"""A database warehouse is loaded in the order its foreign keys need."""

from __future__ import annotations

from orderstar.plans.jobs import refresh_warehouse
from orderstar.schemas import DIMENSIONS, FACTS, STAR_SCHEMAS
from orderstar.sources.warehouse import JdbcTarget


class Recorder(JdbcTarget):
    """Stands in for a database: notes deletes and inserts instead of sending them."""

    def __init__(self, spark):
        self.calls = []
        super().__init__(spark, "jdbc:none", {}, lambda sql: self.calls.append(("delete", sql.split()[-1])))

    def append(self, table, df):
        self.calls.append(("insert", table))
        assert not any(c.endswith("_record_id") for c in df.columns)


def test_facts_leave_before_dimensions_change_and_return_last(spark):
    target = Recorder(spark)
    refresh_warehouse(target, {t: spark.createDataFrame([], s) for t, s in STAR_SCHEMAS.items()}, "v1")
    first, middle, last = target.calls[:3], target.calls[3:-6], target.calls[-6:]
    assert sorted(first) == sorted(("delete", t) for t in FACTS)
    assert sorted(middle) == sorted((step, t) for t in DIMENSIONS for step in ("delete", "insert"))
    assert sorted(last) == sorted((step, t) for t in FACTS for step in ("delete", "insert"))
    for t in STAR_SCHEMAS:
        assert target.calls.index(("delete", t)) < target.calls.index(("insert", t))
