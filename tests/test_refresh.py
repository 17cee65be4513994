"""The warehouse refreshed from changed rows equals one built in full, also after a run that stopped."""

from __future__ import annotations

import pytest

from orderstar.plans import refresh
from orderstar.plans.star import build_star
from orderstar.schemas import STAR_TABLES, WAREHOUSE_SOURCES
from orderstar.sources.tables import read_lookup, read_source


def test_refresh_equals_a_full_build(spark, odd, scratch_dir, monkeypatch):
    sources, lookup = {t: read_source(spark, odd, t) for t in WAREHOUSE_SOURCES}, read_lookup(spark, odd)
    earlier = {t: rows.where("last_updated < timestamp_ntz'2023-03-01'") for t, rows in sources.items()}
    full = {when: build_star(spark, tables, lookup, cover_fact_dates=True, numbered=False)
            for when, tables in (("before", earlier), ("after", sources))}
    rows = {when: {t: set(map(tuple, df.collect())) for t, df in star.items()} for when, star in full.items()}

    refresh.refresh_changed(spark, earlier, lookup, scratch_dir)
    with monkeypatch.context() as stop:
        # Made to stop once the tables are written, before the run is committed.
        stop.setattr(refresh, "write_marker", lambda *_, **__: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_changed(spark, sources, lookup, scratch_dir)
    assert set(map(tuple, refresh.read_refreshed(spark, scratch_dir, "dim_staff").collect())) == rows["before"]["dim_staff"]

    counts = {r[0]: tuple(r)[1:] for r in refresh.refresh_changed(spark, sources, lookup, scratch_dir).collect()}
    for table in STAR_TABLES:
        old, new = rows["before"][table], rows["after"][table]
        assert set(map(tuple, refresh.read_refreshed(spark, scratch_dir, table).collect())) == new, table
        assert counts[table] == (len(old), len(new - old), len(old - new), len(new)), table
    again = refresh.refresh_changed(spark, sources, lookup, scratch_dir).collect()
    assert {r[2:4] for r in again} == {(0, 0)}
