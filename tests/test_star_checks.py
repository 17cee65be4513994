"""Key and null checks equal brute-force counts; the calendar covers the facts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from orderstar.operators import quality
from orderstar.plans.star import build_star, dim_date, read_extract
from orderstar.schemas import STAR_KEYS, required_columns


def test_checks_equal_brute_force(spark, odd):
    sources, lookup = read_extract(spark, odd)
    star = build_star(spark, sources, lookup)
    tables = {t: [r.asDict() for r in df.collect()] for t, df in star.items()}

    want_pk = set()
    for t, rows in tables.items():
        key = STAR_KEYS[t]
        counts = Counter(None if r[key] is None else str(r[key]) for r in rows)
        want_pk |= {(t, k, n) for k, n in counts.items() if k is None or n > 1}
    got_pk = {(r.table_name, r.key_value, r.row_count) for r in quality.primary_key_problems(star).collect()}
    assert got_pk == want_pk

    want_nn = {(t, c, sum(1 for r in rows if r[c] is None)) for t, rows in tables.items() for c in required_columns(t)}
    got_nn = {(r.table_name, r.column_name, r.null_count) for r in quality.null_counts(star).collect()}
    assert got_nn == want_nn


def test_calendar_covers_every_fact_date(spark, sf001):
    days = sorted(r.date_id for r in dim_date(spark, sf001).collect())
    assert days == [days[0] + dt.timedelta(d) for d in range(len(days))]
    assert days[0] <= dt.date(2022, 11, 1) and days[-1] >= dt.date(2023, 4, 30)
    sources, lookup = read_extract(spark, sf001)
    star = build_star(spark, sources, lookup, numbered=False)
    for fact in ("fact_sales_order", "fact_purchase_order", "fact_payment"):
        df = star[fact]
        for c in [f.name for f in df.schema.fields if f.dataType.typeName() == "date"]:
            lo, hi = df.selectExpr(f"min({c})", f"max({c})").first()
            assert days[0] <= lo and hi <= days[-1]
