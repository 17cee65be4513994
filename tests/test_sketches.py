"""Distinct customers from stored daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest

from orderstar.operators import sketches
from orderstar.schemas import SOURCE_SCHEMAS
from tests.compare import duckdb_rows


@pytest.mark.parametrize("days", [1, 7, 90])
def test_estimates_are_within_five_percent(spark, sf001, scratch_dir, days):
    sketches.store_daily_customers(spark.read.parquet(f"{sf001}/sales_order.parquet"), f"{scratch_dir}/days")
    got = dict(map(tuple, sketches.customers_of_last_days(spark.read.parquet(f"{scratch_dir}/days"), days).collect()))
    _, rows = duckdb_rows(sf001, f"""
        WITH so AS (SELECT CAST(created_at AS DATE) AS d, counterparty_id AS c FROM sales_order
          QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
        o AS (SELECT DISTINCT d, c FROM so WHERE c IS NOT NULL),
        days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
        SELECT day, count(DISTINCT c) FROM days LEFT JOIN o ON d <= day AND d > day - {days} GROUP BY day""")
    assert set(got) == {day for day, _ in rows}
    assert all(abs(got[day] - n) <= 0.05 * n for day, n in rows)


def test_days_can_be_added_later_and_twice(spark, scratch_dir):
    # Made-up orders: two customers on the 1st, one of them and another on the 3rd.
    rows = [(i, dt.datetime(2023, 1, day), dt.datetime(2023, 1, day), 1, 1, customer, 1, None, 1, None, None, 1)
            for i, (day, customer) in enumerate([(1, 7), (1, 8), (3, 8), (3, 9), (3, None)])]
    for part in (rows[:2], rows[2:], rows[2:]):
        sketches.store_daily_customers(spark.createDataFrame(part, SOURCE_SCHEMAS["sales_order"]), f"{scratch_dir}/days")
    stored = spark.read.parquet(f"{scratch_dir}/days")
    for days, counts in ((1, [2, 0, 2]), (2, [2, 2, 2]), (3, [2, 2, 3])):
        assert [r.customers for r in sketches.customers_of_last_days(stored, days).orderBy("day").collect()] == counts
    assert sketches.customers_of_last_days(stored.where("false")).count() == 0
