"""Approximate answers stay within their stated error bounds of brute-force answers."""

from __future__ import annotations

import math

from orderstar import reference_sql
from orderstar.operators import approx, logs
from tests.compare import duckdb_rows


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r.month: r.customers for r in approx.approx_distinct_customers_by_month(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, reference_sql.statement("exact_distinct_customers_by_month"))
    exact = dict(exact)
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_order_value_quantiles_within_two_percent(spark, sf001):
    got = {r.currency_code: r for r in approx.order_value_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
        cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1)
        SELECT cu.currency_code, CAST(so.units_sold AS DOUBLE) * CAST(so.unit_price AS DOUBLE)
        FROM so JOIN cu ON so.currency_id = cu.currency_id
        WHERE so.units_sold IS NOT NULL AND so.unit_price IS NOT NULL""")
    by_code = {}
    for code, v in rows:
        by_code.setdefault(code, []).append(v)
    assert set(got) == set(by_code)
    for code, values in by_code.items():
        assert got[code].order_count == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = _exact_quantile(values, q)
            assert abs(getattr(got[code], name) - want) <= 0.02 * abs(want), (code, name)


def test_frequent_item_codes_bounds(spark, sf001):
    got = {r.item_code: r for r in approx.frequent_item_codes(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        WITH po AS (SELECT * FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1)
        SELECT item_code, count(*) FROM po GROUP BY 1""")
    n = sum(c for _, c in rows)
    exact = dict(rows)
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
    for code, r in got.items():
        assert exact[code] >= 0.005 * n
        assert exact[code] - 0.005 * n <= r.order_count <= exact[code]
        assert abs(r.share - r.order_count / n) < 1e-12


def test_stage_duration_percentiles(spark, sf001):
    got = {(r.stage, r.day): r for r in logs.stage_duration_percentiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT DISTINCT stage, CAST(ts AS DATE) AS day, ts, ingested_at, log_stream,
               CAST(regexp_extract(message, 'Duration: ([0-9.]+)', 1) AS DOUBLE) AS ms, message
        FROM run_log WHERE starts_with(message, 'REPORT')""")
    groups = {}
    for stage, day, *_rest in rows:
        groups.setdefault((stage, day), []).append(_rest[3])
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].runs == len(values)
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            want = _exact_quantile(values, q)
            assert abs(getattr(got[k], name) - want) <= 0.02 * abs(want)
