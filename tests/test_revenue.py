"""Restated revenue and subtotals over a few made-up orders, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from orderstar.operators import revenue
from orderstar.schemas import SOURCE_SCHEMAS

T = dt.datetime


def order(i, created, updated, units, price="1.00", staff=1, currency=1):
    return (i, created, updated, 1, staff, 1, units, D(price) if price else None, currency, None, None, 1)


def test_revenue_moves_with_late_and_amended_orders(spark):
    orders = [
        order(1, T(2022, 12, 5), T(2022, 12, 5), 10),
        order(2, T(2022, 12, 6), T(2023, 2, 1), 5),  # reported two months late
        order(1, T(2022, 12, 5), T(2023, 3, 1), 99), order(1, T(2022, 12, 5), T(2023, 3, 9), 7),  # amended twice in a month
        order(1, T(2022, 12, 5), T(2023, 3, 9), 7),  # repeated
        order(3, T(2023, 2, 1), T(2023, 2, 1), 4, currency=None), order(3, T(2023, 2, 1), T(2023, 3, 2), 4, currency=2),
    ]
    frame = spark.createDataFrame(orders, SOURCE_SCHEMAS["sales_order"])
    got = {(r.order_month, r.currency_id, r.known_month): (r.order_count, r.revenue, r.change)
           for r in revenue.revenue_restatement_of(frame).collect()}
    assert got == {
        ("2022-12", 1, "2022-12"): (1, D(10), D(10)), ("2022-12", 1, "2023-01"): (1, D(10), D(0)),
        ("2022-12", 1, "2023-02"): (2, D(15), D(5)), ("2022-12", 1, "2023-03"): (2, D(12), D(-3)),
        ("2023-02", None, "2023-02"): (1, D(4), D(4)), ("2023-02", None, "2023-03"): (0, D(0), D(-4)),
        ("2023-02", 2, "2023-03"): (1, D(4), D(4)),
    }
    assert revenue.revenue_restatement_of(frame.limit(0)).count() == 0


def test_subtotals_differ_from_unknown_departments_and_keep_currencies_apart(spark):
    day = T(2023, 1, 1)
    staff = [(1, "A", "B", 1, None, day, day), (2, "C", "D", 9, None, day, day)]
    tables = {
        "sales_order": [order(1, day, day, 2), order(2, day, day, 3, staff=2), order(3, T(2023, 4, 1), day, 4),
                        order(4, day, day, 5, currency=2), order(5, day, day, 6, price=None, currency=2)],
        "staff": staff, "department": [(1, "Sales", "X", "Y", day, day)],
        "currency": [(1, "GBP", day, day), (2, "EUR", day, day)],
    }
    rows = revenue.sales_cube_of(*[spark.createDataFrame(r, SOURCE_SCHEMAS[t]) for t, r in tables.items()]).collect()
    got = {(r.currency_code, "all" if r.all_quarters else r.quarter, "all" if r.all_departments else r.department_name):
           (r.order_count, r.units, r.revenue) for r in rows}
    assert len(got) == len(rows)
    assert got == {
        ("GBP", "2023-Q1", "Sales"): (1, 2, D(2)), ("GBP", "2023-Q1", None): (1, 3, D(3)), ("GBP", "2023-Q2", "Sales"): (1, 4, D(4)),
        ("GBP", "2023-Q1", "all"): (2, 5, D(5)), ("GBP", "2023-Q2", "all"): (1, 4, D(4)),
        ("GBP", "all", "Sales"): (2, 6, D(6)), ("GBP", "all", None): (1, 3, D(3)), ("GBP", "all", "all"): (3, 9, D(9)),
        ("EUR", "2023-Q1", "Sales"): (2, 11, D(5)), ("EUR", "2023-Q1", "all"): (2, 11, D(5)),
        ("EUR", "all", "Sales"): (2, 11, D(5)), ("EUR", "all", "all"): (2, 11, D(5)),
    }
