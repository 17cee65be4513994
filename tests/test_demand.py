"""Allocation, open orders and forecasts over a few made-up orders, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderstar.operators import allocation, demand
from orderstar.schemas import SOURCE_SCHEMAS


def order(i, day, units, price="1.00", design=1, customer=1, due=None, updated=None):
    at = dt.datetime.fromisoformat(day)
    return (i, at, updated or at, design, 1, customer, units, D(price) if price else None, 1, due, None, 1)


def receipt(i, day, amount, customer=1, kind=1, paid=True):
    at = dt.datetime.fromisoformat(day)
    return (i, at, at, 1, customer, D(amount) if amount else None, 1, kind, paid, None, 1, 1)


def frames(spark, orders, receipts=()):
    return (spark.createDataFrame(orders, SOURCE_SCHEMAS["sales_order"]),
            spark.createDataFrame(list(receipts), SOURCE_SCHEMAS["payment"]))


def test_receipts_pay_the_oldest_orders_first(spark):
    orders = [order(1, "2023-01-05", 10), order(2, "2023-01-02", 4), order(3, "2023-01-05", 6), order(4, "2023-01-06", None),
              order(5, "2023-01-01", 5, customer=2), order(6, "2023-01-01", 5, customer=None)]
    receipts = [receipt(1, "2023-01-03", "5.50"), receipt(2, "2023-01-01", "1.25"), receipt(3, "2023-02-01", "100.00"),
                receipt(4, "2023-01-01", "9.00", kind=2), receipt(5, "2023-01-01", "9.00", paid=False), receipt(6, "2023-01-01", None)]
    got = {(r.sales_order_id, r.payment_id): r.allocated for r in allocation.payment_allocation_of(*frames(spark, orders, receipts)).collect()}
    assert got == {(2, 2): D("1.25"), (2, 1): D("2.75"), (1, 1): D("2.75"), (1, 3): D("7.25"), (3, 3): D("6.00")}


def test_a_customer_with_most_orders_is_paid_exactly(spark):
    # Made up: one customer with 3,000 orders of uneven size, one of them very large.
    orders = [order(i, f"2023-01-{1 + i % 28:02d} {i % 24:02d}:00:00", 1 + i % 7, "0.33" if i != 500 else "9999999.99") for i in range(3000)]
    receipts = [receipt(i, f"2023-02-{1 + i % 28:02d}", f"{i % 50}.07") for i in range(1000)]
    found = allocation.payment_allocation_of(*frames(spark, orders, receipts)).collect()
    assert len({(r.sales_order_id, r.payment_id) for r in found}) == len(found)
    assert sum(r.allocated for r in found) == min(sum(o[6] * o[7] for o in orders), sum(r[5] for r in receipts))
    assert all(r.allocated > 0 for r in found)


def test_open_orders(spark):
    orders = [order(1, "2023-01-01 23:00", 5, due="2023-01-03"), order(2, "2023-01-02", None, due="2023-01-03"),
              order(3, "2023-01-05", 2, due="2023-01-06"), order(4, "2023-01-09", 2, due="2023-01-09"),
              order(5, "2023-01-01", 2, due="2023-02-30"), order(6, "2023-01-01", 2)]
    sales, _ = frames(spark, orders)
    got = sorted((r.day.day, r.open_orders, r.open_units) for r in demand.open_orders_by_day_of(sales).collect())
    assert got == [(1, 1, 5), (2, 2, 5), (3, 0, 0), (4, 0, 0), (5, 1, 2)]
    assert demand.open_orders_by_day_of(sales.where("false")).count() == 0


def test_forecast_counts_months_without_orders(spark):
    orders = [order(1, "2022-10-05", 8), order(2, "2022-12-05", 6), order(3, "2022-12-31", 3, design=2), order(4, "2022-11-30", None, design=3),
              order(5, "2022-11-30", 9, design=None)]
    sales, _ = frames(spark, orders)
    got = {tuple(r) for r in demand.design_demand_forecast_of(sales).collect()}
    assert got == {(1, "2023-01", 3, 6, 5.0), (2, "2023-01", 1, 3, 3.0), (3, "2023-01", 2, 0, 0.0)}
    other = {r.design_id: r.forecast_units for r in demand.design_demand_forecast_of(sales, weight=0.25).collect()}
    assert other[1] == pytest.approx(6.0)
