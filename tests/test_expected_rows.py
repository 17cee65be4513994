"""Dimensions, facts and reports over a few made-up rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from orderstar import schemas
from orderstar.operators import dimensions, facts, reports
from orderstar.plans import mart

D = Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


NOW = ts("2023-01-01 00:00:00.1")
TABLES = {
    "sales_order": [
        (1, ts("2022-12-31 23:59:59"), ts("2022-12-31 23:59:59"), 1, 1, 1, 2, D("10.00"), 1, "2023-01-05", "2023-2-3", 1),
        *2 * [(1, ts("2022-12-31 23:59:59"), ts("2023-01-02 00:00:00.5"), 1, 1, 1, 3, D("10.00"), 1,
               "2023-01-05", "2023-2-3", 1)],
        (5, ts("2023-01-10 08:00:00.25"), ts("2023-01-10 14:20:52"), 2, 2, 2, 4, D("7.50"), 1,
         "2023-02-30", "2023-02-01", 2),
        (7, ts("2023-01-20"), NOW, 9, 99, 1, 1, D("5.00"), 2, None, None, None),
        (8, ts("2023-02-01"), NOW, 1, 3, 1, 5, D("10.00"), 1, None, None, 3),
        (9, ts("2023-01-11"), NOW, 2, 2, 2, None, D("1.00"), 1, None, None, 2),
        (10, ts("2023-02-02"), NOW, 1, 4, 1, 3, None, 1, None, None, 3)],
    "purchase_order": [
        (3, ts("2023-01-05 10:00:00"), NOW, 1, 7, "A-1", 10, D("1.50"), 1, "2023-02-01", "2023-02-29", 4),
        (4, ts("2023-01-06"), ts("2023-01-07"), 1, 7, "A-1", None, D("9.00"), 1, None, None, None),
        (4, ts("2023-01-06"), ts("2023-01-08"), 1, 7, "A-1", 30, D("2.50"), 1, None, None, None),
        (6, ts("2023-02-06"), NOW, 1, 7, "A-1", 5, None, 9, None, None, None)],
    "payment_type": [(1, "SALES_RECEIPT", NOW, NOW)],
    "staff": [(1, "Ann", "A", 1, "a@example.com", NOW, NOW), (2, "Bo", "B", 77, None, NOW, NOW),
              (3, "Cy", "C", 1, None, NOW, NOW), (4, "Di", "D", 1, None, NOW, NOW)],
    "department": [(1, "Sales ", "Leeds", None, NOW, NOW)],
    "currency": [(1, "EUR", NOW, NOW), (2, " usd", NOW, NOW)],
    "design": [(1, NOW, "Gizmo", "/a", "g", NOW), (2, NOW, "Gadget", "/a", None, NOW)],
    "counterparty": [(1, "Acme", 1, None, None, NOW, NOW), (2, "Bolt", None, None, None, NOW, NOW)],
    "address": [(1, "Rue 1", None, None, "Lyon", "01", " France", None, NOW, NOW),
                (2, "Rue 2", None, None, "Nice", "02", "FRANCE\u00a0", None, NOW, NOW),
                (3, "Gata 3", None, None, "Vik", "03", "Ísland", None, NOW, NOW)],
    "txn": [(1, "SALE", 1, None, NOW, NOW), (2, "SALE", 5, None, NOW, NOW)],
    "payment": [
        *[(i, NOW, NOW, None, 1, D(2) ** i, 1, 1, False, day, 0, 0) for i, day in enumerate(
            ["2023-05-31", "2023-05-30", "2023-05-01", "2023-04-30", "2023-03-02", "2023-03-01", "TBC"])],
        (7, NOW, NOW, None, 1, D(500), 1, 1, False, "2023-05-31", 0, 0),
        (7, NOW, ts("2023-02-01"), None, 1, D(500), 1, 1, True, "2023-05-31", 0, 0),
        (8, NOW, NOW, 1, 2, D(9), 1, 2, False, None, 0, 0),
        (9, NOW, NOW, 1, 1, D(12), 1, 1, True, "2023-02-07", 0, 0),
        (10, NOW, NOW, 1, 1, D(2), 1, 2, True, "2023-03-07", 0, 0),
        (11, NOW, NOW, 2, 2, D(20), 2, 1, True, "2023-02-04", 0, 0),
        (12, ts("2023-02-05"), NOW, 2, 2, D(5), 9, 1, True, "2023-01-31", 0, 0),
        (13, ts("2023-02-05"), NOW, None, 3, D(1), 9, 3, False, "2023-01-31", 0, 0)],
}
EXPECTED = {
    dimensions.dim_staff: [
        (1, "Ann", "A", "Sales ", "Leeds", "a@example.com"), (2, "Bo", "B", None, None, None),
        (3, "Cy", "C", "Sales ", "Leeds", None), (4, "Di", "D", "Sales ", "Leeds", None)],
    dimensions.dim_counterparty: [
        (1, "Acme", "Rue 1", None, None, "Lyon", "01", " France", None),
        (2, "Bolt", None, None, None, None, None, None, None)],
    dimensions.dim_transaction: [(1, "SALE", 1, 0), (2, "SALE", 5, 0)],
    dimensions.dim_design: [(1, "Gizmo", "/a", "g"), (2, "Gadget", "/a", None)],
    dimensions.dim_location: [
        (1, "Rue 1", None, None, "Lyon", "01", " France", None), (2, "Rue 2", None, None, "Nice", "02", "FRANCE\u00a0", None),
        (3, "Gata 3", None, None, "Vik", "03", "Ísland", None)],
    dimensions.dim_payment_type: [(1, "SALES_RECEIPT")],
    facts.fact_purchase_order: [
        (1, 3, dt.date(2023, 1, 5), "10:00:00.000001", dt.date(2023, 1, 1), "00:00:00.100000", 1, 7, "A-1", 10, D("1.5"), 1,
         dt.date(2023, 2, 1), None, 4),
        (2, 4, dt.date(2023, 1, 6), "00:00:00.000001", dt.date(2023, 1, 8), "00:00:00.000001", 1, 7, "A-1", 30, D("2.5"), 1,
         None, None, None),
        (3, 6, dt.date(2023, 2, 6), "00:00:00.000001", dt.date(2023, 1, 1), "00:00:00.100000", 1, 7, "A-1", 5, None, 9,
         None, None, None)],
    reports.sales_revenue_by_quarter: [
        (2022, 4, "Sales ", "EUR", 1, 3, D(30)), (2023, 1, None, "EUR", 2, 4, D(30)),
        (2023, 1, None, " usd", 1, 1, D(5)), (2023, 1, "Sales ", "EUR", 2, 8, D(50))],
    reports.staff_sales_leaderboard: [
        (1, "Ann", "A", "Sales ", 1, 3, 2), (2, "Bo", "B", None, 2, 4, 1),
        (3, "Cy", "C", "Sales ", 1, 5, 1), (4, "Di", "D", "Sales ", 1, 3, 2)],
    reports.order_amendment_report: [(1, 2, ts("2022-12-31 23:59:59"), ts("2023-01-02 00:00:00.5"), 2, 3, 1)],
    reports.uninvoiced_sales_orders: [
        (7, 1, dt.date(2023, 1, 20), D(5)), (8, 1, dt.date(2023, 2, 1), D(50)),
        (9, 2, dt.date(2023, 1, 11), None), (10, 1, dt.date(2023, 2, 2), None)],
    reports.sales_by_delivery_country: [("france", 3, 7), ("ísland", 2, 8), (None, 1, 1)],
    reports.monthly_revenue_growth: [
        ("EUR", "2022-12", D(30), None, None), ("EUR", "2023-01", D(30), D(30), 0.0),
        ("EUR", "2023-02", D(50), D(30), pytest.approx(2 / 3)), (" usd", "2023-01", D(5), None, None)],
    reports.top_designs_by_revenue: [
        ("EUR", 1, "Gizmo", D(80), 1), ("EUR", 2, "Gadget", D(30), 2), (" usd", 9, None, D(5), 1)],
    reports.unpaid_receivables_aging: [(1, "EUR", D(1), D(6), D(8), D(16), D(32), D(64))],
    reports.counterparty_mismatch_report: [(8, 1, "sale", 1, 2, 1)],
    reports.monthly_design_sales: [
        (1, "2022-12", "EUR", 1, 3, D(30)), (2, "2023-01", "EUR", 2, 4, D(30)), (9, "2023-01", " usd", 1, 1, D(5)),
        (1, "2023-02", "EUR", 2, 8, D(50))],
    reports.top_counterparties_by_revenue: [
        ("EUR", 1, "Acme", 3, D(80), 1), ("EUR", 2, "Bolt", 2, D(30), 2), (" usd", 1, "Acme", 1, D(5), 1)],
    reports.counterparty_running_total: [
        (1, "EUR", dt.date(2022, 12, 31), D(30), D(30)), (1, "EUR", dt.date(2023, 2, 1), D(50), D(80)),
        (1, "EUR", dt.date(2023, 2, 2), None, D(80)), (2, "EUR", dt.date(2023, 1, 10), D(30), D(30)),
        (2, "EUR", dt.date(2023, 1, 11), None, D(30)), (1, " usd", dt.date(2023, 1, 20), D(5), D(5))],
    reports.order_payment_reconciliation: [(1, D(30), D(12), D(2), D(20)), (5, D(30), D(25), D(0), D(5))],
    reports.payment_delay_report: [(2, 2, 1.0, 3, 0.5)],
    reports.payments_by_type_month: [
        ("2023-01", 1, "EUR", 9, D(639), D(512)), ("2023-01", 2, "EUR", 2, D(11), D(2)),
        ("2023-01", 1, " usd", 1, D(20), D(20)), ("2023-02", 1, None, 1, D(5), D(5)), ("2023-02", 3, None, 1, D(1), D(0))],
    reports.currency_exposure: [
        ("EUR", "2023-05", D(500), D(0), D(500)), ("EUR", "2023-02", D(12), D(0), D(12)),
        ("EUR", "2023-03", D(0), D(2), D(-2)), (" usd", "2023-02", D(20), D(0), D(20)), (None, "2023-01", D(5), D(0), D(5))],
    reports.purchase_spend_by_supplier_month: [
        (7, "2023-01", "EUR", 2, 40, D(90)), (7, "2023-02", None, 1, 5, None)],
    reports.purchase_price_trend: [
        ("A-1", "2023-01", "EUR", 2, 40, D(90), 2.25), ("A-1", "2023-02", None, 1, 0, D(0), None)],
    reports.order_to_cash_funnel: [
        ("2022-12", "EUR", 1, 1, 1, D(30), D(12)), ("2023-01", "EUR", 2, 1, 1, D(30), D(25)),
        ("2023-01", " usd", 1, 0, 0, D(5), D(0)), ("2023-02", "EUR", 2, 0, 0, D(50), D(0))],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="orderstar-rows-")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("EUR", "Euro"), ("EUR", "euro")], schemas.LOOKUP_SCHEMA).write.parquet(
        f"{root}/currency_lookup.parquet")
    return root


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_rows(spark, folder, query):
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert len(got) == len(EXPECTED[query])
    assert all(row in got for row in EXPECTED[query]), got


def test_currency_with_two_names(spark, folder):
    assert sorted(map(str, dimensions.dim_currency(spark, folder).collect())) == sorted(
        f"Row(currency_id={i}, currency_code={c!r}, currency_name={n!r})"
        for i, c, n in [(1, "EUR", "Euro"), (1, "EUR", "euro"), (2, " usd", None)])


def test_fact_and_flat_rows(spark, folder):
    first, second = facts.fact_sales_order(spark, folder).where("sales_order_id < 7").orderBy("sales_record_id").collect()
    assert tuple(first) == (1, 1, dt.date(2022, 12, 31), "23:59:59.000000", dt.date(2023, 1, 2), "00:00:00.500000",
                            1, 1, 3, D(10), 1, 1, None, dt.date(2023, 1, 5), 1)
    assert tuple(second) == (2, 5, dt.date(2023, 1, 10), "08:00:00.250000", dt.date(2023, 1, 10), "14:20:52.000001",
                             2, 2, 4, D("7.5"), 1, 2, dt.date(2023, 2, 1), None, 2)
    paid = facts.fact_payment(spark, folder).where("payment_id = 7").collect()
    assert [tuple(r) for r in paid] == [
        (8, 7, dt.date(2023, 1, 1), "00:00:00.100000", dt.date(2023, 2, 1), "00:00:00.000000", None, 1, D(500), 1, 1, True,
         dt.date(2023, 5, 31))]
    flat = {r[0]: tuple(r) for r in mart.sales_order_mart(spark, folder).collect()}
    assert len(flat) == 6
    assert flat[7] == (7, dt.date(2023, 1, 20), None, None, 1, D(5), D(5), None, "Acme", " France", None, None, None,
                       " usd", None, None)
