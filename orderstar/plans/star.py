"""Building the whole star (eight dimensions, three facts) from raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import dimensions as D
from orderstar.operators import facts as FA
from orderstar.schemas import EXTRACT_TABLES
from orderstar.sources.tables import read_lookup, read_source


def build_star(spark: SparkSession, sources: dict[str, DataFrame], lookup: DataFrame,
               calendar: tuple[dt.date, dt.date] | None = None,
               cover_fact_dates: bool = False, numbered: bool = True,
               key_stats: dict[str, tuple[int, int, int]] | None = None) -> dict[str, DataFrame]:
    """The eleven star tables as lazy DataFrames.

    ``calendar`` fixes the date dimension's range; with ``cover_fact_dates``
    the range is widened to every date of the three facts instead.
    ``sources`` may hold a ``payment_type`` table; otherwise the fixed
    payment-type codes are used. ``numbered=False`` leaves out the facts'
    record ids, for checks that do not need them. ``key_stats`` maps a fact
    source to its (least id, greatest id, rows) when already known.
    """
    ks = key_stats or {}
    star = {
        "dim_counterparty": D.build_dim_counterparty(sources["counterparty"], sources["address"]),
        "dim_currency": D.build_dim_currency(sources["currency"], lookup),
        "dim_design": D.build_dim_design(sources["design"]),
        "dim_location": D.build_dim_location(sources["address"]),
        "dim_payment_type": D.build_dim_payment_type(
            sources["payment_type"] if "payment_type" in sources else D.payment_type_codes(spark)),
        "dim_staff": D.build_dim_staff(sources["staff"], sources["department"]),
        "dim_transaction": D.build_dim_transaction(sources["txn"]),
        "fact_sales_order": FA.build_fact_sales_order(sources["sales_order"], numbered=numbered,
                                                      key_stats=ks.get("sales_order")),
        "fact_purchase_order": FA.build_fact_purchase_order(sources["purchase_order"], numbered=numbered,
                                                            key_stats=ks.get("purchase_order")),
        "fact_payment": FA.build_fact_payment(sources["payment"], numbered=numbered,
                                              key_stats=ks.get("payment")),
    }
    start, end = calendar or (D.DEFAULT_CALENDAR_START, D.DEFAULT_CALENDAR_END)
    if cover_fact_dates:
        start, end = D.calendar_bounds_covering(
            [FA.build_fact_sales_order(sources["sales_order"], numbered=False),
             FA.build_fact_purchase_order(sources["purchase_order"], numbered=False),
             FA.build_fact_payment(sources["payment"], numbered=False)], None, start, end)
    star["dim_date"] = D.build_dim_date(spark, start, end)
    return star


def read_extract(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The ten raw tables and the currency lookup stored under ``root``."""
    return {n: read_source(spark, root, n) for n in EXTRACT_TABLES}, read_lookup(spark, root)


def star_from_folder(spark: SparkSession, root: str, cover_fact_dates: bool = False) -> dict[str, DataFrame]:
    sources, lookup = read_extract(spark, root)
    return build_star(spark, sources, lookup, cover_fact_dates=cover_fact_dates)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covering the default range and every date of the three facts."""
    sources, _ = read_extract(spark, root)
    facts = [
        FA.build_fact_sales_order(sources["sales_order"], numbered=False),
        FA.build_fact_purchase_order(sources["purchase_order"], numbered=False),
        FA.build_fact_payment(sources["payment"], numbered=False),
    ]
    start, end = D.calendar_bounds_covering(facts)
    return D.build_dim_date(spark, start, end)
