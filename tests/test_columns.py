"""Column expressions: time-of-day text, padding, strict dates, calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderstar.functions import columns as C
from orderstar.operators.dimensions import build_dim_date


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_time_text_keeps_six_digits(spark):
    assert _one(spark, C.time_part_of, dt.datetime(2022, 11, 3, 14, 20, 52, 186000), "timestamp_ntz") == "14:20:52.186000"
    assert _one(spark, C.time_part_of, dt.datetime(2022, 11, 3, 14, 20, 52), "timestamp_ntz") == "14:20:52.000000"
    assert _one(spark, C.time_part_of, dt.datetime(2022, 11, 3, 0, 0, 0, 1), "timestamp_ntz") == "00:00:00.000001"


def test_time_text_ignores_session_zone(spark):
    # 01:30 on the day clocks go forward in London does not exist there; it must stay 01:30.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        ts = dt.datetime(2024, 3, 31, 1, 30, 0)
        assert _one(spark, C.time_part_of, ts, "timestamp_ntz") == "01:30:00.000000"
        assert _one(spark, C.date_part_of, ts, "timestamp_ntz") == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_whole_seconds_are_padded_by_one_microsecond(spark):
    assert _one(spark, C.pad_whole_second, dt.datetime(2022, 11, 3, 14, 20, 52), "timestamp_ntz") == \
        dt.datetime(2022, 11, 3, 14, 20, 52, 1)
    assert _one(spark, C.pad_whole_second, dt.datetime(2022, 11, 3, 14, 20, 52, 5), "timestamp_ntz") == \
        dt.datetime(2022, 11, 3, 14, 20, 52, 5)


def test_strict_dates(spark):
    valid = {"2024-02-29": dt.date(2024, 2, 29), "2022-11-10": dt.date(2022, 11, 10)}
    invalid = ["2023-02-30", "2023-13-01", "2023-1-9", " 2023-01-09", "", "TBC", "2023-01-09 ", "10/01/2023"]
    for text, want in valid.items():
        assert _one(spark, C.parse_iso_date, text, "string") == want
    for text in invalid:
        assert _one(spark, C.parse_iso_date, text, "string") is None, text
        assert _one(spark, C.is_invalid_iso_date, text, "string") is True, text
    assert _one(spark, C.is_invalid_iso_date, None, "string") is False


def test_default_calendar(spark):
    rows = build_dim_date(spark).orderBy("date_id").collect()
    assert len(rows) == 181
    first, last = rows[0], rows[-1]
    assert (first.date_id, first.day_of_week, first.day_name) == (dt.date(2022, 11, 1), 1, "Tuesday")
    assert (last.date_id, last.day_of_week, last.day_name) == (dt.date(2023, 4, 30), 6, "Sunday")
    thursday = [r for r in rows if r.date_id == dt.date(2022, 11, 3)][0]
    assert (thursday.day_of_week, thursday.day_name, thursday.month_name, thursday.quarter) == \
        (3, "Thursday", "November", 4)


def test_country_folding(spark):
    assert _one(spark, C.trimmed_lower, "  ÍSLAND ", "string") == "ísland"
