"""Column expressions used by the star builders and reports.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python UDF. None of them depends on the session
time zone: timestamps here carry no zone, and times of day and months are cut
from the canonical text of a value instead of being formatted through a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.schemas import TOTAL

# yyyy-MM-dd with nothing before or after; the calendar check comes from the parser.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Text as a date when it is exactly yyyy-MM-dd and a real calendar day, else null.

    `try_to_date` alone would accept padded or single-digit forms such as
    ``2023-1-9``; the pattern check rejects those, and the strict parser then
    rejects impossible days such as ``2023-02-30``.
    """
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def is_invalid_iso_date(c: str | Column) -> Column:
    """True for non-null text that `parse_iso_date` turns into null."""
    s = _col(c)
    return s.isNotNull() & parse_iso_date(s).isNull()


def has_whole_second(ts: str | Column) -> Column:
    """True when a timestamp's fraction of a second is zero."""
    t = _col(ts)
    sec = F.extract(F.lit("SECOND"), t)
    return sec == F.floor(sec)


def pad_whole_second(ts: str | Column) -> Column:
    """Move a whole-second timestamp one microsecond later; others are unchanged.

    The warehouse's time-of-day format always carries a fraction, and the
    pipeline marks whole-second values this way (14:20:52 -> 14:20:52.000001).
    """
    t = _col(ts)
    return F.when(has_whole_second(t), t + F.expr("INTERVAL 1 MICROSECOND")).otherwise(t)


def date_part_of(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _col(ts).cast("date")


def time_part_of(ts: str | Column) -> Column:
    """Time of day of a zone-less timestamp as text HH:mm:ss.SSSSSS.

    Cut from the canonical text form (``yyyy-MM-dd HH:mm:ss[.f]``), whose
    fraction Spark prints without trailing zeros, so it is right-padded to six
    digits. Formatting with `date_format` would pass through the session zone
    and shift times that fall in a daylight-saving gap.
    """
    s = _col(ts).cast("string")
    frac = F.substring_index(s, ".", -1)
    has_frac = F.instr(s, ".") > 0
    return F.concat(
        F.substring(s, 12, 8), F.lit("."),
        F.rpad(F.when(has_frac, frac).otherwise(F.lit("")), 6, "0"),
    )


def month_text(d: str | Column) -> Column:
    """yyyy-MM of a date."""
    return F.substring(_col(d).cast("string"), 1, 7)


def zero_if_null(c: str | Column) -> Column:
    """Null becomes 0, cast to a 64-bit integer (order ids of a transaction)."""
    return F.coalesce(_col(c), F.lit(0)).cast("long")


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """Exact quantity times price as decimal(38,2); null if either is null."""
    return (_col(quantity).cast("decimal(20,0)") * _col(price)).cast(TOTAL)


def exact_sum(c: str | Column) -> Column:
    """Sum as decimal(38,2); nulls add nothing, an empty or all-null group gives 0."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(TOTAL)


def calendar_columns(d: str | Column) -> list[Column]:
    """The calendar dimension's columns for a date.

    day_of_week counts from Monday = 0; day and month names are spelled out
    in English, which `date_format` patterns EEEE and MMMM give for a date.
    """
    day = _col(d)
    return [
        day.alias("date_id"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.weekday(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
    ]


def trimmed_lower(c: str | Column) -> Column:
    """Leading and trailing white space, Unicode spaces too, removed, then Unicode lower case."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def contains_token(text: str | Column, token: str | Column) -> Column:
    """Case-sensitive substring test."""
    t = token if isinstance(token, Column) else F.lit(token)
    return F.instr(_col(text), t) > 0
