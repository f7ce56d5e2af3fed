"""Column expressions for dates, months and quarters.

Dates are parsed from a small set of explicit layouts; anything else is null
rather than guessed. All functions are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month lengths of a non-leap year, January to December; the scale of the
# typical-year profile, where February always has 28 days.
NOMINAL_MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

_ISO = r"^(\d{4})-(\d{2})-(\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})\z"


def _iso_text(text: Column) -> Column:
    """The text rewritten as yyyy-MM-dd when it has one of the accepted layouts."""
    us = F.concat_ws(
        "-",
        F.regexp_extract(text, _US, 3),
        F.lpad(F.regexp_extract(text, _US, 1), 2, "0"),
        F.lpad(F.regexp_extract(text, _US, 2), 2, "0"),
    )
    compact = F.concat_ws(
        "-",
        F.regexp_extract(text, _COMPACT, 1),
        F.regexp_extract(text, _COMPACT, 2),
        F.regexp_extract(text, _COMPACT, 3),
    )
    return (
        F.when(text.rlike(_ISO), F.substring(text, 1, 10))
        .when(text.rlike(_US), us)
        .when(text.rlike(_COMPACT), compact)
    )


def parse_date(text: Column) -> Column:
    """Date from ``yyyy-MM-dd[ HH:mm:ss]``, ``M/d/yyyy`` or ``yyyyMMdd``, else null.

    The whole text must match (no surrounding white space) and the date must
    exist in the calendar; a time of day is dropped.
    """
    return F.try_to_date(_iso_text(text), "yyyy-MM-dd")


def date_key(day: Column) -> Column:
    """The date as ``yyyyMMdd`` text."""
    return F.date_format(day, "yyyyMMdd")


def parse_date_key(text: Column) -> Column:
    """Inverse of :func:`date_key`: exactly eight digits forming a real date."""
    return F.when(text.rlike(_COMPACT), F.try_to_date(text, "yyyyMMdd"))


def month_end(day: Column) -> Column:
    """Last calendar day of the date's month."""
    return F.last_day(day)


def month_start(day: Column) -> Column:
    """First calendar day of the date's month."""
    return F.trunc(day, "month")


def previous_month_end(day: Column) -> Column:
    """Last day of the month before the date's month."""
    return F.date_sub(F.trunc(day, "month"), 1)


def days_in_month(day: Column) -> Column:
    """Real length of the date's month, leap years included."""
    return F.dayofmonth(F.last_day(day))


def nominal_month_days(month_no: Column) -> Column:
    """Length of month ``month_no`` (1..12) in a non-leap year."""
    return F.element_at(F.array(*[F.lit(d) for d in NOMINAL_MONTH_DAYS]), month_no)


def overlap_days(start: Column, end: Column, month_end_day: Column) -> Column:
    """Days of the inclusive period ``start..end`` inside the month ending on ``month_end_day``.

    Zero when the period and the month do not meet.
    """
    return F.greatest(
        F.lit(0),
        F.datediff(F.least(end, month_end_day), F.greatest(start, month_start(month_end_day))) + 1,
    )


def quarter_label(day: Column) -> Column:
    """``Q<n>_<yyyy>``, the reporting quarter of a date."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"), F.lit("_"), F.lpad(F.year(day).cast("string"), 4, "0"))


def file_name_date(file_name: Column) -> Column:
    """Date in the 8 characters before the last 11 of a feed file name, or null."""
    return F.when(
        F.length(file_name) >= 19,
        parse_date_key(F.substring(file_name, F.length(file_name) - 18, F.lit(8))),
    )
