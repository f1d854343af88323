"""Month and period expressions. A period is a yyyyMM long such as 202307."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, then one- or two-digit month and day: accepts both 2023/07/01 and 2023/7/1.
START_DATE_PATTERN = "yyyy/M/d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_start_date(c: Column | str) -> Column:
    """Parse a yyyy/M/d text; null when it does not parse."""
    return F.try_to_date(_col(c), START_DATE_PATTERN)


def parse_start_date(c: Column | str) -> Column:
    """Parse a yyyy/M/d text and fail the job on text that does not parse, whatever the ANSI mode."""
    raw = _col(c)
    parsed = try_parse_start_date(raw)
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable start date: "), raw))
                  .cast("date")).otherwise(parsed)


def period_year(period: Column | str) -> Column:
    """Year of a yyyyMM period, as a long."""
    return F.floor(_col(period) / 100).cast("long")


def period_month(period: Column | str) -> Column:
    """Month number of a yyyyMM period, as a long."""
    return F.pmod(_col(period), F.lit(100)).cast("long")


def month_index(period: Column | str) -> Column:
    """Months since year 0 for a yyyyMM period, so calendar months are consecutive integers."""
    return period_year(period) * 12 + period_month(period) - 1


def index_to_period(idx: Column | str) -> Column:
    """Inverse of month_index: back to a yyyyMM long."""
    i = _col(idx)
    return (F.floor(i / 12) * 100 + F.pmod(i, F.lit(12)) + 1).cast("long")


def month_label(period: Column | str) -> Column:
    """A yyyyMM period as text, such as '2023-07'."""
    return F.format_string("%04d-%02d", period_year(period), period_month(period))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a year and month."""
    return F.make_date(_col(year).cast("int"), _col(month).cast("int"), F.lit(1))
