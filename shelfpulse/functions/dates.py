"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(sortable(moment)).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a date literal. Plain ``lit`` cannot handle early sentinel dates like 0001-01-01."""
    return F.lit(day.isoformat()).cast("date")


def sortable(moment: datetime) -> str:
    """Format a naive datetime as an ISO 8601 string that sorts chronologically."""
    if moment.tzinfo is not None:
        raise ValueError(f"times are stored without a zone, but {moment} has one")
    return moment.isoformat(timespec="microseconds")


def order_date() -> Column:
    """Return ``o_orderdate`` as a date, even if the source stores a timestamp."""
    return F.col("o_orderdate").cast("date")


def ship_date() -> Column:
    """Return ``l_shipdate`` as a date, even if the source stores a timestamp."""
    return F.col("l_shipdate").cast("date")


def load_delay_days(business_date: Column) -> Column:
    """Return the days from a row's business date to its load date; negative if loaded early."""
    return F.datediff(F.col("loaded_at").cast("date"), business_date)


def month_index(day: Column | str) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_index_from_date(day: date) -> int:
    """Return the :func:`month_index` of a Python date."""
    return day.year * 12 + day.month - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def ntz_epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to fractional seconds since the Unix epoch."""
    return (moment - instant(datetime(1970, 1, 1))).cast("decimal(20,6)")


def ceil_to_date(moment: Column) -> Column:
    """Round ``moment`` up to a date; a timestamp at exactly midnight keeps its date."""
    day = moment.cast("date")
    return F.when(moment > day, F.date_add(day, 1)).otherwise(day)
