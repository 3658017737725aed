"""The contiguous date range over which demand is measured."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import date_literal, month_index_from_date, order_date


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``; empty if ``last`` precedes ``first``.

    The bounds are literals, so filters on them are pushed down to the Parquet scan and no
    operator has to join a date dimension table.
    """

    first: date
    last: date

    @classmethod
    def spanning(
        cls, df: DataFrame, date_col: Column, end: date | None = None
    ) -> Calendar:
        """Build a calendar from the earliest ``date_col`` to the latest, or to ``end`` if given."""
        bounds = date_bounds(df, date_col).collect()[0]
        if bounds.first_day is None:
            return EMPTY_CALENDAR
        return cls(bounds.first_day, end or bounds.last_day)

    @classmethod
    def of_orders(cls, orders: DataFrame, end: date | None = None) -> Calendar:
        """Build the calendar spanning the order dates, as used by the product job."""
        return cls.spanning(orders, order_date(), end)

    @property
    def first_day(self) -> Column:
        return date_literal(self.first)

    @property
    def last_day(self) -> Column:
        return date_literal(self.last)

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    @property
    def weeks(self) -> int:
        """The number of Monday-to-Sunday weeks that overlap the calendar."""
        return (self.first.weekday() + self.days + 6) // 7 if self.days else 0

    @property
    def months(self) -> range:
        """The indices of the months that overlap the calendar."""
        if not self.days:
            return range(0)
        return range(
            month_index_from_date(self.first), month_index_from_date(self.last) + 1
        )

    @property
    def whole_months(self) -> range:
        """The indices of the months fully contained in the calendar."""
        is_month_end = self.last.day == 31 or (self.last + timedelta(days=1)).day == 1
        return self.months[
            0 if self.first.day == 1 else 1 : None if is_month_end else -1
        ]

    def widened(self, other: Calendar) -> Calendar:
        """Return the shortest calendar that covers both this one and ``other``."""
        if not (self.days and other.days):
            return self if self.days else other
        return Calendar(min(self.first, other.first), max(self.last, other.last))

    def contains(self, date_col: Column) -> Column:
        """Return whether ``date_col`` falls within the calendar."""
        return date_col.between(self.first_day, self.last_day)

    def position(self, date_col: Column) -> Column:
        """Return the zero-based day offset of ``date_col`` from the start of the calendar."""
        return F.datediff(date_col, self.first_day)


EMPTY_CALENDAR = Calendar(date(1970, 1, 2), date(1970, 1, 1))


def date_bounds(df: DataFrame, date_col: Column) -> DataFrame:
    """Return a single row with the min and max of ``date_col`` and the inclusive day count."""
    min_date = F.min(date_col)
    max_date = F.max(date_col)
    return df.agg(
        min_date.alias("first_day"),
        max_date.alias("last_day"),
        F.coalesce(F.datediff(max_date, min_date) + 1, F.lit(0)).alias("calendar_days"),
    )


def calendar_days(
    df: DataFrame, date_col: Column, end: date | None = None
) -> DataFrame:
    """Build a ``cal_date`` date spine from the earliest ``date_col`` to the latest, or ``end``."""
    start_date = F.col("first_day")
    end_date = F.col("last_day") if end is None else date_literal(end)
    bounds = date_bounds(df, date_col).filter(start_date <= end_date)
    return bounds.select(F.explode(F.sequence(start_date, end_date)).alias("cal_date"))
