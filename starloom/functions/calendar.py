"""Calendar attributes of a day, as the time dimension stores them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """The day range the warehouse knows: both years included."""

    start_year: int = 2015
    end_year: int = 2026

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.start_year, 1, 1)

    @property
    def last_day(self) -> dt.date:
        return dt.date(self.end_year, 12, 31)

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def contains(self, day: Column) -> Column:
        return day.between(F.lit(self.first_day), F.lit(self.last_day))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(day) -> Column:
    """Integer key ``yyyyMMdd`` of a date."""
    day = _col(day)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def is_weekday(day) -> Column:
    """Monday to Friday.  ``weekday`` counts 0 = Monday."""
    return F.weekday(_col(day)) < 5


def day_type(weekday_flag) -> Column:
    return F.when(_col(weekday_flag), F.lit("Weekday")).otherwise(F.lit("Weekend"))


def quarter_label(month) -> Column:
    """'Q1' to 'Q4' from a month number."""
    month = _col(month)
    return F.concat(F.lit("Q"), (F.floor((month - 1) / 3) + 1).cast("string"))


def season(month) -> Column:
    """Seasons follow the quarters: Jan-Mar Winter, Apr-Jun Spring,
    Jul-Sep Summer, Oct-Dec Fall."""
    month = _col(month)
    return (F.when(month <= 3, F.lit("Winter"))
            .when(month <= 6, F.lit("Spring"))
            .when(month <= 9, F.lit("Summer"))
            .otherwise(F.lit("Fall")))


def half_year(month) -> Column:
    month = _col(month)
    return F.when(month <= 6, F.lit("H1")).otherwise(F.lit("H2"))


def year_of_key(key) -> Column:
    """Year of a ``yyyyMMdd`` key without a calendar lookup."""
    return (_col(key) / 10000).cast("int")


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone:
    whole days since the epoch, counted from the instant itself."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
