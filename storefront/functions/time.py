"""Time helpers that do not depend on the session time zone.

UTC dates and hours are computed from the epoch, and shop wall-clock text is
read as written, so results stay the same whatever zone a session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
SHOP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SHOP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The two-digit UTC hour ('00' to '23') of an instant."""
    h = F.pmod(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)), F.lit(24))
    return F.lpad(h.cast("string"), 2, "0")


def shop_time(text: Column) -> Column:
    """Shop wall-clock text 'yyyy-MM-dd HH:mm:ss' as a timestamp read as written, else null.

    The value is interpreted in the session zone, which jobs pin to UTC.
    """
    return F.when(text.rlike(SHOP_TIME_PATTERN), F.try_to_timestamp(text, F.lit(SHOP_TIME_FORMAT)))


def shop_date(text: Column) -> Column:
    """Date part of valid shop wall-clock text, as written."""
    return F.when(
        text.rlike(SHOP_TIME_PATTERN) & F.try_to_timestamp(text, F.lit(SHOP_TIME_FORMAT)).isNotNull(),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def shop_hour(text: Column) -> Column:
    """Two-digit hour of valid shop wall-clock text, as written."""
    return F.when(
        text.rlike(SHOP_TIME_PATTERN) & F.try_to_timestamp(text, F.lit(SHOP_TIME_FORMAT)).isNotNull(),
        F.substring(text, 12, 2),
    )


def calendar_date(text: Column) -> Column:
    """Text 'yyyy-MM-dd' as a date when valid, else null ('0000-00-00' is invalid)."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_day(day: str | dt.date) -> dt.date:
    """A day parameter as a date; raises ValueError on an invalid date."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A timestamp parameter as an aware UTC datetime; naive values are UTC."""
    if isinstance(value, dt.datetime):
        t = value
    else:
        t = dt.datetime.fromisoformat(str(value))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def until_utc_day(ts: Column, last: dt.date) -> Column:
    """Range predicate on an instant column up to the end of a UTC day."""
    return ts < F.lit(day_start(last + dt.timedelta(days=1)))


def on_utc_days(ts: Column, first: dt.date, last: dt.date | None = None) -> Column:
    """Range predicate on an instant column covering whole UTC days.

    Written on the raw column so Parquet row-group statistics can skip data.
    """
    return (ts >= F.lit(day_start(first))) & until_utc_day(ts, last or first)
