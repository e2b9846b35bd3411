"""Flooring instants to the start of their UTC period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.dates import MICROS_PER_DAY

MICROS_PER_QUARTER_HOUR = 900_000_000
MICROS_PER_HOUR = 3_600_000_000


def _floor_micros(ts: Column, step: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def _day_number(ts: Column) -> Column:
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def _from_day_number(days: Column) -> Column:
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def quarter_hour(ts: Column) -> Column:
    return _floor_micros(ts, MICROS_PER_QUARTER_HOUR)


def hour(ts: Column) -> Column:
    return _floor_micros(ts, MICROS_PER_HOUR)


def day(ts: Column) -> Column:
    return _floor_micros(ts, MICROS_PER_DAY)


def week(ts: Column) -> Column:
    """Monday 00:00 UTC; day 0 of the epoch was a Thursday."""
    days = _day_number(ts)
    return _from_day_number(days - F.pmod(days + 3, F.lit(7)))


def _calendar(ts: Column, unit: str) -> Column:
    first = F.trunc(F.date_from_unix_date(_day_number(ts).cast("int")), unit)
    return _from_day_number(F.unix_date(first).cast("long"))


def month(ts: Column) -> Column:
    return _calendar(ts, "month")


def year(ts: Column) -> Column:
    return _calendar(ts, "year")


# Bucket start for each granularity label.
ALIGNERS = {
    "15_minutes": quarter_hour,
    "1 hour": hour,
    "1 day": day,
    "1 week": week,
    "1 month": month,
    "1 year": year,
}


def align(ts: Column, granularity: Column | str) -> Column:
    """Start of the bucket of ``ts`` at a granularity label or label column."""
    if isinstance(granularity, str):
        return ALIGNERS[granularity](ts)
    out = None
    for label, fn in ALIGNERS.items():
        out = (F.when if out is None else out.when)(granularity == label, fn(ts))
    return out
