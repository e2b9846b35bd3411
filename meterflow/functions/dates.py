"""Sheet dates and API timestamps to UTC instants.

All results are independent of the session time zone: instants are built
from epoch arithmetic, and zoneless text is given an explicit ``Z`` before it
is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.text import trim_whitespace

MICROS_PER_DAY = 86_400_000_000

# Day 01-31, month 01-12 and a four-digit year from 0001; the day may pass the
# month's end and then rolls over.
FRENCH_DATE = r"^(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/(?!0000)[0-9]{4}$"
# Month 1-12 and day 1-31, one or two digits each, then a year of four digits
# from 0001 or of two digits.
US_DATE = r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/((?!0000)[0-9]{4}|[0-9]{2})$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_MINUTES = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$"
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _midnight(month_start: Column, day: Column) -> Column:
    """UTC midnight of ``day`` counted from the first of the month.

    A day past the end of the month rolls into the next one.
    """
    days = F.unix_date(month_start) + day - 1
    return F.timestamp_micros(days.cast("long") * F.lit(MICROS_PER_DAY))


def french_date(c: Column) -> Column:
    """Read exactly ``dd/MM/yyyy`` as UTC midnight; null for anything else.

    Month must be 01-12 and day 01-31; ``31/02/2026`` rolls to 3 March.
    """
    return french_date_of_trimmed(trim_whitespace(F.coalesce(c, F.lit(""))))


def french_date_of_trimmed(text: Column) -> Column:
    """``french_date`` of text that is already trimmed.

    The pattern checks the ranges, so every cast it guards succeeds (a failing
    cast is far slower than the pattern test), and the text is read only four
    times, which is cheap when ``text`` is a column.
    """
    month_start = F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-01")
    ).try_cast("date")
    day = F.substring(text, 1, 2).try_cast("int")
    return F.when(text.rlike(FRENCH_DATE), _midnight(month_start, day))


def rolls_over(text: Column, date: Column) -> Column:
    """Whether trimmed ``text`` is a French date whose day lies past its month's end; ``date`` is its reading."""
    return text.rlike(FRENCH_DATE) & (F.date_format(date, "dd") != F.substring(text, 1, 2))


def iso_timestamp(c: Column) -> Column:
    """Read ISO-8601 text as an instant truncated to the millisecond.

    A date alone is UTC midnight, a date-time without zone is UTC, and an
    offset is converted.  Empty, non-ISO or impossible text gives null.
    """
    text = F.coalesce(c, F.lit(""))
    text = F.regexp_replace(text, ISO_MINUTES, "$1:00$2")
    with_zone = (
        F.when(text.rlike(ISO_DATE), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(ISO_DATETIME) & ~text.rlike(HAS_ZONE), F.concat(text, F.lit("Z")))
        .when(text.rlike(ISO_DATETIME), text)
    )
    return F.date_trunc("millisecond", with_zone.try_cast("timestamp"))


def us_date_of_trimmed(text: Column) -> Column:
    """``us_date`` of text that is already trimmed."""
    parts = F.split(text, "/")
    year_text = F.get(parts, 2)
    year = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year)
        .when(year < 50, year + 2000)
        .otherwise(year + 1900)
    )
    month_start = F.make_date(year, F.get(parts, 0).try_cast("int"), F.lit(1))
    return F.when(text.rlike(US_DATE), _midnight(month_start, F.get(parts, 1).try_cast("int")))


def us_date(c: Column) -> Column:
    """Read ``M/d/yyyy`` or ``M/d/yy`` as UTC midnight.

    Two-digit years 00-49 mean 20xx and 50-99 mean 19xx.
    """
    return us_date_of_trimmed(trim_whitespace(F.coalesce(c, F.lit(""))))


def mixed_date(c: Column) -> Column:
    """Declaration dates: French first, then ISO date or date-time, then US."""
    return mixed_date_of_trimmed(trim_whitespace(F.coalesce(c, F.lit(""))))


def mixed_date_of_trimmed(text: Column) -> Column:
    """``mixed_date`` of text that is already trimmed."""
    return F.coalesce(french_date_of_trimmed(text), iso_timestamp(text), us_date_of_trimmed(text))
