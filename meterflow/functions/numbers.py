"""French-formatted measurement text to finite doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.text import trim_whitespace

# A decimal number: optional sign, digits with at most one dot (one side may
# be empty), optional exponent.  Hexadecimal, 'NaN', 'Infinity' and suffixes
# such as Spark's '1d' are not numbers here.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def french_number(c: Column) -> Column:
    """Read a measurement cell; null when it is not a finite number.

    Every ASCII space is removed (thousands separator), then the first comma
    becomes the decimal mark.  Empty text, and a null cell, read as 0, the way
    a blank spreadsheet cell does.
    """
    return number_of_text(number_text(c))


def number_text(c: Column) -> Column:
    """The cell with ASCII spaces removed, the first comma made a dot, trimmed."""
    text = F.replace(F.coalesce(c, F.lit("")), F.lit(" "), F.lit(""))
    comma = F.instr(text, ",")
    text = F.when(comma > 0, F.overlay(text, F.lit("."), comma, F.lit(1))).otherwise(text)
    return trim_whitespace(text)


def number_of_text(text: Column) -> Column:
    """``french_number`` of text already prepared by ``number_text``.

    Only text the pattern accepts reaches the cast, so it never fails (a
    failing cast is far slower than the pattern test).  The only non-finite
    result left is an overflow such as '1e999'.
    """
    parsed = F.when(text == "", F.lit(0.0)).otherwise(
        F.when(text.rlike(DECIMAL_NUMBER), text).try_cast("double")
    )
    return F.when(F.abs(parsed) < F.lit(float("inf")), parsed)
