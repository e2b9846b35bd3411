"""Identifier and label normalization."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterflow import config

# Characters removed from both ends of sheet text: ASCII tab, line feed,
# vertical tab, form feed, carriage return and space, no-break space, the
# Unicode space separators U+1680, U+2000 to U+200A, U+202F, U+205F and
# U+3000, the line and paragraph separators U+2028 and U+2029, and the byte
# order mark U+FEFF.
EDGE_WHITESPACE = (
    "\t\n\x0b\x0c\r \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000\u2028\u2029\ufeff"
)


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    Spark's one-argument ``trim`` only removes ASCII spaces, so tabs and
    no-break spaces around sheet ids would survive it; ``btrim`` with the
    full set is a plain character scan, not a regular expression.
    """
    return F.btrim(c, F.lit(EDGE_WHITESPACE))


def source_id(c: Column) -> Column:
    """Sheet point id: trimmed, case and inner spaces kept; null cell is ''."""
    return trim_whitespace(F.coalesce(c, F.lit("")))


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFD", text), na_action="ignore")


def spelling(c: Column) -> Column:
    """An id without what people vary when they write it: case, accents and white space.

    Spark has no function for canonical decomposition, so this one step runs in
    Python; apply it to distinct ids, not to sheet rows.
    """
    return F.lower(F.regexp_replace(_decomposed(c), r"[\p{Mn}\p{IsWhite_Space}]", ""))


def metric_type(c: Column) -> Column:
    """Map an export label to ``index`` or ``volume_preleve``; null otherwise."""
    return metric_of_label(F.lower(trim_whitespace(F.coalesce(c, F.lit("")))))


def metric_of_label(label: Column) -> Column:
    """``metric_type`` of a label already trimmed and lower-cased."""
    return (
        F.when(label == "index", F.lit(config.INDEX))
        .when(label == "volume", F.lit(config.VOLUME))
        .otherwise(F.lit(None).cast("string"))
    )
