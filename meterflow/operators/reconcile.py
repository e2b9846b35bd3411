"""Telling senders what became of their workbooks, and which ids they may have misspelled."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import config
from meterflow.functions import dates, text
from meterflow.operators import sheets


def _with_table(file_points: DataFrame) -> DataFrame:
    """File-backed points with the sheet table that their connector reads."""
    table = F.when(F.col("connector") == config.METER_EXPORT, F.lit(sheets.EXPORT_TABLE)).otherwise(
        F.lit(sheets.DECLARATION_TABLE)
    )
    return file_points.withColumn("source_table", table)


def workbook_report(typed: Mapping[str, DataFrame], file_points: DataFrame) -> DataFrame:
    """Rows of each workbook by what became of them; every row counts once.

    ``typed`` holds the cleaned rows of each sheet table, rejected ones included.  A
    row that feeds several points is delivered if it is newer than the earliest of
    their starts.  Rows are counted by id and date before they meet the points, so an
    id with a large share of the rows costs one row per day in the join.

    ``n_blank`` and ``n_rolled`` count accepted rows to look at again: a blank cell read
    as 0, and a day past the month's end read as one of the next month.
    """
    key = ["source_table", "source_file", "source_id"]
    clean = F.col("reason").isNull()
    rolled = F.coalesce(dates.rolls_over(F.col("date_text"), F.col("date")), F.lit(False))
    flagged = reduce(DataFrame.unionByName, (
        rows.select(
            F.lit(table).alias("source_table"), "source_file", clean.alias("clean"),
            # Rejected rows need no id or date, so each workbook's make one group.
            F.when(clean, F.col("source_id")).alias("source_id"), F.when(clean, F.col("date")).alias("date"),
            (clean & (F.col("value_text") == "")).alias("blank"), (clean & rolled).alias("rolled"),
        )
        for table, rows in typed.items()
    ))
    counted = flagged.groupBy(*key, "clean", "date").agg(
        F.count("*").alias("n"), F.count_if("blank").alias("n_blank"), F.count_if("rolled").alias("n_rolled")
    )
    starts = _with_table(file_points).filter(F.col("file") != "").groupBy(
        "source_table", F.col("file").alias("source_file"), F.col("source_point_id").alias("source_id")
    ).agg(F.min("start").alias("start"))
    fate = (
        F.when(~F.col("clean"), "n_rejected").when(F.col("start").isNull(), "n_unmatched")
        .when(F.col("date") > F.col("start"), "n_delivered").otherwise("n_late")
    )
    rows = counted.join(starts, key, "left").withColumn("fate", fate)
    fates = [
        F.sum(F.when(F.col("fate") == name, F.col("n")).otherwise(0)).alias(name)
        for name in ("n_rejected", "n_unmatched", "n_late", "n_delivered")
    ]
    return rows.groupBy("source_table", "source_file").agg(
        F.sum("n").alias("n_rows"), *fates, F.sum("n_blank").alias("n_blank"), F.sum("n_rolled").alias("n_rolled")
    )


def suggest_id_repairs(unmatched: DataFrame, file_points: DataFrame) -> DataFrame:
    """Points whose id is that of an unmatched group but for case, accents and white space.

    ``unmatched`` is the output of ``unmatched_sheet_rows``.  Only points of the group's
    sheet table are compared.  ``differs`` tells what to correct: the ``id``, the ``file``
    or ``both``.  An id of accents and white space alone resembles none.
    """
    groups = unmatched.withColumn("spelling", text.spelling(F.col("source_id")))
    points = _with_table(file_points).select(
        "source_table", "point_key", "source_point_id", "file",
        text.spelling(F.col("source_point_id")).alias("spelling"),
    )
    same_file = (F.col("file") == F.col("source_file")) & (F.col("file") != "")
    differs = (
        F.when(F.col("source_point_id") == F.col("source_id"), "file").when(same_file, "id").otherwise("both")
    )
    return groups.filter(F.col("spelling") != "").join(points, ["source_table", "spelling"]).select(
        "source_table", "source_file", "source_id", "point_key", "source_point_id", "file",
        differs.alias("differs"), "n_rows",
    )
