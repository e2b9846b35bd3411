"""Typing spreadsheet rows and matching them to file-backed points.

Both workbook layouts arrive as string cells.  Cleaning turns every row
into typed columns plus the first reason it is rejected; matching gives each
point the clean rows of its workbook that carry its source id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import config
from meterflow.functions import dates, numbers, text
from meterflow.sources.tables import DECLARATION_COLUMNS, EXPORT_COLUMNS

EXPORT_TABLE = "export_rows"
DECLARATION_TABLE = "declaration_rows"
TABLES = (EXPORT_TABLE, DECLARATION_TABLE)


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for failed, reason in checks:
        out = (F.when if out is None else out.when)(failed, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def raw_cells(columns: tuple[str, ...]) -> Column:
    """The row's cells joined by tabs, as kept in the rejects table."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in columns])


def _export_texts(rows: DataFrame) -> DataFrame:
    """Export cells trimmed once each; the parsers then read plain columns."""
    return rows.select(
        "row_id", "source_file", "ord", "loaded_at",
        text.source_id(F.col("point_de_prelevement")).alias("source_id"),
        F.lower(text.trim_whitespace(F.coalesce(F.col("index_ou_volume"), F.lit("")))).alias("label"),
        text.trim_whitespace(F.coalesce(F.col("date_de_mesure"), F.lit(""))).alias("date_text"),
        text.trim_whitespace(F.coalesce(F.col("date_de_fin"), F.lit(""))).alias("end_text"),
        numbers.number_text(F.col("mesure")).alias("value_text"),
        raw_cells(EXPORT_COLUMNS).alias("raw"),
    )


def clean_meter_export(rows: DataFrame) -> DataFrame:
    """Type export rows: id, metric, start and end dates and value, or a reason.

    Reasons, first failing: missing_id, unknown_metric, bad_date, bad_value,
    then missing_end for volume rows without a valid end date.  Each cell is
    trimmed once in a first projection and parsed from that column, so no
    parser repeats the trimming of its input.  ``date_text`` and ``value_text`` are
    the start date and value as they were read.
    """
    typed = _export_texts(rows).select(
        "row_id", "source_file", "ord", "loaded_at", "source_id",
        text.metric_of_label(F.col("label")).alias("metric_type"),
        dates.french_date_of_trimmed(F.col("date_text")).alias("date"),
        dates.french_date_of_trimmed(F.col("end_text")).alias("date_end"),
        numbers.number_of_text(F.col("value_text")).alias("value"),
        "raw", "date_text", "value_text",
    )
    reason = _first_reason(
        (F.col("source_id") == "", "missing_id"),
        (F.col("metric_type").isNull(), "unknown_metric"),
        (F.col("date").isNull(), "bad_date"),
        (F.col("value").isNull(), "bad_value"),
        ((F.col("metric_type") == config.VOLUME) & F.col("date_end").isNull(), "missing_end"),
    )
    return typed.withColumn("reason", reason)


def clean_declarations(rows: DataFrame) -> DataFrame:
    """Type declaration rows as volumes: id, start instant and value, or a reason.

    The end date is optional and never rejects a row; the rejected-volume and
    usage columns are not read.  A blank volume reads as 0.  As for exports,
    cells are trimmed once and parsed from the trimmed columns.
    """
    texts = rows.select(
        "row_id", "source_file", "ord", "loaded_at",
        text.source_id(F.col("id_point_de_prelevement")).alias("source_id"),
        text.trim_whitespace(F.coalesce(F.col("date_debut"), F.lit(""))).alias("date_text"),
        text.trim_whitespace(F.coalesce(F.col("date_fin"), F.lit(""))).alias("end_text"),
        numbers.number_text(F.col("volume_preleve_m3")).alias("value_text"),
        raw_cells(DECLARATION_COLUMNS).alias("raw"),
    )
    typed = texts.select(
        "row_id", "source_file", "ord", "loaded_at", "source_id",
        F.lit(config.VOLUME).alias("metric_type"),
        dates.mixed_date_of_trimmed(F.col("date_text")).alias("date"),
        dates.mixed_date_of_trimmed(F.col("end_text")).alias("date_end"),
        numbers.number_of_text(F.col("value_text")).alias("value"),
        "raw", "date_text", "value_text",
    )
    reason = _first_reason(
        (F.col("source_id") == "", "missing_id"),
        (F.col("date").isNull(), "bad_date"),
        (F.col("value").isNull(), "bad_value"),
    )
    return typed.withColumn("reason", reason)


def loaded_by(rows: DataFrame, run_at: dt.datetime | None) -> DataFrame:
    """Rows landed at or before ``run_at`` (all rows when it is None)."""
    if run_at is None:
        return rows
    return rows.filter(F.col("loaded_at") <= F.lit(run_at))


ROW_COLUMNS = [
    "connector", "source_table", "row_id", "source_file", "ord", "loaded_at", "source_id", "metric_type", "date", "value",
]


def clean_rows(export_rows: DataFrame, declaration_rows: DataFrame,
               run_at: dt.datetime | None,
               connectors: tuple[str, ...] = config.FILE_CONNECTORS) -> DataFrame:
    """Clean rows landed by ``run_at``, tagged by connector; only the connectors' sheets are read."""
    typed = typed_rows(export_rows, declaration_rows, run_at, connectors)
    return typed.filter(F.col("reason").isNull()).select(ROW_COLUMNS)


def typed_rows(export_rows: DataFrame, declaration_rows: DataFrame, run_at: dt.datetime | None,
               connectors: tuple[str, ...] = config.FILE_CONNECTORS) -> DataFrame:
    """The rows of ``clean_rows`` and the rejected ones, which have a ``reason`` and their ``raw`` cells."""
    tail = ["reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw")]
    export = clean_meter_export(loaded_by(export_rows, run_at)).select(
        F.lit(config.METER_EXPORT).alias("connector"), F.lit(EXPORT_TABLE).alias("source_table"),
        *ROW_COLUMNS[2:], *tail,
    )
    decl = clean_declarations(loaded_by(declaration_rows, run_at)).select(
        F.lit(config.VOLUME_DECLARATION).alias("connector"), F.lit(DECLARATION_TABLE).alias("source_table"),
        *ROW_COLUMNS[2:], *tail,
    )
    if config.VOLUME_DECLARATION not in connectors:
        return export
    return decl if config.METER_EXPORT not in connectors else export.unionByName(decl)


def landed_files(export_rows: DataFrame, declaration_rows: DataFrame,
                 run_at: dt.datetime | None) -> DataFrame:
    """Workbooks that have at least one row landed by ``run_at``, per connector.

    A ``groupBy`` with map-side combine: one small row per workbook leaves
    each task, whatever the number of sheet rows.
    """
    export = loaded_by(export_rows, run_at).select(
        F.lit(config.METER_EXPORT).alias("connector"), F.col("source_file").alias("file")
    )
    decl = loaded_by(declaration_rows, run_at).select(
        F.lit(config.VOLUME_DECLARATION).alias("connector"), F.col("source_file").alias("file")
    )
    return export.unionByName(decl).groupBy("connector", "file").agg(F.count("*").alias("n_rows"))


def file_points_status(file_points: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``missing_file``: the resolved file is empty or has no landed rows."""
    present = files.select("connector", "file", F.lit(True).alias("present"))
    return file_points.join(present, ["connector", "file"], "left").withColumn(
        "missing_file", (F.col("file") == "") | F.col("present").isNull()
    ).drop("present")


def match_rows_to_points(file_points: DataFrame, rows: DataFrame) -> DataFrame:
    """Each file point with the clean rows of its workbook carrying its source id.

    An equi-join on (connector, file, source id).  The points side is small;
    adaptive execution turns the join into a broadcast when its measured size
    allows and otherwise splits the partitions of hot ids (one id can hold a
    large share of all rows).  Points whose file is empty never match.
    """
    points = file_points.filter(F.col("file") != "").select(
        "point_key", "connector", "file", "source_point_id", "start"
    )
    matched = rows.join(
        points,
        (rows["connector"] == points["connector"])
        & (rows["source_file"] == points["file"])
        & (rows["source_id"] == points["source_point_id"]),
    )
    return matched.select(
        "point_key", points["connector"].alias("connector"), "source_point_id", "row_id", "ord",
        "metric_type", F.col("date").alias("ts"), "value", "start", "loaded_at", "source_table",
    )


def incremental_filter(matched: DataFrame) -> DataFrame:
    """Readings strictly after their point's start; equal to the start is late."""
    return matched.filter(F.col("ts") > F.col("start"))


def late_readings(matched: DataFrame) -> DataFrame:
    """Readings at or before their point's start, with the lag in whole days."""
    lag = F.floor(
        (F.unix_micros("start") - F.unix_micros("ts")) / F.lit(dates.MICROS_PER_DAY)
    ).cast("long")
    return matched.filter(F.col("ts") <= F.col("start")).select(
        "point_key", "row_id", "ts", "start", lag.alias("lag_days"), "loaded_at"
    )


def accepted_row_count(ok_file_points: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows kept per file point after cleaning and the cursor; 0 when none."""
    counts = kept.groupBy("point_key").agg(F.count("*").alias("row_count"))
    return ok_file_points.select("point_key", "connector").join(counts, "point_key", "left").select(
        "point_key", "connector", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def unmatched_sheet_rows(rows: DataFrame, file_points: DataFrame) -> DataFrame:
    """Clean rows that feed no point, counted per table, workbook and id."""
    points = file_points.filter(F.col("file") != "").select(
        "connector", F.col("file").alias("source_file"), F.col("source_point_id").alias("source_id")
    ).distinct()
    orphans = rows.join(points, ["connector", "source_file", "source_id"], "left_anti")
    return orphans.groupBy("source_table", "source_file", "source_id").agg(
        F.count("*").alias("n_rows"), F.min("date").alias("min_ts"), F.max("date").alias("max_ts")
    )
