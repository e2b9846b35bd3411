"""Reports over readings: volumes by declarant, consumption by meter, and days without readings.

Readings are reduced to days or months of one source before anything is joined or
ordered, so a source that holds a large share of all rows leaves each task as a few
rows, and a window never sees more than one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow import config
from meterflow.operators import sheets

SOURCE = ["connector", "source_file", "source_id"]
METER = ["source_table", "source_file", "source_id"]


def month_of(date: Column) -> Column:
    return F.trunc(date, "month")


def _file_sources(file_points: DataFrame) -> DataFrame:
    """Points with the sheet source they read; a point without a workbook reads none."""
    return file_points.filter(F.col("file") != "").withColumns(
        {"source_file": F.col("file"), "source_id": F.col("source_point_id")}
    )


def declarant_volumes(file_points: DataFrame, clean_rows: DataFrame, routed: DataFrame,
                      datapoints: DataFrame) -> DataFrame:
    """Volume each declarant withdrew per month, over the distinct sources of its points.

    Points of a declarant that share connector, workbook and source id are one
    source.  Repeated sheet rows count; station readings that come in several
    responses, whose windows overlap, count once.
    """
    owner = ["service_account", "declarant_id"]
    month = month_of(F.col("date")).alias("month")
    by_file = (
        clean_rows.filter(F.col("metric_type") == config.VOLUME)
        .groupBy(*SOURCE, month).agg(F.sum("value").alias("volume"))
    )
    files = _file_sources(file_points).select(*owner, *SOURCE).distinct()
    by_station = (
        datapoints.filter(F.col("ts").isNotNull())
        .select("service_account", F.col("station_id").alias("source_id"), "ts", "value").distinct()
        .groupBy("service_account", "source_id", month_of(F.col("ts")).alias("month"))
        .agg(F.sum("value").alias("volume"))
    )
    stations = (
        routed.filter(F.col("connector") == config.STATION_CONSUMPTION)
        .select(*owner, F.col("source_point_id").alias("source_id")).distinct()
    )
    columns = [*owner, "month", "volume"]
    volumes = files.join(by_file, SOURCE).select(*columns).unionByName(
        stations.join(by_station, ["service_account", "source_id"]).select(*columns)
    )
    return volumes.groupBy(*owner, "month").agg(
        F.sum("volume").alias("volume"), F.count("*").alias("n_sources")
    )


def daily_indexes(export: DataFrame, sensor_readings: DataFrame | None = None) -> DataFrame:
    """The latest index of every meter and UTC day.

    ``export`` is the output of ``clean_meter_export``.  Of sheet rows of one day the
    last in the workbook counts; of messages at one time, the greatest value, as a
    message can come in several responses.
    """
    # One number for both, since a number keeps the aggregation a hash aggregation.
    place = F.col("ord").cast("decimal(38,0)") * F.lit(10**18).cast("decimal(38,0)") + F.col("row_id")
    in_sheets = (
        export.filter(F.col("reason").isNull() & (F.col("metric_type") == config.INDEX))
        .groupBy(F.lit(sheets.EXPORT_TABLE).alias("source_table"), "source_file", "source_id",
                 F.to_date("date").alias("day"))
        .agg(F.max_by("value", place.cast("decimal(38,0)")).alias("index_value"))
    )
    if sensor_readings is None:
        return in_sheets
    by_sensor = (
        sensor_readings.groupBy(F.lit("sensor_responses").alias("source_table"), F.lit("").alias("source_file"),
                                F.col("stream_id").alias("source_id"), F.to_date("ts").alias("day"))
        .agg(F.max(F.struct("ts", "value"))["value"].alias("index_value"))
    )
    return in_sheets.unionByName(by_sensor)


def index_consumption(indexes: DataFrame) -> DataFrame:
    """Each day's index less that of the meter's last earlier day with a reading.

    ``fell`` marks days on which the index fell, by a change of meter or an error;
    nothing is corrected.  A meter has at most one row per day here, which bounds
    what its window orders.
    """
    earlier = Window.partitionBy(*METER).orderBy("day")
    linked = indexes.withColumns({
        "previous_day": F.lag("day").over(earlier), "previous_value": F.lag("index_value").over(earlier),
    })
    change = F.col("index_value") - F.col("previous_value")
    return linked.select(
        *METER, "day", "index_value", "previous_day", "previous_value", change.alias("consumption"),
        F.coalesce(change < 0, F.lit(False)).alias("fell"),
    )


def spread_volumes(clean: DataFrame) -> DataFrame:
    """Volumes per source and month, each spread evenly over the days that it covers.

    ``clean`` has ``source_table``, typed volume rows and ``date_end``.  A row covers
    ``date`` to ``date_end``, or ``date`` alone when the end is missing or earlier.
    ``booked`` adds whole volumes in the month of their ``date`` instead.  A row
    becomes one row per month, not per day.
    """
    first = F.to_date("date")
    last = F.greatest(first, F.coalesce(F.to_date("date_end"), first))
    rows = clean.select(*METER, "value", first.alias("first"), last.alias("last"))
    months = F.sequence(month_of(F.col("first")), month_of(F.col("last")), F.expr("INTERVAL 1 MONTH"))
    dealt = rows.withColumn("month", F.explode(months))
    end = F.least("last", F.last_day("month"))
    days = F.date_diff(end, F.greatest("first", "month")) + 1
    share = F.col("value") * days / (F.date_diff("last", "first") + 1)
    booked = F.when(F.col("month") == month_of(F.col("first")), F.col("value")).otherwise(0.0)
    return dealt.groupBy(*METER, "month").agg(
        F.sum(share).alias("volume"), F.sum(booked).alias("booked"), F.count("*").alias("n_rows")
    )


def meter_volume_check(spread: DataFrame, consumption: DataFrame) -> DataFrame:
    """Reported volume of each export meter and month beside what its index shows."""
    meter = ["source_file", "source_id", "month"]
    of_exports = F.col("source_table") == sheets.EXPORT_TABLE
    reported = spread.filter(of_exports).select(*meter, F.col("volume").alias("reported"))
    metered = (
        consumption.filter(of_exports).groupBy("source_file", "source_id", month_of(F.col("day")).alias("month"))
        .agg(F.sum("consumption").alias("metered"), F.bool_or("fell").alias("fell"))
    )
    return reported.join(metered, meter, "full").select(
        *meter, "reported", "metered", (F.col("reported") - F.col("metered")).alias("difference"),
        F.coalesce("fell", F.lit(False)).alias("fell"),
    )


def reading_days(file_points: DataFrame, clean_rows: DataFrame, routed: DataFrame,
                 datapoints: DataFrame, sensor_readings: DataFrame) -> DataFrame:
    """``point_key`` and ``day`` for every UTC day on which a point has a reading."""
    sheet_days = clean_rows.select(*SOURCE, F.to_date("date").alias("day")).distinct()
    in_files = _file_sources(file_points).select("point_key", *SOURCE).join(sheet_days, SOURCE)
    api_days = [
        rows.filter(F.col("ts").isNotNull()).select(
            F.lit(connector).alias("connector"), "service_account",
            F.col(id_column).alias("source_point_id"), F.to_date("ts").alias("day"),
        )
        for connector, id_column, rows in (
            (config.STATION_CONSUMPTION, "station_id", datapoints),
            (config.SENSOR_STREAM, "stream_id", sensor_readings),
        )
    ]
    answered = api_days[0].unionByName(api_days[1]).distinct()
    asked = routed.select("point_key", "connector", "service_account", "source_point_id")
    by_api = asked.join(answered, ["connector", "service_account", "source_point_id"])
    return in_files.select("point_key", "day").unionByName(by_api.select("point_key", "day"))


def coverage_gaps(routed: DataFrame, days: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The longest stretches of days between a point's start and the run without a reading.

    The days of the start and of the run are not looked at; they bound the first and
    the last stretch.  Days are compared with the one before, so a stretch costs one
    row however long it is.
    """
    bounds = routed.select(
        "point_key", F.to_date("start").alias("low"), F.to_date(F.lit(run_at)).alias("high")
    )
    marks = bounds.select("point_key", "high", F.explode(F.array("low", "high")).alias("day"))
    inside = days.join(bounds, "point_key").filter((F.col("day") > F.col("low")) & (F.col("day") < F.col("high")))
    seen = inside.select("point_key", "high", "day").distinct().unionByName(marks)
    before = F.lag("day").over(Window.partitionBy("point_key").orderBy("day"))
    last = F.date_sub("day", 1)
    return seen.withColumn("before", before).filter(F.date_diff("day", "before") > 1).select(
        "point_key",
        F.date_add("before", 1).alias("first_day"),
        last.alias("last_day"),
        (F.date_diff("day", "before") - 1).cast("long").alias("n_days"),
        (F.col("day") == F.col("high")).alias("ongoing"),
    )
