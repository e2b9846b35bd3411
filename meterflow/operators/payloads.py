"""Nesting buckets into per-run payloads and rendering them as JSON.

A run is one connector execution: a file-backed catalog point, or one landed
API response.  Buckets stay flat until this step; nesting happens after
resampling, so a payload holds at most one value per bucket of its series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import config

ISO_MS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def group_series(resampled: DataFrame) -> DataFrame:
    """One row per (run, metric type): its buckets as (date, value) in date order.

    ``series_pos`` orders a run's series by the first input row that reached
    them.  The input is partitioned by ``run_key`` once; the series
    aggregation and the numbering window both reuse that partitioning.
    """
    by_run = resampled.repartition("run_key")
    series = by_run.groupBy("run_key", "metric_type", "granularity", "unit").agg(
        F.min("first_ord").alias("first_ord"),
        F.count("*").alias("n_values"), F.sum("n_readings").alias("n_readings"),
        F.sort_array(F.collect_list(F.struct(F.col("bucket").alias("date"), "value"))).alias("values"),
    )
    w = Window.partitionBy("run_key").orderBy("first_ord", "metric_type")
    return series.withColumn("series_pos", (F.row_number().over(w) - 1).cast("int"))


def reading_extent(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Earliest and latest raw reading of each successful run; null when none."""
    ext = readings.groupBy("run_key").agg(
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"), F.count("*").alias("n")
    )
    return runs.select("run_key").join(ext, "run_key", "left").select(
        "run_key", "min_ts", "max_ts", F.coalesce("n", F.lit(0)).cast("long").alias("n_readings")
    )


def series_summary(series: DataFrame) -> DataFrame:
    """Per run: the ordered series list and both kinds of bounds."""
    first = F.min_by(F.element_at("values", 1)["date"], "series_pos")
    last = F.max_by(F.element_at("values", -1)["date"], "series_pos")
    return series.groupBy("run_key").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "series_pos",
                    F.struct(
                        F.col("metric_type").alias("type"), "granularity", "unit", "values"
                    ).alias("metric"),
                )
            )
        ).alias("ordered"),
        first.alias("ref_min"), last.alias("ref_max"),
        F.min(F.element_at("values", 1)["date"]).alias("ext_min"),
        F.max(F.element_at("values", -1)["date"]).alias("ext_max"),
        F.sum("n_values").alias("n_values"), F.sum("n_readings").alias("n_readings"),
    ).select(
        "run_key", F.transform("ordered", lambda x: x["metric"]).alias("metrics"),
        "ref_min", "ref_max", "ext_min", "ext_max", "n_values", "n_readings",
    )


def payload_bounds(runs: DataFrame, series: DataFrame, bounds: str = "reference") -> DataFrame:
    """min_date and max_date of each payload.

    'reference' takes the first bucket of the lowest-positioned series and
    the last bucket of the highest one, so with two series min_date can
    exceed max_date; 'extent' takes the true range over all series.
    """
    lo, hi = ("ref_min", "ref_max") if bounds == "reference" else ("ext_min", "ext_max")
    summary = series_summary(series)
    return runs.select("run_key").join(summary, "run_key", "left").select(
        "run_key", F.col(lo).alias("min_date"), F.col(hi).alias("max_date")
    )


def provenance_columns(with_row_count: bool = True, source_type: str | None = None) -> list:
    """Source type and provider metadata of a run, by connector.

    ``source_type`` sets the type of runs whose connector is not built in.
    """
    c = F.col("connector")
    is_file = c.isin(*config.FILE_CONNECTORS)
    station = c == config.STATION_CONSUMPTION
    sensor = c == config.SENSOR_STREAM
    null = F.lit(None).cast("string")
    row_count = [F.when(is_file, F.col("row_count")).cast("long").alias("row_count")] if with_row_count else []
    return [
        F.col("source_point_id").alias("id_point_de_prelevement"),
        (F.lit(source_type) if source_type else F.when(is_file, "BATCH").otherwise("API")).alias("source_type"),
        c.alias("provider"),
        *row_count,
        F.when(c == config.VOLUME_DECLARATION, F.lit(config.DECLARATION_SHEET)).otherwise(null).alias("sheet_name"),
        F.when(station, F.lit(config.STATION_RESOLUTIONS["1 hour"])).otherwise(null).alias("resolution"),
        F.when(station, F.col("source_point_id")).alias("station_id"),
        F.when(sensor, F.col("source_point_id")).alias("stream_id"),
        F.when(sensor, F.lit(config.SENSOR_CHANNEL)).otherwise(null).alias("sensor_index"),
        F.when(station, F.lit(config.STATION_ENDPOINT))
        .when(sensor, F.lit(config.SENSOR_ENDPOINT)).otherwise(null).alias("endpoint"),
    ]


def tag_provenance(runs: DataFrame) -> DataFrame:
    """Source type and provider metadata of each run."""
    return runs.select("run_key", *provenance_columns())


RUN_COLUMNS = [
    "run_key", "connector", "service_account", "source_point_id", "point_id", "declarant_id",
    "context_id", "last_run_at", "row_count",
]


def build_envelopes(runs: DataFrame, series: DataFrame, bounds: str = "reference",
                    source_type: str | None = None) -> DataFrame:
    """One envelope per successful run, empty runs included.

    A file run with no readings has no series; an API run with none has one
    series of its metric with no values.  Neither has bounds.  The ``row_count`` of file
    runs is the number of readings in their series, unless ``runs`` has one.
    """
    summary = series_summary(series)
    c = F.col("connector")
    no_values = F.filter(
        F.array(F.struct(F.lit(None).cast("timestamp").alias("date"), F.lit(None).cast("double").alias("value"))),
        lambda x: F.lit(False),
    )
    empty_api = F.array(
        F.struct(
            F.when(c == config.SENSOR_STREAM, F.lit(config.INDEX)).otherwise(F.lit(config.VOLUME)).alias("type"),
            F.when(c == config.SENSOR_STREAM, F.lit("15_minutes")).otherwise(F.lit("1 hour")).alias("granularity"),
            F.lit(config.UNIT).alias("unit"),
            no_values.alias("values"),
        )
    )
    lo, hi = ("ref_min", "ref_max") if bounds == "reference" else ("ext_min", "ext_max")
    prov = provenance_columns(with_row_count=False, source_type=source_type)
    joined = runs.join(summary, "run_key", "left").select(
        *[runs[x] for x in runs.columns], *[summary[x] for x in summary.columns if x != "run_key"], *prov,
    )
    columns = list(runs.columns)
    if "row_count" not in columns:
        columns.append("row_count")
        read = F.coalesce("n_readings", F.lit(0)).cast("long")
        joined = joined.withColumn("row_count", F.when(c.isin(*config.FILE_CONNECTORS), read))
    metrics = F.coalesce(
        F.col("metrics"),
        F.when(c.isin(*config.API_CONNECTORS), empty_api).otherwise(F.filter(empty_api, lambda x: F.lit(False))),
    )
    source_metadata = F.struct(
        "provider", F.when(F.col("source_type") == "BATCH", F.col("row_count")).cast("long").alias("row_count"),
        "sheet_name", "resolution", "station_id", "stream_id", "sensor_index", "endpoint",
    )
    data = F.struct(
        "id_point_de_prelevement", "source_type", source_metadata.alias("source_metadata"),
        F.col(lo).alias("min_date"), F.col(hi).alias("max_date"), metrics.alias("metrics"),
    )
    envelope = F.struct(
        F.col("connector"), F.col("service_account").alias("serviceAccount"),
        F.col("source_point_id").alias("sourcePointId"), F.col("last_run_at").alias("lastRunAt"),
        data.alias("data"),
        F.struct("point_id", "declarant_id", "context_id", "last_run_at").alias("metadata"),
    )
    return joined.select(
        *columns, envelope.alias("envelope"),
        F.size(metrics).alias("n_series"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
    )


def envelope_json(envelope="envelope"):
    """JSON text of an envelope; null fields are omitted, dates are ISO UTC ms."""
    return F.to_json(envelope, {"timestampFormat": ISO_MS, "ignoreNullFields": "true"})


def serialize(envelopes: DataFrame) -> DataFrame:
    """Each envelope as one JSON document."""
    return envelopes.select("run_key", envelope_json().alias("json"))


def ingest_summary(envelopes: DataFrame) -> DataFrame:
    return envelopes.select("run_key", "connector", "source_point_id", "n_series", "n_values")


def keep_empty_points(envelopes: DataFrame) -> DataFrame:
    """Successful runs without readings; they still get a payload."""
    return envelopes.filter(F.col("n_values") == 0).select("run_key", "connector", "n_series")


def last_run_literal(run_at: dt.datetime):
    return F.lit(run_at).cast("timestamp")
