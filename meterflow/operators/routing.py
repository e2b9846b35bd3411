"""Routing catalog points to connectors, and what each point needs to run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import config


def _profile_lookup(index: int) -> Column:
    pairs = []
    for connector, profile in config.PROFILES.items():
        pairs += [F.lit(connector), F.lit(profile[index])]
    return F.create_map(*pairs)


def is_registered(connector: Column) -> Column:
    """Exact, case-sensitive match against the registered connector keys."""
    return F.coalesce(connector.isin(*config.CONNECTORS), F.lit(False))


def route_connectors(points: DataFrame) -> DataFrame:
    """Points whose connector is registered, with the connector's profile.

    The profile table has four entries, so it is a literal map lookup that
    Catalyst folds into the projection rather than a join.
    """
    routed = points.filter(is_registered(F.col("connector")))
    return routed.withColumns(
        {
            "metric": _profile_lookup(0)[F.col("connector")],
            "granularity": _profile_lookup(1)[F.col("connector")],
            "source_type": _profile_lookup(2)[F.col("connector")],
        }
    )


def unknown_connectors(points: DataFrame) -> DataFrame:
    """Points whose connector is not registered; they get no payload."""
    return points.filter(~is_registered(F.col("connector"))).withColumn(
        "reason", F.lit("unknown_connector")
    )


def resolve_start(routed: DataFrame, default_start: dt.datetime = config.DEFAULT_START) -> DataFrame:
    """Start instant: the cursor when there is one, else the default start.

    A cursor earlier than the default still wins (``coalesce``, not
    ``greatest``).
    """
    return routed.withColumns(
        {
            "start": F.coalesce(F.col("cursor"), F.lit(default_start)),
            "from_cursor": F.col("cursor").isNotNull(),
        }
    )


def resolve_source_file(routed: DataFrame,
                        default_export: str = config.DEFAULT_EXPORT_FILE,
                        default_declaration: str = config.DEFAULT_DECLARATION_FILE) -> DataFrame:
    """Workbook of each file-backed point: its own, or its connector's default.

    An empty file name falls back to the default for meter exports but is
    kept as is for declarations.
    """
    src = F.col("source_file")
    file = (
        F.when(
            F.col("connector") == config.METER_EXPORT,
            F.when(src.isNull() | (src == ""), F.lit(default_export)).otherwise(src),
        )
        .when(F.col("connector") == config.VOLUME_DECLARATION, F.coalesce(src, F.lit(default_declaration)))
    )
    return routed.filter(F.col("connector").isin(*config.FILE_CONNECTORS)).withColumn("file", file)


def iso_ms(ts: Column) -> Column:
    """ISO-8601 text with milliseconds and 'Z' (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def request_windows(started: DataFrame, run_at: dt.datetime,
                    row_limit: int = config.SENSOR_ROW_LIMIT) -> DataFrame:
    """One API request per station or sensor point, from its start to ``run_at``."""
    api = started.filter(F.col("connector").isin(*config.API_CONNECTORS))
    is_station = F.col("connector") == config.STATION_CONSUMPTION
    start, end = iso_ms(F.col("start")), iso_ms(F.lit(run_at))
    null = F.lit(None).cast("string")
    return api.select(
        "point_key", "connector", "service_account",
        F.when(is_station, F.col("source_point_id")).alias("station_ids"),
        F.when(is_station, start).alias("start_date"),
        F.when(is_station, end).alias("end_date"),
        F.when(is_station, F.lit(config.STATION_RESOLUTIONS["1 hour"])).otherwise(null).alias("resolution"),
        F.when(~is_station, F.col("source_point_id")).alias("stream_id"),
        F.when(~is_station, F.concat_ws(",", start, end)).alias("time_range"),
        F.when(~is_station, F.lit(row_limit)).cast("int").alias("row_limit"),
    )


def station_resolution(granularity: Column) -> Column:
    """Station API resolution for a granularity label; null for 15 minutes."""
    pairs = []
    for label, res in config.STATION_RESOLUTIONS.items():
        pairs += [F.lit(label), F.lit(res)]
    return F.try_element_at(F.create_map(*pairs), granularity)
