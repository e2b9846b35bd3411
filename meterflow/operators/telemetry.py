"""Landed API responses to readings: station consumption and sensor messages.

Each landed response is one run.  A response is accepted only when its
status is 2xx and its body has the exact JSON types the connector expects;
one wrong type anywhere voids the whole response, while a bad timestamp only
drops that reading.  Bodies are parsed once into a variant column and every
later step reads that column; rows are not filtered between parse and
explode, so the parse is not duplicated into a pushed-down predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import config
from meterflow.functions import json as J
from meterflow.functions.dates import iso_timestamp


def _status_reason(status: Column, body: Column, v: Column, shape_ok: Column) -> Column:
    return (
        F.when(~F.coalesce(status.between(200, 299), F.lit(False)), F.lit("http_status"))
        .when(body.isNull(), F.lit("no_body"))
        .when(v.isNull(), F.lit("bad_json"))
        .when(~shape_ok, F.lit("bad_shape"))
        .otherwise(F.lit(None).cast("string"))
    )


# Stations ------------------------------------------------------------------

def _datapoint_ok(d: Column) -> Column:
    return J.is_string(J.field(d, "$.dateTime")) & J.is_number(J.field(d, "$.consumption"))


def _station_ok(s: Column) -> Column:
    return J.is_string(J.field(s, "$.stationID")) & J.all_of(
        J.as_array(J.field(s, "$.datapoints")), _datapoint_ok
    )


def check_station_responses(responses: DataFrame) -> DataFrame:
    """Adds ``v``, ``stations``, ``valid``, ``reason`` and the matched station.

    ``station_pos`` is the first station whose id equals the requested
    ``station_id`` exactly; later duplicates are ignored.
    """
    v = F.col("v")
    stations = J.as_array(J.field(v, "$.stations"))
    unknown = J.as_array(J.field(v, "$.unknownStationIds"))
    shape_ok = (
        J.all_of(stations, _station_ok)
        & J.is_number(J.field(v, "$.count"))
        & J.all_of(unknown, J.is_string)
    )
    checked = (
        responses.withColumn("v", J.parse(F.col("body")))
        .withColumn("stations", stations)
        .withColumn("reason", _status_reason(F.col("status"), F.col("body"), v, shape_ok))
        .withColumn("valid", F.col("reason").isNull())
    )
    ids = F.transform("stations", lambda s: F.try_variant_get(s, "$.stationID", "string"))
    pos = F.array_position(ids, F.col("station_id"))
    station_pos = F.when(F.col("valid") & (pos > 0), (pos - 1).cast("int"))
    unknown_ids = F.transform(
        J.as_array(J.field(v, "$.unknownStationIds")), lambda u: F.try_variant_get(u, "$", "string")
    )
    return (
        checked.withColumn("station_pos", station_pos)
        .withColumn(
            "datapoints",
            J.as_array(J.field(F.get("stations", F.col("station_pos")), "$.datapoints")),
        )
        .withColumn("listed_unknown", F.coalesce(F.array_contains(unknown_ids, F.col("station_id")), F.lit(False)))
        .withColumn(
            "run_reason",
            F.when(~F.col("valid"), F.col("reason"))
            .when(F.col("station_pos").isNull(), F.lit("station_not_found")),
        )
    )


def station_datapoints(checked: DataFrame, every_response: bool = False) -> DataFrame:
    """Every datapoint of the matched station, timestamp parsed or null.

    ``raw`` is the datapoint's JSON where its timestamp does not parse.  With
    ``every_response`` rows have their response's ``run_reason``, and a response without
    datapoints has one row, whose ``pos`` is null.
    """
    columns = ["response_id", "service_account", "station_id", "fetched_at"] + ["run_reason"] * every_response
    explode = F.posexplode_outer if every_response else F.posexplode
    rows = checked.select(
        *columns, explode(F.when(F.col("run_reason").isNull(), F.col("datapoints"))).alias("pos", "d")
    )
    d = F.col("d")
    # The time text is read from the variant once, then parsed from its column.
    texts = rows.select(*columns, "pos", "d", F.try_variant_get(d, "$.dateTime", "string").alias("time_text"))
    return texts.select(
        *columns, F.col("pos").cast("int").alias("pos"),
        iso_timestamp(F.col("time_text")).alias("ts"),
        F.try_variant_get(d, "$.consumption", "double").alias("value"), "d",
    ).select(*columns, "pos", "ts", "value", F.when(F.col("ts").isNull(), J.text_of(d)).alias("raw"))


# Sensors -------------------------------------------------------------------

def _channels(gs: Column) -> Column:
    """Channel values of ``genericSensor``: members of an object, or elements of an array."""
    return F.coalesce(F.map_values(J.as_object(gs)), J.as_array(gs))


def _channel_ok(c: Column) -> Column:
    return J.is_record(c) & J.optional_number(J.field(c, "$.sensorValue"))


def _message_ok(m: Column) -> Column:
    gs = J.field(m, "$.value.genericSensor")
    channels = _channels(gs)
    return (
        J.is_string(J.field(m, "$.streamId"))
        & J.is_string(J.field(m, "$.timestamp"))
        & J.is_record(J.field(m, "$.value"))
        & (gs.isNull() | F.coalesce(F.forall(channels, _channel_ok), F.lit(False)))
    )


def check_sensor_responses(responses: DataFrame) -> DataFrame:
    """Adds ``v``, ``messages``, ``n_messages``, ``valid`` and ``reason``."""
    v = F.col("v")
    shape_ok = J.all_of(F.col("messages"), _message_ok)
    return (
        responses.withColumn("v", J.parse(F.col("body")))
        .withColumn("messages", J.as_array(v))
        .withColumn("n_messages", F.size("messages"))
        .withColumn("reason", _status_reason(F.col("status"), F.col("body"), v, shape_ok))
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("run_reason", F.col("reason"))
    )


CHANNEL_VALUE = f"$.value.genericSensor['{config.SENSOR_CHANNEL}'].sensorValue"


def sensor_messages(checked: DataFrame, limit: Column | int | None = None,
                    every_response: bool = False) -> DataFrame:
    """Every message of valid responses with its channel reading.

    ``has_value`` marks messages whose channel '1' has a numeric sensorValue;
    ``ts`` is null when their timestamp does not parse.  With ``limit``, only
    positions below it are kept (the provider returns newest first).  ``raw`` and
    ``every_response`` are as for ``station_datapoints``.
    """
    columns = ["response_id", "service_account", "stream_id", "fetched_at"] + ["run_reason"] * every_response
    explode = F.posexplode_outer if every_response else F.posexplode
    rows = checked.select(
        *columns, "row_limit", "n_messages",
        explode(F.when(F.col("valid"), F.col("messages"))).alias("pos", "m"),
    )
    if limit is not None:
        lim = F.lit(limit) if isinstance(limit, int) else limit
        rows = rows.filter(F.col("pos") < lim)
    m = F.col("m")
    sensor_value = J.field(m, CHANNEL_VALUE)
    # The time text is read from the variant once, then parsed from its column.
    rows = rows.select(*columns, "pos", "m", F.try_variant_get(m, "$.timestamp", "string").alias("time_text"))
    return rows.select(
        *columns, F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(m, "$.streamId", "string").alias("message_stream"),
        iso_timestamp(F.col("time_text")).alias("ts"),
        F.when(J.is_number(sensor_value), F.try_variant_get(sensor_value, "$", "double")).alias("value"), "m",
    ).select(
        *columns, "pos", "message_stream", "ts", "value", F.when(F.col("ts").isNull(), J.text_of(m)).alias("raw"),
        F.col("value").isNotNull().alias("has_value"),
    )


def extract_sensor_channel(messages: DataFrame) -> DataFrame:
    """Index readings: messages with a channel value and a readable timestamp."""
    return messages.filter(F.col("has_value") & F.col("ts").isNotNull())


def cap_per_stream(checked: DataFrame, limit: int | None = None) -> DataFrame:
    """Messages at positions below the request limit of each valid response."""
    lim = F.col("row_limit") if limit is None else F.lit(limit)
    rows = checked.select(
        "response_id", "n_messages", lim.alias("lim"),
        F.posexplode(F.when(F.col("valid"), F.col("messages"))).alias("pos", "m"),
    )
    return rows.filter(F.col("pos") < F.col("lim")).select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        (F.col("n_messages") > F.col("lim")).alias("capped"),
    )
