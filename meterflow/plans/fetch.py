"""Fetching from the platform and the providers, landed before it is used.

A fetcher is a function that takes a table of requests and returns it with ``status``,
``body`` and ``error``, one row each; ``sources.transport.request_table_fetch`` makes one
for HTTP.  Each job writes every answer beside its request first and works on the
written answers, so a request is sent once however often its answer is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import config
from meterflow.functions import buckets
from meterflow.operators import catalog, telemetry

Fetcher = Callable[[DataFrame], DataFrame]


def _landed(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _answers(requests: DataFrame, fetch: Fetcher, fetched_at: dt.datetime, path: str) -> DataFrame:
    """Answers beside their requests, each with an id that is settled by writing it."""
    answered = fetch(requests).withColumns(
        {"response_id": F.monotonically_increasing_id(), "fetched_at": F.lit(fetched_at)}
    )
    return _landed(answered, path)


def catalog_fetch(accounts: DataFrame, fetch_lists: Fetcher, fetch_contexts: Fetcher,
                  fetched_at: dt.datetime, out_dir: str) -> DataFrame:
    """Ask for the declarants of each ``service_account``, then for the points of each declarant.

    The second requests are made from the first answers: one for each listing of a
    declarant in a valid list.  An invalid list gives none and stops no other account.
    ``out_dir`` gets the answers as ``account_declarants`` and ``declarant_contexts``, ready
    for the catalog jobs, and with their requests under ``requests``.  Failed requests
    have an ``error`` there and no row in the two tables.

    Returns a row per request: ``service_account``, ``declarant_pos`` (-1 for lists),
    ``declarant_id``, ``status``, ``body`` and ``error``.
    """
    out_dir = out_dir.rstrip("/")
    asked = accounts.select("service_account").distinct()
    lists = _answers(asked, fetch_lists, fetched_at, f"{out_dir}/requests/lists")
    received = F.col("body").isNotNull() & F.col("error").isNull()
    tables = lists.filter(received).select("response_id", "service_account", "fetched_at", "body")
    listed = catalog.declarants(_landed(tables, f"{out_dir}/account_declarants.parquet"))
    wanted = listed.select("service_account", "declarant_pos", "declarant_id")
    contexts = _answers(wanted, fetch_contexts, fetched_at, f"{out_dir}/requests/contexts")
    contexts.filter(received).select(
        "response_id", "service_account", "declarant_id", "fetched_at", "body"
    ).write.mode("overwrite").parquet(f"{out_dir}/declarant_contexts.parquet")
    of_lists = lists.withColumns(
        {"declarant_pos": F.lit(-1), "declarant_id": F.lit(None).cast("string")}
    )
    columns = ["service_account", "declarant_pos", "declarant_id", "status", "body", "error"]
    return of_lists.select(*columns).unionByName(contexts.select(*columns))


def _latest_value() -> Column:
    """The value of the latest reading; the smallest of those at one time."""
    return -F.max(F.struct("ts", (-F.col("value")).alias("less")))["less"]


def api_refresh(requests: DataFrame, fetch: Fetcher, fetched_at: dt.datetime, out_dir: str) -> DataFrame:
    """Fetch what is new for every API-backed point and turn the answers into buckets.

    ``requests`` is the output of ``request_windows``.  ``out_dir`` gets three tables:
    ``answers``, every request with its answer or error; ``failures``, the points that got
    no usable answer, with a reason; and ``buckets``, which is returned: hourly sums for
    stations, the latest index of each quarter hour for sensors, and ``n_readings``.
    """
    out_dir = out_dir.rstrip("/")
    answers = _answers(requests, fetch, fetched_at, f"{out_dir}/answers")
    sent = F.col("error").isNull()
    of_station = F.col("connector") == config.STATION_CONSUMPTION
    stations = telemetry.check_station_responses(
        answers.filter(of_station & sent).withColumn("station_id", F.col("station_ids"))
    )
    sensors = telemetry.check_sensor_responses(answers.filter(~of_station & sent))

    failed = [checked.select("point_key", F.col("run_reason").alias("reason")) for checked in (stations, sensors)]
    unsent = answers.filter(~sent).select("point_key", F.col("error").alias("reason"))
    reasons = unsent.unionByName(failed[0]).unionByName(failed[1]).filter(F.col("reason").isNotNull())
    reasons.write.mode("overwrite").parquet(f"{out_dir}/failures")

    volumes = telemetry.station_datapoints(stations).filter(F.col("ts").isNotNull())
    indexes = telemetry.extract_sensor_channel(telemetry.sensor_messages(sensors))
    parts = [
        rows.groupBy("response_id", start(F.col("ts")).alias("bucket"))
        .agg(value.alias("value"), F.count("*").alias("n_readings"))
        .withColumn("metric_type", F.lit(metric))
        for rows, start, value, metric in (
            (volumes, buckets.hour, F.sum("value"), config.VOLUME),
            (indexes, buckets.quarter_hour, _latest_value(), config.INDEX),
        )
    ]
    points = answers.select("response_id", "point_key")
    found = parts[0].unionByName(parts[1]).join(points, "response_id")
    return _landed(found.select("point_key", "metric_type", "bucket", "value", "n_readings"), f"{out_dir}/buckets")
