"""Workbooks and fetched answers, landed once and read back as tables."""

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from meterflow import config, jobs
from meterflow.plans import fetch
from meterflow.plans.tables import BUCKETS, FAILURES, POINTS, REJECTS, JobTables

AT = dt.datetime(2026, 6, 1, 3, tzinfo=dt.timezone.utc)
ROW = ["P1", "volume", "05/02/2026", "06/02/2026", "12"]


def files(spark, contents):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def first_half(content):
    return content[: len(content) // 2]


def static(answers, keys):
    """A fetcher over made-up answers: bodies by the values of ``keys``."""
    def answer(asked):
        spark = asked.sparkSession
        schema = ", ".join(f"{k} string" for k in keys) + ", status int, body string, error string"
        return asked.join(spark.createDataFrame(answers, schema), keys, "left")
    return answer


@pytest.mark.parametrize("kind", ["station", "sensor"])
def test_refreshed_points_get_buckets_or_a_reason(spark, scratch, kind):
    run = "2026-06-01T03:00:00.000Z"
    connector = config.STATION_CONSUMPTION if kind == "station" else config.SENSOR_STREAM
    requests = spark.createDataFrame(
        [(f"k{i}", connector, "acc", f"s{i % 3}", "2026-05-01T00:00:00.000Z", run, "hour", f"s{i % 3}", f"x,{run}", 500)
         for i in range(4)],
        "point_key string, connector string, service_account string, station_ids string, start_date string, "
        "end_date string, resolution string, stream_id string, time_range string, row_limit int",
    )
    if kind == "station":
        points = [{"dateTime": f"2026-05-02T10:{m}:00Z", "consumption": m} for m in (10, 20)]
        station = {"stations": [{"stationID": "s0", "datapoints": points}], "count": 1, "unknownStationIds": []}
        none = {"stations": [], "count": 0, "unknownStationIds": ["s1"]}
        answers = [("s0", 200, json.dumps(station), None), ("s1", 200, json.dumps(none), None)]
        expected, unknown = (30.0, 2), "station_not_found"
    else:
        messages = [
            {"streamId": "s0", "timestamp": f"2026-05-02T10:{m}:00Z", "value": {"genericSensor": {"1": {"sensorValue": v}}}}
            for m, v in ((14, 9), (14, 8), (11, 7))
        ]
        answers = [("s0", 200, json.dumps(messages), None), ("s1", 200, '{"error": 1}', None)]
        expected, unknown = (8.0, 3), "bad_shape"
    answers.append(("s2", None, None, "missing_credential"))
    found = fetch.api_refresh(requests, static(answers, ["station_ids"]), AT, scratch).collect()
    assert {(r.point_key, r.value, r.n_readings) for r in found} == {("k0", *expected), ("k3", *expected)}
    reasons = {tuple(r) for r in spark.read.parquet(f"{scratch}/failures").collect()}
    assert reasons == {("k1", unknown), ("k2", "missing_credential")}
    assert spark.read.parquet(f"{scratch}/answers").count() == 4


def test_jobs_write_their_tables_once(spark, sf001):
    for _ in range(2):
        points = jobs.catalog_points(spark, sf001)
        buckets = jobs.meter_export_ingest(spark, sf001)
        missing = jobs.missing_stations(spark, sf001)
    at = config.DEFAULT_RUN_AT
    assert JobTables(spark, sf001, "catalog_points", at).read(POINTS).count() == points.count()
    ingest = JobTables(spark, sf001, "meter_export_ingest", at)
    assert ingest.read(BUCKETS).count() == buckets.count()
    cleaned = jobs.clean_meter_export(spark, sf001).filter("reason IS NOT NULL")
    assert 0 < ingest.read(REJECTS).count() <= cleaned.count()
    assert ingest.read(FAILURES) is not None
    assert JobTables(spark, sf001, "missing_stations").read(FAILURES).exceptAll(missing).isEmpty()
    assert JobTables(spark, sf001, "catalog_points", AT).read(POINTS) is None


def test_merging_keeps_points_that_a_run_lacks(spark, sf001):
    store = JobTables(spark, sf001, "merge-test")
    for rows in ([("a", 1), ("b", 1)], [("b", 2), ("c", 2)]):
        written = store.merge(POINTS, spark.createDataFrame(rows, "point_key string, n int"), "point_key")
        assert {tuple(r) for r in written.collect()} == set(rows)
    assert {tuple(r) for r in store.read(POINTS).filter(F.col("n") > 0).collect()} == {("a", 1), ("b", 2), ("c", 2)}
