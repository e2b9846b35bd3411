"""Golden cases: column rules and one end-to-end payload per source kind.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meterflow.functions import buckets, dates, numbers, text
from meterflow.operators import sheets
from meterflow.plans.sync import SyncPlan
from meterflow.sources.tables import SCHEMAS, Landing

UTC = dt.timezone.utc


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


NUMBER_CASES = [
    ("1 234,5", 1234.5), ("1,234", 1.234), ("-3,5", -3.5), ("1e3", 1000.0), (".5", 0.5),
    ("5.", 5.0), ("+5", 5.0), ("", 0.0), ("   ", 0.0), (None, 0.0),
    ("1.234,5", None), ("1,234.5", None), ("1,2,3", None), ("12 m3", None), ("1d", None),
    ("1_000", None), ("NaN", None), ("Infinity", None), ("1e999", None), ("1 234", None),
    ("1 234", None), ("0x10", None),
    ("\t12,5\n", 12.5), ("-.5", -0.5), (".", None), ("1e", None), ("-", None), ("1,", 1.0),
]


def test_french_numbers(spark):
    df = one_col(spark, [c for c, _ in NUMBER_CASES]).select("x", numbers.french_number(F.col("x")).alias("v"))
    got = {r.x: r.v for r in df.collect()}
    for raw, want in NUMBER_CASES:
        assert got[raw] == want, raw


DATE_CASES = [
    ("05/02/2026", dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 5)),
    ("31/02/2026", dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 3)),
    ("32/01/2026", None, None),
    ("5/2/2026", None, dt.datetime(2026, 5, 2)),
    ("02/13/2026", None, dt.datetime(2026, 2, 13)),
    ("2/5/26", None, dt.datetime(2026, 2, 5)),
    ("2/5/75", None, dt.datetime(1975, 2, 5)),
    ("2026-02-05", None, dt.datetime(2026, 2, 5)),
    ("2026-01-01T08:00:00Z", None, dt.datetime(2026, 1, 1, 8)),
    (" 05/02/2026\t", dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 5)),
    ("", None, None),
    ("inconnu", None, None),
    ("00/01/2026", None, None),
    ("13/01/2026", dt.datetime(2026, 1, 13), dt.datetime(2026, 1, 13)),
    ("01/13/2026", None, dt.datetime(2026, 1, 13)),
    ("29/02/2025", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1)),
    ("01/01/0000", None, None),
    ("1/1/00", None, dt.datetime(2000, 1, 1)),
    ("12/31/99", None, dt.datetime(1999, 12, 31)),
    ("0/5/2026", None, None),
    ("13/13/2026", None, None),
    ("05/02/20260", None, None),
]


def test_sheet_dates(spark):
    df = one_col(spark, [c for c, _, _ in DATE_CASES]).select(
        "x", dates.french_date(F.col("x")).alias("f"), dates.mixed_date(F.col("x")).alias("m")
    )
    got = {r.x: (r.f, r.m) for r in df.collect()}
    for raw, french, mixed in DATE_CASES:
        assert got[raw] == (french, mixed), raw


TS_CASES = [
    ("2026-01-05T10:40:00Z", dt.datetime(2026, 1, 5, 10, 40)),
    ("2026-01-05T11:10:00+01:00", dt.datetime(2026, 1, 5, 10, 10)),
    ("2026-01-05T10:14:59.999Z", dt.datetime(2026, 1, 5, 10, 14, 59, 999000)),
    ("2026-01-05T10:14:59.9996Z", dt.datetime(2026, 1, 5, 10, 14, 59, 999000)),
    ("2026-01-01T07:30:00", dt.datetime(2026, 1, 1, 7, 30)),
    ("2025-12-15", dt.datetime(2025, 12, 15)),
    ("2026-01-05T10:01Z", dt.datetime(2026, 1, 5, 10, 1)),
    ("garbage", None), ("not-a-date", None), ("", None), ("2026-02-31", None),
    ("2026-01-05 10:00:00", None),
]


def test_iso_timestamps(spark):
    df = one_col(spark, [c for c, _ in TS_CASES]).select("x", dates.iso_timestamp(F.col("x")).alias("t"))
    got = {r.x: r.t for r in df.collect()}
    for raw, want in TS_CASES:
        assert got[raw] == want, raw


def test_bucket_starts(spark):
    rows = [
        (dt.datetime(2026, 1, 4, 23, 59, 59, 999000, tzinfo=UTC),
         ["2026-01-04 23:45", "2026-01-04 23:00", "2026-01-04", "2025-12-29", "2026-01-01", "2026-01-01"]),
        (dt.datetime(2026, 1, 5, tzinfo=UTC),
         ["2026-01-05 00:00", "2026-01-05 00:00", "2026-01-05", "2026-01-05", "2026-01-01", "2026-01-01"]),
        (dt.datetime(2026, 2, 28, 23, 20, tzinfo=UTC),
         ["2026-02-28 23:15", "2026-02-28 23:00", "2026-02-28", "2026-02-23", "2026-02-01", "2026-01-01"]),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ts timestamp")
    out = df.select("ts", *[buckets.ALIGNERS[g](F.col("ts")).alias(g) for g in buckets.ALIGNERS]).collect()
    got = {naive(r.ts.astimezone(UTC)) if r.ts.tzinfo else r.ts: r for r in out}
    for ts, want in rows:
        r = got[naive(ts)]
        for g, w in zip(buckets.ALIGNERS, want):
            assert r[g] == dt.datetime.fromisoformat(w), (ts, g)


def test_unicode_trim(spark):
    df = one_col(spark, ["\t P-1  ", "　a b ", "﻿"]).select(text.source_id(F.col("x")).alias("s"))
    assert [r.s for r in df.collect()] == ["P-1", "a b", ""]


# End-to-end ---------------------------------------------------------------

RUN_AT = dt.datetime(2026, 6, 1, 3, 0, tzinfo=UTC)
FETCHED = dt.datetime(2026, 5, 31, 3, 0)
LOADED = dt.datetime(2026, 2, 1)


def landing(spark, contexts_body, export=(), declarations=(), stations=(), sensors=()):
    # Made-up catalog: one account, one declarant with no name.
    frames = {
        "account_declarants": spark.createDataFrame(
            [(1, "sa-1", FETCHED, json.dumps({"data": [{"declarantUserId": "d-1"}]}))],
            SCHEMAS["account_declarants"]),
        "declarant_contexts": spark.createDataFrame(
            [(1, "sa-1", "d-1", FETCHED, json.dumps(contexts_body))], SCHEMAS["declarant_contexts"]),
        "export_rows": spark.createDataFrame(list(export), SCHEMAS["export_rows"]),
        "declaration_rows": spark.createDataFrame(list(declarations), SCHEMAS["declaration_rows"]),
        "station_responses": spark.createDataFrame(list(stations), SCHEMAS["station_responses"]),
        "sensor_responses": spark.createDataFrame(list(sensors), SCHEMAS["sensor_responses"]),
    }
    return Landing(spark, overrides=frames)


def legacy(points):
    return {"data": [{"contextId": "c-1", "points": points}]}


EXPORT_SHEET = [
    ("P-1", "Index", "10/01/2026", "", "100"),
    ("P-1", "VOLUME", "03/01/2026", "31/01/2026", "1 234,5"),
    ("P-1", "index", "10/01/2026", "", "90"),
    ("P-1", "volume", "03/01/2026", "04/01/2026", "0,5"),
    ("P-1", "volume", "02/01/2026", "03/01/2026", ""),
    ("P-1", "volume", "05/01/2026", "", "7"),
    ("P-1", "index", "01/01/2026", "", "80"),
    ("P-1", "debit", "06/01/2026", "", "7"),
    ("P-1", "index", "6/1/2026", "", "7"),
    ("", "index", "06/01/2026", "", "7"),
    ("p-1", "index", "06/01/2026", "", "7"),
]


def export_rows(file="x/export.xlsx"):
    return [(100 + i, file, i, LOADED, *cells) for i, cells in enumerate(EXPORT_SHEET)]


def envelope_of(plan):
    from meterflow.operators import payloads
    rows = payloads.serialize(plan.envelopes).collect()
    return {r.run_key: json.loads(r.json) for r in rows}


def test_meter_export_payload(spark):
    t = landing(spark, legacy([{"pointId": "pt-1", "sourcePointId": "P-1", "connector": "aquasys",
                                "sourceFile": "x/export.xlsx"}]), export=export_rows())
    plan = SyncPlan(t, run_at=RUN_AT)
    env = envelope_of(plan)
    assert list(env) == ["sa-1|0|0|0"]
    got = env["sa-1|0|0|0"]
    assert got == {
        "connector": "aquasys", "serviceAccount": "sa-1", "sourcePointId": "P-1",
        "lastRunAt": "2026-06-01T03:00:00.000Z",
        "data": {
            "id_point_de_prelevement": "P-1", "source_type": "BATCH",
            "source_metadata": {"provider": "aquasys", "row_count": 5},
            "min_date": "2026-01-10T00:00:00.000Z", "max_date": "2026-01-03T00:00:00.000Z",
            "metrics": [
                {"type": "index", "granularity": "1 day", "unit": "m3",
                 "values": [{"date": "2026-01-10T00:00:00.000Z", "value": 90.0}]},
                {"type": "volume_preleve", "granularity": "1 day", "unit": "m3",
                 "values": [{"date": "2026-01-02T00:00:00.000Z", "value": 0.0},
                            {"date": "2026-01-03T00:00:00.000Z", "value": 1235.0}]},
            ],
        },
        "metadata": {"point_id": "pt-1", "declarant_id": "d-1", "context_id": "c-1",
                     "last_run_at": "2026-06-01T03:00:00.000Z"},
    }
    reasons = {r.ref - 100: r.reason for r in plan.rejects().filter("scope = 'row'").collect()}
    assert reasons == {5: "missing_end", 7: "unknown_metric", 8: "bad_date", 9: "missing_id"}
    late = [r.row_id - 100 for r in sheets.late_readings(plan.matched).collect()]
    assert late == [6]


def test_extent_bounds_and_empty_export_point(spark):
    t = landing(spark, legacy([
        {"pointId": "pt-1", "sourcePointId": "P-1", "connector": "aquasys", "sourceFile": "x/export.xlsx"},
        {"pointId": "pt-2", "sourcePointId": "P-2", "connector": "aquasys", "sourceFile": "x/export.xlsx"},
        {"pointId": "pt-3", "sourcePointId": "P-3", "connector": "aquasys", "sourceFile": "x/none.xlsx"},
    ]), export=export_rows())
    plan = SyncPlan(t, run_at=RUN_AT, bounds="extent")
    env = envelope_of(plan)
    assert env["sa-1|0|0|0"]["data"]["min_date"] == "2026-01-02T00:00:00.000Z"
    assert env["sa-1|0|0|0"]["data"]["max_date"] == "2026-01-10T00:00:00.000Z"
    empty = env["sa-1|0|0|1"]["data"]
    assert empty["metrics"] == [] and "min_date" not in empty and empty["source_metadata"]["row_count"] == 0
    fails = {r.run_key: r.reason for r in plan.failures.collect()}
    assert fails == {"sa-1|0|0|2": "missing_file"}


def test_volume_declaration_buckets(spark):
    # Made-up declaration sheet rows for one point with an apostrophe in its id.
    cells = [
        ("Puits d'essai", "05/02/2026", "28/02/2026", "10,5"),
        ("Puits d'essai", "2026-02-05", "", "2"),
        ("Puits d'essai", "2026-02-05", "", "2"),
        ("Puits d'essai", "5/2/2026", "", "3"),
        ("Puits d'essai", "2026-01-01T08:00:00Z", "", "4"),
        ("Puits d'essai", "inconnu", "", "1"),
    ]
    rows = [(i, "x/decl.xlsx", i, LOADED, c[0], c[1], c[2], c[3], "0", "") for i, c in enumerate(cells)]
    t = landing(spark, legacy([{"pointId": "pt-9", "sourcePointId": "Puits d'essai",
                                "connector": "template_file", "sourceFile": "x/decl.xlsx"}]), declarations=rows)
    plan = SyncPlan(t, run_at=RUN_AT)
    got = {naive(r.bucket): r.value for r in plan.buckets.collect()}
    assert got == {dt.datetime(2026, 1, 1): 4.0, dt.datetime(2026, 2, 5): 14.5, dt.datetime(2026, 5, 2): 3.0}
    assert plan.row_counts.collect()[0].row_count == 5


STATION_BODY = {
    "stations": [
        {"stationID": "st-1", "datapoints": [
            {"dateTime": "2026-01-05T10:40:00Z", "consumption": 1.5},
            {"dateTime": "2026-01-05T11:10:00+01:00", "consumption": 2},
            {"dateTime": "garbage", "consumption": 9},
            {"dateTime": "2026-01-05T12:00:00Z", "consumption": 0}]},
        {"stationID": "st-1", "datapoints": [{"dateTime": "2026-01-05T10:00:00Z", "consumption": 99}]}],
    "count": 2, "unknownStationIds": ["st-2"],
}


def station_row(rid, station, body, status=200):
    return (rid, "sa-1", station, "2026-01-05T00:00:00.000Z", "2026-01-06T00:00:00.000Z", "hour",
            FETCHED, status, body if body is None else json.dumps(body) if not isinstance(body, str) else body)


def test_station_responses(spark):
    bad = json.loads(json.dumps(STATION_BODY))
    bad["stations"][0]["datapoints"][1]["consumption"] = "2"
    nulled = json.loads(json.dumps(STATION_BODY))
    nulled["stations"][1]["datapoints"][0]["consumption"] = None
    rows = [station_row(1, "st-1", STATION_BODY), station_row(2, "st-2", STATION_BODY),
            station_row(3, "st-1", bad), station_row(4, "st-1", nulled),
            station_row(5, "st-1", '{"stations": ['), station_row(6, "st-1", None, 500),
            station_row(7, "st-1", None)]
    t = landing(spark, legacy([]), stations=rows)
    plan = SyncPlan(t, run_at=None, api_until_run=False, connectors=("willie",))
    got = {(r.run_key, naive(r.bucket)): r.value for r in plan.buckets.collect()}
    assert got == {("willie:1", dt.datetime(2026, 1, 5, 10)): 3.5, ("willie:1", dt.datetime(2026, 1, 5, 12)): 0.0}
    reasons = {r.run_key: r.run_reason for r in plan.api_status.collect()}
    assert reasons == {"willie:1": None, "willie:2": "station_not_found", "willie:3": "bad_shape",
                       "willie:4": "bad_shape", "willie:5": "bad_json", "willie:6": "http_status",
                       "willie:7": "no_body"}
    dropped = plan.station_datapoints.filter(F.col("ts").isNull()).select("pos").collect()
    assert [r.pos for r in dropped] == [2]


SENSOR_BODY = [
    {"streamId": "urn:x:1", "timestamp": "2026-01-05T10:14:59.999Z", "value": {"genericSensor": {"1": {"sensorValue": 101}}}},
    {"streamId": "urn:x:1", "timestamp": "2026-01-05T10:01:00Z", "value": {"genericSensor": {"1": {"sensorValue": 105}}}},
    {"streamId": "urn:x:9", "timestamp": "2026-01-05T10:15:00Z", "value": {"genericSensor": {"1": {"sensorValue": 102}}}},
    {"streamId": "urn:x:1", "timestamp": "2026-01-05T10:20:00Z", "value": {"genericSensor": {"2": {"sensorValue": 7}}}},
    {"streamId": "urn:x:1", "timestamp": "2026-01-05T10:30:00Z", "value": {}},
]


def sensor_row(rid, body, status=200):
    return (rid, "sa-1", "urn:x:1", "2026-01-05T00:00:00.000Z,2026-01-06T00:00:00.000Z", 500, FETCHED,
            status, json.dumps(body))


def test_sensor_responses(spark):
    voided = json.loads(json.dumps(SENSOR_BODY))
    voided[3]["value"]["genericSensor"]["2"]["sensorValue"] = "7"
    t = landing(spark, legacy([]), sensors=[sensor_row(1, SENSOR_BODY), sensor_row(2, voided),
                                            sensor_row(3, {"not": "an array"}), sensor_row(4, [])])
    plan = SyncPlan(t, run_at=None, api_until_run=False, connectors=("orange_live_objects",))
    got = {(r.run_key, naive(r.bucket)): r.value for r in plan.buckets.collect()}
    assert got == {("orange_live_objects:1", dt.datetime(2026, 1, 5, 10)): 101.0,
                   ("orange_live_objects:1", dt.datetime(2026, 1, 5, 10, 15)): 102.0}
    reasons = {r.run_key: r.run_reason for r in plan.api_status.collect()}
    assert reasons == {"orange_live_objects:1": None, "orange_live_objects:2": "bad_shape",
                       "orange_live_objects:3": "bad_shape", "orange_live_objects:4": None}
    env = envelope_of(plan)
    assert env["orange_live_objects:4"]["data"]["metrics"] == [
        {"type": "index", "granularity": "15_minutes", "unit": "m3", "values": []}]


CATALOG_CASES = {
    "data": [
        {"contextId": "c-ok", "points": [
            {"sourcePointId": "A", "connector": "aquasys", "mostRecentAvailableDate": "garbage"},
            {"sourcePointId": "B", "connector": "unknown", "pointId": "p-b"}]},
        {"contextId": "c-bad", "points": [{"sourcePointId": 42, "connector": "aquasys"}]},
    ]
}


def test_catalog_rules(spark):
    t = landing(spark, CATALOG_CASES)
    plan = SyncPlan(t, run_at=RUN_AT)
    pts = {r.point_key: r for r in plan.points.collect()}
    assert sorted(pts) == ["sa-1|0|0|0", "sa-1|0|0|1"]
    assert pts["sa-1|0|0|0"].cursor is None and pts["sa-1|0|0|0"].declarant_name == "d-1"
    assert [r.point_key for r in plan.unknown.collect()] == ["sa-1|0|0|1"]
    scopes = sorted((r.scope, r.pos) for r in plan.rejects().filter("scope in ('context','response')").collect())
    assert scopes == [("context", 1)]


@pytest.mark.parametrize("body,n_points", [
    ({"success": False, "exploitations": [
        {"point": {"id": "E1"}, "connector": {"type": "willie", "parameters": {"sourcePointId": 42}}},
        {"point": {"id": "E2"}, "connector": {"type": ""}},
        {"point": {"id": "E3"}}]}, 1),
    ({"success": True, "exploitations": [
        {"point": {"id": "E1"}, "connector": {"type": "willie"}, "mostRecentAvailableDate": None}]}, 0),
    ({"data": [], "exploitations": [{"point": {"id": "E1"}, "connector": {"type": "willie"}}]}, 0),
])
def test_exploitation_rules(spark, body, n_points):
    plan = SyncPlan(landing(spark, body), run_at=RUN_AT)
    rows = plan.points.collect()
    assert len(rows) == n_points
    if rows:
        assert rows[0].source_point_id == "E1" and rows[0].context_id == "declarant:d-1"
