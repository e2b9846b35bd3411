"""A source under a key of its own runs from catalog points to payloads."""

import datetime as dt

from meterflow.plans.custom import SourceProfile, run_custom_source

POINT = (
    "point_key string, connector string, service_account string, source_point_id string, "
    "point_id string, declarant_id string, context_id string, cursor timestamp"
)


def test_new_connector_key(spark):
    # Points and readings are made up for the test.
    points = spark.createDataFrame(
        [
            ("p1", "river_gauge", "a", "s1", "i1", "d", "c", dt.datetime(2026, 1, 2)),
            ("p2", "river_gauge", "a", "s2", "i2", "d", "c", None),
            ("p3", "willie", "a", "s1", "i3", "d", "c", None),
        ],
        POINT,
    )
    raw = spark.createDataFrame(
        [("s1", dt.datetime(2026, 1, 1), 1.0, 1), ("s1", dt.datetime(2026, 1, 3), 2.0, 2),
         ("s1", dt.datetime(2026, 1, 3, 5), 4.0, 3)],
        "source_point_id string, ts timestamp, value double, ord long",
    )

    def read(rows, mine):
        found = rows.join(mine.select("point_key", "source_point_id"), "source_point_id")
        return found.selectExpr("point_key", "'volume' AS metric_type", "ts", "value", "ord")

    profile = SourceProfile("river_gauge", "1 day", source_type="MANUAL")
    out = run_custom_source(points, raw, profile, read, dt.datetime(2026, 2, 1))
    buckets = [(r.run_key, r.bucket, r.value) for r in out["buckets"].collect()]
    assert buckets == [("p1", dt.datetime(2026, 1, 3), 6.0)]
    envelopes = {r.run_key: r.envelope for r in out["envelopes"].collect()}
    assert set(envelopes) == {"p1", "p2"}
    assert {e.data.source_type for e in envelopes.values()} == {"MANUAL"}
    assert envelopes["p1"].data.source_metadata.provider == "river_gauge"
