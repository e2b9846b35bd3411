"""Delivery and incremental state: failures stay on their row, landing folders stay apart."""

import pytest
from pyspark.sql import functions as F

from meterflow import jobs, session
from meterflow.plans.incremental import differs, is_api_run
from meterflow.sources.transport import deliver_payloads


class Flaky:
    """Made-up receiver: the connection breaks for one envelope."""

    def send(self, method, url, headers, body=None):
        if body == "broken":
            raise ConnectionResetError("reset")
        return 202, ""


def test_broken_connection_fails_one_row(spark):
    rows = [("a", "t", "d1", "fine"), ("b", "t", "d1", "broken"), ("c", "t", "d2", "fine")]
    sent = spark.createDataFrame(rows, "run_key string, run_at string, declarant_id string, json string")
    report = deliver_payloads(sent, "https://example.org", Flaky, {"d1": "made-up token"}.get).collect()
    found = {r.delivery_key: (r.status, (r.error or "").split(":")[0]) for r in report}
    assert found == {"a@t": (202, ""), "b@t": (None, "transport"), "c@t": (None, "missing_credential")}


def test_url_needs_a_transport(spark, sf001):
    with pytest.raises(ValueError, match="transport"):
        jobs.payload_sink(spark, sf001, url="https://example.org")


def test_landing_folders_do_not_share_state(spark):
    first, second = (session.landing_folder(spark, "incremental", p) for p in ("/a", "/b"))
    assert first != second
    assert first == session.landing_folder(spark, "incremental", "/a/")


def test_changed_buckets(spark):
    rows = [("index", 1.0, 1.0 + 1e-12), ("volume_preleve", 0.3, 0.1 + 0.2), ("volume_preleve", 5.0, 5.000001)]
    frame = spark.createDataFrame(rows, "metric_type string, old double, new double")
    assert [r[0] for r in frame.select(differs(F.col("old"), F.col("new"))).collect()] == [True, False, True]
    keys = spark.createDataFrame([("willie:12",), ("team:7|d|0|1",)], "k string")
    assert [r[0] for r in keys.select(is_api_run(F.col("k"))).collect()] == [True, False]
