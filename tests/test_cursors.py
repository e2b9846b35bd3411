"""Cursors are merged by point across runs."""

import datetime as dt

from meterflow import jobs
from meterflow.plans.daily import upsert_cursors

FIRST, SECOND = dt.datetime(2026, 1, 3), dt.datetime(2026, 2, 1)


def test_upsert_keeps_absent_points_and_never_moves_back(spark):
    known = spark.createDataFrame(
        [("absent", FIRST), ("moved", FIRST), ("behind", SECOND), ("null", None)],
        "point_key string, cursor timestamp",
    )
    moved = spark.createDataFrame(
        [("moved", SECOND), ("behind", FIRST), ("null", None), ("new", FIRST)],
        "point_key string, new_cursor timestamp",
    )
    merged = {r.point_key: r.cursor for r in upsert_cursors(known, moved).collect()}
    assert merged == {
        "absent": FIRST, "moved": SECOND, "behind": SECOND, "null": None, "new": FIRST,
    }


def test_each_run_merges_into_the_last_finished_version(spark, sf001, scratch):
    first = "2026-02-01T03:00:00Z"
    jobs.advance_cursors(spark, sf001, run_at=first, cursor_dir=scratch)
    version = f"{scratch}/cursors/run_at=20260201T030000Z"
    extra = spark.createDataFrame([("gone from the catalog", FIRST)], "point_key string, cursor timestamp")
    extra.write.mode("append").parquet(version)

    for _ in range(2):  # a repeated run changes nothing
        later = jobs.advance_cursors(spark, sf001, run_at="2026-06-30T03:00:00Z", cursor_dir=scratch)
        table = spark.read.parquet(f"{scratch}/cursors/run_at=20260630T030000Z")
        found = {r.point_key: r.cursor for r in table.collect()}
        assert found["gone from the catalog"] == FIRST
        assert len(found) == table.count() > 1
        for row in later.collect():
            assert row.new_cursor is None or found[row.point_key] >= row.new_cursor
