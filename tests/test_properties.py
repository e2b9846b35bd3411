"""Laws of the jobs on the landed tables, and brute-force cross-checks."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow import config, jobs
from meterflow.operators import resample
from meterflow.plans.sync import SyncPlan
from meterflow.session import prepare
from meterflow.sources.tables import Landing

RUN_AT = "2026-06-30T03:00:00Z"


def close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(a))


def test_resample_conserves_volume(spark, sf001):
    plan = SyncPlan(Landing(spark, sf001), run_at=RUN_AT)
    vol = F.col("metric_type") == config.VOLUME
    a = {r.run_key: r.v for r in plan.readings.filter(vol).groupBy("run_key").agg(F.sum("value").alias("v")).collect()}
    b = {r.run_key: r.v for r in plan.buckets.filter(vol).groupBy("run_key").agg(F.sum("value").alias("v")).collect()}
    assert a.keys() == b.keys() and a
    assert all(close(a[k], b[k]) for k in a)


def test_index_buckets_hold_a_reading(spark, sf001):
    plan = SyncPlan(Landing(spark, sf001), run_at=RUN_AT)
    idx = plan.buckets.filter(F.col("metric_type") == config.INDEX)
    readings = plan.readings.select("run_key", "value").distinct()
    assert idx.join(readings, ["run_key", "value"], "left_anti").count() == 0


def test_resample_ignores_partitioning(spark, sf001):
    plan = SyncPlan(Landing(spark, sf001), run_at=RUN_AT)
    r = plan.readings.cache()
    one = resample.resample(r.repartition(1)).select("run_key", "metric_type", "bucket", "value", "n_readings")
    many = resample.resample(r.repartition(13, "ts")).select("run_key", "metric_type", "bucket", "value", "n_readings")
    joined = one.alias("a").join(many.alias("b"), ["run_key", "metric_type", "bucket"], "full_outer")
    bad = joined.filter(F.col("a.value").isNull() | F.col("b.value").isNull()
                        | (F.abs(F.col("a.value") - F.col("b.value")) > 1e-6)
                        | (F.col("a.n_readings") != F.col("b.n_readings")))
    assert bad.count() == 0
    r.unpersist()


def test_latest_index_brute_force(spark, sf001):
    plan = SyncPlan(Landing(spark, sf001), run_at=RUN_AT)
    idx = plan.readings.filter(F.col("metric_type") == config.INDEX).withColumn(
        "bucket", F.when(F.col("granularity") == "1 day", F.date_trunc("day", "ts")).otherwise(
            F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 900) * 900))
    )
    w = Window.partitionBy("run_key", "bucket").orderBy(F.col("ts").desc(), F.col("ord").desc())
    brute = idx.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select("run_key", "bucket", "value")
    got = plan.buckets.filter(F.col("metric_type") == config.INDEX).select("run_key", "bucket", "value")
    assert brute.exceptAll(got).count() == 0 and got.exceptAll(brute).count() == 0


def test_rollup_laws(spark, sf001):
    out = jobs.multi_granularity_rollup(spark, sf001, RUN_AT)
    vol = out.filter(F.col("metric_type") == config.VOLUME).groupBy("run_key", "granularity").agg(
        F.sum("value").alias("v"))
    spread = vol.groupBy("run_key").agg((F.max("v") - F.min("v")).alias("d")).filter(F.col("d") > 1e-6)
    assert spread.count() == 0
    idx = out.filter(F.col("metric_type") == config.INDEX)
    years = idx.filter(F.col("granularity") == "1 year").select("run_key", F.col("value").alias("y"), F.col("bucket").alias("yb"))
    months = idx.filter(F.col("granularity") == "1 month")
    last_month = months.withColumn("yb", F.date_trunc("year", "bucket")).groupBy("run_key", "yb").agg(
        F.max_by("value", "bucket").alias("m"))
    assert years.join(last_month, ["run_key", "yb"]).filter(F.col("y") != F.col("m")).count() == 0


def test_order_readings_brute_force(spark, sf001):
    got = jobs.order_readings(spark, sf001, RUN_AT)
    plan = SyncPlan(Landing(spark, sf001), run_at=RUN_AT)
    w = Window.partitionBy("run_key", "metric_type").orderBy("ts", "ord")
    brute = plan.readings.select("run_key", "metric_type", "ord", F.row_number().over(w).cast("long").alias("seq"),
                                 "ts", "value")
    assert brute.exceptAll(got).count() == 0 and got.exceptAll(brute).count() == 0


def test_custom_rules_default_equal_resample(spark, sf001):
    custom = jobs.custom_bucket_aggregator(spark, sf001).select("run_key", "metric_type", "bucket", "value")
    plain = jobs.resample_readings(spark, sf001).select("run_key", "metric_type", "bucket", "value")
    assert custom.exceptAll(plain).count() == 0 and plain.exceptAll(custom).count() == 0


def test_station_stream_equals_batch(spark, sf001, scratch):
    stream = jobs.station_response_stream(spark, sf001, scratch)
    batch = jobs.station_consumption_ingest(spark, sf001)
    assert stream.count() == batch.count() > 0
    assert stream.exceptAll(batch).count() == 0


def test_sheet_stream_equals_batch_and_restarts(spark, sf001, scratch):
    first = jobs.stream_resample(spark, sf001, RUN_AT, scratch)
    again = jobs.stream_resample(spark, sf001, RUN_AT, scratch)
    batch = jobs.resample_readings(spark, sf001, RUN_AT).filter(
        F.col("connector").isin(*config.FILE_CONNECTORS)).select("run_key", "metric_type", "bucket", "value", "n_readings")
    for out in (first, again):
        j = out.alias("a").join(batch.alias("b"), ["run_key", "metric_type", "bucket"], "full_outer")
        assert j.filter(F.col("a.value").isNull() | F.col("b.value").isNull()
                        | (F.abs(F.col("a.value") - F.col("b.value")) > 1e-6)).count() == 0


def test_incremental_equals_full(spark, sf001, scratch):
    prev, now = "2026-06-14T03:00:00Z", "2026-06-25T03:00:00Z"
    jobs.incremental_sync(spark, sf001, prev, now, scratch).count()
    from meterflow.streaming.sheets import finish
    inc = finish(spark.read.parquet(f"{scratch}/buckets/run_at=20260625T030000Z")).filter(~F.col("run_key").contains(":"))
    full = jobs.resample_readings(spark, sf001, now).filter(~F.col("run_key").contains(":"))
    j = inc.alias("a").join(full.alias("b"), ["run_key", "metric_type", "bucket"], "full_outer")
    assert full.count() > 0
    assert j.filter(F.col("a.value").isNull() | F.col("b.value").isNull()
                    | (F.abs(F.col("a.value") - F.col("b.value")) > 1e-6)).count() == 0


def test_restart_equals_uninterrupted(spark, sf001, scratch):
    counts = {r.table_name: r.n_rows for r in jobs.restart_after_failure(spark, sf001, RUN_AT, scratch + "/a").collect()}
    jobs.daily_sync(spark, sf001, RUN_AT, scratch + "/b")
    from meterflow.plans.daily import TABLES, run_path
    at = dt.datetime(2026, 6, 30, 3, tzinfo=dt.timezone.utc)
    plain = {t: spark.read.parquet(run_path(scratch + "/b", t, at)).count() for t in TABLES}
    assert counts == plain and counts["points"] > 0


def test_plans_stay_in_the_jvm(spark, sf001):
    # The job returns its written table; the plan that computes it is what counts.
    df = SyncPlan(Landing(prepare(spark), sf001)).buckets
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert word not in plan
    assert "HashAggregate" in plan


def test_odd_tables_run(spark, odd):
    for fn in (jobs.clean_meter_export, jobs.clean_declarations, jobs.validate_sensor_responses,
               jobs.station_consumption_ingest, jobs.sensor_stream_ingest, jobs.reject_table):
        assert fn(spark, odd).count() >= 0
