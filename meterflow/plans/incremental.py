"""Incremental sync: reprocess only what landed since the previous run.

State is the bucket table of the previous run, kept as mergeable partials
(sum, count, first ord, latest index with its ordering key) together with
the file points it was computed for.  At the next run:

* file points whose workbook, source id and start are unchanged merge the
  partials of their newly landed rows into their previous buckets;
* new or changed points are recomputed from all of their rows;
* API responses fetched since the previous run add their own runs, and
  earlier API runs are carried over untouched.

The file buckets then equal those of a full run at the new run time.  Each run
writes its state under its own run time, so a restarted run overwrites
exactly what an interrupted attempt left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config, session
from meterflow.operators import resample, sheets
from meterflow.plans.daily import stamp
from meterflow.plans.sync import SyncPlan
from meterflow.sources.tables import Landing
from meterflow.streaming.sheets import STATE_KEYS, finish, merge_partials, partial_buckets

POINT_DEF = ["point_key", "connector", "file", "source_point_id", "start"]


def is_api_run(run_key: Column) -> Column:
    """API runs are keyed by connector and response id; file runs by their point."""
    return run_key.rlike(f"^({'|'.join(config.API_CONNECTORS)}):[0-9]+$")


def _complete(spark: SparkSession, path: str) -> bool:
    """True once a table's write has been committed; a stopped write leaves no marker."""
    return session.path_exists(spark, f"{path}/_SUCCESS")


def differs(old: Column, new: Column) -> Column:
    """Whether a bucket's value changed.

    An index is compared as it is.  Volumes are sums of doubles, whose last bits
    depend on the order of adding, so they are compared as decimals.
    """
    exact = [c.try_cast("decimal(38,9)") for c in (old, new)]
    as_decimal = F.coalesce(exact[0] != exact[1], old != new)
    return F.when(F.col("metric_type") == config.INDEX, old != new).otherwise(as_decimal)


def full_state(plan: SyncPlan) -> tuple[DataFrame, DataFrame]:
    """(bucket partials, file point definitions) of a full run."""
    points = plan.ok_file_points.select(POINT_DEF)
    return partial_buckets(plan.readings), points


def incremental_state(spark: SparkSession, tables: Landing, prev_state: DataFrame,
                      prev_points: DataFrame, prev_run_at: dt.datetime,
                      run_at: dt.datetime, typed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    plan = SyncPlan(tables, run_at=run_at)
    plan.typed_rows = sheets.loaded_by(typed_rows, run_at)
    points = plan.ok_file_points.select(POINT_DEF)
    same = points.join(prev_points, POINT_DEF, "left_semi")
    changed = points.join(prev_points, POINT_DEF, "left_anti")

    rows = plan.clean_rows
    fresh_rows = rows.filter(F.col("loaded_at") > F.lit(prev_run_at))
    same_new = sheets.incremental_filter(sheets.match_rows_to_points(same, fresh_rows))
    changed_all = sheets.incremental_filter(sheets.match_rows_to_points(changed, rows))

    file_prev = prev_state.filter(~is_api_run(F.col("run_key")))
    carried = file_prev.join(same.select(F.col("point_key").alias("run_key")), "run_key", "left_semi")
    file_state = merge_partials(carried, partial_buckets(resample.file_readings(same_new))).unionByName(
        partial_buckets(resample.file_readings(changed_all))
    )

    api_plan = SyncPlan(
        tables.with_tables(
            station_responses=tables["station_responses"].filter(
                (F.col("fetched_at") > F.lit(prev_run_at)) & (F.col("fetched_at") <= F.lit(run_at))
            ),
            sensor_responses=tables["sensor_responses"].filter(
                (F.col("fetched_at") > F.lit(prev_run_at)) & (F.col("fetched_at") <= F.lit(run_at))
            ),
        ),
        run_at=run_at, connectors=config.API_CONNECTORS,
    )
    api_prev = prev_state.filter(is_api_run(F.col("run_key")))
    api_state = api_prev.unionByName(partial_buckets(api_plan.readings))
    return file_state.unionByName(api_state), points


def incremental_sync(spark: SparkSession, landing: str, prev_run_at=None,
                     run_at=config.DEFAULT_RUN_AT, state_dir: str | None = None) -> DataFrame:
    """Buckets new, updated or removed between ``prev_run_at`` and ``run_at``."""
    session.prepare(spark)
    run_at = session.as_utc(run_at)
    prev_run_at = session.as_utc(prev_run_at) if prev_run_at else run_at - dt.timedelta(days=1)
    state_dir = (state_dir or session.landing_folder(spark, "incremental", landing)).rstrip("/")
    tables = Landing(spark, landing)

    def paths(at: dt.datetime) -> tuple[str, str]:
        return f"{state_dir}/buckets/run_at={stamp(at)}", f"{state_dir}/points/run_at={stamp(at)}"

    # Both runs, and the points that are recomputed, take their sheet rows from one reading.
    typed_rows = session.staged(
        SyncPlan(tables, run_at=max(run_at, prev_run_at)).typed_rows, session.scratch_folder(spark, "typed-rows")
    )
    prev_b, prev_p = paths(prev_run_at)
    if not (_complete(spark, prev_b) and _complete(spark, prev_p)):
        previous = SyncPlan(tables, run_at=prev_run_at)
        previous.typed_rows = sheets.loaded_by(typed_rows, prev_run_at)
        b, p = full_state(previous)
        b.write.mode("overwrite").parquet(prev_b)
        p.write.mode("overwrite").parquet(prev_p)
    prev_state, prev_points = spark.read.parquet(prev_b), spark.read.parquet(prev_p)

    new_state, new_points = incremental_state(
        spark, tables, prev_state, prev_points, prev_run_at, run_at, typed_rows
    )
    cur_b, cur_p = paths(run_at)
    new_state.write.mode("overwrite").parquet(cur_b)
    new_points.write.mode("overwrite").parquet(cur_p)

    before = finish(prev_state).withColumnRenamed("value", "old_value").drop("n_readings")
    after = finish(spark.read.parquet(cur_b)).drop("n_readings")
    diff = before.join(after, STATE_KEYS, "full_outer")
    changed = (
        F.when(F.col("old_value").isNull() & F.col("value").isNotNull(), F.lit("new"))
        .when(F.col("value").isNull(), F.lit("removed"))
        .when(differs(F.col("old_value"), F.col("value")), F.lit("updated"))
    )
    return diff.withColumn("changed", changed).filter(F.col("changed").isNotNull()).select(
        *STATE_KEYS, "value", "changed"
    )
