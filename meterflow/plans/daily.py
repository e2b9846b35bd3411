"""The scheduled daily sync: compute, write every table of the run, retry.

Each run writes its tables under ``<out>/<table>/run_at=<stamp>``.  A write
replaces only that run's folder, so a stopped or failed run restarted with
the same ``run_at`` leaves exactly the tables of one uninterrupted run.  The
catalog, the typed sheet rows and the API readings are written first and read
back, and so are the buckets.  No later table reads the landed inputs again, a
lost executor costs at most the step it was running, and a further attempt of
the same call starts from the inputs that an earlier one has read.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config, session
from meterflow.operators import payloads
from meterflow.plans.sync import SyncPlan
from meterflow.sources.tables import Landing

log = logging.getLogger(__name__)

TABLES = ("points", "buckets", "payloads", "rejects", "failures", "status")


def stamp(run_at: dt.datetime) -> str:
    return run_at.strftime("%Y%m%dT%H%M%SZ")


def run_path(out_dir: str, table: str, run_at: dt.datetime) -> str:
    return f"{out_dir.rstrip('/')}/{table}/run_at={stamp(run_at)}"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


class StopRun(RuntimeError):
    """Raised by a stop hook to interrupt a run between two table writes."""


def write_daily_sync(spark: SparkSession, plan: SyncPlan, out_dir: str,
                     stop_after: Callable[[str], None] | None = None) -> dict[str, str]:
    """Compute the run of a staged ``plan`` and write all of its tables.

    ``stop_after(table)`` is called after each table is written; raising
    from it interrupts the run (used to rehearse restarts).
    """
    plan = copy.copy(plan)
    paths = {t: run_path(out_dir, t, plan.run_at) for t in TABLES}

    def done(table: str) -> None:
        if stop_after is not None:
            stop_after(table)

    _write(plan.points, paths["points"])
    done("points")

    _write(plan.buckets, paths["buckets"])
    plan.buckets = spark.read.parquet(paths["buckets"])
    done("buckets")

    env = plan.daily_envelopes
    _write(
        env.select(
            "point_key", "run_key", "connector", "source_point_id", "n_series", "n_values", "row_count",
            F.lit(plan.run_at).cast("timestamp").alias("run_at"),
            payloads.envelope_json().alias("json"),
        ),
        paths["payloads"],
    )
    plan.daily_counts = spark.read.parquet(paths["payloads"]).select("point_key", "n_series", "n_values", "row_count")
    done("payloads")

    _write(plan.rejects(catalog_responses="latest"), paths["rejects"])
    done("rejects")

    status = plan.daily_status
    _write(status, paths["status"])
    status = spark.read.parquet(paths["status"])
    done("status")

    failures = status.filter(F.col("status") != "ok").join(
        plan.points.select("point_key", "source_point_id"), "point_key"
    ).select(F.coalesce("run_key", "point_key").alias("run_key"), "connector", "source_point_id", "reason")
    _write(failures, paths["failures"])
    done("failures")

    marker = f"{out_dir.rstrip('/')}/_commits/run_at={stamp(plan.run_at)}"
    spark.createDataFrame([(json.dumps(paths),)], "paths string").write.mode("overwrite").text(marker)
    return paths


def run_with_attempts(fn: Callable[[int], object], attempts: int = 3, backoff_s: float = 5.0):
    """Call ``fn(attempt)`` up to ``attempts`` times, backing off exponentially."""
    for attempt in range(1, attempts + 1):
        try:
            return fn(attempt)
        except Exception:
            if attempt == attempts:
                raise
            log.warning("run attempt %d failed; retrying", attempt, exc_info=True)
            time.sleep(backoff_s * 2 ** (attempt - 1))
    return None


def daily_sync(spark: SparkSession, landing: str, run_at=config.DEFAULT_RUN_AT,
               out_dir: str | None = None, attempts: int = 3, backoff_s: float = 5.0,
               stop_after: Callable[[int, str], None] | None = None) -> DataFrame:
    """The whole scheduled run; returns the per-point status table it wrote.

    With ``stop_after(attempt, table)`` a rehearsal can interrupt chosen
    attempts; each retry rewrites the run's tables from scratch.
    """
    session.prepare(spark)
    run_at = session.as_utc(run_at)
    out_dir = out_dir or session.landing_folder(spark, "sync", landing)
    inputs: list[SyncPlan] = []

    def attempt(n: int):
        hook = (lambda table: stop_after(n, table)) if stop_after else None
        if not inputs:
            plan = SyncPlan(Landing(spark, landing), run_at=run_at, api="latest")
            plan.stage(f"{out_dir.rstrip('/')}/_staging/run_at={stamp(run_at)}")
            inputs.append(plan)
        return write_daily_sync(spark, inputs[0], out_dir, stop_after=hook)

    paths = run_with_attempts(attempt, attempts, backoff_s)
    return spark.read.parquet(paths["status"])


def restart_after_failure(spark: SparkSession, landing: str, run_at=config.DEFAULT_RUN_AT,
                          out_dir: str | None = None) -> DataFrame:
    """Stop a run after its first two tables, restart it, and count what it wrote.

    The second attempt runs with the same ``run_at`` and replaces the
    partial output, so the counts equal those of one uninterrupted run.
    """
    session.prepare(spark)
    run_at = session.as_utc(run_at)
    out_dir = out_dir or session.scratch_folder(spark, "restart")

    def stop(attempt: int, table: str) -> None:
        if attempt == 1 and table == "buckets":
            raise StopRun("run stopped after writing buckets")

    daily_sync(spark, landing, run_at, out_dir, attempts=3, backoff_s=0.0, stop_after=stop)
    rows = [
        (t, spark.read.parquet(run_path(out_dir, t, run_at)).count()) for t in TABLES
    ]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def upsert_cursors(known: DataFrame, moved: DataFrame) -> DataFrame:
    """Merge a run's ``new_cursor`` by point into the ``cursor`` table.

    Points that the run does not list keep their cursor, and none moves back.
    """
    return known.join(moved.select("point_key", "new_cursor"), "point_key", "full_outer").select(
        "point_key", F.greatest("cursor", "new_cursor").alias("cursor")
    )


def advance_cursors(spark: SparkSession, landing: str, run_at=config.DEFAULT_RUN_AT,
                    cursor_dir: str | None = None) -> DataFrame:
    """Move each routed point's cursor to the latest reading it delivered.

    File points take their readings after the cursor; API points take the
    readings of all their successful responses fetched by ``run_at``.  The
    cursor never moves back; a point with no readings keeps its old cursor.
    The run's result is written under ``<cursor_dir>/moves`` and upserted by point
    into ``<cursor_dir>/cursors``, where each run leaves a whole new version.
    """
    session.prepare(spark)
    plan = SyncPlan(Landing(spark, landing), run_at=run_at)
    routed = plan.routed.select("point_key", "service_account", "connector", "source_point_id",
                                F.col("cursor").alias("old_cursor"))
    file_latest = plan.readings.filter(F.col("connector").isin(*config.FILE_CONNECTORS)).groupBy(
        F.col("run_key").alias("point_key")
    ).agg(F.max("ts").alias("file_latest"))
    api_latest = plan.readings.filter(F.col("connector").isin(*config.API_CONNECTORS)).join(
        plan.api_status.select("run_key", "service_account"), "run_key"
    ).groupBy("service_account", "connector", "source_point_id").agg(F.max("ts").alias("api_latest"))
    joined = routed.join(file_latest, "point_key", "left").join(
        api_latest, ["service_account", "connector", "source_point_id"], "left"
    )
    delivered = F.coalesce("file_latest", "api_latest")
    new = F.when(delivered.isNull(), F.col("old_cursor")).otherwise(
        F.greatest(F.col("old_cursor"), delivered)
    )
    out = joined.select(
        "point_key", "old_cursor", new.alias("new_cursor"),
    ).withColumn("advanced", ~F.col("new_cursor").eqNullSafe(F.col("old_cursor")))
    cursor_dir = (cursor_dir or session.landing_folder(spark, "cursors", landing)).rstrip("/")
    moves = run_path(cursor_dir, "moves", plan.run_at)
    _write(out, moves)
    moved = spark.read.parquet(moves)
    version = f"run_at={stamp(plan.run_at)}"
    previous = session.last_committed(spark, f"{cursor_dir}/cursors", before=version)
    if previous:
        known = spark.read.parquet(previous)
    else:
        known = moved.select("point_key", F.col("old_cursor").alias("cursor"))
    _write(upsert_cursors(known, moved), f"{cursor_dir}/cursors/{version}")
    return moved
