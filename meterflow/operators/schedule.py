"""Runs of the daily schedule and on request, as outages and the sync log show them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow import config

REQUESTED, FINISHED = "requested", "finished"


def attempt_offsets(attempts: int, retry_seconds: int) -> list[int]:
    """Seconds from the run time to each attempt; every wait is twice the one before."""
    return [retry_seconds * (2**n - 1) for n in range(attempts)]


def scheduled_runs(accounts: DataFrame, outages: DataFrame, first_day: dt.date, last_day: dt.date,
                   run_hour: int = config.RUN_HOUR, attempts: int = config.RUN_ATTEMPTS,
                   retry_seconds: int = config.RETRY_SECONDS) -> DataFrame:
    """One row per account and run day: the attempts made and whether the last one succeeded.

    An attempt fails when the platform is out for the account at that instant; the
    end of an outage is no part of it.  Outages may overlap.  Each outage becomes the
    run days that it touches, so runs and outages meet on equal days.
    """
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY")))
    runs = accounts.select("service_account").distinct().withColumn("day", days)
    run_at = F.col("day").cast("timestamp") + F.make_dt_interval(hours=F.lit(run_hour))
    offsets = attempt_offsets(attempts, retry_seconds)
    moments = [run_at + F.make_dt_interval(secs=F.lit(seconds)) for seconds in offsets]

    # The attempts of a day may pass midnight, so an outage can touch the run of the day before.
    reach = F.make_dt_interval(hours=F.lit(run_hour), secs=F.lit(offsets[-1]))
    touched = F.sequence(F.to_date(F.col("starts_at") - reach), F.to_date("ends_at"), F.expr("INTERVAL 1 DAY"))
    hits = [(F.col("starts_at") <= moment) & (moment < F.col("ends_at")) for moment in moments]
    failed = (
        outages.filter(F.col("starts_at") < F.col("ends_at"))
        .select("service_account", "starts_at", "ends_at", F.explode(touched).alias("day"))
        .groupBy("service_account", "day")
        .agg(*[F.bool_or(hit).alias(f"failed_{n}") for n, hit in enumerate(hits, 1)])
    )
    made = F.coalesce(
        *[F.when(~F.coalesce(f"failed_{n}", F.lit(False)), F.lit(n)) for n in range(1, attempts + 1)]
    )
    return runs.join(failed, ["service_account", "day"], "left").select(
        "service_account", run_at.alias("run_at"), F.coalesce(made, F.lit(attempts)).alias("n_attempts"),
        F.when(made.isNull(), "failed").otherwise("ok").alias("status"),
    )


def requested_runs(log: DataFrame) -> DataFrame:
    """One row per run made on request, with the requests that it served.

    A request starts a run unless one is pending for the account, which then serves it
    too.  A run without an end is still pending, and an end without a run is ignored,
    as are other entries.  Of entries at one instant ends come first, so a request
    made just as a run ends starts the next one.

    Runs are told apart by the number of ends before them.  It is counted within each
    day and carried on from day to day, so a busy account's log is not ordered in one task.
    """
    entries = log.filter(F.col("entry").isin(REQUESTED, FINISHED)).select(
        "service_account", "entry_id", "logged_at", F.to_date("logged_at").alias("day"),
        (F.col("entry") == REQUESTED).alias("asks"),
    )
    earlier = (Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("service_account").orderBy("day").rowsBetween(*earlier)
    carried = entries.groupBy("service_account", "day").agg(F.count_if(~F.col("asks")).alias("ends")).select(
        "service_account", "day", F.coalesce(F.sum("ends").over(by_day), F.lit(0)).alias("carried")
    )
    in_day = Window.partitionBy("service_account", "day").orderBy("logged_at", "asks", "entry_id").rowsBetween(*earlier)
    placed = entries.withColumn("before", F.count_if(~F.col("asks")).over(in_day)).join(
        carried, ["service_account", "day"]
    )
    requested_at = F.when(F.col("asks"), F.col("logged_at"))
    return (
        placed.groupBy("service_account", (F.col("carried") + F.col("before")).alias("run"))
        .agg(F.min(requested_at).alias("requested_at"),
             F.max(F.when(~F.col("asks"), F.col("logged_at"))).alias("finished_at"),
             F.count_if("asks").alias("n_requests"))
        .filter(F.col("n_requests") > 0).drop("run")
    )
