"""User-supplied sources run through the shared cursor, resampling and payload steps.

A custom source is a profile (connector key, granularity, source type) and
a function ``(raw, points) -> readings`` returning rows with ``point_key``,
``metric_type``, ``ts``, ``value`` and ``ord``.  ``run_custom_source`` keeps the
readings after each point's start, resamples them and builds envelopes, as
for the built-in file connectors.  The key need not be a built-in one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config, session
from meterflow.operators import payloads, resample, routing
from meterflow.plans.sync import SyncPlan
from meterflow.sources.tables import Landing


@dataclass(frozen=True)
class SourceProfile:
    connector: str
    granularity: str
    source_type: str = "BATCH"
    unit: str = config.UNIT


def run_custom_source(points: DataFrame, raw: DataFrame, profile: SourceProfile,
                      read: Callable[[DataFrame, DataFrame], DataFrame], run_at) -> dict[str, DataFrame]:
    """Readings, buckets and envelopes of a custom source over its catalog points."""
    mine = routing.resolve_start(points.filter(F.col("connector") == profile.connector))
    readings = read(raw, mine).join(mine.select("point_key", "start", "source_point_id"), "point_key")
    kept = readings.filter(F.col("ts") > F.col("start")).select(
        F.lit(profile.connector).alias("connector"), F.col("point_key").alias("run_key"), "source_point_id",
        "metric_type", F.lit(profile.granularity).alias("granularity"), F.lit(profile.unit).alias("unit"),
        "ts", "value", "ord",
    )
    buckets = resample.resample(kept)
    counts = kept.groupBy("run_key").agg(F.count("*").alias("row_count"))
    runs = mine.select(
        F.col("point_key").alias("run_key"), "point_key", "connector", "service_account", "source_point_id",
        "point_id", "declarant_id", "context_id", F.lit(run_at).cast("timestamp").alias("last_run_at"),
    ).join(counts, "run_key", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("long"))
    envelopes = payloads.build_envelopes(runs, payloads.group_series(buckets),
                                         source_type=profile.source_type)
    return {"readings": kept, "buckets": buckets, "envelopes": envelopes}


def _declarations_reader(raw: DataFrame, points: DataFrame) -> DataFrame:
    from meterflow.operators import sheets
    clean = sheets.clean_declarations(raw).filter(F.col("reason").isNull())
    files = points.select("point_key", F.coalesce("source_file", F.lit(config.DEFAULT_DECLARATION_FILE)).alias("file"),
                          "source_point_id")
    return clean.join(files, (clean["source_file"] == files["file"]) & (clean["source_id"] == files["source_point_id"])).select(
        "point_key", "metric_type", F.col("date").alias("ts"), "value", "ord"
    )


def declaration_sheet_as_custom_source(spark: SparkSession, landing: str, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """The volume-declaration sheets plugged in as a custom source.

    Its buckets equal those of the built-in connector, which shows a custom
    source gets the same cursor and resampling treatment.
    """
    session.prepare(spark)
    plan = SyncPlan(Landing(spark, landing), run_at=run_at)
    profile = SourceProfile(config.VOLUME_DECLARATION, "1 day")
    out = run_custom_source(plan.points, plan.t["declaration_rows"].filter(F.col("loaded_at") <= F.lit(plan.run_at)),
                            profile, _declarations_reader, plan.run_at)
    return out["buckets"].select("run_key", "metric_type", "bucket", "value", "n_readings")
