"""Sheet rows as a stream, resampled into buckets that late rows update.

The bucket table itself is the state: each micro-batch resamples only its
own rows into partial buckets (sum, count, first ord, and the latest index
with its ordering key) and merges them into the previous version of the
table, writing version ``batch_id``.  A replayed batch reads the same
previous version and overwrites the same new one, so restarts never count a
row twice, and no row is dropped however late it lands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config, session
from meterflow.functions import buckets as B
from meterflow.operators import resample, routing, sheets
from meterflow.plans.sync import SyncPlan
from meterflow.sources.tables import Landing
from meterflow.streaming.responses import file_stream, table_glob

STATE_KEYS = ["run_key", "metric_type", "bucket"]


def partial_buckets(readings: DataFrame) -> DataFrame:
    """Mergeable per-bucket partials of a batch of readings."""
    r = readings.withColumns({
        "bucket": B.align(F.col("ts"), F.col("granularity")),
        "okey": resample.order_key(F.col("ts"), F.col("ord")),
    })
    return r.groupBy(*STATE_KEYS).agg(
        F.sum("value").alias("total"), F.count("*").alias("n_readings"),
        F.min("ord").alias("first_ord"), F.max_by("value", "okey").alias("last_value"),
        F.max("okey").alias("last_key"),
    )


def merge_partials(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two partial tables: sums add, the latest index wins."""
    both = old.unionByName(new)
    return both.groupBy(*STATE_KEYS).agg(
        F.sum("total").alias("total"), F.sum("n_readings").alias("n_readings"),
        F.min("first_ord").alias("first_ord"), F.max_by("last_value", "last_key").alias("last_value"),
        F.max("last_key").alias("last_key"),
    )


def finish(state: DataFrame) -> DataFrame:
    value = F.when(F.col("metric_type") == config.INDEX, F.col("last_value")).otherwise(F.col("total"))
    return state.select(*STATE_KEYS, value.alias("value"), "n_readings")


def sheet_stream(spark: SparkSession, landing: str, state_dir: str, checkpoint_dir: str,
                 run_at=config.DEFAULT_RUN_AT, max_files_per_trigger: int | None = None) -> str:
    """Stream both sheet tables against the catalog at ``run_at``.

    Returns the folder of the latest state version.
    """
    session.prepare(spark)
    plan = SyncPlan(Landing(spark, landing), run_at=run_at)
    points = routing.resolve_source_file(plan.routed).select(
        "point_key", "connector", "file", "source_point_id", "start"
    )
    cutoff = plan.run_at

    def typed(table: str) -> DataFrame:
        raw = file_stream(spark, table, table_glob(landing, table), max_files_per_trigger)
        clean = (sheets.clean_meter_export if table == sheets.EXPORT_TABLE else sheets.clean_declarations)(raw)
        connector = config.METER_EXPORT if table == sheets.EXPORT_TABLE else config.VOLUME_DECLARATION
        return clean.filter(F.col("reason").isNull() & (F.col("loaded_at") <= F.lit(cutoff))).select(
            F.lit(connector).alias("connector"), F.lit(table).alias("source_table"), "row_id", "source_file",
            "ord", "loaded_at", "source_id", "metric_type", "date", "value",
        )

    rows = typed(sheets.EXPORT_TABLE).unionByName(typed(sheets.DECLARATION_TABLE))
    state_root = state_dir.rstrip("/")

    def version(batch_id: int) -> str:
        return f"{state_root}/version={batch_id:012d}"

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        matched = sheets.incremental_filter(sheets.match_rows_to_points(points, batch))
        new = partial_buckets(resample.file_readings(matched))
        if batch_id > 0:
            prev = spark.read.parquet(version(batch_id - 1))
            new = merge_partials(prev, new)
        new.write.mode("overwrite").parquet(version(batch_id))

    query = (
        rows.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_version(spark, state_root)


def latest_version(spark: SparkSession, state_root: str) -> str | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("version="))
    return f"{state_root}/{names[-1]}" if names else None


def stream_resample(spark: SparkSession, landing: str, run_at=config.DEFAULT_RUN_AT,
                    out_dir: str | None = None) -> DataFrame:
    """Buckets of the file runs after all sheet rows have streamed in."""
    out_dir = out_dir or session.scratch_folder(spark, "sheet-stream")
    latest = sheet_stream(spark, landing, f"{out_dir}/state", f"{out_dir}/checkpoint", run_at)
    if latest is None:
        return spark.createDataFrame(
            [], "run_key string, metric_type string, bucket timestamp, value double, n_readings bigint"
        )
    return finish(spark.read.parquet(latest))
