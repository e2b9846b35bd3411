"""API responses as streams: every response is one self-contained run.

A response's buckets depend on nothing but the response, so a micro-batch
is processed on its own with the batch plan and needs no streaming state;
arrival order, batch size and restarts cannot change any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config, session
from meterflow.plans.sync import SyncPlan
from meterflow.sources.tables import SCHEMAS, Landing

KINDS = {
    config.STATION_CONSUMPTION: ("station_responses", "station_id"),
    config.SENSOR_STREAM: ("sensor_responses", "stream_id"),
}


def table_glob(folder: str, table: str) -> str:
    """A stream source path for ``<table>.parquet``, file or folder alike."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def file_stream(spark: SparkSession, table: str, source: str, most: int | None) -> DataFrame:
    """Rows of a landing table as its files arrive, up to ``most`` files at a time."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", most) if most else reader).parquet(source)


def response_stream(spark: SparkSession, source: str, connector: str, out_dir: str,
                    checkpoint_dir: str, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Run the connector over every response file landing at ``source``.

    Writes ``buckets`` and ``failures`` under ``out_dir``, one folder per
    micro-batch, and returns their paths once all available files are done.
    """
    session.prepare(spark)
    table, id_col = KINDS[connector]
    out = out_dir.rstrip("/")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        plan = SyncPlan(Landing(spark, overrides={table: batch}), run_at=None,
                        api_until_run=False, connectors=(connector,))
        b = plan.buckets.select(
            F.element_at(F.split("run_key", ":"), -1).cast("long").alias("response_id"),
            F.col("source_point_id").alias(id_col), "metric_type", "bucket", "value", "n_readings",
        )
        b.write.mode("overwrite").parquet(f"{out}/buckets/batch_id={batch_id}")
        failed = plan.api_status.filter(F.col("run_reason").isNotNull()).select(
            "run_key", "connector", "source_point_id", F.col("run_reason").alias("reason")
        )
        failed.write.mode("overwrite").parquet(f"{out}/failures/batch_id={batch_id}")

    stream = file_stream(spark, table, source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return {"buckets": f"{out}/buckets", "failures": f"{out}/failures"}


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Union of all batch folders of a stream output (empty when none ran)."""
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def _stream_job(spark: SparkSession, landing: str, connector: str, out_dir: str | None) -> DataFrame:
    table, id_col = KINDS[connector]
    out_dir = out_dir or session.scratch_folder(spark, f"{table}-stream")
    paths = response_stream(spark, table_glob(landing, table), connector, f"{out_dir}/out",
                            f"{out_dir}/checkpoint")
    return read_output(
        spark, paths["buckets"],
        f"response_id bigint, {id_col} string, metric_type string, bucket timestamp, value double, "
        "n_readings bigint",
    )


def station_response_stream(spark: SparkSession, landing: str, out_dir: str | None = None) -> DataFrame:
    """Hourly buckets of station responses ingested as a stream."""
    return _stream_job(spark, landing, config.STATION_CONSUMPTION, out_dir)


def sensor_response_stream(spark: SparkSession, landing: str, out_dir: str | None = None) -> DataFrame:
    """Quarter-hour index buckets of sensor responses ingested as a stream."""
    return _stream_job(spark, landing, config.SENSOR_STREAM, out_dir)
