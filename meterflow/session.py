"""Session settings the jobs rely on, and the shared output folder."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Spark's default bound on a generated method is the JVM's 64 KB.  HotSpot
# does not JIT-compile methods over 8000 bytes, so a stage whose generated
# code passes that runs interpreted.  The sheet cleaning stages (many string
# parsers in one scan) do; at 8000 Spark runs such a stage without whole-stage
# fusion instead, with compiled per-operator code, which is over twice as fast.
HUGE_METHOD_LIMIT = "8000"
JVM_METHOD_LIMIT = "65535"

# Rows go to Python in batches of up to 10,000, which for whole texts is tens of
# MB, held by Spark and several times over by every Python worker.  This bounds
# them by size too.
BATCH_BYTES = "4m"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, keep generated code within HotSpot's JIT limit and batches for Python small.

    Timestamps are rendered and read in UTC.  The method size bound is only
    lowered when the session still has Spark's default.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object that repeats a key is still valid; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, JVM_METHOD_LIMIT) == JVM_METHOD_LIMIT:
        spark.conf.set(key, HUGE_METHOD_LIMIT)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory named by ``spark.checkpoint.dir`` is visible to every
    executor, so tables written there survive the loss of any one of them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        # One machine runs everything, so a folder of its own is shared by all.
        root = tempfile.mkdtemp(prefix="meterflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or pass an output folder"
        )
    return "/".join([root.rstrip("/"), "meterflow", *parts])


def landing_folder(spark: SparkSession, name: str, landing: str) -> str:
    """A job's folder under the shared directory, one for each landing folder."""
    key = hashlib.sha256(landing.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return shared_folder(spark, name, f"landing-{key}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def last_committed(spark: SparkSession, folder: str, before: str) -> str | None:
    """The latest subfolder named below ``before`` whose write was finished, if any."""
    if not path_exists(spark, folder):
        return None
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((found.getPath().getName() for found in system.listStatus(root)), reverse=True)
    paths = (f"{folder}/{name}" for name in names if name < before)
    return next((path for path in paths if path_exists(spark, f"{path}/_SUCCESS")), None)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared directory for one job run."""
    return shared_folder(spark, f"{name}-{uuid.uuid4().hex}")


def staged(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` and go on from its files, so that what reads it later does not compute it again."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def as_utc(value: dt.datetime | str | None) -> dt.datetime | None:
    """Normalize a run time given as text or a datetime to an aware UTC datetime."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
