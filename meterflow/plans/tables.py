"""Tables that jobs write, kept apart by landing folder, job and run time.

Every write is a version of its own, named by the time it was made, and the latest
one that was finished counts.  A rerun therefore replaces what the run wrote before,
a run that stops half-way changes nothing, and frames read earlier stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterflow import session

POINTS, READINGS, BUCKETS, PAYLOADS = "points", "readings", "buckets", "payloads"
REJECTS, FAILURES = "rejects", "point_failures"


class JobTables:
    """The tables of one job's run; without ``run_at``, those that all runs share."""

    def __init__(self, spark: SparkSession, landing: str, job: str, run_at: dt.datetime | str | None = None):
        run_at = session.as_utc(run_at)
        self.spark = spark
        self.root = session.landing_folder(spark, "tables", landing)
        self.run = f"{job}/{run_at:%Y%m%dT%H%M%S}" if run_at else f"{job}/all"

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}/{self.run}"

    def write(self, table: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as the run's ``table`` and read it back."""
        made = dt.datetime.now(dt.timezone.utc)
        path = f"{self._folder(table)}/{made:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def read(self, table: str) -> DataFrame | None:
        """The run's ``table`` as last written, or None."""
        path = session.last_committed(self.spark, self._folder(table), before="~")
        return None if path is None else self.spark.read.parquet(path)

    def merge(self, table: str, frame: DataFrame, key: str) -> DataFrame:
        """Put the rows of ``frame`` in the place of those with the same ``key``; returns them as written."""
        rows = self.write(f"{table}-merged", frame)
        before = self.read(table)
        kept = rows if before is None else rows.unionByName(before.join(rows.select(key), key, "left_anti"))
        self.write(table, kept)
        return rows
