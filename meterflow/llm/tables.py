"""Landed intermediate tables, order-preserving numbering and grouped streams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from meterflow.session import scratch_folder


Batch = TypeVar("Batch")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def land(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared directory and read it back.

    This cuts lineage: what follows reads finished files that every executor can
    reach, so losing an executor never reruns the steps before.
    """
    path = scratch_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one batch of ``schema``."""
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    arrays = [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_rows(frame: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``position``, the row's place (from 0) in the whole table's order.

    The table is range-partitioned and sorted within partitions; only one count
    per partition is added up, so no task sees the whole table.
    """
    parts = shuffle_partitions(frame.sparkSession)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = land(
        frame.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumns({"shard": F.spark_partition_id(), "within": within}),
        name,
    )
    before = running_shards(ranged.groupBy("shard").agg(F.count("*").alias("total")))
    return (
        ranged.join(before, "shard")
        .withColumn("position", F.col("before") + F.col("within"))
        .drop("shard", "within", "total", "before")
    )


def running_shards(totals: DataFrame) -> DataFrame:
    """Add ``before``, the sum of ``total`` over earlier shards.

    ``totals`` has one row per partition of a table, so one task can order it.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))


def frugal(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches; memory that Arrow has freed goes back to the system after each.

    Worker processes outlive their tasks, so what they keep adds up on an executor.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Groups of equal ``key`` from batches sorted by it; groups of one row are skipped.

    Holds one group and one batch at a time.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(keys)]
        if held and keys[0] != last:
            yield from _whole(held)
            held = []
        for i, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if i == len(bounds) - 2:
                held.append(table.slice(start, end - start))
            elif held:
                yield from _whole([*held, table.slice(start, end - start)])
                held = []
            elif end - start > 1:
                yield table.slice(start, end - start)
        last = keys[-1]
    yield from _whole(held)


def _whole(parts: list[pa.Table]) -> Iterator[pa.Table]:
    if sum(p.num_rows for p in parts) > 1:
        yield pa.concat_tables(parts).combine_chunks()


def pair_blocks(frame: DataFrame, key: str, row_id: str, weight: Column, limit: int) -> DataFrame:
    """Deal groups of equal ``key`` into tasks that together see every pair of a group.

    A group whose ``weight`` adds up to at most ``limit`` stays whole.  A larger
    one is split into blocks of about half of that, and each row goes to every
    pair of blocks that its own belongs to, so the rows dealt out grow with the
    number of blocks, not with the number of pairs.  Adds ``task`` (group and
    pair of blocks), ``block`` (the row's own), ``low`` and ``high`` (the pair).
    """
    totals = frame.groupBy(key).agg(F.sum(weight).alias("total"), F.count("*").alias("rows"))
    blocks = F.when(F.col("total") <= limit, 1).otherwise(
        F.ceil(F.col("total") / F.lit(limit / 2))
    ).cast("int")
    sized = totals.where("rows > 1").select(key, blocks.alias("blocks"))
    dealt = frame.join(sized, key).withColumn(
        "block", F.pmod(F.xxhash64(F.lit("block"), row_id), "blocks").cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        dealt.withColumn("other", other)
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("task", F.xxhash64(key, "low", "high"))
        .drop("other", "blocks")
    )


def group_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0..size-1 linked in pairs: the smallest row each one can reach."""
    label = np.arange(size)
    while True:
        best = label.copy()
        np.minimum.at(best, left, label[right])
        np.minimum.at(best, right, label[left])
        best = best[best]
        if np.array_equal(best, label):
            return label
        label = best
