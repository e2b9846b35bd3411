"""Near-duplicate vectors: hyperplane sign hashing, exact cosine and components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import group_labels, land, pair_blocks, sorted_groups, spark_schema

#: Vectors that share a bucket by chance, on average.
BUCKET_ROWS = 64
#: The chance that a pair right at the threshold meets in no table.
MISS = 1e-4
#: Vectors compared in one task.
TASK_ROWS = 2048

_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, all finite, not all zero."""
    sound = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def table_count(bits: int, cosine: float) -> int:
    """Tables needed for a pair at the threshold to meet in one, but for chance ``MISS``."""
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(MISS) / math.log(1 - agree))


def sign_codes(vectors: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """One code per vector and table: on which side of each random hyperplane it lies."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).normal(
        size=(vectors.shape[1], tables * bits)
    )
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _hash(tables: int, bits: int, seed: int):
    schema = pa.schema([("first", pa.int64()), ("codes", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = np.diff(lists.offsets.to_numpy())
            for length in np.unique(lengths):
                rows = pa.array(np.flatnonzero(lengths == length))
                codes = sign_codes(_matrix(lists.take(rows)), tables, bits, seed)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("first").take(rows), pa.array(list(codes), type=schema.field(1).type)],
                    schema=schema,
                )

    return run, spark_schema(schema)


def _compare(cosine: float):
    """Exact cosines within each task, counting a pair only in the first table where it meets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            ids, copies, block = (group.column(c).to_numpy() for c in ("first", "copies", "block"))
            low, high, table = (group.column(c)[0].as_py() for c in ("low", "high", "place"))
            vectors = _matrix(group.column("embedding").combine_chunks())
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            codes = _matrix(group.column("codes").combine_chunks())
            left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
            near = vectors[left] @ vectors[right].T >= cosine
            for earlier in range(table):
                near &= codes[left, earlier][:, None] != codes[right, earlier][None, :]
            if low == high:
                np.fill_diagonal(near, False)
            links = np.zeros(len(ids), dtype=np.int64)
            links[left] += near @ copies[right]
            if low != high:
                links[right] += near.T @ copies[left]
            i, j = np.nonzero(near)
            roots = group_labels(len(ids), left[i], right[j])
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[roots[linked]]), pa.array(links[linked])],
                schema=_LINKS,
            )

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.98, seed: int = 11) -> DataFrame:
    """Near-duplicates among ``vec_id``, ``embedding`` and ``label``.

    Vectors with equal, non-null labels link when their cosine, in double
    precision, is at least ``cosine``; vectors without a direction link with
    nothing.  Returns, for every row, ``n_links``, how many others it links with,
    and ``component_id``, the smallest id reachable over links.

    Equal vectors are merged first and counted, so copies are never paired.  The
    number of hash bits grows with the number of vectors to keep buckets small,
    and the number of tables with the bits to keep the same share of links.
    """
    good = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    rows = vectors.select("vec_id", "embedding", "label")
    merged = rows.where(good).groupBy("label", "embedding")
    unique = land(merged.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")

    bits = max(4, math.ceil(math.log2(max(unique.count(), 1) / BUCKET_ROWS + 1)))
    hasher, schema = _hash(table_count(bits, cosine), bits, seed)
    codes = land(unique.select("first", "embedding").mapInArrow(hasher, schema), "codes")
    wide = unique.withColumnRenamed("first", "vector").join(codes, F.col("vector") == codes["first"])
    buckets = wide.select(
        "first", F.size("embedding").alias("length"), "label", F.posexplode("codes").alias("place", "code")
    ).select("first", "place", F.xxhash64("label", "length", "place", "code").alias("bucket"))
    dealt = pair_blocks(buckets, "bucket", "first", F.lit(1), TASK_ROWS)
    placed = (
        dealt.join(wide.select("first", "copies", "embedding", "codes"), "first")
        .repartition("task")
        .sortWithinPartitions("task")
        .select("task", "first", "copies", "block", "low", "high", "place", "embedding", "codes")
    )
    found = land(placed.mapInArrow(_compare(cosine), spark_schema(_LINKS)), "near")

    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    known = (
        unique.join(counts, F.col("first") == F.col("a"), "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(
            F.col("label").alias("_label"),
            F.col("embedding").alias("_vector"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_vector"))
    linked = rows.where(good).join(known, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~good).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone)
