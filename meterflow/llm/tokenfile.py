"""Token files: ids packed into as few bits as the vocabulary needs.

A token dataset is a folder with two Parquet tables.  ``blocks`` holds runs of
whole documents in order: ``shard`` and ``block`` give the order, ``first`` the
block's first id within its shard, ``doc_ids`` and ``ends`` where each document
stops in the block, and ``packed`` the ids, ``bits`` bits each, lowest bit first.
``shards`` holds how many ids come ``before`` each shard.  Any document can be
unpacked alone, since all ids have one width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import record_batch, running_shards, shuffle_partitions, spark_schema
from meterflow.llm.tokens import shared_encoder, vocabulary_size

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 18

_BLOCKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("bits", pa.int32()),
        ("packed", pa.binary()),
    ]
)
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    wide = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    every = np.unpackbits(wide, axis=1, bitorder="little")
    return np.packbits(every[:, :bits].reshape(-1), bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from place ``first`` on, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(packed, f"<u{width}", count, first * width).astype("<u4")
    start, end = first * bits, (first + count) * bits
    held = np.frombuffer(packed, np.uint8)[start // 8 : -(-end // 8)]
    every = np.unpackbits(held, bitorder="little")[start % 8 : start % 8 + count * bits]
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :bits] = every.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write a token dataset at ``path``.

    Documents go in ascending order of ``doc_id``, null first, then of text; a
    null text counts as empty, and ``end_id`` closes each document.
    """
    bits = max(1, max(vocabulary_size(tokenizer) - 1, end_id).bit_length())
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        block, first, size = 0, 0, 0
        shard, names, ends, held = None, [], [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return record_batch(
                [(shard, block, first, names, ends, bits, pack_bits(ids, bits))], _BLOCKS
            )

        for batch in batches:
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                shard = batch.column("shard")[0].as_py()
                held += [body, end]
                size += len(body) // 4 + 1
                names.append(doc_id)
                ends.append(size)
                if size >= BLOCK_IDS:
                    yield close()
                    block, first, size = block + 1, first + size, 0
                    names, ends, held = [], [], []
        if names:
            yield close()

    spark = docs.sparkSession
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
    )
    ordered.mapInArrow(blocks, spark_schema(_BLOCKS)).write.parquet(f"{path}/blocks")
    ends = F.element_at("ends", -1)
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum(ends).alias("total"))
    running_shards(totals).coalesce(1).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token dataset: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                starts = [0, *block["ends"][:-1]]
                rows = []
                for doc_id, start, end in zip(block["doc_ids"], starts, block["ends"], strict=True):
                    ids = unpack_bits(block["packed"], block["bits"], start, end - start)
                    rows.append((doc_id, block["base"] + start, ids.tobytes()))
                yield record_batch(rows, _DOCUMENTS)

    shards = spark.read.parquet(f"{path}/shards").select("shard", "before")
    placed = (
        spark.read.parquet(f"{path}/blocks")
        .join(F.broadcast(shards), "shard")  # one row per partition that was written
        .select((F.col("before") + F.col("first")).alias("base"), "doc_ids", "ends", "bits", "packed")
    )
    return placed.mapInArrow(documents, spark_schema(_DOCUMENTS))
