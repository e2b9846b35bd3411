"""Pack documents into sequences of fixed capacity by hierarchical best fit."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.tables import land, record_batch, spark_schema
from meterflow.llm.tokens import shared_encoder

#: Partitions merged into one from each level of the tree to the next.
FAN_IN = 16
#: The emptiest bins of a partition that go on to the next level.
FORWARD = 512
#: Rows packed together at most; a larger partition is packed in turns.
ROWS_AT_ONCE = 1_000_000

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False
) -> DataFrame:
    """Token pieces of every document, each at most ``capacity`` long.

    A document's ids are those of its text, then ``end_id``; a null text counts
    as empty.  Only a longer document is cut: all pieces but the first are full.
    ``ids`` holds a piece's little-endian 32-bit ids if ``with_ids``, else null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            ids = batch.column(0).to_pylist()
            for doc_id, body in zip(ids, encoder.encode(batch.column(1).to_pylist()), strict=True):
                data = memoryview(body + end)
                total = len(data) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, start in enumerate(starts):
                    stop = first if piece == 0 else start + capacity
                    part = data[4 * start : 4 * stop]
                    held = bytes(part) if with_ids else None
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), held))
            yield record_batch(rows, PIECES)

    return docs.select("doc_id", "text").mapInArrow(cut, spark_schema(PIECES))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each item, and how full each bin is.

    Bit r of ``gaps`` says that some bin has room for exactly r more, so the
    tightest bin that fits is the lowest set bit from the item's length on.
    """
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    fills: list[int] = []
    by_gap: dict[int, list[int]] = {}
    gaps = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            found = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
        else:
            gap, found = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = found, fills[found]
        fills[found] += length
        left = gap - length
        if left:
            by_gap.setdefault(left, []).append(found)
            gaps |= 1 << left
    return bins, offsets, np.array(fills, dtype=np.int64)


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items that have a ``length`` from 1 to ``capacity``.

    Earlier columns of these names are replaced.

    Every partition packs its own items.  Full and nearly full bins are done;
    the emptiest ones become items of the next level, where fewer partitions
    merge them again, down to one.  What goes on is bounded for each partition,
    so no task holds more as the input grows, and nothing is lost by it: best fit
    leaves at most one bin of a batch half empty, so few could merge.  Other columns pass through.
    """
    items = items.drop("sequence_id", "offset")
    schema = T.StructType(
        [
            *items.schema.fields,
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("_open", T.BooleanType()),
        ]
    )
    level = land(items.mapInArrow(_packer(capacity, 0, True, False), schema), "pack-0")
    done = level.where("NOT _open")
    parts = level.where("_open").select(F.shiftright("sequence_id", 36)).distinct().count()
    depth = 0
    while parts > 1:
        parts = math.ceil(parts / FAN_IN)
        depth += 1
        merge = _packer(capacity, depth, parts > 1, True)
        merged = level.where("_open").repartition(parts, "sequence_id").mapInArrow(merge, schema)
        level = land(merged, f"pack-{depth}")
        done = done.unionByName(level.where("NOT _open"))
    if depth == 0:
        done = level
    return done.drop("_open")


def _packer(capacity: int, depth: int, more: bool, merging: bool):
    """A function over a partition's batches that packs items or, if ``merging``, whole bins."""

    def packed(table: pa.Table, turn: int) -> pa.Table:
        lengths = table.column("length").to_numpy()
        if merging:
            old = table.column("sequence_id").to_numpy()
            _, owner = np.unique(old, return_inverse=True)
            sizes = np.bincount(owner, weights=lengths).astype(np.int64)
            bins, shift, fills = best_fit(sizes, capacity)
            bins, offsets = bins[owner], shift[owner] + table.column("offset").to_numpy()
        else:
            bins, offsets, fills = best_fit(lengths, capacity)
        # Bins over 98 % full are done; of the others the emptiest go on.
        going = np.zeros(len(fills), dtype=bool)
        if more:
            emptiest = np.argsort(fills, kind="stable")[:FORWARD]
            going[emptiest] = fills[emptiest] < 0.98 * capacity
        place = TaskContext.get().partitionId()
        first = (depth << 58) | (place << 36) | (turn << 24)
        names = [n for n in table.column_names if n not in ("sequence_id", "offset", "_open")]
        made = {"sequence_id": first + bins, "offset": offsets, "_open": going[bins]}
        table = table.select(names)
        for name, values in made.items():
            table = table.append_column(name, pa.array(values))
        return table

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, turn = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            # Bins that merge must stay together, and they are few.
            if rows >= ROWS_AT_ONCE and not merging:
                yield from packed(pa.Table.from_batches(held), turn).to_batches()
                held, rows, turn = [], 0, turn + 1
        if rows:
            yield from packed(pa.Table.from_batches(held), turn).to_batches()

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack the pieces into sequences.

    Returns a row per piece with its place: the training sequences are the
    pieces of each ``sequence_id`` in order of ``offset``.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, with_ids)
    packed = pack(pieces, capacity)
    return packed if with_ids else packed.drop("ids")


def sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences from pieces packed ``with_ids``: ``sequence_id``, ``doc_ids``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
    )
