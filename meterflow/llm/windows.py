"""Near-equal training windows by multiway differencing (Karmarkar and Karp).

Documents are dealt into windows so that all windows hold nearly the same number of
tokens; what little goes over a window's capacity is cut off and fills the windows
that stayed under it.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterflow.llm.tables import spark_schema
from meterflow.llm.tokens import shared_encoder

#: Tokens that are dealt into windows together.
TOKENS_AT_ONCE = 1 << 20

#: Where a run of tokens lies: item, first token, and number of tokens.
Part = tuple[int, int, int]

_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def deal(lengths: list[int], count: int) -> list[list[int]]:
    """Deal items into ``count`` groups of nearly equal total length.

    Every item starts as a partition of its own, with one filled group and the rest
    empty.  The two partitions with the largest imbalance merge until one is left,
    the fullest groups of one joining the emptiest of the other.
    """
    parent = np.arange(len(lengths))
    # Filled groups only, fullest first: their totals, and an item of each.
    parts = {i: (np.array([n]), np.array([i])) for i, n in enumerate(lengths)}
    heap = [(-n, i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (totals, items), (others, guests) = (parts.pop(heapq.heappop(heap)[1]) for _ in range(2))
        shared = max(len(totals) + len(others) - count, 0)
        mine, theirs = len(totals) - shared, len(others) - shared
        parent[guests[theirs:][::-1]] = items[mine:]
        joined = totals[mine:] + others[theirs:][::-1]
        totals = np.concatenate([totals[:mine], joined, others[:theirs]])
        items = np.concatenate([items, guests[:theirs]])
        order = np.argsort(-totals, kind="stable")
        totals, items = totals[order], items[order]
        apart = totals[0] - (totals[-1] if len(totals) == count else 0)
        parts[int(items[0])] = totals, items
        heapq.heappush(heap, (-int(apart), int(items[0])))
    while not np.array_equal(parent, parent[parent]):
        parent = parent[parent]
    groups: dict[int, list[int]] = {}
    for item, root in enumerate(parent.tolist()):
        groups.setdefault(root, []).append(item)
    return list(groups.values())


def fill_windows(lengths: list[int], capacity: int) -> list[list[Part]]:
    """Cut items into parts and place these in windows of at most ``capacity`` tokens.

    An item's whole windows are cut first.  The rest is dealt into as many windows
    as it could fill.  Where one exceeds the capacity, its longest item is cut; the
    ends so cut fill the windows with room, and the window count rises for those
    that find none.  Added windows have falling powers of two of tokens, so that
    lengths that need no padding hold everything.
    """
    windows = [
        [(item, start, capacity)]
        for item, length in enumerate(lengths)
        for start in range(length % capacity, length, capacity)
    ]
    rest = [(item, length % capacity) for item, length in enumerate(lengths) if length % capacity]
    count = sum(n for _, n in rest) // capacity
    ends: list[Part] = [] if count else [(item, 0, n) for item, n in rest]
    room: list[tuple[int, list[Part]]] = []
    for group in deal([n for _, n in rest], count) if count else []:
        window = [(rest[i][0], 0, rest[i][1]) for i in group]
        over = sum(n for _, _, n in window) - capacity
        window.sort(key=lambda part: part[2])
        while over > 0:
            item, start, length = window.pop()
            kept = max(length - over, 0)
            ends.append((item, start + kept, length - kept))
            if kept:
                window.append((item, start, kept))
            over -= length - kept
        if over:
            room.append((-over, window))
        windows.append(window)
    ends.sort(key=lambda part: part[2])
    while ends:
        if not room:
            left = sum(n for _, _, n in ends)
            windows.append([])
            room.append((min(capacity, 1 << (left.bit_length() - 1)), windows[-1]))
        free, window = room.pop()
        item, start, length = ends.pop()
        taken = min(free, length)
        window.append((item, start, taken))
        if taken < length:
            ends.append((item, start + taken, length - taken))
        if taken < free:
            room.append((free - taken, window))
    return windows


def pack_windows(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and place all tokens in windows.

    A document's ids are those of its text, then ``end_id``; a null text counts as
    empty.  Returns a row for each piece of a document: its ``start`` in the document,
    ``length``, ``ids_crc32``, ``doc_tokens`` (the document's ids in all), and its place,
    ``sequence_id`` and ``offset``.  ``ids`` holds little-endian 32-bit ids if
    ``with_ids``.  Rows that repeat an id are documents of their own; other columns of
    ``docs`` are left out.

    Each task packs its own documents, a bounded number of tokens at a time, so
    nothing is shuffled.
    """
    end = end_id.to_bytes(4, "little")

    def pack(rows: list[tuple[int | None, bytes]], first: int) -> pa.RecordBatch:
        found = []
        for number, window in enumerate(fill_windows([len(ids) // 4 for _, ids in rows], capacity)):
            offset = 0
            for item, start, length in window:
                doc_id, ids = rows[item]
                part = memoryview(ids)[4 * start : 4 * (start + length)]
                held = bytes(part) if with_ids else None
                found.append(
                    (doc_id, start, length, zlib.crc32(part), len(ids) // 4, first + number, offset, held)
                )
                offset += length
        columns = [pa.array(c, type=f.type) for c, f in zip(zip(*found, strict=True), _PIECES, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=_PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        # Windows are numbered within their partition, of which there are fewer than 2**23.
        first = TaskContext.get().partitionId() << 40
        rows: list[tuple[int | None, bytes]] = []
        size = 0
        for batch in batches:
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                rows.append((doc_id, body + end))
                size += len(body) // 4 + 1
                if size >= TOKENS_AT_ONCE:
                    yield pack(rows, first)
                    # No more windows than tokens.
                    first, rows, size = first + size, [], 0
        if rows:
            yield pack(rows, first)

    packed = docs.select("doc_id", "text").mapInArrow(run, spark_schema(_PIECES))
    return packed if with_ids else packed.drop("ids")
