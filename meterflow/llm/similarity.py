"""Exact Jaccard joins of documents on word shingles, by partitions of the universe.

Sets of similar size share one partition of all shingles into segments.  Two sets
that differ in few shingles leave most segments untouched, so they agree on a
whole segment, or on one with a single shingle taken out.  Sets that agree on such
a key are compared exactly; no other pair can be similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import (
    frugal,
    group_labels,
    land,
    number_rows,
    pair_blocks,
    sorted_groups,
    spark_schema,
)
from meterflow.llm.texts import mix, shingle_hashes

#: Sizes in one band differ by at most this factor.
BAND_RATIO = 2.0
#: What a chance agreement costs against one key, for choosing how to index a band.
CHANCE_COST = 100
#: Shingles of a passage that many texts share, for the same choice.
PASSAGE = 50
#: One segment in so many is spare, so that a set's sparsest ones need no keys.
SPARE = 3
#: A task compares sets of up to this many shingles in all; each set counts as 256 more.
TASK_SHINGLES = 1 << 19
#: Columns of the comparison matrix held at once.
CHUNK = 4096

_SIGNED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("digest", pa.int64()),
        ("digest2", pa.int64()),
        ("keys", pa.list_(pa.int64())),
    ]
)
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@dataclass(frozen=True)
class Band:
    """How sets of ``least`` to ``most`` shingles are indexed.

    The first ``loose`` segments of the universe may differ in one shingle, all others
    must agree whole.  Of either kind, a set gives keys for its fullest ones only, as
    many as its size asks for: up to ``deleting`` and ``matching``, ties apart.
    """

    least: int
    most: int
    deleting: int
    matching: int

    @property
    def loose(self) -> int:
        return self.deleting + -(-self.deleting // SPARE)

    @property
    def segments(self) -> int:
        return self.loose + self.matching + -(-self.matching // SPARE)


class Index:
    """Keys of sets such that sets with Jaccard similarity of ``percent`` % share one."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.bands: list[Band] = []

    def differences(self, size: int) -> int:
        """The most shingles in which a set of this size and a similar larger one differ."""
        return size * (100 - self.percent) // self.percent

    def band(self, number: int) -> Band:
        while len(self.bands) <= number:
            least = self.bands[-1].most + 1 if self.bands else 1
            self.bands.append(self._allocate(least, max(least, int(least * BAND_RATIO))))
        return self.bands[number]

    def _allocate(self, least: int, most: int) -> Band:
        """Divide the differences between the two kinds of segments at the least cost.

        Similar sets differ in at most ``apart`` shingles.  If they differ in less than
        two for each of the ``deleting`` segments, they agree on one of these but for a
        shingle; otherwise the rest is too little to touch all ``matching`` segments.
        """
        apart = self.differences(most)
        bands = [Band(least, most, n, max(apart + 1 - 2 * n, 0)) for n in range(apart // 2 + 2)]
        return min(bands, key=_cost)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Keys of one set of unsigned 64-bit hashes, in its own band and all later ones with similar sets."""
        size = len(hashes)
        if not self.differences(size):
            return np.zeros(0, dtype=np.uint64)  # only an equal set is similar
        number = 0
        while self.band(number).most < size:
            number += 1
        found = [self._band_keys(hashes, number)]
        while 100 * size >= self.percent * self.band(number + 1).least:
            number += 1
            found.append(self._band_keys(hashes, number))
        return np.unique(np.concatenate(found))

    def _band_keys(self, hashes: np.ndarray, number: int) -> np.ndarray:
        band = self.band(number)
        segment = ((hashes >> np.uint64(33)) % np.uint64(band.segments)).astype(np.int64)
        sizes = np.bincount(segment, minlength=band.segments)
        sums = np.zeros(band.segments, dtype=np.uint64)
        np.add.at(sums, segment, hashes)
        names = mix(np.arange(band.segments, dtype=np.uint64) + np.uint64(number << 40))
        whole = mix(sums + names)
        # Sparse segments agree by chance, so they are left out where fuller ones suffice.
        # Similar sets differ in few segments, so they agree on one among each one's fullest.
        apart = self.differences(len(hashes))
        strict = whole[band.loose :]
        matching = max(apart + 1 - 2 * band.deleting, 0)
        found = [strict[np.lexsort((strict, -sizes[band.loose :]))[:matching]]]
        if band.deleting:
            # Here sizes may differ by one, so those one below the last that counts are taken too.
            last = np.sort(sizes[: band.loose])[-min(band.deleting, apart // 2 + 1)]
            taken = np.zeros(band.segments, dtype=bool)
            taken[: band.loose] = sizes[: band.loose] >= last - 1
            inside = taken[segment]
            at = segment[inside]
            found += [whole[taken], mix(sums[at] - hashes[inside] + names[at])]
        return np.concatenate(found)


def _cost(band: Band) -> float:
    """Keys of a set in ``band``, and what the chance agreements of its segments cost.

    Sets that share a common passage and nothing else agree on a segment if all of its
    shingles, or all but one, are from there.
    """
    size = band.most / band.segments
    common = PASSAGE / (PASSAGE + band.most)
    agree = band.matching * common**size + band.deleting * (common + size) * common ** max(size - 1, 0)
    return band.matching + band.deleting * (1 + size) + CHANCE_COST * agree


def _sign(index: Index, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frugal(batches):
            rows = [shingle_hashes(t, words) for t in batch.column("text").cast(pa.binary())]
            digests = [(h.sum(dtype=np.uint64), mix(h).sum(dtype=np.uint64)) for h in rows]
            both = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            keys = [index.keys(h).view(np.int64) for h in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(h) for h in rows], type=pa.int64()),
                    pa.array(np.ascontiguousarray(both[:, 0])),
                    pa.array(np.ascontiguousarray(both[:, 1])),
                    pa.array(keys, type=pa.list_(pa.int64())),
                ],
                schema=_SIGNED,
            )

    return run


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    owner = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)]
    values = [np.concatenate(s) for s in (left, right)]
    shared = np.intersect1d(*(np.unique(v) for v in values), assume_unique=True)
    found = np.zeros((len(left), len(right)), dtype=np.float32)
    places = []
    for value, row in zip(values, owner, strict=True):
        at = np.minimum(np.searchsorted(shared, value), max(len(shared) - 1, 0))
        hit = shared[at] == value if len(shared) else np.zeros(len(value), dtype=bool)
        places.append((at[hit], row[hit]))
    for start in range(0, len(shared), CHUNK):
        parts = []
        for (at, row), sets in zip(places, (left, right), strict=True):
            here = (at >= start) & (at < start + CHUNK)
            part = np.zeros((len(sets), min(CHUNK, len(shared) - start)), dtype=np.float32)
            part[row[here], at[here] - start] = 1
            parts.append(part)
        found += parts[0] @ parts[1].T
    return found


def _compare(percent: int, words: int):
    """Compare the sets of each task exactly and keep links that span what they connect."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            ids = group.column("doc_id").to_numpy()
            block = group.column("block").to_numpy()
            low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
            sets = [shingle_hashes(t, words) for t in group.column("text").cast(pa.binary())]
            left = np.flatnonzero(block == low)
            right = np.flatnonzero(block == high)
            if not len(left) or not len(right):
                continue
            both = _overlaps([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(s) for s in sets], dtype=np.float64)
            union = sizes[left][:, None] + sizes[right][None, :] - both
            i, j = np.nonzero(100 * both.astype(np.float64) >= percent * union)
            roots = group_labels(len(ids), left[i], right[j])
            linked = roots != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[roots[linked]])], schema=_LINKS
            )

    return run


def similar_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word shingles.

    Two documents link when they share at least ``percent`` % of the distinct
    ``words``-word shingles that either has (A-Z in lower case).  A text of fewer
    words counts as one shingle; texts that are null or without words link with
    nothing.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id reachable over links, for every row.  Rows that share an id count as one.

    Equal sets are merged before anything is compared.  A hot key costs one row
    per document that has it; large groups are compared in blocks.  Tables of keys
    and texts grow with the input, so they are merged, never broadcast.
    """
    sign = _sign(Index(percent), words)
    signed = land(docs.select("doc_id", "text").mapInArrow(sign, spark_schema(_SIGNED)), "signed")
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["n_shingles", "digest", "digest2"]
    first = full.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = land(full.select("doc_id", *same).join(first, same).select("doc_id", "first", "n_shingles"), "copies")
    unique = copies.where("doc_id = first").select("doc_id", "n_shingles").distinct()

    keys = full.select("doc_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other"))
    meeting = keys.join(shared.where("hub < other").hint("merge"), "key").select("doc_id", "hub").distinct()
    meeting = land(meeting.join(unique, "doc_id"), "meeting")

    dealt = pair_blocks(meeting, "hub", "doc_id", F.col("n_shingles") + 256, TASK_SHINGLES)
    placed = (
        dealt.select("doc_id", "task", "block", "low", "high")
        .join(docs.select("doc_id", "text").hint("merge"), "doc_id")
        .repartition("task")
        .sortWithinPartitions("task")
        .select("task", "doc_id", "block", "low", "high", "text")
    )
    links = placed.mapInArrow(_compare(percent, words), spark_schema(_LINKS))
    groups = connected_components(links)

    found = copies.join(groups, copies["first"] == groups["node"], "left").select(
        "doc_id", F.coalesce("component", "first").alias("component_id")
    )
    found = found.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    sizes = signed.select("doc_id", "n_shingles")
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _key_rows(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, once for each id and text, under a ``doc_id`` of its own.

    The new ids follow the order of the old ones; rows without an id come last.
    """
    named = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    rows = named.unionByName(docs.where("doc_id IS NULL")).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie")
    )
    numbered = number_rows(rows, [F.col("row.doc_id").asc_nulls_last(), F.col("tie")], "rows")
    return numbered.select(F.col("position").alias("doc_id"), "row.text", "row")


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id.

    A row without an id stays only if no row of its group has one, and then one
    such row does.  Rows that repeat both id and text count once.  Other texts
    without words are all kept.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    if ids.where("doc_id IS NULL OR rows > 1").isEmpty():
        return _drop_by_id(docs, words, percent)
    return _drop_by_id(_key_rows(docs), words, percent).select("row.*")


def _drop_by_id(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``drop_similar`` for rows that each have an id of their own."""
    dropped = similar_groups(docs, words, percent).where("component_id < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
