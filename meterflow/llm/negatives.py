"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are linked in a spanning tree of short edges.  Once a row's score at one
anchor is known, its score at a neighbour can differ by no more than the edge's
length times the row's norm.  Only rows whose bounds meet the range of scores that
is looked for are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.tables import land, number_rows, spark_schema
from meterflow.session import scratch_folder

#: Anchors that are searched for at once; each task holds this many.
ANCHORS_AT_ONCE = 4096

_FOUND = pa.schema(
    [("anchor_id", pa.int64()), ("place", pa.int32()), ("score", pa.int64()), ("vec_id", pa.int64())]
)
_MINED = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


@dataclass
class Tree:
    """Anchors of one label and vector length, each but the first hung on a near one.

    ``links[i]`` lists the anchors hung on anchor i, those with the most below them
    first; ``reach[i]`` is the distance from anchor i to the one that it hangs on.
    """

    label: int
    ids: np.ndarray
    points: np.ndarray
    links: list[list[int]] = field(default_factory=list)
    reach: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self) -> None:
        count = len(self.points)
        squares = (self.points**2).sum(axis=1)
        nearest, parent = np.full(count, np.inf), np.zeros(count, dtype=int)
        waiting = np.ones(count, dtype=bool)
        order, last = [0], 0
        waiting[0] = False
        for _ in range(count - 1):
            apart = squares + squares[last] - 2 * (self.points @ self.points[last])
            closer = waiting & (apart < nearest)
            nearest[closer], parent[closer] = apart[closer], last
            last = int(np.argmin(np.where(waiting, nearest, np.inf)))
            waiting[last] = False
            order.append(last)
        self.links = [[] for _ in range(count)]
        below = np.ones(count, dtype=int)
        for i in reversed(order[1:]):
            below[parent[i]] += below[i]
            self.links[parent[i]].append(i)
        for linked in self.links:
            linked.sort(key=lambda i: -below[i])
        self.reach = np.linalg.norm(self.points - self.points[parent], axis=1)


class Best:
    """The best rows found so far for each anchor and range of scores.

    ``ranges[i]`` lists anchor i's lowest and highest wanted scores.  Higher scores
    come first, ties by smaller id.
    """

    def __init__(self, ranges: dict[int, list[tuple[float, float]]], most: int) -> None:
        self.ranges = ranges
        self.most = most
        nothing = (np.zeros(0), np.zeros(0, dtype=np.int64))
        self.found = {(i, k): nothing for i, wanted in ranges.items() for k in range(len(wanted))}

    def open(self, anchor: int) -> list[tuple[int, float, float]]:
        """Ranges in which a row could still be among the best."""
        bounds = []
        for k, (low, high) in enumerate(self.ranges.get(anchor, [])):
            scores, _ = self.found[anchor, k]
            bounds.append((k, max(low, scores[-1]) if len(scores) == self.most else low, high))
        return bounds

    def add(self, anchor: int, bounds: list, scores: np.ndarray, ids: np.ndarray) -> None:
        for k, low, high in bounds:
            fits = (scores >= low) & (scores <= high) & (ids != anchor)
            if fits.any():
                known, names = self.found[anchor, k]
                known, names = np.r_[known, scores[fits]], np.r_[names, ids[fits]]
                first = np.lexsort((names, -known))[: self.most]
                self.found[anchor, k] = known[first], names[first]


def _search(tree: Tree, ids: np.ndarray, rows: np.ndarray, best: Best) -> None:
    """Add rows to the best ones of the tree's anchors, scoring as few as bounds allow."""
    norms = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
    unknown = np.full(len(rows), np.inf)
    # The anchor with the most below it comes last, when its siblings' bounds are gone.
    waiting = [(0, -unknown, unknown)]
    while waiting:
        at, low, high = waiting.pop()
        reach = tree.reach[at] * norms + 1e-6
        low, high = low - reach, high + reach
        anchor = int(tree.ids[at])
        bounds = best.open(anchor)
        again = np.full(len(rows), np.isinf(high[0]))
        for _, least, most in bounds:
            # Enough rows that surely lie in the range tell how good the best must be;
            # one more than needed, as the anchor itself may be among them.
            sure = low[(low >= least) & (high <= most)]
            if len(sure) > best.most:
                least = max(least, np.partition(sure, -best.most - 1)[-best.most - 1])
            again |= (high >= least) & (low <= most)
        rescored = np.flatnonzero(again)
        if len(rescored):
            scores = rows[rescored] @ tree.points[at]
            low[rescored] = high[rescored] = scores
            best.add(anchor, bounds, scores, ids[rescored])
        waiting += [(i, low, high) for i in tree.links[at]]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _grouped(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors, for each length of vector."""
    vectors = table.column("embedding")
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        ids, labels = (table.column(c).to_numpy(zero_copy_only=False)[at] for c in ("vec_id", "label"))
        yield ids, labels, _matrix(vectors.take(pa.array(at)))


def plant(anchors: pa.Table) -> list[Tree]:
    """A tree for each label and vector length among ``anchors``."""
    return [
        Tree(label, ids[labels == label], points[labels == label])
        for ids, labels, points in _grouped(anchors)
        for label in np.unique(labels)
    ]


def _best_rows(
    rows: DataFrame, trees: list[Tree], ranges: dict[int, list[tuple[float, float]]], most: int, same: bool
) -> DataFrame:
    """The best ``most`` rows in each range of each anchor, among rows of its label or of all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(ranges, most)
        for batch in batches:
            for ids, labels, vectors in _grouped(batch):
                for tree in trees:
                    fits = (labels == tree.label) == same
                    if tree.points.shape[1] == vectors.shape[1] and fits.any():
                        _search(tree, ids[fits], vectors[fits], best)
        for (anchor, k), (scores, ids) in best.found.items():
            if len(ids):
                whole = np.clip(scores, -(2.0**62), 2.0**62).astype(np.int64)
                columns = [np.full(len(ids), anchor), np.full(len(ids), k, dtype=np.int32), whole, ids]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=_FOUND)

    found = rows.select("vec_id", "label", "embedding").mapInArrow(run, spark_schema(_FOUND))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives for the best positives of every row where ``anchor`` is true.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, an array of whole numbers
    without nulls; rows with a null id, label or embedding take no part.  A row's score
    is its inner product with the anchor, exact up to 2**53.  Higher scores come first,
    ties by smaller id.  An anchor's positives are the first ``positives`` other rows of
    its label.  Each one's negatives are the first ``negatives`` rows of other labels
    that score from ``least`` to ``most`` % of it.  Only vectors of one length compare.
    Of anchors that share an id one counts, and no row with that id is a partner of it.

    All rows meet all anchors, a block of anchors at a time.  A block is all that the
    caller and each task hold, and rows are not shuffled.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    rows = land(vectors.where(known).select("vec_id", "label", "embedding", anchor.alias("anchor")), "vectors")
    chosen = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    # Anchors of one label lie together, which keeps the edges of the trees short.
    numbered = number_rows(chosen.select("vec_id", "row.*"), [F.col("label"), F.col("vec_id")], "anchors")
    count = numbered.count()
    path = scratch_folder(vectors.sparkSession, "negatives")
    for start in range(0, count, ANCHORS_AT_ONCE):
        block = numbered.where(F.col("position").between(start, start + ANCHORS_AT_ONCE - 1))
        _mine_block(rows, plant(block.toArrow()), positives, negatives, least, most).write.mode("append").parquet(path)
    if not count:
        return vectors.sparkSession.createDataFrame([], _MINED)
    return vectors.sparkSession.read.schema(_MINED).parquet(path)


def _mine_block(
    rows: DataFrame, trees: list[Tree], positives: int, negatives: int, least: int, most: int
) -> DataFrame:
    everything = {int(i): [(-np.inf, np.inf)] for tree in trees for i in tree.ids}
    near = land(_best_rows(rows, trees, everything, positives, same=True), "positives")
    ranges: dict[int, list[tuple[float, float]]] = {}
    for row in near.orderBy("anchor_id", "rank").select("anchor_id", "score").collect():
        # Scores are whole, so the range's ends may be as well.
        ends = (-(-least * row["score"] // 100), most * row["score"] // 100)
        ranges.setdefault(row["anchor_id"], []).append(ends)
    far = _best_rows(rows, trees, ranges, negatives, same=False)
    pairs = near.select(
        "anchor_id",
        (F.col("rank") - 1).alias("place"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return far.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
