"""Linear models over hashed words, fitted on a bounded sample of labelled texts."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import spark_schema
from meterflow.llm.texts import WordCache, slices

BUCKETS = 1 << 18
LONG_WORD = 64
PART_CHARS = 4

#: What a featurising function returns for a text: bucket and value of each feature.
Features = tuple[np.ndarray, np.ndarray]

_SAMPLE = pa.schema(
    [("grade", pa.int32()), ("index", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]
)


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def word_weights(weights: np.ndarray, features: Callable[[str], Iterable[str]]) -> WordCache:
    """Each word's share of a linear score: the summed weights of its features."""
    return WordCache(lambda word: float(sum(weights[bucket(f)] for f in features(word))))


def all_words(text: str) -> Iterator[list[str]]:
    """The words of a whole text, slice by slice."""
    for piece in slices(text):
        yield piece.split()


def word_parts(text: str) -> Iterator[list[str]]:
    """The words of a whole text, slice by slice, with long ones in parts.

    A paragraph written without spaces is one word.  Beyond ``LONG_WORD`` characters,
    overlapping runs of ``PART_CHARS`` follow a word's beginning, each after a space.
    """
    for words in all_words(text):
        if max(map(len, words), default=0) <= LONG_WORD:
            yield words
            continue
        parts = []
        for word in words:
            parts.append(word[:LONG_WORD])
            if len(word) > LONG_WORD:
                starts = range(0, len(word), PART_CHARS // 2)
                parts += [f" {word[i : i + PART_CHARS]}" for i in starts]
        yield parts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SparseRows:
    """Rows of (bucket, value) pairs; only buckets found in ``least`` rows or more count."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    buckets: np.ndarray
    size: int

    @classmethod
    def build(
        cls, rows: list[Features], least: int = 1, buckets: np.ndarray | None = None
    ) -> SparseRows:
        """Rows over their own common buckets, or over the given ones."""
        row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(i) for i, _ in rows])
        index = np.concatenate([i for i, _ in rows]).astype(np.int32)
        value = np.concatenate([v for _, v in rows]).astype(np.float32)
        if buckets is None:
            buckets = np.flatnonzero(np.bincount(index, minlength=BUCKETS) >= least)
        places = np.full(BUCKETS, -1, dtype=np.int32)
        places[buckets] = np.arange(len(buckets))
        column = places[index]
        keep = column >= 0
        return cls(row[keep], column[keep], value[keep], buckets, len(rows))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], minlength=self.size)

    def back(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * slopes[self.row], minlength=len(self.buckets))

    def curvature(self, weight: np.ndarray) -> float:
        """The largest eigenvalue of the weighted Gram matrix, by power iteration."""
        at = np.random.default_rng(0).normal(size=len(self.buckets))
        size = 1.0
        for _ in range(12):
            at = self.back(weight * self.scores(at / max(np.linalg.norm(at), 1e-12)))
            size = np.linalg.norm(at)
        return float(size)


def cumulative_slopes(
    scores: np.ndarray, grades: np.ndarray, cuts: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the cumulative-link loss by score and by threshold.

    P(grade <= k) is the logistic function of cut k less the score.  With two
    grades this is logistic regression.
    """
    padded = np.concatenate([[-np.inf], cuts, [np.inf]])
    upper = sigmoid(padded[grades + 1] - scores) * (grades < len(cuts)) + (grades == len(cuts))
    lower = sigmoid(padded[grades] - scores) * (grades > 0)
    inside = np.maximum(upper - lower, 1e-9)
    by_cut = np.zeros(len(cuts) + 2)
    np.add.at(by_cut, grades + 1, -weight * upper * (1 - upper) / inside)
    np.add.at(by_cut, grades, weight * lower * (1 - lower) / inside)
    return weight * (1 - upper - lower), by_cut[1:-1]


def fit_cumulative(
    rows: SparseRows,
    grades: np.ndarray,
    count: int,
    sparsity: float,
    balance: float = 1.0,
    alike: SparseRows | None = None,
    alike_weight: np.ndarray | None = None,
    steps: int = 150,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights over ``BUCKETS`` and ordered thresholds, by accelerated proximal descent.

    ``sparsity`` is the L1 penalty.  Grades weigh by their frequency to the power
    of ``-balance``.  ``alike`` holds differences between texts that ought to
    score alike, over the buckets of ``rows``; ``alike_weight`` weighs the squared
    score of each.
    """
    frequency = np.bincount(grades, minlength=count) / len(grades)
    weight = np.maximum(frequency, 1e-9)[grades] ** -balance
    weight /= weight.sum()
    bound = 0.5 * rows.curvature(weight)
    if alike is not None:
        bound += alike.curvature(alike_weight)
    below = np.clip(np.cumsum(frequency)[:-1], 1e-3, 1 - 1e-3)
    cuts = np.log(below / (1 - below)) + 1e-3 * np.arange(count - 1)
    current = np.zeros(len(rows.buckets))
    ahead, pace = current.copy(), 1.0
    for _ in range(steps):
        slopes, by_cut = cumulative_slopes(rows.scores(ahead), grades, cuts, weight)
        slope = rows.back(slopes)
        if alike is not None:
            slope += alike.back(alike_weight * alike.scores(ahead))
        moved = ahead - slope / bound
        moved = np.sign(moved) * np.maximum(np.abs(moved) - sparsity / bound, 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / following * (moved - current)
        current, pace = moved, following
        cuts = np.maximum.accumulate(cuts - 2 * by_cut)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[rows.buckets] = current
    return weights, cuts


def sample_labels(labels: DataFrame, key: str, most: int, seed: int = 5) -> DataFrame:
    """At most ``most`` rows of a labels table, drawn by a seeded hash of ``key``."""
    return labels.orderBy(F.xxhash64(F.lit(seed), key), key).limit(most)


def sample_texts(docs: DataFrame, sample: DataFrame, most: int) -> DataFrame:
    """``grade`` and ``text`` of the sampled documents.

    The sample has at most ``most`` rows of id and grade, so it is broadcast and
    the texts are not shuffled.  Should ids repeat, texts stop at twice as many.
    """
    ids = F.broadcast(sample.select(F.col("doc_id").alias("_id"), "grade"))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    return texts.join(ids, F.col("doc_id") == F.col("_id")).select("grade", "text").limit(2 * most)


def collect_features(
    texts: DataFrame, features: Callable[[str], Features]
) -> tuple[np.ndarray, list[Features]]:
    """Featurise a bounded sample (``grade``, ``text``) on the executors and fetch it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("grade").cast(pa.int32()),
                    pa.array([i for i, _ in found], type=pa.list_(pa.int32())),
                    pa.array([v for _, v in found], type=pa.list_(pa.float32())),
                ],
                schema=_SAMPLE,
            )

    table = texts.mapInArrow(run, spark_schema(_SAMPLE)).toArrow()
    grades = table.column("grade").to_numpy()
    pairs = zip(table.column("index"), table.column("value"), strict=True)
    rows = [(i.values.to_numpy(), v.values.to_numpy()) for i, v in pairs]
    # Executors return rows in any order; sums in the fit must not depend on it.
    order = sorted(range(len(rows)), key=lambda r: (grades[r], rows[r][0].tobytes()))
    return grades[np.array(order, dtype=np.int64)], [rows[r] for r in order]
