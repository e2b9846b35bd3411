"""Quality classifier: ordinal regression on graded ratings over hashed text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.linear import (
    BUCKETS,
    Features,
    SparseRows,
    bucket,
    collect_features,
    fit_cumulative,
    sample_labels,
    sample_texts,
    sigmoid,
    word_parts,
    word_weights,
)
from meterflow.llm.tables import frugal

#: Labelled texts used for a fit, at most.
SAMPLE_ROWS = 8000
#: Scores are averages over the words; this many neutral words are added to each text.
NEUTRAL_WORDS = 20
REPEAT = "again"

_LOWER = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")
_DIGITS = re.compile(r"\d+")


def word_features(word: str) -> Iterator[str]:
    """The word itself, its length, and the shape of its end (case, digits, symbols).

    A part of a long word has but one feature, itself.
    """
    if word[0] == " ":
        yield f"part {word.lower()}"
        return
    shape = _DIGITS.sub("9", _LOWER.sub("a", _UPPER.sub("AA", word[-24:])))
    yield f"shape {shape[-6:]}"
    yield f"length {min(len(word), 20)}"
    yield f"word {word.lower()}"


def text_features(text: str) -> Features:
    """Average of the word features, and the share of words equal to the one before."""
    found: Counter[int] = Counter()
    total = 0
    for words in word_parts(text):
        total += len(words)
        for word, times in Counter(words).items():
            for feature in word_features(word):
                found[bucket(feature)] += times
        found[bucket(REPEAT)] += _repeats(words)
    values = np.fromiter(found.values(), dtype=np.float32, count=len(found))
    index = np.fromiter(found.keys(), dtype=np.int32, count=len(found))
    return index, values / (total + NEUTRAL_WORDS)


def _repeats(words: list[str]) -> int:
    return sum(map(str.__eq__, words, words[1:]))


@dataclass(frozen=True)
class QualityModel:
    """Shared word weights and ordered thresholds between the grades."""

    weights: np.ndarray
    cuts: np.ndarray
    grades: tuple[int, ...]

    def judge(self, text: Column) -> Column:
        """A struct of ``expected``, the expected grade, and ``tail``, the chance of the top grade.

        Null and empty texts get what the thresholds alone say.
        """
        weights, cuts = self.weights, self.cuts
        levels = np.array(self.grades, dtype=float)

        @F.pandas_udf("expected double, tail double")
        def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            known = word_weights(weights, word_features)
            again = float(weights[bucket(REPEAT)])

            def score(text: str | None) -> float:
                total, found = 0, 0.0
                for words in word_parts(text or ""):
                    total += len(words)
                    found += sum(map(known.__getitem__, words)) + again * _repeats(words)
                return found / (total + NEUTRAL_WORDS)

            for texts in frugal(batches):
                scores = np.array([score(t) for t in texts], dtype=float)
                above = sigmoid(scores[:, None] - cuts[None, :])
                expected = levels[0] + above @ np.diff(levels)
                yield pd.DataFrame({"expected": expected, "tail": above[:, -1]})

        return judged(text)


def fit_quality(docs: DataFrame, ratings: DataFrame, most: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on up to ``most`` rated documents.

    ``ratings`` has ``doc_id`` and ``grade``, an integer of two or more ordered
    levels; rows with a null in either are left out.  Fewer than two levels teach
    nothing: every text then has the one grade (0 without any), with certainty.
    """
    sample = sample_labels(ratings.select("doc_id", "grade").dropna(), "doc_id", most)
    grades, rows = collect_features(sample_texts(docs, sample, most), text_features)
    levels, ranks = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        grade = int(levels[0]) if len(levels) else 0
        return QualityModel(np.zeros(BUCKETS, dtype=np.float32), np.array([-np.inf]), (grade, grade))
    weights, cuts = fit_cumulative(
        SparseRows.build(rows, least=3), ranks, len(levels), sparsity=1e-5, balance=0.5
    )
    return QualityModel(weights, cuts, tuple(int(x) for x in levels))
