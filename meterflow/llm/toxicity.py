"""Toxicity classifier with a counterfactual penalty on identity terms.

Labelled sentences that name a group are copied with other groups in its place.
The fit penalises any change of score between a sentence and its copies, so that
naming a group says nothing by itself.
"""

from __future__ import annotations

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
PENALTY = 5.0
#: Share of the harmless labelled texts that may score over a half.
FALSE_ALARMS = 0.001

#: Terms that name groups, with a neutral one first; each is swapped for the others.
IDENTITY_TERMS = (
    "people women men girls boys christians muslims jews hindus buddhists atheists "
    "immigrants refugees foreigners africans asians europeans americans arabs "
    "black white gay lesbian bisexual straight transgender disabled deaf blind old young"
).split()

_EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def word_features(word: str) -> Iterator[str]:
    """The word without punctuation at its ends, and how it begins.

    Beginnings carry what a stem says over to forms that no label has shown.
    A part of a long word has but one feature, itself.
    """
    if word[0] == " ":
        yield word.lower()
        return
    core = word.lower().strip(_EDGE)
    if core:
        yield core
        for size in (4, 5, 7):
            if len(core) > size:
                yield f"{core[:size]}-"


def text_features(text: str) -> Features:
    """How many different words of a text have each feature."""
    words: set[str] = set()
    for found in word_parts(text):
        words.update(found)
    index = [bucket(f) for word in words for f in word_features(word)]
    buckets, counts = np.unique(np.array(index, dtype=np.int32), return_counts=True)
    return buckets, counts.astype(np.float32)


def named_terms(texts: DataFrame, terms: tuple[str, ...]) -> dict[str, int]:
    """How many of the labelled sentences name each group; at most one row a term."""
    sentences = F.explode(F.split(F.lower("text"), r"(?<=[.!?])\s+|\n"))
    words = F.explode(F.array_distinct(F.split("sentence", r"[^\p{L}]+")))
    named = texts.select(sentences.alias("sentence")).select(words.alias("term"))
    counts = named.where(F.col("term").isin(*terms)).groupBy("term").count()
    return {row["term"]: row["count"] for row in counts.collect()}


def swaps(named: dict[str, int], terms: tuple[str, ...]) -> tuple[list[Features], np.ndarray]:
    """Feature changes when a named group gives way to each other one, and their weights.

    A swap changes only the features of the swapped word; those of the rest of
    the sentence cancel, so sentences that name the same group share their swaps.
    """
    changes, weights = [], []
    for term in sorted(named):
        for other in terms:
            if other != term:
                changes.append(_difference(term, other))
                weights.append(named[term])
    return changes, np.array(weights, dtype=float) / max(sum(weights), 1)


def _difference(term: str, other: str) -> Features:
    ours = [bucket(f) for f in word_features(term)]
    theirs = [bucket(f) for f in word_features(other)]
    values = np.array([1.0] * len(ours) + [-1.0] * len(theirs), dtype=np.float32)
    return np.array(ours + theirs, dtype=np.int32), values


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    cut: float

    def score(self, text: Column) -> Column:
        """Chance that a whole text is toxic; null and empty texts score as one without words."""
        weights, cut = self.weights, self.cut

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = word_weights(weights, word_features)

            def score(text: str | None) -> float:
                words: set[str] = set()
                for found in word_parts(text or ""):
                    words.update(found)
                # Exact order-free sum: equal texts score alike on every machine.
                return sum(sorted(filter(None, map(known.__getitem__, words))))

            for texts in frugal(batches):
                yield pd.Series(sigmoid(np.array([score(t) for t in texts], dtype=float) - cut))

        return scored(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most: int = SAMPLE_ROWS,
    terms: tuple[str, ...] = tuple(IDENTITY_TERMS),
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Fit on up to ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either
    are left out.  Labels of one kind only teach nothing: no text is then toxic.
    """
    marked = labels.select("doc_id", F.col("toxic").alias("grade")).dropna()
    texts = sample_texts(docs, sample_labels(marked, "doc_id", most), most)
    grades, rows = collect_features(texts, text_features)
    if len(np.unique(grades)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), np.inf)
    found = SparseRows.build(rows, least=3)
    changes, weight = swaps(named_terms(texts, terms), terms)
    alike = SparseRows.build(changes, buckets=found.buckets) if changes else None
    weights, _ = fit_cumulative(
        found,
        grades,
        2,
        sparsity=1e-4,
        alike=alike,
        alike_weight=penalty * weight,
        steps=200,
    )
    harmless = found.scores(weights[found.buckets])[grades == 0]
    return ToxicityModel(weights, float(np.quantile(harmless, 1 - FALSE_ALARMS)))
