"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.linear import all_words, sample_labels, sample_texts
from meterflow.llm.tables import spark_schema

#: Labelled texts counted for a fit, at most.
SAMPLE_ROWS = 20_000
#: Languages that a model may tell apart, at most.
MOST_LANGUAGES = 500
GRAM_BUCKETS = 1 << 16
GRAM_SIZES = (1, 2, 3, 4)
#: Words of up to so many characters are kept between batches, at most ``MOST_WORDS`` of them.
KEPT_CHARS = 64
MOST_WORDS = 1_000_000
#: n-grams that start in so many characters are held at once.
GRAM_CHARS = 1 << 18
TEXTS_AT_ONCE = 256
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_COUNTS = pa.schema([("grade", pa.string()), ("bucket", pa.int32()), ("count", pa.int64())])


def word_grams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of whole lower-case words with a mark at either end, and whose each is.

    Text written without spaces is one long word, so the words are worked through in
    slices.  A slice reads on into the next one for the n-grams that start in it.
    """
    marked = "".join([f"<{word}>" for word in words])
    ends = np.cumsum([len(word) + 2 for word in words])
    for start in range(0, len(marked), GRAM_CHARS):
        piece = marked[start : start + GRAM_CHARS + max(GRAM_SIZES) - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        stop = start + len(codes)
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        lengths = np.diff(np.concatenate([[start], ends[first:last], [stop]]))
        owner = np.repeat(np.arange(first, last + 1), lengths)
        buckets, owners = [], []
        for size in GRAM_SIZES:
            count = min(max(len(codes) - size + 1, 0), GRAM_CHARS)
            mixed = np.full(count, size, dtype=np.uint64)
            for k in range(size):
                mixed = (mixed ^ codes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            inside = owner[:count] == owner[size - 1 :][:count]
            buckets.append((mixed[inside] % np.uint64(GRAM_BUCKETS)).astype(np.int64))
            owners.append(owner[:count][inside])
        yield np.concatenate(buckets), np.concatenate(owners)


def word_counts(text: str) -> Counter[str]:
    counts: Counter[str] = Counter()
    for words in all_words(text.lower()):
        counts.update(words)
    return counts


class WordRows:
    """Each word's summed log-probabilities by language.

    Up to ``MOST_WORDS`` words are kept; long ones only until the next texts are learned.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, table.shape[1]))
        self.long: list[str] = []

    def learn(self, texts: list[Counter[str]]) -> None:
        """Make sure that the words of a few texts are known."""
        for word in self.long:  # they have the last rows
            del self.place[word]
        self.rows = self.rows[: len(self.place)]
        words = set().union(*texts)
        if len(self.place) + len(words) > MOST_WORDS:
            self.place.clear()
            self.rows = self.rows[:0]
        new = words.difference(self.place)
        self.long = [word for word in new if len(word) > KEPT_CHARS]
        new = [*new.difference(self.long), *self.long]
        if new:
            sums = np.zeros((len(new), self.table.shape[1]))
            for buckets, owner in word_grams(new):
                first, last = owner.min(), owner.max()
                for lang, column in enumerate(self.table.T):
                    found = np.bincount(owner - first, column[buckets], last - first + 1)
                    sums[first : last + 1, lang] += found
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.rows = np.concatenate([self.rows, sums])

    def score(self, counts: Counter[str]) -> np.ndarray:
        places = np.fromiter(map(self.place.__getitem__, counts), np.int64, len(counts))
        return np.fromiter(counts.values(), float, len(counts)) @ self.rows[places]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every bucket by language, and log-priors."""

    languages: tuple[str, ...]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def identify(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score``, the language's posterior probability.

        A text that is null or holds no letter is ``und`` with score 0.  Whole
        texts are scored: each batch becomes one sparse matrix of word counts,
        multiplied by the words' rows of the log-probability matrix.
        """
        languages, table, prior = self.languages, self.log_probability, self.log_prior

        @F.pandas_udf("lang string, score double")
        def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            rows = WordRows(table)

            def guess(counts: Counter[str] | None) -> tuple[str, float]:
                if counts is None:
                    return UNDETERMINED, 0.0
                total = prior + rows.score(counts)
                best = int(total.argmax())
                return languages[best], 1 / np.exp(total - total[best]).sum()

            for texts in batches:
                found = []
                for start in range(0, len(texts), TEXTS_AT_ONCE):
                    counted = [
                        word_counts(t) if languages and t and _LETTER.search(t) else None
                        for t in texts.iloc[start : start + TEXTS_AT_ONCE]
                    ]
                    rows.learn([c for c in counted if c])
                    found += map(guess, counted)
                yield pd.DataFrame(found, columns=["lang", "score"])

        return identified(text)


def fit_language(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> LanguageModel:
    """Count n-grams by language over up to ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``lang``; rows with a null in either are left
    out.  A model without any labelled text finds every text undetermined.
    """
    marked = labels.select("doc_id", F.col("lang").alias("grade")).dropna()
    texts = sample_texts(docs, sample_labels(marked, "doc_id", most), most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per language and bucket seen in the partition."""
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column("grade").to_pylist(), batch.column("text").to_pylist()
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                counts: dict[str, Counter[str]] = {}
                for i in range(start, min(start + TEXTS_AT_ONCE, len(texts))):
                    counts.setdefault(langs[i], Counter()).update(word_counts(texts[i]))
                for lang, words in counts.items():
                    times = np.fromiter(words.values(), float, len(words))
                    for buckets, owner in word_grams(list(words)):
                        found = np.bincount(buckets, times[owner], GRAM_BUCKETS).astype(np.int64)
                        totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen, pa.int32()), pa.array(total[seen])],
                schema=_COUNTS,
            )

    by_bucket = texts.mapInArrow(count, spark_schema(_COUNTS)).groupBy("grade", "bucket")
    # At most MOST_LANGUAGES x GRAM_BUCKETS rows, however many texts were counted.
    counts = by_bucket.agg(F.sum("count").alias("count")).toArrow()
    langs = counts.column("grade").to_numpy(zero_copy_only=False)
    languages, row = np.unique(langs.astype(str), return_inverse=True)
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"labels name {len(languages)} languages, over {MOST_LANGUAGES}")
    matrix = np.ones((len(languages), GRAM_BUCKETS))
    np.add.at(matrix, (row, counts.column("bucket").to_numpy()), counts.column("count").to_numpy())
    sizes = matrix.sum(axis=1)
    return LanguageModel(
        tuple(languages.tolist()),
        np.ascontiguousarray(np.log(matrix / sizes[:, None]).T, dtype=np.float32),
        np.full(len(languages), -np.log(max(len(languages), 1))),
    )
