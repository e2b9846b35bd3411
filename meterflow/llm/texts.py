"""Words, shingles and slices of whole texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"

#: Texts are worked through in slices of about this many characters.
SLICE_CHARS = 1 << 20
_CUT = re.compile(r"\S(?=[\t-\r ])")

#: The step of the word hash, its inverse, and a random value for each byte: equal
#: for both cases of A-Z, 0 for white space.
_STEP = 0xD1342543DE82EF93
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 64, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BYTE_VALUES[[ord(c) for c in SPACE_CHARS]] = 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, so that sums of them tell sets apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, for a whole slice."""
    return _power_run(_STEP, 2 * SLICE_CHARS), _power_run(_STEP_BACK, 2 * SLICE_CHARS)


def _power_run(base: int, count: int) -> np.ndarray:
    run = np.full(count, base, dtype=np.uint64)
    run[:1] = 1
    return np.multiply.accumulate(run)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in UTF-8 bytes: a polynomial over its bytes, scrambled."""
    values = _BYTE_VALUES[data]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers()
    if len(data) > len(up):  # one word longer than a slice
        up, down = _power_run(_STEP, len(data)), _power_run(_STEP_BACK, len(data))
    return mix(np.add.reduceat(values * up[: len(data)], starts) * down[starts])


def shingle_hashes(text: pa.Scalar, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``size`` words, with A-Z in lower case.

    ``text`` is a binary scalar of UTF-8.  A text of fewer words has one shingle,
    the whole sequence; one that is null or without words has none.
    """
    if not text.is_valid or not len(text.as_buffer()):
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(text.as_buffer(), np.uint8)
    bounds = np.array([0, len(data)])
    if len(data) > SLICE_CHARS:
        gaps = np.flatnonzero(_BYTE_VALUES[data] == 0)
        after = np.searchsorted(gaps, np.arange(SLICE_CHARS, len(data), SLICE_CHARS))
        bounds = np.unique(np.concatenate([bounds, gaps[after[after < len(gaps)]]]))
    words = np.concatenate([_word_hashes(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)])
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    run = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        run = mix(run + words[k : k + count])
    return np.unique(run)


def slices(text: str) -> Iterator[str]:
    """A text in pieces of about ``SLICE_CHARS``, cut only between a word and white space."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        cut = _CUT.search(text, start + SLICE_CHARS)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


class WordCache(dict):
    """Maps a word to ``compute(word)``, keeping the results of up to ``most`` words."""

    def __init__(self, compute: Callable[[str], object], most: int = 100_000) -> None:
        super().__init__()
        self.compute = compute
        self.most = most

    def __missing__(self, word: str) -> object:
        value = self.compute(word)
        if len(self) < self.most:
            self[word] = value
        return value
