"""Every pair of sets that is just similar enough shares an index key."""

import numpy as np
import pytest

from meterflow.llm.similarity import Index


def limit_pair(draw, size, percent, removed):
    """A set and one as different from it as ``percent`` % allows, by ``removed`` missing shingles at most."""
    base = draw.integers(0, 2**64, size=size, dtype=np.uint64)
    missing = added = 0
    while True:
        # Missing shingles first, then added ones, as long as the sets stay similar.
        if missing < removed and 100 * (size - missing - 1) >= percent * (size + added):
            missing += 1
        elif 100 * (size - missing) >= percent * (size + added + 1):
            added += 1
        else:
            break
    extra = draw.integers(0, 2**64, size=added, dtype=np.uint64)
    return base, np.concatenate([base[missing:], extra])


@pytest.mark.parametrize("percent", [50, 60, 80, 90, 97])
def test_similar_sets_share_a_key(percent):
    draw = np.random.default_rng(percent)
    index = Index(percent)
    sizes = [*range(2, 60), 99, 100, 128, 257, 800, 3000]
    for size in sizes:
        for removed in (0, size // 20 + 1, size):
            for _ in range(12 if size < 300 else 3):
                one, other = limit_pair(draw, size, percent, removed)
                if set(one.tolist()) != set(other.tolist()):
                    assert len(np.intersect1d(index.keys(one), index.keys(other))), (size, removed)


def test_differences_spread_over_the_segments_are_found():
    """The worst case: each difference lies in another segment, the fullest ones first."""
    draw = np.random.default_rng(7)
    index = Index(80)
    for size in (12, 40, 90, 200, 450, 1000):
        for _ in range(20):
            one = draw.integers(0, 2**64, size=size, dtype=np.uint64)
            number = next(n for n in range(99) if index.band(n).most >= size)
            segment = (one >> np.uint64(33)) % np.uint64(index.band(number).segments)
            counts = np.bincount(segment.astype(np.int64))[segment.astype(np.int64)]
            turn = np.zeros(size, dtype=np.int64)
            seen = {}
            for place, part in enumerate(segment.tolist()):
                turn[place] = seen.get(part, 0)
                seen[part] = turn[place] + 1
            for each in (1, 2):
                # Take one or two shingles out of every segment in turn.
                order = np.lexsort((segment, -counts, turn // each))
                other = np.delete(one, order[: size * 20 // 100])
                assert len(np.intersect1d(index.keys(one), index.keys(other))), (size, each)
