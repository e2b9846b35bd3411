"""Hard negatives and whitening against brute force, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import negatives
from meterflow.llm.negatives import mine_negatives
from meterflow.llm.whitening import fit_whitening, on_grid, pivoted_cholesky, rotate_orthogonal, same_length

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score string, place string"


def vector_rows(count=240, width=6, seed=3):
    """Made-up vectors in a few tight groups, so that scores tie and bounds matter."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width))
    rows = []
    for i in range(count):
        vector = centres[i % 8] + rng.normal(scale=0.1, size=width) * (i % 3)
        rows.append((i, [float(x) for x in vector], int(rng.integers(3)), "a", "b", "c"))
    rows[17] = (17, None, 1, "a", "b", "c")
    rows[18] = (18, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "a", "b", "c")
    rows[19] = (19, [float("nan")] + [0.0] * 5, 1, "a", "b", "c")
    rows[20] = (20, [1.0, 2.0], 1, "a", "b", "c")
    rows[21] = (21, [0.0] * width, 2, "a", "b", "c")
    rows[22] = (22, rows[23][1], None, "a", "b", "c")
    return rows


def brute_negatives(rows, every, positives, count, least, most):
    known = [
        (i, label, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int))
        for i, v, label, *_ in rows
        if label is not None and v is not None and None not in v and np.isfinite(v).all()
    ]
    found = set()
    for i, label, v in known:
        if i % every:
            continue
        others = [(-int(v @ w), j, other) for j, other, w in known if j != i and len(w) == len(v)]
        others.sort()
        for score, p, _ in [o for o in others if o[2] == label][:positives]:
            hard = [o for o in others if o[2] != label and -least * score <= -100 * o[0] <= -most * score]
            found |= {(i, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(hard[:count], 1)}
    return found


def prepared(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False))
    return frame.where(sound).withColumn("embedding", on_grid(F.col("embedding"), 256))


@pytest.mark.parametrize("block", [5, 4096])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", block)
    rows = vector_rows()
    found = mine_negatives(prepared(spark, rows), F.col("vec_id") % 4 == 0, 3, 2, 50, 95).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_negatives(rows, 4, 3, 2, 50, 95)


def test_hard_negatives_of_nothing(spark):
    rows = prepared(spark, vector_rows(30))
    assert mine_negatives(rows, F.lit(False)).count() == 0
    assert mine_negatives(rows.where("false"), F.lit(True)).columns[:3] == ["anchor_id", "positive_id", "rank"]


def test_few_rows_are_scored_again_in_tight_groups(monkeypatch):
    rng = np.random.default_rng(1)
    centres = 1000 * np.eye(10)
    points = np.repeat(centres, 20, axis=0) + rng.integers(0, 3, (200, 10))
    tree = negatives.Tree(0, np.arange(200), points)
    best = negatives.Best({i: [(-np.inf, np.inf)] for i in range(200)}, 5)
    scored = []
    add = negatives.Best.add
    monkeypatch.setattr(negatives.Best, "add", lambda *a: (scored.append(len(a[3])), add(*a)))
    negatives._search(tree, np.arange(1000, 1200), points, best)
    assert sum(scored) < 200 * 200 / 2


def test_whitening_matches_a_dense_eigensolver(spark):
    rows = vector_rows(150)
    vectors = same_length(spark.createDataFrame(rows, SCHEMA).repartition(5))
    vectors = vectors.withColumn("embedding", on_grid(F.col("embedding"), steps=64, shift=1_000_000))
    model = fit_whitening(vectors)
    kept = {
        i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) + 1_000_000
        for i, v, *_ in rows
        if v is not None and None not in v and np.isfinite(v).all() and len(v) == 6
    }
    x = np.array(list(kept.values()))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == len(x) and (model.sums == x.sum(axis=0)).all()
    np.testing.assert_allclose(model.variances, values[::-1], rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * axes[:, ::-1]).sum(axis=0)), 1, rtol=1e-9)
    assert model.identity_error(vectors) < 1e-9
    found = {r["vec_id"]: r for r in model.apply(vectors).collect()}
    assert set(found) == set(kept)
    for i, row in kept.items():
        assert int(found[i]["deviation"]) == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0)))
        expected = (row - x.mean(axis=0)) @ model.components / np.sqrt(model.variances)
        np.testing.assert_allclose(found[i]["whitened"], expected, atol=1e-9)


def test_deviation_stays_exact_beyond_64_bits(spark):
    rows = [(i, [2**31 * (i % 2), 5]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = fit_whitening(vectors).apply(vectors).where("vec_id = 1").first()
    assert int(found["deviation"]) == (40 * 2**31 - 20 * 2**31) ** 2


def test_directions_without_variance_give_no_component(spark):
    rows = [(i, [i, 2 * i, 7]) for i in range(10)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    assert fit_whitening(vectors).components.shape == (3, 1)
    same = vectors.where("vec_id = 4")
    assert fit_whitening(same).components.shape == (3, 0)
    assert fit_whitening(same).apply(same).first()["whitened"] == []
    assert fit_whitening(vectors.where("false")) is None


def test_jacobi_finds_small_and_repeated_eigenvalues():
    rng = np.random.default_rng(2)
    basis, _ = np.linalg.qr(rng.normal(size=(9, 9)))
    values = np.array([1e6, 1e3, 5, 5, 5, 1, 1e-3, 1e-4, 1e-5])
    turned = rotate_orthogonal(pivoted_cholesky((basis * values) @ basis.T))
    np.testing.assert_allclose(np.sort((turned**2).sum(axis=0))[::-1], values, rtol=1e-4)
    norms = np.linalg.norm(turned, axis=0)
    np.testing.assert_allclose((turned / norms).T @ (turned / norms), np.eye(9), atol=1e-12)
