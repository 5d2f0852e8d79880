"""Whitening against numpy's own decomposition. All vectors are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from valuecraft.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, label int, n string, component int"


def test_eigenvalues_are_counted_and_found():
    random = np.random.default_rng(1)
    for size, rows in ((1, 5), (3, 50), (64, 500), (64, 20)):
        x = random.standard_normal((rows, size)) * np.linspace(1, 3, size)
        matrix = np.cov(x.T, bias=True).reshape(size, size)
        values, vectors = np.linalg.eigh(matrix)
        for shift in (0.01, 1, 2.5):
            assert whitening.count_above(matrix, shift) == (values > shift).sum()
        found, directions = whitening.largest_eigenpairs(matrix, 4)
        assert np.allclose(found, values[::-1][:4], rtol=1e-12)
        assert np.allclose(np.abs((directions * vectors[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)


def test_equal_and_missing_eigenvalues():
    found, directions = whitening.largest_eigenpairs(np.diag([1.0, 5, 5, 5, 0, 5, 5]), 4)
    assert np.allclose(found, 5) and np.allclose(directions.T @ directions, np.eye(4))
    assert len(whitening.largest_eigenpairs(np.ones((3, 3)), 4)[0]) == 1
    assert len(whitening.largest_eigenpairs(np.zeros((3, 3)), 4)[0]) == 0


def check(rows, found):
    """``found`` against the definition, for (vec_id, embedding) rows of usable vectors."""
    ids, x = [i for i, _ in rows], np.floor(256 * np.array([v for _, v in rows], float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = sorted(((r["vec_id"], r["component"]), r) for r in found)
    assert len(got) == 4 * len(rows)
    for at, i in enumerate(np.argsort(ids, kind="stable")):
        for k in range(4):
            r = got[4 * at + k][1]
            assert (r["vec_id"], r["component"], r["n"]) == (ids[i], k + 1, n)
            assert r["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], sums))
            assert abs(abs(r["whitened"]) - abs(want[i, k])) < 1e-9
            assert abs(r["explained"] - values[::-1][k] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9


def test_odd_vectors_and_clashing_columns(spark):
    random = np.random.default_rng(3)
    rows = [(i, list(map(float, v))) for i, v in enumerate(random.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 1])]
    rows += [(1000 + i, rows[0][1]) for i in range(100)]
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6),
           (2004, []), (2005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, None, "x", 9) for i, v in rows + odd], SCHEMA)
    check(rows, whitening.whiten(table).collect())
    assert whitening.whiten(table.filter("false")).count() == 0
    assert whitening.whiten(table.filter("vec_id IN (0, 1000)")).count() == 0
    assert {r["component"] for r in whitening.whiten(table.filter("vec_id < 3")).collect()} == {1, 2}


def test_very_large_entries_stay_exact(spark):
    rows = [(i, [2.0**40 * i, 3.0 * i, float(i % 3)], None, "", 0) for i in range(20)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) and all(r["deviation"] is None for r in found if r["vec_id"] not in (9, 10))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_embeddings(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(i, v) for i, v in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()
            if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    check(rows, whitening.whitened_vectors(spark, path).collect())
