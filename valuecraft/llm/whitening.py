"""Whiten embeddings along their first principal components.

The components are eigenvectors of the covariance matrix, found by contour integration
(the FEAST method). Counts of eigenvalues above a shift, read from the signs of a
symmetric factorisation, first bracket the largest ones in an interval. A circle around
that interval then filters a few random vectors: solves with the shifted matrix at
complex points of the circle, summed with weights, keep the wanted eigenvectors and damp
all others. A small projected problem extracts them, and the count of the bracket proves
that none is missing.

Spark counts, sums and multiplies the vectors; only a matrix as wide as one vector
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.tables import stored

STEPS_PER_ONE = 256  # entries are rounded down to this part of one
CONTOUR_POINTS = 16
SPARE_VECTORS = 8
MAX_ROUNDS = 200
LONG = 2**62


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``.

    They are as many as the positive pivots when the shifted matrix is reduced
    symmetrically. A pair of rows with a large entry off the diagonal is removed at
    once; such a pair has one pivot of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest) and rest.any():
        size = np.abs(rest)
        single = int(np.diag(size).argmax())
        pair = np.unravel_index(size.argmax(), size.shape)
        if size[single, single] >= 0.64 * size[pair]:
            gone, above = [single], above + int(rest[single, single] > 0)
        else:
            gone, above = list(pair), above + 1
        kept = np.delete(np.arange(len(rest)), gone)
        side = rest[np.ix_(kept, gone)]
        rest = rest[np.ix_(kept, kept)] - side @ np.linalg.solve(rest[np.ix_(gone, gone)], side.T)
        rest = (rest + rest.T) / 2
    return above


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    There are fewer if the matrix has fewer that differ from zero by more than rounding.
    """
    size, bound = len(matrix), np.abs(matrix).sum(axis=1).max(initial=0)
    low, high = size * np.finfo(float).eps * bound, bound * 1.01
    inside = count_above(matrix, low)
    wanted = min(wanted, inside)
    if not wanted:
        return np.empty(0), np.empty((size, 0))
    while inside > wanted and high - low > 1e-9 * bound:  # equal eigenvalues stay together
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        low, high, inside = (middle, high, above) if above >= wanted else (low, middle, inside)

    centre, radius = (low + bound * 1.01) / 2, (bound * 1.01 - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(CONTOUR_POINTS // 2) * 2 + 1) / CONTOUR_POINTS)
    basis = np.random.default_rng(size).standard_normal((size, min(size, inside + SPARE_VECTORS)))
    error = np.inf
    for _ in range(MAX_ROUNDS):
        filtered = sum((radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)).real
                       for t in turns)
        basis = np.linalg.qr(filtered)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixed
        found = np.flatnonzero(values > low)[::-1]
        before, error = error, np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
        if len(found) == inside and error < 1e-11 * bound and error >= before / 2:  # only rounding is left
            return values[found[:wanted]], basis[:, found[:wanted]]
    raise ArithmeticError(f"{len(found)} of {inside} eigenvalues above {low} found, with an error of {error}")


def _shifted(vectors: pd.Series, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times each vector minus ``sums``, in whole numbers of any size."""
    x = np.stack(vectors.to_numpy())
    largest = max(int(x.max()), -int(x.min())) * n + max(map(abs, sums))
    if largest**2 * len(sums) >= LONG:
        x = x.astype(object)
    return x * n - np.array(sums, x.dtype)


def _column_sums(fit: DataFrame) -> list[int]:
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.stack(b["x"].to_numpy())
            if max(int(x.max()), -int(x.min())) * len(x) >= LONG:
                x = x.astype(object)
            yield pd.DataFrame({"place": range(x.shape[1]), "total": [str(s) for s in x.sum(axis=0)]})
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    found = fit.mapInPandas(sums, "place int, total string").groupBy("place").agg(total).collect()
    return [int(total) for _, total in sorted(found)]


def _covariance(fit: DataFrame, n: int, sums: list[int], directions: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of the centred vectors projected on ``directions``."""
    width = directions.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for b in batches:
            centred = (_shifted(b["x"], n, sums) / n).astype(float) @ directions
            total += centred.T @ centred
        row, column = np.indices(total.shape)
        yield pd.DataFrame({"row": row.ravel(), "column": column.ravel(), "product": total.ravel()})
    cells = (fit.mapInPandas(products, "row int, column int, product double")
             .groupBy("row", "column").agg(F.sum("product")).collect())
    result = np.zeros((width, width))
    for row, column, product in cells:
        result[row, column] = product / n
    return (result + result.T) / 2


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector's coordinates along the first principal components, scaled to variance 1.

    One row per vector and component, with ``vec_id``, ``component`` (from 1, by falling
    variance), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.
    Entries are first rounded down to whole 256ths. Mean and covariance are those of the
    ``n`` distinct rounded vectors. ``deviation`` is a vector's exact squared distance from
    their mean, in 256ths times ``n``, or null beyond 64 bits. ``explained`` is the
    component's share of all variance, and ``identity_error`` the largest difference
    between the covariance of ``whitened`` and the identity.

    Vectors that are null or empty, or hold a null or non-finite entry, have no rows, nor
    have those of another length than the commonest (the longest of several). With fewer
    directions of any variance than ``components``, fewer are returned, so one distinct
    vector has none. Only ``vec_id`` and ``embedding`` are read; repeated rows stay.
    """
    huge = float("inf")
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < huge))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_ONE).cast("long"))
    x = vectors.filter(usable & (F.size("embedding") > 0)).select("vec_id", steps.alias("x"))
    fit = stored(x.select("x").distinct(), "distinct-vectors")
    length, n = (fit.groupBy(F.size("x").alias("length")).count()
                 .orderBy(F.desc("count"), F.desc("length")).first() or (0, 0))
    x, fit = (table.filter(F.size("x") == length) for table in (x, fit))
    sums = _column_sums(fit)
    covariance = _covariance(fit, n, sums, np.eye(length)) if n else np.zeros((0, 0))
    values, directions = largest_eigenpairs(covariance, components)
    directions = directions / np.sqrt(values)
    found = len(values)
    error = float(np.abs(_covariance(fit, n, sums, directions) - np.eye(found)).max()) if found else 0.0
    explained = values / np.trace(covariance) if found else values

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b) and found:
                shifted = _shifted(b["x"], n, sums)
                deviation = [d if d < 2**63 else None for d in (shifted**2).sum(axis=1).tolist()]
                yield pd.DataFrame({
                    "vec_id": b["vec_id"].repeat(found), "component": np.tile(np.arange(1, found + 1), len(b)), "n": n,
                    "deviation": pd.Series(deviation, b.index, "Int64").repeat(found),
                    "whitened": ((shifted / n).astype(float) @ directions).ravel(),
                    "explained": np.tile(explained, len(b)), "identity_error": error})
    return x.mapInPandas(project, "vec_id long, component int, n long, deviation long, whitened double, "
                                  "explained double, identity_error double")


def whitened_vectors(spark, sf_dir: str) -> DataFrame:
    """All embeddings along their first four principal components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
