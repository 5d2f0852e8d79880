"""Grade documents with an ordinal regression on hashed text, and select by grade.

Ratings form an ordered scale. One weight per hashed text feature gives a document
a score, and ordered thresholds cut the score into grades: the probability of a
grade above k is the logistic function of the score minus threshold k. Every rated
document thus trains the same weights. The model yields an expected grade and the
probability of reaching the top grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.tables import stored

BUCKETS = 1 << 18
MAX_CACHED = 500_000
TOKENS = re.compile(r"[^\W\d_]+|[^\w\s]+")


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def text_features(text: str | None, cache: dict[str, list[int]]) -> np.ndarray:
    """Distinct feature buckets of the whole text; none for a text without words.

    They stand for its words in lower case, its runs of symbols, and how common
    capitals and repeats are. ``cache`` keeps the buckets of words seen before.
    """
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int32)
    distinct = set(words)
    if len(cache) > MAX_CACHED:
        cache.clear()
    for w in distinct.difference(cache):
        cache[w] = [_bucket(t.lower()) for t in TOKENS.findall(w)]
    found = set().union(*map(cache.__getitem__, distinct))
    capitals = sum(map(str.isupper, distinct)) / len(distinct)
    repeats = 1 - len(distinct) / len(words)
    found.add(_bucket(f"capitals {int(8 * capitals)}"))
    found.add(_bucket(f"repeats {int(8 * repeats)}"))
    return np.fromiter(found, np.int32, len(found))


@dataclass
class GradeModel:
    """``weights`` per feature bucket and rising ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum())

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For every score, the probability of a grade above 0, above 1, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(scores)[:, None], -40, 40)))


def fit_grades(found: list[np.ndarray], grades: np.ndarray, steps: int = 200,
               rate: float = 0.05, decay: float = 1e-3, min_documents: int = 5) -> GradeModel:
    """Maximum likelihood of the cumulative-link model, by full-batch Adam steps.

    Features of fewer than ``min_documents`` documents are left out. Each other one is
    scaled by how unevenly it occurs in documents of the highest grade and in the
    rest, so a few telling words outweigh thousands of ordinary ones. ``decay``
    shrinks the weights.
    """
    n_grades = int(grades.max(initial=1)) + 1
    at = np.concatenate(found)
    row = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
    enough = np.bincount(at, minlength=BUCKETS)[at] >= min_documents
    row = row[enough]
    used = np.unique(at[enough])
    at = np.searchsorted(used, at[enough]).astype(np.int32)
    top = grades[row] == n_grades - 1
    with_top = np.bincount(at[top], minlength=len(used)) + 1
    with_rest = np.bincount(at[~top], minlength=len(used)) + 1
    n_top = np.count_nonzero(grades == n_grades - 1)
    scale = np.log(with_top / (n_top + 2)) - np.log(with_rest / (len(grades) - n_top + 2))
    scale = np.sign(scale) * scale**2
    # the first threshold, then the logarithms of the gaps between them
    values = np.concatenate((np.zeros(len(used)), [-1.0], np.zeros(n_grades - 2)))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, cuts = values[:len(used)] * scale, values[len(used):]
        thresholds = np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))
        score = np.bincount(row, weights[at], len(found))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -40, 40)))
        below = np.column_stack((np.zeros(len(found)), below, np.ones(len(found))))
        slope = below * (1 - below)
        own = np.arange(len(found))
        chance = np.maximum(below[own, grades + 1] - below[own, grades], 1e-12)
        up, down = slope[own, grades + 1] / chance, slope[own, grades] / chance
        by_threshold = np.bincount(grades + 1, -up, n_grades + 1) + np.bincount(grades, down, n_grades + 1)
        tail = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        by_cut = np.concatenate((tail[:1], tail[1:] * np.exp(cuts[1:])))
        gradient = np.concatenate((scale * np.bincount(at, (up - down)[row], len(used)), by_cut)) / len(found)
        gradient[:len(used)] += decay * values[:len(used)]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = values[:len(used)] * scale
    cuts = values[len(used):]
    return GradeModel(weights, np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:])))))


def train_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = 8_000) -> GradeModel:
    """Fits the model to at most ``max_rated`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` from 0 up; rows with a null grade and
    ratings of documents without words are left out. Only the hashed features of the
    chosen documents reach the driver. Without any rated document every text with words
    is as likely as not to deserve the highest grade.
    """
    chosen = stored(ratings.filter("grade IS NOT NULL").select("doc_id", "grade")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated), "ratings")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, list[int]] = {}
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "grade": b["grade"],
                                "found": [text_features(t, cache) for t in b["text"]]})
    rated = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .mapInPandas(hashed, "doc_id long, grade int, found array<int>")
             .filter(F.size("found") > 0).toPandas().sort_values("doc_id"))
    if rated.empty:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(2))
    return fit_grades(list(rated["found"]), rated["grade"].to_numpy(np.int64))


def grade_documents(docs: DataFrame, model: GradeModel, min_top: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_probability`` and ``kept``.

    ``top_probability`` is the chance of the highest grade, and ``kept`` says that it
    is at least ``min_top``. A null text or one without words gets grade 0 and is not
    kept. Columns of these names in ``docs`` are replaced; all others pass through.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # 1 MB of weights, whatever the table

    @F.pandas_udf("array<double>")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, list[int]] = {}
        fitted = shared.value
        for batch in texts:
            found = [text_features(t, cache) for t in batch]
            above = fitted.above(np.array([fitted.score(f) for f in found]))
            above[[len(f) == 0 for f in found]] = 0
            yield pd.Series(list(np.column_stack((above.sum(axis=1), above[:, -1]))))

    graded = docs.withColumn("__grade", grade("text"))
    return graded.withColumns({
        "expected_grade": F.col("__grade")[0], "top_probability": F.col("__grade")[1],
        "kept": F.col("__grade")[1] >= min_top}).drop("__grade")


def train_on_labels(spark, sf_dir: str) -> GradeModel:
    """Grades from the labels: 0 for poor quality, 1 for toxic but well written, 2 for good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return train_grades(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.withColumn("grade", grade))


def graded_documents(spark, sf_dir: str) -> DataFrame:
    """The grade of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return grade_documents(docs, train_on_labels(spark, sf_dir)).drop("text")


def keep_well_graded(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that most likely deserve the highest grade."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return grade_documents(rows, train_on_labels(spark, sf_dir)).filter("kept").select("doc.*")
