"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Every word is in one of two states, ordinary or toxic. Its spelling (the word and its
beginnings) and the state of the word before decide which. Labels exist for documents
only, so words are labelled first: a toxic document's words whose spelling hardly ever
occurs in clean documents count as toxic, all others as ordinary. The field learns from
these labelled words, context included.

Forward and backward sums over all paths give each word's probability of the toxic state.
Words of many documents form one chain of 2 by 2 matrices that forgets its past where a
document starts. Products over the chain are taken in rows of a fixed length, side by
side, so a very long text costs no more per word than a short one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
BEGINNINGS = range(3, 9)
MAX_CACHED = 300_000
WORDS_AT_ONCE = 200_000
ROW = 32
LETTERS = re.compile(r"[^\W\d_]+")
WORDS = re.compile(r"\S+")


def spelling(word: str) -> list[int]:
    """Buckets of the lower-case runs of letters in ``word`` and of their beginnings."""
    found = set()
    for run in LETTERS.findall(word.lower()):
        found.update(f"{run[:k]}-" for k in BEGINNINGS if k < len(run))
        found.add(run)
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % BUCKETS for f in found]


def _products(steps: np.ndarray) -> np.ndarray:
    """Scaled products of the matrices ``steps[:, :, 0]`` up to each ``steps[:, :, i]``."""
    n = steps.shape[2]
    if n <= 1:
        return steps
    rows = -(-n // ROW)
    padded = np.zeros((2, 2, rows * ROW))
    padded[0, 0], padded[1, 1] = 1, 1
    padded[:, :, :n] = steps
    found = padded.reshape(2, 2, rows, ROW).transpose(3, 0, 1, 2).copy()
    for t in range(1, ROW):
        x = (found[t - 1][:, :, None] * found[t][None]).sum(axis=1)
        found[t] = x / x.sum(axis=(0, 1))
    before = np.empty((2, 2, rows))
    before[:, :, 0] = np.eye(2)
    before[:, :, 1:] = _products(found[-1])[:, :, :-1]
    found = (before[:, :, None] * found[:, None]).sum(axis=2)
    found /= found.sum(axis=(1, 2), keepdims=True)
    return found.transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]


@dataclass
class SpanModel:
    """``weights`` of spellings for the toxic state; ``moves`` and ``start`` are potentials of
    the states after one another and at a document's start; ``scale`` turns spans into scores."""

    weights: np.ndarray
    moves: np.ndarray
    start: np.ndarray
    scale: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0, 0.0]))

    def steps(self, word_scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        steps = np.where(first, np.exp(self.start)[None, :, None], np.exp(self.moves)[:, :, None])
        toxic = np.exp(np.clip(word_scores, -30, 30))
        steps[:, 1] *= toxic
        return steps / (1 + toxic)

    def paths(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward sums of every word, each scaled to 1."""
        forward = _products(steps)[0]
        backward = np.ones_like(forward)
        backward[:, :-1] = _products(steps[:, :, :0:-1].transpose(1, 0, 2))[:, :, ::-1].sum(axis=0)
        return forward / forward.sum(axis=0), backward / backward.sum(axis=0)

    def toxic(self, word_scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Every word's probability of the toxic state."""
        if not len(word_scores):
            return np.empty(0)
        forward, backward = self.paths(self.steps(word_scores, first))
        both = forward * backward
        return both[1] / both.sum(axis=0)

    def score(self, toxic: np.ndarray) -> float:
        """The document's score: rises with the expected number of toxic words, falls with all words."""
        return float(1 / (1 + np.exp(-np.clip(_extent(toxic) @ self.scale, -30, 30))))


def _extent(toxic: np.ndarray) -> np.ndarray:
    return np.array([1, np.log(toxic.sum() + 0.01), np.log(len(toxic) + 1)])


def _incidence(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [spelling(w) for w in words]
    return (np.repeat(np.arange(len(found)), [len(f) for f in found]),
            np.array([b for f in found for b in f], np.int64))


def _telling(documents: list[np.ndarray], labels: np.ndarray, row: np.ndarray, bucket: np.ndarray, n: int,
             min_documents: float, min_share: float) -> np.ndarray:
    """Which of ``n`` words have a spelling that occurs almost only in toxic documents."""
    of_word = np.split(bucket, np.searchsorted(row, np.arange(1, n)))
    times = np.zeros((2, BUCKETS))
    for words, label in zip(documents, labels):
        if len(words):
            times[label][np.unique(np.concatenate([of_word[w] for w in np.unique(words)]))] += 1
    clean, toxic = times / np.maximum(np.bincount(labels, minlength=2), 1)[:, None]
    telling = (times[1] >= min_documents) & (toxic >= min_share * (toxic + clean))
    return np.bincount(row, telling[bucket], n) > 0


def fit_spans(texts: list[str], labels: np.ndarray, steps: int = 40, rate: float = 0.3, decay: float = 1e-6,
              min_documents: float = 0.02, min_share: float = 0.85) -> SpanModel:
    """Labels the words of labelled documents and fits the field to them by maximum likelihood.

    A spelling marks toxic words if a share ``min_documents`` of the toxic documents, and at
    least five, hold it and a share ``min_share`` of its documents would be toxic, were both
    kinds equally common.
    """
    number: dict[str, int] = {}
    documents = [np.array([number.setdefault(w, len(number)) for w in t.split()], np.int64) for t in texts]
    row, bucket = _incidence(number)
    telling = _telling(documents, labels, row, bucket, len(number),
                       max(5, min_documents * np.count_nonzero(labels)), min_share)
    words = np.concatenate([*documents, np.empty(0, np.int64)])
    lengths = np.array([len(d) for d in documents], np.int64)
    first = np.zeros(len(words), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    state = (telling[words] & (np.repeat(labels, lengths) == 1)).astype(int)

    inner = np.flatnonzero(~first)
    moved = np.bincount(2 * state[inner - 1] + state[inner], minlength=4).reshape(2, 2)
    started = np.bincount(state[first], minlength=2)
    of_word = np.bincount(words, state, len(number))
    values = np.zeros(BUCKETS + 6)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    model = SpanModel(values[:BUCKETS], values[BUCKETS:-2].reshape(2, 2), values[-2:])  # views of the values
    model.moves[:] = np.log((moved + 1) / (moved + 1).sum(axis=1, keepdims=True))
    model.start[:] = np.log((started + 1) / (started + 1).sum())
    for step in range(1, steps + 1 if len(words) else 1):
        score = np.bincount(row, model.weights[bucket], len(number))[words]
        chain = model.steps(score, first)
        forward, backward = model.paths(chain)
        both = forward * backward
        toxic = both[1] / both.sum(axis=0)
        pair = forward[:, None, inner - 1] * chain[:, :, inner] * backward[None, :, inner]
        pair = (pair / pair.sum(axis=(0, 1))).sum(axis=2)
        surplus = np.bincount(words, toxic, len(number)) - of_word
        gradient = np.concatenate((np.bincount(bucket, surplus[row], BUCKETS), (pair - moved).ravel(),
                                   np.array([np.sum(1 - toxic[first]), np.sum(toxic[first])]) - started)) / len(words)
        gradient += decay * values
        mean, square = 0.8 * mean + 0.2 * gradient, 0.95 * square + 0.05 * gradient**2
        values -= rate * (mean / (1 - 0.8**step)) / (np.sqrt(square / (1 - 0.95**step)) + 1e-7)
    if not np.any(labels):  # nothing to learn from: no document is toxic
        model.scale = np.array([-30.0, 0.0, 0.0])
        return model
    found = model.toxic(np.bincount(row, model.weights[bucket], len(number))[words], first)
    extents = np.array([_extent(x) for x in np.split(found, np.cumsum(lengths)[:-1])]) if len(documents) else np.empty((0, 3))
    model.scale = _logistic(extents, labels)
    return model


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression, drawn slightly towards a slope of 1 for the toxic words."""
    prior = np.array([0.0, 1.0, 0.0])
    found = prior.copy()
    for _ in range(50 if len(inputs) else 0):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 0.1 * np.eye(3)
        found += np.clip(np.linalg.solve(slope, inputs.T @ (labels - p) - 0.1 * (found - prior)), -1, 1)
    return found


def train_spans(docs: DataFrame, labels: DataFrame, max_labelled: int = 1000, max_chars: int = 10_000) -> SpanModel:
    """Fits the field to at most ``max_labelled`` documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1; others are left out. Documents over
    ``max_chars`` characters and repeated texts do not train, so the driver's share is bounded.
    """
    known = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for k in (0, 1)]
    texts = (docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas()
             .sort_values(["doc_id", "text"]).drop_duplicates("text"))
    return fit_spans(texts["text"].tolist(), texts["toxic"].to_numpy(np.int64))


def _tagged(model: SpanModel, texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    known: dict[str, float] = {}

    def score(group: list[list[str]]) -> Iterator[np.ndarray]:
        """Every word's probability of the toxic state, for each text of the group."""
        new = set().union(*group).difference(known)
        if len(known) + len(new) > MAX_CACHED:
            known.clear()
            new = set().union(*group)
        known.update((w, float(model.weights[spelling(w)].sum())) for w in new)
        lengths = np.array([len(words) for words in group])
        first = np.zeros(lengths.sum(), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        scores = np.fromiter((known[w] for words in group for w in words), float, len(first))
        return np.split(model.toxic(scores, first), np.cumsum(lengths)[:-1])

    def spans(text: str, toxic: np.ndarray) -> tuple[float, list[int], list[int]]:
        starts, ends = [], []
        if (toxic >= 0.5).any():
            edges = np.diff(np.concatenate(([False], toxic >= 0.5, [False])).astype(int))
            places = [m.span() for m in WORDS.finditer(text)]
            starts = [places[i][0] for i in np.flatnonzero(edges == 1)]
            ends = [places[i - 1][1] for i in np.flatnonzero(edges == -1)]
        return model.score(toxic), starts, ends

    for batch in texts:
        rows, group, size = [], [], 0
        batch = batch.fillna("").tolist()
        for text in batch:
            group.append(text.split())
            size += len(group[-1])
            if size > WORDS_AT_ONCE or len(rows) + len(group) == len(batch):
                rows += [spans(t, toxic) for t, toxic in zip(batch[len(rows):], score(group))]
                group, size = [], 0
        yield pd.DataFrame(rows, columns=["score", "starts", "ends"])


def tag_toxic_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``spans``, the toxic passages of ``text``.

    A span has ``start`` and ``end``, in characters from 0, the end not included. Null and
    empty texts have no spans and the score of a text without a toxic word. Columns of these
    names in ``docs`` are replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB of weights, whatever the table

    @F.pandas_udf("score double, starts array<int>, ends array<int>")
    def tag(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from _tagged(shared.value, texts)
    spans = F.zip_with("__tagged.starts", "__tagged.ends", lambda a, b: F.struct(a.alias("start"), b.alias("end")))
    return docs.withColumn("__tagged", tag("text")).withColumns(
        {"score": F.col("__tagged.score"), "spans": spans}).drop("__tagged")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: about one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, from labels of those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    tagged = tag_toxic_spans(docs, train_spans(docs, labels))
    return tagged.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
