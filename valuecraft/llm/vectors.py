"""Group near-duplicate embeddings of the same label with spherical-cap filters.

A filter is a direction; it keeps the vectors that lean towards it by more than a
threshold. The directions form a product code: a randomly rotated vector is cut
into blocks, each block has its own random directions, and every combination of
one direction per block is a filter. The filters that a vector passes are then
decoded from the blocks' scores, without a look at the millions it fails. A vector
may pass few filters of any one code, so several are used, each with its own
rotation: as many as it takes for random pairs at the least similarity to meet.
Vectors that share a filter may match; tiles of them are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.components import connected_components
from valuecraft.llm.tables import stored
from valuecraft.llm.tiles import families, tiles

FILTERS_PER_CODE = 10
FILTERS_PER_ROW = 3000
MAX_DIRECTIONS = 16384
TRIAL_PAIRS, TRIAL_MISSES = 1000, 2
TILE_ROWS = 500


class CapFilters:
    """A product code for unit vectors of ``dim`` components, for about ``rows`` vectors.

    The number of filters follows the number of vectors, so chance meetings per
    vector stay as rare in a larger table. The threshold is set so that a random
    vector passes 10 filters on average. With few components there are fewer filters,
    as those narrower than the angle of ``min_cosine`` would part vectors that match.
    """

    def __init__(self, dim: int, rows: int, seed: int, min_cosine: float):
        random = np.random.default_rng([dim, seed])
        at = (np.arange(100_000) + 0.5) / 100_000  # cosines of a random vector with a direction
        share = (1 - at**2) ** (max(dim - 3, 0) / 2)
        beyond = np.cumsum(share[::-1])[::-1] / (2 * share.sum())
        filters = min(FILTERS_PER_ROW * rows, FILTERS_PER_CODE / max(np.interp(min_cosine, at, beyond), 1e-99))
        blocks = 1
        while filters ** (1 / blocks) > MAX_DIRECTIONS or blocks < 3:
            blocks += 1
        blocks = min(blocks, max(1, dim // 8))
        count = int(min(MAX_DIRECTIONS, np.ceil(filters ** (1 / blocks))))
        self.rotation = np.linalg.qr(random.standard_normal((dim, dim)))[0]
        self.cuts = np.linspace(0, dim, blocks + 1).astype(int)
        self.directions = []
        for low, high in zip(self.cuts, self.cuts[1:]):
            d = random.standard_normal((high - low, count))
            self.directions.append((d / np.linalg.norm(d, axis=0) / np.sqrt(blocks)).astype(np.float32))
        self.threshold = at[np.count_nonzero(beyond * count**blocks > FILTERS_PER_CODE) - 1]

    def scores(self, unit: np.ndarray) -> list[np.ndarray]:
        turned = (unit @ self.rotation).astype(np.float32)
        return [turned[:, a:b] @ d for a, b, d in zip(self.cuts, self.cuts[1:], self.directions)]

    def decode(self, scores: list[np.ndarray]) -> np.ndarray:
        """Numbers of all filters passed, from one vector's scores in every block."""
        rest = np.cumsum([s.max() for s in scores][::-1])[::-1]
        total, number = np.zeros(1, np.float32), np.zeros(1, np.int64)
        for i, s in enumerate(scores):
            if not len(total):
                break
            need = self.threshold - (rest[i + 1] if i + 1 < len(scores) else 0)
            useful = np.flatnonzero(s >= need - total.max())
            sums = total[:, None] + s[useful]
            a, b = np.nonzero(sums >= need)
            total, number = sums[a, b], number[a] * len(s) + useful[b]
        return number

    def meet(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether row i of ``a`` and row i of ``b`` share a filter, for every i."""
        of_a, of_b = self.scores(a), self.scores(b)
        return np.array([np.isin(self.decode([s[i] for s in of_a]), self.decode([s[i] for s in of_b])).any()
                         for i in range(len(a))], bool)


@lru_cache(maxsize=8)
def cap_filters(dim: int, rows: int, min_cosine: float) -> list[CapFilters]:
    """As many codes as let all but 2 of 1,000 random pairs at ``min_cosine`` share a filter."""
    random = np.random.default_rng(dim)
    a, b = random.standard_normal((2, TRIAL_PAIRS, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    if dim > 1:
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = min_cosine * a + np.sqrt(1 - min_cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    else:
        b = a
    codes: list[CapFilters] = []
    while len(a) > TRIAL_MISSES:
        codes.append(CapFilters(dim, rows, len(codes), min_cosine))
        apart = ~codes[-1].meet(a, b)
        a, b = a[apart], b[apart]
    return codes


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _passed_filters(rows: int, min_cosine: float):
    def passed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, same in batch.groupby(batch["embedding"].map(len)):
                for i in range(0, len(same), 256):
                    part = same.iloc[i:i + 256]
                    unit = _unit(part["embedding"])
                    for code, filters in enumerate(cap_filters(dim, rows, min_cosine)):
                        scores = filters.scores(unit)
                        numbers = [filters.decode([s[k] for s in scores]) for k in range(len(part))]
                        times = [len(n) for n in numbers]
                        yield pd.DataFrame({
                            "id": np.repeat(part["id"].to_numpy(), times),
                            "label": np.repeat(part["label"].to_numpy(), times),
                            "dim": dim, "code": code, "filter": np.concatenate(numbers)})
    return passed


def _compare_tile(min_cosine: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, rows in tile.groupby("family"):
            unit, ids = _unit(rows["embedding"]), rows["id"].to_numpy()
            side, copies = rows["side"].to_numpy(), rows["copies"].to_numpy()
            linked = unit @ unit.T >= min_cosine
            linked &= (side[:, None] != side) | (side == 0)
            np.fill_diagonal(linked, False)
            low, before = ids, None
            while not np.array_equal(low, before):
                before = low
                low = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(axis=1))
            found.append(pd.DataFrame({"id": ids, "low": low, "links": linked @ copies}))
        return pd.concat(found)
    return compare


def group_near_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors are linked when they have the same label and as many components,
    and their cosine is at least ``min_cosine``. Vectors that are null, empty or
    zero, hold a null or non-finite component, or have no label, stand alone.
    Equal vectors are compared once and counted as often as they occur. ``vec_id``
    must be unique. Only ``vec_id``, ``embedding`` and ``label`` are read.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    huge = float("inf")
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < huge)))
    same = [F.when(usable, F.xxhash64(F.lit(i), "label", "embedding")).alias(f"same{i}") for i in (0, 1)]
    keys = stored(vectors.select("vec_id", *same), "vector-keys")
    first = stored(keys.filter("same0 IS NOT NULL").groupBy("same0", "same1").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "first-vectors")
    data = stored(vectors.select(F.col("vec_id").alias("id"), "label", "embedding")
                  .join(first.select("id", "copies"), "id"), "vectors")
    passed = stored(data.select("id", "label", "embedding").mapInPandas(
        _passed_filters(1 << data.count().bit_length(), min_cosine), "id long, label int, dim int, code int, filter long"), "filters")
    family = families(passed.select("id", F.xxhash64("label", "dim", "code", "filter").alias("key")))
    placed = tiles(stored(family.withColumn("load", F.lit(1.0)), "families"), F.lit(0), TILE_ROWS)
    compared = stored(placed.join(data.drop("label"), "id").groupBy("tile").applyInPandas(
        _compare_tile(min_cosine), "id long, low long, links long"), "compared")
    joined = connected_components(compared.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = stored(first.join(links, "id", "left").join(joined, "id", "left")
                    .filter("copies > 1 OR links > 0").select(
        "same0", "same1", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return keys.join(groups, ["same0", "same1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def grouped_vectors(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return group_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
