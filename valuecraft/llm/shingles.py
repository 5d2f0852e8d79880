"""Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

1. Every document becomes a set of 64-bit shingle hashes. Equal sets count once.
2. Sets that agree in one of 50 groups of four minimum hashes may match. A pair
   at the threshold misses all 50 with a probability below one in 10^8.
3. Sets that may match meet in tiles of similar sizes. In a tile, the differing
   bits of two hashed bitmaps bound the overlap from above and rule out most
   pairs; the sorted hash arrays of the others are intersected exactly. Pairs
   that earlier links already connect need no test.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.components import connected_components
from valuecraft.llm.tables import stored
from valuecraft.llm.tiles import families, tiles

WIDTH = 5
BANDS, ROWS = 50, 4
BITMAP_BITS = 4096
TILE_ROWS, TILE_SHINGLES = 400, 400_000
WINDOWS_AT_ONCE = 200_000

_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
FLIPS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
FACTORS = _random.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    both = []
    for base in (BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all 5-word windows; of the whole text if it has fewer words.

    Words lie between ASCII white space, with A-Z lower-cased. A window's hash is
    the difference of two running sums over the text's bytes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    width = min(WIDTH, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    hashes = []
    for i in range(0, len(starts), WINDOWS_AT_ONCE):
        s, e = starts[i:i + WINDOWS_AT_ONCE], ends[i:i + WINDOWS_AT_ONCE]
        part = data[s[0]:e[-1]]
        powers, inverses = _powers(1 << max(14, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers[:len(part)], out=sums[1:])
        hashes.append((sums[e - s[0]] - sums[s - s[0]]) * inverses[s - s[0]])
    return np.unique(_mix(np.concatenate(hashes)))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each group of minimum hashes."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, ((short[i:i + 2048] ^ FLIPS) * FACTORS).min(axis=1), out=low)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        key = _mix(key * BASE + column)
    return key.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows = []
        for doc_id, text in zip(docs["doc_id"], docs["text"]):
            s = shingle_set(text)
            same = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
            rows.append((doc_id, len(s), same, band_keys(s) if len(s) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "keys"])


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def links_among(sets: list[np.ndarray], sides: np.ndarray) -> list[tuple[int, int]]:
    """Index pairs that connect the same sets as all pairs at the threshold do.

    Sets match when 100 |A & B| >= 75 |A | B|, that is when at most a seventh of
    |A| + |B| elements lie in one set only. Every bit in which two bitmaps differ
    stands for one such element at least.
    """
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.stack([_bitmap(s) for s in sets])
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(group[rest] != group[i]) & ((sides[rest] == 0) | (sides[rest] != sides[i]))
                    & (7 * abs(sizes[rest] - sizes[i]) <= sizes[rest] + sizes[i])]
        differ = np.bitwise_count(bitmaps[rest] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        near = 7 * differ <= sizes[rest] + sizes[i]
        for j in rest[near][np.argsort(differ[near])]:
            if group[i] == group[j]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            common = np.count_nonzero(sets[j][np.minimum(at, sizes[j] - 1)] == sets[i])
            if 100 * common >= 75 * (sizes[i] + sizes[j] - common):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _link_tile(tile: pd.DataFrame) -> pd.DataFrame:
    found = []
    for _, rows in tile.groupby("family"):
        if len(rows) > 1:
            ids = rows["id"].to_numpy()
            for i, j in links_among([shingle_set(t) for t in rows["text"]], rows["side"].to_numpy()):
                found.append((ids[i], ids[j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts that are
    null or have no word have no shingles and stand alone. Only ``doc_id``, which
    must be unique, and ``text`` are read. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInPandas(
        _sketch, "doc_id long, n_shingles long, same binary, keys array<long>"), "sketches")
    sets = stored(sketches.filter("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")), "sets")
    first = stored(sketches.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                   .select(F.col("doc_id").alias("id"), "n_shingles", "keys"), "first-copies")
    members = stored(families(first.select("id", F.explode("keys").alias("key"))).join(
        first.select("id", "n_shingles"), "id"), "members")
    load = F.greatest(F.lit(1.0 / TILE_ROWS), F.col("n_shingles") / TILE_SHINGLES)
    placed = tiles(members.withColumn("load", load), F.floor(F.log(4 / 3, F.col("n_shingles"))), 1.0)
    links = (placed.join(texts.withColumnRenamed("doc_id", "id"), "id").groupBy("tile")
             .applyInPandas(_link_tile, "a long, b long"))
    joined = connected_components(links).withColumnRenamed("component", "low")
    named = stored(sets.join(joined, "id", "left").filter("copies > 1 OR low IS NOT NULL")
                   .select("same", F.coalesce("low", "id").alias("component_id")), "named")
    return sketches.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def grouped_documents(spark, sf_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the copies: of each group, one row with the smallest ``doc_id`` stays.

    Ids may repeat or be null, as every row is told apart by a number of its own.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = group_near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    later = stored(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row"), "component_id"), "later")
    members = later.union(later.select("component_id", "component_id").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = (members.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id")
            .agg(first.alias("first")).select("first.row"))
    copies = stored(members.select("row").join(kept, "row", "left_anti"), "copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")
