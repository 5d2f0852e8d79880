"""Find word sequences that occur together more often than their parts would suggest.

Counting is exact and goes through counting quotient filters. Every frequent word has a
number, so two or three words pack into one key. A reversible permutation splits the key
into a quotient and a remainder. A filter lists its entries by quotient and remainder:
the step from the quotient before, the whole remainder and a counter. Nothing is lost, so
the words can be read back from an entry.

Each shard of documents fills filters of its own, one for every range of quotients.
Filters of the same range are merged, at most about 256 at a time, over as many levels as
the number of shards needs. The ranges become narrower from level to level, so a merge
stays small however large the corpus is, and a very common phrase is one entry per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.llm.tables import ASCII_UPPER, stored

SHARD_BYTES = 6_000_000
MERGED_AT_ONCE_BITS = 8
WORDS_PER_BUCKET = 500_000
#: What ends a piece of text becomes a line feed, a tab becomes a space, A-Z become a-z.
PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\t" + ASCII_UPPER.encode(),
                        b"\n\n\n\n\n\n\n\n\n " + ASCII_UPPER.lower().encode())
MIXER = np.uint64(0x9E3779B97F4A7C15)
FILTER = "shard long, part long, steps binary, remainders binary, counts binary"


def _numbered(texts: list[bytes], start: int) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of ``texts``, numbered from ``start``, and all words as numbers; 0 ends a piece."""
    words = b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
    words = list(filter(None, words))
    distinct = dict.fromkeys(words)
    distinct.pop(b"\n", None)
    number = dict(zip(distinct, range(start, start + len(distinct))))
    number[b"\n"] = 0
    return list(distinct), np.fromiter(map(number.__getitem__, words), np.uint32, len(words))


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word numbers of several documents at once, with a dictionary for each language."""
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId() << 32

    def rows(texts: dict[str, list[bytes]]) -> Iterator[pd.DataFrame]:
        start = 1
        for lang, same in texts.items():
            words, ids = _numbered(same, start)
            times = np.bincount(ids, minlength=start + len(words))[start:]
            yield pd.DataFrame({"shard": [shard], "lang": [lang], "start": [start], "words": [words],
                                "times": [times], "ids": [ids.tobytes()]})
            start += len(words)

    texts, size = {}, 0
    for b in batches:
        for lang, text in zip(b["lang"], b["text"]):
            texts.setdefault(lang, []).append(text)
            size += len(text)
            if size > SHARD_BYTES:
                yield from rows(texts)
                texts, size, shard = {}, 0, shard + 1
    yield from rows(texts)


class Packing:
    """Turns phrases into quotients and remainders and back, for word numbers of ``bits`` bits."""

    def __init__(self, bits: int):
        if bits > 32:
            raise ValueError("more than 4 billion frequent words")
        self.bits, self.low = np.uint64(bits), np.uint64((1 << bits) - 1)

    def split(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        remainder = second << self.bits | third
        return first ^ self._mixed(remainder), remainder

    def words(self, quotient: np.ndarray, remainder: np.ndarray) -> list[np.ndarray]:
        return [quotient ^ self._mixed(remainder), remainder >> self.bits, remainder & self.low]

    def _mixed(self, remainder: np.ndarray) -> np.ndarray:
        return remainder * MIXER >> np.uint64(64) - self.bits

    def filters(self, quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray, shard: int,
                level: int) -> pd.DataFrame:
        """Filters of sorted entries, one for each range of quotients of this level."""
        part = quotient >> np.uint64(max(0, int(self.bits) - MERGED_AT_ONCE_BITS * level))
        starts = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        width = (2 * int(self.bits) + 7) // 8
        rows = []
        for a, b in zip(starts, [*starts[1:], len(part)]):
            rows.append((shard, int(part[a]), _least(np.diff(quotient[a:b], prepend=np.uint64(0))),
                         np.ascontiguousarray(remainder[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes(),
                         _least(counts[a:b])))
        return pd.DataFrame(rows, columns=["shard", "part", "steps", "remainders", "counts"])

    def entries(self, row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quotients, remainders and counts of one filter."""
        width = (2 * int(self.bits) + 7) // 8
        n = len(row.remainders) // width
        remainder = np.zeros((n, 8), np.uint8)
        remainder[:, :width] = np.frombuffer(row.remainders, np.uint8).reshape(n, width)
        steps, counts = (np.frombuffer(x, f"<u{len(x) // n}").astype(np.uint64) for x in (row.steps, row.counts))
        return np.cumsum(steps, dtype=np.uint64), remainder.view("<u8").ravel(), counts


def _least(values: np.ndarray) -> bytes:
    """``values`` as integers of the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _summed(quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted entries, with the counts of equal ones added."""
    order = np.lexsort((remainder, quotient))
    quotient, remainder, counts = quotient[order], remainder[order], counts[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
    starts = np.flatnonzero(new)
    return quotient[starts], remainder[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _counted(packing: Packing):
    def count(texts: pd.DataFrame, frequent: pd.DataFrame) -> pd.DataFrame:
        """Filters of all phrases of frequent words in one shard."""
        if not len(texts) or not len(frequent):
            return pd.DataFrame(columns=["shard", "part", "steps", "remainders", "counts"])
        ids = np.concatenate([np.frombuffer(x + b"\0\0\0\0", "<u4") for x in texts["ids"]])
        number = np.zeros(int(ids.max()) + 1, np.uint64)
        number[frequent["place"].to_numpy()] = frequent["id"].to_numpy()
        ids = np.concatenate((number[ids], np.zeros(2, np.uint64)))
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        two = (first > 0) & (second > 0)
        three = two & (third > 0)
        pairs = packing.split(np.uint64(0), first[two], second[two])
        triples = packing.split(first[three], second[three], third[three])
        quotient, remainder = (np.concatenate(x) for x in zip(pairs, triples))
        found = _summed(quotient, remainder, np.ones(len(quotient), np.uint64))
        return packing.filters(*found, int(texts["shard"].iloc[0]), 1)
    return count


def _merged(packing: Packing, level: int, min_count: int | None):
    def merge(same: pd.DataFrame) -> pd.DataFrame:
        quotient, remainder, counts = _summed(*(np.concatenate(x) for x in zip(*map(packing.entries, same.itertuples()))))
        if min_count is None:
            return packing.filters(quotient, remainder, counts, int(same["shard"].iloc[0]), level + 1)
        often = counts >= min_count
        words = packing.words(quotient[often], remainder[often])
        return pd.DataFrame({**{k: w.astype(np.int64) for k, w in zip("abc", words)},
                             "times": counts[often].astype(np.int64)})
    return merge


def _score(both: Column, left: Column, right: Column) -> Column:
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide(both) * wide(both)),
                           wide(left) * wide(right))


def find_phrases(docs: DataFrame, min_count: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    Texts are lower-cased (A-Z) and end a piece at ``. , ; : ! ?`` and line ends; words are
    runs without space or tab, and phrases lie within a piece. A phrase occurs ``a`` times,
    at least ``min_count``. Cut in two, its parts occur ``l`` and ``r`` times, and the cut
    scores a million times a*a / (l*r), rounded down; the lowest cut counts, the earlier of
    equal ones. Two words that have the same third word beside them in at least half of
    their occurrences are left out. Columns: ``lang``, ``rank`` (by score, ``a``, then
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.

    A null language is ``und``; null and empty texts have no words. Repeated rows count each
    time. Only ``lang`` and ``text`` are read. Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    texts = docs.filter("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"),
                                             F.col("text").cast("binary").alias("text"))
    shards = stored(texts.mapInPandas(_shards, "shard long, lang string, start long, words array<binary>, "
                                               "times array<long>, ids binary"), "word-numbers")
    listed = shards.select("shard", "lang", "start", F.posexplode(F.arrays_zip("words", "times")).alias("place", "word")).select(
        "shard", "lang", (F.col("start") + F.col("place")).alias("place"), "word.words", "word.times")
    frequent = stored(listed.groupBy("lang", "words").agg(F.sum("times").alias("times"))
                      .filter(F.col("times") >= min_count), "frequent-words")
    buckets = frequent.count() // WORDS_PER_BUCKET + 1
    bucket = F.pmod(F.xxhash64("lang", "words"), F.lit(buckets))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "words"))
    words = stored(frequent.withColumn("bucket", bucket).withColumn("id", within * F.lit(buckets) + F.col("bucket"))
                   .select("id", "lang", "words", "times"), "numbered-words")
    packing = Packing(int(words.agg(F.max("id")).first()[0] or 1).bit_length())

    known = listed.join(words.select("lang", "words", "id"), ["lang", "words"]).select(F.col("shard").alias("of"), "place", "id")
    filters = stored(shards.select("shard", "ids").groupBy("shard").cogroup(known.groupBy("of"))
                     .applyInPandas(_counted(packing), FILTER), "phrase-filters")
    groups, level, phrases = shards.select("shard").distinct().count(), 1, None
    while phrases is None:
        groups = -(-groups // (1 << MERGED_AT_ONCE_BITS)) or 1
        ranges = filters.withColumn("shard", F.pmod(F.xxhash64("shard", F.lit(level)), F.lit(groups))).groupBy("shard", "part")
        if groups > 1:
            filters = stored(ranges.applyInPandas(_merged(packing, level, None), FILTER), "phrase-filters")
            level += 1
        else:
            phrases = stored(ranges.applyInPandas(_merged(packing, level, min_count),
                                                  "a long, b long, c long, times long"), "frequent-phrases")

    one = words.select(F.col("id").alias("b"), "lang", F.col("words").alias("first"), F.col("times").alias("l"))
    other = words.select(F.col("id").alias("c"), F.col("words").alias("second"), F.col("times").alias("r"))
    pairs = stored(phrases.filter("a = 0").drop("a").join(one, "b").join(other, "c"), "pairs")
    front = pairs.select(F.col("b").alias("a"), F.col("c").alias("b"), "lang", "first", "second",
                         F.col("l").alias("l1"), F.col("times").alias("l2"))
    back = pairs.select("b", "c", F.col("second").alias("third"), F.col("times").alias("r1"), F.col("r").alias("r2"))
    triples = stored(phrases.filter("a > 0").join(front, ["a", "b"]).join(back, ["b", "c"]), "triples")
    around = triples.select("times", F.inline(F.array(F.struct(F.col("a").alias("b"), F.col("b").alias("c")),
                                                      F.struct("b", "c"))))
    longer = around.groupBy("b", "c").agg(F.max("times").alias("longer"))
    alone = pairs.join(longer, ["b", "c"], "left").filter("longer IS NULL OR 100 * longer < 50 * times")

    text = lambda *parts: F.concat_ws(" ", *[F.col(p).cast("string") for p in parts]).alias("phrase")
    early, late = _score(F.col("times"), F.col("l1"), F.col("r1")), _score(F.col("times"), F.col("l2"), F.col("r2"))
    lower = F.when(early <= late, F.struct(F.col("l1").alias("l"), F.col("r1").alias("r"), early.alias("score"))) \
        .otherwise(F.struct(F.col("l2").alias("l"), F.col("r2").alias("r"), late.alias("score")))
    scored = alone.select("lang", text("first", "second"), F.col("times").alias("a"), "l", "r",
                          _score(F.col("times"), F.col("l"), F.col("r")).alias("score")).unionByName(
        triples.select("lang", text("first", "second", "third"), F.col("times").alias("a"), lower.alias("cut"))
        .select("lang", "phrase", "a", "cut.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = F.pmod(F.xxhash64("phrase"), F.lit(buckets * 8))  # the best of each part first, so no task sorts a language
    best = scored.withColumn("part", some).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, sf_dir: str) -> DataFrame:
    """The strongest phrases of every language of all documents."""
    return find_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
