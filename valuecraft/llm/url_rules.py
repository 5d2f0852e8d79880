"""Judge urls by a list of host and path rules behind a blocked Bloom filter.

A listed entry such as ``example.net/en/`` covers its host, every subdomain, and
every path that starts with its own. A url is therefore looked up under each of
its parent domains, with its path cut to each length that the list uses. The
Bloom filter holds the canonical form of all entries in one table of 64-bit
blocks; it discards nearly all look-ups at once. An exact hash join decides the
rest, so a false positive of the filter never reaches the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.tables import ascii_lower, constant

BITS_PER_KEY = 6
MAX_BLOCKS = 1 << 20


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def _mask(key: Column) -> Column:
    """A 64-bit word with up to ``BITS_PER_KEY`` bits set, chosen by the key."""
    h = F.xxhash64(F.lit(7), key)
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_blocks(keys: DataFrame) -> list[int]:
    """The filter's 64-bit blocks for column ``key``: about 16 bits a key, 8 MB at most.

    A longer list only makes false positives more common, not results wrong.
    """
    n_blocks = min(MAX_BLOCKS, max(16, keys.count() // 4))
    words = (keys.groupBy(_block(F.col("key"), n_blocks).alias("block"))
             .agg(F.bit_or(_mask(F.col("key"))).alias("word")).collect())
    blocks = [0] * n_blocks
    for r in words:
        blocks[r["block"]] = r["word"]
    return blocks


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: the text after the first ``://`` up to ``/``, ``?`` or ``#``,
    in lower case, then up to ``?`` or ``#``. Both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. The
    longest rule that fits wins, a tie going to the greater text; ``rule`` is its
    host and path. A url that no rule fits, a null url included, gets a null
    ``rule`` and the verdict ``otherwise``. ``page_id`` must be unique.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.col("verdict").alias("listed"))
    lengths = [r[0] for r in rules.select(F.char_length(F.regexp_extract("key", "/.*", 0))).distinct().collect()]
    blocks = bloom_blocks(rules)

    host, path = split_url(F.col("url"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(constant(sorted(lengths), "array<int>"), lambda n: n <= F.char_length("path"))
    keys = F.flatten(F.transform(parents, lambda h: F.transform(
        cuts, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    table = constant(blocks, "array<bigint>")

    def possible(key: Column) -> Column:
        mask = _mask(key)
        return F.get(table, _block(key, len(blocks))).bitwiseAND(mask) == mask

    looked_up = (pages.select("page_id", host.alias("host"), path.alias("path"))
                 .select("*", F.explode_outer(F.filter(keys, possible)).alias("key")))
    best = F.max(F.when(F.col("listed").isNotNull(), F.struct(F.char_length("key"), "key", "listed")))
    return (looked_up.join(rules, "key", "left")
            .groupBy("page_id", "host", "path").agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("best.key").alias("rule"),
                    F.coalesce("best.listed", F.lit(otherwise)).alias("verdict")))


RULES = [
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
]


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """Every page url judged by the rules above; urls outside them are allowed."""
    rules = spark.range(1).select(F.inline(constant(RULES, "array<struct<host:string,path:string,verdict:string>>")))
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"), rules)
