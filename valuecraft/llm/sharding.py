"""Split documents into shards of nearly equal bytes with a histogram sort.

Every row gets a 60-bit sort key: 36 bits from its text, then 24 bits from its
id, so copies of a text sort next to each other and yet a text that makes up a
third of the table can still be cut. Splitters are found by counting: each round
sums the exact bytes and rows below evenly spaced candidate keys, keeps the
candidate nearest to each target, and probes further only inside the key ranges
that are still heavier than the tolerance. Rows then move once, to their place.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.llm.tables import constant, stored

KEY_BITS = 60
TEXT_BITS = 36
FIRST_BITS = 12
NEXT_BITS = 8


def sort_key(text: Column, doc_id: Column) -> Column:
    high = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit((1 << TEXT_BITS) - 1))
    low = F.xxhash64(doc_id).bitwiseAND(F.lit((1 << (KEY_BITS - TEXT_BITS)) - 1))
    return F.shiftleft(high, KEY_BITS - TEXT_BITS).bitwiseOR(low)


def find_splitters(keyed: DataFrame, n_ranges: int, tolerance: float) -> list[tuple[int, int]]:
    """The first key of every range but the first, with the rows that sort below it.

    ``keyed`` has columns ``key`` and ``size``. A splitter is final once the key
    range around its target holds no more than ``tolerance`` of a range's bytes,
    or a single row. Each round returns at most 256 counts per open splitter.
    """
    total = None
    open_ranges: dict[int, tuple[int, int]] = {0: (0, 0)}  # key prefix -> bytes and rows below it
    depth, splitters = 0, {}
    while len(splitters) < n_ranges - 1 and depth < KEY_BITS:
        bits = FIRST_BITS if depth == 0 else NEXT_BITS
        shift = KEY_BITS - depth - bits
        rows = keyed
        if depth:
            rows = keyed.filter(F.shiftright("key", KEY_BITS - depth).isin(list(open_ranges)))
        counts = (rows.groupBy(F.shiftright("key", shift).alias("prefix"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
        by_parent: dict[int, list] = {}
        for r in sorted(counts):
            by_parent.setdefault(r["prefix"] >> bits, []).append(r)
        if total is None:
            total = sum(r["size"] for r in counts)
            if not total:
                return []
        targets = [(j, total * j / n_ranges) for j in range(1, n_ranges) if j not in splitters]
        depth += bits
        following: dict[int, tuple[int, int]] = {}
        for parent, (size_below, rows_below) in open_ranges.items():
            for r in by_parent.get(parent, []):
                size_above = size_below + r["size"]
                for j, target in targets:
                    if size_below <= target < size_above and j not in splitters:
                        settled = r["n"] == 1 or r["size"] <= tolerance * total / n_ranges
                        if settled or depth >= KEY_BITS:
                            up = target - size_below > size_above - target
                            splitters[j] = ((r["prefix"] + up) << shift, rows_below + up * r["n"])
                        else:
                            following[r["prefix"]] = (size_below, rows_below)
                size_below, rows_below = size_above, rows_below + r["n"]
        open_ranges = following
    return [splitters[j] for j in sorted(splitters)]


def shard_by_bytes(docs: DataFrame, n_shards: int, tolerance: float = 0.002,
                   ranges_per_shard: int = 8, overhead: int = 8) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of ``text`` plus ``overhead`` (a null text has
    length 0). Shards run from 0 to ``n_shards`` - 1 and their bytes differ from
    an equal share by no more than the tolerance and the two documents at their
    ends. ``slot`` counts a shard's rows from 0 without gaps in key order. Rows
    that agree in id and text are interchangeable. Columns of these names in
    ``docs`` are replaced; all others pass through. An empty table stays empty.

    Each shard is sorted as ``ranges_per_shard`` separate key ranges, so no task
    holds a whole shard. Raise it until a range fits an executor's task.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    key = sort_key(F.col("text"), F.col("doc_id"))
    keyed = stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    n_ranges = n_shards * ranges_per_shard
    splitters = find_splitters(keyed, n_ranges, tolerance)

    starts = [0] + [k for k, _ in splitters]
    below = [0] + [n for _, n in splitters]
    shift = KEY_BITS - FIRST_BITS
    first = [bisect_right(starts, b << shift) - 1 for b in range(1 << FIRST_BITS)]
    within = [[] for _ in first]
    for k in starts[1:]:
        if k & ((1 << shift) - 1) and k >> shift < len(within):
            within[k >> shift].append(k)
    base = [n - below[i - i % ranges_per_shard] for i, n in enumerate(below)]

    cell = F.shiftright("__key", shift).cast("int")
    later = F.filter(F.get(constant(within, "array<array<bigint>>"), cell), lambda k: k <= F.col("__key"))
    placed = (docs.withColumns({"size": size, "__key": key})
              .withColumn("__range", F.get(constant(first, "array<int>"), cell) + F.size(later)))
    order = Window.partitionBy("__range").orderBy("__key", "doc_id")
    return (placed.withColumns({
        "shard": F.floor(F.col("__range") / ranges_per_shard).cast("int"),
        "slot": F.row_number().over(order) - 1 + F.get(constant(base, "array<bigint>"), F.col("__range")),
    }).drop("__key", "__range"))


def documents_in_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return shard_by_bytes(docs, 24).select(
        "doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
