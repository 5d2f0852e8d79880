"""Bring rows that may match into tiles of bounded size, each pair into one tile.

Rows that share a key may match, so all rows connected through shared keys form
a family. Small families are packed many to a tile. A large family is cut into
blocks by size band and by hash, and a tile holds two blocks; blocks whose bands
lie too far apart to match are never brought together. No task holds a whole
large family and no pair of rows is ever written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.components import connected_components
from valuecraft.llm.tables import stored


def families(keyed: DataFrame) -> DataFrame:
    """``id`` and ``family`` of the rows that share a key with another one.

    ``keyed`` has ``id`` and ``key``. Each key links its rows to the smallest id.
    """
    shared = stored(keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                    .filter("low < high").select("key", "low"), "shared-keys")
    links = keyed.join(shared, "key").filter("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    return connected_components(links).toDF("id", "family")


def tiles(members: DataFrame, band: Column, capacity: float) -> DataFrame:
    """``id``, ``family``, ``tile`` and ``side`` for every tile that a row goes to.

    ``members`` has ``id``, ``family`` and ``load``; a block holds a load of about
    ``capacity``. Rows match only within a band or between adjacent ones. Rows of a
    tile are compared with each other when ``side`` is 0 for all of them, else
    those of side 1 with those of side 2.
    """
    banded = members.select("id", "family", "load", band.cast("int").alias("band"))
    sizes = stored(banded.groupBy("family", "band").agg(F.sum("load").alias("load")), "bands")
    whole = sizes.groupBy("family").agg(F.sum("load").alias("all"))
    n_packs = int((whole.filter(F.col("all") <= capacity).agg(F.sum("all")).first()[0] or 0) / capacity) + 1
    blocks = F.ceil(F.col("load") / capacity).cast("int")
    cut = sizes.join(whole.filter(F.col("all") > capacity).select("family"), "family").select(
        "family", "band", blocks.alias("blocks"))
    near = cut.alias("x").join(cut.alias("y"), F.expr("x.family = y.family AND abs(x.band - y.band) = 1"), "left")
    cut = stored(near.groupBy("x.family", "x.band", "x.blocks").agg(
        F.max(F.when(F.expr("y.band > x.band"), F.col("y.blocks"))).alias("above"),
        F.max(F.when(F.expr("y.band < x.band"), F.col("y.blocks"))).alias("below")), "blocks")

    placed = banded.join(cut, ["family", "band"], "left").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    numbers = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1))
    tile = lambda low_band, low, high_band, high, side: F.struct(
        F.xxhash64("family", low_band, low, high_band, high).alias("tile"), side.alias("side"))
    b, k = F.col("band"), F.col("block")
    same = F.transform(numbers(F.col("blocks")), lambda j: tile(
        b, F.least(j, k), b, F.greatest(j, k),
        F.when(j == k, F.lit(0)).when(k < j, F.lit(1)).otherwise(F.lit(2))))
    up = F.transform(numbers(F.col("above")), lambda j: tile(b, k, b + 1, j, F.lit(1)))
    down = F.transform(numbers(F.col("below")), lambda j: tile(b - 1, j, b, k, F.lit(2)))
    none = F.expr("array()").cast("array<struct<tile:bigint,side:int>>")
    packed = F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(n_packs)).alias("tile"), F.lit(0).alias("side")))
    every = F.when(F.col("blocks").isNull(), packed).otherwise(
        F.concat(same, F.coalesce(up, none), F.coalesce(down, none)))
    return placed.select("id", "family", F.inline(every))
