"""Connected components of a large graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) for every linked id.

    ``links`` has ``a`` and ``b``, in any order and with repeats. In each round
    every node joins its lowest neighbour, links move to the joined nodes, and
    links inside one node vanish, until none is left. "Lowest" means the
    smallest id at first, so stars around their smallest id end at once. Later
    rounds order nodes by a new hash, so long chains at least halve on average.
    """
    spark = links.sparkSession
    left = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(moves)
        order = (lambda c: F.xxhash64(F.lit(turn), c)) if turn else F.col
        both = left.union(left.select("b", "a"))
        lowest = F.min(F.struct(order("b").alias("rank"), F.col("b").alias("id")))
        own = F.struct(order("a").alias("rank"), F.col("a").alias("id"))
        move = stored(both.groupBy("a").agg(lowest.alias("low"))
                      .select(F.col("a").alias("id"), F.least("low", own)["id"].alias("to")), "moves")
        moves.append(move)
        left = stored(
            left.join(move.toDF("a", "a2"), "a").join(move.toDF("b", "b2"), "b")
            .filter("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(), "links")
    if not moves:
        return spark.createDataFrame([], "id long, component long")
    ends = moves[0]
    for move in moves[1:]:
        ends = (ends.join(move.toDF("to", "next"), "to", "left")
                .select("id", F.coalesce("next", "to").alias("to")))
    if len(moves) == 1:  # every node joined its smallest neighbour, the component's smallest id
        return ends.toDF("id", "component")
    ends = stored(ends, "ends")
    names = stored(ends.groupBy("to").agg(F.min("id").alias("component")), "names")
    return ends.join(names, "to").select("id", "component")
