"""Turn raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuecraft.llm.grading import keep_well_graded
from valuecraft.llm.host_rules import keep_well_formed
from valuecraft.llm.packing import pack_texts
from valuecraft.llm.shingles import keep_one_of_each
from valuecraft.llm.tables import stored

#: Each stage takes (spark, docs, folder of the tables) and works on all that the one before it kept.
STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_well_graded),
    ("near copies", keep_one_of_each),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of all kept documents, packed into sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
