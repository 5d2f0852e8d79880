"""Small helpers shared by the operators: stored intermediate tables and constants."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.sources.store import shared_root

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the cluster's shared folder for files of one run."""
    return os.path.join(shared_root(spark), "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the stored rows: a lost executor repeats only its
    own tasks, and Spark knows the table's real size when it plans joins.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def constant(value: object, ddl: str) -> Column:
    """A literal array, struct or map given as plain Python data."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
