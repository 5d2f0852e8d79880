"""Where this library keeps the tables, checkpoints and models it writes.

Everything lives under the shared folder named by the session setting
``spark.checkpoint.dir``, which every executor can reach. Jobs over one landing
folder share a sub-folder keyed by that landing's path, so a rerun over the same
landing finds its own earlier state (stream checkpoints, processed-file logs)
and changes nothing.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Only a local-mode session without one (a laptop or a test) gets a fresh
    folder of its own; on a cluster the setting is required.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="valuecraft-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root


def _hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and its full name there, whatever folder a job starts in."""
    short = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = short.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(short)


def workspace(spark: SparkSession, landing: str, *parts: str) -> str:
    """Folder for outputs derived from the landing folder ``landing``."""
    key = _hadoop_path(spark, landing)[1].toString().rstrip("/")
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(key))[-40:]
    return os.path.join(shared_root(spark), "valuecraft", f"{tail}-{digest}", *parts)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", **options) -> None:
    """Write ``df`` to ``path``, replacing whatever was there.

    A rerun with the same input rewrites the same rows, so the table ends the same.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a new version of the table at ``path`` and return it read back.

    Reading back cuts the lineage: later stages and retries start from the stored
    table instead of recomputing the whole chain. Earlier versions stay, so a
    DataFrame that an earlier run returned still reads.
    """
    version = os.path.join(path, f"version-{time.time_ns()}")
    replace_table(df, version, partition_by)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def landing_state(spark: SparkSession, landing: str, tables: tuple[str, ...]) -> str:
    """A short text that changes whenever a file of these landing tables does."""
    found = []
    for table in tables:
        fs, path = _hadoop_path(spark, os.path.join(landing, f"{table}.parquet"))
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def build_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and stored first if no finished one is there."""
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        replace_table(build(), path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, with a short lineage.

    For small stages that several branches of one plan read (financials,
    monthly bars): the stage is computed once instead of once per branch, and
    a lost executor recomputes from the checkpoint rather than from the landing.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, full = _hadoop_path(spark, path)
    return fs.exists(full)


def delete(spark: SparkSession, path: str) -> None:
    """Removes a file or folder that the calling job wrote itself."""
    fs, full = _hadoop_path(spark, path)
    fs.delete(full, True)
