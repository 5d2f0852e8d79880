"""Incremental ingestion and upserts for landings that arrive in batches.

Stores here are log-structured Parquet tables: each ingestion batch writes its
rows under its own batch folder (a rerun overwrites only that folder), and a
processed-copies log records what each batch consumed. The current table is a
read over all batch folders that keeps, per key, the newest version. A rerun
or a restart after a stop therefore neither loses nor duplicates rows.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS
from valuecraft.operators import filings
from valuecraft.plans.context import Landing
from valuecraft.sources import frames, quotes
from valuecraft.sources.landing import frame_files, quote_files
from valuecraft.sources.store import exists, replace_table, workspace, write_and_read

FACT_SCHEMA = ("path string, fetched_at timestamp, tag string, uom string, ccp string, page bigint, "
               "pos bigint, cik bigint, accn string, entity_name string, loc string, "
               "start_date date, end_date date, val double")
BAR_SCHEMA = ("ticker string, interval string, datetime timestamp_ntz, open double, high double, "
              "low double, close double, volume double")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- facts
class FactStore:
    """Facts kept per path from the newest readable copy seen so far."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.facts_path = os.path.join(base, "facts")
        self.log_path = os.path.join(base, "copies")

    def processed(self) -> DataFrame:
        """Every copy taken in, with the batch that did and why it could not be read, if so."""
        return _read_or_empty(self.spark, self.log_path,
                              "path string, fetched_at timestamp, readable boolean, reason string, batch string")

    def ingest(self, copies: DataFrame, batch: str) -> None:
        """Ingest one batch of landed copies under a new label that starts with ``batch``.

        Copies already in the log are skipped unparsed. Facts are written for paths
        whose newest readable copy in this batch is newer than anything stored. The
        log entry is written last, as the commit: facts without one do not count.
        """
        done = self.processed().select("path", "fetched_at")
        fresh = copies.join(done, ["path", "fetched_at"], "left_anti")
        if fresh.isEmpty():
            return
        batch = f"{batch}-{time.time_ns()}"
        classified = frames.classify_copies(fresh)
        chosen = frames.latest_readable(classified)
        stored = self.newest().withColumnRenamed("fetched_at", "stored_at")
        newer = chosen.join(stored, "path", "left").filter(
            F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at"))).drop("stored_at")
        facts = frames.explode_facts(newer).select(*frames.FACT_COLUMNS)
        facts.write.mode("overwrite").parquet(os.path.join(self.facts_path, f"batch={batch}"))
        log = classified.select("path", "fetched_at", "readable", "reason").distinct()
        log.write.mode("overwrite").parquet(os.path.join(self.log_path, f"batch={batch}"))

    def newest(self, batches: list[str] | None = None) -> DataFrame:
        """Each path's newest readable copy, also one without a single fact."""
        log = self.processed().filter("readable")
        log = log if batches is None else log.filter(F.col("batch").isin(batches))
        return log.groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))

    def stored(self) -> DataFrame:
        """Facts of all committed batches, those of replaced copies too."""
        return _read_or_empty(self.spark, self.facts_path, FACT_SCHEMA + ", batch string") \
            .join(self.processed().select("batch").distinct(), "batch", "left_semi")

    def current(self, batches: list[str] | None = None) -> DataFrame:
        """Facts of each path's newest readable copy, as of all batches or of those given."""
        return self.stored().join(self.newest(batches), ["path", "fetched_at"], "left_semi") \
            .select(*frames.FACT_COLUMNS).dropDuplicates(["path", "pos"])


def incremental_fact_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest frame copies in two arrival batches (before and after the split date)."""
    split = F.lit(DEFAULT_SETTINGS.batch_split).cast("timestamp")
    store = FactStore(spark, workspace(spark, root, "incremental", "facts"))
    landed = frame_files(spark, root)
    store.ingest(landed.filter(F.col("fetched_at") < split), "first")
    store.ingest(landed.filter(F.col("fetched_at") >= split), "second")
    return store.current()


# ---------------------------------------------------------------- quote files
class BarStore:
    """Bars kept per landed file; a file already processed adds nothing."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.bars_path = os.path.join(base, "bars")
        self.log_path = os.path.join(base, "processed")

    def processed(self) -> DataFrame:
        return _read_or_empty(self.spark, self.log_path, "path string, batch string")

    def ingest(self, lines: DataFrame, batch: str) -> None:
        fresh = lines.join(self.processed().select("path"), "path", "left_anti")
        if fresh.isEmpty():
            return
        batch = f"{batch}-{time.time_ns()}"  # of its own, so a stopped run's bars never count
        bars = quotes.ingest_bars(fresh)
        bars.write.mode("overwrite").parquet(os.path.join(self.bars_path, f"batch={batch}"))
        fresh.select("path").distinct().withColumn("batch", F.lit(batch)) \
            .write.mode("overwrite").parquet(os.path.join(self.log_path, f"batch={batch}"))

    def current(self) -> DataFrame:
        bars = _read_or_empty(self.spark, self.bars_path, BAR_SCHEMA + ", batch string")
        return bars.join(self.processed().select("batch").distinct(), "batch", "left_semi").select(*quotes.BAR_COLUMNS)


def symbol_batch(path_col: str = "path") -> Column:
    """'first' for symbols starting with A to M, else 'second'."""
    sym = F.regexp_extract(F.col(path_col), quotes.PATH_PATTERN, 2)
    return F.when(F.substring(sym, 1, 1).between("A", "M"), F.lit("first")).otherwise(F.lit("second"))


def incremental_quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest quote files in two batches of files split by symbol."""
    store = BarStore(spark, workspace(spark, root, "incremental", "bars"))
    landed = quote_files(spark, root).withColumn("_batch", symbol_batch())
    for b in ("first", "second"):
        store.ingest(landed.filter(F.col("_batch") == b).drop("_batch"), b)
    return store.current()


# ---------------------------------------------------------------- financials upsert
def merge_financials(spark: SparkSession, root: str) -> DataFrame:
    """Upsert financials built from all landed copies into the table built from
    the copies before the split date; returns the change of every key.

    The financials table is partitioned by year, and only the years that hold
    a change are rewritten (dynamic partition overwrite).
    """
    split = F.lit(DEFAULT_SETTINGS.batch_split).cast("timestamp")
    path = workspace(spark, root, "merge", "financials")
    old_built = Landing(spark, root, frame_filter=F.col("fetched_at") < split).financials
    replace_table(old_built, path, ["cy"])
    old = spark.read.schema(old_built.schema).parquet(path)
    new = write_and_read(spark, Landing(spark, root).financials,
                         workspace(spark, root, "merge", "staged"), ["cy"])
    changes = write_and_read(spark, filings.financials_changes(old, new),
                             workspace(spark, root, "merge", "changes"))
    touched = changes.filter(F.col("change") != "same").select("cy").distinct()
    # a year whose rows were all deleted has no new rows to overwrite it with,
    # so then the whole table is replaced; otherwise only changed years are
    emptied = changes.groupBy("cy").agg(F.min((F.col("change") == "delete").cast("int")).alias("gone")) \
        .filter(F.col("gone") == 1)
    if emptied.limit(1).count():
        replace_table(new, path, ["cy"])
        return changes
    rewrite = new.join(touched, "cy", "left_semi")
    rewrite.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cy").parquet(path)
    return changes
