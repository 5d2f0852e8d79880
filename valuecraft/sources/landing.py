"""Readers for the four landing tables, each with a declared schema.

A landing folder holds ``ticker_directory``, ``frame_files``, ``quote_files``
and ``live_quotes`` as Parquet. Declaring the schema avoids an inference pass
and fails fast when a landing drifts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKER_DIRECTORY_SCHEMA = T.StructType([
    T.StructField("rank", T.LongType()),
    T.StructField("cik", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()),
])

FRAME_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUOTE_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("adj_close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

LIVE_QUOTES_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("quote_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS = {
    "ticker_directory": TICKER_DIRECTORY_SCHEMA,
    "frame_files": FRAME_FILES_SCHEMA,
    "quote_files": QUOTE_FILES_SCHEMA,
    "live_quotes": LIVE_QUOTES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def pin_utc(spark: SparkSession) -> None:
    """Landing times are UTC instants and every calendar field (year, trading
    date, month) is taken in UTC, so jobs pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def ticker_directory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticker_directory")


def frame_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents. The session is set to read JSON objects that repeat a key, with
    the last value of that key; by default Spark takes such a document for malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, root, "frame_files")


def quote_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_files")


def live_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "live_quotes")


def live_quotes_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The quote feed as a stream: every Parquet file of ``folder`` named ``live_quotes*``,
    or inside a folder of that name, is one arrival."""
    pin_utc(spark)
    reader = spark.readStream.schema(LIVE_QUOTES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, "live_quotes*.parquet"))
