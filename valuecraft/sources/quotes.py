"""Quote files: landed CSV lines to typed daily and monthly bars.

Each landed row is one line of ``quotes/<interval>/<SYMBOL>.csv``; line 0 is
the header. Symbol and interval exist only in the path. Numbers are kept as
written: text that is not a plain decimal number (NULL, empty, ``null``,
``N/A``, ``-``, ``1.2.3``) reads as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
BAR_FIELDS = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ["ticker", "interval", "datetime", "open", "high", "low", "close", "volume"]

PATH_PATTERN = r"^quotes/([^/]+)/([^/]+)\.csv$"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def number_or_zero(c: str) -> Column:
    x = F.col(c)
    return F.when(x.rlike(NUMBER_PATTERN), F.trim(x).cast("double")).otherwise(F.lit(0.0))


def is_bad_number(c: str) -> Column:
    x = F.col(c)
    return x.isNull() | ~x.rlike(NUMBER_PATTERN)


def valid_date(c: str = "date") -> Column:
    """The line's date when it is a real calendar date written YYYY-MM-DD, else NULL."""
    x = F.col(c)
    return F.when(x.rlike(DATE_PATTERN), F.expr(f"try_to_date({c}, 'yyyy-MM-dd')"))


def parse_lines(quote_files: DataFrame) -> DataFrame:
    """Data lines (line > 0) with ticker, interval, parsed date and numbers."""
    return quote_files.filter(F.col("line") > 0).select(
        "path",
        "line",
        F.regexp_extract("path", PATH_PATTERN, 2).alias("ticker"),
        F.regexp_extract("path", PATH_PATTERN, 1).alias("interval"),
        F.col("date").alias("date_text"),
        valid_date().alias("day"),
        *[number_or_zero(c).alias(c) for c in NUMBER_FIELDS],
        *[is_bad_number(c).cast("int").alias(f"bad_{c}") for c in NUMBER_FIELDS],
    )


def nonempty(c_lines: DataFrame) -> Column:
    any_set = None
    for c in NUMBER_FIELDS:
        t = F.col(c) != 0
        any_set = t if any_set is None else (any_set | t)
    return any_set


def bars_from_lines(lines: DataFrame) -> DataFrame:
    """Typed bars: valid date, not all six numbers 0, the highest line per date.

    Repeated landings of a file give identical lines, which the per-date
    ``max_by`` merges map-side; no separate de-duplication shuffle is needed.
    Each field is a plain number of its own, so Spark combines them by hash.
    """
    kept = lines.filter(F.col("day").isNotNull() & nonempty(lines))
    return (
        kept.groupBy("ticker", "interval", "day")
        .agg(*[F.max_by(c, "line").alias(c) for c in BAR_FIELDS])
        .select("ticker", "interval", F.col("day").cast("timestamp_ntz").alias("datetime"), *BAR_FIELDS)
    )


def ingest_bars(quote_files: DataFrame) -> DataFrame:
    return bars_from_lines(parse_lines(quote_files))


def bad_date_lines(quote_files: DataFrame) -> DataFrame:
    """Data lines dropped for an invalid date, kept aside for inspection."""
    lines = parse_lines(quote_files)
    return (lines.filter(F.col("day").isNull())
            .select("path", "line", "ticker", "interval", "date_text")
            .dropDuplicates(["path", "line"]))


def audit_files(quote_files: DataFrame) -> DataFrame:
    """Per landed file: data lines, bad dates, empty bars, bad numbers, date span.

    Identical landed rows count once: lines are reduced to one per (path, line)
    by an aggregate, which merges repeats map-side.
    """
    lines = parse_lines(quote_files)
    bad_fields = sum(F.col(f"bad_{c}") for c in NUMBER_FIELDS)
    one_per_line = lines.groupBy("path", "line").agg(
        F.first("ticker").alias("ticker"),
        F.first("interval").alias("interval"),
        F.first("day").alias("day"),
        F.first((~nonempty(lines)).cast("int")).alias("empty"),
        F.first(bad_fields).alias("bad_numbers"),
    )
    return one_per_line.groupBy("path").agg(
        F.first("ticker").alias("ticker"),
        F.first("interval").alias("interval"),
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(F.col("day").isNull().cast("long")).alias("bad_dates"),
        F.sum(F.when(F.col("day").isNotNull(), F.col("empty")).otherwise(0).cast("long")).alias("empty_bars"),
        F.sum(F.col("bad_numbers").cast("long")).alias("bad_numbers"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
