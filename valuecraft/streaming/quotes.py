"""The trade-quote feed as a stream into mergeable tables.

One streaming query reads the arrivals. Every micro-batch writes its new quotes, and
what they say about each symbol, into folders of their own:

- ``quotes``: each quote id once, under its trading date. A redelivered quote has the
  same date, so a batch is compared only with stored quotes of the dates that it holds.
  ``low`` marks those priced below every earlier one of their symbol in the file they came in
- ``latest``: the latest valid quote and the number of valid quotes per symbol
- ``bars``: one bar per symbol and trading date
- ``lows``: the quotes priced below every earlier quote of their symbol

A manifest then names all folders that count, together with the number of the batch, so
a batch that Spark repeats after a stop is stored once. Readers merge the folders per key;
the order in which quotes arrive does not matter, and nothing is dropped for being late.

Small folders are merged into larger ones as they gather, so however many batches there
were, a reader opens few files. A merge also writes new folders first and publishes them
with one manifest: a reader sees the quotes either before or after it, and a stop in
between leaves the earlier folders in force.
"""

from __future__ import annotations

import os
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.operators import quote_stats
from valuecraft.sources.landing import LIVE_QUOTES_SCHEMA, live_quotes_stream
from valuecraft.sources.published import PublishedTables
from valuecraft.sources.store import delete

QUOTE_COLUMNS = LIVE_QUOTES_SCHEMA.fieldNames()
QUOTES_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LIVE_QUOTES_SCHEMA) + ", low boolean, date date"
SCHEMAS = {
    "latest": "symbol string, quote_time timestamp, price double, quote_id bigint, quotes bigint",
    "bars": ("symbol string, date date, open double, high double, low double, close double, "
             "volume bigint, trades bigint, first struct<quote_time:timestamp,quote_id:bigint>, "
             "last struct<quote_time:timestamp,quote_id:bigint>"),
    "lows": "symbol string, quote_time timestamp, quote_id bigint, price double",
    "alerts": "ticker string, quote_id bigint, quote_time timestamp, price double, mrkt_intrinsic_ratio double",
}
MERGES = {"latest": quote_stats.merge_latest, "bars": quote_stats.merge_bars, "lows": quote_stats.record_lows,
          "alerts": lambda rows: rows}

# So many ids of late quotes are sent to every task, to look them up among the stored quotes.
MOST_LATE_IDS = 1_000_000

Parts = dict[str, dict]


class QuoteFeed:
    """The tables kept from one feed under the shared folder ``base``.

    ``fan_in`` small folders are merged into one. A file of quotes is full with
    ``rows_per_file`` rows, and full files are never written again. Folders that this object
    wrote and replaced are deleted ``grace`` seconds later, when no reader should need them.
    """

    def __init__(self, spark: SparkSession, base: str, settings: Settings = DEFAULT_SETTINGS,
                 fan_in: int = 8, rows_per_file: int = 1_000_000, grace: float = 86_400):
        self.spark = spark
        self.base = base
        self.settings = settings
        self.fan_in = fan_in
        self.rows_per_file = rows_per_file
        self.grace = grace
        self.published = PublishedTables(spark, base)
        self._made: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def _quotes(self, parts: Parts, dates=None) -> DataFrame:
        paths = [p["path"] for p in parts.values()
                 if p["table"] == "quotes" and (dates is None or p["date"] in dates)]
        if not paths:
            return self.spark.createDataFrame([], QUOTES_SCHEMA)
        return (self.spark.read.schema(QUOTES_SCHEMA).option("basePath", os.path.join(self.base, "quotes"))
                .parquet(*paths))

    def _summary(self, table: str, parts: Parts) -> DataFrame:
        paths = [p["path"] for p in parts.values() if p["table"] == table]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def _by_file(self, quotes: DataFrame, sizes: dict[str, int]) -> DataFrame:
        """Brings the quotes of each future file together, as many files a date as ``sizes`` can fill.

        Equal ids meet in one ``file``, so this is the only time that quotes are moved.
        """
        files = self.spark.createDataFrame(
            [(date, max(1, n // self.rows_per_file)) for date, n in sizes.items()], "day string, files bigint")
        files = files.select(F.col("day").cast("date").alias("date"), "files")
        return (quotes.join(F.broadcast(files), "date")  # a row per calendar date
                .withColumn("file", F.pmod(F.xxhash64("quote_id"), "files")).drop("files").repartition("date", "file"))

    def _known(self, quotes: DataFrame, parts: Parts, sizes: dict[str, int]) -> DataFrame:
        """Stored ids on the dates of ``quotes``, for a few late quotes only those that come again."""
        stored: dict[str, int] = defaultdict(int)
        for p in parts.values():
            if p["table"] == "quotes" and p["date"] in sizes:
                stored[p["date"]] += p["rows"]
        late, ids = set(), 0
        for date in sorted(stored, key=sizes.get):
            ids += sizes[date]
            if ids <= MOST_LATE_IDS and stored[date] > sizes[date]:
                late.add(date)
        known = self._quotes(parts, stored.keys() - late).select("date", "quote_id")
        if late:
            came = quotes.filter(F.col("date").cast("string").isin(*late)).select("date", "quote_id")
            again = self._quotes(parts, late).join(F.broadcast(came), ["date", "quote_id"], "left_semi")
            known = known.unionByName(again.select("date", "quote_id"))
        return known

    def _unstored(self, quotes: DataFrame, parts: Parts, sizes: dict[str, int]) -> DataFrame:
        """Each quote id once that ``parts`` lack, ready to be written."""
        rows = quotes.withColumn("stored", F.lit(False))
        if any(p["table"] == "quotes" and p["date"] in sizes for p in parts.values()):
            known = self._known(quotes, parts, sizes).withColumn("stored", F.lit(True))
            rows = rows.unionByName(known, allowMissingColumns=True)
        same_id = Window.partitionBy("date", "file", "quote_id").orderBy(F.col("stored").desc())
        return (self._by_file(rows, sizes).withColumn("nth", F.row_number().over(same_id))
                .filter((F.col("nth") == 1) & ~F.col("stored"))
                .withColumn("low", quote_stats.below_earlier("date", "file", "symbol")))

    def _write_quotes(self, quotes: DataFrame) -> Parts:
        """Stores quotes that ``_by_file`` has brought together under their dates."""
        number = time.time_ns()
        path = os.path.join(self.base, "quotes", f"segment={number}")
        quotes.select(*QUOTE_COLUMNS, "low", "date").write.partitionBy("date").parquet(path, compression="zstd")
        stored = (self.spark.read.schema(QUOTES_SCHEMA).parquet(path).groupBy("date", "_metadata.file_name").count()
                  .groupBy("date").agg(F.sum("count").alias("rows"), F.count("*").alias("files"))
                  .withColumn("date", F.col("date").cast("string")))
        parts = {f"quotes/{number}/{r['date']}": {
            "table": "quotes", "path": os.path.join(path, f"date={r['date']}"),
            "date": r["date"], "rows": r["rows"], "files": r["files"]} for r in stored.collect()}
        self._made.update(p["path"] for p in parts.values())
        return parts

    def _write_summary(self, table: str, rows: DataFrame, level: int = 0) -> Parts:
        number = time.time_ns()
        path = os.path.join(self.base, table, f"segment-{number}")
        rows.write.parquet(path)
        self._made.add(path)
        return {f"{table}/{number}": {"table": table, "path": path, "level": level}}

    def _publish(self, before: Parts, after: Parts, notes: dict) -> None:
        """Puts ``after`` in force, and deletes what this object replaced long enough ago."""
        manifest = self.published.publish(after, notes)
        now = time.time()
        gone = [p["path"] for key, p in before.items() if key not in after]
        self._replaced += [(now, path) for path in gone if path in self._made]
        due = [path for at, path in self._replaced if now - at >= self.grace]
        self._replaced = [(at, path) for at, path in self._replaced if now - at < self.grace]
        for path in due:
            delete(self.spark, path)
        self._replaced.append((now, manifest))  # the next one takes its place

    def update(self, source: str, files_per_batch: int | None = None) -> QuoteFeed:
        """Takes in all arrivals in ``source`` since the last call."""
        def take_in(batch: DataFrame, batch_id: int) -> None:
            state = self.published.current()
            if batch_id <= state["notes"].get("batch", -1):
                return
            parts = state["tables"]
            quotes = batch.withColumn("date", quote_stats.trading_date(settings=self.settings))
            sizes = {r["day"]: r["count"] for r in
                     quotes.groupBy("date").count().select(F.col("date").cast("string").alias("day"), "count").collect()}
            added = self._write_quotes(self._unstored(quotes, parts, sizes))
            if added:
                new = self._quotes(added)
                bars = self._write_summary("bars", quote_stats.daily_bars(new, self.settings))
                added |= bars | self._write_summary("latest", quote_stats.latest_quotes(self._summary("bars", bars)))
                added |= self._write_summary("lows", quote_stats.record_lows(new.filter("low")))
            self._publish(parts, parts | added, state["notes"] | {"batch": batch_id})
            self.compact(self.fan_in)

        query = (live_quotes_stream(self.spark, source, files_per_batch).writeStream.foreachBatch(take_in)
                 .option("checkpointLocation", os.path.join(self.base, "_checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
        return self

    def compact(self, at_least: int = 2) -> QuoteFeed:
        """Merges small files wherever ``at_least`` of them can become one.

        With the default, a date of n quotes ends with at most 1 + n / ``rows_per_file`` files.
        """
        state = self.published.current()
        before, parts = state["tables"], dict(state["tables"])
        small: dict[str, Parts] = defaultdict(dict)
        for key, p in before.items():
            if p["table"] == "quotes" and p["rows"] < p["files"] * self.rows_per_file:
                small[p["date"]][key] = p
        sizes = {date: sum(p["rows"] for p in some.values()) for date, some in small.items()}
        due = {date for date, some in small.items() if sum(p["files"] for p in some.values())
               - max(1, sizes[date] // self.rows_per_file) >= at_least - 1}
        if due:
            merged = {key: p for date in due for key, p in small[date].items()}
            added = self._write_quotes(self._by_file(self._quotes(merged), {date: sizes[date] for date in due}))
            parts = {key: p for key, p in parts.items() if key not in merged} | added
        for table, merge in MERGES.items():
            level = 0
            while len(same := {k: p for k, p in parts.items() if p["table"] == table and p["level"] == level}) >= self.fan_in:
                level += 1
                added = self._write_summary(table, merge(self._summary(table, same)), level)
                parts = {key: p for key, p in parts.items() if key not in same} | added
        if parts.keys() != before.keys():
            self._publish(before, parts, state["notes"])
        return self

    def quotes(self) -> DataFrame:
        """Every quote id once, with its columns as delivered."""
        return self._quotes(self.published.current()["tables"]).select(*QUOTE_COLUMNS)

    def files_by_date(self) -> DataFrame:
        """Per trading date, the number of quotes and of the files that hold them."""
        found = [(p["date"], p["rows"], p["files"]) for p in self.published.current()["tables"].values()
                 if p["table"] == "quotes"]
        return (self.spark.createDataFrame(found, "date string, quotes bigint, files bigint")
                .groupBy(F.col("date").cast("date").alias("date")).agg(
                    F.sum("quotes").alias("quotes"), F.sum("files").alias("files")))

    def latest(self) -> DataFrame:
        """Each symbol's latest valid quote and its number of valid quotes."""
        return quote_stats.merge_latest(self._summary("latest", self.published.current()["tables"]))

    def bars(self) -> DataFrame:
        """Open, high, low, close, volume and trades per symbol and trading date."""
        return quote_stats.merge_bars(self._summary("bars", self.published.current()["tables"])).drop("first", "last")

    def lows(self) -> DataFrame:
        """The valid quotes priced below every earlier one of their symbol."""
        return quote_stats.record_lows(self._summary("lows", self.published.current()["tables"]))

    def alerts(self) -> DataFrame:
        """All alerts raised so far, each once, also those that an earlier quote has since replaced."""
        return self._summary("alerts", self.published.current()["tables"])

    def raise_alerts(self, alerts: DataFrame) -> DataFrame:
        """Stores the alerts that were never raised before, and returns those."""
        state = self.published.current()
        parts = state["tables"]
        new = alerts.join(self._summary("alerts", parts), ["ticker", "quote_id"], "left_anti")
        added = self._write_summary("alerts", new.select(*self.alerts().columns))
        raised = self._summary("alerts", added)
        if not raised.isEmpty():
            self._publish(parts, parts | added, state["notes"])
        return raised
