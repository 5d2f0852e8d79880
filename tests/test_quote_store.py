"""The stored quote feed over many small batches: few files, each quote once, also after
a stop between writing and publishing."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from valuecraft.sources.landing import LIVE_QUOTES_SCHEMA
from valuecraft.streaming.quotes import QuoteFeed


def _land(spark, folder, number, ids):
    """Made-up quotes: two days, three symbols, prices that fall and rise with the id."""
    rows = spark.createDataFrame([(i,) for i in ids], "quote_id bigint").select(
        "quote_id", F.concat(F.lit("S"), F.col("quote_id") % 3).alias("symbol"),
        F.timestamp_seconds(1_700_000_000 + F.col("quote_id") % 2 * 86_400 + F.col("quote_id")).alias("quote_time"),
        (100 + (F.col("quote_id") * 37) % 50 / 4).alias("price"), F.lit(1).cast("long").alias("size"),
        F.timestamp_seconds(1_700_200_000 + F.col("quote_id")).alias("received_at"))
    rows.select(*LIVE_QUOTES_SCHEMA.fieldNames()).coalesce(1).write.parquet(
        os.path.join(folder, f"live_quotes-{number}.parquet"))


def _ids(feed):
    return sorted(r["quote_id"] for r in feed.quotes().collect())


def test_many_batches_end_in_few_files(spark, tmp_path):
    source, base = str(tmp_path / "in"), str(tmp_path / "out")
    for n in range(5):
        _land(spark, source, n, range(n * 20 - 5 * (n > 0), n * 20 + 20))  # five ids come again each time
    feed = QuoteFeed(spark, base, fan_in=3, rows_per_file=30, grace=0).update(source, files_per_batch=1)
    assert _ids(feed) == list(range(100))
    latest, bars = feed.latest().collect(), feed.bars().collect()
    assert sum(r["quotes"] for r in latest) == sum(r["trades"] for r in bars) == 100
    lows = {(r["symbol"], r["quote_id"]) for r in feed.lows().collect()}
    want, least = set(), {}
    for q in sorted(feed.quotes().collect(), key=lambda q: (q["quote_time"], q["quote_id"])):
        if q["price"] < least.get(q["symbol"], 1e9):
            least[q["symbol"]] = q["price"]
            want.add((q["symbol"], q["quote_id"]))
    assert lows == want

    by_date = feed.compact().files_by_date().collect()
    assert [r["quotes"] for r in by_date] == [50, 50]
    assert all(1 <= r["files"] <= 1 + r["quotes"] // 30 for r in by_date)
    assert _ids(feed) == list(range(100))
    on_disk = [f for folder, _, names in os.walk(os.path.join(base, "quotes")) for f in names if f.endswith(".parquet")]
    assert len(on_disk) <= sum(r["files"] for r in by_date) + 10  # replaced files are gone but for the last merge
    assert len(os.listdir(os.path.join(base, "manifests"))) <= 6


def test_quotes_are_moved_once(spark, tmp_path, monkeypatch):
    """Finding repeated ids and filling the files share one shuffle, also when earlier quotes are compared."""
    source, plans = str(tmp_path / "in"), []
    for n in range(2):
        _land(spark, source, n, range(n * 10, n * 10 + 12))
    write = QuoteFeed._write_quotes

    def noted(self, quotes, *args):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            quotes.explain()
        plans.append(plan.getvalue())
        return write(self, quotes, *args)
    monkeypatch.setattr(QuoteFeed, "_write_quotes", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a feed too large to broadcast
    try:
        feed = QuoteFeed(spark, str(tmp_path / "out")).update(source, files_per_batch=1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]
    assert _ids(feed) == list(range(22))


def test_quotes_are_stored_in_the_smaller_format(spark, tmp_path):
    _land(spark, source := str(tmp_path / "in"), 0, range(10))
    QuoteFeed(spark, str(tmp_path / "out")).update(source)
    stored = ds.dataset(str(tmp_path / "out" / "quotes"), format="parquet").get_fragments()
    assert {f.metadata.row_group(0).column(0).compression for f in stored} == {"ZSTD"}


def test_late_quotes_leave_stored_ones_in_place(spark, tmp_path, monkeypatch):
    """Of the stored quotes, only those that come again are moved."""
    source, moved = str(tmp_path / "in"), []
    _land(spark, source, 0, range(40))
    feed = QuoteFeed(spark, str(tmp_path / "out")).update(source)
    _land(spark, source, 1, range(38, 43))
    by_file = QuoteFeed._by_file

    def noted(self, quotes, sizes):
        moved.append(quotes.count())
        return by_file(self, quotes, sizes)
    monkeypatch.setattr(QuoteFeed, "_by_file", noted)
    feed.update(source)
    assert moved == [7]  # five arrivals, and two that were stored before
    assert _ids(feed) == list(range(43))


@pytest.mark.parametrize("call", [2, 3])
def test_stop_before_publishing_loses_nothing(spark, tmp_path, monkeypatch, call):
    source, base = str(tmp_path / "in"), str(tmp_path / "out")
    for n in range(3):
        _land(spark, source, n, range(n * 10, n * 10 + 12))
    feed = QuoteFeed(spark, base, fan_in=2)
    publish, calls = feed.published.publish, []

    def stop_once(*args):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped")
        return publish(*args)
    monkeypatch.setattr(feed.published, "publish", stop_once)
    with pytest.raises(Exception, match="stopped"):
        feed.update(source, files_per_batch=1)
    again = QuoteFeed(spark, base, fan_in=2).update(source, files_per_batch=1)
    assert _ids(again) == list(range(32))
    assert sum(r["quotes"] for r in again.latest().collect()) == 32


def test_reader_during_a_merge_sees_every_quote_once(spark, tmp_path):
    source, base = str(tmp_path / "in"), str(tmp_path / "out")
    for n in range(3):
        _land(spark, source, n, range(n * 10, n * 10 + 10))
    feed = QuoteFeed(spark, base).update(source, files_per_batch=1)
    reading = feed.quotes()
    feed.compact()
    assert sorted(r["quote_id"] for r in reading.collect()) == _ids(feed) == list(range(30))


def test_alerts_are_stored_once(spark, tmp_path):
    source = str(tmp_path / "in")
    _land(spark, source, 0, range(5))
    feed = QuoteFeed(spark, str(tmp_path / "out")).update(source)
    alerts = feed.quotes().select(F.col("symbol").alias("ticker"), "quote_id", "quote_time", "price",
                                  F.lit(0.5).alias("mrkt_intrinsic_ratio"))
    assert feed.raise_alerts(alerts.filter("quote_id < 3")).count() == 3
    assert feed.raise_alerts(alerts).count() == 2
    assert feed.raise_alerts(alerts).count() == 0
    assert feed.alerts().count() == 5
