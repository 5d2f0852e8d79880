"""Jobs over the quote feed landed in a folder.

Every job first takes in the quotes that landed since the last call. Only quotes are
kept as state. The snapshot, the share counts and the price model are applied when a
job reads them, so new filings, companies or models count at once, without waiting
for another quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.functions.numeric import round_to_long
from valuecraft.functions.valuation import live_ratio
from valuecraft.operators import features as feat, model as mdl, screens, signals
from valuecraft.plans.context import Landing
from valuecraft.sources.store import cut_lineage, workspace
from valuecraft.streaming.quotes import QuoteFeed


def feed(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> QuoteFeed:
    return QuoteFeed(spark, workspace(spark, root, "feed"), settings).update(root)


def dedup_live_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The quote feed delivered once per quote id into a clean quotes table."""
    return feed(spark, root).quotes()


def stream_latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest valid trade, kept current as quotes arrive."""
    return feed(spark, root).latest()


def stream_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLC bars per symbol and New York date, late quotes included."""
    return feed(spark, root).bars()


def _live_snapshot(L: Landing, latest: DataFrame) -> DataFrame:
    """Snapshot rows with the live price, market cap and ratio of their latest quote."""
    quote = latest.select(F.col("symbol").alias("ticker"), "quote_time", "price")
    current = F.round("price", 2)
    cap = F.col("shares") * current
    return L.snapshot.join(L.snapshot_shares, "ticker", "left").join(quote, "ticker").withColumns({
        "stockprice_current": current,
        "mrkt_cap": round_to_long(cap),
        "mrkt_intrinsic_ratio": live_ratio(cap, "intrinsic_val", L.settings)})


def live_reprice_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot company's market cap, ratio and screen flag from its latest quote."""
    L = Landing(spark, root)
    return _live_snapshot(L, feed(spark, root).latest()).select(
        "ticker", "quote_time", "price", "mrkt_cap", "mrkt_intrinsic_ratio",
        screens.in_screen("mrkt_intrinsic_ratio", L.settings).alias("in_screen"))


def live_signal_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's recommendation from its latest quote and the trained model."""
    from valuecraft.plans.batch import fit_and_save_model

    L = Landing(spark, root)
    model, _ = fit_and_save_model(spark, root, L=L)
    rows = _live_snapshot(L, feed(spark, root).latest()).drop(feat.LABEL)
    return mdl.predict(model, rows).select(
        "ticker", "quote_time", "price", "mrkt_cap", "mrkt_intrinsic_ratio",
        F.col(mdl.PREDICTION).alias("predicted"),
        signals.recommendation("intrinsic_val", "mrkt_cap", mdl.PREDICTION, "price", L.settings).alias("recommendation"))


def live_screen_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The first quote, in quote time, at which each snapshot company screens as undervalued.

    The ratio rises with the price, so that quote is always a record low, and only
    record lows are judged. They are judged against the present snapshot, so an alert may
    also come from a quote that arrived before the company's filings did. Alerts not
    raised by an earlier call are added to the feed's stored ``alerts``.
    """
    L = Landing(spark, root)
    quotes = feed(spark, root)
    companies = L.snapshot.join(L.snapshot_shares, "ticker", "left").select("ticker", "shares", "intrinsic_val")
    ratio = live_ratio(F.col("shares") * F.round("price", 2), "intrinsic_val", L.settings)
    hits = (quotes.lows().withColumnRenamed("symbol", "ticker").join(companies, "ticker")
            .select("ticker", "quote_id", "quote_time", "price", ratio.alias("mrkt_intrinsic_ratio"))
            .filter(screens.in_screen("mrkt_intrinsic_ratio", L.settings)))
    first = cut_lineage(hits.groupBy("ticker").agg(
        F.min(F.struct("quote_time", "quote_id", "price", "mrkt_intrinsic_ratio")).alias("first")).select(
        "ticker", "first.quote_id", "first.quote_time", "first.price", "first.mrkt_intrinsic_ratio"))
    quotes.raise_alerts(first)
    return first


def compact_quote_store(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Takes in new quotes, merges small files, and reports quotes and files per trading date."""
    quotes = QuoteFeed(spark, workspace(spark, root, "feed")).update(root, files_per_batch)
    return quotes.compact().files_by_date()
