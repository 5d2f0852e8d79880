"""Live repricing, buy signals and the display report, for every ticker at once.

One plan scores every ticker; a single ticker is a filter on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.functions.numeric import fixed_decimals, round_to_long, shorten_amount
from valuecraft.functions.valuation import live_ratio


def reprice(snap: DataFrame, shares: DataFrame, prices: DataFrame,
            settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Snapshot rows repriced from a live price table (ticker, price).

    Market cap uses the price rounded to cents; the ratio uses the stored,
    clamped value and the unrounded product of shares and rounded price.
    """
    j = snap.join(prices, "ticker", "left").join(shares, "ticker", "left")
    current = F.round("price", 2)
    cap_raw = F.col("shares") * F.col("stockprice_current")
    return j.select("*", current.alias("_cur")).drop("stockprice_current") \
        .withColumnRenamed("_cur", "stockprice_current") \
        .withColumn("mrkt_cap", round_to_long(cap_raw)) \
        .withColumn("mrkt_intrinsic_ratio", live_ratio(cap_raw, "intrinsic_val", settings))


def reprice_snapshot(snap: DataFrame, shares: DataFrame, latest_close: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    prices = latest_close.select("ticker", F.col("close").alias("price"))
    r = reprice(snap, shares, prices, settings)
    return r.select("ticker", "price", "stockprice_current", "shares", "intrinsic_val",
                    "mrkt_cap", "mrkt_intrinsic_ratio", "stock_cagr")


def recommendation(value: str, cap: str, forecast: str, price: str,
                   settings: Settings = DEFAULT_SETTINGS):
    """'Buy!' when margin x value > market cap and forecast > price, both strict.

    With no live market cap, value, market cap and forecast all count as 0,
    which can never buy. Any NULL comparison gives 'Don't Buy'.
    """
    missing = F.col(cap).isNull()
    v = F.when(missing, F.lit(0.0)).otherwise(F.col(value).cast("double"))
    c = F.when(missing, F.lit(0.0)).otherwise(F.col(cap).cast("double"))
    f = F.when(missing, F.lit(0.0)).otherwise(F.col(forecast))
    buy = (F.lit(settings.margin) * v > c) & (f > F.col(price))
    return F.when(F.coalesce(buy, F.lit(False)), F.lit("Buy!")).otherwise(F.lit("Don't Buy"))


def buy_signal(repriced: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Signal from the value margin and a stand-in forecast price x (1 + stock_cagr)."""
    f = repriced.withColumn("forecast", F.col("price") * (1 + F.col("stock_cagr")))
    return f.select("ticker", "forecast",
                    recommendation("intrinsic_val", "mrkt_cap", "forecast", "price", settings).alias("recommendation"))


def report_columns(settings: Settings = DEFAULT_SETTINGS):
    """Display columns from price, forecast, mrkt_cap, intrinsic_val and recommendation."""
    missing = F.col("mrkt_cap").isNull()
    value = F.when(missing, F.lit(0.0)).otherwise(F.col("intrinsic_val").cast("double"))
    cap = F.when(missing, F.lit(0.0)).otherwise(F.col("mrkt_cap").cast("double"))
    forecast = F.when(missing, F.lit(0.0)).otherwise(F.coalesce(F.col("forecast"), F.lit(0.0)))
    return [
        "ticker",
        F.coalesce(fixed_decimals("stockprice_current", 2), F.lit("")).alias("current_stock_price"),
        fixed_decimals(forecast, 2).alias("predicted_stock_price"),
        shorten_amount(cap).alias("market_cap"),
        shorten_amount(value).alias("intrinsic_value"),
        "recommendation",
    ]


def format_report(repriced: DataFrame, signals: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The display report per snapshot ticker."""
    j = repriced.join(signals, "ticker")
    return j.select(*report_columns(settings))


def scored_snapshot(snap: DataFrame, repriced: DataFrame) -> DataFrame:
    """Snapshot rows with the live price, market cap and ratio in place of the stored ones."""
    live = repriced.select("ticker", "price", F.col("stockprice_current").alias("_p"),
                           F.col("mrkt_cap").alias("_c"), F.col("mrkt_intrinsic_ratio").alias("_r"))
    j = snap.join(live, "ticker")
    return (j.drop("stockprice_current", "mrkt_cap", "mrkt_intrinsic_ratio")
            .withColumnRenamed("_p", "stockprice_current")
            .withColumnRenamed("_c", "mrkt_cap")
            .withColumnRenamed("_r", "mrkt_intrinsic_ratio"))


def ticker_report(latest_close: DataFrame, snap: DataFrame, shares: DataFrame, predict,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The report for every priced ticker, forecast by the model.

    ``predict(df)`` adds ``predicted_stockprice_future_1yr`` to repriced snapshot
    rows. A ticker with no snapshot row, or no live market cap, shows zeros and
    'Don't Buy'.
    """
    prices = latest_close.select("ticker", F.col("close").alias("price"))
    repriced = reprice(snap, shares, prices, settings)
    scored = predict(scored_snapshot(snap.drop("stockprice_future_1yr"), repriced)).select(
        "ticker", F.col("predicted_stockprice_future_1yr").alias("forecast"))
    live = repriced.select("ticker", "mrkt_cap", "intrinsic_val").join(scored, "ticker", "left")
    rows = prices.join(live, "ticker", "left").withColumn("stockprice_current", F.round("price", 2))
    rows = rows.withColumn("recommendation",
                           recommendation("intrinsic_val", "mrkt_cap", "forecast", "price", settings))
    return rows.select(*report_columns(settings))
