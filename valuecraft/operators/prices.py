"""Prices: stored bars to the universe, windows, resampled bars and yearly prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.functions.numeric import price_text, round_price, round_to_long

BAR_COLUMNS = ["ticker", "interval", "datetime", "open", "high", "low", "close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
RESAMPLE_UNITS = {"1wk": "week", "1mo": "month"}


def universe_prices(bars: DataFrame, financials: DataFrame) -> DataFrame:
    """Bars of tickers with at least one complete filing, at export precision.

    A left-semi join keeps the bar side unshuffled when the ticker set is small
    enough for adaptive execution to broadcast it, and shuffles both otherwise.
    """
    universe = financials.select("ticker").distinct()
    kept = bars.join(universe, "ticker", "left_semi")
    return kept.select(
        "ticker", "interval", "datetime",
        *[round_price(F.col(c), F.col("ticker")).alias(c) for c in PRICE_FIELDS],
    )


_BOUND_TAIL = "0000-01-01 00:00"


def complete_bound(text: str | None, now: dt.datetime | None = None) -> dt.datetime:
    """Complete a partial 'YYYY-MM-DD HH:mm' prefix from '0000-01-01 00:00'.

    '2015' means 2015-01-01 00:00 and '2023-06' 2023-06-01 00:00; an empty
    bound means now. A bound that does not complete to a valid date-time raises.
    """
    if text is None or text == "":
        return (now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).replace(second=0, microsecond=0)
    if len(text) > len(_BOUND_TAIL):
        raise ValueError(f"date-time bound too long: {text!r}")
    full = text + _BOUND_TAIL[len(text):]
    try:
        return dt.datetime.strptime(full, "%Y-%m-%d %H:%M")
    except ValueError as exc:
        raise ValueError(f"invalid date-time bound {text!r}") from exc


def price_date_range(bars: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Bars with start <= datetime < end; bounds may be partial date-time strings."""
    lo, hi = complete_bound(start), complete_bound(end)
    return bars.filter((F.col("datetime") >= F.lit(lo).cast("timestamp_ntz"))
                       & (F.col("datetime") < F.lit(hi).cast("timestamp_ntz")))


def resample_bars(daily: DataFrame, intervals: tuple[str, ...] = ("1wk", "1mo")) -> DataFrame:
    """Daily bars to weekly (Monday) or monthly (1st) bars; other intervals raise.

    Each bar is tagged with every requested period start and all periods are
    aggregated in one ``groupBy``; open and close come from the earliest and
    latest bar of the period.
    """
    unknown = [i for i in intervals if i not in RESAMPLE_UNITS]
    if unknown:
        raise ValueError(f"unsupported bar interval(s) {unknown}; use 1wk or 1mo")
    periods = F.array(*[
        F.struct(F.lit(i).alias("interval"), F.date_trunc(RESAMPLE_UNITS[i], "datetime").cast("timestamp_ntz").alias("start"))
        for i in intervals
    ])
    tagged = daily.select("ticker", "datetime", *PRICE_FIELDS, F.explode(periods).alias("p"))
    return tagged.groupBy("ticker", F.col("p.interval").alias("interval"), F.col("p.start").alias("datetime")).agg(
        F.min_by("open", "datetime").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "datetime").alias("close"),
        F.sum("volume").alias("volume"),
    )


def latest_close_asof(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ticker, the latest daily bar strictly before ``as_of`` and its close.

    A backward as-of lookup as one aggregate of plain numbers, which is hashed and
    pre-aggregated per task, so a symbol with many bars never gathers in one place.
    """
    before = daily.filter(F.col("datetime") < F.lit(as_of).cast("timestamp_ntz"))
    return before.groupBy("ticker").agg(
        F.max("datetime").alias("datetime"), F.max_by("close", "datetime").alias("close"))


def missing_monthly_bars(monthly: DataFrame) -> DataFrame:
    """Per ticker, the month starts with no bar strictly between its first and last bar.

    Each bar looks back to the previous one of its ticker and emits the months
    in between, so gaps come from one sorted pass per ticker.
    """
    firsts = monthly.filter(F.dayofmonth("datetime") == 1).select(
        "ticker", F.to_date("datetime").alias("month")).distinct()
    w = Window.partitionBy("ticker").orderBy("month")
    with_prev = firsts.withColumn("prev", F.lag("month").over(w))
    gaps = with_prev.filter(F.col("prev").isNotNull() & (F.add_months("prev", 1) < F.col("month")))
    return gaps.select(
        "ticker",
        F.explode(F.expr("sequence(add_months(prev, 1), add_months(month, -1), interval 1 month)")).alias("month"),
    )


def january_open(monthly: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ticker and year, the open of the earliest January bar in the price range."""
    lo = F.lit(settings.price_start).cast("timestamp_ntz")
    hi = F.lit(settings.price_end).cast("timestamp_ntz")
    jan = monthly.filter((F.month("datetime") == 1) & F.col("datetime").between(lo, hi))
    return jan.groupBy("ticker", F.year("datetime").cast("long").alias("yr")).agg(
        F.min_by(F.struct("datetime", F.col("open").alias("stockprice")), "datetime").alias("j")
    ).select("ticker", "yr", "j.datetime", "j.stockprice")


def prior_year_stats(monthly: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ticker and year, the previous calendar year's high, low and total volume."""
    lo = F.lit(settings.stats_start).cast("timestamp_ntz")
    hi = F.lit(settings.stats_end).cast("timestamp_ntz")
    bars = monthly.filter(F.col("datetime").between(lo, hi))
    return bars.groupBy("ticker", (F.year("datetime") + 1).cast("long").alias("yr")).agg(
        F.max("high").alias("high_last_yr"),
        F.min("low").alias("low_last_yr"),
        round_to_long(F.sum("volume")).alias("volume_last_yr"),
    )


def prices_export_lines(bars: DataFrame) -> DataFrame:
    """Bars as export text: minute timestamp and five numbers at fixed precision."""
    return bars.select(
        "interval", "ticker",
        F.date_format("datetime", "yyyy-MM-dd HH:mm").alias("datetime"),
        *[price_text(F.col(c), F.col("ticker")).alias(c) for c in PRICE_FIELDS],
    )
