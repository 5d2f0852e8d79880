"""Rankings, value screens and their history over the feature table.

Positions within a date are counted over ranges of rows: each range is numbered
on its own and starts after the rows of the ranges before it. No task holds all
companies of a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.functions.valuation import clamp_value, dcf_raw, implied_growth, implied_rate
from valuecraft.functions.numeric import round_half_away
from valuecraft.sources.store import cut_lineage


def in_screen(ratio_col: str = "mrkt_intrinsic_ratio", settings: Settings = DEFAULT_SETTINGS):
    """Ratio within [screen_low, margin]; NULL is outside."""
    r = F.col(ratio_col)
    return F.coalesce(r.between(settings.screen_low, settings.margin), F.lit(False))


def numbered(rows: DataFrame, *order: Column, ties: bool = False) -> DataFrame:
    """``rows`` with ``position``, from 1 within each ``date`` (never NULL) in the given order.

    With ``ties``, rows of equal order share the first position among them. Equal
    rows always fall into the same range, and ranges follow the order.
    """
    ranges = cut_lineage(rows.repartitionByRange("date", *order).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("date").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("date", "range").agg(F.count("*").alias("n")).select(
        "date", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = (F.rank() if ties else F.row_number()).over(Window.partitionBy("date", "range").orderBy(*order))
    return (ranges.withColumn("place", place).join(starts, ["date", "range"])
            .select(*rows.columns, (F.col("start") + F.col("place")).alias("position")))


def _by_cap(rows: DataFrame) -> DataFrame:
    """``rows`` with ``position`` within the date, the largest market cap first."""
    return numbered(rows, F.col("mrkt_cap").desc_nulls_last(), F.col("ticker").asc())


def ranked_tickers(features: DataFrame, as_of=None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tickers of the snapshot date by market cap, largest first, numbered from 1."""
    day = features.filter(F.col("date") == F.lit(as_of or settings.snapshot_date))
    distinct = day.select("date", "ticker", "mrkt_cap").distinct()
    return _by_cap(distinct).select("ticker", "mrkt_cap", "position").orderBy("position")


def undervalued_screen(features: DataFrame, as_of=None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Snapshot tickers whose ratio lies in [0, margin], largest market cap first."""
    day = features.filter((F.col("date") == F.lit(as_of or settings.snapshot_date)) & in_screen(settings=settings))
    distinct = day.select("date", "ticker", "mrkt_cap").distinct()
    return _by_cap(distinct).select("ticker", "mrkt_cap", "position").orderBy("position")


def snapshot_lookup(features: DataFrame, tickers: DataFrame, as_of=None,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Feature rows of one date for any set of tickers (a semi join), without the label."""
    day = features.filter(F.col("date") == F.lit(as_of or settings.snapshot_date))
    return day.join(tickers.select("ticker").distinct(), "ticker", "left_semi").drop("stockprice_future_1yr")


def screen_history(features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The undervalued screen on every feature date, numbered within the date."""
    rows = features.filter(in_screen(settings=settings)).select(
        "date", "ticker", "mrkt_cap", "mrkt_intrinsic_ratio").dropDuplicates(["date", "ticker", "mrkt_cap"])
    return _by_cap(rows)


def screen_turnover(features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per feature date: companies in the undervalued screen, and how many entered,
    left or stayed compared with the date one year earlier.

    A company absent on either date counts as outside the screen there. Each
    (ticker, date) flag meets the flag of the same ticker a year earlier in one
    full outer join on (ticker, date); rows dated after the last feature date
    (leavers with nowhere to go) are dropped by a semi join on the feature dates.
    """
    flags = features.groupBy("ticker", "date").agg(F.max(in_screen(settings=settings).cast("int")).alias("now"))
    before = flags.select("ticker", F.add_months("date", 12).alias("date"), F.col("now").alias("prev"))
    both = flags.join(before, ["ticker", "date"], "full") \
        .join(features.select("date").distinct(), "date", "left_semi")
    now = F.coalesce(F.col("now"), F.lit(0)) == 1
    prev = F.coalesce(F.col("prev"), F.lit(0)) == 1
    return both.groupBy("date").agg(
        F.sum(now.cast("long")).alias("screened"),
        F.sum((now & ~prev).cast("long")).alias("entered"),
        F.sum((prev & ~now).cast("long")).alias("left"),
        F.sum((now & prev).cast("long")).alias("stayed"),
    )


def ranking_history(features: DataFrame) -> DataFrame:
    """Every feature row ranked by market cap within its date, with its share of the date's total."""
    ranked = _by_cap(features.select("date", "ticker", "mrkt_cap"))
    totals = features.groupBy("date").agg(F.sum("mrkt_cap").alias("total"))
    share = F.when(F.col("total") != 0, F.col("mrkt_cap") / F.col("total"))
    return ranked.join(totals, "date").select("date", "ticker", "mrkt_cap", "position", share.alias("cap_share"))


def forward_returns(features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One-year forward return from the next January's open, with the screen flag."""
    rows = features.filter(F.col("stockprice_future_1yr").isNotNull() & (F.col("stockprice_current") > 0))
    return rows.select(
        "date", "ticker", "stockprice_current", "stockprice_future_1yr",
        (F.col("stockprice_future_1yr") / F.col("stockprice_current") - 1).alias("forward_return"),
        in_screen(settings=settings).alias("in_screen"),
    )


def screen_backtest(returns: DataFrame) -> DataFrame:
    """Per date: mean forward return of all companies and of screened ones."""
    agg = returns.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.avg("forward_return").alias("mean_all"),
        F.sum(F.col("in_screen").cast("long")).alias("n_screen"),
        F.avg(F.when(F.col("in_screen"), F.col("forward_return"))).alias("mean_screen"),
    )
    return agg.select("date", "n_all", "mean_all", F.col("n_screen").cast("long").alias("n_screen"),
                      "mean_screen", (F.col("mean_screen") - F.col("mean_all")).alias("excess"))


def ratio_percentile_rank(features: DataFrame) -> DataFrame:
    """Each ratio's percentile rank (r - 1)/(n - 1) among its date; 0 when alone."""
    rows = features.filter(F.col("mrkt_intrinsic_ratio").isNotNull()).select("date", "ticker", "mrkt_intrinsic_ratio")
    ranked = numbered(rows, F.col("mrkt_intrinsic_ratio"), ties=True)
    sizes = rows.groupBy("date").agg(F.count("*").alias("n"))
    pct = F.when(F.col("n") > 1, (F.col("position") - 1) / (F.col("n") - 1)).otherwise(0.0)
    return ranked.join(sizes, "date").select("date", "ticker", "mrkt_intrinsic_ratio", pct.alias("pct"))


def approx_ratio_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date, approximate quartiles and 90th percentile of the ratio.

    ``percentile_approx`` merges per-task quantile summaries, so no date's rows
    are gathered; with this accuracy the rank error stays under 1/accuracy of n.
    """
    rows = features.filter(F.col("mrkt_intrinsic_ratio").isNotNull())
    q = F.percentile_approx("mrkt_intrinsic_ratio", [0.25, 0.5, 0.75, 0.9], accuracy)
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "date", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"), F.col("q")[3].alias("q90"))


def dcf_sensitivity_grid(snap: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clamped DCF value of each snapshot row across discount rates and growth shifts."""
    rows = snap.filter(F.col("fcf_cagr").isNotNull())
    grid = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(s).alias("s"))
                     for r in settings.grid_rates for s in settings.grid_shifts])
    x = rows.select("ticker", "fcf", "fcf_cagr", "assets", F.explode(grid).alias("p"))
    raw = round_half_away(dcf_raw("fcf", F.col("fcf_cagr") + F.col("p.s"), "assets", F.col("p.r"), settings), 0)
    return x.select("ticker", F.col("p.r").alias("discount_rate"), F.col("p.s").alias("growth_shift"),
                    clamp_value(raw, settings).alias("value"))


def implied_growth_table(snap: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Growth at which each snapshot row's DCF value equals its market cap, and the gap to fcf_cagr."""
    g = implied_growth("fcf", "assets", "mrkt_cap", settings)
    return snap.select("ticker", "fcf", "mrkt_cap", "fcf_cagr", g.alias("implied_growth")).select(
        "ticker", "fcf", "mrkt_cap", "implied_growth",
        (F.col("implied_growth") - F.col("fcf_cagr")).alias("gap"))


def implied_rate_table(snap: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Discount rate at which each snapshot row's DCF value equals its market cap."""
    return snap.select("ticker", implied_rate("fcf", "fcf_cagr", "assets", "mrkt_cap", settings).alias("implied_rate"))
