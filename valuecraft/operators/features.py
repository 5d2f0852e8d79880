"""Features: financials and January prices to the 19-column feature table.

Lookbacks of exactly h years are range-frame windows over each ticker's rows
ordered by year (``rangeBetween(-h, -h)``), so all horizons and the prior and
next year's prices come from one shuffle and one sort per input, instead of a
self-join per horizon. ``lag``/``lead`` would count rows and pick the wrong year
after a gap, which a range frame does not.

Note on timing: a year's figures are paired with the next January's price, as
the valuation method prescribes; annual reports are often filed later than that
January, so the features look ahead of what was public on the feature date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.functions.numeric import round_to_long
from valuecraft.functions.valuation import (
    capped_ratio, clamp_value, dcf_value, signed_cagr, valid_growth_base,
)

FEATURE_COLUMNS = [
    "date", "ticker", "revenue", "fcf", "assets", "cagr_yrs", "revenue_cagr", "fcf_cagr",
    "assets_cagr", "intrinsic_val", "mrkt_cap", "mrkt_intrinsic_ratio", "stockprice_last_yr",
    "stockprice_current", "stock_cagr", "high_last_yr", "low_last_yr", "volume_last_yr",
    "stockprice_future_1yr",
]
FEATURE_DDL = (
    "date DATE, ticker STRING, revenue BIGINT, fcf BIGINT, assets BIGINT, cagr_yrs BIGINT, "
    "revenue_cagr DOUBLE, fcf_cagr DOUBLE, assets_cagr DOUBLE, intrinsic_val DECIMAL(38,0), "
    "mrkt_cap BIGINT, mrkt_intrinsic_ratio DOUBLE, stockprice_last_yr DOUBLE, "
    "stockprice_current DOUBLE, stock_cagr DOUBLE, high_last_yr DOUBLE, low_last_yr DOUBLE, "
    "volume_last_yr BIGINT, stockprice_future_1yr DOUBLE"
)
LABEL = "stockprice_future_1yr"


def _by_year():
    return Window.partitionBy("ticker").orderBy("yr")


def cash_flow_assets(financials: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible years with free cash flow and liquid assets, dated to the next year.

    Investments and securities that are equal and positive count once.
    """
    eligible = financials.filter(
        F.col("cy").between(settings.first_year, settings.last_year)
        & (F.col("propertyexp") > 0) & (F.col("shares") > 0)
        & ((F.col("cashasset") > 0) | (F.col("investments") > 0) | (F.col("securities") > 0))
    )
    same = (F.col("investments") == F.col("securities")) & (F.col("investments") > 0)
    assets = F.when(same, F.col("cashasset") + F.col("investments")).otherwise(
        F.col("cashasset") + F.col("investments") + F.col("securities"))
    return eligible.select(
        "ticker",
        (F.col("cy") + 1).cast("long").alias("yr"),
        "revenue",
        (F.col("netcash") - F.col("propertyexp")).alias("fcf"),
        "shares",
        round_to_long(assets).alias("assets"),
    )


def fundamental_growth(cfa: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Growth of revenue, fcf and assets over the longest horizon with a valid base.

    Only the base row is validated; if a rate is then NULL there is no fallback
    to a shorter horizon. Rows with no valid base are dropped.
    """
    w = _by_year()
    base = {h: F.first(F.struct("revenue", "fcf", "assets")).over(w.rangeBetween(-h, -h))
            for h in settings.horizons}
    cols = [F.col(c) for c in cfa.columns] + [base[h].alias(f"b{h}") for h in settings.horizons]
    with_bases = cfa.select(*cols)
    chosen = F.coalesce(*[
        F.when(valid_growth_base(f"b{h}.revenue", f"b{h}.fcf", f"b{h}.assets"),
               F.struct(F.lit(h).cast("long").alias("h"), F.col(f"b{h}").alias("b")))
        for h in settings.horizons
    ])
    picked = with_bases.select(*cfa.columns, chosen.alias("c")).filter(F.col("c").isNotNull())
    return picked.select(
        "ticker", "yr", "revenue", "fcf", "assets", "shares",
        F.col("c.h").alias("cagr_yrs"),
        signed_cagr("revenue", "c.b.revenue", "c.h").alias("revenue_cagr"),
        signed_cagr("fcf", "c.b.fcf", "c.h").alias("fcf_cagr"),
        signed_cagr("assets", "c.b.assets", "c.h").alias("assets_cagr"),
    )


def price_growth(jan: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share-price growth over the longest horizon with a price row, plus the
    prices one year before and after (looked up before any row is dropped)."""
    w = _by_year()
    base = {h: F.first("stockprice").over(w.rangeBetween(-h, -h)) for h in settings.horizons}
    has = {h: F.count(F.lit(1)).over(w.rangeBetween(-h, -h)) for h in settings.horizons}
    looked = jan.select(
        "ticker", "yr", "datetime", F.col("stockprice").alias("stockprice_current"),
        F.first("stockprice").over(w.rangeBetween(-1, -1)).alias("stockprice_last_yr"),
        F.first("stockprice").over(w.rangeBetween(1, 1)).alias("stockprice_future_1yr"),
        *[F.struct(has[h].alias("n"), base[h].alias("p")).alias(f"b{h}") for h in settings.horizons],
    )
    chosen = F.coalesce(*[
        F.when(F.col(f"b{h}.n") > 0, F.struct(F.lit(h).cast("long").alias("h"), F.col(f"b{h}.p").alias("p")))
        for h in settings.horizons
    ])
    picked = looked.withColumn("c", chosen).filter(F.col("c").isNotNull())
    return picked.select(
        "ticker", "yr", "datetime", "stockprice_current", "stockprice_last_yr",
        "stockprice_future_1yr",
        F.col("c.h").alias("price_yrs"),
        signed_cagr("stockprice_current", "c.p", "c.h").alias("stock_cagr"),
    )


def dcf_columns(settings: Settings = DEFAULT_SETTINGS):
    """raw_value, intrinsic_val, mrkt_cap and mrkt_intrinsic_ratio of a joined row.

    The ratio uses the unclamped value; ``raw_value`` keeps its own name so the
    clamp can never feed it.
    """
    raw = dcf_value("fcf", "fcf_cagr", "assets", settings=settings)
    cap = round_to_long(F.col("stockprice_current") * F.col("shares"))
    return raw, cap


def dcf_valuation(fg: DataFrame, pg: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """DCF value per company-year and its ratio to market capitalisation."""
    raw, cap = dcf_columns(settings)
    j = fg.join(pg, ["ticker", "yr"])
    return j.select(
        "ticker", "yr", raw.alias("raw_value"), cap.alias("mrkt_cap"),
    ).select(
        "ticker", "yr", "raw_value",
        clamp_value("raw_value", settings).alias("intrinsic_val"),
        "mrkt_cap",
        capped_ratio("mrkt_cap", "raw_value", settings).alias("mrkt_intrinsic_ratio"),
    )


def feature_table(fg: DataFrame, pg: DataFrame, stats: DataFrame,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per ticker and January present in both growth tables, 19 columns."""
    raw, cap = dcf_columns(settings)
    j = fg.join(pg, ["ticker", "yr"]).join(stats, ["ticker", "yr"], "left")
    valued = j.select("*", raw.alias("raw_value"), cap.alias("mrkt_cap"))
    return valued.select(
        F.to_date("datetime").alias("date"),
        "ticker",
        round_to_long("revenue").alias("revenue"),
        round_to_long("fcf").alias("fcf"),
        F.col("assets").cast("long").alias("assets"),
        "cagr_yrs", "revenue_cagr", "fcf_cagr", "assets_cagr",
        clamp_value("raw_value", settings).alias("intrinsic_val"),
        "mrkt_cap",
        capped_ratio("mrkt_cap", "raw_value", settings).alias("mrkt_intrinsic_ratio"),
        "stockprice_last_yr", "stockprice_current", "stock_cagr",
        "high_last_yr", "low_last_yr", "volume_last_yr",
        F.col(LABEL),
    )


def ordered_for_storage(features: DataFrame) -> DataFrame:
    """Rows ordered by date, then ticker, as stored."""
    return features.orderBy("date", "ticker")


def train_split(features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Feature rows dated on or before the training cut-off; NULLs kept."""
    return features.filter(F.col("date") <= F.lit(settings.train_through))


def holdout_split(features: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Feature rows of exactly the hold-out date."""
    return features.filter(F.col("date") == F.lit(settings.holdout_date))


def snapshot(features: DataFrame, as_of=None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return features.filter(F.col("date") == F.lit(as_of or settings.snapshot_date))


def valuation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per (ticker, date) in either feature table: insert, delete, update or same, and both valuations."""
    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("ticker", "date", F.struct(*FEATURE_COLUMNS).alias(name))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(F.col("old") == F.col("new"), "same").otherwise("update"))
    return packed(old, "old").join(packed(new, "new"), ["ticker", "date"], "full").select(
        "ticker", "date", change.alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("intrinsic_val", "mrkt_intrinsic_ratio") for side in ("old", "new")])
