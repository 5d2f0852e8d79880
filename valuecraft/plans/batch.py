"""Batch jobs over a landing folder: one function per published query.

Each function takes ``(spark, root)``, where ``root`` holds the landing tables,
and returns a DataFrame. Jobs whose purpose is to store a table write it under
the shared workspace (see :mod:`valuecraft.sources.store`), replacing earlier
content, and return the stored table read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.functions.numeric import with_plain_number_text
from valuecraft.operators import features as feat
from valuecraft.operators import coverage, filings, model as mdl, prices, quote_stats, screens, signals
from valuecraft.plans.context import Landing
from valuecraft.sources import frames, quotes
from valuecraft.sources.store import cut_lineage, exists, replace_table, workspace, write_and_read


def _ctx(spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> Landing:
    return Landing(spark, root, settings)


# ---------------------------------------------------------------- filings
def ingest_fact_frames(spark: SparkSession, root: str) -> DataFrame:
    """Landed frame files -> facts of the latest readable copy of each path.

    Writes the facts table and a quarantine of unreadable copies; a rerun over
    the same landing rewrites identical content.
    """
    L = _ctx(spark, root)
    copies = write_and_read(spark, L.copies, workspace(spark, root, "parsed_frames"))  # parsed once for both
    replace_table(frames.unreadable_copies(copies), workspace(spark, root, "quarantine", "frames"))
    facts = frames.explode_facts(frames.latest_readable(copies))
    return write_and_read(spark, facts.select(*frames.FACT_COLUMNS), workspace(spark, root, "facts"))


def unreadable_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every landed frame copy that cannot be read, with the reason and recovery state."""
    return frames.unreadable_copies(_ctx(spark, root).copies)


def select_concept_facts(spark: SparkSession, root: str) -> DataFrame:
    """Facts of the twenty catalogue tags in their own unit and period kind, 2008-2023."""
    return _ctx(spark, root).selected


def lookup_first_fact(spark: SparkSession, root: str) -> DataFrame:
    """Each directory row x catalogue frame: the company's first value, or 0."""
    L = _ctx(spark, root)
    return filings.lookup_first_fact(L.directory, L.selected, L.settings)


def latest_positive_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Each quarterly tag reduced to a yearly value: latest positive quarter, else Q1."""
    L = _ctx(spark, root)
    return filings.latest_positive_quarter(L.directory, L.selected, L.settings)


def fiscal_period_dates(spark: SparkSession, root: str) -> DataFrame:
    """Company-year fiscal dates from the first primary operating-cash-flow entry."""
    L = _ctx(spark, root)
    return filings.fiscal_period_dates(L.directory, L.selected, L.settings)


def reconcile_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Seven yearly metrics per directory row, before the completeness gate."""
    L = _ctx(spark, root)
    return filings.reconcile_concepts(L.directory, L.selected, L.settings).select(
        "rank", "ticker", "cik", "cy", "revenue", "netcash", "propertyexp", "shares",
        "cashasset", "investments", "securities")


def annual_financials(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled, complete annual financials, stored partitioned by year."""
    L = _ctx(spark, root)
    return write_and_read(spark, L.financials, workspace(spark, root, "financials"), ["cy"])


def top_n_universe(spark: SparkSession, root: str) -> DataFrame:
    """The first n directory companies by rank."""
    return filings.top_n_universe(_ctx(spark, root).directory, DEFAULT_SETTINGS.universe_size)


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers passing the completeness gate in any year, with their span of years."""
    return filings.distinct_tickers(_ctx(spark, root).financials)


def tag_usage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue tag and year: reporting companies, entries and metric wins."""
    L = _ctx(spark, root)
    return filings.tag_usage_by_year(L.directory, L.selected, L.settings)


def restated_facts(spark: SparkSession, root: str) -> DataFrame:
    """Company values changed between the first and latest readable copy of a page."""
    L = _ctx(spark, root)
    return filings.restated_facts(frames.first_value_per_company(L.frame_files), L.copies)


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per year: directory tickers, those reporting, complete, and featured."""
    L = _ctx(spark, root)
    s = L.settings
    years = F.explode(F.array(*[F.lit(y).cast("long") for y in s.years])).alias("cy")
    grid = L.directory.select("ticker", "cik").distinct().select("ticker", "cik", years)
    reporting = L.selected.select("cik", "cy").distinct().withColumn("r", F.lit(1))
    complete = L.financials.select("ticker", "cy").distinct().withColumn("c", F.lit(1))
    january_first = (F.month("date") == 1) & (F.dayofmonth("date") == 1)
    featured = L.features.filter(january_first).select("ticker", (F.year("date") - 1).cast("long").alias("cy")).distinct() \
        .withColumn("f", F.lit(1))
    j = (grid.join(reporting, ["cik", "cy"], "left").join(complete, ["ticker", "cy"], "left")
         .join(featured, ["ticker", "cy"], "left"))
    per_ticker = j.groupBy("cy", "ticker").agg(F.max("r").alias("r"), F.max("c").alias("c"), F.max("f").alias("f"))
    out = per_ticker.groupBy("cy").agg(
        F.count(F.lit(1)).alias("directory_tickers"),
        F.count("r").alias("reporting"),
        F.count("c").alias("complete"),
        F.count("f").alias("featured"),
    )
    return out.withColumn("coverage", F.round(F.col("complete") / F.col("directory_tickers"), 4))


def _rejected(L: Landing) -> tuple[DataFrame, DataFrame]:
    """The rejected company-years, and the facts they were judged by, parsed once for both."""
    facts = cut_lineage(L.facts.select("path", "tag", "uom", "ccp", "page", "pos", "cik", "start_date", "end_date", "val"))
    selected = filings.select_concept_facts(facts, L.settings)
    return coverage.rejected_filings(L.directory, selected, facts, L.settings), facts


def rejected_filings(spark: SparkSession, root: str) -> DataFrame:
    """Company-years that report facts but are missing from the annual financials, with what they lack."""
    return _rejected(_ctx(spark, root))[0]


def candidate_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags outside the catalogue that could supply what rejected companies lack."""
    L = _ctx(spark, root)
    return coverage.candidate_tags(*_rejected(L), L.settings)


# ---------------------------------------------------------------- prices
def ingest_quote_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed quote lines -> typed bars, stored partitioned by interval.

    Lines with an invalid date are written to a quarantine table.
    """
    L = _ctx(spark, root)
    replace_table(quotes.bad_date_lines(L.quote_files), workspace(spark, root, "quarantine", "quote_lines"))
    return write_and_read(spark, L.bars, workspace(spark, root, "bars"), ["interval"])


def quote_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed quote file: bars and the defects ingestion repairs or drops."""
    return quotes.audit_files(_ctx(spark, root).quote_files)


def universe_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and daily bars of tickers with a complete filing, one table per interval."""
    L = _ctx(spark, root)
    out = workspace(spark, root, "prices")
    return write_and_read(spark, L.universe_prices, out, ["interval"])


def price_date_range(spark: SparkSession, root: str, start: str = "2015", end: str = "2023-06") -> DataFrame:
    """Universe prices inside a window given by partial date-time bounds."""
    return prices.price_date_range(_ctx(spark, root).universe_prices, start, end)


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars aggregated to weekly (Monday) and monthly (1st) bars."""
    return prices.resample_bars(_ctx(spark, root).daily, ("1wk", "1mo"))


def latest_close_asof(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the last daily close strictly before the as-of date."""
    return _ctx(spark, root).latest_close


def missing_monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Months without a monthly bar between each ticker's first and last bar."""
    L = _ctx(spark, root)
    return prices.missing_monthly_bars(L.bars.filter(F.col("interval") == "1mo"))


def prices_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Bars rendered as export lines, written as a CSV folder per interval."""
    L = _ctx(spark, root)
    lines = prices.prices_export_lines(L.bars)
    path = workspace(spark, root, "export", "prices")
    replace_table(lines, path, ["interval"], fmt="csv", header=True)
    back = spark.read.option("header", True).schema(
        "ticker string, datetime string, open string, high string, low string, close string, "
        "volume string, interval string").csv(path)
    return back.select("interval", "ticker", "datetime", "open", "high", "low", "close", "volume")


def financials_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Annual financials as export text, written as a CSV folder with headers."""
    L = _ctx(spark, root)
    numbers = ["revenue", "netcash", "propertyexp", "shares", "cashasset", "investments", "securities"]
    f = with_plain_number_text(L.financials, numbers)
    cols = []
    for c in filings.FINANCIALS_COLUMNS:
        if c in ("startdate", "enddate"):
            cols.append(F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("")).alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c))
    text = f.select(*cols)
    path = workspace(spark, root, "export", "financials")
    # quotes inside a name are doubled, and spaces around it are kept
    form = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    replace_table(text, path, fmt="csv", emptyValue="", nullValue="", **form)
    schema = ", ".join(f"{c} string" for c in filings.FINANCIALS_COLUMNS)
    back = spark.read.options(multiLine=True, **form).schema(schema).csv(path)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in filings.FINANCIALS_COLUMNS])


# ---------------------------------------------------------------- features
def cash_flow_assets(spark: SparkSession, root: str) -> DataFrame:
    """Eligible years with free cash flow and liquid assets, dated to the next year."""
    return _ctx(spark, root).cash_flow_assets


def january_open(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's January opening price as that year's share price."""
    return _ctx(spark, root).january


def fundamental_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of revenue, free cash flow and assets over the longest valid horizon."""
    return _ctx(spark, root).fundamental_growth


def price_growth(spark: SparkSession, root: str) -> DataFrame:
    """Share-price growth over the longest horizon, with prices a year before and after."""
    return _ctx(spark, root).price_growth


def prior_year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Previous calendar year's high, low and volume per ticker and year."""
    return _ctx(spark, root).prior_year_stats


def dcf_valuation(spark: SparkSession, root: str) -> DataFrame:
    """DCF value per company-year and its ratio to market capitalisation."""
    L = _ctx(spark, root)
    return feat.dcf_valuation(L.fundamental_growth, L.price_growth, L.settings)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 19-column feature table, stored ordered by date then ticker."""
    return _ctx(spark, root).features


def train_split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows (dated on or before the cut-off), stored as train_data."""
    L = _ctx(spark, root)
    return write_and_read(spark, feat.ordered_for_storage(feat.train_split(L.features, L.settings)),
                          workspace(spark, root, "train_data"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out rows (exactly the hold-out date), stored as test_data."""
    L = _ctx(spark, root)
    return write_and_read(spark, feat.ordered_for_storage(feat.holdout_split(L.features, L.settings)),
                          workspace(spark, root, "test_data"))


# ---------------------------------------------------------------- model
def fit_and_save_model(spark: SparkSession, root: str, L: Landing | None = None):
    """The price model and the stored features of ``root``.

    The model is trained and saved once for each state of the landing tables; later
    calls load it. Pass the job's ``Landing`` so the stages it already built are reused.
    """
    L = L or _ctx(spark, root)
    features, path = L.features, L.stored_at("model")
    if not exists(spark, os.path.join(path, "metadata", "_SUCCESS")):
        mdl.save_model(mdl.train_price_model(feat.train_split(features, L.settings)), path)
    return mdl.load_model(path), features


def train_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the price model; return its predictions for the hold-out rows."""
    model, features = fit_and_save_model(spark, root)
    hold = feat.holdout_split(features)
    return mdl.predict(model, hold).select(
        "ticker", "date", "stockprice_future_1yr",
        F.col(mdl.PREDICTION).alias("predicted"))


def predict_price(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows without the label, scored by the trained model."""
    model, features = fit_and_save_model(spark, root)
    snap = feat.snapshot(features).drop(mdl.LABEL)
    return mdl.predict(model, snap)


def model_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Model RMSE and MAE on the hold-out year, next to a no-change forecast."""
    model, features = fit_and_save_model(spark, root)
    hold = feat.holdout_split(features)
    return mdl.price_rmse(model.transform(hold)).select(
        F.col("rows").cast("long").alias("rows"), "rmse", "mae", "naive_rmse")


def _yearly_models(features: DataFrame):
    """The rows of each backtest year and the model trained on all earlier ones.

    The loop is over the handful of backtest years; every fit inside it is a
    distributed Spark job on rows dated strictly before that year.
    """
    past = mdl.WalkForward(features)
    for year in DEFAULT_SETTINGS.backtest_years:
        day = dt.date(year, 1, 1)
        if past.dates and past.dates[0] < day:
            yield features.filter(F.col("date") == F.lit(day)), past.model(day)


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Retrain year by year and forecast each following January out of sample."""
    forecasts = spark.createDataFrame([], "ticker string, date date, stockprice_future_1yr double, predicted double")
    for target, model in _yearly_models(_ctx(spark, root).features):
        forecasts = forecasts.unionByName(mdl.predict(model, target).select(
            "ticker", "date", mdl.LABEL, F.col(mdl.PREDICTION).alias("predicted")))
    return forecasts


def price_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Which inputs move each year's forecasts most, by exchanging their values among companies."""
    shifts = spark.createDataFrame([], "date date, feature string, mean_shift double")
    inputs = [c for c in feat.FEATURE_COLUMNS if c != feat.LABEL]
    for target, model in _yearly_models(_ctx(spark, root).features):
        shifts = shifts.unionByName(mdl.input_shifts(model, target, inputs))
    largest = Window.partitionBy("date").orderBy(F.desc("mean_shift"), "feature")  # one row per input
    return shifts.withColumn("position", F.row_number().over(largest).cast("long"))


# ---------------------------------------------------------------- screens
def ranked_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot tickers by market capitalisation, largest first."""
    return screens.ranked_tickers(_ctx(spark, root).features)


def undervalued_screen(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot tickers at no more than 70% of their DCF value, largest first."""
    return screens.undervalued_screen(_ctx(spark, root).features)


def snapshot_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot feature rows of the directory tickers with an even rank, without the label."""
    L = _ctx(spark, root)
    wanted = L.directory.filter(F.col("rank") % 2 == 0).select("ticker")
    return screens.snapshot_lookup(L.features, wanted).select(
        *[c for c in feat.FEATURE_COLUMNS if c != feat.LABEL])


def screen_history(spark: SparkSession, root: str) -> DataFrame:
    """The undervalued screen on every feature date."""
    return screens.screen_history(_ctx(spark, root).features)


def screen_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per feature date, how many companies entered, left or stayed in the screen."""
    return screens.screen_turnover(_ctx(spark, root).features)


def dcf_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's DCF value, market cap and their ratio on every feature date."""
    return _ctx(spark, root).features.select("ticker", "date", "intrinsic_val", "mrkt_cap", "mrkt_intrinsic_ratio")


def ranking_history(spark: SparkSession, root: str) -> DataFrame:
    """Market-cap ranking and share of total on every feature date."""
    return screens.ranking_history(_ctx(spark, root).features)


def forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """One-year forward return per feature row, with the screen flag."""
    return screens.forward_returns(_ctx(spark, root).features)


def screen_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Average forward return of screened companies against all, per date."""
    return screens.screen_backtest(screens.forward_returns(_ctx(spark, root).features))


def ratio_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each ratio's percentile rank among the companies of its date."""
    return screens.ratio_percentile_rank(_ctx(spark, root).features)


def approx_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ratio quartiles and 90th percentile per feature date."""
    return screens.approx_ratio_quantiles(_ctx(spark, root).features)


def dcf_sensitivity_grid(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot DCF values across discount rates and growth shifts."""
    return screens.dcf_sensitivity_grid(_ctx(spark, root).snapshot)


def implied_growth(spark: SparkSession, root: str) -> DataFrame:
    """Cash-flow growth at which each snapshot DCF value equals market cap."""
    return screens.implied_growth_table(_ctx(spark, root).snapshot)


def implied_discount_rate(spark: SparkSession, root: str) -> DataFrame:
    """Discount rate at which each snapshot DCF value equals market cap."""
    return screens.implied_rate_table(_ctx(spark, root).snapshot)


# ---------------------------------------------------------------- signals
def reprice_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows repriced from the last daily close before the as-of date."""
    L = _ctx(spark, root)
    return signals.reprice_snapshot(L.snapshot, L.snapshot_shares, L.latest_close, L.settings)


def buy_signal(spark: SparkSession, root: str) -> DataFrame:
    """Buy!/Don't Buy per snapshot ticker with a price-growth stand-in forecast."""
    L = _ctx(spark, root)
    rep = signals.reprice_snapshot(L.snapshot, L.snapshot_shares, L.latest_close, L.settings)
    return signals.buy_signal(rep, L.settings)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """The display report per snapshot ticker."""
    L = _ctx(spark, root)
    rep = signals.reprice_snapshot(L.snapshot, L.snapshot_shares, L.latest_close, L.settings)
    return signals.format_report(rep, signals.buy_signal(rep, L.settings), L.settings)


def ticker_report(spark: SparkSession, root: str) -> DataFrame:
    """The report for every priced ticker, forecast by the trained model."""
    L = _ctx(spark, root)
    model, features = fit_and_save_model(spark, root, L=L)
    snap = feat.snapshot(features)
    return signals.ticker_report(L.latest_close, snap, L.snapshot_shares,
                                 lambda df: mdl.predict(model, df), L.settings)


# ---------------------------------------------------------------- quote feed (batch)
def late_quote_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lateness of the quote feed per symbol and trading date."""
    return quote_stats.late_quote_report(_ctx(spark, root).live_quotes)


def approx_distinct_quote_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct traded symbols per trading date."""
    return quote_stats.approx_distinct_symbols(_ctx(spark, root).live_quotes)


def approx_top_quoted_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most quoted symbols."""
    return quote_stats.top_quoted_symbols(_ctx(spark, root).live_quotes, 20)


def approx_trade_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile trade price per symbol and day."""
    return quote_stats.trade_price_percentiles(_ctx(spark, root).live_quotes)
