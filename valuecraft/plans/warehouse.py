"""The warehouse: facts, financials, prices, features, splits and a model, kept up to date.

One function, :meth:`Warehouse.update`, serves the first build and every later refresh.
It compares the landed files with those of the last run and does only the work that
their differences ask for:

- landed frame copies that are new are parsed and added to the log of facts
- companies with an entry on a changed page are valued anew, for all their years, since
  growth looks back over many of them; all others keep their rows
- changed quote files, another directory or other settings rebuild what follows from them
- the model is trained anew only if the training rows have changed

All tables of a run are published together. A run that stops half-way publishes nothing,
and the next one starts from the same state.
"""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.operators import features as feat
from valuecraft.operators import filings, model as mdl, prices, screens, signals
from valuecraft.plans.incremental import FactStore
from valuecraft.sources import frames, landing, quotes
from valuecraft.sources.published import PublishedTables
from valuecraft.sources.store import cut_lineage, landing_state, workspace

PARTITIONS = {"financials": ["cy"], "bars": ["interval"]}


class Warehouse:
    """Stored tables and a model derived from the landing folder ``root``, kept under ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str, settings: Settings = DEFAULT_SETTINGS):
        self.spark = spark
        self.root = root
        self.base = base
        self.settings = settings
        self.published = PublishedTables(spark, base)

    def table(self, name: str) -> DataFrame:
        """A table as last published: ``facts``, ``financials``, ``bars``, ``prices_monthly``,
        ``prices_daily``, ``features``, ``train_data``, ``test_data``, ``changes``,
        ``quarantine_frames`` or ``quarantine_quote_lines``."""
        if name == "facts":
            notes = self.published.current()["notes"]
            return FactStore(self.spark, notes["fact_log"]).current(notes["batches"])
        return self.published.table(name)

    def model(self):
        return mdl.load_model(self.published.current()["notes"]["model"])

    def update(self, copies: Column | None = None) -> Warehouse:
        """Brings all tables up to date with the landed files; ``copies`` may restrict the frame copies."""
        inputs = {t: landing_state(self.spark, self.root, (t,)) for t in ("frame_files", "ticker_directory", "quote_files")}
        inputs |= {"copies": str(copies), "settings": hashlib.sha1(str(self.settings).encode()).hexdigest()}
        last = self.published.current()
        tables, notes = dict(last["tables"]), dict(last["notes"])
        before = notes.get("inputs", {})
        if before == inputs:
            return self

        landed = landing.frame_files(self.spark, self.root)
        log, batches = self._take_in(landed if copies is None else landed.filter(copies), notes)
        tables["quarantine_frames"] = self.published.write("quarantine_frames", frames.unreadable_copies(log.processed()))
        if before.get("quote_files") != inputs["quote_files"]:
            lines = landing.quote_files(self.spark, self.root)
            tables["quarantine_quote_lines"] = self.published.write("quarantine_quote_lines", quotes.bad_date_lines(lines))
            tables["bars"] = self.published.write("bars", quotes.ingest_bars(lines), PARTITIONS["bars"])

        directory, bars = landing.ticker_directory(self.spark, self.root), self.published.read(tables["bars"])
        same_rest = all(before.get(k) == inputs[k] for k in ("ticker_directory", "quote_files", "settings"))
        if same_rest and notes.get("fact_log") == log.base:
            changed = self._companies_on(log, sorted(set(batches) - set(notes["batches"])))
            touched = cut_lineage(directory.join(changed, "cik", "left_semi").select("ticker").distinct())
            part = directory.join(touched, "ticker", "left_semi")
            facts = log.current(batches).join(part.select("cik").distinct(), "cik", "left_semi")
            new = self._derive(part, facts, bars.join(touched, "ticker", "left_semi"))
            for name, rows in new.items():
                old = self.published.read(tables[name])
                new[name] = old.join(touched, "ticker", "left_anti").select(*old.columns).unionByName(rows)
        else:
            new = self._derive(directory, log.current(batches), bars)
        new["features"] = feat.ordered_for_storage(new["features"])
        for name, rows in new.items():
            tables[name] = self.published.write(name, rows, PARTITIONS.get(name))

        features = self.published.read(tables["features"])
        for name, split in (("train_data", feat.train_split), ("test_data", feat.holdout_split)):
            tables[name] = self.published.write(name, feat.ordered_for_storage(split(features, self.settings)))
        if "features" in last["tables"]:
            tables["changes"] = self.published.write(
                "changes", feat.valuation_changes(self.published.read(last["tables"]["features"]), features))
        train = self.published.read(tables["train_data"])
        digest = str(train.agg(F.count("*"), F.sum(F.xxhash64(*train.columns).cast("decimal(38,0)"))).first())
        if notes.get("train_data") != digest or before.get("settings") != inputs["settings"]:
            notes["model"] = os.path.join(self.base, "model", f"version-{time.time_ns()}")
            mdl.save_model(mdl.train_price_model(train, self.settings), notes["model"])
        self.published.publish(tables, notes | {
            "inputs": inputs, "fact_log": log.base, "batches": batches, "train_data": digest})
        return self

    def _take_in(self, landed: DataFrame, notes: dict) -> tuple[FactStore, list[str]]:
        """The log of facts with all landed copies, and its batches. A log with copies that
        are no longer landed is given up for a new one."""
        log = FactStore(self.spark, notes.get("fact_log") or os.path.join(self.base, "fact-log", "first"))
        gone = log.processed().join(landed.select("path", "fetched_at"), ["path", "fetched_at"], "left_anti")
        if not gone.isEmpty():
            log = FactStore(self.spark, os.path.join(self.base, "fact-log", f"version-{time.time_ns()}"))
        log.ingest(landed, "landing")
        return log, sorted(r["batch"] for r in log.processed().select("batch").distinct().collect())

    def _companies_on(self, log: FactStore, batches: list[str]) -> DataFrame:
        """Companies with an entry, old or new, on a page that these batches brought."""
        pages = log.processed().filter(F.col("readable") & F.col("batch").isin(batches)).select("path").distinct()
        return log.stored().join(pages, "path", "left_semi").select("cik").distinct()

    def _derive(self, directory: DataFrame, facts: DataFrame, bars: DataFrame) -> dict[str, DataFrame]:
        """All tables that follow from facts and bars, for the companies of ``directory``."""
        s = self.settings
        financials = cut_lineage(filings.annual_financials(directory, filings.select_concept_facts(facts, s), s))
        kept = prices.universe_prices(bars, financials)
        monthly = cut_lineage(kept.filter(F.col("interval") == "1mo"))
        growth = feat.fundamental_growth(feat.cash_flow_assets(financials, s), s)
        january = feat.price_growth(prices.january_open(monthly, s), s)
        schema = self.spark.createDataFrame([], feat.FEATURE_DDL).schema
        return {"financials": financials, "prices_monthly": monthly, "prices_daily": kept.filter(F.col("interval") == "1d"),
                "features": feat.feature_table(growth, january, prices.prior_year_stats(monthly, s), s).to(schema)}

    def answers(self) -> DataFrame:
        """Ranking, screen and report of every ticker from the stored tables and model alone.

        ``position`` and ``screen_position`` are the places among all ranked and all
        undervalued tickers, NULL for a ticker that is not listed there. A ranked ticker
        without a recent close has no price and no valuation.
        """
        features, s = self.table("features"), self.settings
        model = self.model()
        year = s.snapshot_date.year - 1
        shares = self.table("financials").filter(F.col("cy") == year).select("ticker", "shares")
        closes = prices.latest_close_asof(self.table("bars").filter(F.col("interval") == "1d"), s.close_as_of)
        report = signals.ticker_report(closes, feat.snapshot(features, settings=s), shares,
                                       lambda rows: mdl.predict(model, rows), s)
        ranked = screens.ranked_tickers(features, settings=s).select("ticker", "position")
        screened = screens.undervalued_screen(features, settings=s).select("ticker", F.col("position").alias("screen_position"))
        absent = {"current_stock_price": "", "predicted_stock_price": "0.00", "market_cap": "0.00M",
                  "intrinsic_value": "0.00M", "recommendation": "Don't Buy"}
        return ranked.join(screened, "ticker", "left").join(report, "ticker", "full").select(
            "ticker", "position", "screen_position", *[F.coalesce(c, F.lit(v)).alias(c) for c, v in absent.items()])


def _warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, workspace(spark, root, "warehouse")).update()


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse of ``root``, built or brought up to date; returns the stored features."""
    return _warehouse(spark, root).table("features")


def answer_from_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's place in ranking and screen and its report, from the stored warehouse."""
    return _warehouse(spark, root).answers()


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """A warehouse of the copies landed before the split date, refreshed with the later ones;
    returns how the valuation of every company and date changed.

    It is kept apart from the main warehouse, one for each state of the landed files.
    """
    state = landing_state(spark, root, ("frame_files", "ticker_directory", "quote_files"))
    warehouse = Warehouse(spark, root, workspace(spark, root, "refreshed", state))
    if "changes" not in warehouse.published.current()["tables"]:
        warehouse.update(F.col("fetched_at") < F.lit(DEFAULT_SETTINGS.batch_split).cast("timestamp"))
    return warehouse.update().table("changes")
