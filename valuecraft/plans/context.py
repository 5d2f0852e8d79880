"""The batch chain over one landing folder, built lazily and once per job.

``Landing(spark, root)`` exposes each intermediate table as a DataFrame; within
one job the same DataFrame object is reused. Two small stages that several
branches of the feature plan read, the annual financials (tickers x years) and
the monthly bars (tickers x months), are checkpointed when first used, so the
frame documents and the quote files are parsed once per job, not once per
branch. Everything else runs only at an action.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.operators import features as feat
from valuecraft.operators import filings, prices
from valuecraft.sources import frames, landing, quotes
from valuecraft.sources.store import build_once, cut_lineage, landing_state, workspace


class Landing:
    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                 frame_filter=None):
        self.spark = spark
        self.root = root
        self.settings = settings
        # optional predicate on frame_files, e.g. copies fetched before a date
        self.frame_filter = frame_filter

    # landing tables -------------------------------------------------------
    @cached_property
    def directory(self) -> DataFrame:
        return landing.ticker_directory(self.spark, self.root)

    @cached_property
    def frame_files(self) -> DataFrame:
        df = landing.frame_files(self.spark, self.root)
        return df.filter(self.frame_filter) if self.frame_filter is not None else df

    @cached_property
    def quote_files(self) -> DataFrame:
        return landing.quote_files(self.spark, self.root)

    @cached_property
    def live_quotes(self) -> DataFrame:
        return landing.live_quotes(self.spark, self.root)

    # filings --------------------------------------------------------------
    @cached_property
    def copies(self) -> DataFrame:
        return frames.classify_copies(self.frame_files)

    @cached_property
    def facts(self) -> DataFrame:
        return frames.explode_facts(frames.latest_readable(self.copies))

    @cached_property
    def selected(self) -> DataFrame:
        copies = frames.classify_copies(filings.catalogue_frames(self.frame_files))
        return filings.select_concept_facts(frames.explode_facts(frames.latest_readable(copies)), self.settings)

    @cached_property
    def financials(self) -> DataFrame:
        return cut_lineage(filings.annual_financials(self.directory, self.selected, self.settings))

    # prices ---------------------------------------------------------------
    @cached_property
    def bars(self) -> DataFrame:
        return quotes.ingest_bars(self.quote_files)

    @cached_property
    def daily(self) -> DataFrame:
        return self._interval_bars("1d")

    def _interval_bars(self, interval: str) -> DataFrame:
        """Bars of one interval, read from its own files only."""
        return quotes.ingest_bars(self.quote_files.filter(F.col("path").startswith(f"quotes/{interval}/")))

    @cached_property
    def universe_prices(self) -> DataFrame:
        return prices.universe_prices(self.bars, self.financials)

    @cached_property
    def monthly(self) -> DataFrame:
        return cut_lineage(prices.universe_prices(self._interval_bars("1mo"), self.financials))

    @cached_property
    def latest_close(self) -> DataFrame:
        return prices.latest_close_asof(self.daily, self.settings.close_as_of)

    # features -------------------------------------------------------------
    @cached_property
    def cash_flow_assets(self) -> DataFrame:
        return feat.cash_flow_assets(self.financials, self.settings)

    @cached_property
    def fundamental_growth(self) -> DataFrame:
        return feat.fundamental_growth(self.cash_flow_assets, self.settings)

    @cached_property
    def january(self) -> DataFrame:
        return prices.january_open(self.monthly, self.settings)

    @cached_property
    def price_growth(self) -> DataFrame:
        return feat.price_growth(self.january, self.settings)

    @cached_property
    def prior_year_stats(self) -> DataFrame:
        return prices.prior_year_stats(self.monthly, self.settings)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, stored once for each state of the landing tables."""
        def build() -> DataFrame:
            schema = self.spark.createDataFrame([], feat.FEATURE_DDL).schema
            return feat.ordered_for_storage(feat.feature_table(
                self.fundamental_growth, self.price_growth, self.prior_year_stats, self.settings)).to(schema)
        return build_once(self.spark, self.stored_at("features"), build)

    def stored_at(self, name: str) -> str:
        """Where a result of the present landing tables and settings is kept."""
        state = landing_state(self.spark, self.root, ("ticker_directory", "frame_files", "quote_files"))
        settings = hashlib.sha1(f"{self.settings} {self.frame_filter}".encode()).hexdigest()[:8]
        return workspace(self.spark, self.root, name, f"{state}-{settings}")

    @cached_property
    def snapshot(self) -> DataFrame:
        return feat.snapshot(self.features, settings=self.settings)

    @cached_property
    def snapshot_shares(self) -> DataFrame:
        """Shares of the year before the snapshot, per ticker."""
        year = self.settings.snapshot_date.year - 1
        return self.financials.filter(F.col("cy") == year).select("ticker", "shares")
