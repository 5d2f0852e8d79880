"""Settings and the concept catalogue.

Every fixed number of the valuation method lives in one frozen ``Settings``
object, so a caller can change a rate or a date without touching the jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The accounting concept catalogue: (tag, metric, period kind, unit).
# Annual tags are read from frames with ccp 'CY<year>'; quarterly tags from the
# quarter-end instant frames 'CY<year>Q<n>I'. Share tags are in shares, all
# others in USD. Synonymous tags share a metric, which takes the largest of them.
CATALOGUE: tuple[tuple[str, str, str, str], ...] = (
    ("Revenues", "revenue", "annual", "USD"),
    ("RevenueFromContractWithCustomerExcludingAssessedTax", "revenue", "annual", "USD"),
    ("SalesRevenueNet", "revenue", "annual", "USD"),
    ("RevenuesNetOfInterestExpense", "revenue", "annual", "USD"),
    ("RegulatedAndUnregulatedOperatingRevenue", "revenue", "annual", "USD"),
    ("NetCashProvidedByUsedInOperatingActivities", "netcash", "annual", "USD"),
    ("NetCashProvidedByUsedInOperatingActivitiesContinuingOperations", "netcash", "annual", "USD"),
    ("PaymentsToAcquirePropertyPlantAndEquipment", "propertyexp", "annual", "USD"),
    ("PaymentsToAcquireProductiveAssets", "propertyexp", "annual", "USD"),
    ("WeightedAverageNumberOfSharesOutstandingBasic", "shares", "annual", "shares"),
    ("WeightedAverageNumberOfDilutedSharesOutstanding", "shares", "annual", "shares"),
    ("CommonStockSharesOutstanding", "shares", "quarterly", "shares"),
    ("CashAndCashEquivalentsAtCarryingValue", "cashasset", "quarterly", "USD"),
    ("CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents", "cashasset", "quarterly", "USD"),
    ("AvailableForSaleSecuritiesCurrent", "investments", "quarterly", "USD"),
    ("InvestmentsAndCash", "investments", "quarterly", "USD"),
    ("ShortTermInvestments", "investments", "quarterly", "USD"),
    ("Investments", "investments", "quarterly", "USD"),
    ("MarketableSecuritiesCurrent", "securities", "quarterly", "USD"),
    ("MarketableSecurities", "securities", "quarterly", "USD"),
)

# The seven reconciled metrics, in the column order of the financials table.
METRICS: tuple[str, ...] = (
    "revenue", "netcash", "propertyexp", "shares", "cashasset", "investments", "securities",
)

# The operating-cash-flow tag whose first entry dates a company-year.
FISCAL_DATE_TAG = "NetCashProvidedByUsedInOperatingActivities"

# Capital spending is sometimes signed; its tags are compared by magnitude.
ABSOLUTE_METRICS = frozenset({"propertyexp"})

# Symbols priced to 8 decimals instead of 2: the upper-cased symbol holds one of these.
HIGH_PRECISION_MARKERS: tuple[str, ...] = ("BTC", "ETH", "USD")


def catalogue_tags(kind: str | None = None) -> list[str]:
    return [t for t, _, k, _ in CATALOGUE if kind is None or k == kind]


def metric_tags(metric: str) -> list[str]:
    return [t for t, m, _, _ in CATALOGUE if m == metric]


@dataclass(frozen=True)
class Settings:
    """Parameters of the valuation method and its reports."""

    # DCF: discount rate, projected years, terminal multiple of the last year's flow.
    discount_rate: float = 0.15
    dcf_years: int = 10
    terminal_multiple: float = 10.0
    # Growth horizons in years, longest first; the first with a valid base wins.
    horizons: tuple[int, ...] = (10, 7, 5, 3)
    # Calendar years of filings that are reconciled and used.
    first_year: int = 2008
    last_year: int = 2023
    # January prices used as the share price of a year (inclusive bounds).
    price_start: dt.date = dt.date(2009, 1, 1)
    price_end: dt.date = dt.date(2024, 1, 1)
    # Prior-year bar statistics cover monthly bars in this inclusive range.
    stats_start: dt.date = dt.date(2009, 1, 1)
    stats_end: dt.date = dt.date(2023, 12, 1)
    # Clamp of the stored DCF value and cap of the market-to-value ratio.
    value_cap: float = 1e13
    ratio_cap: float = 10.0
    # Model data: training rows up to this date, hold-out rows on this date.
    train_through: dt.date = dt.date(2022, 1, 1)
    holdout_date: dt.date = dt.date(2023, 1, 1)
    # Snapshot used by rankings, screens and the live reports.
    snapshot_date: dt.date = dt.date(2024, 1, 1)
    # Daily closes strictly before this date price the snapshot.
    close_as_of: dt.date = dt.date(2024, 1, 16)
    # A company screens as undervalued when its ratio lies in [screen_low, margin].
    margin: float = 0.7
    screen_low: float = 0.0
    # Directory cut used by the universe choice.
    universe_size: int = 1000
    # Time zone of the trading calendar.
    market_tz: str = "America/New_York"
    # Landing copies fetched before this instant form the first ingestion batch.
    batch_split: dt.datetime = dt.datetime(2024, 3, 1)
    # Walk-forward backtest years.
    backtest_years: tuple[int, ...] = tuple(range(2016, 2024))
    # Sensitivity grid.
    grid_rates: tuple[float, ...] = (0.08, 0.10, 0.12, 0.15)
    grid_shifts: tuple[float, ...] = (-0.05, 0.0, 0.05)
    # Root search ranges for implied growth and implied discount rate.
    growth_range: tuple[float, float] = (-0.99, 1.0)
    rate_range: tuple[float, float] = (0.0, 2.0)
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))


DEFAULT_SETTINGS = Settings()
