"""Why companies are missing from the annual financials, and which tags could bring them in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings, catalogue_tags
from valuecraft.operators.filings import complete_filing, reconcile_concepts

PERIOD = r"^CY(\d{4})(Q[1-4]I)?$"
#: Each metric with the unit and the kinds of period (yearly, at a quarter's end) that can supply it.
SOURCES = {"revenue": ("USD", [True]), "propertyexp": ("USD", [True]),
           "shares": ("shares", [True, False]), "liquid_assets": ("USD", [False])}


def dated_facts(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Facts of a calendar year or one of its quarter ends, with ``cy`` and whether they are ``yearly``."""
    return facts.filter(F.col("ccp").rlike(PERIOD)).withColumns({
        "cy": F.regexp_extract("ccp", PERIOD, 1).cast("long"), "yearly": F.regexp_extract("ccp", PERIOD, 2) == ""}).filter(
        F.col("cy").between(settings.first_year, settings.last_year))


def rejected_filings(directory: DataFrame, selected: DataFrame, facts: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every directory row and year with facts of any tag that fails the completeness gate.

    Each row says which metrics are zero. Rows that share a company or a ticker are judged
    one by one, and ``entityname`` is the directory's title as written.
    """
    reporting = dated_facts(facts, settings).select("cik", "cy").distinct()
    failed = reconcile_concepts(directory, selected, settings).filter(~complete_filing())
    no_assets = (F.col("cashasset") == 0) & (F.col("investments") == 0) & (F.col("securities") == 0)
    return failed.join(reporting, ["cik", "cy"], "left_semi").select(
        "rank", "ticker", "cik", F.col("title").alias("entityname"), "cy",
        *[(F.col(m) == 0).alias(f"lacks_{m}") for m in ("revenue", "propertyexp", "shares")],
        no_assets.alias("lacks_liquid_assets"))


def candidate_tags(rejected: DataFrame, facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tags outside the catalogue that report a metric which a rejected company lacks.

    A gap is a company, year and metric. ``fills`` counts a tag's gaps, each once, and
    ``completes`` those where nothing else is missing, so the tag alone would let the
    company-year pass.
    """
    lacking = F.filter(F.array(*[F.when(F.col(f"lacks_{m}"), m) for m in SOURCES]), lambda m: m.isNotNull())
    gaps = (rejected.select("cik", "cy", lacking.alias("lacking")).distinct()
            .select("cik", "cy", F.explode("lacking").alias("metric"), (F.size("lacking") == 1).alias("only")))
    supplies = F.filter(F.array(*[F.when((F.col("uom") == unit) & F.col("yearly").isin(periods), m)
                                  for m, (unit, periods) in SOURCES.items()]), lambda m: m.isNotNull())
    found = (dated_facts(facts, settings).filter((F.col("val") != 0) & ~F.col("tag").isin(catalogue_tags()))
             .select("cik", "cy", "tag", F.explode(supplies).alias("metric")).distinct())
    return found.join(gaps, ["cik", "cy", "metric"]).groupBy("metric", "tag").agg(
        F.count("*").alias("fills"), F.count_if("only").alias("completes"))
