"""Load exports back into stored tables that can be queried again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuecraft.plans import batch
from valuecraft.sources.csv_tables import parts, read_csv_table
from valuecraft.sources.published import PublishedTables
from valuecraft.sources.store import workspace

FINANCIALS = ("cy bigint, startdate date, enddate date, ticker string, cik bigint, entityname string, revenue double, "
              "netcash double, propertyexp double, shares double, cashasset double, investments double, securities double")
PRICES = "ticker string, datetime timestamp_ntz, open double, high double, low double, close double, volume double"


def load_exports(spark: SparkSession, exports: str, base: str) -> PublishedTables:
    """Loads the financials and price exports under ``exports`` into tables under ``base``.

    They become ``financials`` and one table for each interval, such as ``prices_1mo``.
    All are replaced together, and an interval without files has no table.
    """
    tables = PublishedTables(spark, base)
    loaded = {"financials": tables.write("financials", read_csv_table(spark, f"{exports}/financials", FINANCIALS))}
    for interval, path in parts(spark, f"{exports}/prices", "interval").items():
        loaded[f"prices_{interval}"] = tables.write(f"prices_{interval}", read_csv_table(spark, path, PRICES))
    tables.publish(loaded, {})
    return tables


def load_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """Exports financials and prices as CSV, loads the files again and returns the loaded financials."""
    batch.financials_csv_export(spark, root)
    batch.prices_csv_export(spark, root)
    return load_exports(spark, workspace(spark, root, "export"), workspace(spark, root, "loaded")).table("financials")
