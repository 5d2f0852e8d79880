"""valuecraft: company valuation from filings and share prices, on Spark.

The library turns landed filing frames, a ticker directory and quote files into
annual financials, growth rates, discounted-cash-flow values, a feature table, a
price model and buy signals for every ticker at once, in batch or from a stream
of trade quotes.

Layout:

* ``sources``   readers for the landing tables and the stores this library writes
* ``functions`` Column-level formulas (growth rate, DCF value, rounding, text)
* ``operators`` DataFrame -> DataFrame jobs (filings, prices, features, screens,
  signals, model, quote statistics)
* ``plans``     end-to-end jobs over a landing folder, one per published query
* ``streaming`` Structured Streaming jobs over the live quote feed
"""

from valuecraft.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
