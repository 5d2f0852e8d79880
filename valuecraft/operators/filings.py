"""Filings: catalogue facts to reconciled annual financials.

The flow is facts -> catalogue facts -> company-year tag values -> seven
metrics -> completeness gate -> financials. Company-level work is keyed by
``cik`` and joined to the directory last, so a company listed under two tickers
is computed once and both tickers get its values.

Directory grids (every directory row x every year, or x every frame) are built
by exploding a literal list derived from the settings, never by a cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.config import (
    ABSOLUTE_METRICS, CATALOGUE, DEFAULT_SETTINGS, FISCAL_DATE_TAG, METRICS, Settings,
    catalogue_tags, metric_tags,
)

ANNUAL_CCP = r"^CY(\d{4})$"
QUARTER_CCP = r"^CY(\d{4})Q([1-4])I$"

FINANCIALS_COLUMNS = [
    "cy", "startdate", "enddate", "ticker", "cik", "entityname", *METRICS,
]


def catalogue_frame(spark) -> DataFrame:
    return spark.createDataFrame(
        [(t, m, k, u) for t, m, k, u in CATALOGUE],
        "tag string, metric string, kind string, cat_uom string",
    )


def catalogue_frames(frame_files: DataFrame) -> DataFrame:
    """Landed copies of the catalogue's frames. A path starts with its tag and unit, so
    Parquet skips the documents of all other tags unread."""
    wanted = [F.col("path").startswith(f"frames/us-gaap/{tag}/{unit}/") for tag, _, _, unit in CATALOGUE]
    return frame_files.filter(reduce(lambda a, b: a | b, wanted))


def _safe(tag: str) -> str:
    return "t_" + tag


def select_concept_facts(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Facts of the catalogue tags, each in its own unit and period kind, in the year range.

    The catalogue has a fixed 20 rows, so it is broadcast. ``cy`` is the year
    in ``ccp``; ``quarter`` is the quarter number of a quarterly tag.
    """
    cat = F.broadcast(catalogue_frame(facts.sparkSession))
    annual_year = F.regexp_extract("ccp", ANNUAL_CCP, 1)
    quarter_year = F.regexp_extract("ccp", QUARTER_CCP, 1)
    joined = facts.join(cat, (facts.tag == cat.tag) & (facts.uom == cat.cat_uom)).drop(cat.tag)
    is_annual = (F.col("kind") == "annual") & F.col("ccp").rlike(ANNUAL_CCP)
    is_quarter = (F.col("kind") == "quarterly") & F.col("ccp").rlike(QUARTER_CCP)
    cy = F.when(is_annual, annual_year).when(is_quarter, quarter_year).cast("long")
    quarter = F.when(is_quarter, F.regexp_extract("ccp", QUARTER_CCP, 2)).cast("long")
    return (
        joined.withColumn("cy", cy)
        .withColumn("quarter", quarter)
        .filter((is_annual | is_quarter) & F.col("cy").between(settings.first_year, settings.last_year))
        .select("tag", "uom", "ccp", "cy", "quarter", "path", "page", "pos", "cik",
                "start_date", "end_date", "val")
    )


def entry_order() -> Column:
    """Entries by page, then position, as one number: Spark combines numbers by hash, structs by sorting.

    Positions fit into 32 bits, since an array cannot be longer. A path without a page comes first.
    """
    return F.shiftleft(F.coalesce("page", F.lit(-1)), 32) + F.col("pos")


def first_facts(selected: DataFrame) -> DataFrame:
    """Per company and frame (tag, ccp), the first entry by page then position."""
    order = entry_order()
    return selected.groupBy("cik", "tag", "ccp", "cy", "quarter").agg(
        *[F.min_by(c, order).alias(c) for c in ("val", "start_date", "end_date")])


def _frame_grid(settings: Settings) -> Column:
    """Literal array of every catalogue frame (tag, ccp) in the year range."""
    items = []
    for tag, _, kind, _ in CATALOGUE:
        for y in settings.years:
            if kind == "annual":
                items.append((tag, f"CY{y}"))
            else:
                items.extend((tag, f"CY{y}Q{q}I") for q in range(1, 5))
    return F.array(*[F.struct(F.lit(t).alias("tag"), F.lit(c).alias("ccp")) for t, c in items])


def _tag_year_grid(tags: list[str], settings: Settings) -> Column:
    return F.array(*[F.struct(F.lit(t).alias("tag"), F.lit(y).cast("long").alias("cy"))
                     for t in tags for y in settings.years])


def _year_grid(settings: Settings) -> Column:
    return F.array(*[F.lit(y).cast("long") for y in settings.years])


def lookup_first_fact(directory: DataFrame, selected: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every directory row x every existing catalogue frame: the company's first value, else 0.

    Existing frames are a subset of the literal catalogue grid (at most
    11 x years + 9 x 4 x years rows), so that small table is broadcast.
    """
    frames = F.broadcast(selected.select("tag", "ccp").distinct())
    grid = directory.select("rank", "ticker", "cik", F.explode(_frame_grid(settings)).alias("f")) \
        .select("rank", "ticker", "cik", "f.tag", "f.ccp")
    present = grid.join(frames, ["tag", "ccp"])
    values = first_facts(selected).select("cik", "tag", "ccp", "val")
    return (
        present.join(values, ["cik", "tag", "ccp"], "left")
        .select("rank", "ticker", "cik", "tag", "ccp", F.coalesce("val", F.lit(0.0)).alias("val"))
    )


def _quarter_fallback(q: dict[int, Column]) -> Column:
    """First positive among q4, q3, q2, q1; else q1 (0 when absent)."""
    expr = None
    for n in (4, 3, 2, 1):
        expr = F.when(q[n] > 0, q[n]) if expr is None else expr.when(q[n] > 0, q[n])
    return expr.otherwise(q[1])


def company_year_values(selected: DataFrame) -> DataFrame:
    """One row per (cik, cy): each tag's yearly value and the fiscal period dates.

    Annual tags take the first entry of the year's frame; quarterly tags the
    latest positive quarter-end value, else the first quarter's. Missing values
    are 0. All 47 frame lookups of a year are conditional aggregates of one
    ``groupBy``, so this is a single shuffle on (cik, cy), pre-aggregated map-side.
    """
    order = entry_order()
    aggs = []
    for tag in catalogue_tags("annual"):
        aggs.append(F.min_by(F.col("val"), F.when(F.col("tag") == tag, order)).alias(_safe(tag)))
    for tag in catalogue_tags("quarterly"):
        for n in range(1, 5):
            hit = (F.col("tag") == tag) & (F.col("quarter") == n)
            aggs.append(F.min_by(F.col("val"), F.when(hit, order)).alias(f"{_safe(tag)}_q{n}"))
    fiscal = F.when(F.col("tag") == FISCAL_DATE_TAG, order)
    aggs += [F.min_by("start_date", fiscal).alias("startdate"), F.min_by("end_date", fiscal).alias("enddate")]
    wide = selected.groupBy("cik", "cy").agg(*aggs)
    cols = [F.col("cik"), F.col("cy")]
    for tag in catalogue_tags("annual"):
        cols.append(F.coalesce(F.col(_safe(tag)), F.lit(0.0)).alias(_safe(tag)))
    for tag in catalogue_tags("quarterly"):
        q = {n: F.coalesce(F.col(f"{_safe(tag)}_q{n}"), F.lit(0.0)) for n in range(1, 5)}
        cols.append(_quarter_fallback(q).alias(_safe(tag)))
    return wide.select(*cols, "startdate", "enddate")


def latest_positive_quarter(directory: DataFrame, selected: DataFrame,
                            settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every directory row x quarterly tag x year: the quarter-fallback value."""
    quarterly = catalogue_tags("quarterly")
    per_company = selected.filter(F.col("quarter").isNotNull())
    order = entry_order()
    aggs = [F.min_by(F.col("val"), F.when(F.col("quarter") == n, order)).alias(f"q{n}") for n in range(1, 5)]
    reduced = per_company.groupBy("cik", "tag", "cy").agg(*aggs).select(
        "cik", "tag", "cy",
        _quarter_fallback({n: F.coalesce(F.col(f"q{n}"), F.lit(0.0)) for n in range(1, 5)}).alias("val"),
    )
    grid = directory.select("rank", "ticker", "cik", F.explode(_tag_year_grid(quarterly, settings)).alias("g")) \
        .select("rank", "ticker", "cik", "g.tag", "g.cy")
    return grid.join(reduced, ["cik", "tag", "cy"], "left").select(
        "rank", "ticker", "cik", "tag", "cy", F.coalesce("val", F.lit(0.0)).alias("val"))


def _directory_years(directory: DataFrame, settings: Settings) -> DataFrame:
    return directory.select("rank", "ticker", "cik", "title", F.explode(_year_grid(settings)).alias("cy"))


def fiscal_period_dates(directory: DataFrame, selected: DataFrame,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every directory row x year: dates of the first primary operating-cash-flow entry."""
    order = entry_order()
    dates = (selected.filter((F.col("tag") == FISCAL_DATE_TAG) & F.col("quarter").isNull())
             .groupBy("cik", "cy")
             .agg(F.min_by("start_date", order).alias("startdate"), F.min_by("end_date", order).alias("enddate")))
    return _directory_years(directory, settings).join(dates, ["cik", "cy"], "left") \
        .select("rank", "ticker", "cy", "startdate", "enddate")


def metric_columns(values_prefix: str = "") -> list[Column]:
    """The seven metrics from per-tag columns ``t_<tag>`` (missing counted as 0).

    Each metric is the largest of its tags; capital spending compares
    magnitudes. Shares below 1,000 are taken to be in millions; shares and
    securities are then rounded to whole numbers.
    """
    out = []
    for m in METRICS:
        vals = [F.coalesce(F.col(values_prefix + _safe(t)), F.lit(0.0)) for t in metric_tags(m)]
        if m in ABSOLUTE_METRICS:
            vals = [F.abs(v) for v in vals]
        best = F.greatest(*vals) if len(vals) > 1 else vals[0]
        if m == "shares":
            best = F.round(F.when(best < 1000, best * 1e6).otherwise(best), 0)
        elif m == "securities":
            best = F.round(best, 0)
        out.append((best + F.lit(0.0)).alias(m))
    return out


def reconcile_concepts(directory: DataFrame, selected: DataFrame,
                       settings: Settings = DEFAULT_SETTINGS, values: DataFrame | None = None) -> DataFrame:
    """Every directory row x year: the seven reconciled metrics, before the gate."""
    values = company_year_values(selected) if values is None else values
    grid = _directory_years(directory, settings)
    joined = grid.join(values, ["cik", "cy"], "left")
    return joined.select("rank", "ticker", "cik", "cy", *metric_columns(),
                         "startdate", "enddate", "title")


def complete_filing() -> Column:
    """Revenue, capital spending and shares non-zero, and some liquid asset non-zero."""
    return ((F.col("revenue") != 0) & (F.col("propertyexp") != 0) & (F.col("shares") != 0)
            & ~((F.col("cashasset") == 0) & (F.col("investments") == 0) & (F.col("securities") == 0)))


def annual_financials(directory: DataFrame, selected: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One reconciled, complete row per ticker and calendar year.

    A ticker listed on several directory rows keeps its lowest-rank row.
    ``entityname`` is the directory title as written.
    """
    rec = reconcile_concepts(directory, selected, settings).filter(complete_filing())
    best = rec.groupBy("ticker", "cy").agg(
        F.min_by(F.struct(*[c for c in FINANCIALS_COLUMNS if c not in ("ticker", "cy", "entityname")],
                          F.col("title").alias("entityname")), F.col("rank")).alias("r"))
    return best.select(
        "cy", "r.startdate", "r.enddate", "ticker", "r.cik", "r.entityname",
        *[F.col(f"r.{m}").alias(m) for m in METRICS],
    )


def top_n_universe(directory: DataFrame, n: int) -> DataFrame:
    """Directory rows with rank < n; rank compares as a number."""
    return directory.filter(F.col("rank") < n).select("rank", "cik", "ticker", "title")


def distinct_tickers(financials: DataFrame) -> DataFrame:
    """Tickers passing the gate in any year, with the count and span of their years."""
    return financials.groupBy("ticker").agg(
        F.count_distinct("cy").alias("years"),
        F.min("cy").alias("first_cy"),
        F.max("cy").alias("last_cy"),
    )


def tag_usage_by_year(directory: DataFrame, selected: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per catalogue tag and year: reporting companies, entries, non-positive
    entries, and how many directory rows the tag wins (its value is non-zero
    and equals its metric's largest tag value; ties all win)."""
    stats = selected.groupBy("tag", "cy").agg(
        F.count_distinct("cik").alias("companies"),
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(F.col("val").isNull() | (F.col("val") <= 0), 1).otherwise(0)).cast("long").alias("non_positive"),
    )
    values = company_year_values(selected)
    rows = directory.select("rank", "cik").join(values, "cik")
    wins = []
    for m in METRICS:
        tags = metric_tags(m)
        vals = {t: F.coalesce(F.col(_safe(t)), F.lit(0.0)) for t in tags}
        if m in ABSOLUTE_METRICS:
            vals = {t: F.abs(v) for t, v in vals.items()}
        best = F.greatest(*vals.values()) if len(tags) > 1 else list(vals.values())[0]
        for t in tags:
            wins.append(F.struct(F.lit(t).alias("tag"), ((vals[t] != 0) & (vals[t] == best)).cast("long").alias("w")))
    winners = (rows.select("cy", F.explode(F.array(*wins)).alias("x"))
               .groupBy("cy", F.col("x.tag").alias("tag")).agg(F.sum("x.w").alias("winners")))
    return stats.join(winners, ["tag", "cy"], "left").select(
        "tag", "cy", "companies", "entries", "non_positive",
        F.coalesce("winners", F.lit(0)).cast("long").alias("winners"))


def restated_facts(first_values: DataFrame, copies: DataFrame) -> DataFrame:
    """Company values that differ between the earliest and latest readable copy of a path.

    ``first_values``: (path, fetched_at, cik, val) from readable copies;
    ``copies``: classified copies. A side missing the company gives NULL.
    """
    span = (copies.filter("readable").groupBy("path")
            .agg(F.min("fetched_at").alias("old_fetched_at"), F.max("fetched_at").alias("new_fetched_at"))
            .filter(F.col("old_fetched_at") < F.col("new_fetched_at")))
    ends = first_values.join(span, "path").filter(
        (F.col("fetched_at") == F.col("old_fetched_at")) | (F.col("fetched_at") == F.col("new_fetched_at")))
    is_old = F.col("fetched_at") == F.col("old_fetched_at")
    per = ends.groupBy("path", "cik", "old_fetched_at", "new_fetched_at").agg(
        F.max(is_old.cast("int")).alias("has_old"),
        F.max((~is_old).cast("int")).alias("has_new"),
        F.first(F.when(is_old, F.col("val")), ignorenulls=True).alias("old_val"),
        F.first(F.when(~is_old, F.col("val")), ignorenulls=True).alias("new_val"),
    )
    changed = (F.col("has_old") != F.col("has_new")) | ~F.col("old_val").eqNullSafe(F.col("new_val"))
    return per.filter(changed).select("path", "cik", "old_val", "new_val", "old_fetched_at", "new_fetched_at")


def financials_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per (ticker, cy) in either table: insert, delete, update or same (NULLs equal)."""
    cols = [c for c in FINANCIALS_COLUMNS if c not in ("ticker", "cy")]
    o = old.select("ticker", "cy", F.struct(*cols).alias("o"))
    n = new.select("ticker", "cy", F.struct(*cols).alias("n"))
    j = o.join(n, ["ticker", "cy"], "full")
    same = None
    for c in cols:
        t = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        same = t if same is None else (same & t)
    change = (F.when(F.col("o").isNull(), F.lit("insert"))
              .when(F.col("n").isNull(), F.lit("delete"))
              .when(same, F.lit("same"))
              .otherwise(F.lit("update")))
    return j.select("ticker", "cy", change.alias("change"))
