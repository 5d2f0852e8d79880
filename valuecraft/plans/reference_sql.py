"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each statement runs over the landing tables registered as views under their own
names (``ticker_directory``, ``frame_files``, ``quote_files``, ``live_quotes``)
and returns the rows of the Spark job of the same name. The SQL is written the
plain way (self-joins for lookbacks, row_number for first entries) so that it
checks the Spark plans, which use range windows and conditional aggregates,
by a different route.

Rounding follows the jobs: half away from zero, and prices from the decimal
number as written.
"""

from __future__ import annotations

from valuecraft.config import ABSOLUTE_METRICS, CATALOGUE, DEFAULT_SETTINGS, FISCAL_DATE_TAG, METRICS

S = DEFAULT_SETTINGS
FIRST_YEAR, LAST_YEAR = S.first_year, S.last_year
NUMBER_RE = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
DATE_RE = r"\d{4}-\d{2}-\d{2}"
CATALOGUE_VALUES = ", ".join(f"('{t}', '{m}', '{k}', '{u}')" for t, m, k, u in CATALOGUE)


def growth_sql(c: str, p: str, n: str) -> str:
    """Signed compound growth, rounded to 4 decimals, -0 as 0."""
    c, p, n = f"CAST({c} AS DOUBLE)", f"CAST({p} AS DOUBLE)", f"CAST({n} AS DOUBLE)"
    return (
        f"(round(CASE WHEN {c} = 0 OR {p} = 0 THEN NULL "
        f"WHEN {c} > 0 AND {p} > 0 THEN power({c} / {p}, 1.0 / {n}) - 1 "
        f"WHEN {c} > {p} THEN power(({c} - {p} + abs({p})) / abs({p}), 1.0 / {n}) - 1 "
        f"WHEN {c} < {p} AND {p} < 0 THEN -(power(abs({c}) / abs({p}), 1.0 / {n}) - 1) "
        f"WHEN {c} < 0 AND {p} > 0 THEN ({c} / {p}) / {n} END, 4) + 0.0)"
    )


def dcf_sql(f: str, g: str, a: str, r: str = "0.15") -> str:
    """Unrounded DCF value: ten discounted flows, terminal value, plus assets."""
    f, g, a = f"CAST({f} AS DOUBLE)", f"CAST({g} AS DOUBLE)", f"CAST({a} AS DOUBLE)"
    terms = [f"{f} * power(1 + {g}, {i}) / power(1 + {r}, {i})" for i in range(1, 11)]
    terms.append(f"{f} * power(1 + {g}, 10) * 10 / power(1 + {r}, 10)")
    return "(" + " + ".join(terms) + f" + {a})"


def clamp_sql(raw: str) -> str:
    return f"CAST(CASE WHEN {raw} > 0 THEN least({raw}, 1e13) ELSE 0 END AS DECIMAL(38,0))"


# ---------------------------------------------------------------- filings
FRAME_COPIES = r"""
copies AS (
  SELECT path, fetched_at, any_value(body) AS body,
         bool_or(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                      AND coalesce(json_type(body, '$.data') = 'ARRAY', FALSE) ELSE FALSE END) AS readable
  FROM frame_files GROUP BY path, fetched_at
),
chosen AS (
  SELECT path, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC) AS rn
    FROM copies WHERE readable) WHERE rn = 1
),
facts AS (
  SELECT c.path, c.fetched_at,
         json_extract_string(c.body, '$.tag') AS tag,
         json_extract_string(c.body, '$.uom') AS uom,
         json_extract_string(c.body, '$.ccp') AS ccp,
         CAST(regexp_extract(c.path, 'page-(\d+)\.json$', 1) AS BIGINT) AS page,
         CAST(u.idx - 1 AS BIGINT) AS pos,
         TRY_CAST(json_extract_string(u.e, '$.cik') AS BIGINT) AS cik,
         json_extract_string(u.e, '$.accn') AS accn,
         json_extract_string(u.e, '$.entityName') AS entity_name,
         json_extract_string(u.e, '$.loc') AS loc,
         CASE WHEN regexp_full_match(json_extract_string(u.e, '$.start'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(u.e, '$.start') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(json_extract_string(u.e, '$.end'), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(json_extract_string(u.e, '$.end') AS DATE) END AS end_date,
         TRY_CAST(json_extract_string(u.e, '$.val') AS DOUBLE) AS val
  FROM chosen c, unnest(json_extract(c.body, '$.data[*]')) WITH ORDINALITY AS u(e, idx)
)"""

SELECTED = FRAME_COPIES + f""",
catalogue AS (SELECT * FROM (VALUES {CATALOGUE_VALUES}) t(tag, metric, kind, unit)),
selected AS (
  SELECT f.tag, f.uom, f.ccp, TRY_CAST(substr(f.ccp, 3, 4) AS BIGINT) AS cy,
         CASE WHEN k.kind = 'quarterly' THEN TRY_CAST(substr(f.ccp, 8, 1) AS BIGINT) END AS quarter,
         f.path, f.page, f.pos, f.cik, f.start_date, f.end_date, f.val
  FROM facts f JOIN catalogue k ON f.tag = k.tag AND f.uom = k.unit
  WHERE ((k.kind = 'annual' AND regexp_full_match(f.ccp, 'CY\\d{{4}}'))
      OR (k.kind = 'quarterly' AND regexp_full_match(f.ccp, 'CY\\d{{4}}Q[1-4]I')))
    AND TRY_CAST(substr(f.ccp, 3, 4) AS BIGINT) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
),
first_facts AS (
  SELECT cik, tag, ccp, cy, quarter, val, start_date, end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, tag, ccp ORDER BY page, pos) AS rn
    FROM selected WHERE cik IS NOT NULL) WHERE rn = 1
),
years AS (SELECT CAST(range AS BIGINT) AS cy FROM range({FIRST_YEAR}, {LAST_YEAR + 1})),
quarter_values AS (
  SELECT cik, tag, cy,
         coalesce(max(CASE WHEN quarter = 1 THEN val END), 0) AS q1,
         coalesce(max(CASE WHEN quarter = 2 THEN val END), 0) AS q2,
         coalesce(max(CASE WHEN quarter = 3 THEN val END), 0) AS q3,
         coalesce(max(CASE WHEN quarter = 4 THEN val END), 0) AS q4
  FROM first_facts WHERE quarter IS NOT NULL GROUP BY cik, tag, cy
),
quarter_reduced AS (
  SELECT cik, tag, cy,
         CASE WHEN q4 > 0 THEN q4 WHEN q3 > 0 THEN q3 WHEN q2 > 0 THEN q2 WHEN q1 > 0 THEN q1 ELSE q1 END AS v
  FROM quarter_values
),
tag_values AS (
  SELECT cik, tag, cy, coalesce(val, 0) AS v FROM first_facts WHERE quarter IS NULL
  UNION ALL SELECT cik, tag, cy, v FROM quarter_reduced
)"""


def _wide_columns() -> str:
    return ",\n         ".join(
        f"coalesce(max(v) FILTER (WHERE tag = '{t}'), 0) AS \"{t}\"" for t, _, _, _ in CATALOGUE)


def _metric(metric: str, alias: str = "w") -> str:
    tags = [t for t, m, _, _ in CATALOGUE if m == metric]
    vals = [f"coalesce({alias}.\"{t}\", 0)" for t in tags]
    if metric in ABSOLUTE_METRICS:
        vals = [f"abs({v})" for v in vals]
    best = f"greatest({', '.join(vals)})" if len(vals) > 1 else vals[0]
    if metric == "shares":
        best = f"round(CASE WHEN {best} < 1000 THEN {best} * 1000000 ELSE {best} END)"
    elif metric == "securities":
        best = f"round({best})"
    return f"({best} + 0.0) AS {metric}"


FINANCIALS = SELECTED + f""",
wide AS (
  SELECT cik, cy,
         {_wide_columns()}
  FROM tag_values GROUP BY cik, cy
),
fiscal AS (
  SELECT cik, cy, start_date AS startdate, end_date AS enddate FROM first_facts
  WHERE tag = '{FISCAL_DATE_TAG}' AND quarter IS NULL
),
reconciled AS (
  SELECT d.rank, d.ticker, d.cik, d.title, y.cy,
         {", ".join(_metric(m) for m in METRICS)},
         fd.startdate, fd.enddate
  FROM ticker_directory d CROSS JOIN years y
  LEFT JOIN wide w ON w.cik = d.cik AND w.cy = y.cy
  LEFT JOIN fiscal fd ON fd.cik = d.cik AND fd.cy = y.cy
),
financials AS (
  SELECT cy, startdate, enddate, ticker, cik, title AS entityname,
         revenue, netcash, propertyexp, shares, cashasset, investments, securities
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, cy ORDER BY rank) AS rn FROM reconciled
    WHERE revenue <> 0 AND propertyexp <> 0 AND shares <> 0
      AND NOT (cashasset = 0 AND investments = 0 AND securities = 0)
  ) WHERE rn = 1
)"""

# ---------------------------------------------------------------- prices
def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{NUMBER_RE}') "
            f"THEN CAST(trim({c}) AS DOUBLE) ELSE 0 END")


def _dec(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{NUMBER_RE}') "
            f"THEN CAST(trim({c}) AS DECIMAL(38,12)) ELSE 0 END")


BARS = r"""
lines AS (
  SELECT DISTINCT path, line, date, open, high, low, close, adj_close, volume
  FROM quote_files WHERE line > 0
),
parsed AS (
  SELECT path, line,
         regexp_extract(path, '^quotes/([^/]+)/([^/]+)\.csv$', 2) AS ticker,
         regexp_extract(path, '^quotes/([^/]+)/([^/]+)\.csv$', 1) AS interval,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS day,
""" + ",\n".join(f"         {_num(c)} AS {c}" for c in ("open", "high", "low", "close", "adj_close", "volume")) + ",\n" + \
    ",\n".join(f"         {_dec(c)} AS {c}_dec" for c in ("open", "high", "low", "close", "volume")) + r"""
  FROM lines
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, interval, day ORDER BY line DESC) AS rn
    FROM parsed
    WHERE day IS NOT NULL
      AND NOT (open = 0 AND high = 0 AND low = 0 AND close = 0 AND adj_close = 0 AND volume = 0)
  ) WHERE rn = 1
),
bars AS (
  SELECT ticker, interval, CAST(day AS TIMESTAMP) AS datetime, open, high, low, close, volume FROM kept
)"""


def _round_price(c: str) -> str:
    crypto = "(upper(ticker) LIKE '%BTC%' OR upper(ticker) LIKE '%ETH%' OR upper(ticker) LIKE '%USD%')"
    return (f"CAST(CASE WHEN {crypto} THEN round({c}_dec, 8) ELSE round({c}_dec, 2) END AS DOUBLE) AS {c}")


PRICES = FINANCIALS + "," + BARS + f""",
universe_prices AS (
  SELECT ticker, interval, CAST(day AS TIMESTAMP) AS datetime,
         {", ".join(_round_price(c) for c in ("open", "high", "low", "close", "volume"))}
  FROM kept WHERE ticker IN (SELECT ticker FROM financials)
),
monthly AS (SELECT * FROM universe_prices WHERE interval = '1mo')"""

# ---------------------------------------------------------------- features
FEATURES = PRICES + f""",
cfa AS (
  SELECT ticker, cy + 1 AS yr, revenue, netcash - propertyexp AS fcf, shares,
         CAST(round(CASE WHEN investments = securities AND investments > 0 THEN cashasset + investments
                         ELSE cashasset + investments + securities END) AS BIGINT) AS assets
  FROM financials
  WHERE cy BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND propertyexp > 0 AND shares > 0
    AND (cashasset > 0 OR investments > 0 OR securities > 0)
),
fg_base AS (
  SELECT c.*,
         CASE {" ".join(f"WHEN b{h}.revenue <> 0 AND b{h}.fcf <> 0 AND b{h}.assets <> 0 THEN {h}" for h in S.horizons)} END AS cagr_yrs,
         {", ".join(f"b{h}.revenue AS r{h}, b{h}.fcf AS f{h}, b{h}.assets AS a{h}" for h in S.horizons)}
  FROM cfa c
  {" ".join(f"LEFT JOIN cfa b{h} ON b{h}.ticker = c.ticker AND b{h}.yr = c.yr - {h}" for h in S.horizons)}
),
fg AS (
  SELECT ticker, yr, revenue, fcf, assets, shares, CAST(cagr_yrs AS BIGINT) AS cagr_yrs,
         {growth_sql("revenue", "CASE " + " ".join(f"WHEN cagr_yrs = {h} THEN r{h}" for h in S.horizons) + " END", "cagr_yrs")} AS revenue_cagr,
         {growth_sql("fcf", "CASE " + " ".join(f"WHEN cagr_yrs = {h} THEN f{h}" for h in S.horizons) + " END", "cagr_yrs")} AS fcf_cagr,
         {growth_sql("assets", "CASE " + " ".join(f"WHEN cagr_yrs = {h} THEN a{h}" for h in S.horizons) + " END", "cagr_yrs")} AS assets_cagr
  FROM fg_base WHERE cagr_yrs IS NOT NULL
),
jan AS (
  SELECT ticker, yr, datetime, stockprice FROM (
    SELECT ticker, CAST(year(datetime) AS BIGINT) AS yr, datetime, open AS stockprice,
           row_number() OVER (PARTITION BY ticker, year(datetime) ORDER BY datetime) AS rn
    FROM monthly
    WHERE month(datetime) = 1 AND datetime BETWEEN TIMESTAMP '{S.price_start}' AND TIMESTAMP '{S.price_end}'
  ) WHERE rn = 1
),
pg_base AS (
  SELECT j.ticker, j.yr, j.datetime, j.stockprice AS stockprice_current,
         l.stockprice AS stockprice_last_yr, n.stockprice AS stockprice_future_1yr,
         CASE {" ".join(f"WHEN b{h}.yr IS NOT NULL THEN {h}" for h in S.horizons)} END AS price_yrs,
         CASE {" ".join(f"WHEN b{h}.yr IS NOT NULL THEN b{h}.stockprice" for h in S.horizons)} END AS base_price
  FROM jan j
  LEFT JOIN jan l ON l.ticker = j.ticker AND l.yr = j.yr - 1
  LEFT JOIN jan n ON n.ticker = j.ticker AND n.yr = j.yr + 1
  {" ".join(f"LEFT JOIN jan b{h} ON b{h}.ticker = j.ticker AND b{h}.yr = j.yr - {h}" for h in S.horizons)}
),
pg AS (
  SELECT ticker, yr, datetime, stockprice_current, stockprice_last_yr, stockprice_future_1yr,
         CAST(price_yrs AS BIGINT) AS price_yrs,
         {growth_sql("stockprice_current", "base_price", "price_yrs")} AS stock_cagr
  FROM pg_base WHERE price_yrs IS NOT NULL
),
stats AS (
  SELECT ticker, CAST(year(datetime) + 1 AS BIGINT) AS yr, max(high) AS high_last_yr, min(low) AS low_last_yr,
         CAST(round(sum(volume)) AS BIGINT) AS volume_last_yr
  FROM monthly WHERE datetime BETWEEN TIMESTAMP '{S.stats_start}' AND TIMESTAMP '{S.stats_end}'
  GROUP BY ticker, year(datetime)
),
valued AS (
  SELECT fg.*, pg.datetime, pg.stockprice_current, pg.stockprice_last_yr, pg.stockprice_future_1yr,
         pg.stock_cagr, st.high_last_yr, st.low_last_yr, st.volume_last_yr,
         round({dcf_sql("fg.fcf", "fg.fcf_cagr", "fg.assets")}) + 0.0 AS raw_value,
         CAST(round(pg.stockprice_current * fg.shares) AS BIGINT) AS mrkt_cap
  FROM fg JOIN pg ON pg.ticker = fg.ticker AND pg.yr = fg.yr
  LEFT JOIN stats st ON st.ticker = fg.ticker AND st.yr = fg.yr
),
features AS (
  SELECT CAST(datetime AS DATE) AS date, ticker, CAST(round(revenue) AS BIGINT) AS revenue,
         CAST(round(fcf) AS BIGINT) AS fcf, assets, cagr_yrs, revenue_cagr, fcf_cagr, assets_cagr,
         {clamp_sql("raw_value")} AS intrinsic_val, mrkt_cap,
         CASE WHEN raw_value > 0 THEN least(round(mrkt_cap / raw_value, 4), 10) ELSE 0 END AS mrkt_intrinsic_ratio,
         stockprice_last_yr, stockprice_current, stock_cagr, high_last_yr, low_last_yr, volume_last_yr,
         stockprice_future_1yr
  FROM valued
)"""

LATEST_CLOSE = BARS + f""",
latest_close AS (
  SELECT ticker, datetime, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC) AS rn
    FROM bars WHERE interval = '1d' AND datetime < TIMESTAMP '{S.close_as_of}') WHERE rn = 1
)"""

SNAPSHOT = FEATURES + f""",
latest_close AS (
  SELECT ticker, datetime, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC) AS rn
    FROM bars WHERE interval = '1d' AND datetime < TIMESTAMP '{S.close_as_of}') WHERE rn = 1
),
snap AS (SELECT * FROM features WHERE date = DATE '{S.snapshot_date}'),
repriced AS (
  SELECT s.ticker, c.close AS price, round(c.close, 2) AS stockprice_current, f.shares,
         s.intrinsic_val, CAST(round(f.shares * round(c.close, 2)) AS BIGINT) AS mrkt_cap,
         CASE WHEN f.shares IS NULL OR c.close IS NULL THEN NULL
              WHEN s.intrinsic_val > 0 THEN least(round(f.shares * round(c.close, 2) / CAST(s.intrinsic_val AS DOUBLE), 4), 10)
              ELSE 0 END AS mrkt_intrinsic_ratio,
         s.stock_cagr
  FROM snap s
  LEFT JOIN latest_close c ON c.ticker = s.ticker
  LEFT JOIN (SELECT ticker, shares FROM financials WHERE cy = {S.snapshot_date.year - 1}) f ON f.ticker = s.ticker
)"""

LIVE = r"""
quotes_once AS (SELECT DISTINCT * FROM live_quotes),
valid AS (SELECT * FROM quotes_once WHERE price > 0)"""


def _with(blocks: str, select: str) -> str:
    return "WITH " + blocks.strip() + "\n" + select


def _screen(features_filter: str) -> str:
    return (f"SELECT ticker, mrkt_cap, row_number() OVER (ORDER BY mrkt_cap DESC NULLS LAST, ticker) AS position "
            f"FROM (SELECT DISTINCT ticker, mrkt_cap FROM features WHERE date = DATE '{S.snapshot_date}' {features_filter})")


_IN_SCREEN = f"coalesce(mrkt_intrinsic_ratio BETWEEN {S.screen_low} AND {S.margin}, FALSE)"

INGEST_FACT_FRAMES_SQL = _with(FRAME_COPIES, "SELECT * FROM facts")

UNREADABLE_FRAMES_SQL = _with(r"""
copies AS (SELECT DISTINCT path, fetched_at, body FROM frame_files),
classified AS (
  SELECT path, fetched_at,
         CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                   AND coalesce(json_type(body, '$.data') = 'ARRAY', FALSE) ELSE FALSE END) THEN NULL
              WHEN regexp_full_match(body, '\s*') THEN 'empty'
              WHEN NOT json_valid(body) THEN 'not_json'
              ELSE 'no_data' END AS reason
  FROM copies
)""", """SELECT c.path, c.fetched_at, c.reason,
       EXISTS (SELECT 1 FROM classified r WHERE r.path = c.path AND r.reason IS NULL) AS recovered,
       NOT EXISTS (SELECT 1 FROM classified l WHERE l.path = c.path AND l.fetched_at > c.fetched_at) AS latest
FROM classified c WHERE c.reason IS NOT NULL""")

SELECT_CONCEPT_FACTS_SQL = _with(SELECTED, "SELECT tag, uom, ccp, cy, quarter, path, page, pos, cik, start_date, end_date, val FROM selected")

LOOKUP_FIRST_FACT_SQL = _with(SELECTED, """
SELECT d.rank, d.ticker, d.cik, fr.tag, fr.ccp, coalesce(ff.val, 0) AS val
FROM ticker_directory d CROSS JOIN (SELECT DISTINCT tag, ccp FROM selected) fr
LEFT JOIN first_facts ff ON ff.cik = d.cik AND ff.tag = fr.tag AND ff.ccp = fr.ccp""")

LATEST_POSITIVE_QUARTER_SQL = _with(SELECTED + f""",
quarterly AS (SELECT tag FROM catalogue WHERE kind = 'quarterly')""", """
SELECT d.rank, d.ticker, d.cik, q.tag, y.cy, coalesce(r.v, 0) AS val
FROM ticker_directory d CROSS JOIN quarterly q CROSS JOIN years y
LEFT JOIN quarter_reduced r ON r.cik = d.cik AND r.tag = q.tag AND r.cy = y.cy""")

FISCAL_PERIOD_DATES_SQL = _with(SELECTED, f"""
SELECT d.rank, d.ticker, y.cy, f.start_date AS startdate, f.end_date AS enddate
FROM ticker_directory d CROSS JOIN years y
LEFT JOIN first_facts f ON f.cik = d.cik AND f.cy = y.cy AND f.tag = '{FISCAL_DATE_TAG}' AND f.quarter IS NULL""")

RECONCILE_CONCEPTS_SQL = _with(FINANCIALS, "SELECT rank, ticker, cik, cy, revenue, netcash, propertyexp, shares, cashasset, investments, securities FROM reconciled")

ANNUAL_FINANCIALS_SQL = _with(FINANCIALS, "SELECT * FROM financials")

REJECTED = FINANCIALS + f""",
dated AS (
  SELECT *, CAST(substr(ccp, 3, 4) AS BIGINT) AS cy, length(ccp) = 6 AS yearly FROM facts
  WHERE regexp_full_match(ccp, 'CY[0-9]{{4}}(Q[1-4]I)?')),
rejected AS (
  SELECT r.rank, r.ticker, r.cik, d.title AS entityname, r.cy, r.revenue = 0 AS lacks_revenue,
         r.propertyexp = 0 AS lacks_propertyexp, r.shares = 0 AS lacks_shares,
         r.cashasset = 0 AND r.investments = 0 AND r.securities = 0 AS lacks_liquid_assets
  FROM reconciled r JOIN ticker_directory d USING (rank)
  WHERE r.cy BETWEEN {S.first_year} AND {S.last_year}
    AND EXISTS (SELECT 1 FROM dated f WHERE f.cik = r.cik AND f.cy = r.cy)
    AND (lacks_revenue OR lacks_propertyexp OR lacks_shares OR lacks_liquid_assets))"""

REJECTED_FILINGS_SQL = _with(REJECTED, "SELECT * FROM rejected")

CANDIDATE_TAGS_SQL = _with(REJECTED + """,
flags AS (
  SELECT DISTINCT cik, cy, lacks_revenue, lacks_propertyexp, lacks_shares, lacks_liquid_assets,
         lacks_revenue::INT + lacks_propertyexp::INT + lacks_shares::INT + lacks_liquid_assets::INT = 1 AS sole
  FROM rejected),
gaps AS (
  SELECT cik, cy, 'revenue' AS metric, sole FROM flags WHERE lacks_revenue
  UNION SELECT cik, cy, 'propertyexp', sole FROM flags WHERE lacks_propertyexp
  UNION SELECT cik, cy, 'shares', sole FROM flags WHERE lacks_shares
  UNION SELECT cik, cy, 'liquid_assets', sole FROM flags WHERE lacks_liquid_assets),
filled AS (
  SELECT DISTINCT g.metric, f.tag, g.cik, g.cy, g.sole
  FROM gaps g JOIN dated f ON f.cik = g.cik AND f.cy = g.cy AND f.val <> 0
   AND f.uom = CASE g.metric WHEN 'shares' THEN 'shares' ELSE 'USD' END
   AND (g.metric = 'shares' OR f.yearly = (g.metric <> 'liquid_assets')))""", f"""
SELECT metric, tag, count(*) AS fills, count(*) FILTER (sole) AS completes FROM filled
WHERE tag NOT IN (SELECT t FROM (VALUES {CATALOGUE_VALUES}) c(t, m, k, u)) GROUP BY metric, tag""")

TOP_N_UNIVERSE_SQL = f"SELECT rank, cik, ticker, title FROM ticker_directory WHERE rank < {S.universe_size}"

DISTINCT_TICKERS_SQL = _with(FINANCIALS, "SELECT ticker, count(DISTINCT cy) AS years, min(cy) AS first_cy, max(cy) AS last_cy FROM financials GROUP BY ticker")

INGEST_QUOTE_FILES_SQL = _with(BARS, "SELECT * FROM bars")

UNIVERSE_PRICES_SQL = _with(PRICES, "SELECT * FROM universe_prices")

PRICE_DATE_RANGE_SQL = _with(PRICES, "SELECT * FROM universe_prices WHERE datetime >= TIMESTAMP '2015-01-01' AND datetime < TIMESTAMP '2023-06-01'")

LATEST_CLOSE_ASOF_SQL = _with(LATEST_CLOSE, "SELECT * FROM latest_close")

CASH_FLOW_ASSETS_SQL = _with(FEATURES, "SELECT * FROM cfa")

JANUARY_OPEN_SQL = _with(FEATURES, "SELECT * FROM jan")

FUNDAMENTAL_GROWTH_SQL = _with(FEATURES, "SELECT * FROM fg")

PRICE_GROWTH_SQL = _with(FEATURES, "SELECT * FROM pg")

PRIOR_YEAR_STATS_SQL = _with(FEATURES, "SELECT * FROM stats")

DCF_VALUATION_SQL = _with(FEATURES, f"""SELECT ticker, yr, raw_value, {clamp_sql("raw_value")} AS intrinsic_val, mrkt_cap,
       CASE WHEN raw_value > 0 THEN least(round(mrkt_cap / raw_value, 4), 10) ELSE 0 END AS mrkt_intrinsic_ratio FROM valued""")

FEATURE_TABLE_SQL = _with(FEATURES, "SELECT * FROM features")

BUILD_WAREHOUSE_SQL = _with(FEATURES, "SELECT * FROM features")

TRAIN_SPLIT_SQL = _with(FEATURES, f"SELECT * FROM features WHERE date <= DATE '{S.train_through}'")

HOLDOUT_SPLIT_SQL = _with(FEATURES, f"SELECT * FROM features WHERE date = DATE '{S.holdout_date}'")

RANKED_TICKERS_SQL = _with(FEATURES, _screen(""))

UNDERVALUED_SCREEN_SQL = _with(FEATURES, _screen(f"AND mrkt_intrinsic_ratio BETWEEN {S.screen_low} AND {S.margin}"))

SCREEN_HISTORY_SQL = _with(FEATURES, f"""
SELECT date, ticker, mrkt_cap, mrkt_intrinsic_ratio,
       row_number() OVER (PARTITION BY date ORDER BY mrkt_cap DESC NULLS LAST, ticker) AS position
FROM (SELECT DISTINCT ON (date, ticker, mrkt_cap) date, ticker, mrkt_cap, mrkt_intrinsic_ratio FROM features
      WHERE mrkt_intrinsic_ratio BETWEEN {S.screen_low} AND {S.margin})""")

RANKING_HISTORY_SQL = _with(FEATURES, """
SELECT date, ticker, mrkt_cap,
       row_number() OVER (PARTITION BY date ORDER BY mrkt_cap DESC NULLS LAST, ticker) AS position,
       CASE WHEN mrkt_cap IS NULL OR sum(mrkt_cap) OVER (PARTITION BY date) = 0 THEN NULL
            ELSE mrkt_cap / CAST(sum(mrkt_cap) OVER (PARTITION BY date) AS DOUBLE) END AS cap_share
FROM features""")

FORWARD_RETURNS_SQL = _with(FEATURES, f"""
SELECT date, ticker, stockprice_current, stockprice_future_1yr,
       stockprice_future_1yr / stockprice_current - 1 AS forward_return, {_IN_SCREEN} AS in_screen
FROM features WHERE stockprice_future_1yr IS NOT NULL AND stockprice_current > 0""")

SCREEN_BACKTEST_SQL = _with(FEATURES + f""",
fr AS (SELECT date, stockprice_future_1yr / stockprice_current - 1 AS r, {_IN_SCREEN} AS s
       FROM features WHERE stockprice_future_1yr IS NOT NULL AND stockprice_current > 0)""", """
SELECT date, count(*) AS n_all, avg(r) AS mean_all, count(*) FILTER (WHERE s) AS n_screen,
       avg(r) FILTER (WHERE s) AS mean_screen, avg(r) FILTER (WHERE s) - avg(r) AS excess
FROM fr GROUP BY date""")

RATIO_PERCENTILE_RANK_SQL = _with(FEATURES, """
SELECT date, ticker, mrkt_intrinsic_ratio,
       CASE WHEN count(*) OVER (PARTITION BY date) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY date ORDER BY mrkt_intrinsic_ratio) - 1)
                 / CAST(count(*) OVER (PARTITION BY date) - 1 AS DOUBLE) END AS pct
FROM features WHERE mrkt_intrinsic_ratio IS NOT NULL""")

DCF_SENSITIVITY_GRID_SQL = _with(FEATURES, f"""
SELECT ticker, r AS discount_rate, s AS growth_shift,
       {clamp_sql("round(" + dcf_sql("fcf", "fcf_cagr + s", "assets", "r") + ")")} AS value
FROM features
CROSS JOIN (SELECT * FROM (VALUES {", ".join(str(r) for r in S.grid_rates).join(["(", ")"]).replace(", ", "), (")}) t(r))
CROSS JOIN (SELECT * FROM (VALUES {", ".join(str(s) for s in S.grid_shifts).join(["(", ")"]).replace(", ", "), (")}) u(s))
WHERE date = DATE '{S.snapshot_date}' AND fcf_cagr IS NOT NULL""")

SNAPSHOT_LOOKUP_SQL = _with(FEATURES, f"""
SELECT date, ticker, revenue, fcf, assets, cagr_yrs, revenue_cagr, fcf_cagr, assets_cagr, intrinsic_val,
       mrkt_cap, mrkt_intrinsic_ratio, stockprice_last_yr, stockprice_current, stock_cagr, high_last_yr,
       low_last_yr, volume_last_yr
FROM features WHERE date = DATE '{S.snapshot_date}'
  AND ticker IN (SELECT ticker FROM ticker_directory WHERE rank % 2 = 0)""")

REPRICE_SNAPSHOT_SQL = _with(SNAPSHOT, "SELECT * FROM repriced")

BUY_SIGNAL_SQL = _with(SNAPSHOT, f"""
SELECT ticker, price * (1 + stock_cagr) AS forecast,
       CASE WHEN mrkt_cap IS NOT NULL AND {S.margin} * CAST(intrinsic_val AS DOUBLE) > mrkt_cap
                 AND price * (1 + stock_cagr) > price THEN 'Buy!' ELSE 'Don''t Buy' END AS recommendation
FROM repriced""")

UNIVERSE_COVERAGE_SQL = _with(FEATURES, f"""
SELECT y.cy, count(DISTINCT d.ticker) AS directory_tickers,
       count(DISTINCT d.ticker) FILTER (WHERE EXISTS (SELECT 1 FROM selected s WHERE s.cik = d.cik AND s.cy = y.cy)) AS reporting,
       count(DISTINCT d.ticker) FILTER (WHERE EXISTS (SELECT 1 FROM financials f WHERE f.ticker = d.ticker AND f.cy = y.cy)) AS complete,
       count(DISTINCT d.ticker) FILTER (WHERE EXISTS (SELECT 1 FROM features x WHERE x.ticker = d.ticker AND x.date = make_date(CAST(y.cy + 1 AS INTEGER), 1, 1))) AS featured,
       round(count(DISTINCT d.ticker) FILTER (WHERE EXISTS (SELECT 1 FROM financials f WHERE f.ticker = d.ticker AND f.cy = y.cy))
             / CAST(count(DISTINCT d.ticker) AS DOUBLE), 4) AS coverage
FROM ticker_directory d CROSS JOIN years y GROUP BY y.cy""")

RESAMPLE_BARS_SQL = _with(BARS, """
SELECT ticker, interval, datetime, first(open ORDER BY d) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY d) AS close, sum(volume) AS volume
FROM (SELECT ticker, '1wk' AS interval, CAST(date_trunc('week', datetime) AS TIMESTAMP) AS datetime, datetime AS d, open, high, low, close, volume
      FROM bars WHERE interval = '1d'
      UNION ALL
      SELECT ticker, '1mo', CAST(date_trunc('month', datetime) AS TIMESTAMP), datetime, open, high, low, close, volume
      FROM bars WHERE interval = '1d')
GROUP BY ticker, interval, datetime""")

MISSING_MONTHLY_BARS_SQL = _with(BARS + """,
firsts AS (SELECT DISTINCT ticker, CAST(datetime AS DATE) AS month FROM bars WHERE interval = '1mo' AND day(datetime) = 1),
spans AS (SELECT ticker, min(month) AS lo, max(month) AS hi FROM firsts GROUP BY ticker)""", """
SELECT s.ticker, CAST(m.month AS DATE) AS month
FROM spans s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MONTH)) AS month) m
WHERE m.month > s.lo AND m.month < s.hi
  AND NOT EXISTS (SELECT 1 FROM firsts f WHERE f.ticker = s.ticker AND f.month = CAST(m.month AS DATE))""")

QUOTE_FILE_AUDIT_SQL = _with(r"""
lines AS (SELECT DISTINCT path, line, date, open, high, low, close, adj_close, volume FROM quote_files WHERE line > 0),
p AS (
  SELECT path, regexp_extract(path, '^quotes/([^/]+)/([^/]+)\.csv$', 2) AS ticker,
         regexp_extract(path, '^quotes/([^/]+)/([^/]+)\.csv$', 1) AS interval,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS day,
""" + " + ".join(f"CASE WHEN regexp_full_match({c}, '{NUMBER_RE}') THEN 0 ELSE 1 END" for c in ("open", "high", "low", "close", "adj_close", "volume")) + r""" AS bad,
""" + " AND ".join(f"({_num(c)}) = 0" for c in ("open", "high", "low", "close", "adj_close", "volume")) + r""" AS empty
  FROM lines
)""", """
SELECT path, any_value(ticker) AS ticker, any_value(interval) AS interval, count(*) AS data_lines,
       count(*) FILTER (WHERE day IS NULL) AS bad_dates,
       count(*) FILTER (WHERE day IS NOT NULL AND empty) AS empty_bars,
       sum(bad) AS bad_numbers, min(day) AS first_date, max(day) AS last_date
FROM p GROUP BY path""")

RESTATED_FACTS_SQL = _with(r"""
copies AS (
  SELECT DISTINCT path, fetched_at, body FROM frame_files
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
             AND coalesce(json_type(body, '$.data') = 'ARRAY', FALSE) ELSE FALSE END
),
span AS (SELECT path, min(fetched_at) AS old_at, max(fetched_at) AS new_at FROM copies GROUP BY path HAVING min(fetched_at) < max(fetched_at)),
entries AS (
  SELECT c.path, c.fetched_at, TRY_CAST(json_extract_string(u.e, '$.cik') AS BIGINT) AS cik,
         TRY_CAST(json_extract_string(u.e, '$.val') AS DOUBLE) AS val, u.idx
  FROM copies c, unnest(json_extract(c.body, '$.data[*]')) WITH ORDINALITY AS u(e, idx)
),
firsts AS (SELECT path, fetched_at, cik, val FROM (
  SELECT *, row_number() OVER (PARTITION BY path, fetched_at, cik ORDER BY idx) AS rn FROM entries) WHERE rn = 1),
o AS (SELECT f.path, f.cik, f.val FROM firsts f JOIN span s ON s.path = f.path AND f.fetched_at = s.old_at),
n AS (SELECT f.path, f.cik, f.val FROM firsts f JOIN span s ON s.path = f.path AND f.fetched_at = s.new_at)""", """
SELECT coalesce(o.path, n.path) AS path, coalesce(o.cik, n.cik) AS cik, o.val AS old_val, n.val AS new_val,
       s.old_at AS old_fetched_at, s.new_at AS new_fetched_at
FROM o FULL JOIN n ON o.path = n.path AND o.cik IS NOT DISTINCT FROM n.cik
JOIN span s ON s.path = coalesce(o.path, n.path)
WHERE o.path IS NULL OR n.path IS NULL OR o.val IS DISTINCT FROM n.val""")

LATE_QUOTE_REPORT_SQL = _with(LIVE, """
SELECT symbol, CAST(timezone('America/New_York', quote_time) AS DATE) AS date, count(*) AS quotes,
       count(*) FILTER (WHERE epoch(received_at) - epoch(quote_time) > 60) AS late,
       count(*) FILTER (WHERE epoch(received_at) - epoch(quote_time) > 86400) AS very_late,
       max(epoch(received_at) - epoch(quote_time)) AS max_lag_seconds
FROM quotes_once GROUP BY 1, 2""")

DEDUP_LIVE_QUOTES_SQL = _with(LIVE, "SELECT * FROM quotes_once")

STREAM_LATEST_QUOTES_SQL = _with(LIVE, """
SELECT symbol, arg_max(quote_time, (quote_time, quote_id)) AS quote_time, arg_max(price, (quote_time, quote_id)) AS price,
       arg_max(quote_id, (quote_time, quote_id)) AS quote_id, count(*) AS quotes
FROM valid GROUP BY symbol""")

STREAM_DAILY_BARS_SQL = _with(LIVE, """
SELECT symbol, CAST(timezone('America/New_York', quote_time) AS DATE) AS date,
       arg_min(price, (quote_time, quote_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (quote_time, quote_id)) AS close, CAST(sum(coalesce(size, 0)) AS BIGINT) AS volume,
       count(*) AS trades
FROM valid GROUP BY 1, 2""")

# every reference query by the name of the job it checks
ORACLES: dict[str, str] = {
    "ingest_fact_frames": INGEST_FACT_FRAMES_SQL,
    "unreadable_frames": UNREADABLE_FRAMES_SQL,
    "select_concept_facts": SELECT_CONCEPT_FACTS_SQL,
    "lookup_first_fact": LOOKUP_FIRST_FACT_SQL,
    "latest_positive_quarter": LATEST_POSITIVE_QUARTER_SQL,
    "fiscal_period_dates": FISCAL_PERIOD_DATES_SQL,
    "reconcile_concepts": RECONCILE_CONCEPTS_SQL,
    "annual_financials": ANNUAL_FINANCIALS_SQL,
    "rejected_filings": REJECTED_FILINGS_SQL,
    "candidate_tags": CANDIDATE_TAGS_SQL,
    "top_n_universe": TOP_N_UNIVERSE_SQL,
    "distinct_tickers": DISTINCT_TICKERS_SQL,
    "ingest_quote_files": INGEST_QUOTE_FILES_SQL,
    "universe_prices": UNIVERSE_PRICES_SQL,
    "price_date_range": PRICE_DATE_RANGE_SQL,
    "latest_close_asof": LATEST_CLOSE_ASOF_SQL,
    "cash_flow_assets": CASH_FLOW_ASSETS_SQL,
    "january_open": JANUARY_OPEN_SQL,
    "fundamental_growth": FUNDAMENTAL_GROWTH_SQL,
    "price_growth": PRICE_GROWTH_SQL,
    "prior_year_stats": PRIOR_YEAR_STATS_SQL,
    "dcf_valuation": DCF_VALUATION_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "train_split": TRAIN_SPLIT_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "ranked_tickers": RANKED_TICKERS_SQL,
    "undervalued_screen": UNDERVALUED_SCREEN_SQL,
    "screen_history": SCREEN_HISTORY_SQL,
    "ranking_history": RANKING_HISTORY_SQL,
    "forward_returns": FORWARD_RETURNS_SQL,
    "screen_backtest": SCREEN_BACKTEST_SQL,
    "ratio_percentile_rank": RATIO_PERCENTILE_RANK_SQL,
    "dcf_sensitivity_grid": DCF_SENSITIVITY_GRID_SQL,
    "snapshot_lookup": SNAPSHOT_LOOKUP_SQL,
    "reprice_snapshot": REPRICE_SNAPSHOT_SQL,
    "buy_signal": BUY_SIGNAL_SQL,
    "universe_coverage": UNIVERSE_COVERAGE_SQL,
    "resample_bars": RESAMPLE_BARS_SQL,
    "missing_monthly_bars": MISSING_MONTHLY_BARS_SQL,
    "quote_file_audit": QUOTE_FILE_AUDIT_SQL,
    "restated_facts": RESTATED_FACTS_SQL,
    "late_quote_report": LATE_QUOTE_REPORT_SQL,
    "dedup_live_quotes": DEDUP_LIVE_QUOTES_SQL,
    "stream_latest_quotes": STREAM_LATEST_QUOTES_SQL,
    "stream_daily_bars": STREAM_DAILY_BARS_SQL,
}
