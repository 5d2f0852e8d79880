"""Sketch-based answers against exact answers computed by DuckDB over the
same tables: each estimate must lie inside the stated error bound."""

from __future__ import annotations

import math

import pytest

from compare import duck
from valuecraft.plans import batch

QUOTES = """
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY received_at) AS k
                   FROM live_quotes) WHERE k = 1
"""
VALID = f"SELECT *, CAST(timezone('America/New_York', quote_time) AS DATE) AS d FROM ({QUOTES}) WHERE price > 0"


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_distinct_symbols_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck(root).sql(
        f"SELECT d, count(DISTINCT symbol), count(*) FROM ({VALID}) GROUP BY d").fetchall()}
    got = batch.approx_distinct_quote_symbols(spark, root).collect()
    assert {r["date"] for r in got} == set(exact)
    for r in got:
        symbols, quotes = exact[r["date"]]
        assert r["quotes"] == quotes
        assert abs(r["symbols"] - symbols) <= 0.05 * symbols


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_top_quoted_symbols(spark, request, folder):
    root = request.getfixturevalue(folder)
    counts = dict(duck(root).sql(f"SELECT symbol, count(*) FROM ({QUOTES}) GROUP BY symbol").fetchall())
    n = sum(counts.values())
    ordered = sorted(counts.values(), reverse=True)
    c20 = ordered[min(20, len(ordered)) - 1]
    got = batch.approx_top_quoted_symbols(spark, root).collect()
    assert len(got) == min(20, len(counts))
    names = {r["symbol"] for r in got}
    for r in got:
        assert abs(r["quotes"] - counts[r["symbol"]]) <= 0.001 * n
        assert counts[r["symbol"]] >= c20 - 0.002 * n
    for s, c in counts.items():
        if c > c20 + 0.002 * n:
            assert s in names
    assert [r["position"] for r in sorted(got, key=lambda r: (-r["quotes"], r["symbol"]))] == list(range(1, len(got) + 1))


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and any(abs(k - target) <= slack for k in ranks)


def test_trade_price_percentiles(spark, tiny):
    groups = {}
    for s, d, p in duck(tiny).sql(f"SELECT symbol, d, price FROM ({VALID})").fetchall():
        groups.setdefault((s, d), []).append(p)
    got = batch.approx_trade_price_percentiles(spark, tiny).collect()
    assert {(r["symbol"], r["date"]) for r in got} == set(groups)
    for r in got:
        prices = groups[(r["symbol"], r["date"])]
        assert r["trades"] == len(prices)
        assert _rank_ok(prices, r["p50"], 0.5)
        assert _rank_ok(prices, r["p95"], 0.95)


def test_ratio_quantiles(spark, tiny):
    by_date = {}
    for r in batch.feature_table(spark, tiny).collect():
        if r["mrkt_intrinsic_ratio"] is not None:
            by_date.setdefault(r["date"], []).append(r["mrkt_intrinsic_ratio"])
    got = batch.approx_ratio_quantiles(spark, tiny).collect()
    assert {r["date"] for r in got} == set(by_date)
    for r in got:
        values = by_date[r["date"]]
        assert r["n"] == len(values)
        for col, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            assert _rank_ok(values, r[col], p), (r["date"], col)
