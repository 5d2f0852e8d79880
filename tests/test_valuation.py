"""DCF roots: each implied growth or discount rate is checked against a plain
Python DCF, on small rows built here and on the snapshot of the landing."""

from __future__ import annotations

import math

from valuecraft.config import DEFAULT_SETTINGS as S
from valuecraft.functions.valuation import dcf_raw, implied_growth, implied_rate
from valuecraft.plans import batch


def dcf(f, g, a, r=S.discount_rate):
    n = S.dcf_years
    flows = sum(f * (1 + g) ** i / (1 + r) ** i for i in range(1, n + 1))
    return flows + f * (1 + g) ** n * S.terminal_multiple / (1 + r) ** n + a


def bracketed(fn, root, target, tol=1e-6):
    lo, hi = fn(root - tol), fn(root + tol)
    return min(lo, hi) - 1e-6 * abs(target) <= target <= max(lo, hi) + 1e-6 * abs(target)


def test_dcf_matches_python(spark):
    rows = [(100.0, 0.05, 10.0), (5e8, -0.2, 0.0), (1.0, 0.15, 3.0), (7.0, 0.0, -2.0)]
    df = spark.createDataFrame(rows, "f double, g double, a double")
    got = [r[0] for r in df.select(dcf_raw("f", "g", "a")).collect()]
    for (f, g, a), v in zip(rows, got):
        assert math.isclose(v, dcf(f, g, a), rel_tol=1e-12)


def test_implied_growth_and_rate_on_built_rows(spark):
    # made-up companies: a normal one, no cash flow, a cap outside the range, NULLs
    rows = [("A", 100, 2000, 50, 0.1), ("B", -5, 2000, 50, 0.1), ("C", 100, 10 ** 15, 50, 0.1),
            ("D", 100, None, 50, 0.1), ("E", 100, 2000, 50, None), ("F", 100, 2000, 50, -1.0)]
    df = spark.createDataFrame(rows, "t string, fcf long, cap long, assets long, g double")
    out = {r["t"]: r for r in df.select(
        "t", implied_growth("fcf", "assets", "cap").alias("ig"),
        implied_rate("fcf", "g", "assets", "cap").alias("ir")).collect()}
    assert bracketed(lambda g: dcf(100, g, 50), out["A"]["ig"], 2000)
    assert bracketed(lambda r: dcf(100, 0.1, 50, r), out["A"]["ir"], 2000)
    assert out["B"]["ig"] is None and out["B"]["ir"] is None
    assert out["C"]["ig"] is None
    assert out["D"]["ig"] is None and out["D"]["ir"] is None
    assert out["E"]["ir"] is None and out["E"]["ig"] is not None
    assert out["F"]["ir"] is None


def _snapshot(spark, root):
    return {r["ticker"]: r for r in batch.feature_table(spark, root).collect()
            if r["date"] == S.snapshot_date}


def test_implied_growth_job(spark, tiny):
    snap = _snapshot(spark, tiny)
    rows = batch.implied_growth(spark, tiny).collect()
    assert len(rows) == len(snap)
    found = 0
    for r in rows:
        s = snap[r["ticker"]]
        if r["implied_growth"] is None:
            continue
        found += 1
        assert r["fcf"] > 0 and r["mrkt_cap"] is not None
        assert bracketed(lambda g: dcf(s["fcf"], g, s["assets"]), r["implied_growth"], r["mrkt_cap"])
        if s["fcf_cagr"] is not None:
            assert math.isclose(r["gap"], r["implied_growth"] - s["fcf_cagr"], abs_tol=1e-12)
    assert found


def test_implied_rate_job(spark, tiny):
    snap = _snapshot(spark, tiny)
    rows = batch.implied_discount_rate(spark, tiny).collect()
    assert len(rows) == len(snap)
    for r in rows:
        s = snap[r["ticker"]]
        if r["implied_rate"] is None:
            continue
        assert bracketed(lambda x: dcf(s["fcf"], s["fcf_cagr"], s["assets"], x), r["implied_rate"], s["mrkt_cap"])


def test_screen_turnover_matches_brute_force(spark, tiny):
    feats = batch.feature_table(spark, tiny).collect()
    flag = {}
    for r in feats:
        ratio = r["mrkt_intrinsic_ratio"]
        inside = ratio is not None and S.screen_low <= ratio <= S.margin
        flag[(r["ticker"], r["date"])] = flag.get((r["ticker"], r["date"]), False) or inside
    dates = sorted({d for _, d in flag})
    tickers = {t for t, _ in flag}
    want = {}
    for d in dates:
        p = d.replace(year=d.year - 1)
        now = {t for t in tickers if flag.get((t, d), False)}
        prev = {t for t in tickers if flag.get((t, p), False)}
        want[d] = (len(now), len(now - prev), len(prev - now), len(now & prev))
    got = {r["date"]: (r["screened"], r["entered"], r["left"], r["stayed"])
           for r in batch.screen_turnover(spark, tiny).collect()}
    assert got == want
