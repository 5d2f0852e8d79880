"""Positions counted over ranges of rows equal those of one ordered list per date."""

from __future__ import annotations

import random
from datetime import date

import pytest

from valuecraft.operators import screens

DATES = [date(2020, 1, 1), date(2021, 1, 1), date(2022, 1, 1)]


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Keeps small ranges apart, so that every date spans some of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _features(spark):
    """Most rows share one date; market caps and ratios repeat and may be missing."""
    rng = random.Random(5)
    rows = [(DATES[min(i % 10, 1)], f"T{i:04d}", rng.choice([None, *range(0, 60)]),
             rng.choice([None, 0.0, 0.25, 0.5, 0.5, 0.7, 0.9, -1.0])) for i in range(2000)]
    rows.append((DATES[2], "ALONE", 0, 0.5))
    return rows, spark.createDataFrame(
        rows, "date date, ticker string, mrkt_cap long, mrkt_intrinsic_ratio double").repartition(7)


def _positions(rows):
    want = {}
    for day in DATES:
        same = sorted((r for r in rows if r[0] == day), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        want |= {(day, r[1]): i for i, r in enumerate(same, 1)}
    return want


def test_rankings_match_a_sorted_list(spark):
    rows, features = _features(spark)
    ranked = screens.ranking_history(features).collect()
    assert {(r["date"], r["ticker"]): r["position"] for r in ranked} == _positions(rows)
    assert len(ranked) == len(rows)
    total = {d: sum(r[2] or 0 for r in rows if r[0] == d) for d in DATES}
    for r in ranked:
        if r["mrkt_cap"] is None or total[r["date"]] == 0:
            assert r["cap_share"] is None
        else:
            assert abs(r["cap_share"] - r["mrkt_cap"] / total[r["date"]]) < 1e-12
    inside = [r for r in rows if r[3] is not None and 0 <= r[3] <= 0.7]
    got = screens.screen_history(features).collect()
    assert {(r["date"], r["ticker"]): r["position"] for r in got} == _positions(inside)


def test_percentile_rank_gives_ties_one_rank(spark):
    rows, features = _features(spark)
    for r in screens.ratio_percentile_rank(features).collect():
        ratios = [x[3] for x in rows if x[0] == r["date"] and x[3] is not None]
        below = sum(x < r["mrkt_intrinsic_ratio"] for x in ratios)
        assert abs(r["pct"] - (below / (len(ratios) - 1) if len(ratios) > 1 else 0)) < 1e-12


def test_rankings_of_no_rows_are_empty(spark):
    _, features = _features(spark)
    none = features.filter("false")
    assert screens.ranking_history(none).isEmpty()
    assert screens.ratio_percentile_rank(none).isEmpty()
