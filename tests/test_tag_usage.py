"""Tag usage per year, recomputed in plain Python from the facts, the first
entries and the quarterly reductions (each already checked against SQL)."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from valuecraft.config import ABSOLUTE_METRICS, CATALOGUE
from valuecraft.plans import batch

METRIC = {t: m for t, m, _, _ in CATALOGUE}
KIND = {t: k for t, _, k, _ in CATALOGUE}


def expected(spark, root):
    facts = batch.select_concept_facts(spark, root).collect()
    first = batch.lookup_first_fact(spark, root).collect()
    quarterly = batch.latest_positive_quarter(spark, root).collect()

    ciks, entries, non_positive = defaultdict(set), defaultdict(int), defaultdict(int)
    for f in facts:
        key = (f["tag"], f["cy"])
        ciks[key].add(f["cik"])
        entries[key] += 1
        if f["val"] is None or f["val"] <= 0:
            non_positive[key] += 1

    values = {}
    for r in first:
        m = re.fullmatch(r"CY(\d{4})", r["ccp"])
        if KIND[r["tag"]] == "annual" and m:
            values[(r["rank"], int(m.group(1)), r["tag"])] = r["val"]
    for r in quarterly:
        values[(r["rank"], r["cy"], r["tag"])] = r["val"]

    winners = defaultdict(int)
    rows = {(rank, cy) for rank, cy, _ in values}
    for rank, cy in rows:
        for metric in set(METRIC.values()):
            tags = [t for t in METRIC if METRIC[t] == metric]

            def v(t):
                x = values.get((rank, cy, t)) or 0.0
                return abs(x) if metric in ABSOLUTE_METRICS else x

            best = max(v(t) for t in tags)
            for t in tags:
                if (rank, cy, t) in values and v(t) != 0 and v(t) == best:
                    winners[(t, cy)] += 1

    return {k: (len(ciks[k]), entries[k], non_positive[k], winners.get(k, 0)) for k in entries}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_tag_usage_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = expected(spark, root)
    got = {(r["tag"], r["cy"]): (r["companies"], r["entries"], r["non_positive"], r["winners"])
           for r in batch.tag_usage_by_year(spark, root).collect()}
    assert got == want
