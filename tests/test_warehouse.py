"""The stored warehouse: builds, refreshes and answers equal the jobs that compute everything anew."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import compare_rows, spark_rows
from valuecraft.config import DEFAULT_SETTINGS
from valuecraft.operators import model as mdl
from valuecraft.plans import batch, warehouse
from valuecraft.plans.context import Landing
from valuecraft.plans.incremental import FactStore
from valuecraft.sources import frames

SPLIT = f"TIMESTAMP '{DEFAULT_SETTINGS.batch_split}'"


def wanted(spark, root):
    """Every stored table as the single jobs compute it."""
    L = Landing(spark, root)
    prices = L.universe_prices
    return {"facts": L.facts, "financials": L.financials, "features": L.features,
            "prices_monthly": prices.filter("interval = '1mo'"), "prices_daily": prices.filter("interval = '1d'"),
            "train_data": L.features.filter(F.col("date") <= F.lit(DEFAULT_SETTINGS.train_through)),
            "test_data": L.features.filter(F.col("date") == F.lit(DEFAULT_SETTINGS.holdout_date)),
            "quarantine_frames": batch.unreadable_frames(spark, root)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_a_refreshed_warehouse_equals_a_full_build(spark, request, folder, tmp_path, monkeypatch):
    root = request.getfixturevalue(folder)
    w = warehouse.Warehouse(spark, root, str(tmp_path)).update(F.expr(f"fetched_at < {SPLIT}"))
    old = {(r["ticker"], r["date"]): r for r in w.table("features").collect()}
    parsed = []
    real = frames.classify_copies
    monkeypatch.setattr(frames, "classify_copies", lambda rows: parsed.append(rows.count()) or real(rows))
    w.update()
    monkeypatch.undo()
    later = spark.read.parquet(f"{root}/frame_files.parquet").filter(f"fetched_at >= {SPLIT}")
    assert parsed == [later.count()]  # only the new copies
    for name, rows in wanted(spark, root).items():
        assert not compare_rows(spark_rows(w.table(name).select(*rows.columns)), spark_rows(rows)), name

    new = {(r["ticker"], r["date"]): r for r in w.table("features").collect()}
    changes = {(r["ticker"], r["date"]): r for r in w.table("changes").collect()}
    assert set(changes) == set(old) | set(new)
    for key, r in changes.items():
        a, b = old.get(key), new.get(key)
        assert r["change"] == ("insert" if a is None else "delete" if b is None else "same" if str(a) == str(b) else "update"), (a, b)
        assert (r["old_intrinsic_val"], r["new_intrinsic_val"]) == (a and a["intrinsic_val"], b and b["intrinsic_val"])

    manifest = w.published.current()
    monkeypatch.setattr(mdl, "train_price_model", None)  # nothing new: no training, no new version
    assert w.update().published.current() == manifest
    monkeypatch.undo()
    again = warehouse.Warehouse(spark, root, str(tmp_path)).answers()
    report = {r["ticker"]: r for r in batch.ticker_report(spark, root).collect()}
    places = [{r["ticker"]: r["position"] for r in job(spark, root).collect()}
              for job in (batch.ranked_tickers, batch.undervalued_screen)]
    rows = again.collect()
    assert sorted(r["ticker"] for r in rows) == sorted(set(report) | set(places[0])) and set(rows) == set(again.collect())
    for r in rows:
        assert (r["position"], r["screen_position"]) == tuple(p.get(r["ticker"]) for p in places)
        known = report.get(r["ticker"])
        for column in ("current_stock_price", "market_cap", "intrinsic_value"):
            assert r[column] == (known[column] if known else {"current_stock_price": ""}.get(column, "0.00M"))


def test_a_stopped_build_publishes_nothing_and_can_start_again(spark, tiny, tmp_path, monkeypatch):
    w = warehouse.Warehouse(spark, tiny, str(tmp_path))
    train = mdl.train_price_model

    def stop(*_):
        raise KeyboardInterrupt
    monkeypatch.setattr(mdl, "train_price_model", stop)
    with pytest.raises(KeyboardInterrupt):
        w.update()
    assert w.published.current()["tables"] == {}
    monkeypatch.setattr(mdl, "train_price_model", train)
    w.update()
    for name in ("facts", "features"):
        rows = wanted(spark, tiny)[name]
        assert not compare_rows(spark_rows(w.table(name).select(*rows.columns)), spark_rows(rows)), name
    assert all(os.path.basename(m) for m in w.published._manifests()) and w.published.unused() == []


def test_a_newer_empty_document_removes_the_old_facts(spark, tmp_path):
    """Made-up documents: the second copy of a page no longer holds an entry."""
    page = "frames/us-gaap/Revenues/USD/CY2020/page-1.json"
    def copy(day, entries):
        body = json.dumps({"tag": "Revenues", "uom": "USD", "ccp": "CY2020", "data": entries})
        return spark.createDataFrame([(page, day, body)], "path string, day string, body string").select(
            "path", F.col("day").cast("timestamp").alias("fetched_at"), "body")
    store = FactStore(spark, str(tmp_path))
    store.ingest(copy("2024-01-01", [{"cik": 1, "val": 5}]), "one")
    assert store.current().count() == 1
    store.ingest(copy("2024-02-01", []), "two")
    assert store.current().count() == 0
    store.ingest(copy("2024-01-15", [{"cik": 1, "val": 7}]), "late")
    assert store.current().count() == 0
