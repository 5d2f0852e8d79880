"""The CSV exports read back to the tables they render, in the fixed number forms."""

from __future__ import annotations

import math
import os
import re

from pyspark.sql import functions as F

from valuecraft.config import HIGH_PRECISION_MARKERS
from valuecraft.plans import batch
from valuecraft.plans.context import Landing


def test_financials_export_reads_back(spark, tiny):
    table = {(r["ticker"], r["cy"]): r for r in batch.annual_financials(spark, tiny).collect()}
    text = batch.financials_csv_export(spark, tiny).collect()
    assert len(text) == len(table)
    numbers = ["revenue", "netcash", "propertyexp", "shares", "cashasset", "investments", "securities"]
    for t in text:
        row = table[(t["ticker"], int(t["cy"]))]
        for c in numbers:
            if row[c] is None:
                assert t[c] == ""
                continue
            assert re.fullmatch(r"-?\d+(\.\d*[1-9])?", t[c]), t[c]
            assert float(t[c]) == row[c]
        for c in ("startdate", "enddate"):
            assert t[c] == ("" if row[c] is None else row[c].isoformat())
        assert t["entityname"] == (row["entityname"] or "")


def test_prices_export_lines(spark, tiny):
    bars = {(r["interval"], r["ticker"], r["datetime"].strftime("%Y-%m-%d %H:%M")): r
            for r in batch.ingest_quote_files(spark, tiny).collect()}
    lines = batch.prices_csv_export(spark, tiny).collect()
    assert len(lines) == len(bars)
    for line in lines:
        bar = bars[(line["interval"], line["ticker"], line["datetime"])]
        wide = any(m in line["ticker"].upper() for m in HIGH_PRECISION_MARKERS)
        places = 8 if wide else 2
        for c in ("open", "high", "low", "close", "volume"):
            assert re.fullmatch(rf"-?\d+\.\d{{{places}}}", line[c]), line[c]
            assert math.isclose(float(line[c]), bar[c], abs_tol=0.5 * 10 ** -places + 1e-9 * abs(bar[c]))


def _fixed(x, places=2):
    from decimal import ROUND_HALF_UP, Decimal

    return str(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _short(x):
    if x >= 1e12:
        return _fixed(x / 1e12) + "T"
    if x >= 1e9:
        return _fixed(x / 1e9) + "B"
    return _fixed(x / 1e6) + "M"


def test_format_report_matches_python(spark, tiny):
    repriced = {r["ticker"]: r for r in batch.reprice_snapshot(spark, tiny).collect()}
    signals = {r["ticker"]: r for r in batch.buy_signal(spark, tiny).collect()}
    report = batch.format_report(spark, tiny).collect()
    assert {r["ticker"] for r in report} == set(repriced)
    for r in report:
        p, s = repriced[r["ticker"]], signals[r["ticker"]]
        assert r["current_stock_price"] == ("" if p["stockprice_current"] is None else _fixed(p["stockprice_current"]))
        assert r["predicted_stock_price"] == _fixed(s["forecast"] if s["forecast"] is not None else 0.0)
        missing = p["mrkt_cap"] is None
        assert r["market_cap"] == _short(0 if missing else p["mrkt_cap"])
        assert r["intrinsic_value"] == _short(0 if missing else float(p["intrinsic_val"]))
        assert r["recommendation"] == s["recommendation"]


def test_ticker_report_covers_every_priced_ticker(spark, small):
    closes = {r["ticker"]: r["close"] for r in batch.latest_close_asof(spark, small).collect()}
    repriced = {r["ticker"]: r for r in batch.reprice_snapshot(spark, small).collect()}
    report = {r["ticker"]: r for r in batch.ticker_report(spark, small).collect()}
    assert set(report) == set(closes)
    for ticker, r in report.items():
        assert r["current_stock_price"] == _fixed(closes[ticker])
        p = repriced.get(ticker)
        if p is None or p["mrkt_cap"] is None:
            assert (r["market_cap"], r["intrinsic_value"], r["predicted_stock_price"], r["recommendation"]) == \
                ("0.00M", "0.00M", "0.00", "Don't Buy")
            continue
        assert r["market_cap"] == _short(p["mrkt_cap"])
        assert r["intrinsic_value"] == _short(float(p["intrinsic_val"]))
        if r["recommendation"] == "Buy!":
            assert 0.7 * float(p["intrinsic_val"]) > p["mrkt_cap"]
            assert float(r["predicted_stock_price"]) >= round(closes[ticker], 2) - 0.005


def test_financials_export_keeps_names_unchanged(spark, tiny, tmp_path):
    """Names invented for the test hold spaces, quotes, commas and a line break."""
    names = [" leading", "trailing  ", "a  b", 'say "hi"', "one, two", '"', "x\\y", "two\nlines"]
    directory = spark.read.parquet(os.path.join(tiny, "ticker_directory.parquet"))
    name = F.element_at(F.array(*map(F.lit, names)), (F.col("rank") % len(names) + 1).cast("int"))
    directory.withColumn("title", name).write.parquet(str(tmp_path / "ticker_directory.parquet"))
    for table in ("frame_files", "quote_files"):
        os.symlink(os.path.join(tiny, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    financials = Landing(spark, str(tmp_path)).financials
    text = [c for c, kind in financials.dtypes if kind == "string"]
    want = sorted(tuple(r) for r in financials.select(*text).collect())
    got = sorted(tuple(r) for r in batch.financials_csv_export(spark, str(tmp_path)).select(*text).collect())
    assert want and got == want
