"""The quote-feed streams: a rerun (a restart from the checkpoint with nothing
new) changes nothing, and the final state agrees with batch answers computed
from the same quotes."""

from __future__ import annotations

import os

import pytest

from compare import compare_rows, spark_rows
from valuecraft.config import DEFAULT_SETTINGS as S
from valuecraft.plans import batch, live


def _rows(df):
    return spark_rows(df)


@pytest.mark.parametrize("name", ["dedup_live_quotes", "stream_latest_quotes", "stream_daily_bars",
                                  "live_reprice_stream", "live_screen_alerts"])
def test_rerun_changes_nothing(spark, tiny, name):
    job = getattr(live, name)
    first = _rows(job(spark, tiny))
    again = _rows(job(spark, tiny))
    assert first
    assert not compare_rows(again, first)


def test_live_reprice_uses_latest_quote(spark, tiny):
    latest = {r["symbol"]: r for r in live.stream_latest_quotes(spark, tiny).collect()}
    snap = {r["ticker"] for r in batch.feature_table(spark, tiny).collect() if r["date"] == S.snapshot_date}
    got = live.live_reprice_stream(spark, tiny).collect()
    assert {r["ticker"] for r in got} == snap & set(latest)
    for r in got:
        q = latest[r["ticker"]]
        assert (r["quote_time"], r["price"]) == (q["quote_time"], q["price"])
        want_flag = r["mrkt_intrinsic_ratio"] is not None and S.screen_low <= r["mrkt_intrinsic_ratio"] <= S.margin
        assert bool(r["in_screen"]) == want_flag


def test_screen_alert_is_earliest_screening_quote(spark, tiny):
    alerts = {r["ticker"]: r["quote_id"] for r in live.live_screen_alerts(spark, tiny).collect()}
    companies = {r["ticker"]: r for r in batch.reprice_snapshot(spark, tiny).collect()}
    want = {}
    for q in sorted(live.dedup_live_quotes(spark, tiny).collect(), key=lambda q: (q["quote_time"], q["quote_id"])):
        c = companies.get(q["symbol"])
        known = c and c["shares"] is not None and c["intrinsic_val"] is not None
        if known and q["symbol"] not in want and q["price"] and q["price"] > 0:
            value = float(c["intrinsic_val"])  # without a positive value the ratio is 0
            ratio = round(c["shares"] * round(q["price"], 2) / value, 4) if value > 0 else 0
            if S.screen_low <= ratio <= S.margin:
                want[q["symbol"]] = q["quote_id"]
    assert alerts == want


def test_new_companies_count_without_a_new_quote(spark, tiny, tmp_path):
    """The directory first lacks half of its companies."""
    for table in ("frame_files", "quote_files", "live_quotes"):
        os.symlink(os.path.join(tiny, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    directory = spark.read.parquet(os.path.join(tiny, "ticker_directory.parquet"))
    half, root = str(tmp_path / "ticker_directory.parquet"), str(tmp_path)
    directory.filter("rank % 2 = 0").write.parquet(half)
    before = live.live_reprice_stream(spark, root).count()
    directory.filter("rank % 2 = 1").write.mode("append").parquet(half)
    assert not compare_rows(_rows(live.live_reprice_stream(spark, root)), _rows(live.live_reprice_stream(spark, tiny)))
    assert live.live_reprice_stream(spark, root).count() > before
    assert not compare_rows(_rows(live.live_screen_alerts(spark, root)), _rows(live.live_screen_alerts(spark, tiny)))
