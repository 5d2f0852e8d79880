"""The quote feed landing in parts: however it is split, stopped or redelivered, the
tables hold every quote once and equal the answers over the whole feed."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import compare_rows, duck, reference_rows, spark_rows
from valuecraft.plans import live
from valuecraft.plans.reference_sql import DEDUP_LIVE_QUOTES_SQL, STREAM_DAILY_BARS_SQL, STREAM_LATEST_QUOTES_SQL

JOBS = ((live.dedup_live_quotes, DEDUP_LIVE_QUOTES_SQL), (live.stream_latest_quotes, STREAM_LATEST_QUOTES_SQL),
        (live.stream_daily_bars, STREAM_DAILY_BARS_SQL))


@pytest.mark.parametrize("as_folder", [False, True])
def test_feed_in_parts_keeps_every_quote(spark, odd, tmp_path, as_folder):
    feed = pq.read_table(os.path.join(odd, "live_quotes.parquet"))
    # the newest arrivals land first, and one part lands twice
    third = feed.num_rows // 3 + 1
    parts = [feed.slice(2 * third), feed.slice(0, third), feed.slice(0, third), feed.slice(third, third)]
    target = tmp_path / "live_quotes.parquet" if as_folder else tmp_path
    target.mkdir(exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, str(target / f"live_quotes-{i}.parquet"))
        live.stream_latest_quotes(spark, str(tmp_path))
    con = duck(odd)
    for job, sql in JOBS:
        got = job(spark, str(tmp_path))
        assert not compare_rows(spark_rows(got), reference_rows(con, sql, got.columns))
