"""Incremental ingestion and the financials upsert end equal to the batch
jobs over everything, and rerunning them changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import compare_rows, spark_rows
from valuecraft.plans import batch, incremental
from valuecraft.plans.context import Landing


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_incremental_facts_equal_batch(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = spark_rows(batch.ingest_fact_frames(spark, root))
    columns = batch.ingest_fact_frames(spark, root).columns
    first = spark_rows(incremental.incremental_fact_ingest(spark, root).select(*columns))
    assert not compare_rows(first, want)
    again = spark_rows(incremental.incremental_fact_ingest(spark, root).select(*columns))
    assert not compare_rows(again, first)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_incremental_quotes_equal_batch(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = batch.ingest_quote_files(spark, root)
    expected = spark_rows(want)
    got = spark_rows(incremental.incremental_quote_ingest(spark, root).select(*want.columns))
    assert not compare_rows(got, expected)
    again = spark_rows(incremental.incremental_quote_ingest(spark, root).select(*want.columns))
    assert not compare_rows(again, got)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_merge_financials_classifies_changes(spark, request, folder):
    root = request.getfixturevalue(folder)
    split = F.lit(dt.datetime(2024, 3, 1))
    old = {(r["ticker"], r["cy"]): tuple(r) for r in
           Landing(spark, root, frame_filter=F.col("fetched_at") < split).financials.collect()}
    new = {(r["ticker"], r["cy"]): tuple(r) for r in Landing(spark, root).financials.collect()}
    got = {(r["ticker"], r["cy"]): r["change"] for r in incremental.merge_financials(spark, root).collect()}
    assert set(got) == set(old) | set(new)
    for k, change in got.items():
        if k not in old:
            assert change == "insert"
        elif k not in new:
            assert change == "delete"
        else:
            assert change == ("same" if old[k] == new[k] else "update"), k
    again = {(r["ticker"], r["cy"]): r["change"] for r in incremental.merge_financials(spark, root).collect()}
    assert again == got
