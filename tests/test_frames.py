"""Filing documents of any length give their facts, and aggregates of numbers are hashed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import compare_rows, spark_rows
from valuecraft.operators import filings
from valuecraft.plans.context import Landing
from valuecraft.sources import frames


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_parsing_entry_by_entry_equals_parsing_whole_documents(spark, request, folder):
    landed = Landing(spark, request.getfixturevalue(folder)).frame_files
    whole, entries = frames.classify_copies(landed), frames.classify_copies(landed, whole_bytes=0)
    plain = ["path", "fetched_at", "tag", "uom", "ccp", "reason", "readable"]
    kept = F.col("readable")  # the header of an unreadable document is of no use
    assert not compare_rows(spark_rows(entries.filter(kept).select(plain)), spark_rows(whole.filter(kept).select(plain)))
    reasons = ["path", "fetched_at", "reason"]
    assert not compare_rows(spark_rows(entries.select(reasons)), spark_rows(whole.select(reasons)))
    facts = [spark_rows(frames.explode_facts(frames.latest_readable(c))) for c in (entries, whole)]
    assert facts[0] and not compare_rows(*facts)


def test_odd_bodies_have_the_same_reason_at_any_length(spark):
    # made-up bodies: no text, cut short, no data array, other JSON values
    bodies = [None, "", " \n", '{"data": [1', '{"data": {"a": 1}}', '{"data": null}', "{}", "[1]", "7", "no",
              '{"data": []}', '{"tag": 5, "data": [null, "x", {"cik": 1}]}']
    landed = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string") \
        .withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))
    reasons = [{r.path: r.reason for r in frames.classify_copies(landed, n).collect()} for n in (-1, 1 << 20)]
    assert reasons[0] == reasons[1]
    assert reasons[0] == dict(zip(map(str, range(12)), ["not_json", "empty", "empty", "not_json"] + ["no_data"] * 5
                                  + ["not_json", None, None]))


def test_a_document_of_150_megabytes_gives_all_its_facts(spark):
    # a made-up frame whose entries carry a long company name
    entry = '{"accn":"a","cik":12,"entityName":"' + "x" * 9000 + '","end":"2020-12-31","val":1.5},'
    body = F.concat(F.lit('{"tag":"Assets","uom":"USD","ccp":"CY2020","data":['),
                    F.expr(f"repeat('{entry}', cast(id as int))"), F.lit('{"cik":7,"end":"2020-12-31","val":3}]}'))
    landed = spark.range(16_800, 16_801, 1, 1).select(
        F.lit("page-1.json").alias("path"), F.lit("2024-01-01").cast("timestamp").alias("fetched_at"), body.alias("body"))
    assert landed.select(F.octet_length("body")).first()[0] > 150_000_000
    facts = frames.ingest_facts(landed).groupBy("tag", "cik").agg(F.count("*"), F.sum("val"), F.max("pos"))
    assert sorted(map(tuple, facts.collect())) == [("Assets", 7, 1, 3.0, 16_800), ("Assets", 12, 16_800, 25_200.0, 16_799)]


def test_aggregates_of_numbers_are_hashed(spark, tiny):
    landing = Landing(spark, tiny)
    for result in (landing.bars, landing.latest_close, filings.company_year_values(
            spark.createDataFrame([], "cik long, cy long, quarter long, tag string, page long, pos long, val double, "
                                      "start_date date, end_date date"))):
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan.replace("ObjectHashAggregate", "")
