"""Odd pages, ids and hosts: nothing is lost, and time grows with the input only. All texts are made up."""

from __future__ import annotations

import time

import pytest

from valuecraft.llm import grading, host_rules
from valuecraft.llm.html_blocks import split_blocks

GOOD = " ".join(f"word{i}" for i in range(30))
BAD = "too short"


@pytest.mark.parametrize("unit", ["<a", "<div>x", "</p><div>", '<a "', "<a \"'>", "</script", "<svg>"])
def test_splitting_takes_linear_time(unit):
    def seconds(length):
        start = time.process_time()
        split_blocks(unit * (length // len(unit)))
        return time.process_time() - start
    assert seconds(1_600_000) < 0.5 + 16 * seconds(200_000)  # eight times the text; 64 times if quadratic


@pytest.mark.parametrize("page, want", [
    ("a<p title='>'>b", ["a", "b"]),
    ("<p>a <b c", ["a <b c"]),
    ("a<!-- <p> b", ["a"]),
    ("<div><p>a</div>b", ["a", "b"]),
])
def test_blocks_of_odd_markup(page, want):
    assert [b.text for b in split_blocks(page)] == want


def test_rules_judge_rows_that_share_an_id_singly(spark):
    docs = spark.createDataFrame([(1, GOOD, "a", 7), (1, BAD, "a", 8), (None, BAD, None, 9), (None, GOOD, None, 10)],
                                 "doc_id long, text string, source string, base_failed int")
    kept = host_rules.keep_well_formed(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["base_failed"] for r in kept.collect()) == [7, 10]
    assert host_rules.keep_well_formed(spark, docs.limit(0), "").count() == 0


def test_small_hosts_are_judged_by_more_than_chance(spark):
    """Hosts of one to three documents that all fail at the same rate; one large host that always fails."""
    rows = [(f"h{h}", (h * 7 + k * 3) % 10 < 3) for h in range(600) for k in range(h % 3 + 1)]
    rows += [("bad", True)] * 200
    measured = spark.createDataFrame(rows, "source string, base_failed boolean")
    assert [r["source"] for r in host_rules.failing_hosts(measured, 0.5).collect()] == ["bad"]


def test_without_ratings_texts_with_words_stay(spark):
    docs = spark.createDataFrame([(1, GOOD), (2, " "), (3, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    for table in (docs, docs.limit(0)):
        model = grading.train_grades(table, none)
        graded = grading.grade_documents(table, model)
        assert [r["doc_id"] for r in graded.filter("kept").collect()] == [r["doc_id"] for r in table.limit(1).collect()]
