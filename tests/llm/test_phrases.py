"""Phrase mining against a plain count of every word sequence. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from valuecraft.llm import phrases

SCHEMA = "lang string, text string, phrase string, n int"


def plain(docs, min_count: int = 10, top: int = 2000) -> set[tuple]:
    times: dict[str, Counter] = {}
    for lang, text in docs:
        found = times.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                found.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    rows = set()
    for lang, f in times.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in often.items():
            if len(p) == 3:
                inside[p[:2]], inside[p[1:]] = max(inside[p[:2]], a), max(inside[p[1:]], a)
        scored = []
        for p, a in often.items():
            if 100 * inside[p] < 50 * a or len(p) == 3:
                cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return rows


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 3000)
    place = random.Random(3)
    common = ["new york city", "Ab c d", "É\x1cx ü", "to be or not", "a a a a", "x\ty  z", "ſ K"]
    docs = [(place.choice(["en", "de", None, "und"]),
             "".join(place.choice(common + ["w%d" % place.randint(0, 30)]) + place.choice([" "] * 9 + [". ", "\x0b", "\r\n", "?"])
                     for _ in range(place.randint(1, 120)))) for _ in range(300)]
    docs += [("en", None), ("en", ""), ("fr", " \t\n"), ("fr", "only once"), ("en", "long day " * 20_000)] + [docs[0]] * 50
    table = spark.createDataFrame([(*d, "old", 1) for d in docs], SCHEMA)
    for limits in ((10, 2000), (3, 7)):
        found = phrases.find_phrases(table, *limits)
        assert {tuple(r) for r in found.collect()} == plain(docs, *limits)
    assert phrases.find_phrases(table.filter("false")).count() == 0
    assert phrases.find_phrases(table.filter("text = 'only once'")).count() == 0


def test_several_levels_of_merging_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 100)
    monkeypatch.setattr(phrases, "MERGED_AT_ONCE_BITS", 2)
    monkeypatch.setattr(phrases, "WORDS_PER_BUCKET", 5)
    docs = [("en", " ".join(random.Random(i).choices("abcdefghijkl", k=30))) for i in range(200)]
    found = phrases.find_phrases(spark.createDataFrame(docs, "lang string, text string"))
    assert {tuple(r) for r in found.collect()} == plain(docs)


def test_packing_is_reversible():
    for bits in (1, 7, 21, 32):
        packing = phrases.Packing(bits)
        words = np.random.default_rng(bits).integers(0, 1 << bits, (3, 1000), dtype=np.uint64)
        assert np.array_equal(packing.words(*packing.split(*words)), words)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_of_documents(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("lang", "text").collect()]
    assert {tuple(r) for r in phrases.document_phrases(spark, path).collect()} == plain(docs)
