"""The text operators on small tables with odd rows: nulls, blanks, ties, repeats, long
texts and columns whose names clash with their own. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuecraft.llm import bpe, grading, host_rules, packing, sharding, shingles

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PLACE = random.Random(4)
WORDS = ["".join(PLACE.choice("abcdefgo") for _ in range(PLACE.randint(1, 8))) for _ in range(3000)]


def words(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def odd_texts() -> list[str | None]:
    base = words(300, 1)
    near = [" ".join(base[:k] + words(len(base) - k, k)) for k in range(200, 300, 7)]
    return [None, "", " \t\n", "one", "One", "a b c", " ".join(base), " ".join(base).upper(), *near, *near[:3],
            "same line here\nsame line here\n\n\nother", "spam eggs " * 40, " ".join(words(30_000, 2)),
            "x" * 20_000, "漢字 🙂 é ü  \r\n  end ", "<|endoftext|> # * $ % & | < >", "a\x0bb\x0cc\x1cd"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 20, t, f"host{i % 3}" if i % 5 else None, 1, "x", 0) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, shard string, kept int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def text_of(docs) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def test_shards_hold_every_row_and_nearly_equal_bytes(spark, empty):
    texts = [" ".join(words(random.Random(i).randint(1, 80), i)) for i in range(3000)] + ["hot text"] * 1500 + [None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("slot", F.lit("old"))
    got = sharding.shard_by_bytes(table, 7).collect()
    assert {r["doc_id"]: r["text"] for r in got} == dict(enumerate(texts)) and len(got) == len(texts)
    sizes = Counter()
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 8
        sizes[r["shard"]] += r["size"]
    largest = max(r["size"] for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 2 * largest + 0.01 * max(sizes.values())
    for shard in range(7):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))
    assert sharding.shard_by_bytes(empty, 7).count() == 0


def measures(text: str) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        covered |= set(range(i, i + 5)) if times[w] > 1 else set()
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), len(found) < 10 or 100 * len(covered) > 20 * len(found))


def test_measures_equal_a_plain_count(docs, empty):
    texts = text_of(docs)
    got = host_rules.judge_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        found = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert found == measures(texts[r["doc_id"]]), texts[r["doc_id"]][:50]
    assert host_rules.judge_documents(empty).count() == 0


def test_only_hosts_that_keep_failing_are_rejected(spark):
    good, bad = " ".join(words(50, 3)), "too short"
    hosts = {"fine": (95, 5), "broken": (20, 180), "tiny": (1, 1), None: (1, 9)}
    rows = [(t, h) for h, (g, b) in hosts.items() for t in [good] * g + [bad] * b]
    rows += [(good, f"other{i}") for i in range(40)]
    table = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(rows)], "doc_id long, text string, source string")
    got = host_rules.judge_documents(table)
    rejected = {r["source"] for r in got.filter("NOT base_failed AND NOT kept").select("source").distinct().collect()}
    assert rejected == {"broken"}
    assert got.filter("base_failed AND kept").count() == 0


def test_near_copies_equal_all_pairs(docs, empty):
    sets = {}
    for i, t in text_of(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    low[i] = min(low[i], low[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingles.group_near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), low[i]) for i in sets}
    assert shingles.group_near_copies(empty).count() == 0


def test_one_of_each_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(words(40, i)) for i in range(50, 54))
    rows = [(5, a), (5, a), (3, a), (None, b), (None, b), (7, c), (7, a), (8, d), (None, d), (9, None), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in shingles.keep_one_of_each(spark, table, "").collect()]
    assert Counter(got) == Counter([(3, a), (None, b), (7, c), (8, d), (9, None), (9, None)])


def test_large_family_is_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(shingles, "TILE_ROWS", 6)
    base = words(200, 9)
    texts = [" ".join(base[:160 + i] + words(i % 4, i)) for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in shingles.group_near_copies(table).collect()} == {0}


def test_packing_places_every_id_once_without_padding(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), 256).toPandas()
    for doc_id, text in text_of(docs).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        pieces = got[got.doc_id == doc_id].sort_values("start")
        assert np.concatenate(list(pieces.ids)).tolist() == ids
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]] and set(pieces.doc_tokens) == {len(ids)}
        assert [zlib.crc32(np.array(i, "<u4").tobytes()) for i in pieces.ids] == pieces.ids_crc32.tolist()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum().bit_count() == 1 and sequence.length.sum() <= 256
    assert packing.pack_documents(empty, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).count() == 0


def test_packed_texts_hold_their_ids(spark, docs):
    got = packing.pack_texts(spark, docs, "").collect()
    assert got and all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in got)


def test_bpe_equals_the_public_encoder_and_decodes_back(docs, empty):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    v = bpe.vocabulary(path)
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, special_tokens={},
                               mergeable_ranks={token: rank for rank, token in bpe.token_bytes(path).items()})
    texts = text_of(docs)
    for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect():
        assert r["ids"] == public.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()
    for r in bpe.digest_round_trip(docs, path).collect():
        text = texts[r["doc_id"]]
        ids = public.encode_ordinary(text)
        assert (r["n_tokens"], r["decoded_sha256"]) == (len(ids), hashlib.sha256(text.encode()).hexdigest())
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert bpe.digest_round_trip(empty, path).count() == 0
    mixed = ["".join(PLACE.choices(" \n\t ab'sZé漢9!_\x1c\x85 ", k=60)) for _ in range(500)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in v.encode(mixed)] == [public.encode_ordinary(t) for t in mixed]
    assert bpe.encode_texts(empty, path).count() == 0


def test_grades_hold_on_unseen_documents(spark, empty):
    def text(i: int, grade: int) -> str:
        found = words(60, i)
        return " ".join([w + "%%%" for w in found] if grade == 0 else found[:-1] + ["horrid"] if grade == 1 else found)
    rows = [(i, text(i, i % 3), i % 3) for i in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = grading.train_grades(table.filter("doc_id < 900").drop("grade"), table.drop("text"))
    assert model.thresholds[0] < model.thresholds[1]
    unseen = table.filter("doc_id >= 900").union(spark.createDataFrame([(-1, None, 0), (-2, "  ", 0)], table.schema))
    got = grading.grade_documents(unseen.withColumn("kept", F.lit("old")), model).collect()
    assert len(got) == 302 and all(0 <= r["expected_grade"] <= 2 for r in got)
    assert sum(r["kept"] == (r["grade"] == 2) for r in got) >= 0.97 * len(got)
    assert not any(r["kept"] for r in got if r["doc_id"] < 0)
    assert grading.grade_documents(empty, model).count() == 0


def test_shingles_ignore_case_and_white_space():
    assert np.array_equal(shingles.shingle_set("A b c d e f"), shingles.shingle_set("a  B c\nd e f"))
