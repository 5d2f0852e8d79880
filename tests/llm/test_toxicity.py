"""The toxic-span tagger: its sums against all paths, and planted insults. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from valuecraft.llm import toxicity


def test_word_probabilities_equal_a_sum_over_all_paths():
    random_ = np.random.default_rng(5)
    model = toxicity.SpanModel(np.zeros(1), random_.standard_normal((2, 2)), random_.standard_normal(2))
    scores = random_.standard_normal(11) * 3
    first = np.isin(np.arange(11), [0, 4, 5])
    weight = np.zeros((11, 2))
    for path in itertools.product((0, 1), repeat=11):
        total = sum(scores[t] * s + (model.start[s] if first[t] else model.moves[path[t - 1], s]) for t, s in enumerate(path))
        weight[np.arange(11), path] += np.exp(total)
    assert np.allclose(model.toxic(scores, first), weight[:, 1] / weight.sum(axis=1))


def test_long_chains_equal_one_step_after_another():
    steps = np.random.default_rng(1).random((2, 2, 5000)) + 0.01
    found, product = toxicity._products(steps), np.eye(2)
    for t in range(5000):
        product = product @ steps[:, :, t]
        product /= product.sum()
        assert np.allclose(found[:, :, t], product)


def planted(spark):
    place = random.Random(2)
    ordinary = ["".join(place.choices("abdeghilmnoprstu", k=place.randint(2, 7))) for _ in range(500)]
    rows = []
    for i in range(600):
        words = place.choices(ordinary, k=place.randint(5, 80))
        if i % 4 == 0:
            for _ in range(3):
                words[place.randrange(len(words))] = place.choice(["Zwackhead!", "zwackling", "zwackest", "VILEXO"])
        rows.append((i, " ".join(words), int(i % 4 == 0), 7.0, "old"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double, spans string")


def test_planted_insults_are_found_with_their_place(spark):
    docs = planted(spark)
    model = toxicity.train_spans(docs.drop("toxic"), docs.filter("doc_id < 400").select("doc_id", "toxic"))
    new = docs.filter("doc_id >= 400").union(spark.createDataFrame(
        [(900, None, 0, 0.0, ""), (901, "", 0, 0.0, ""), (902, " \t\n", 0, 0.0, ""), (None, "so nice", 0, 0.0, ""),
         (903, "é\x1c zwackling, vilexo  ha", 1, 0.0, "")], docs.schema))
    for r in toxicity.tag_toxic_spans(new, model).collect():
        assert (r["score"] >= 0.5) == r["toxic"], r
        found = " ".join(r["text"][s["start"]:s["end"]] for s in r["spans"]).split()
        assert found == [w for w in (r["text"] or "").split() if w.lower().startswith(("zwack", "vilexo"))]
    assert toxicity.tag_toxic_spans(docs.filter("false"), model).count() == 0


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = planted(spark)
    for labels in (docs.filter("false"), docs.filter("toxic = 0")):
        model = toxicity.train_spans(docs, labels)
        assert toxicity.tag_toxic_spans(docs, model).filter("score >= 0.5").count() == 0


def test_held_out_labels_are_predicted(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.scored_documents(spark, path)
    labels = spark.read.parquet(f"{path}/labels.parquet")
    found = scored.filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg(F.expr("if(toxic = 1, predicted, null)"))).first()
    assert found[0] >= 0.97 and found[1] >= 0.85
    assert scored.count() == spark.read.parquet(f"{path}/documents.parquet").count()
