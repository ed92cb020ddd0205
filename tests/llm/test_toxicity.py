"""Toxicity scores on held-out rows, odd rows and renumbered documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.toxicity import FollowTheLeader, fit_toxicity, score_toxicity

WORDS = [f"{a}{b}" for a in "bdfgklmn" for b in ("ab", "el", "in", "os", "ur", "ate", "ing", "orm")]
INSULTS = ["blockhead", "nitwit"]


def made_up_corpus(n: int, seed: int = 3) -> list[tuple[int, str, int]]:
    """Random words; a fifth of the texts also hold insults. Made up for the test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(5, 120))
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return rows


def scores(spark, rows, learn, shift=0):
    docs = spark.createDataFrame([(i + shift, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i + shift, y) for i, _, y in rows if learn(i)], "doc_id long, toxic int")
    return {r["doc_id"] - shift: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}


def test_finds_held_out_toxic_texts_whatever_the_ids(spark):
    rows = made_up_corpus(900)
    found = scores(spark, rows, lambda i: i < 600)
    held_out = [(found[i], toxic) for i, _, toxic in rows if i >= 600]
    assert sum(r["predicted"] == toxic for r, toxic in held_out) >= 0.98 * len(held_out)
    assert all(r["predicted"] == 0 for r, toxic in held_out if not toxic)
    again = scores(spark, rows, lambda i: i < 600, shift=7_000)
    assert {i: r["score"] for i, r in found.items()} == {i: r["score"] for i, r in again.items()}


def test_odd_rows(spark):
    odd = [(1, None, "x"), (1, None, "x"), (2, "", "y"), (None, "nitwit", "z"), (3, "é" * 100_000, None), (4, "nitwit " * 50_000, "")]
    docs = spark.createDataFrame(odd, "doc_id int, text string, score string").withColumn("toxic", F.lit(5))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (9, 1)], "doc_id int, toxic int")
    found = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(found) == len(odd) and all(0 <= r["score"] <= 1 for r in found)
    plain = score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()
    assert {r["score"] for r in plain} == {0.5}
    assert score_toxicity(docs.limit(0), {}).collect() == []


def test_weights_of_rare_features_stay_zero():
    model = FollowTheLeader(8)
    for i in range(60):
        model.learn(np.array([0, 1] if i % 2 else [0]), i % 2)
    model.learn(np.array([5]), 1)
    weights = model.weights()
    assert weights[1] > 0 and weights[5] == 0
