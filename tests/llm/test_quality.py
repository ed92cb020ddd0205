"""Junk made of the same words as clean text."""

import random

from tillroll.llm.importance import select_quality


def test_rejects_repeated_phrases_of_ordinary_words(spark):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("ab", "el", "in", "os", "ur", "ate", "ing", "orm")]
    clean = [(i, " ".join(rng.choices(words, k=80))) for i in range(400)]
    # Made up for the test: phrases of two to four words, over and over.
    junk = [(1000 + i, " ".join(rng.sample(words, 2 + i % 3) * 25)) for i in range(30)]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in clean[:300]], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in select_quality(docs, labels).where("kept").collect()}
    assert not any(i in kept for i, _ in junk)
    assert sum(i in kept for i, _ in clean) >= 0.95 * len(clean)
