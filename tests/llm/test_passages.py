"""Short repeated passages in different surroundings."""

import random

from tillroll.llm.chunk_dedup import dedup_passages


def test_drops_passages_of_just_over_fifty_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice((2, 3, 4, 5, 6, 8, 10)))) for _ in range(5000)]

    def some(n):
        return " ".join(rng.choices(words, k=n))

    docs, planted = [], {}
    for i in range(2000):
        passage = some(rng.randint(51, 60))
        planted[2000 + i] = len(passage)
        docs += [(i, f"{some(30)} {passage} {some(30)}"), (2000 + i, f"{some(40)} {passage} {some(20)}")]
    found = {r["doc_id"]: r["n_dropped"] for r in dedup_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    shares = [found[i] / size for i, size in planted.items()]
    assert not any(found[i] for i in range(2000))
    assert 0.4 < min(shares) and max(shares) <= 1.01
    assert sum(shares) > 0.8 * len(shares)


def test_keeps_common_phrases_in_a_new_order(spark):
    rng = random.Random(6)
    phrases = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(8)) for _ in range(40)]
    docs = [(i, ". ".join(rng.sample(phrases, 40))) for i in range(50)]
    found = dedup_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sum(r["n_dropped"] for r in found) < 0.2 * sum(r["n_bytes"] for r in found)


def test_keeps_the_first_of_overlapping_repeats(spark):
    text = "again and " * 60
    row = dedup_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_dropped"] > 400 and len(row["clean_text"]) >= 80
    assert row["clean_text"] in text and len(row["clean_text"]) + row["n_dropped"] == len(text)
