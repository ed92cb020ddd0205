"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import ranked_search
from tillroll.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n, total = len(counts), sum(x[2] for x in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c, length in counts:
            m = 10 + 90 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms_of(text)) if t in c)
            if score > 0:
                scores.append((-score, (i is not None, i)))
        found += [(item, rank, key[1], -s) for rank, (s, key) in enumerate(sorted(scores)[:k], 1)]
    return found


def rows_of(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()), key=repr)


@pytest.mark.parametrize("block_rows", [64, 1 << 14])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(ranked_search, "BLOCK_ROWS", block_rows)
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300])))) for i in range(700)]
    docs += [(1000 + i, "w7 w250, copies!") for i in range(200)]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)] + [("copies", "W250 copies W7")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert rows_of(found) == sorted(brute_force(docs, items), key=repr)


def test_odd_rows(spark, monkeypatch):
    docs = [("b", "apple"), ("a", "apple"), ("a", "apple"), (None, "apple pie"), ("c", None), ("d", ""), ("e", "apple " * 50_000), ("f", "pear")]
    items = [(1, "apple"), (2, None), (3, ""), (None, "pie"), (4, "missing"), (5, "pear"), (5, "pie")]
    merged = [(1, "apple"), (None, "pie"), (5, "pear pie")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id string, text string, score int, terms string")
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, rank int")
    assert rows_of(rank_documents(frame, asked)) == sorted(brute_force(docs, merged), key=repr)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 5)
    assert rows_of(rank_documents(frame, asked)) == sorted(brute_force(docs, merged), key=repr)
    assert rank_documents(frame.limit(0), asked).collect() == [] == rank_documents(frame, asked.limit(0)).collect()
