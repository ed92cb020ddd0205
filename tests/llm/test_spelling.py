"""Spelling variants against a brute-force search over all pairs of words."""

import random
from collections import Counter

from tillroll.llm.spelling import group_variants, letter_runs


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    near = {w: sorted((x for x in counts if one_edit_apart(w, x)), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: own[0] if own and counts[own[0]] >= ratio * counts[w] else None for w, own in near.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found(spark, words: list[str], **kw) -> dict[str, tuple]:
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    return {r["word"]: tuple(r)[1:] for r in group_variants(rows, **kw).collect()}


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abñ", k=rng.randint(4, 7))) for _ in range(700)} | {"aaaaaa", "aaaaa", "baaaaa", "aaaaaab"}
    counts = {w: rng.choice([1, 2, 3, 9, 20, 110]) for w in sorted(words)}
    assert found(spark, [w for w, n in counts.items() for _ in range(n)], least_letters=4, least_count=1) == brute_force(counts)


def test_limits_long_words_and_nulls(spark):
    long = "ab" * 20_000
    words = ["planet"] * 30 + ["planett"] * 5 + ["plannet"] * 4 + ["plane"] * 50 + [long] * 25 + [long + "x"] * 5 + [None] * 9
    assert found(spark, words) == brute_force({k: n for k, n in Counter(words).items() if k and n >= 5 and len(k) >= 6})
    assert found(spark, []) == {}


def test_many_words_that_differ_in_one_letter(spark):
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 3000)]
    words = [f"river{x}" for x in letters]
    result = found(spark, words + words[7:8], least_count=1, ratio=2)
    assert all(r[3] == len(letters) - 1 for r in result.values())
    assert result[words[0]][:2] == (words[7], words[7]) and result[words[7]][:2] == (None, words[7])


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été 4you-AND Œme×x"), (2, None), (None, "")], "doc_id long, text string")
    assert [r["word"] for r in letter_runs(docs).collect()] == ["Été", "you", "and", "me×x"]
