"""Each stage of the corpus pipeline on planted cases, odd rows and columns named like its own."""

import random

import pytest

import corpus_pipeline

OWN_NAMES = ["n_hit", "n_words", "items", "clean_text", "copy", "copies", "kept_id", "row", "a.b", "col", "size", "kept"]
STAGES = dict(corpus_pipeline.STAGES)


def words(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("bdfgklmn") + rng.choice(["ab", "el", "in", "os"]) + str(rng.randrange(40)) for _ in range(n))


PASSAGE = words(1, 12)
TEXTS = [
    (1, words(2)), (2, words(2) + " end"), (3, words(3) + " " + PASSAGE + " " + words(4)), (4, PASSAGE), (5, None), (5, None), (6, ""),
    (None, words(5)), *((10 + i, words(100 + i)) for i in range(20)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(10 + i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` int" for c in OWN_NAMES)
    rows = [(i, t, None, "ab"[n % 2], len(t or ""), *range(len(OWN_NAMES))) for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("name", STAGES)
def test_stage_keeps_columns_and_takes_no_rows(spark, docs, folder, name):
    found = STAGES[name](spark, docs, folder)
    assert STAGES[name](spark, docs.limit(0), folder).collect() == []
    rows = found.collect()
    assert rows
    if name != "sharding":
        assert found.dtypes == docs.dtypes
        assert all(tuple(r)[5:] == tuple(range(len(OWN_NAMES))) for r in rows)


def test_what_the_stages_decide(spark, docs, folder):
    def ids(name):
        return sorted((r["doc_id"] or 0) for r in STAGES[name](spark, docs, folder).collect())

    everything = sorted(i or 0 for i, _ in TEXTS)
    assert ids("near_duplicates") == [i for i in everything if i != 2]
    assert ids("decontamination") == [i for i in everything if i != 4]
    cut = next(r for r in STAGES["decontamination"](spark, docs, folder).collect() if r["doc_id"] == 3)
    assert cut["text"].split() == (words(3) + " " + words(4)).split() and cut["n_chars"] == len(cut["text"])
    assert ids("sharding") == everything
    assert set(range(10, 30)) <= set(ids("quality"))
