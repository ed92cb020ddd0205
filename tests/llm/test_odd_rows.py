"""Every corpus operator on no rows at all, and on nulls, repeated rows and columns named like its own."""

import os

import pytest

from tillroll.llm.chunk_dedup import dedup_passages
from tillroll.llm.decontaminate import find_benchmark_passages
from tillroll.llm.importance import select_quality
from tillroll.llm.language_id import identify, labelled_samples
from tillroll.llm.line_runs import dedup_lines
from tillroll.llm.near_dedup import near_groups
from tillroll.llm.radix_dedup import exact_copies
from tillroll.llm.shard_balance import assign_shards
from tillroll.llm.source_mix import mix_sources
from tillroll.llm.token_packs import pack_tokens

COLUMNS = "doc_id long, text string, lang string, source string, key long, size string, digest string, node long, version int"
LONG = "one two three four five six seven eight nine ten eleven twelve. " * 3
ROWS = [(1, LONG, "en", "a"), (1, LONG, "en", "a"), (None, LONG, None, None), (None, None, None, None), (2, "", "en", ""),
        (3, None, "en", "a"), (4, " \n\n ", None, "b")]

OPERATORS = {
    "passages": dedup_passages,
    "languages": lambda docs: identify(docs, labelled_samples(docs)),
    "mix": mix_sources,
    "copies": exact_copies,
    "benchmark": lambda docs: find_benchmark_passages(docs, docs.selectExpr("doc_id item_id", "text")),
    "near": near_groups,
    "quality": lambda docs: select_quality(docs, docs.selectExpr("doc_id", "1 quality", "0 toxic")),
    "lines": dedup_lines,
    "shards": assign_shards,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_keeps_every_row(spark, name):
    rows = [(*r, 5, "x", "y", 6, 7) for r in ROWS]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = OPERATORS[name](docs).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    assert OPERATORS[name](spark.createDataFrame([], COLUMNS)).collect() == []


def test_packed_tokens_decode_to_the_texts(spark):
    import numpy as np

    from tillroll.llm.token_packs import vocabulary

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["", "é  b\n\n c", LONG * 40, LONG, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = {}
    for r in pack_tokens(docs, path, capacity=64).collect():
        ids, bounds = np.frombuffer(r["input_ids"], np.int32), r["cu_seqlens"]
        assert len(ids) == 64 and bounds[-1] == r["n_tokens"] <= 64
        for doc, at, low, high in zip(r["doc_ids"], r["doc_offsets"], bounds, bounds[1:]):
            pieces[doc, at] = ids[low:high].tolist()
    words = vocabulary(path)
    for i, text in enumerate(texts):
        ids = [x for (doc, _), own in sorted(pieces.items()) if doc == i for x in own]
        assert ids[-1] == words.end and words.encoding.decode(ids[:-1]) == (text or "")


def test_lines_of_documents_with_text_ids(spark):
    docs = spark.createDataFrame([("b", "a line to keep\nshort"), ("a", "A line to keep "), (None, "a line to keep")], "doc_id string, text string")
    found = {r["doc_id"]: r["kept_text"] for r in dedup_lines(docs).collect()}
    assert found == {"a": "A line to keep ", "b": "short", None: ""}
