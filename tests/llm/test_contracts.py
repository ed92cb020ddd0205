"""Corpus queries compared with plain Python versions over whole small tables, one of them with odd rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tillroll.llm import queries


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(request, spark):
    folder = data_dir(request.param)
    return folder, spark.read.parquet(f"{folder}/documents.parquet").collect()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_exact_copies(spark, corpus):
    folder, docs = corpus
    groups = defaultdict(list)
    for d in docs:
        groups[d["text"] or ""].append(d["doc_id"])
    expected = [(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids]
    assert sorted(rows(queries.exact_copy_groups(spark, folder))) == sorted(expected)


def test_lines(spark, corpus):
    folder, docs = corpus
    key = lambda line: lower(line).strip(" \t\n\x0b\x0c\r")
    owner = {}
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        for line in (d["text"] or "").split("\n"):
            owner.setdefault(key(line), d["doc_id"])
    expected = []
    for d in docs:
        lines = (d["text"] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == d["doc_id"]]
        expected.append((d["doc_id"], len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert sorted(rows(queries.deduplicated_lines(spark, folder))) == sorted(expected)


def test_benchmark_overlap(spark, corpus):
    folder, docs = corpus
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = word.findall(lower(item["text"]))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item["item_id"]))
    expected = []
    for d in docs:
        words, hit, items = word.findall(lower(d["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    items |= found
                    hit |= set(range(i, i + size))
        expected.append((d["doc_id"], len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert sorted(rows(queries.benchmark_overlap(spark, folder))) == sorted(expected)


def test_near_duplicates(spark, corpus):
    folder, docs = corpus
    sets, holders = {}, defaultdict(list)
    for d in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(d["text"]))
        sets[d["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4) if words else 0)}
        for shingle in sets[d["doc_id"]]:
            holders[shingle].append(d["doc_id"])
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, common in Counter(x for shingle in own for x in holders[shingle]).items():
            if 100 * common >= 75 * (len(own) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = [(i, len(own), find(i), find(i) == i) for i, own in sets.items()]
    assert sorted(rows(queries.near_duplicate_groups(spark, folder))) == sorted(expected)


def test_languages(spark, corpus):
    folder, docs = corpus
    by_id = {d["doc_id"]: d for d in docs}
    found = queries.predicted_languages(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(by_id)
    right = []
    for r in found:
        d = by_id[r["doc_id"]]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1
        lettered = any(c.isalpha() for c in d["text"] or "")
        assert (r["lang_pred"] == "und") == (not lettered)
        if r["held_out"] and lettered and d["lang"]:
            right.append(r["lang_pred"] == d["lang"])
    assert sum(right) >= 0.97 * len(right)


def test_mixture(spark, corpus):
    folder, docs = corpus
    found = queries.source_mixture(spark, folder).collect()
    source = {d["doc_id"]: d["source"] for d in docs}
    sizes = {d["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for d in docs}
    total, taken, target = Counter(), Counter(), {}
    for i, size in sizes.items():
        total[source[i]] += size
    for r in found:
        assert r["size"] == sizes[r["doc_id"]] and r["source_size"] == total[source[r["doc_id"]]]
        assert r["taken"] <= 3 * r["size"] and r["taken"] % max(r["size"], 1) == 0
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert len(found) == len(docs)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for s in total:
        assert target[s] <= 3 * total[s] + 1e-6
        assert abs(taken[s] - target[s]) <= 0.01 * target[s] + 20
    assert rows(queries.source_mixture(spark, folder).orderBy("doc_id")) == sorted(tuple(r) for r in found)


def test_shards(spark, corpus):
    folder, docs = corpus
    found = queries.balanced_shards(spark, folder).collect()
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in docs}
    loads, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[text].add(r["shard"])
    assert len(found) == len(docs) and set(loads) == set(range(8))
    assert max(loads.values()) <= 1.02 * min(loads.values()) + max(map(len, texts.values())) // 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
