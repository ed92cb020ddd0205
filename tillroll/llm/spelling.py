"""Spelling variants of frequent words, found through pairs of trie nodes.

Every prefix of a word is a node of a trie, every suffix a node of the trie of reversed
words. Two words that differ in one letter have the same pair of nodes around it; if one
word lacks a letter of the other, the pair around that letter is the pair at the gap. So
all words one edit apart meet on equal pairs of integers, and no others do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.arrow_text import small_batches
from tillroll.llm.line_runs import ascii_lower
from tillroll.llm.storage import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHALLOW = 3


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row per run of Latin letters in the whole texts, with A-Z lower-cased: doc_id and word. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", ascii_lower(F.col("word")).alias("word"))


def shared_length(a: str, b: str) -> int:
    """How many letters two words have in common at their beginnings."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the nodes on each word's path from the root; the words arrive in code-point order.

    Nodes under ``SHALLOW`` letters lie in several partitions, so their letters are their
    number (below 0). Deeper ones belong to one partition and are counted there.
    """
    number, last, path = TaskContext.get().partitionId() << 40, "", [0]
    for batch in small_batches(batches):
        nodes, bounds = [], [0]
        for word in batch.column("spelled").to_pylist():
            same = shared_length(last, word)
            del path[same + 1:]
            for depth in range(same + 1, len(word) + 1):
                if depth < SHALLOW:
                    path.append(path[-1] * (1 << 21) - ord(word[depth - 1]))
                else:
                    number += 1
                    path.append(number)
            nodes.extend(path)
            bounds.append(len(nodes))
            last = word
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.array(nodes, np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("word"), lists], ["word", "nodes"])


def trie_nodes(words: DataFrame, spelled: str | Column = "word") -> DataFrame:
    """The trie nodes of each distinct word, from the root to its end: word and nodes.

    Words are split among tasks by their first ``SHALLOW`` letters and sorted, so a task keeps one
    path in memory. The last node's number follows the words' order.
    """
    rows = words.select("word", (F.col(spelled) if isinstance(spelled, str) else spelled).alias("spelled"))
    ranged = rows.repartitionByRange(F.substring("spelled", 1, SHALLOW)).sortWithinPartitions("spelled")
    return checkpointed(ranged.mapInArrow(_numbered, "word string, nodes array<bigint>"))  # other range bounds would number anew


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n) with near words: id, n_near and best, the near word of largest n (ties: the first in order).

    Words are near if they differ by one inserted, deleted or replaced letter. Each word adds
    one row per letter left out and one per gap. What the rows of a pair of nodes need of each other
    is two best words and three counts, so a pair that many words share is never listed crosswise.
    """
    forward = trie_nodes(words).withColumnRenamed("nodes", "heads")
    backward = trie_nodes(words, F.reverse("word")).select("word", F.col("nodes").alias("tails"))
    paths = words.join(forward, "word").join(backward, "word").select(
        F.element_at("heads", -1).alias("id"), "n", "heads", "tails", F.split("word", "").alias("letters"))
    last = F.size("heads") - 1

    def left_out(i: Column) -> Column:
        """Without letter i; of equal neighbours only the first counts as deleted, as the result is the same."""
        repeat = (i > 0) & (F.get("letters", i) == F.get("letters", i - 1))
        return F.struct(F.get("heads", i).alias("head"), F.get("tails", last - i - 1).alias("tail"),
                        F.when(repeat, F.lit("replaced")).otherwise(F.lit("deleted")).alias("edit"))

    def gap(i: Column) -> Column:
        return F.struct(F.get("heads", i).alias("head"), F.get("tails", last - i).alias("tail"), F.lit("whole").alias("edit"))

    places = F.concat(F.transform(F.sequence(F.lit(0), last - 1), left_out), F.transform(F.sequence(F.lit(0), last), gap))
    pairs = paths.select("id", "n", F.explode(places).alias("at")).select(
        F.struct((-F.col("n")).alias("order"), "id").alias("own"), "at.*")

    together = Window.partitionBy("head", "tail")
    ordered = together.orderBy("own").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole, deleted = F.col("edit") == "whole", F.col("edit") == "deleted"
    met = pairs.select(
        "own", "edit", F.count("*").over(together).alias("n_pair"),
        F.count(F.when(~whole, 1)).over(together).alias("n_changed"),
        F.count(F.when(deleted, 1)).over(together).alias("n_deleted"),
        F.nth_value(F.when(~whole, F.col("own")), 1, True).over(ordered).alias("first"),
        F.nth_value(F.when(~whole, F.col("own")), 2, True).over(ordered).alias("second"),
        F.nth_value(F.when(deleted, F.col("own")), 1, True).over(ordered).alias("longer"),
        F.nth_value(F.when(whole, F.col("own")), 1, True).over(ordered).alias("shorter"),
    ).where("n_pair > 1")
    other = F.when(F.col("first") == F.col("own"), F.col("second")).otherwise(F.col("first"))
    found = met.select(
        F.col("own.id").alias("id"),
        F.when(whole, F.col("n_deleted")).otherwise(
            F.col("n_changed") - 1 + F.when(deleted & F.col("shorter").isNotNull(), 1).otherwise(0)).alias("n_near"),
        F.when(whole, F.col("longer")).when(deleted, F.least(other, "shorter")).otherwise(other).alias("best"))
    near = found.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return forward.select("word", F.element_at("heads", -1).alias("id")).join(near, "id", "left")


def roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: id and root, from id and form.

    Every form is several times as frequent as its word, so chains end, and each step doubles the way covered.
    """
    found = checkpointed(forms.select("id", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if found.join(ahead, "root", "left_semi").isEmpty():
            return found
        found = checkpointed(found.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root")))


def group_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Link each frequent word to the much more frequent word that it is probably a misspelling of.

    ``occurrences`` has a row per occurrence of a ``word``. Words of at least ``least_letters`` letters
    that occur at least ``least_count`` times take part; null words don't. A word's form is its near
    word of largest n, if that n is at least ``ratio`` times its own (from 2 on).

    Returns word, form, root (the word at the end of the chain of forms, itself without a form), n,
    n_near and form_n, one row per word that takes part. Long words cost memory by their length only.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could run in circles")
    words = checkpointed(occurrences.groupBy("word").agg(F.count("*").alias("n")).where(
        (F.char_length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = checkpointed(words.join(near_words(words), "word").select(
        "word", "n", "id", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best")).alias("best")))
    chains = roots(near.where("best IS NOT NULL").select("id", F.col("best.id").alias("form")))
    named = near.select(F.col("id").alias("other_id"), F.col("word").alias("other"))
    with_form = near.join(named.withColumnRenamed("other", "form"), F.col("best.id") == F.col("other_id"), "left").drop("other_id")
    return (
        with_form.join(chains, "id", "left")
        .join(named, F.col("root") == F.col("other_id"), "left")
        .select("word", "form", F.coalesce("other", "word").alias("root"), "n", "n_near", (-F.col("best.order")).alias("form_n"))
    )
