"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark`` (Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.chunk_dedup import dedup_passages
from tillroll.llm.decontaminate import find_benchmark_passages
from tillroll.llm.importance import select_quality
from tillroll.llm.language_id import identify, labelled_samples
from tillroll.llm.line_runs import dedup_lines
from tillroll.llm.near_dedup import near_groups
from tillroll.llm.radix_dedup import exact_copies
from tillroll.llm.ranked_search import rank_documents
from tillroll.llm.shard_balance import assign_shards
from tillroll.llm.source_mix import mix_sources
from tillroll.llm.token_packs import pack_tokens
from tillroll.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents already have."""
    return dedup_passages(table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    samples = labelled_samples(docs.where(~held_out))
    return identify(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document, so that the sources meet their target sizes."""
    return mix_sources(table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact_copies(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the items these come from."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-equal texts and whether it is the one that stays."""
    return near_groups(table(spark, folder, "documents"))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight for clean text and whether the sample takes it."""
    return select_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, those dropped as repeats, and a digest of the rest."""
    return dedup_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal bytes."""
    return assign_shards(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids in sequences of 2,048; the rank file lies in the folder that TOKENIZER_DIR names."""
    return pack_tokens(table(spark, folder, "documents"),
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic; a third of the documents is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
