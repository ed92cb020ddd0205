"""From raw documents to training shards: each stage works on what the one before it kept.

Every stage but the last returns documents with the columns it was given, whatever their names.
A null text counts as empty: no stage rejects it for its text. Rows that share a doc_id are
decided on together: all of them stay if one of them does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.decontaminate import find_benchmark_passages
from tillroll.llm.importance import select_quality
from tillroll.llm.near_dedup import near_groups
from tillroll.llm.queries import table
from tillroll.llm.shard_balance import assign_shards
from tillroll.llm.source_mix import mix_sources
from tillroll.llm.storage import saved, small_side

MOST_COVERED = 0.5


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is among ``ids``."""
    ids = small_side(saved(ids.select(F.col("doc_id").alias("kept_id")).distinct(), "kept"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _only(docs, select_quality(docs, table(spark, folder, "labels")).where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return _only(docs, near_groups(docs).where("kept"))


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents of which they cover most."""
    others = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c != "text"]
    found = find_benchmark_passages(docs.select("text", F.struct(*others).alias("row")), table(spark, folder, "benchmark"), keep=["row"])
    changed, row = F.col("n_hit") > 0, F.col("row")

    def column(name: str) -> Column:
        if name == "text":
            return F.col("clean_text")
        if name == "n_chars":
            return F.when(changed, F.char_length("clean_text")).otherwise(row.getField(name))
        return row.getField(name)

    return found.where(F.col("n_hit") <= MOST_COVERED * F.col("n_words")).select(
        *(column(c).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target sizes."""
    copies = saved(mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")), "copies")
    rows = docs.select(F.struct("*").alias("row")).join(small_side(copies), F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document of the mix to a training shard."""
    return assign_shards(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmarks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result stored for the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
