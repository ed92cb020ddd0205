"""Line deduplication against levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType

from tillroll.llm.storage import checkpointed, saved

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["line_hash", "line_check"]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def line_keys(docs: DataFrame, least: int = 10) -> DataFrame:
    """Hashes of all lines whose key has at least ``least`` characters: doc_id, version, position, hash and check.

    ``version`` tells rows that share a doc_id but not a text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("version"),
                        F.posexplode(F.split(ascii_lower(text), "\n", -1)).alias("position", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return lines.withColumn("line", key).where(F.char_length("line") >= least).select(
        "doc_id", "version", "position", F.xxhash64("line").alias("line_hash"),
        F.xxhash64(F.lit("check"), F.col("line")).alias("line_check"))


class LineRuns:
    """The line keys seen so far, each with the first document that held it.

    Every batch adds one sorted run to level 0. When a level holds ``fanout`` runs
    they are merged into one run of the next level, so a key is rewritten once per
    level and a batch meets few runs. Runs never share a key.
    """

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def known(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add the keys of a batch that no earlier batch held; batches come in order of doc_id."""
        fresh = lines.groupBy(*KEY).agg(F.min("doc_id").alias("owner"))
        known = self.known()
        if known is not None:
            fresh = fresh.join(known.hint("merge"), KEY, "left_anti")
        self.levels[0].append(saved(fresh.sortWithinPartitions(*KEY), "run"))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                merged = reduce(DataFrame.unionByName, level).repartition(*KEY).sortWithinPartitions(*KEY)
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(saved(merged, "run"))
                self.levels[depth] = []

    def repeated(self, lines: DataFrame) -> DataFrame:
        """The lines whose key an earlier document holds."""
        known = self.known()
        if known is None:
            return lines.limit(0)
        later = F.col("owner").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("owner"))
        return lines.join(known, KEY).where(later).select("doc_id", "version", "position")


def batch_bounds(lines: DataFrame, batches: int) -> list:
    """Values of doc_id that divide the lines into batches of similar size."""
    if isinstance(lines.schema["doc_id"].dataType, NumericType):
        return lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    ids = lines.where("doc_id IS NOT NULL").groupBy("doc_id").count().orderBy(F.xxhash64("doc_id")).limit(1000)
    ordered = [r["doc_id"] for r in ids.orderBy("doc_id").collect()]
    return [ordered[len(ordered) * i // batches] for i in range(1, batches)] if ordered else []


def dedup_lines(docs: DataFrame, batches: int = 6, least: int = 10) -> DataFrame:
    """Drop lines that a document with a smaller doc_id already holds.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased; keys under ``least`` characters are never dropped. The corpus passes
    through :class:`LineRuns` in ``batches`` ranges of doc_id. A null text is one empty
    line. A null doc_id comes after all others, and rows without one count as a single
    document, as do rows that repeat a doc_id.

    Returns doc_id, n_lines, n_dropped and kept_text, one row per row of ``docs``.
    """
    lines = checkpointed(line_keys(docs, least))
    bounds = batch_bounds(lines, batches)
    runs, low = LineRuns(), None
    for high in [*sorted(set(bounds)), None]:
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add((batch if high is None else batch.where(F.col("doc_id") <= high)).where("doc_id IS NOT NULL"))
        low = high
    runs.add(lines.where("doc_id IS NULL"))

    dropped = runs.repeated(lines).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set("position")).alias("dropped")).select(
        F.col("doc_id").alias("dropped_id"), F.col("version").alias("dropped_version"), "dropped")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version")).join(
        dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("version") == F.col("dropped_version")), "left")
    rows = rows.select("doc_id", "text", "dropped", F.split("text", "\n", -1).alias("lines"))

    def between(i: Column) -> Column:
        """The lines between two dropped ones."""
        after = F.when(i == 0, F.lit(-1)).otherwise(F.get("dropped", i - 1))
        before = F.coalesce(F.get("dropped", i), F.size("lines"))
        return F.slice("lines", after + 2, before - after - 1)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), between)), "\n")
    return rows.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"))
