"""Mixing corpus sources to target sizes by entropy balancing."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.storage import checkpointed, small_side
from tillroll.operators.keys import number_rows

ROUNDING_ROWS = 20_000
NEWTON_STEPS = 60
CLOSE = 1e-9
MOVES = 8


def source_targets(sources: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Share the sources' total size by weight; a target stops at ``cap`` times its source's size, the rest is shared anew.

    ``sources`` (source, size) get ``weights`` in turn, by code point with null last. Adds number and
    target. Each round of sharing is one aggregation that tells what a weight of 1 is worth among the sources
    that have not reached their limit.
    """
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "number")
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1
    rows = checkpointed(numbered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    total = rows.agg(F.sum("size")).first()[0] or 0
    limit, share = cap * F.col("size"), 0.0
    while True:
        below = (F.col("size") > 0) & (limit >= share * F.col("weight"))
        weight, full = rows.agg(F.sum(F.when(below, F.col("weight"))), F.sum(F.when(~below, limit))).first()
        again = (total - (full or 0)) / weight if weight else math.inf
        if again <= share or not weight:
            break
        share = again
    target = F.least(limit.cast("double"), F.lit(share) * F.col("weight")) if weight else limit.cast("double")
    return rows.withColumn("target", target).drop("weight")


def balanced_rates(cells: DataFrame, margins: Sequence[str], cap: float = 3.0) -> DataFrame:
    """Rates that bring the expected sizes of every margin's values to their targets.

    ``cells`` has a row for each combination of the columns ``margins``, its size ``cell_size``, and for each
    margin m the target ``target_m`` of its value. Adds ``rate``.

    Of all document rates up to ``cap`` that meet the targets, entropy balancing takes
    those closest to 1 in relative entropy: the product of one factor per margin value.
    The factors' logarithms solve a convex dual. Each Newton step is one Spark
    aggregation: documents with the same margin values share their rate, so their
    summed sizes give gradient and Hessian exactly. Values of one margin are
    disjoint, which makes its Hessian diagonal; several margins are solved in turn.
    """
    tilts = [f"tilt_{m}" for m in margins]
    rate = F.least(F.exp(sum((F.col(t) for t in tilts), F.lit(0.0))), F.lit(float(cap)))
    cells = cells.select("*", *[F.lit(0.0).alias(t) for t in tilts])
    for step in range(NEWTON_STEPS * len(margins)):
        name = margins[step % len(margins)]
        tilt, target, expected = F.col(f"tilt_{name}"), F.col(f"target_{name}"), F.col("expected")
        newton = F.least(tilt + (target - expected) / expected, F.lit(math.log(cap)))
        cells = checkpointed(
            cells.withColumn("expected", F.sum(F.col("cell_size") * rate).over(Window.partitionBy(name)))
            .withColumn("off", F.when(expected > 0, F.abs(expected - target) / F.greatest(target, F.lit(1.0))))
            .withColumn(f"tilt_{name}", F.when(expected > 0, newton).otherwise(tilt)))
        off = cells.agg(F.max("off")).first()[0] or 0.0
        if off < CLOSE and (len(margins) == 1 or step >= len(margins)):
            break
    return cells.withColumn("rate", rate).drop("expected", "off", *tilts)


def whole_copies(sizes: Sequence[int], rates: Sequence[float], cap: int) -> list[int]:
    """Round rates to whole copies, carrying what each rounding adds or lacks to the next document.

    With sizes in falling order the error left over is at most half the last document that could take it. Up
    to ``MOVES`` copies then move between two documents whose difference in size makes up for most of that error.
    """
    carried, copies = 0.0, []
    for size, rate in zip(sizes, rates):
        wanted = rate * size + carried
        n = min(cap, max(0, round(wanted / size))) if size else int(round(rate))
        copies.append(n)
        carried = wanted - n * size
    for _ in range(MOVES):
        more = [i for i, n in enumerate(copies) if n < cap and sizes[i]]
        fewer = [i for i, n in enumerate(copies) if n > 0 and sizes[i]][::-1]
        if not carried or not more or not fewer:
            break
        gained, lost = np.array(sizes)[more], np.array(sizes)[fewer]
        above = np.searchsorted(lost, gained - carried)
        near = np.stack([above, above - 1]).clip(0, len(lost) - 1)
        left = carried - (gained - lost[near])
        side, best = np.unravel_index(np.abs(left).argmin(), left.shape)
        if abs(left[side, best]) >= abs(carried):
            break
        copies[more[best]] += 1
        copies[fewer[near[side, best]]] -= 1
        carried = float(left[side, best])
    return copies


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """Choose how many copies of each document make the sources' sizes meet their targets.

    A text's size is its number of words between ASCII white space (null: 0). Sources,
    sorted by code point with null last, get ``weights`` in turn and share the size of
    the whole corpus; see :func:`source_targets`. Rates come from
    :func:`balanced_rates` and are rounded within groups of about ``ROUNDING_ROWS``
    documents of a source, so a dominant source is rounded by many tasks. The result
    depends on the rows alone, not on their order.

    Returns doc_id, size, source_size, target, taken and copies, one row per row of
    ``docs``; an empty corpus gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = checkpointed(docs.select("doc_id", "source", size.alias("size")))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")), weights, cap)
    cells = sources.select("*", F.col("size").alias("cell_size"), F.col("target").alias("target_source"))
    per_source = checkpointed(balanced_rates(cells, ["source"], cap).select(
        F.col("source").alias("name"), F.col("size").alias("source_size"), "target", "rate", "number",
        F.ceil(F.col("n") / ROUNDING_ROWS).alias("parts")))

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        copies = np.array(whole_copies(group["size"].tolist(), group["rate"].tolist(), cap), np.int64)
        return group.assign(copies=copies, taken=copies * group["size"])[
            ["doc_id", "size", "source_size", "target", "taken", "copies"]]

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(small_side(per_source), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.col("parts")))
        .select("doc_id", "size", "source_size", "target", "rate", "number", "part")
        .groupBy("number", "part")
        .applyInPandas(rounded, f"doc_id {id_type}, size long, source_size long, target double, taken long, copies long")
    )
