"""Stored dimension members that are spelling variants of each other, mapped to one survivor."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tillroll.operators import normalized as N
from tillroll.operators.conform import SPELLINGS, folded, listed_spelling
from tillroll.sources.warehouse import Warehouse


def member_survivors(wh: Warehouse) -> DataFrame:
    """Each member of the four business dimensions with the one that stands for all its variants.

    Variants are the members whose sales :func:`conform_members` gives the same values; a missing
    value matches only itself. The member with most facts survives, then the smaller attributes.
    """
    linked = F.array(*[F.struct(F.lit(e.name).alias("entity"), F.col(e.id_col).alias("member_id")) for e in N.ENTITIES])
    sales = wh.read("dds.fact_sales").select(F.explode(linked).alias("m")).groupBy("m.entity", "m.member_id").agg(
        F.count("*").alias("n_sales"))

    def members(entity: N.Entity) -> DataFrame:
        attributes = [F.col(c) for c in entity.entity_cols] + [F.lit(None).cast("string")]
        meanings = [folded(e) if s == "city" else listed_spelling(s, F.col(e)) if s in SPELLINGS else F.col(e) for s, e in entity.keys]
        return wh.read(entity.dim_table).select(
            F.lit(entity.name).alias("entity"), F.col(entity.id_col).alias("member_id"), attributes[0].alias("attr1"),
            attributes[1].alias("attr2"),
            meanings[0].alias("_m1"), (meanings[1] if len(meanings) > 1 else F.lit(None).cast("string")).alias("_m2"))

    found = reduce(DataFrame.unionByName, map(members, N.ENTITIES)).join(sales, ["entity", "member_id"], "left").fillna(0, "n_sales")
    variants = Window.partitionBy("entity", "_m1", "_m2").orderBy(
        F.desc("n_sales"), F.asc_nulls_first("attr1"), F.asc_nulls_first("attr2"))
    return found.select(
        "entity", "attr1", "attr2", "member_id", F.first("member_id").over(variants).alias("survivor_id"),
        F.first("attr1").over(variants).alias("survivor1"), F.first("attr2").over(variants).alias("survivor2"), "n_sales")


def store_survivors(wh: Warehouse) -> None:
    """Bring the stored map ``dds.member_survivors`` up to date; facts and dimensions stay as they are."""
    wh.create(side_tables=True)
    wh.overwrite("dds.member_survivors", member_survivors(wh))
