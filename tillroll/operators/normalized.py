"""Normalizing staged sales into entities, links and a margin dictionary,
and rebuilding wide rows from them.

The four entities differ only in their columns, so one description drives
member discovery, key assignment and linking for all of them. Members compare
NULL-safely: a missing attribute is a member like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.operators.keys import assign_keys, new_members


# Invoices that one task joins with their links; the links take some 100 MB there.
INVOICES_PER_PART = 200_000


@dataclass(frozen=True)
class Entity:
    name: str
    table: str
    link_table: str
    dim_table: str
    id_col: str
    # (stage column, entity column) pairs of the natural key.
    keys: tuple[tuple[str, str], ...]

    @property
    def stage_cols(self) -> list[str]:
        return [s for s, _ in self.keys]

    @property
    def entity_cols(self) -> list[str]:
        return [e for _, e in self.keys]


ENTITIES = (
    Entity("branch", "nds.branches", "nds.invoice_branches", "dds.dim_branches", "branch_id",
           (("branch", "branch_name"), ("city", "city"))),
    Entity("customer", "nds.customers", "nds.invoice_customers", "dds.dim_customers", "customer_id",
           (("customer_type", "customer_type"), ("gender", "gender"))),
    Entity("payment", "nds.payments", "nds.invoice_payments", "dds.dim_payments", "payment_id",
           (("payment", "payment_method"),)),
    Entity("product", "nds.products", "nds.invoice_products", "dds.dim_products", "product_id",
           (("product_line", "product_line"),)),
)


def _null_safe(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


def member_sets(stage: DataFrame) -> DataFrame:
    """The members that occur together in a sale, with first date and rank.

    There are far fewer of these sets than sales, and they name every member of every entity.
    """
    cols = dict.fromkeys([*(c for e in ENTITIES for c in e.stage_cols), "gross_margin_perc"])
    return stage.groupBy(*cols).agg(F.min("date").alias("date"), F.min("load_rank").alias("load_rank"))


def members_of(batch: DataFrame, cols: list[str], names: list[str], rank: str = "load_rank") -> DataFrame:
    """Distinct members of a batch with first sale date and first load rank."""
    return batch.groupBy(*[F.col(c).alias(n) for c, n in zip(cols, names)]).agg(
        F.min("date").alias("first_date"), F.min(rank).alias("first_rank")
    )


def stamp_history(df: DataFrame, start: str | Column = "first_date") -> DataFrame:
    """History columns of a new member: open-ended, current, version 1."""
    start_col = F.col(start) if isinstance(start, str) else start
    return df.withColumns(
        {
            "start_ts": start_col.cast("date"),
            "end_ts": F.lit(S.OPEN_END).cast("date"),
            "is_current": F.lit(True),
            "version": F.lit(1).cast("smallint"),
        }
    )


def new_entity_rows(batch: DataFrame, existing: DataFrame, entity: Entity) -> DataFrame:
    """Unseen members of one entity with fresh ids and history columns."""
    members = members_of(batch, entity.stage_cols, entity.entity_cols)
    fresh = new_members(members, existing, entity.entity_cols)
    keyed = assign_keys(fresh, existing, entity.id_col, entity.entity_cols, first_date="first_rank")
    return stamp_history(keyed)


def new_margin_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    members = members_of(batch, ["gross_margin_perc"], ["gross_margin_perc"])
    fresh = new_members(members, existing, ["gross_margin_perc"])
    return assign_keys(fresh, existing, "gross_margin_perc_id", ["gross_margin_perc"], first_date="first_rank")


def invoices_of(batch: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One invoice row per sale, the margin replaced by its dictionary id."""
    d = dictionary.select(F.col("gross_margin_perc").alias("_m"), "gross_margin_perc_id")
    joined = batch.join(d, batch["gross_margin_perc"].eqNullSafe(d["_m"]), "left")
    return joined.select(
        "invoice_id", "unit_price", "quantity", "tax", "total", "time", "cogs",
        "gross_margin_perc_id", "gross_income", "rating", "date",
    )


def links_of(batch: DataFrame, members: DataFrame, entity: Entity) -> DataFrame:
    """(invoice_id, entity id, date) for each sale, matching the natural key NULL-safely."""
    m = members.select(entity.id_col, *[F.col(c).alias(f"_m_{c}") for c in entity.entity_cols])
    cond = _null_safe(batch, m, [(s, f"_m_{e}") for s, e in entity.keys])
    return batch.join(m, cond, "left").select("invoice_id", entity.id_col, "date")


def with_links(invoices: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """Invoices with the ids of their four members; an invoice without a link gets a NULL id.

    Links join on (invoice_id, date). All five tables are dealt alike into parts small enough for hash
    joins, which spares sorting every table by its text keys.
    """
    keys = ["invoice_id", "date"]
    parts = 1 + invoices.count() // INVOICES_PER_PART

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, *keys)

    return reduce(lambda wide, e: wide.join(dealt(links[e.name]).hint("shuffle_hash"), keys, "left"), ENTITIES, dealt(invoices))


def denormalize(linked: DataFrame, entities: dict[str, DataFrame], dictionary: DataFrame) -> DataFrame:
    """Rebuild wide sale rows from linked invoices: their measures plus the four members and the margin.

    Entities and the dictionary are small lookups. An invoice without a link keeps NULL attributes.
    """
    wide = linked
    for entity in ENTITIES:
        ent = entities[entity.name].select(entity.id_col, *entity.entity_cols)
        wide = wide.join(ent, entity.id_col, "left")
    d = dictionary.select("gross_margin_perc_id", "gross_margin_perc")
    return wide.join(d, "gross_margin_perc_id", "left")


def wide_to_stage(wide: DataFrame) -> DataFrame:
    """Wide rows back in stage columns."""
    return wide.select(
        "invoice_id", F.col("branch_name").alias("branch"), "city", "customer_type", "gender",
        "product_line", "unit_price", "quantity", "tax", "total", "date", "time",
        F.col("payment_method").alias("payment"), "cogs", "gross_margin_perc", "gross_income", "rating",
    )
