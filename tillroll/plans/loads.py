"""Warehouse load jobs: feed -> stage -> normalized store -> star.

A load takes a set of business days. It admits sales over the whole feed
(an invoice conflicting anywhere is rejected everywhere), replaces the stage
partitions of those days, grows the margin dictionary and the four entities
with unseen members, replaces the days' invoices and links, then publishes
unseen dimension members and calendar dates before replacing the days' fact
partitions. Every step reads what the previous step stored, so a rerun of
the same days changes nothing and a rerun after an interruption repairs the
partial days.

New members are numbered in the order the days are loaded (``load_rank``),
then by natural key. For a range load the rank is the date itself, which
gives the same ids as loading the days one by one in date order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.calendar import calendar_id
from tillroll.functions.parsing import parse_sale_date
from tillroll.operators import normalized as N
from tillroll.operators.admit import (
    admitted_sales, broadcast_if_few, conflicting_invoices, lines_to_load, quarantine, repeated_ids, sold_once, unsettled)
from tillroll.operators.checks import check_primary_key, raise_on_violations
from tillroll.operators.history import city_counts, cityless_branches, prevailing_cities, scd2_merge, version_on_date
from tillroll.operators.keys import new_members
from tillroll.operators.ledger import InvoiceLedger
from tillroll.operators.star import calendar_members, holiday_flags, with_holiday_flag
from tillroll.operators.validate import annotate_lines, with_arrival_day
from tillroll.sources.feed import Feed
from tillroll.session import checkpoint_root
from tillroll.sources.warehouse import Warehouse, changed_partitions


def run_concurrently(tasks: list) -> None:
    """Submit independent Spark jobs together and wait for all; the first error is raised.

    Small writes to different tables then share the executors instead of
    running one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        for f in futures:
            f.result()


def days_between(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


@dataclass
class DaySet:
    """The business days of one load and the rank that orders new members.

    ``ranks`` maps a day to its load position; without it the day itself is
    the rank (date order).
    """

    days: list[dt.date]
    ranks: DataFrame | None = None
    contiguous: bool = field(default=False)

    @classmethod
    def between(cls, lo: dt.date, hi: dt.date) -> "DaySet":
        return cls(days_between(lo, hi), contiguous=True)

    @classmethod
    def single(cls, day: dt.date) -> "DaySet":
        return cls([day], contiguous=True)

    def predicate(self, col: str = "date") -> Column:
        if self.contiguous and self.days:
            return F.col(col).between(F.lit(min(self.days)), F.lit(max(self.days)))
        return F.col(col).isin(self.days)

    def calendar_predicate(self) -> Column:
        """Whether ``calendar_id`` is one of the days."""
        ids = [int(d.strftime("%Y%m%d")) for d in self.days]
        return F.col("calendar_id").between(min(ids), max(ids)) if self.contiguous and ids else F.col("calendar_id").isin(ids)

    def with_rank(self, df: DataFrame) -> DataFrame:
        if self.ranks is None:
            return df.withColumn("load_rank", F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")).cast("long"))
        return df.join(self.ranks.select("date", F.col("rank").cast("long").alias("load_rank")), "date", "left")


@dataclass
class Loader:
    """Loads business days into a warehouse.

    With ``branch_history`` on, a branch is one member keyed by its code whose
    city is tracked as type-2 history: a move closes the current version and
    opens the next one, and each sale links to the version valid on its date.
    Days may be loaded in any order and again. Without it, as by default, each
    (branch, city) pair is its own member.

    With ``ledger`` on, a load reads only feed files that no earlier load has read, and
    takes the rest from the warehouse's :class:`InvoiceLedger`. This suits feeds that only
    grow: a line that was read stays. Without it every load reads the whole feed.

    With ``resume`` on, a load compares each table's days with what is stored and writes those
    that differ, so a backfill that was stopped writes only what it still lacks.
    """

    spark: SparkSession
    feed: Feed
    warehouse: Warehouse
    holiday_calendar: str = "base"
    branch_history: bool = False
    ledger: bool = False
    resume: bool = False
    _shared: tuple[DaySet, DataFrame] | None = field(default=None, init=False, repr=False)

    def _replace_days(self, table: str, rows: DataFrame, days: DaySet, in_days: bool = False) -> None:
        replace = self.warehouse.replace_changed_days if self.resume else self.warehouse.replace_days
        replace(table, rows, days.days, in_days)

    # ---- stage -----------------------------------------------------------
    def load_stage(self, days: DaySet) -> DaySet:
        """Admit the feed, replace the days' stage partitions, refresh the quarantine.

        An invoice of an earlier day may have turned into a conflict since that
        day was loaded. Such days are replaced too; returns all days replaced,
        which the later layers must load. A sale that is stored on a day which
        this load doesn't replace is an error, raised before anything is written.
        """
        self.warehouse.create(side_tables=True)
        if self.ledger:
            return self._load_stage_from_ledger(days)[0]
        with ExitStack() as kept:
            # Parsed once: the stage and the quarantine share the lines.
            lines = kept.enter_context(self.parsed_lines(days))
            stored = self.stored_outside(days)
            has_other_days = not stored.isEmpty()
            if has_other_days:
                conflicts = conflicting_invoices(unsettled(lines))
                revoked = stored.join(conflicts, "invoice_id", "left_semi").select("date").distinct().collect()
                if revoked:
                    days = DaySet(days.days + sorted(r["date"] for r in revoked), days.ranks)
                    kept.close()
                    lines = kept.enter_context(self.parsed_lines(days))
            sales = sold_once(lines).unionByName(admitted_sales(unsettled(lines), days.predicate("parsed.date")))
            if has_other_days:
                raise_on_violations(self.stored_elsewhere(sales, days), "sales cannot be loaded")
            self._replace_days("stage.sales", sales, days)
            self.write_quarantine(unsettled(lines))
            return days

    @contextmanager
    def parsed_lines(self, days: DaySet) -> Iterator[DataFrame]:
        """What a load of the days needs of the feed's lines (:func:`lines_to_load`), parsed and stored meanwhile."""
        if self._shared and {*days.days} <= {*self._shared[0].days}:
            yield self._shared[1].where(F.col("line").isNotNull() | days.predicate())
            return
        repeated = repeated_ids(self.feed.lines).persist(StorageLevel.MEMORY_AND_DISK)
        marks = broadcast_if_few(repeated)
        annotated = annotate_lines(self.feed.lines, self.feed.files)
        lines = lines_to_load(annotated, marks, days.predicate("parsed.date")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines.count()  # stored before several jobs ask for them at once
            yield lines
        finally:
            lines.unpersist()
            repeated.unpersist()

    @contextmanager
    def sharing_lines(self, days: DaySet) -> Iterator[None]:
        """Loads of any of the days that run meanwhile parse the feed once between them; it must stay the same."""
        with self.parsed_lines(days) as lines:
            self._shared = days, lines
            try:
                yield
            finally:
                self._shared = None

    def _load_stage_from_ledger(self, days: DaySet) -> tuple[DaySet, int, DataFrame | None]:
        """Take in the new feed files and replace the days' stage partitions; also returns the load's number and files.

        An invoice has one date in the ledger or is a conflict, so none can be stored on two days.
        """
        wh, ledger = self.warehouse, InvoiceLedger(self.warehouse)
        load, files, lines = ledger.new_files(self.feed)
        if lines is not None:
            ledger.absorb(lines, self.feed.files, load)
            conflicts = ledger.read("conflicts", load).where(F.col("load") == load)
            dates = DaySet([r[0] for r in conflicts.select("sale_date").distinct().collect()])
            stored = self.stored_outside(days, dates).join(conflicts, "invoice_id", "left_semi")
            revoked = stored.select("date").distinct().collect()
            if revoked:
                days = DaySet(days.days + sorted(r["date"] for r in revoked), days.ranks)
            ledger.refresh_quarantine(load)
        self._replace_days("stage.sales", ledger.sales(days.predicate("sale_date"), load), days)
        return days, load, files

    def stored_outside(self, days: DaySet, among: DaySet | None = None) -> DataFrame:
        """invoice_id and date of what stage or star hold on days other than ``days`` (only those of ``among``, if given).

        Both are read, since a stopped load may have left them apart.
        """
        stage = self.warehouse.read("stage.sales").where(~days.predicate())
        facts = self.warehouse.read("dds.fact_sales").where(~days.calendar_predicate())
        if among is not None:
            stage, facts = stage.where(among.predicate()), facts.where(among.calendar_predicate())
        return stage.select("invoice_id", "date").unionByName(
            facts.select("invoice_id", F.to_date(F.col("calendar_id").cast("string"), "yyyyMMdd").alias("date")))

    def stored_elsewhere(self, sales: DataFrame, days: DaySet) -> DataFrame:
        """The sales that are stored on a day other than ``days``, as violations."""
        return self.stored_outside(days).select("invoice_id").distinct().join(sales, "invoice_id", "left_semi").select(
            F.lit("stage.sales").alias("table_name"), F.lit("stored_on_another_day").alias("check_name"),
            F.col("invoice_id").alias("key_value"), F.lit(1).cast("bigint").alias("n"))

    def write_quarantine(self, annotated: DataFrame) -> None:
        """Refused lines with reasons, partitioned by the UTC+3 day their file arrived.

        Only arrival days whose refused lines changed are rewritten: each
        day's rows are fingerprinted (row count and sum of row hashes) and
        compared with the stored day, so a daily load touches the new
        arrival days and the days where a late conflict revoked a sale,
        instead of the whole table.
        """
        wh = self.warehouse
        cols = S.QUARANTINE_SCHEMA.fieldNames()
        fresh = with_arrival_day(quarantine(annotated), self.feed.files).select(*cols)
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = changed_partitions(fresh, wh.read("stage.quarantine"), "arrival_day", cols)
            days = [d for d in changed if d is not None]
            update = fresh.where(F.col("arrival_day").isin(days) | (F.col("arrival_day").isNull() & F.lit(None in changed)))
            wh.replace_days("stage.quarantine", update, changed)
        finally:
            fresh.unpersist()

    # ---- normalized store ------------------------------------------------
    def load_nds(self, days: DaySet) -> DaySet:
        """Grow the entities, replace the days' invoices and links; returns all days replaced.

        With branch history, earlier days whose sales now belong to another version are linked anew too.
        """
        wh = self.warehouse
        if self.branch_history:
            days = self._merge_branch_history(days)
        stage = wh.read("stage.sales").where(days.predicate())
        members = N.member_sets(days.with_rank(stage)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            members.count()  # stored before several jobs ask for it at once
            lookups = [
                lambda: wh.append(
                    "nds.dict_gross_margin_perc", N.new_margin_rows(members, wh.read("nds.dict_gross_margin_perc"))
                )
            ]
            for entity in N.ENTITIES:
                if not (self.branch_history and entity.name == "branch"):
                    lookups.append(
                        lambda e=entity: wh.append(e.table, N.new_entity_rows(members, wh.read(e.table), e))
                    )
            run_concurrently(lookups)
            # Re-read the lookups: the frames above are plans over tables that have since grown.
            # The stage is read day by day and lookups are small, so the rows reach the writers in days already.
            day_tables = [
                lambda: self._replace_days(
                    "nds.invoices", N.invoices_of(stage, wh.read("nds.dict_gross_margin_perc")), days, in_days=True
                )
            ]
            for entity in N.ENTITIES:
                day_tables.append(
                    lambda e=entity: self._replace_days(e.link_table, self._links(stage, e), days, in_days=True))
            run_concurrently(day_tables)
            return days
        finally:
            members.unpersist()

    def _links(self, stage: DataFrame, entity: N.Entity) -> DataFrame:
        members = self.warehouse.read(entity.table)
        if self.branch_history and entity.name == "branch":
            return version_on_date(stage, members).select("invoice_id", "branch_id", "date")
        return N.links_of(stage, members, entity)

    def _merge_branch_history(self, days: DaySet) -> DaySet:
        """Rebuild the history of the branches with sales on ``days``, now or before, from the stored city counts.

        Of the stage only ``days`` are read, and days without counts yet. The counts are stored
        last, so a load that stops before that finds the same branches when it runs again.
        Returns the days with those added on which a stored sale now belongs to another version.
        """
        wh = self.warehouse
        counts, stored = wh.read("nds.branch_cities"), wh.read("nds.branches")
        counted = {r["date"] for r in counts.select("date").distinct().collect()}
        others = sorted(wh.stored_partitions("stage.sales", "date") - counted - {*days.days})
        recounted = DaySet(days.days + others) if others else days
        fresh = city_counts(wh.read("stage.sales").where(recounted.predicate())).checkpoint()
        touched = fresh.select("branch_name").union(counts.where(recounted.predicate()).select("branch_name"))
        updated = counts.where(~recounted.predicate()).unionByName(fresh)
        known = updated.alias("k").join(
            touched.distinct().alias("t"), F.col("k.branch_name").eqNullSafe(F.col("t.branch_name")), "left_semi")
        cities = prevailing_cities(known).unionByName(cityless_branches(known, "branch_name"))
        merged = scd2_merge(stored, cities).checkpoint()
        dates = known.select(F.col("branch_name").alias("branch"), "date").distinct()
        before = version_on_date(dates, stored).withColumnRenamed("branch_id", "old_id")
        moved = version_on_date(before, merged).where(~days.predicate() & ~F.col("old_id").eqNullSafe(F.col("branch_id")))
        again = sorted(r["date"] for r in moved.select("date").distinct().collect())
        wh.overwrite("nds.branches", merged)
        wh.overwrite("nds.branch_cities", updated)
        return DaySet(days.days + again, days.ranks) if again else days

    # ---- star ------------------------------------------------------------
    def linked_invoices(self, days: DaySet) -> DataFrame:
        """The days' invoices with the ids of their members."""
        wh = self.warehouse
        links = {e.name: wh.read(e.link_table).where(days.predicate()) for e in N.ENTITIES}
        return N.with_links(wh.read("nds.invoices").where(days.predicate()), links)

    def wide_rows(self, days: DaySet) -> DataFrame:
        wh = self.warehouse
        entities = {e.name: wh.read(e.table) for e in N.ENTITIES}
        return N.denormalize(self.linked_invoices(days), entities, wh.read("nds.dict_gross_margin_perc"))

    def load_dds(self, days: DaySet) -> None:
        wh = self.warehouse
        wide = self.linked_invoices(days).persist(StorageLevel.MEMORY_AND_DISK)
        ids = wide.groupBy("date", *[e.id_col for e in N.ENTITIES]).agg(F.count(F.lit(1)).alias("n_sales"))
        ids = ids.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ids.count()  # stores the invoices too, before several jobs ask for them at once
            violations = check_primary_key(wide, ["invoice_id"], "wide")
            for entity in N.ENTITIES:
                violations = violations.unionByName(
                    ids.where(F.col(entity.id_col).isNull()).groupBy().agg(F.sum("n_sales").alias("n"))
                    .where("n > 0")
                    .select(F.lit(entity.link_table).alias("table_name"), F.lit("missing_link").alias("check_name"),
                            F.lit(None).cast("string").alias("key_value"), F.col("n").cast("bigint"))
                )
            if not self.ledger:
                elsewhere = wh.read("dds.fact_sales").where(~days.calendar_predicate()).join(wide, "invoice_id", "left_semi")
                violations = violations.unionByName(elsewhere.select(
                    F.lit("dds.fact_sales").alias("table_name"), F.lit("stored_on_another_day").alias("check_name"),
                    F.col("invoice_id").alias("key_value"), F.lit(1).cast("bigint").alias("n")))
            raise_on_violations(violations, "sales cannot be published")
            def publish_members(entity: N.Entity) -> None:
                cols = [entity.id_col, *entity.entity_cols]
                members = ids.select(entity.id_col).distinct().join(wh.read(entity.table).select(*cols), entity.id_col, "left")
                wh.append(entity.dim_table, new_members(members, wh.read(entity.dim_table), cols))

            def publish_dates() -> None:
                holidays = holiday_flags(self.feed.holidays, self.holiday_calendar)
                dates = new_members(ids.select("date").distinct(), wh.read("dds.dim_calendar"), ["date"])
                wh.append("dds.dim_calendar", calendar_members(dates, holidays))

            run_concurrently([lambda e=e: publish_members(e) for e in N.ENTITIES] + [publish_dates])
            facts = wide.join(wh.read("nds.dict_gross_margin_perc"), "gross_margin_perc_id", "left").select(
                "invoice_id", "branch_id", "customer_id", "payment_id", "product_id",
                "unit_price", "quantity", "tax", "total", "time", "cogs", "gross_margin_perc",
                "gross_income", "rating", calendar_id("date").alias("calendar_id"),
            )
            self._replace_days("dds.fact_sales", facts, days)
        finally:
            ids.unpersist()
            wide.unpersist()

    # ---- jobs ------------------------------------------------------------
    def load(self, days: DaySet) -> None:
        """Stage, normalized store and star for the days, in that order."""
        checkpoint_root(self.spark)
        if self.ledger:
            self.warehouse.create(side_tables=True)
            days, load, files = self._load_stage_from_ledger(days)
            self.load_dds(self.load_nds(days))
            if files is not None:
                InvoiceLedger(self.warehouse).finish(load, files)
        else:
            self.load_dds(self.load_nds(self.load_stage(days)))

    def load_day(self, day: dt.date) -> None:
        self.load(DaySet.single(day))

    def load_range(self, lo: dt.date, hi: dt.date) -> None:
        self.load(DaySet.between(lo, hi))

    def load_all(self) -> DaySet:
        """Load every date that the feed's lines name; returns these days."""
        texts = self.feed.lines.select("date").distinct()  # far fewer than lines
        dates = texts.select(parse_sale_date("date").alias("date")).where("date IS NOT NULL").distinct()
        days = DaySet(sorted(r["date"] for r in dates.collect()), contiguous=True)
        self.load(days)
        return days

    def apply_holidays(self, calendar: str) -> None:
        """Set the stored calendar's holiday flags by another configured calendar; no sales are loaded."""
        self.holiday_calendar = calendar
        stored = self.warehouse.read("dds.dim_calendar").drop("is_holiday")
        self.warehouse.overwrite("dds.dim_calendar", with_holiday_flag(stored, holiday_flags(self.feed.holidays, calendar)))


def star_from_warehouse(wh: Warehouse, days: DaySet | None = None,
                        dims: Sequence[str] = ("calendar", *(e.name for e in N.ENTITIES)), survivors: bool = False) -> DataFrame:
    """The star read back from the facts and the dimensions named in ``dims``; the others are neither read nor joined.

    With ``survivors``, spelling variants of a member show as the one that ``dds.member_survivors`` maps them to.
    """
    star = wh.read("dds.fact_sales")
    if days is not None:
        star = star.where(days.calendar_predicate())
    if "calendar" in dims:
        calendar = wh.read("dds.dim_calendar")
        star = star.join(calendar if days is None else calendar.where(days.predicate()), "calendar_id")
    for entity in N.ENTITIES:
        if entity.name in dims:
            if survivors:
                stands_for = wh.read("dds.member_survivors").where(F.col("entity") == entity.name).select(
                    F.col("member_id").alias(entity.id_col), "survivor_id")
                star = star.join(stands_for, entity.id_col, "left").drop(entity.id_col).withColumnRenamed("survivor_id", entity.id_col)
            star = star.join(wh.read(entity.dim_table), entity.id_col, "left")
    return star.select(*[c for c in S.STAR_COLUMNS if c in star.columns])


def stage_day(wh: Warehouse, day: dt.date) -> DataFrame:
    """Every column of one business day from the stage table, pruned to its partition."""
    return wh.read("stage.sales").where(F.col("date") == F.lit(day))
