"""Reading one large CSV file of sales by several tasks, although quoted fields hold line breaks.

A task that starts in the middle of a file can't tell whether its first line lies inside a
quoted field. The number of quotes before it can: inside a field it is odd. So the file is read
as lines, the quotes of each block are counted, and a running sum over the blocks tells each
block how it begins. Each task then puts its lines together to records as they pass, so lines are
neither shuffled nor sorted; only the records that cross a block's edge, at most one per edge, are
put together across blocks.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll import schemas as S
from tillroll.session import checkpoint_root


def _joined_lines(order: str, text: str) -> Column:
    """The group's texts in order, with the line breaks between them."""
    parts = F.array_sort(F.collect_list(F.struct(order, text)))
    return F.array_join(F.transform(parts, lambda p: p[text]), "\n")


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records, or pieces of records, that the lines of each block make.

    Lines come block by block in file order, with the number of quotes in them (``quotes``) and before
    their block (``before``). A piece whose field is still open goes on with the next batch.
    """
    last_start, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        start, line, quotes, before = (rows[c].to_numpy() for c in ("start", "line", "quotes", "before"))
        new_block = np.append(True, start[1:] != start[:-1])
        if held is None and start[0] == last_start:
            before = np.append(0, before[1:])  # the last record ended with its batch
        counted = np.cumsum(quotes) - quotes
        blocks = np.flatnonzero(new_block)
        counted = counted + np.repeat(before[blocks] - counted[blocks], np.diff(np.append(blocks, len(start))))
        begins = counted % 2 == 0
        first = np.flatnonzero(new_block | begins)
        last = np.append(first[1:], len(start)) - 1
        is_open = (counted + quotes)[last] % 2 == 1
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(start)), pa.int32()), rows["value"])
        pieces = pa.RecordBatch.from_arrays(
            [pa.array(start[first]), pa.array(line[first]), pc.binary_join(lists, "\n"), pa.array(begins[first]), pa.array(is_open)],
            ["start", "line", "record", "begins", "open"])
        last_start, held = start[-1], None
        if is_open[-1]:
            i = first[-1]
            held = pa.RecordBatch.from_arrays(
                [pa.array([v], kind.type) for v, kind in zip(
                    (start[i], line[i], pieces["record"][-1].as_py(), quotes[i:].sum(), counted[i] % 2), batch.schema)], schema=batch.schema)
            rest, pieces = pieces[-1:], pieces[:-1]
        yield pieces
    if held is not None:
        yield rest


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, line, record, is_first): the text of each record of the CSV files under ``path``, header included.

    ``block`` and ``line`` tell where it begins and order a file's records; ``is_first`` marks each file's
    first. A quote within a quoted field must be doubled, and an unquoted field must hold none.
    """
    checkpoint_root(spark)
    # Stored once, since all readers must see the file divided alike.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long").alias("quotes")).checkpoint()
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("n"), F.min("line").alias("start")).select(
        "file", "block", "start", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("before"))
    blocks = F.broadcast(blocks.checkpoint())  # one row per block; a broadcast leaves the lines in order

    pieces = lines.join(blocks, ["file", "block"]).select("start", "line", "value", "quotes", "before").mapInArrow(
        _put_together, "start long, line long, record string, begins boolean, open boolean").join(blocks, "start")
    is_first = ((F.col("block") == 0) & (F.col("line") == F.col("start"))).alias("is_first")
    whole = pieces.where("begins AND NOT open").select("file", "block", "line", "record", is_first)
    in_file = Window.partitionBy("file").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, 0)
    crossing = pieces.where("open OR NOT begins").withColumn("crossing", F.count_if("begins").over(in_file)).withColumn(
        "place", F.struct("block", "line", is_first))
    return whole.unionByName(crossing.groupBy("file", "crossing").agg(
        F.min("place").alias("first"), _joined_lines("place", "record").alias("record")
    ).select("file", "first.*", "record"))


def read_large_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 17 fields of every record as text under the feed's column names; an empty field is NULL.

    ``path`` names one file, or several with the same header, which is one line with all 17 names in
    any order. Types are never inferred, and the rows don't depend on where the files are divided.
    """
    first = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    header = next(csv.reader([first["value"].rstrip("\r")])) if first else []
    missing = [h for h in S.CSV_HEADERS if h not in header]
    if missing:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    data = csv_records(spark, path).where("NOT is_first AND record NOT IN ('', '\\r')")
    slots = ", ".join(f"_c{i} string" for i in range(len(header)))
    options = {"multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = data.select(F.from_csv(F.regexp_replace("record", r"\r\z", ""), slots, options).alias("r"))
    return parsed.select(*[
        F.nullif(F.col(f"r._c{header.index(h)}"), F.lit("")).alias(c) for h, c in zip(S.CSV_HEADERS, S.FEED_COLUMNS)])
