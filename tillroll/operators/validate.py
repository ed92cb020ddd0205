"""Line-level validation of the raw feed against the stage rules.

A line is valid when every field passes its rule (length, number format and
range, real date, time of day) and its file's manifest header, when the file
has one, names all 17 fields. Validation is a pure projection of each line
plus one join to the per-file header verdict, so it scales with the feed and
never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.calendar import local_business_date
from tillroll.functions.parsing import field_checks, field_verdicts, parsed_fields
from tillroll.sources.feed import header_complete

PARSED_COLUMNS = S.STAGE_COLUMNS


def with_arrival_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add the UTC+3 day each line's file arrived (NULL without a manifest row)."""
    arrivals = files.select("file_id", local_business_date("arrived_at").alias("arrival_day"))
    return lines.join(arrivals, "file_id", "left")


def files_missing_fields(files: DataFrame) -> DataFrame:
    """file_id of every manifest whose header lacks one of the 17 names."""
    return files.where(~header_complete("header")).select("file_id", F.lit(True).alias("_bad_header"))


def annotate_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every feed line with its raw text, parsed values and verdict.

    Output columns: the 17 raw fields and ``file_id``; ``parsed``, a struct
    of the stage-typed values; ``bad_fields``, the failing field names in
    source order plus ``header`` when the file's header lacks a field; and
    ``is_valid``.

    Each field is parsed once; the verdicts are read off the parsed values
    in a second projection. Only files with a broken header take part in the
    join, and the join is a plain left join: Spark broadcasts that side only
    when its measured size is small, and falls back to a shuffle join
    otherwise.
    """
    bad_header = files_missing_fields(files)
    joined = lines.join(bad_header, "file_id", "left")
    parsed = joined.select(
        *S.FEED_COLUMNS, "file_id", "_bad_header",
        *[c.alias("p_" + name) for c, name in zip(parsed_fields(), PARSED_COLUMNS)],
    )
    verdicts = [(name, F.coalesce(ok, F.lit(False))) for name, ok in field_verdicts()]
    header_ok = F.col("_bad_header").isNull()
    # Joined as text, since a lambda over an array would keep every line out of generated code.
    failing = F.concat_ws(
        ",",
        *[F.when(~ok, F.lit(name)) for name, ok in verdicts],
        F.when(~header_ok, F.lit("header")),
    )
    # A plain conjunction, so plans that only need the verdict stay in generated code.
    is_valid = reduce(lambda a, b: a & b, [ok for _, ok in verdicts], header_ok)
    return parsed.select(
        *S.FEED_COLUMNS,
        "file_id",
        F.struct(*[F.col("p_" + n).alias(n) for n in PARSED_COLUMNS]).alias("parsed"),
        F.when(is_valid, F.array().cast("array<string>")).otherwise(F.split(failing, ",")).alias("bad_fields"),
        is_valid.alias("is_valid"),
    )


def cast_feed_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every feed line typed by the stage rules, with its validity."""
    return annotate_lines(lines, files).select("parsed.*", "file_id", "is_valid")


def check_column_types(lines: DataFrame) -> DataFrame:
    """One row per failing field of each line: file_id, invoice_id, column_name, value."""
    entries = F.array(
        *[
            F.struct(
                (~ok).alias("bad"),
                F.lit(name).alias("column_name"),
                F.col(name).alias("value"),
            )
            for name, ok in field_checks()
        ]
    )
    failing = F.filter(entries, lambda e: e["bad"])
    return (
        lines.select("file_id", "invoice_id", F.explode(failing).alias("e"))
        .select("file_id", "invoice_id", "e.column_name", "e.value")
    )
