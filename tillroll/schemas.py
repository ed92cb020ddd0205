"""Column names, header names and Spark types of every layer.

The feed delivers 17 text fields per line. The stage table types them; the
normalized store (``nds``) splits them into invoices, four entities with
history, four link tables and a margin dictionary; the star (``dds``) holds
one fact per sale and five dimensions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 CSV header names, in the standard file order, as the source system writes them.
CSV_HEADERS = [
    "Invoice ID",
    "Branch",
    "City",
    "Customer type",
    "Gender",
    "Product line",
    "Unit price",
    "Quantity",
    "Tax 5%",
    "Total",
    "Date",
    "Time",
    "Payment",
    "cogs",
    "gross margin percentage",
    "gross income",
    "Rating",
]

# Raw feed column names, in the same order as CSV_HEADERS.
FEED_COLUMNS = [
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax_5perc",
    "total",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_perc",
    "gross_income",
    "rating",
]

HEADER_TO_COLUMN = dict(zip(CSV_HEADERS, FEED_COLUMNS))

# Maximum text lengths of the stage table (characters).
TEXT_LIMITS = {
    "invoice_id": 15,
    "branch": 50,
    "city": 50,
    "customer_type": 25,
    "gender": 25,
    "payment": 25,
    "product_line": 100,
}

MONEY = T.DecimalType(18, 4)
MARGIN = T.DecimalType(12, 9)
RATING = T.DecimalType(4, 2)
SUM_MONEY = T.DecimalType(28, 4)

# Decimal fields: (precision, scale) of the stage type.
DECIMAL_FIELDS = {
    "unit_price": (18, 4),
    "tax_5perc": (18, 4),
    "total": (18, 4),
    "cogs": (18, 4),
    "gross_margin_perc": (12, 9),
    "gross_income": (18, 4),
    "rating": (4, 2),
}

# Stage columns in stage order (tax_5perc is stored as tax).
STAGE_COLUMNS = [
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax",
    "total",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_perc",
    "gross_income",
    "rating",
]

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.ShortType()),
        T.StructField("tax", MONEY),
        T.StructField("total", MONEY),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("payment", T.StringType()),
        T.StructField("cogs", MONEY),
        T.StructField("gross_margin_perc", MARGIN),
        T.StructField("gross_income", MONEY),
        T.StructField("rating", RATING),
    ]
)

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("file_id", T.LongType())]
)

# Columns of the denormalized star, in report order.
STAR_COLUMNS = [
    "invoice_id",
    "date",
    "time",
    "branch_name",
    "city",
    "customer_type",
    "gender",
    "payment_method",
    "product_line",
    "unit_price",
    "quantity",
    "tax",
    "total",
    "cogs",
    "gross_margin_perc",
    "gross_income",
    "rating",
    "day",
    "week_number",
    "month",
    "year",
    "week_day",
    "is_holiday",
]

# The open end of a current history row.
OPEN_END = "5999-01-01"

_HISTORY = [
    T.StructField("start_ts", T.DateType()),
    T.StructField("end_ts", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("version", T.ShortType()),
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Every warehouse table: layer.table -> (schema, partition columns).
WAREHOUSE_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "stage.sales": (STAGE_SCHEMA, ["date"]),
    "nds.dict_gross_margin_perc": (
        _struct(("gross_margin_perc_id", T.IntegerType()), ("gross_margin_perc", MARGIN)),
        [],
    ),
    "nds.invoices": (
        _struct(
            ("invoice_id", T.StringType()),
            ("unit_price", MONEY),
            ("quantity", T.ShortType()),
            ("tax", MONEY),
            ("total", MONEY),
            ("time", T.StringType()),
            ("cogs", MONEY),
            ("gross_margin_perc_id", T.IntegerType()),
            ("gross_income", MONEY),
            ("rating", RATING),
            ("date", T.DateType()),
        ),
        ["date"],
    ),
    "nds.branches": (
        T.StructType(
            [
                T.StructField("branch_id", T.IntegerType()),
                T.StructField("branch_name", T.StringType()),
                T.StructField("city", T.StringType()),
            ]
            + _HISTORY
        ),
        [],
    ),
    "nds.customers": (
        T.StructType(
            [
                T.StructField("customer_id", T.IntegerType()),
                T.StructField("customer_type", T.StringType()),
                T.StructField("gender", T.StringType()),
            ]
            + _HISTORY
        ),
        [],
    ),
    "nds.payments": (
        T.StructType(
            [
                T.StructField("payment_id", T.IntegerType()),
                T.StructField("payment_method", T.StringType()),
            ]
            + _HISTORY
        ),
        [],
    ),
    "nds.products": (
        T.StructType(
            [
                T.StructField("product_id", T.IntegerType()),
                T.StructField("product_line", T.StringType()),
            ]
            + _HISTORY
        ),
        [],
    ),
    "nds.invoice_branches": (
        _struct(("invoice_id", T.StringType()), ("branch_id", T.IntegerType()), ("date", T.DateType())),
        ["date"],
    ),
    "nds.invoice_customers": (
        _struct(("invoice_id", T.StringType()), ("customer_id", T.IntegerType()), ("date", T.DateType())),
        ["date"],
    ),
    "nds.invoice_payments": (
        _struct(("invoice_id", T.StringType()), ("payment_id", T.IntegerType()), ("date", T.DateType())),
        ["date"],
    ),
    "nds.invoice_products": (
        _struct(("invoice_id", T.StringType()), ("product_id", T.IntegerType()), ("date", T.DateType())),
        ["date"],
    ),
    "dds.dim_branches": (
        _struct(("branch_id", T.IntegerType()), ("branch_name", T.StringType()), ("city", T.StringType())),
        [],
    ),
    "dds.dim_customers": (
        _struct(("customer_id", T.IntegerType()), ("customer_type", T.StringType()), ("gender", T.StringType())),
        [],
    ),
    "dds.dim_payments": (
        _struct(("payment_id", T.IntegerType()), ("payment_method", T.StringType())),
        [],
    ),
    "dds.dim_products": (
        _struct(("product_id", T.IntegerType()), ("product_line", T.StringType())),
        [],
    ),
    "dds.dim_calendar": (
        _struct(
            ("calendar_id", T.IntegerType()),
            ("date", T.DateType()),
            ("day", T.IntegerType()),
            ("week_number", T.IntegerType()),
            ("month", T.IntegerType()),
            ("year", T.IntegerType()),
            ("week_day", T.IntegerType()),
            ("is_holiday", T.BooleanType()),
        ),
        [],
    ),
    "dds.fact_sales": (
        _struct(
            ("invoice_id", T.StringType()),
            ("branch_id", T.IntegerType()),
            ("customer_id", T.IntegerType()),
            ("payment_id", T.IntegerType()),
            ("product_id", T.IntegerType()),
            ("unit_price", MONEY),
            ("quantity", T.ShortType()),
            ("tax", MONEY),
            ("total", MONEY),
            ("time", T.StringType()),
            ("cogs", MONEY),
            ("gross_margin_perc", MARGIN),
            ("gross_income", MONEY),
            ("rating", RATING),
            ("calendar_id", T.IntegerType()),
        ),
        ["calendar_id"],
    ),
}

QUARANTINE_SCHEMA = T.StructType(
    RAW_FEED_SCHEMA.fields
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("bad_fields", T.ArrayType(T.StringType())),
        T.StructField("arrival_day", T.DateType()),
    ]
)

DAILY_KPIS_SCHEMA = T.StructType(
    [
        T.StructField("sales_count", T.LongType()),
        T.StructField("avg_ticket", T.DoubleType()),
        T.StructField("revenue", SUM_MONEY),
        T.StructField("cogs", SUM_MONEY),
        T.StructField("profit", SUM_MONEY),
        T.StructField("date", T.DateType()),
    ]
)

REFUSED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("missing", T.ArrayType(T.StringType())),
    ]
)

LOAD_JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("business_day", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_sales", T.LongType()),
        T.StructField("revenue", SUM_MONEY),
        T.StructField("n_refused", T.LongType()),
    ]
)

# Tables kept beside the seventeen: refused lines and files, the live daily figures, the sales mart and journals.
SALES_MART_SCHEMA = _struct(
    ("branch_name", T.StringType()), ("grouping", T.StringType()), ("member1", T.StringType()), ("member2", T.StringType()),
    ("sales_count", T.LongType()), ("ticket_count", T.LongType()), ("revenue", SUM_MONEY), ("cogs", SUM_MONEY),
    ("profit", SUM_MONEY), ("refresh", T.IntegerType()), ("date", T.DateType()),
)

SALES_MART_DAYS_SCHEMA = _struct(
    ("date", T.DateType()), ("n_sales", T.LongType()), ("fingerprint", T.DecimalType(30, 0)), ("refresh", T.IntegerType()),
)

MEMBER_SURVIVORS_SCHEMA = _struct(
    ("entity", T.StringType()), ("attr1", T.StringType()), ("attr2", T.StringType()), ("member_id", T.IntegerType()),
    ("survivor_id", T.IntegerType()), ("survivor1", T.StringType()), ("survivor2", T.StringType()), ("n_sales", T.LongType()),
)

BACKFILL_RUNS_SCHEMA = _struct(
    ("run", T.IntegerType()), ("attempt", T.IntegerType()), ("first_date", T.DateType()), ("last_date", T.DateType()),
    ("status", T.StringType()), ("error", T.StringType()), ("stage_rows", T.LongType()), ("invoice_rows", T.LongType()),
    ("fact_rows", T.LongType()),
)

STAR_CHANGES_SCHEMA = _struct(
    ("change", T.StringType()), ("invoice_id", T.StringType()), ("date", T.DateType()), ("branch_name", T.StringType()),
    ("city", T.StringType()), ("customer_type", T.StringType()), ("gender", T.StringType()), ("payment_method", T.StringType()),
    ("product_line", T.StringType()), ("total", T.DecimalType(18, 4)), ("cogs", T.DecimalType(18, 4)),
    ("gross_income", T.DecimalType(18, 4)), ("delivered", T.DateType()),
)

BRANCH_CITIES_SCHEMA = _struct(
    ("branch_name", T.StringType()), ("city", T.StringType()), ("n", T.LongType()), ("date", T.DateType()),
)

SIDE_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "stage.quarantine": (QUARANTINE_SCHEMA, ["arrival_day"]),
    "nds.branch_cities": (BRANCH_CITIES_SCHEMA, []),
    "kpi.daily_sales": (DAILY_KPIS_SCHEMA, ["date"]),
    "stage.refused_files": (REFUSED_FILES_SCHEMA, []),
    "stage.load_journal": (LOAD_JOURNAL_SCHEMA, []),
    "kpi.sales_mart": (SALES_MART_SCHEMA, ["date"]),
    "kpi.sales_mart_days": (SALES_MART_DAYS_SCHEMA, []),
    "dds.member_survivors": (MEMBER_SURVIVORS_SCHEMA, []),
    "stage.backfill_runs": (BACKFILL_RUNS_SCHEMA, []),
    "dds.star_changes": (STAR_CHANGES_SCHEMA, ["delivered"]),
}

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

HOLIDAY_LIST_SCHEMA = T.StructType(
    [T.StructField("calendar", T.StringType()), T.StructField("holiday", T.StringType())]
)

RUN_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("today", T.StringType()),
        T.StructField("is_manual", T.IntegerType()),
        T.StructField("scheduled_for", T.TimestampType()),
    ]
)
