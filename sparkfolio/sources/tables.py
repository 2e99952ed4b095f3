"""Table readers with explicit schemas.

Each table is read from ``<base>/<name>.parquet`` with a fixed schema, so a
file with a drifting or missing column fails fast (or reads as null) instead
of silently changing types. Column pruning and filter pushdown reach the
Parquet scan because the readers return plain ``spark.read`` DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Numeric and category columns of the exam-score study, in stored order.
EXAM_NUMERIC = [
    "Hours_Studied", "Attendance", "Sleep_Hours", "Previous_Scores",
    "Tutoring_Sessions", "Physical_Activity", "Exam_Score",
]

EXAM_SCHEMA = _schema(
    ("record_id", L), ("student_code", S), ("Hours_Studied", L), ("Attendance", L),
    ("Parental_Involvement", S), ("Access_to_Resources", S),
    ("Extracurricular_Activities", S), ("Sleep_Hours", L), ("Previous_Scores", L),
    ("Motivation_Level", S), ("Internet_Access", S), ("Tutoring_Sessions", L),
    ("Family_Income", S), ("Teacher_Quality", S), ("School_Type", S),
    ("Peer_Influence", S), ("Physical_Activity", L), ("Learning_Disabilities", S),
    ("Parental_Education_Level", S), ("Distance_from_Home", S), ("Gender", S),
    ("Exam_Score", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "shops": _schema(("shop_id", L), ("shop_name", S), ("city", S), ("opened_on", DT), ("seats", I)),
    "products": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("size", S),
        ("unit_price_vnd", L), ("unit_cost_vnd", L), ("active", B),
    ),
    "tag_phrases": _schema(("phrase", S), ("label", S)),
    "patrons": _schema(
        ("patron_id", L), ("full_name", S), ("gender", S), ("tier", S), ("phone", S),
        ("email", S), ("joined_at", TS), ("home_shop_id", L),
    ),
    "receipts": _schema(
        ("receipt_id", L), ("patron_id", L), ("shop_id", L), ("channel", S),
        ("payment_method", S), ("status", S), ("ordered_at", TS), ("updated_at", TS),
        ("ingested_at", TS),
    ),
    "receipt_lines": _schema(
        ("receipt_id", L), ("line_no", I), ("product_id", L), ("quantity", I),
        ("unit_price_vnd", L), ("discount_pct", D), ("note", S),
    ),
    "app_events": _schema(
        ("event_id", L), ("user_id", L), ("session_id", S), ("step", S), ("event_ts", TS),
        ("received_at", TS), ("device", S), ("app_version", S), ("props", S),
    ),
    "exam_records": EXAM_SCHEMA,
    "exam_intake": EXAM_SCHEMA,
    "stock_moves": _schema(
        ("move_id", L), ("sku", S), ("counter_id", I), ("kind", S), ("qty", I),
        ("weight_mg", L), ("unit_price_vnd", L), ("moved_at", TS), ("recorded_at", TS),
        ("ref_no", S), ("entered_by", S),
    ),
    "item_snapshots": _schema(
        ("snap_date", DT), ("sku", S), ("item_name", S), ("karat", I), ("weight_mg", L),
        ("price_vnd", L), ("status", S), ("shelf", S),
    ),
    "legal_pages": _schema(
        ("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I),
        ("content_type", S), ("html", S),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the dataset rooted at ``base`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header row; empty fields become null.

    Quotes are doubled inside quoted fields, which may hold line breaks and
    backslashes; blanks at either end are kept. A row that doesn't fit the
    schema stops the job instead of losing values. Pass ``schema`` in
    production: inference costs a full extra pass.
    """
    reader = spark.read.options(header=True, mode="FAILFAST", multiLine=True, quote='"', escape='"',
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*(F.nullif(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in df.dtypes))


class Tables:
    """Lazy accessor for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
