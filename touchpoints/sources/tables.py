"""Typed reads of the four raw inputs.

Each input has one fixed schema. A read checks that every column is present
(failing early, before any work is planned) and casts each column to its
declared type, so the rest of the library can rely on names and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_SOURCES = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("holder_engagement", T.IntegerType()),
        T.StructField("closer_engagement", T.IntegerType()),
        T.StructField("impression_interaction", T.IntegerType()),
    ]
)

CONVERSIONS = T.StructType(
    [
        T.StructField("conv_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("conv_date", T.StringType()),
        T.StructField("conv_time", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

SESSION_COSTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

SCORE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_no", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SENT_ROW = T.StructType([T.StructField("conversion_id", T.StringType()), T.StructField("session_id", T.StringType())])

REQUEST_PAYLOADS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_no", T.IntegerType()),
        T.StructField("journey_rows", T.ArrayType(SENT_ROW)),
    ]
)

SCHEMAS = {
    "session_sources": SESSION_SOURCES,
    "conversions": CONVERSIONS,
    "session_costs": SESSION_COSTS,
    "score_responses": SCORE_RESPONSES,
}

# Result tables of the attribution job.
ATTRIBUTION = T.StructType(
    [
        T.StructField("conv_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ihc", T.DoubleType()),
    ]
)

CHANNEL_REPORT = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("ihc", T.DoubleType()),
        T.StructField("ihc_revenue", T.DoubleType()),
    ]
)


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select ``schema``'s columns from ``df`` with its types; fail on a missing one."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnError(f"{name} lacks column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` (``<dir>/<name>.<fmt>``), typed."""
    schema = SCHEMAS[name]
    df = spark.read.format(fmt).load(f"{source_dir.rstrip('/')}/{name}.{fmt}")
    return conform(df, schema, name)


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one attribution run."""

    sessions: DataFrame
    conversions: DataFrame
    costs: DataFrame
    responses: DataFrame | None = None


def load_inputs(spark: SparkSession, source_dir: str, with_responses: bool = True) -> Inputs:
    """Typed reads of session_sources, conversions, session_costs (and score_responses)."""
    return Inputs(
        sessions=read_table(spark, source_dir, "session_sources"),
        conversions=read_table(spark, source_dir, "conversions"),
        costs=read_table(spark, source_dir, "session_costs"),
        responses=read_table(spark, source_dir, "score_responses") if with_responses else None,
    )
