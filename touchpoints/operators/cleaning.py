"""Cleaned copies of the raw inputs, and the rows that attribution can't use.

Cleaning takes outer white space off every text, gives channel names one
normal form and counts equal rows once, so repeated, padded or lower-cased
deliveries change nothing. Rows that would stop a run or join no journey are
set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoints.functions.text import channel_normal_form, strip_ws
from touchpoints.functions.timeparse import event_time
from touchpoints.operators.journeys import FLAG_COLUMNS
from touchpoints.sources.tables import Inputs


def cleaned_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with stripped text; ``channel_name`` takes its normal form."""
    text = {name: strip_ws(name) for name, kind in df.dtypes if kind == "string" and name != "channel_name"}
    stripped = df.withColumns(text)
    if "channel_name" in df.columns:
        # the normal form is worked out once per distinct raw name
        names = df.select(F.col("channel_name").alias("_raw")).distinct().withColumn("_normal", channel_normal_form("_raw"))
        joined = stripped.join(names, F.col("channel_name") == F.col("_raw"), "left")
        stripped = joined.withColumn("channel_name", F.col("_normal")).select(*df.columns)
    return stripped.distinct()


def cleaned_inputs(inputs: Inputs) -> Inputs:
    """Cleaned sessions, conversions and costs."""
    return Inputs(*(cleaned_rows(df) for df in (inputs.sessions, inputs.conversions, inputs.costs)))


def session_fault() -> Column:
    """Why a session can join no journey, or null."""
    return F.when(event_time("event_date", "event_time").isNull(), F.lit("no_time")).when(
        F.greatest(*(F.col(c).isNull() for c in FLAG_COLUMNS)), F.lit("null_flag")
    )


def conversion_fault() -> Column:
    """Why a conversion can have no journey, or null."""
    return F.when(event_time("conv_date", "conv_time").isNull(), F.lit("no_time"))


def quarantined(inputs: Inputs) -> DataFrame:
    """``(table_name, reason, row)``: every unusable row as JSON, nulls included."""

    def faulty(df: DataFrame, name: str, fault: Column) -> DataFrame:
        row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")
        return df.select(F.lit(name).alias("table_name"), fault.alias("reason"), row).where("reason is not null")

    return faulty(inputs.sessions, "session_sources", session_fault()).unionByName(
        faulty(inputs.conversions, "conversions", conversion_fault())
    )
