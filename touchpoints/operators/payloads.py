"""Request bodies for the external scoring service.

A body is one JSON object whose only key ``customer_journeys`` holds the
batch's journey rows, each with the nine journey columns under their names,
nulls written as null, ordered by conversion_id, then in journey order.
A batch holds at most ``max_sessions`` rows, so collecting one batch into one
array is bounded by the batch limit, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoints.operators import batching as B
from touchpoints.operators import sizing as S
from touchpoints.operators.journeys import JOURNEY_COLUMNS, JOURNEY_ORDER

# Sort key first, so that sorting the structs orders the rows.
_BODY_FIELDS = ["conversion_id", *JOURNEY_ORDER, "conversion"]


def batched_rows(journey_rows: DataFrame, assignment: DataFrame) -> DataFrame:
    """Journey rows of packed journeys with the ``batch_id`` that carries them."""
    return journey_rows.select(*JOURNEY_COLUMNS).join(
        assignment.select("conversion_id", "batch_id"), "conversion_id"
    )


def request_bodies(journey_rows: DataFrame, assignment: DataFrame) -> DataFrame:
    """``(batch_id, conversions, sessions, body)``: one JSON request body per batch."""
    rows = batched_rows(journey_rows, assignment)
    return (
        rows.groupBy("batch_id")
        .agg(
            F.count_distinct("conversion_id").cast("int").alias("conversions"),
            F.count(F.lit(1)).cast("int").alias("sessions"),
            F.sort_array(F.collect_list(F.struct(*_BODY_FIELDS))).alias("_rows"),
        )
        .select(
            "batch_id",
            "conversions",
            "sessions",
            F.to_json(
                F.struct(F.col("_rows").alias("customer_journeys")),
                {"ignoreNullFields": "false"},
            ).alias("body"),
        )
    )


def packed_bodies(
    sessions: DataFrame, sized: DataFrame, max_sessions: int = B.DEFAULT_MAX_SESSIONS, max_conversions: int = B.DEFAULT_MAX_CONVERSIONS
) -> DataFrame:
    """Pack the journeys of stored sized conversions and write the body of every batch."""
    assignment = B.assign_batches(S.journey_sizes(sized), max_sessions, max_conversions)
    return request_bodies(S.limited_parts(sessions, sized, max_sessions).rows(), assignment)
