"""Approximate credit for journeys longer than a scorer accepts.

A scorer that takes at most ``max_touchpoints`` rows per journey (the
external service takes 200) cannot score a longer journey whole. Instead of
dropping it, the journey is collapsed into touchpoints, one per channel and
day, whatever its length; the collapsed journey is scored like any other, and each touchpoint's credit is split evenly over
the sessions it stands for. A touchpoint takes its earliest timestamp, any
holder or closer engagement of its sessions, and the closing flag if it holds
the closing session. Weights still sum to 1 per conversion (up to float
rounding of the even split).

Every step is a map-side-combined aggregation or a join on the touchpoint
key, so a long journey is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoints.operators import attribution as A
from touchpoints.operators.journeys import JourneyParts


def _touchpoints(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy("conversion_id", *keys).agg(
        F.min("timestamp").alias("timestamp"),
        F.max((F.col("holder_engagement") == 1).cast("int")).alias("holder_engagement"),
        F.max((F.col("closer_engagement") == 1).cast("int")).alias("closer_engagement"),
        F.max("conversion").alias("conversion"),
        F.max("impression_interaction").alias("impression_interaction"),
        F.max("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("_members"),
    )


def approximate_long_credit(parts: JourneyParts, max_touchpoints: int = 200) -> DataFrame:
    """``(conv_id, session_id, ihc)`` for journeys over ``max_touchpoints`` rows."""
    rows = parts.rows().where(F.col("session_count") > max_touchpoints).withColumn(
        "_day", F.substring("timestamp", 1, 10)
    )
    tps = _touchpoints(rows, ["channel_label", "_day"])
    # a touchpoint key stands in for the session id in the scoring order
    scored = A.score_rows(
        tps.withColumn(
            "session_id", F.concat_ws("|", "channel_label", F.coalesce("_day", F.lit("")))
        ),
        None,
    ).select(
        F.col("conversion_id").alias("_k_conv"),
        F.col("channel_label").alias("_k_channel"),
        F.col("_day").alias("_k_day"),
        "_members",
        F.col("ihc").alias("_tp_ihc"),
    )
    joined = rows.join(
        scored,
        (F.col("conversion_id") == F.col("_k_conv"))
        & F.col("channel_label").eqNullSafe(F.col("_k_channel"))
        & F.col("_day").eqNullSafe(F.col("_k_day")),
    )
    return joined.select(
        F.col("conversion_id").alias("conv_id"),
        "session_id",
        (F.col("_tp_ihc") / F.col("_members")).alias("ihc"),
    )


def credit_with_long_journeys(parts: JourneyParts, max_sessions: int = A.DEFAULT_MAX_SESSIONS) -> DataFrame:
    """Exact native credit up to ``max_sessions`` rows, approximate credit beyond."""
    return A.native_credit(parts, max_sessions).unionByName(approximate_long_credit(parts, max_sessions))
