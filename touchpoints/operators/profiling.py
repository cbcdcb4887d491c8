"""Descriptions of journeys and of the rows that form none.

All of these are aggregations that Spark combines map-side before shuffling,
so their cost is one pass over the journey rows plus a small exchange, even
when one journey holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoints.functions.text import strip_ws
from touchpoints.functions.timeparse import event_time
from touchpoints.operators.journeys import JOURNEY_ORDER, JourneyParts, prepare_sessions

SESSION_RAW_COLUMNS = [
    "session_id",
    "user_id",
    "event_date",
    "event_time",
    "channel_name",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
]


def oversized_journeys(sizes: DataFrame, max_sessions: int = 200) -> DataFrame:
    """Journeys with more than ``max_sessions`` rows; exactly the limit is not oversized."""
    return sizes.where(F.col("session_count") > max_sessions)


def journey_size_quantiles(
    sizes: DataFrame,
    percentiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate journey-size percentiles (rank error about ``1/accuracy`` of N).

    ``percentile_approx`` keeps a mergeable sketch per partition, so no task
    ever sees all sizes.
    """
    arr = F.percentile_approx("session_count", list(percentiles), accuracy)
    wanted = F.array(*[F.lit(float(p)) for p in percentiles])
    return (
        sizes.agg(arr.alias("_q"))
        .select(F.posexplode("_q").alias("_pos", "_size"))
        .select(
            F.element_at(wanted, F.col("_pos") + 1).alias("percentile"),
            F.col("_size").cast("long").alias("session_count"),
        )
    )


def _pairing_reason(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every conversion row with ``reason`` null when it pairs with a session.

    ``no_time`` when the conversion has no readable time, else ``no_session``
    when no session of exactly the same visitor is at or before it. Uses each
    visitor's earliest session time, so no pairs are built.
    """
    earliest = (
        prepare_sessions(sessions)
        .groupBy("user_id")
        .agg(F.min("_session_ts").alias("_first_ts"))
    )
    conv = conversions.select(
        "conv_id", "user_id", "revenue", event_time("conv_date", "conv_time").alias("_ts")
    )
    reason = (
        F.when(F.col("_ts").isNull(), F.lit("no_time"))
        .when(F.col("_first_ts").isNull() | (F.col("_first_ts") > F.col("_ts")), F.lit("no_session"))
    )
    return conv.join(earliest, "user_id", "left").select(
        "conv_id", "user_id", "revenue", reason.alias("reason")
    )


def conversions_without_journey(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Conversion rows (repeats included) that pair with no session, with the reason."""
    return _pairing_reason(sessions, conversions).where(F.col("reason").isNotNull())


def session_journey_fanout(parts: JourneyParts) -> DataFrame:
    """Per (stripped) session_id in journeys: distinct journeys it feeds and its rows."""
    per_pair = parts.rows().groupBy("session_id", "conversion_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_pair.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("journeys"), F.sum("_n").cast("long").alias("rows")
    )


def conversion_journey_summary(parts: JourneyParts) -> DataFrame:
    """One row per journey: size, first and closing touch, engagement counts, revenue."""
    rows = parts.rows()
    first = F.min(F.struct(*JOURNEY_ORDER)).alias("_first")
    closing = F.max(
        F.when(F.col("conversion") == 1, F.struct("timestamp", "channel_label"))
    ).alias("_closing")
    return rows.groupBy("conversion_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        first,
        closing,
        F.sum((F.col("holder_engagement") == 1).cast("long")).alias("holder_sessions"),
        F.sum((F.col("closer_engagement") == 1).cast("long")).alias("closer_sessions"),
        F.max("revenue").alias("revenue"),
    ).select(
        "conversion_id",
        "session_count",
        F.col("_first.channel_label").alias("first_channel"),
        F.col("_first.timestamp").alias("first_timestamp"),
        F.col("_closing.channel_label").alias("closing_channel"),
        F.col("_closing.timestamp").alias("closing_timestamp"),
        "holder_sessions",
        "closer_sessions",
        "revenue",
    )


def tied_closing_sessions(parts: JourneyParts) -> DataFrame:
    """Journeys whose greatest timestamp is held by several rows, and the flagged session."""
    per_ts = parts.rows().groupBy("conversion_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("conversion") == 1, F.col("session_id"))).alias("_closing"),
    )
    top = per_ts.groupBy("conversion_id").agg(F.max(F.struct("timestamp", "_n", "_closing")).alias("_t"))
    return top.where(F.col("_t._n") > 1).select(
        "conversion_id",
        F.col("_t._n").cast("long").alias("tied_rows"),
        F.col("_t._closing").alias("closing_session"),
    )


def session_time_rejects(sessions: DataFrame) -> DataFrame:
    """Session rows with no readable time: raw columns plus ``missing``/``invalid``."""
    ts = event_time("event_date", "event_time")
    reason = F.when(
        F.col("event_date").isNull() | F.col("event_time").isNull(), F.lit("missing")
    ).otherwise(F.lit("invalid"))
    return sessions.where(ts.isNull()).select(*SESSION_RAW_COLUMNS, reason.alias("reason"))


def outcome_of_conversions(
    sessions: DataFrame, conversions: DataFrame, sizes: DataFrame, max_sessions: int = 200
) -> DataFrame:
    """Conversion rows and revenue by what a native run does with them.

    ``no_time``, ``no_session``, ``oversized`` (journey over ``max_sessions``
    rows) or ``credited``; all four always present.
    """
    oversize = oversized_journeys(sizes, max_sessions).select("conversion_id", F.lit(True).alias("_over"))
    rows = _pairing_reason(sessions, conversions).withColumn("_cid", strip_ws("conv_id"))
    classified = rows.join(oversize, rows._cid == oversize.conversion_id, "left").select(
        "revenue",
        F.coalesce(
            "reason", F.when(F.col("_over"), F.lit("oversized")), F.lit("credited")
        ).alias("reason"),
    )
    counts = classified.groupBy("reason").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue")
    )
    spark = conversions.sparkSession
    outcomes = spark.createDataFrame(
        [("no_time",), ("no_session",), ("oversized",), ("credited",)], "outcome string"
    )
    return outcomes.join(F.broadcast(counts), outcomes.outcome == counts.reason, "left").select(
        "outcome",
        F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
