"""Checks on the raw inputs and on the stored result tables.

Checks report; they never block a run. Each is an aggregation or an anti-join
that Spark combines map-side, so it costs one pass over its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.functions.text import channel_normal_form, has_outer_ws
from touchpoints.functions.timeparse import event_time
from touchpoints.operators import responses as RS

WEIGHT_TOLERANCE = 0.01


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, row_count, distinct non-null first-column values, repeated rows."""
    key = df.columns[0]
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    row_count = F.coalesce(F.sum("_n"), F.lit(0)).cast("long")
    return whole.agg(
        row_count.alias("row_count"),
        F.count_distinct(key).cast("long").alias("distinct_keys"),
        (row_count - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys", "repeated_rows")


def input_checks(
    sessions: DataFrame, conversions: DataFrame, costs: DataFrame, responses: DataFrame
) -> DataFrame:
    """``(table_name, check, bad_rows)`` for every named check, always present."""
    flags = ["holder_engagement", "closer_engagement", "impression_interaction"]
    s = sessions.agg(
        _count_if(event_time("event_date", "event_time").isNull()).alias("bad_time"),
        _count_if(
            F.coalesce(has_outer_ws("session_id"), F.lit(False))
            | F.coalesce(has_outer_ws("user_id"), F.lit(False))
            | F.coalesce(has_outer_ws("channel_name"), F.lit(False))
        ).alias("padded_text"),
        _count_if(F.greatest(*[F.col(f).isNull() for f in flags])).alias("null_flag"),
        _count_if(F.col("channel_name").isNull()).alias("null_channel"),
    )
    c = conversions.agg(
        _count_if(event_time("conv_date", "conv_time").isNull()).alias("bad_time"),
        _count_if(
            F.coalesce(has_outer_ws("conv_id"), F.lit(False))
            | F.coalesce(has_outer_ws("user_id"), F.lit(False))
        ).alias("padded_text"),
        _count_if(F.col("revenue").isNull()).alias("null_revenue"),
        _count_if(F.col("revenue") < 0).alias("negative_revenue"),
    )
    known = sessions.select("session_id").distinct().withColumn("_known", F.lit(True))
    k = costs.join(known, "session_id", "left").agg(
        _count_if(F.col("cost").isNull()).alias("null_cost"),
        _count_if(F.col("cost") < 0).alias("negative_cost"),
        _count_if(F.coalesce(has_outer_ws("session_id"), F.lit(False))).alias("padded_text"),
        _count_if(F.col("_known").isNull()).alias("orphan"),
    )
    r = RS.with_repeated_keys(responses).agg(
        _count_if(F.col("status_code").isNull()).alias("no_response"),
        _count_if(F.col("status_code").isNotNull() & (F.col("status_code") != 200)).alias("bad_status"),
        _count_if(RS.malformed_body()).alias("malformed_body"),
        (F.count(F.lit(1)) - F.count_distinct("response_id")).cast("long").alias("redelivered"),
    )

    def long_form(name: str, df: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        return df.selectExpr(
            f"'{name}' AS table_name", f"stack({len(df.columns)}, {pairs}) AS (check, bad_rows)"
        )

    return (
        long_form("session_sources", s)
        .unionByName(long_form("conversions", c))
        .unionByName(long_form("session_costs", k))
        .unionByName(long_form("score_responses", r))
    )


def repeated_session_rows(sessions: DataFrame) -> DataFrame:
    """Raw session ids with more than one row: rows and distinct whole rows."""
    whole = sessions.groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy("session_id")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def repeated_cost_rows(costs: DataFrame) -> DataFrame:
    """Raw session ids with more than one cost row: rows, distinct costs, summed cost."""
    return (
        costs.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("cost").alias("distinct_costs"),
            F.sum("cost").alias("cost_sum"),
        )
        .where(F.col("rows") > 1)
        .select("session_id", "rows", F.col("distinct_costs").cast("long"), "cost_sum")
    )


def heaviest_visitors(sessions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` visitor ids by session rows, with their share of all rows and rank."""
    per = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    total = sessions.count()
    best = per.orderBy(F.desc("sessions"), F.asc("user_id")).limit(top)
    # at most ``top`` rows: one window over all of them ranks them
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("user_id")))
    return best.select(
        "user_id",
        "sessions",
        (F.col("sessions") / F.lit(max(total, 1))).alias("share"),
        rank.cast("int").alias("rank"),
    )


def channel_name_variants(sessions: DataFrame) -> DataFrame:
    """Raw channel names sharing a normal form (NFC, stripped, lower case) with another."""
    names = sessions.where(F.col("channel_name").isNotNull()).groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    normal = names.withColumn("normal_form", channel_normal_form("channel_name"))
    shared = normal.groupBy("normal_form").agg(F.count(F.lit(1)).alias("_names")).where(
        F.col("_names") > 1
    )
    return normal.join(shared, "normal_form").select("channel_name", "normal_form", "sessions")


def cost_orphans(costs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cost rows whose session id equals no raw session id."""
    return costs.join(sessions.select("session_id"), "session_id", "left_anti").select(
        "session_id", "cost"
    )


def weight_sums(attribution: DataFrame) -> DataFrame:
    """Per conv_id (null is one group): summed non-null ihc and stored rows."""
    return attribution.groupBy("conv_id").agg(
        F.sum("ihc").alias("ihc_sum"), F.count(F.lit(1)).alias("rows")
    )


def weight_violations(attribution: DataFrame, tolerance: float = WEIGHT_TOLERANCE) -> DataFrame:
    """Conversions whose weights sum below ``1 - tolerance`` or above ``1 + tolerance``."""
    sums = weight_sums(attribution)
    off = F.round(F.abs(F.col("ihc_sum") - 1), 9)  # the order of adding must not decide at a bound
    return sums.where(off > tolerance).select("conv_id", "ihc_sum")


def key_violations(df: DataFrame, keys: list[str], not_null: list[str] | None = None) -> DataFrame:
    """Rows breaking a declared key: ``duplicate_key`` groups and ``null_value`` rows.

    One row per (key values, problem): ``rows`` is the group's row count for
    a duplicate key, or its number of rows with a null in ``not_null``
    (default: every column). Null keys group together. Nothing is removed.
    """
    cols = not_null if not_null is not None else df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    per = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), _count_if(any_null).alias("_nulls")
    )
    dup = per.where(F.col("_rows") > 1).select(
        *keys, F.lit("duplicate_key").alias("problem"), F.col("_rows").alias("rows")
    )
    nul = per.where(F.col("_nulls") > 0).select(
        *keys, F.lit("null_value").alias("problem"), F.col("_nulls").alias("rows")
    )
    return dup.unionByName(nul)


def attribution_key_violations(attribution: DataFrame) -> DataFrame:
    """Duplicate ``(conv_id, session_id)`` keys and rows with a null column."""
    return key_violations(attribution, ["conv_id", "session_id"], ["conv_id", "session_id", "ihc"])


def report_key_violations(report: DataFrame) -> DataFrame:
    """Report rows whose key (channel_name, date) has a null."""
    return report.where(F.col("channel_name").isNull() | F.col("date").isNull()).select(
        "channel_name", "date", F.lit("null_key").alias("problem")
    )


def unscored_conversions(sizes: DataFrame, attribution: DataFrame, max_sessions: int = 200) -> DataFrame:
    """Scorable journeys (at most ``max_sessions`` rows) with no stored weight."""
    return (
        sizes.where(F.col("session_count") <= max_sessions)
        .join(
            attribution.select(F.col("conv_id").alias("conversion_id")),
            "conversion_id",
            "left_anti",
        )
        .select("conversion_id", F.col("session_count").cast("long"))
    )


def orphan_credit_rows(attribution: DataFrame, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Credit rows whose session or conversion is unknown, compared exactly."""
    s = sessions.select("session_id").distinct().withColumn("_s", F.lit(True))
    c = conversions.select(F.col("conv_id")).distinct().withColumn("_c", F.lit(True))
    return (
        attribution.join(s, "session_id", "left")
        .join(c, "conv_id", "left")
        .select(
            "conv_id",
            "session_id",
            "ihc",
            F.col("_s").isNotNull().alias("session_known"),
            F.col("_c").isNotNull().alias("conversion_known"),
        )
        .where(~F.col("session_known") | ~F.col("conversion_known"))
    )


def credit_outside_journey(attribution: DataFrame, journeys: DataFrame) -> DataFrame:
    """Credit rows whose (conv_id, session_id) is no journey pair."""
    pairs = journeys.select(
        F.col("conversion_id").alias("conv_id"), "session_id"
    ).distinct()
    return attribution.join(pairs, ["conv_id", "session_id"], "left_anti").select(
        "conv_id", "session_id", "ihc"
    )
