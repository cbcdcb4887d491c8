"""Channel-by-day report and its efficiency ratios.

The report starts from every raw session row. Each session row meets every
cost row with an equal ``session_id`` and every credit row with an equal
``session_id``; each credit row meets every conversion row with its
``conv_id``. Cost, credit and credit times revenue are summed over all these
combined rows per (raw channel_name, session date). So, by design, a session's
cost counts once per credit row it meets (``cost_mode='per_attribution'``),
and repeated rows multiply; ``cost_mode='once'`` counts each session row's
cost once instead.

Instead of materialising that many-to-many join, the plan folds each side to
one row per key first (partial aggregation, no row explosion) and multiplies
by the partner counts, which gives the same sums:

* costs per session_id:   total ``C`` and row count ``m``;
* credit per session_id:  combined rows ``K`` (a credit row counts once per
  matching conversion row, at least once), credit ``I`` and credited revenue ``R``;
* per session row:        cost ``C * max(K, 1)`` (or ``C`` once), credit
  ``I * max(m, 1)``, revenue ``R * max(m, 1)``.

Sessions are shuffled once by session_id; both folded sides arrive already
partitioned on it, and the final group-by is tiny (channels x days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoints.functions.metrics import cost_per_order, return_on_ad_spend
from touchpoints.functions.timeparse import iso_date

REPORT_COLUMNS = ["channel_name", "date", "cost", "ihc", "ihc_revenue"]
FINAL_COLUMNS = REPORT_COLUMNS + ["CPO", "ROAS"]
COST_MODES = ("per_attribution", "once")


def cost_by_session(costs: DataFrame) -> DataFrame:
    """``(session_id, _cost, _m)``: summed non-null cost and row count per raw id."""
    return costs.groupBy("session_id").agg(
        F.sum("cost").alias("_cost"), F.count(F.lit(1)).alias("_m")
    )


def credit_by_session(credit: DataFrame, conversions: DataFrame) -> DataFrame:
    """``(session_id, _k, _i, _r)`` from credit rows and the conversions they name."""
    conv = conversions.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("_p"), F.sum("revenue").alias("_rev")
    )
    factor = F.coalesce(F.col("_p"), F.lit(1))
    return (
        credit.select("conv_id", "session_id", F.col("ihc").cast("double").alias("ihc"))
        .join(conv, "conv_id", "left")
        .groupBy("session_id")
        .agg(
            F.sum(factor).alias("_k"),
            F.sum(F.col("ihc") * factor).alias("_i"),
            F.sum(F.col("ihc") * F.col("_rev")).alias("_r"),
        )
    )


def _session_rows(
    sessions: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Raw session rows with folded cost and credit, and the two multiplicities."""
    rows = (
        sessions.select("session_id", "channel_name", iso_date("event_date").alias("date"))
        .join(cost_by_session(costs), "session_id", "left")
        .join(credit_by_session(credit, conversions), "session_id", "left")
    )
    return rows.withColumn(
        "_m1", F.greatest(F.coalesce(F.col("_m"), F.lit(0)), F.lit(1))
    ).withColumn("_k1", F.greatest(F.coalesce(F.col("_k"), F.lit(0)), F.lit(1)))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0)).alias(c)


def channel_report(
    sessions: DataFrame,
    costs: DataFrame,
    credit: DataFrame,
    conversions: DataFrame,
    cost_mode: str = "per_attribution",
) -> DataFrame:
    """Cost, credit and credited revenue per raw channel and session date.

    ``date`` is ``event_date`` read as ``YYYY-MM-DD`` (null when missing or
    malformed); null keys form their own groups. Empty sums are 0. Sorted by
    date, then channel.
    """
    if cost_mode not in COST_MODES:
        raise ValueError(f"cost_mode must be one of {COST_MODES}, got {cost_mode!r}")
    rows = _session_rows(sessions, costs, credit, conversions)
    cost = F.col("_cost") * F.col("_k1") if cost_mode == "per_attribution" else F.col("_cost")
    return (
        rows.groupBy("channel_name", "date")
        .agg(
            F.sum(cost).alias("cost"),
            F.sum(F.col("_i") * F.col("_m1")).alias("ihc"),
            F.sum(F.col("_r") * F.col("_m1")).alias("ihc_revenue"),
        )
        .select("channel_name", "date", _zero("cost"), _zero("ihc"), _zero("ihc_revenue"))
        .orderBy("date", "channel_name")
    )


def cost_mode_comparison_report(
    sessions: DataFrame, costs: DataFrame, credit: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Per (channel, date): cost per credit row, cost once, and the difference; one pass."""
    rows = _session_rows(sessions, costs, credit, conversions)
    return (
        rows.groupBy("channel_name", "date")
        .agg(
            F.sum(F.col("_cost") * F.col("_k1")).alias("cost_per_attribution"),
            F.sum("_cost").alias("cost_once"),
        )
        .select("channel_name", "date", _zero("cost_per_attribution"), _zero("cost_once"))
        .withColumn("inflation", F.col("cost_per_attribution") - F.col("cost_once"))
        .orderBy("date", "channel_name")
    )


def with_ratios(report: DataFrame) -> DataFrame:
    """Add CPO and ROAS; sorted by date, then channel."""
    return report.select(
        *REPORT_COLUMNS,
        cost_per_order().alias("CPO"),
        return_on_ad_spend().alias("ROAS"),
    ).orderBy("date", "channel_name")


def totals_by(final: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the measures of a report over ``keys`` and recompute the ratios."""
    summed = final.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("cost", "ihc", "ihc_revenue")]
    )
    return summed.select(
        *keys,
        "cost",
        "ihc",
        "ihc_revenue",
        cost_per_order().alias("CPO"),
        return_on_ad_spend().alias("ROAS"),
    ).orderBy(*keys)


def credit_comparison_by_channel(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    first: DataFrame,
    second: DataFrame,
) -> DataFrame:
    """Per raw channel: report credit from two attribution tables, in one pass.

    Each credit table is folded per session id and both meet the session rows
    in the same join chain, so the sessions are read and shuffled once.
    Returns ``(channel_name, ihc_first, ihc_second)``; a null channel is a row.
    """
    a = credit_by_session(first, conversions).select(
        "session_id", F.col("_i").alias("_i1")
    )
    b = credit_by_session(second, conversions).select(
        "session_id", F.col("_i").alias("_i2")
    )
    rows = (
        sessions.select("session_id", "channel_name")
        .join(cost_by_session(costs).select("session_id", "_m"), "session_id", "left")
        .join(a, "session_id", "left")
        .join(b, "session_id", "left")
    )
    m1 = F.greatest(F.coalesce(F.col("_m"), F.lit(0)), F.lit(1))
    return rows.groupBy("channel_name").agg(
        F.coalesce(F.sum(F.col("_i1") * m1), F.lit(0.0)).alias("ihc_first"),
        F.coalesce(F.sum(F.col("_i2") * m1), F.lit(0.0)).alias("ihc_second"),
    )
