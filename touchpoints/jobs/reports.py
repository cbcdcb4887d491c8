"""Native-credit jobs: credit per journey row and the channel-by-day reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.operators import reporting as R
from touchpoints.operators.long_journeys import credit_with_long_journeys
from touchpoints.sources.tables import Inputs, load_inputs


def _inputs(spark: SparkSession, source_dir: str) -> Inputs:
    return load_inputs(spark, source_dir, with_responses=False)


def _native(inputs: Inputs, max_sessions: int | None = A.DEFAULT_MAX_SESSIONS) -> DataFrame:
    return A.scored_credit(inputs.sessions, inputs.conversions, max_sessions)


def native_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Native IHC credit for every journey of at most 200 rows."""
    return _native(_inputs(spark, source_dir))


def native_attribution_unlimited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Native IHC credit for every journey, however long."""
    return _native(_inputs(spark, source_dir), None)


def _report(inputs: Inputs, cost_mode: str) -> DataFrame:
    return R.channel_report(
        inputs.sessions, inputs.costs, _native(inputs), inputs.conversions, cost_mode
    )


def channel_report_native(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost, native credit and credited revenue per channel and session day."""
    return _report(_inputs(spark, source_dir), "per_attribution")


def channel_report_cost_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """The native report with each session row's cost counted once."""
    return _report(_inputs(spark, source_dir), "once")


def final_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per order and return on ad spend per channel and day, native credit."""
    return R.with_ratios(_report(_inputs(spark, source_dir), "per_attribution"))


def final_report_cost_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """CPO and ROAS per channel and day, each session's cost counted once."""
    return R.with_ratios(_report(_inputs(spark, source_dir), "once"))


def channel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel over the whole period: sums and recomputed ratios."""
    return R.totals_by(final_report(spark, source_dir), ["channel_name"])


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session day across channels: sums and recomputed ratios."""
    return R.totals_by(final_report(spark, source_dir), ["date"])


def cost_mode_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel and day: cost per credit row against cost counted once."""
    inputs = _inputs(spark, source_dir)
    return R.cost_mode_comparison_report(
        inputs.sessions, inputs.costs, _native(inputs), inputs.conversions
    )


def approximate_long_journey_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit for every journey: exact up to 200 rows, collapsed-touchpoint credit beyond."""
    inputs = _inputs(spark, source_dir)
    return credit_with_long_journeys(J.journey_parts(inputs.sessions, inputs.conversions), 200)


def credit_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per journey channel: native credit split into initializer, holder and closer shares.

    Shows which channels open journeys, which keep them going and which close
    them; the three columns add up to the channel's credit.
    """
    inputs = _inputs(spark, source_dir)
    shares = A.role_shares(A.scored_parts(inputs.sessions, inputs.conversions))
    return (
        shares.groupBy("channel_label")
        .agg(*[F.sum(c).alias(c) for c in ("initializer", "holder", "closer")])
        .withColumn("credit", F.col("initializer") + F.col("holder") + F.col("closer"))
        .orderBy("channel_label")
    )
