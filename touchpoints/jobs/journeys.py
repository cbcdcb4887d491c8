"""Journey jobs: build journeys over the raw tables and describe them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpoints.operators import journeys as J
from touchpoints.operators import profiling as P
from touchpoints.operators import sizing as S
from touchpoints.session import new_workspace
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import load_inputs, read_table


def _parts(spark: SparkSession, source_dir: str, start=None, end=None) -> J.JourneyParts:
    sessions = read_table(spark, source_dir, "session_sources")
    conversions = read_table(spark, source_dir, "conversions")
    return J.journey_parts(sessions, conversions, start, end)


def _sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    sessions = read_table(spark, source_dir, "session_sources")
    return S.journey_sizes(S.sized_conversions(sessions, read_table(spark, source_dir, "conversions")))


def customer_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversion's journey: all earlier sessions of its visitor, closing row flagged."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return J.build_journeys(inputs.sessions, inputs.conversions)


def journeys_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys of conversions dated 2026-03-01 to 2026-03-14 inclusive."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return J.build_journeys(inputs.sessions, inputs.conversions, "2026-03-01", "2026-03-14")


def journeys_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys of conversions dated on or after 2026-04-01."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return J.build_journeys(inputs.sessions, inputs.conversions, "2026-04-01", None)


def journeys_until(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys of conversions dated on or before 2026-02-15."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return J.build_journeys(inputs.sessions, inputs.conversions, None, "2026-02-15")


def journey_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey rows per conversion."""
    return _sizes(spark, source_dir)


def oversized_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys over 200 rows, which scoring leaves out whole."""
    return P.oversized_journeys(_sizes(spark, source_dir), 200)


def conversions_without_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rows that pair with no session, and why."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return P.conversions_without_journey(inputs.sessions, inputs.conversions)


def session_journey_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many journeys each session feeds."""
    return P.session_journey_fanout(_parts(spark, source_dir))


def conversion_journey_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per journey: length, first and closing touch, engagement counts, revenue."""
    return P.conversion_journey_summary(_parts(spark, source_dir))


def tied_closing_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys whose latest timestamp is shared, with the session the tie rule flags."""
    return P.tied_closing_sessions(_parts(spark, source_dir))


def session_time_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine session rows whose date or time cannot be read, with the reason.

    The rows are written to the ``session_time_rejects`` quarantine table and
    returned as stored.
    """
    store = TableStore(spark, new_workspace(spark, "quarantine"))
    store.replace(
        "session_time_rejects", P.session_time_rejects(read_table(spark, source_dir, "session_sources"))
    )
    return store.read("session_time_rejects")


def approx_journey_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey-size percentiles within a rank error of 0.1% of the journeys."""
    return P.journey_size_quantiles(_sizes(spark, source_dir))
