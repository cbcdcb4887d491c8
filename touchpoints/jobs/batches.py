"""Packing jobs: request batches, their statistics and their bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpoints.operators import batching as B
from touchpoints.operators import payloads as PL
from touchpoints.operators import sizing as S
from touchpoints.plans import run as RUN
from touchpoints.session import new_workspace
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import read_table


def _sized(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw sessions, and the stored conversions with the sizes of their journeys."""
    sessions = read_table(spark, source_dir, "session_sources")
    return sessions, S.written(S.sized_conversions(sessions, read_table(spark, source_dir, "conversions")))


def journey_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch of every packable journey at 200 sessions and 100 conversions per batch."""
    return B.assign_batches(S.journey_sizes(_sized(spark, source_dir)[1]), 200, 100)


def batch_assignment_tight_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch of every packable journey at 40 sessions and 5 conversions per batch."""
    return B.assign_batches(S.journey_sizes(_sized(spark, source_dir)[1]), 40, 5)


def batch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions and sessions per batch at the default limits."""
    return B.batch_stats(journey_batches(spark, source_dir))


def batched_journey_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every journey row of a packed journey with the batch that carries it."""
    sessions, sized = _sized(spark, source_dir)
    return PL.batched_rows(S.limited_parts(sessions, sized, 200).rows(), B.assign_batches(S.journey_sizes(sized), 200, 100))


def request_payload_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the JSON request body of every batch, numbered from 1, before sending."""
    sessions, sized = _sized(spark, source_dir)
    store = TableStore(spark, new_workspace(spark, "request-archive"))
    store.replace(RUN.ARCHIVE_TABLE, PL.packed_bodies(sessions, sized))
    return store.read(RUN.ARCHIVE_TABLE)
