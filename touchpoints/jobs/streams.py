"""Streaming jobs: journeys, the native report and response ingestion kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpoints.session import new_workspace
from touchpoints.streaming.increments import IncrementalAttribution
from touchpoints.streaming.streams import ScoreIngest, run_attribution_stream, run_score_ingest


def streaming_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys maintained from session and conversion streams, late rows included."""
    root = new_workspace(spark, "streaming-journeys")
    state = IncrementalAttribution(spark, f"{root}/state", keep_report=False)
    run_attribution_stream(
        spark, {"session": source_dir, "conversion": source_dir}, state, f"{root}/checkpoint"
    )
    return state.journeys()


def streaming_channel_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The native channel-by-day report upserted from streams of sessions, costs, conversions."""
    root = new_workspace(spark, "streaming-report")
    state = IncrementalAttribution(spark, f"{root}/state")
    run_attribution_stream(
        spark,
        {"session": source_dir, "conversion": source_dir, "cost": source_dir},
        state,
        f"{root}/checkpoint",
    )
    return state.report()


def streaming_score_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of every recorded response, each response once, from a response stream."""
    root = new_workspace(spark, "score-ingest")
    ingest = ScoreIngest(spark, f"{root}/tables")
    run_score_ingest(spark, source_dir, ingest, f"{root}/checkpoint")
    return ingest.records()
