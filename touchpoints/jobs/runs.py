"""Jobs that store tables: attribution, report, export and whole runs.

Each job writes into a fresh folder under the shared checkpoint folder and
returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpoints.operators import responses as RS
from touchpoints.plans import run as RUN
from touchpoints.session import new_workspace
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import load_inputs, read_table


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, purpose))


def stored_attribution_from_responses(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Store the parsed recorded responses as the attribution table."""
    responses = read_table(spark, source_dir, "score_responses")
    return RUN.store_attribution(store, RS.response_records(responses))


def store_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored attribution with the parsed response records; warn on sums."""
    return stored_attribution_from_responses(spark, source_dir, _store(spark, "store-attribution"))


def channel_reporting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel-by-day report from the attribution stored from the recorded responses."""
    store = _store(spark, "channel-reporting")
    stored_attribution_from_responses(spark, source_dir, store)
    return RUN.report_from_store(store, load_inputs(spark, source_dir))


def final_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored report read back, with CPO and ROAS, exported as one CSV file."""
    store = _store(spark, "final-report-export")
    stored_attribution_from_responses(spark, source_dir, store)
    RUN.report_from_store(store, load_inputs(spark, source_dir))
    final, _ = RUN.export_report(store)
    return final


def attribution_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job with the native scorer; returns the exported report."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return RUN.run_native(spark, inputs, _store(spark, "full-run")).report


def attribution_ranged_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole native job for conversions dated 2026-03-01 to 2026-03-14."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return RUN.run_native(spark, inputs, _store(spark, "ranged-run"), "2026-03-01", "2026-03-14").report


def attribution_run_from_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job with the recorded service responses as the scorer."""
    inputs = load_inputs(spark, source_dir)
    return RUN.run_from_responses(spark, inputs, _store(spark, "responses-run")).report


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one-row summary a full native run stores."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return RUN.run_native(spark, inputs, _store(spark, "run-summary")).summary


def attribution_cleaned_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole native job on cleaned inputs; returns the exported report."""
    inputs = load_inputs(spark, source_dir, with_responses=False)
    return RUN.run_cleaned(inputs, _store(spark, "cleaned-run")).report


def attribution_run_with_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job on recorded answers, with native credit where an answer is missing or faulty."""
    return RUN.run_with_fallback(load_inputs(spark, source_dir), _store(spark, "fallback-run")).report
