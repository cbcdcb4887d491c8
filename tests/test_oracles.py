"""Jobs against independent DuckDB statements of the same results, at sf0.01."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from touchpoints.jobs import batches, checks, journeys, reports, runs, streams
from touchpoints.jobs import result_sql as S

CASES = [
    (journeys.customer_journeys, S.CUSTOMER_JOURNEYS_SQL),
    (journeys.journeys_between, S.JOURNEYS_BETWEEN_SQL),
    (journeys.journeys_from, S.JOURNEYS_FROM_SQL),
    (journeys.journeys_until, S.JOURNEYS_UNTIL_SQL),
    (journeys.journey_sizes, S.JOURNEY_SIZES_SQL),
    (journeys.oversized_journeys, S.OVERSIZED_JOURNEYS_SQL),
    (journeys.conversions_without_journey, S.CONVERSIONS_WITHOUT_JOURNEY_SQL),
    (journeys.session_journey_fanout, S.SESSION_JOURNEY_FANOUT_SQL),
    (journeys.conversion_journey_summary, S.CONVERSION_JOURNEY_SUMMARY_SQL),
    (journeys.tied_closing_sessions, S.TIED_CLOSING_SESSIONS_SQL),
    (journeys.session_time_rejects, S.SESSION_TIME_REJECTS_SQL),
    (batches.batch_stats, S.BATCH_STATS_SQL),
    (reports.native_attribution, S.NATIVE_ATTRIBUTION_SQL),
    (reports.native_attribution_unlimited, S.NATIVE_ATTRIBUTION_UNLIMITED_SQL),
    (reports.channel_report_native, S.CHANNEL_REPORT_NATIVE_SQL),
    (reports.channel_report_cost_once, S.CHANNEL_REPORT_COST_ONCE_SQL),
    (reports.final_report, S.FINAL_REPORT_SQL),
    (reports.final_report_cost_once, S.FINAL_REPORT_COST_ONCE_SQL),
    (reports.channel_totals, S.CHANNEL_TOTALS_SQL),
    (reports.daily_totals, S.DAILY_TOTALS_SQL),
    (reports.cost_mode_comparison, S.COST_MODE_COMPARISON_SQL),
    (runs.store_attribution, S.STORE_ATTRIBUTION_SQL),
    (runs.channel_reporting, S.CHANNEL_REPORTING_SQL),
    (runs.final_report_export, S.FINAL_REPORT_EXPORT_SQL),
    (runs.attribution_full_run, S.FINAL_REPORT_SQL),
    (runs.attribution_ranged_run, S.ATTRIBUTION_RANGED_RUN_SQL),
    (runs.attribution_run_from_responses, S.FINAL_REPORT_EXPORT_SQL),
    (runs.run_summary, S.RUN_SUMMARY_SQL),
    (checks.input_tables_scan, S.INPUT_TABLES_SCAN_SQL),
    (checks.input_validation, S.INPUT_VALIDATION_SQL),
    (checks.repeated_session_rows, S.REPEATED_SESSION_ROWS_SQL),
    (checks.repeated_cost_rows, S.REPEATED_COST_ROWS_SQL),
    (checks.heaviest_visitors, S.HEAVIEST_VISITORS_SQL),
    (checks.channel_name_variants, S.CHANNEL_NAME_VARIANTS_SQL),
    (checks.cost_orphans, S.COST_ORPHANS_SQL),
    (checks.revenue_by_outcome, S.REVENUE_BY_OUTCOME_SQL),
    (checks.report_key_violations, S.REPORT_KEY_VIOLATIONS_SQL),
    (checks.score_response_records, S.SCORE_RESPONSE_RECORDS_SQL),
    (checks.failed_score_requests, S.FAILED_SCORE_REQUESTS_SQL),
    (checks.response_batch_stats, S.RESPONSE_BATCH_STATS_SQL),
    (checks.response_failure_rate, S.RESPONSE_FAILURE_RATE_SQL),
    (checks.weight_sums, S.WEIGHT_SUMS_SQL),
    (checks.weight_violations, S.WEIGHT_VIOLATIONS_SQL),
    (checks.attribution_key_violations, S.ATTRIBUTION_KEY_VIOLATIONS_SQL),
    (checks.unscored_conversions, S.UNSCORED_CONVERSIONS_SQL),
    (checks.orphan_credit_rows, S.ORPHAN_CREDIT_ROWS_SQL),
    (checks.credit_outside_journey, S.CREDIT_OUTSIDE_JOURNEY_SQL),
    (checks.scorer_comparison_by_channel, S.SCORER_COMPARISON_BY_CHANNEL_SQL),
    (streams.streaming_journeys, S.CUSTOMER_JOURNEYS_SQL),
    (streams.streaming_channel_report, S.CHANNEL_REPORT_NATIVE_SQL),
    (streams.streaming_score_ingest, S.SCORE_RESPONSE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_medium, job, sql):
    assert_same_rows(job(spark, sf_medium), sf_medium, sql)
