"""Whole runs: stored tables, export, summary, and a restart after a stop."""

from __future__ import annotations

import tempfile

import pytest

from compare import as_multiset
from touchpoints.jobs import reports
from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.plans import run as RUN
from touchpoints.sources.store import TableStore, read_report_csv
from touchpoints.sources.tables import load_inputs


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-test-"))


def test_full_run_equals_final_report(spark, sf_small):
    inputs = load_inputs(spark, sf_small, with_responses=False)
    store = _store(spark)
    result = RUN.run_native(spark, inputs, store)
    want = as_multiset(reports.final_report(spark, sf_small).collect())
    assert as_multiset(result.report.collect()) == want
    assert as_multiset(read_report_csv(spark, result.export_path).collect()) == want
    summary = result.summary.collect()[0].asDict()
    assert summary["bad_sums"] == 0 and summary["orphan_credit"] == 0
    assert summary["report_rows"] == len(want and list(want.elements()))
    assert summary["scored_rows"] == store.read(RUN.ATTRIBUTION_TABLE).count()


def test_rerun_and_restart_give_the_same_tables(spark, sf_small):
    inputs = load_inputs(spark, sf_small, with_responses=False)
    store = _store(spark)
    first = RUN.run_native(spark, inputs, store)
    credit_1 = as_multiset(store.read(RUN.ATTRIBUTION_TABLE).collect())
    report_1 = as_multiset(first.report.collect())
    # a run stopped in the middle of its attribution write: files, no commit
    parts = J.journey_parts(inputs.sessions, inputs.conversions)
    A.native_credit(parts).limit(3).write.parquet(f"{store.root}/{RUN.ATTRIBUTION_TABLE}/v99999999999999999999-stopped")
    second = RUN.run_native(spark, inputs, store)
    assert as_multiset(store.read(RUN.ATTRIBUTION_TABLE).collect()) == credit_1
    assert as_multiset(second.report.collect()) == report_1
    assert as_multiset(read_report_csv(spark, second.export_path).collect()) == report_1


def test_ranged_run_erases_older_credit(spark, sf_small):
    inputs = load_inputs(spark, sf_small, with_responses=False)
    store = _store(spark)
    RUN.run_native(spark, inputs, store)
    ranged = RUN.run_native(spark, inputs, store, "2026-03-01", "2026-03-14")
    credit = store.read(RUN.ATTRIBUTION_TABLE)
    journeys = J.build_journeys(inputs.sessions, inputs.conversions, "2026-03-01", "2026-03-14")
    assert credit.count() == journeys.count()
    assert ranged.report.count() == reports.final_report(spark, sf_small).count()


def test_malformed_bound_writes_nothing(spark, sf_small):
    inputs = load_inputs(spark, sf_small, with_responses=False)
    store = _store(spark)
    with pytest.raises(ValueError):
        RUN.run_native(spark, inputs, store, "2026-13-01", None)
    assert store.latest(RUN.ATTRIBUTION_TABLE) is None


def test_run_from_responses(spark, sf_small):
    inputs = load_inputs(spark, sf_small)
    store = _store(spark)
    result = RUN.run_from_responses(spark, inputs, store)
    archive = store.read(RUN.ARCHIVE_TABLE)
    assert archive.agg({"batch_id": "min"}).collect()[0][0] == 1
    assert result.report.count() == reports.final_report(spark, sf_small).count()
