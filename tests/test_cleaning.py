"""Runs on cleaned inputs: dirty deliveries change nothing and stop nothing."""

from __future__ import annotations

import tempfile

from cases import CONVERSIONS_ROWS, COSTS, SESSIONS, frames
from compare import as_multiset
from touchpoints.plans import run as RUN
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import Inputs


def _run(spark, sessions, costs, conversions):
    s, k, c = frames(spark, sessions, costs, conversions)
    store = TableStore(spark, tempfile.mkdtemp(prefix="clean-test-"))
    result = RUN.run_cleaned(Inputs(s, c, k), store)
    return as_multiset(result.report.collect()), store


def test_dirty_deliveries_give_the_same_report(spark):
    pad = lambda row: tuple(f"\t{x} " if isinstance(x, str) else x for x in row)
    lower = lambda row: (*row[:4], row[4].lower(), *row[5:])
    clean, store = _run(spark, SESSIONS, COSTS, CONVERSIONS_ROWS)
    dirty, _ = _run(spark, [lower(pad(r)) for r in SESSIONS] + SESSIONS, [pad(r) for r in COSTS] + COSTS * 2, [*map(pad, CONVERSIONS_ROWS), *CONVERSIONS_ROWS])
    assert clean == dirty and sum(clean.values()) == 7
    assert store.read(RUN.QUARANTINE_TABLE).count() == 0 and store.rows(RUN.ATTRIBUTION_TABLE) == 7


def test_unusable_rows_are_set_aside(spark):
    sessions = SESSIONS + [("s8", "u1", "2023-09-01", "08:00:00", "Search", None, 0, 0), ("s9", "u1", "2023-09-01", "n/a", "Search", 0, 0, 0)]
    costs = COSTS + [("s8", 10.0), ("s9", 1.0)]
    clean, _ = _run(spark, SESSIONS, COSTS, CONVERSIONS_ROWS)
    report, store = _run(spark, sessions, costs, CONVERSIONS_ROWS + [("c5", "u1", "2023-09-03", "25:00:00", 9.0)])
    reasons = sorted((r.table_name, r.reason) for r in store.read(RUN.QUARANTINE_TABLE).collect())
    assert reasons == [("conversions", "no_time"), ("session_sources", "no_time"), ("session_sources", "null_flag")]
    changed = [r for r in report - clean]
    assert [(r[0], r[2]) for r in changed] == [("search", 13.0)]  # only the cost of the two sessions came in


def test_odd_tables_do_not_stop_it(spark, sf_odd):
    from touchpoints.jobs.runs import attribution_cleaned_run

    assert attribution_cleaned_run(spark, sf_odd).count() > 0
