"""Channel report from fixed weights, both cost modes, and the ratio rules."""

from __future__ import annotations

import datetime as dt

from cases import EXPECTED_REPORT, SUPPLIED_CREDIT, frames
from touchpoints.operators import reporting as R
from touchpoints.sources.tables import ATTRIBUTION


def _final(spark, cost_mode):
    sessions, costs, conversions = frames(spark)
    credit = spark.createDataFrame(SUPPLIED_CREDIT, ATTRIBUTION)
    report = R.channel_report(sessions, costs, credit, conversions, cost_mode)
    return [
        tuple(round(v, 6) if isinstance(v, float) else v for v in r)
        for r in R.with_ratios(report).collect()
    ]


def _expected(rows):
    return [(c, dt.date.fromisoformat(d), *rest) for c, d, *rest in rows]


def test_report_per_attribution(spark):
    assert _final(spark, "per_attribution") == _expected(EXPECTED_REPORT)


def test_report_cost_once(spark):
    want = _expected(EXPECTED_REPORT)
    want[1] = ("Search", dt.date(2023, 9, 1), 2.0, 0.7, 60.0, 2.857143, 30.0)
    assert _final(spark, "once") == want


def test_raw_keys_and_null_groups(spark):
    sessions, costs, conversions = frames(
        spark,
        sessions=[
            ("a", "u", "2023-09-01", "10:00:00", "Search ", 0, 0, 0),
            ("b", "u", "2023/09/01", "10:00:00", None, 0, 0, 0),
            ("c", "u", None, None, None, 0, 0, 0),
        ],
        costs=[("a", 1.0), ("a", 1.0), ("b", -2.0), ("zz", 9.0)],
        conversions=[],
    )
    credit = spark.createDataFrame([("x", "a", 0.5)], ATTRIBUTION)
    rows = R.with_ratios(R.channel_report(sessions, costs, credit, conversions)).collect()
    got = {(r["channel_name"], r["date"]): (r["cost"], r["ihc"], r["CPO"], r["ROAS"]) for r in rows}
    # duplicate cost rows double the credit; a padded channel keeps its own row
    assert got[("Search ", dt.date(2023, 9, 1))] == (2.0, 1.0, 2.0, 0.0)
    # negative cost: ROAS null; null channel and malformed date stay null keys
    assert got[(None, None)] == (-2.0, 0.0, None, None)


def test_totals_recompute_ratios(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2023, 9, 1), 10.0, 2.0, 30.0), ("A", dt.date(2023, 9, 2), 0.0, 0.0, 0.0)],
        "channel_name string, date date, cost double, ihc double, ihc_revenue double",
    )
    row = R.totals_by(R.with_ratios(df), ["channel_name"]).collect()[0]
    assert (row["cost"], row["CPO"], row["ROAS"]) == (10.0, 5.0, 3.0)
