"""Salting hot visitors must not change any result."""

from __future__ import annotations

from compare import as_multiset
from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.sources.tables import read_table

TINY = J.SkewPolicy(pair_rows_per_task=50, session_rows_per_task=40, broadcast_rows=100_000)
NO_BROADCAST = J.SkewPolicy(pair_rows_per_task=50, session_rows_per_task=40, broadcast_rows=0)


def _inputs(spark, sf):
    return read_table(spark, sf, "session_sources"), read_table(spark, sf, "conversions")


def test_salted_journeys_equal_plain(spark, sf_small):
    sessions, conversions = _inputs(spark, sf_small)
    plain = J.journey_parts(sessions, conversions)
    salted = J.journey_parts(sessions, conversions, policy=TINY)
    assert salted.split.count() > 0  # the tiny policy really splits visitors
    assert as_multiset(plain.rows().collect()) == as_multiset(salted.rows().collect())
    assert as_multiset(plain.sizes().collect()) == as_multiset(salted.sizes().collect())


def test_salted_credit_equal_plain(spark, sf_small):
    sessions, conversions = _inputs(spark, sf_small)
    plain = J.journey_parts(sessions, conversions)
    for policy in (TINY, NO_BROADCAST):
        salted = J.journey_parts(sessions, conversions, policy=policy)
        for limit in (200, None):
            a = as_multiset(A.native_credit(plain, limit).collect())
            b = as_multiset(A.native_credit(salted, limit).collect())
            assert a == b


def test_bucketed_running_sums_equal_window(spark, sf_small):
    sessions, conversions = _inputs(spark, sf_small)
    plain = J.journey_parts(sessions, conversions)
    salted = J.journey_parts(sessions, conversions, policy=TINY)
    want = as_multiset(A.native_credit(plain, None).collect())
    for quantiles in (2, 7, 64):
        got = A.native_credit(salted, None, window_rows=20, quantiles=quantiles)
        assert as_multiset(got.collect()) == want


def test_split_journeys_are_stored_before_all_are_scored(spark, sf_small):
    split = A.scored_parts(*_inputs(spark, sf_small), max_sessions=None).split
    assert all("/split-journeys-" in file for file in split.inputFiles()) and split.inputFiles()
