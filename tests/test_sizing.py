"""Journey sizes from running counts, and journeys that are built only where short enough."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cases import SESSIONS, frames
from compare import as_multiset
from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.operators import sizing as S
from touchpoints.sources.tables import read_table

FEW = J.SkewPolicy(pair_rows_per_task=50, session_rows_per_task=5, broadcast_rows=0)


def _made_up(seed=3):
    """Crowded and idle visitors, shared conversion ids, ties and repeated rows."""
    rnd = random.Random(seed)
    time = lambda: (f"2023-09-{rnd.randint(1, 4):02d}", f"{rnd.randint(0, 23):02d}:{rnd.choice(['00', '30'])}:00")
    sessions = [
        (f"s{rnd.randint(0, 150):03d}", rnd.choice(["u1", "u1", "u2", "u3", "idle", None]), *time(), rnd.choice(["A", "B", None]), *(rnd.randint(0, 1) for _ in range(3)))
        for _ in range(400)
    ]
    conversions = [(f"c{rnd.randint(0, 12)}", rnd.choice(["u1", "u2", "u3", "u4", None]), *time(), rnd.choice([1.0, 2.0, None])) for _ in range(30)]
    return sessions, conversions


@pytest.mark.parametrize("policy", [J.DEFAULT_SKEW, FEW])
def test_sizes_equal_counted_rows(spark, policy):
    sessions, conversions = _made_up()
    s, _, c = frames(spark, sessions=sessions, conversions=conversions)
    counted = J.build_journeys(s, c, policy=policy).groupBy("conversion_id").count()
    assert as_multiset(S.journey_sizes(S.sized_conversions(s, c, policy=policy)).collect()) == as_multiset(counted.collect())


@pytest.mark.parametrize("policy", [J.DEFAULT_SKEW, FEW])
@pytest.mark.parametrize("limit", [20, 60])
def test_limited_journeys_are_those_within_the_limit(spark, policy, limit):
    sessions, conversions = _made_up()
    s, _, c = frames(spark, sessions=sessions, conversions=conversions)
    every = J.journey_parts(s, c, policy=policy)
    limited = S.limited_parts(s, S.written(S.sized_conversions(s, c)), limit, policy)
    within = every.rows().where(f"session_count <= {limit}")
    assert 0 < within.count() < every.rows().count()
    assert as_multiset(limited.rows().collect()) == as_multiset(within.collect())
    assert as_multiset(A.native_credit(limited, limit).collect()) == as_multiset(A.native_credit(every, limit).collect())


def test_input_order_changes_nothing(spark):
    sessions, conversions = _made_up(5)
    results = []
    for turn in (1, -1):
        s, _, c = frames(spark, sessions=sessions[::turn], conversions=conversions[::turn])
        results.append((as_multiset(J.build_journeys(s, c).collect()), as_multiset(A.scored_credit(s, c).collect())))
    assert results[0] == results[1]


def test_closing_flag_among_copies_with_other_channels(spark):
    copies = [("s1", "u1", "2023-09-01", "09:00:00", channel, 0, 0, 0) for channel in ("B", "C", "A", None)]
    for rows in (copies, copies[::-1]):
        s, _, c = frames(spark, sessions=rows, conversions=[("c1", "u1", "2023-09-02", "09:00:00", 1.0)])
        assert {r.channel_label for r in J.build_journeys(s, c).collect() if r.conversion} == {"C"}


def test_null_flag_fails_the_sizes_too(spark):
    bad = SESSIONS + [("s8", "u1", "2023-09-01", "08:00:00", "Search", None, 0, 0)]
    sessions, _, conversions = frames(spark, sessions=bad)
    with pytest.raises(Exception, match="null engagement flag in the journey of c[12]"):  # both hold the session
        S.journey_sizes(S.sized_conversions(sessions, conversions)).count()


def test_idle_visitors_do_not_reach_the_join(spark):
    sessions, conversions = _made_up()
    s, _, c = frames(spark, sessions=sessions, conversions=conversions)
    conv = J.prepare_conversions(c)
    for policy in (J.DEFAULT_SKEW, FEW):
        kept = J.sessions_before(J.prepare_sessions(s, valid_only=False), J.latest_conversions(conv), 30, policy)
        assert {r.user_id for r in kept.collect()} <= {"u1", "u2", "u3"}


def test_sessions_of_a_crowd_are_spread_over_tasks(spark):
    sessions, conversions = _made_up()
    s, _, c = frames(spark, sessions=sessions, conversions=conversions)
    latest = J.latest_conversions(J.prepare_conversions(c))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        kept = J.sessions_before(J.prepare_sessions(s, valid_only=False), latest, 30, FEW, timed=False)
        tasks = kept.where("user_id = 'u1'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1


def test_sessions_of_idle_visitors_are_dropped_before_the_shuffle(spark):
    sessions = [(f"s{i}", f"u{i % 500}", "2023-09-01", "08:00:00", "A", 1, 1, 0) for i in range(2000)]
    s, _, c = frames(spark, sessions=[*sessions, ("s", None, "2023-09-01", "08:00:00", "A", 1, 1, 0)], conversions=[(f"c{i}", f"u{i}", "2023-09-02", "08:00:00", 1.0) for i in range(100)])
    latest = J.latest_conversions(J.prepare_conversions(c))
    kept = J.sessions_before(J.prepare_sessions(s, valid_only=False), latest, 100, J.SkewPolicy(broadcast_rows=0))
    assert {r.user_id for r in kept.collect()} == {f"u{i}" for i in range(100)} and kept.count() == 400


def test_tasks_sort_few_sessions_however_well_these_compress(spark):
    sessions = [(f"s{i}", f"u{i % 400}", "2023-09-01", "08:00:00", "A", 1, 1, 0) for i in range(2000)]
    s, _, c = frames(spark, sessions=sessions, conversions=[(f"c{i}", f"u{i}", "2023-09-02", "08:00:00", 1.0) for i in range(400)])
    short = J.SkewPolicy(broadcast_rows=0, shuffled_rows_per_task=40)
    sized = S.sized_conversions(s, c, policy=short)
    assert {r["_rows"] for r in sized.collect()} == {5}
    for rows in (sized, J.dealt(s, 2000, ["user_id"], short)):
        held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert len(held) > 32 and max(held) < 120


def test_no_row_of_an_oversized_journey_is_paired(spark, sf_small):
    sessions, conversions = read_table(spark, sf_small, "session_sources"), read_table(spark, sf_small, "conversions")
    parts = S.limited_parts(sessions, S.written(S.sized_conversions(sessions, conversions)), 200)
    assert parts.rows().selectExpr("max(session_count)").first()[0] <= 200
    assert parts.rows().count() < J.journey_parts(sessions, conversions).rows().count()
