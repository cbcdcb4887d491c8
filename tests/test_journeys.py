"""Journeys and native credit on hand-built rows, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cases import EXPECTED_JOURNEYS, SESSIONS, CONVERSIONS_ROWS, frames
from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.operators import profiling as P
from touchpoints.operators import sizing as S


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hand_built_journeys(spark):
    sessions, _, conversions = frames(spark)
    got = _rows(J.build_journeys(sessions, conversions), "conversion_id", "session_id", "conversion")
    assert got == sorted((c, s, f) for c, s, f, _ in EXPECTED_JOURNEYS)


def test_hand_built_native_credit(spark):
    sessions, _, conversions = frames(spark)
    credit = A.native_credit(J.journey_parts(sessions, conversions))
    got = _rows(credit, "conv_id", "session_id", "ihc")
    assert got == sorted((c, s, w) for c, s, _, w in EXPECTED_JOURNEYS)


def test_start_bound_drops_earlier_conversions_only(spark):
    sessions, _, conversions = frames(spark)
    got = _rows(J.build_journeys(sessions, conversions, "2023-09-02", ""), "conversion_id", "session_id")
    assert got == sorted((c, s) for c, s, _, _ in EXPECTED_JOURNEYS if c != "c1")


def test_start_after_end_gives_nothing(spark):
    sessions, _, conversions = frames(spark)
    assert J.build_journeys(sessions, conversions, "2023-09-03", "2023-09-01").count() == 0


@pytest.mark.parametrize("bound", ["2023-9-1", "2023/09/01", "2023-02-30", "yesterday"])
def test_malformed_bound_fails_before_reading(spark, bound):
    sessions, _, conversions = frames(spark)
    with pytest.raises(ValueError):
        J.build_journeys(sessions, conversions, bound, None)


def test_odd_times_text_and_flags(spark):
    odd_sessions = SESSIONS + [
        ("s8", "u1", "2023-09-01", None, "Search", 0, 0, 0),  # no time
        ("s9", "u1", "2023-09-01", "bad", "Search", 0, 0, 0),
        ("s10", "u1", "2023-09-01", "", "Search", 0, 0, 0),  # empty time is no time
        ("s11", "u1", "2023/09/01", "10:00:00", "Search", 0, 0, 0),
        ("s12", "u1", "2023-09-01", "12:00:00.900", "\t Search ", 0, 0, 0),  # same second as c1
        ("s13 ", "u1", "2023-09-01", "11:00:00", "Search", 0, 0, 0),  # padded id
        ("s14", "u1 ", "2023-09-01", "11:00:00", "Search", 0, 0, 0),  # padded visitor: no match
    ]
    sessions, _, conversions = frames(spark, sessions=odd_sessions)
    journeys = J.build_journeys(sessions, conversions).where(F.col("conversion_id") == "c1")
    got = {r["session_id"]: r["channel_label"] for r in journeys.collect()}
    assert set(got) == {"s1", "s2", "s12", "s13"}
    assert got["s12"] == "Search"


@pytest.mark.parametrize("flags", [(None, 0, 0), (0, None, 0), (0, 0, None)])
def test_null_flag_in_a_journey_fails(spark, flags):
    bad = SESSIONS + [("s8", "u1", "2023-09-01", "08:00:00", "Search", *flags)]
    sessions, _, conversions = frames(spark, sessions=bad)
    with pytest.raises(Exception, match="null engagement flag in the journey of c[12]"):  # both hold the session
        J.build_journeys(sessions, conversions).collect()


def test_null_flag_outside_journeys_is_fine(spark):
    ok = SESSIONS + [("s8", "u9", "2023-09-01", "08:00:00", "Search", None, 0, 0)]
    sessions, _, conversions = frames(spark, sessions=ok)
    assert J.build_journeys(sessions, conversions).count() == len(EXPECTED_JOURNEYS)


def test_repeated_rows_repeat_pairs_and_one_flag(spark):
    sessions, _, conversions = frames(
        spark,
        sessions=SESSIONS + [SESSIONS[1]],
        conversions=CONVERSIONS_ROWS + [CONVERSIONS_ROWS[0]],
    )
    c1 = J.build_journeys(sessions, conversions).where(F.col("conversion_id") == "c1").collect()
    assert len(c1) == 2 * 3  # two conversion rows x (s1, s2, s2)
    assert sum(r["conversion"] for r in c1) == 1
    credit = A.native_credit(J.journey_parts(sessions, conversions))
    sums = {r["conv_id"]: r["s"] for r in credit.groupBy("conv_id").agg(F.sum("ihc").alias("s")).collect()}
    assert all(abs(v - 1) < 1e-9 for v in sums.values())


def test_conversions_without_journey(spark):
    convs = CONVERSIONS_ROWS + [("c5", "u1", "2023-09-01", "n/a", 5.0), ("c6", "u1", "2023-08-01", "00:00:00", 6.0)]
    sessions, _, conversions = frames(spark, conversions=convs)
    got = _rows(P.conversions_without_journey(sessions, conversions), "conv_id", "reason")
    assert got == [("c4", "no_session"), ("c5", "no_time"), ("c6", "no_session")]


def test_session_time_rejects(spark):
    rows = SESSIONS + [
        ("s8", "u1", None, "10:00:00", "Search", 0, 0, 0),
        ("s9", "u1", "2023-09-01", "25:10:00", "Search", 0, 0, 0),
        ("s10", "u1", "2023-09-01", "09:14:03.250", "Search", 0, 0, 0),
    ]
    sessions, _, _ = frames(spark, sessions=rows)
    got = _rows(P.session_time_rejects(sessions), "session_id", "reason")
    assert got == [("s8", "missing"), ("s9", "invalid")]


def brute_force_journeys(sessions, conversions):
    """Pairs, sizes and closing flags by plain Python loops (valid ISO times only)."""
    import datetime as dt

    def ts(d, t):
        try:
            return dt.datetime.strptime(f"{d} {t}", "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            return None

    rows = []
    for conv_id, cu, cd, ct, rev in conversions:
        c_ts = ts(cd, ct)
        for sid, su, sd, st_, ch, h, c, i in sessions:
            s_ts = ts(sd, st_)
            if c_ts and s_ts and cu is not None and su == cu and s_ts <= c_ts:
                rows.append((conv_id, sid, f"{sd} {st_}", ch))
    closing = {}
    for conv_id, sid, t, ch in rows:
        closing[conv_id] = max(closing.get(conv_id, ("", "")), (t, sid))
    return sorted((c, s, t, ch, int((t, s) == closing[c])) for c, s, t, ch in rows)


def test_shared_conversion_ids_and_hot_visitors_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    sessions = [
        (f"s{i:03d}", rnd.choice(["u1", "u1", "u1", "u2", "u3"]), "2023-09-01",
         f"{rnd.randint(8, 17):02d}:{rnd.randint(0, 59):02d}:00", rnd.choice(["A", "B"]), 0, 0, 0)
        for i in range(120)
    ]
    conversions = [
        ("c1", "u1", "2023-09-01", "12:00:00", 1.0),
        ("c1", "u3", "2023-09-01", "15:00:00", 1.0),  # one id, two visitors
        ("c2", "u1", "2023-09-01", "16:00:00", 2.0),
        ("c3", "u2", "2023-09-01", "18:00:00", 3.0),
        ("c3", "u2", "2023-09-01", "18:00:00", 3.0),  # a repeated row
    ]
    s_df, _, c_df = frames(spark, sessions=sessions, conversions=conversions)
    want = brute_force_journeys(sessions, conversions)
    for policy in (J.DEFAULT_SKEW, J.SkewPolicy(pair_rows_per_task=30, session_rows_per_task=20)):
        got = J.build_journeys(s_df, c_df, policy=policy).collect()
        rows = sorted(
            (r["conversion_id"], r["session_id"], r["timestamp"], r["channel_label"], r["conversion"])
            for r in got
        )
        # flags: exactly one per conversion id; the rows (without flags) match exactly
        assert [r[:4] for r in rows] == [r[:4] for r in want]
        per = {}
        for r in rows:
            per[r[0]] = per.get(r[0], 0) + r[4]
        assert set(per.values()) == {1}
        top = {c: max((t, s) for cc, s, t, _, _ in want if cc == c) for c in per}
        assert all((t, s) == top[c] for c, s, t, _, f in rows if f == 1)


def test_order_journeys(spark):
    sessions, _, conversions = frames(spark)
    rows = J.order_journeys(J.build_journeys(sessions, conversions)).collect()
    keys = [(r["conversion_id"], r["timestamp"], r["session_id"]) for r in rows]
    assert keys == sorted(keys)


def test_size_quantiles_within_rank_error(spark, sf_small):
    from touchpoints.sources.tables import read_table

    frame = S.journey_sizes(
        S.sized_conversions(read_table(spark, sf_small, "session_sources"), read_table(spark, sf_small, "conversions"))
    )
    sizes = sorted(r["session_count"] for r in frame.collect())
    n = len(sizes)
    for row in P.journey_size_quantiles(frame).collect():
        p, v = row["percentile"], row["session_count"]
        # ranks (1-based) that hold the value v in the sorted sizes
        lo = sizes.index(v) + 1
        hi = n - sizes[::-1].index(v)
        target = p * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (p, v, lo, hi, target)


def test_summary_and_ties_on_hand_built_rows(spark):
    sessions, _, conversions = frames(spark)
    parts = J.journey_parts(sessions, conversions)
    summary = {r["conversion_id"]: r for r in P.conversion_journey_summary(parts).collect()}
    c2 = summary["c2"]
    assert (c2["session_count"], c2["first_channel"], c2["closing_channel"]) == (3, "Search", "Search")
    assert (c2["holder_sessions"], c2["closer_sessions"], c2["revenue"]) == (2, 1, 50.0)
    ties = {r["conversion_id"]: (r["tied_rows"], r["closing_session"]) for r in P.tied_closing_sessions(parts).collect()}
    assert ties == {"c3": (2, "s7")}
    fanout = {r["session_id"]: (r["journeys"], r["rows"]) for r in P.session_journey_fanout(parts).collect()}
    assert fanout["s1"] == (2, 2) and fanout["s3"] == (1, 1)


def test_revenue_by_outcome_on_hand_built_rows(spark):
    convs = CONVERSIONS_ROWS + [("c5", "u1", "2023-09-01", "n/a", 7.0)]
    sessions, _, conversions = frames(spark, conversions=convs)
    sizes = S.journey_sizes(S.sized_conversions(sessions, conversions))
    got = {r["outcome"]: (r["conversions"], r["revenue"]) for r in P.outcome_of_conversions(sessions, conversions, sizes, 2).collect()}
    # c2 has three journey rows, over the limit of 2 used here
    assert got == {
        "no_time": (1, 7.0),
        "no_session": (1, 30.0),
        "oversized": (1, 50.0),
        "credited": (2, 180.0),
    }
