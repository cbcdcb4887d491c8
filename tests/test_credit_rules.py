"""Native credit against a plain Python statement of the rule, on random journeys;
approximate credit for long journeys; scoring through a transport."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.operators import long_journeys as L
from touchpoints.operators import remote as RM
from touchpoints.operators import responses as RS
from touchpoints.sources.tables import CONVERSIONS, SESSION_SOURCES, read_table


def python_credit(rows):
    """rows: (conversion_id, timestamp, session_id, holder, closer, conversion)."""
    by_conv = defaultdict(list)
    for r in rows:
        by_conv[r[0]].append(r)
    out = []
    for conv, rs in by_conv.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3], r[4], r[5]))
        nh = sum(1 for r in rs if r[3] == 1)
        nc = sum(1 for r in rs if r[4] == 1)
        H, C = max(nh, 1), max(nc, 1)
        den = (3 if nh > 0 else 2) * H * C
        cum = 0
        for i, r in enumerate(rs):
            closes = (1 if r[4] == 1 else 0) if nc > 0 else r[5]
            num = (1 if i == 0 else 0) * H * C + (1 if r[3] == 1 else 0) * C + closes * H
            cum += num
            out.append((conv, r[2], ((10000 * cum) // den - (10000 * (cum - num)) // den) / 10000))
    return sorted(out)


session_rows = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2"]),
        st.integers(min_value=0, max_value=5),  # minute
        st.sampled_from(["a", "b", "c", "d"]),  # session id
        st.integers(0, 1),
        st.integers(0, 1),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=25, deadline=None)
@given(session_rows)
def test_native_credit_equals_the_rule(spark, rows):
    sessions = spark.createDataFrame(
        [(sid, u, "2026-03-01", f"10:0{m}:00", "Email", h, c, 0) for u, m, sid, h, c in rows],
        SESSION_SOURCES,
    )
    conversions = spark.createDataFrame(
        [("k1", "u1", "2026-03-01", "10:03:00", 10.0), ("k2", "u2", "2026-03-01", "10:09:00", 20.0)],
        CONVERSIONS,
    )
    parts = J.journey_parts(sessions, conversions)
    journey = [
        (r["conversion_id"], r["timestamp"], r["session_id"], r["holder_engagement"],
         r["closer_engagement"], r["conversion"])
        for r in parts.rows().collect()
    ]
    got = sorted(tuple(r) for r in A.native_credit(parts, None).collect())
    assert got == python_credit(journey)
    sums = defaultdict(int)
    for conv, _, w in got:
        assert w >= 0
        sums[conv] += round(w * 10000)
    assert all(v == 10000 for v in sums.values())


def test_long_journeys_get_approximate_credit(spark, sf_small):
    sessions = read_table(spark, sf_small, "session_sources")
    conversions = read_table(spark, sf_small, "conversions")
    parts = J.journey_parts(sessions, conversions)
    long = L.approximate_long_credit(parts, 200)
    sizes = {r["conversion_id"]: r["session_count"] for r in parts.sizes().collect()}
    over = {c for c, n in sizes.items() if n > 200}
    assert over, "the table has journeys over 200 rows"
    per = {r["conv_id"]: (r["n"], r["s"], r["m"]) for r in long.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ihc").alias("s"), F.min("ihc").alias("m")).collect()}
    assert set(per) == over
    for conv, (n, s, m) in per.items():
        assert n == sizes[conv] and abs(s - 1) < 1e-9 and m >= 0
    both = L.credit_with_long_journeys(parts, 200)
    assert both.count() == sum(sizes.values())


def test_transport_failures_become_rows(spark):
    bodies = spark.createDataFrame(
        [(i, '{"customer_journeys": []}') for i in range(1, 15)], "batch_id int, body string"
    )

    # made-up service answers: every seventh request fails, every fifth raises
    def transport(batch_id, body):
        if batch_id % 7 == 0:
            return 500, "server error", "HTTP 500"
        if batch_id % 5 == 0:
            raise TimeoutError("no answer")
        return 200, f'{{"value": [{{"conversion_id": "c{batch_id}", "session_id": "s", "ihc": 1.0}}]}}', None

    sent = RM.send_batches(bodies, transport, concurrency=3).selectExpr(
        "CAST(batch_id AS BIGINT) AS response_id", "batch_id AS request_no", "status_code", "body",
        "error", "current_timestamp() AS received_at",
    )
    failures = {r["response_id"]: r["reason"] for r in RS.failed_requests(sent).collect()}
    assert failures == {5: "transport", 7: "status", 10: "transport", 14: "status"}
    assert RS.response_records(sent).count() == 10


def test_role_shares_add_up(spark):
    from cases import EXPECTED_JOURNEYS, frames

    sessions, _, conversions = frames(spark)
    parts = J.journey_parts(sessions, conversions)
    shares = A.role_shares(parts).collect()
    per_conv = defaultdict(float)
    for r in shares:
        per_conv[r["conv_id"]] += r["initializer"] + r["holder"] + r["closer"]
    assert all(abs(v - 1) < 1e-12 for v in per_conv.values())
    weights = {(c, s): w for c, s, _, w in EXPECTED_JOURNEYS}
    for r in shares:
        assert abs(r["initializer"] + r["holder"] + r["closer"] - weights[(r["conv_id"], r["session_id"])]) < 1e-4
    # c1: s1 opens (1/3); s2 holds and, with no closer, closes (1/3 + 1/3)
    s2 = [r for r in shares if (r["conv_id"], r["session_id"]) == ("c1", "s2")][0]
    assert abs(s2["holder"] - 1 / 3) < 1e-12 and abs(s2["closer"] - 1 / 3) < 1e-12


def test_credit_by_role_totals_one_per_scored_conversion(spark, sf_small):
    from touchpoints.jobs import reports

    by_role = reports.credit_by_role(spark, sf_small).collect()
    total = sum(r["credit"] for r in by_role)
    scored = reports.native_attribution(spark, sf_small).select("conv_id").distinct().count()
    assert abs(total - scored) < 1e-6
    assert all(min(r["initializer"], r["holder"], r["closer"]) >= 0 for r in by_role)
