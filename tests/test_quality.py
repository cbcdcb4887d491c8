"""Checks on stored credit and raw inputs."""

from __future__ import annotations

from cases import frames
from touchpoints.operators import quality as Q
from touchpoints.sources.tables import ATTRIBUTION


def test_weight_violation_bounds(spark):
    rows = [("a", "s", 0.98), ("b", "s", 0.995), ("c", "s", 1.005), ("d", "s", 1.02), ("e", "s", None), ("f", "s", 0.99), ("g", "s", 1.01)]
    got = sorted(r["conv_id"] for r in Q.weight_violations(spark.createDataFrame(rows, ATTRIBUTION)).collect())
    assert got == ["a", "d"]


def test_attribution_key_violations(spark):
    rows = [("a", "s", 0.5), ("a", "s", 0.5), ("b", None, 1.0), ("b", None, None), ("c", "t", 1.0)]
    got = sorted(
        (r["conv_id"], r["session_id"], r["problem"], r["rows"])
        for r in Q.attribution_key_violations(spark.createDataFrame(rows, ATTRIBUTION)).collect()
    )
    assert got == [("a", "s", "duplicate_key", 2), ("b", None, "duplicate_key", 2), ("b", None, "null_value", 2)]


def test_input_checks_cover_every_check(spark):
    sessions, costs, conversions = frames(spark)
    responses = spark.createDataFrame([], "response_id long, request_no int, status_code int, body string, error string, received_at timestamp")
    got = {(r["table_name"], r["check"]): r["bad_rows"] for r in Q.input_checks(sessions, conversions, costs, responses).collect()}
    assert len(got) == 16
    assert got[("session_costs", "null_cost")] == 1
    assert got[("conversions", "bad_time")] == 0


def test_channel_name_variants(spark):
    # made-up channel names: the same name composed and decomposed, padded, cased
    rows = [
        ("a", "u", "2023-09-01", "10:00:00", "Café", 0, 0, 0),
        ("b", "u", "2023-09-01", "10:00:00", "Café", 0, 0, 0),
        ("c", "u", "2023-09-01", "10:00:00", "\tcafé ", 0, 0, 0),
        ("d", "u", "2023-09-01", "10:00:00", "Direct", 0, 0, 0),
    ]
    sessions, _, _ = frames(spark, sessions=rows)
    got = sorted(r["channel_name"] for r in Q.channel_name_variants(sessions).collect())
    assert got == sorted(["Café", "Café", "\tcafé "])


def test_generic_key_violations(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, None), ("b", 2, "y"), (None, 3, "z")], "k string, n int, v string"
    )
    got = sorted(
        (r["k"] or "", r["problem"], r["rows"]) for r in Q.key_violations(df, ["k"], ["k", "v"]).collect()
    )
    assert got == [("", "null_value", 1), ("a", "duplicate_key", 2), ("a", "null_value", 1)]


def test_weight_bounds_pass_in_any_order(spark):
    for weights in ([0.06, 0.85, 0.08], [0.08, 0.06, 0.85], [0.85, 0.08, 0.06], [0.06, 0.87, 0.08]):
        rows = spark.createDataFrame([("c", w) for w in weights], "conv_id string, ihc double").coalesce(1)
        assert Q.weight_violations(rows).count() == 0
