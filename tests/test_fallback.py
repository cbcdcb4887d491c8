"""Native credit steps in where recorded answers are missing or faulty. All ids and answers are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from cases import EXPECTED_JOURNEYS, frames
from touchpoints.operators import fallback
from touchpoints.plans import run as RUN
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import SCORE_RESPONSES, Inputs

CREDIT = "conv_id string, session_id string, ihc double"


def test_only_credit_that_covers_its_journey_is_sound(spark):
    answers = {
        "good": [("a", 0.4), ("b", 0.6)],
        "missing": [("a", 1.0)],
        "twice": [("a", 0.2), ("a", 0.2), ("b", 0.6)],
        "foreign": [("a", 0.4), ("b", 0.6), ("x", 0.0)],
        "nameless": [("a", 0.4), ("b", 0.6), (None, 0.0)],
        "blank": [("a", 1.0), ("b", None)],
        "off": [("a", 0.4), ("b", 0.4)],
        "unknown": [("a", 1.0)],
    }
    first = spark.createDataFrame([(c, *r) for c, rows in answers.items() for r in rows] + [(None, "a", 1.0)], CREDIT)
    known = [c for c in answers if c != "unknown"] + ["unanswered"]
    # a repeated input row repeats a session in the journey
    second = spark.createDataFrame([(c, s, w) for c in known for s, w in (("a", 0.25), ("a", 0.25), ("b", 0.5))], CREDIT)
    sound = fallback.sound_conversions(first, second)
    assert [r.conv_id for r in sound.collect()] == ["good"]
    rows = fallback.credit_with_fallback(first, second, sound).collect()
    assert sorted(tuple(r) for r in rows if r.conv_id == "good") == [("good", "a", 0.4), ("good", "b", 0.6)]
    assert {r.conv_id for r in rows} == set(known) and len(rows) == 2 + 3 * (len(known) - 1)


def test_run_keeps_sound_answers_only(spark):
    value = [{"conv_id": "c1", "session_id": "s1", "ihc": 0.9}, {"conv_id": "c1", "session_id": "s2", "ihc": 0.1}, {"conv_id": "c2", "session_id": "s1", "ihc": 1.0}]
    now = dt.datetime(2023, 9, 5)
    responses = [(1, 1, 200, json.dumps({"value": value}), None, now), (2, 2, 503, "busy", None, now)]
    sessions, costs, conversions = frames(spark)
    store = TableStore(spark, tempfile.mkdtemp(prefix="fallback-"))
    result = RUN.run_with_fallback(Inputs(sessions, conversions, costs, spark.createDataFrame(responses, SCORE_RESPONSES)), store)
    native = {(c, s): w for c, s, _, w in EXPECTED_JOURNEYS}
    stored = {(r.conv_id, r.session_id): r.ihc for r in store.read(RUN.ATTRIBUTION_TABLE).collect()}
    assert stored == pytest.approx(native | {("c1", "s1"): 0.9, ("c1", "s2"): 0.1})
    assert {r.conv_id for r in store.read(RUN.FALLBACK_TABLE).collect()} == {"c2", "c3"}
    assert sum(r.ihc for r in result.report.collect()) == pytest.approx(3)
