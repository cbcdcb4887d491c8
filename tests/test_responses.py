"""Parsing recorded service responses; bodies below are made up for the tests."""

from __future__ import annotations

import datetime as dt

from touchpoints.operators import responses as RS
from touchpoints.sources.tables import REQUEST_PAYLOADS, SCORE_RESPONSES

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

ROWS = [
    (1, 1, 200, '{"value": [{"conversion_id": "c1", "session_id": "s1", "ihc": 0.25},'
     ' {"conv_id": "c2", "conversion_id": "zz", "session_id": "s2", "ihc": 0.75},'
     ' {"conv_id": null, "conversion_id": "c3", "session_id": "s3 ", "ihc": null}]}', None, T0),
    (1, 1, 200, '{"value": [{"conversion_id": "c1", "session_id": "s1", "ihc": 0.25},'
     ' {"conv_id": "c2", "conversion_id": "zz", "session_id": "s2", "ihc": 0.75},'
     ' {"conv_id": null, "conversion_id": "c3", "session_id": "s3 ", "ihc": null}]}', None, T0),
    (2, 2, 500, "internal error", "server error", T0),
    (3, 3, None, None, "connection reset", T0),
    (4, 4, 200, '{"value": [{"conv', None, T0),
    (5, 5, 200, "{}", None, T0),
    (6, 6, 200, '{"value": []}', None, T0),
    (7, 7, 429, "slow down", "too many requests", T0),
]


def _df(spark):
    return spark.createDataFrame(ROWS, SCORE_RESPONSES)


def test_records_once_per_response(spark):
    got = sorted(tuple(r) for r in RS.response_records(_df(spark)).collect())
    assert got == [(1, "c1", "s1", 0.25), (1, "c2", "s2", 0.75), (1, "c3", "s3 ", None)]


def test_failures_with_reason(spark):
    got = sorted((r["response_id"], r["reason"]) for r in RS.failed_requests(_df(spark)).collect())
    assert got == [(2, "status"), (3, "transport"), (4, "malformed"), (7, "status")]


def test_failure_rate_has_every_outcome(spark):
    got = {r["reason"]: (r["responses"], r["share"]) for r in RS.failure_rate(_df(spark)).collect()}
    assert got == {
        "ok": (1, 1 / 7),
        "empty": (2, 2 / 7),
        "transport": (1, 1 / 7),
        "status": (2, 2 / 7),
        "malformed": (1, 1 / 7),
    }


def test_response_stats(spark):
    got = [tuple(r) for r in RS.response_stats(_df(spark)).collect()]
    assert got == [(1, 1, 3, 3, 1.0)]


def test_answers_compared_with_their_requests(spark):
    requests = [
        (1, 1, [("c1", "s1"), ("c1", "s1"), ("c2", "s9"), (None, "s1"), None]),
        (2, 2, [("c1", "s1")]),  # failed
        (6, 6, None),
        (9, 9, [("c1", "s1")]),  # never answered
    ]
    got = RS.answer_differences(spark.createDataFrame(requests, REQUEST_PAYLOADS), _df(spark))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, 3, 3, 2, 2, 0),
        (2, 2, 1, 0, 1, 0, 0),
        (6, 6, 0, 0, 0, 0, 0),
        (9, 9, 1, 0, 1, 0, 0),
    ]
