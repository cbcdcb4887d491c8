"""Runs through a scoring service: what is sent, what is stored, and sending failures again.

The services are plain functions; nothing opens a connection.
"""

from __future__ import annotations

import io
import json
import tempfile
import urllib.error
import urllib.request

from cases import CONVERSIONS_ROWS, SESSIONS, frames
from compare import as_multiset
from touchpoints.operators import remote as RM
from touchpoints.operators import responses as RS
from touchpoints.plans import run as RUN
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import ATTRIBUTION, REQUEST_PAYLOADS, SCORE_RESPONSES, Inputs


def even_service(failing=()):
    """Splits each conversion evenly over its rows; batches in `failing` get an error status."""

    def transport(batch_id, body, **_):
        import json

        if batch_id in failing:
            return 503, "busy", "HTTP Error 503"
        rows = json.loads(body)["customer_journeys"]
        size = {}
        for r in rows:
            size[r["conversion_id"]] = size.get(r["conversion_id"], 0) + 1
        return 200, json.dumps({"value": [{"conv_id": r["conversion_id"], "session_id": r["session_id"], "ihc": 1 / size[r["conversion_id"]]} for r in rows]}), None

    return transport


def _inputs(spark, responses=()):
    sessions, costs, conversions = frames(spark)
    return Inputs(sessions, conversions, costs, spark.createDataFrame(list(responses), SCORE_RESPONSES))


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="service-test-"))


def test_run_stores_and_reports_the_answers(spark):
    store = _store(spark)
    result = RUN.run_with_service(spark, _inputs(spark), store, even_service())
    credit = {(r.conv_id, r.session_id): r.ihc for r in store.read(RUN.ATTRIBUTION_TABLE).collect()}
    assert credit[("c1", "s1")] == credit[("c1", "s2")] == 0.5 and len(credit) == 7
    assert result.report.agg({"ihc": "sum"}).first()[0] == 3.0
    assert result.summary.first().scored_rows == 7


def test_failed_requests_are_listed_and_the_run_goes_on(spark):
    store = _store(spark)
    result = RUN.run_with_service(spark, _inputs(spark), store, even_service(failing=(1,)), max_sessions=3)
    assert [r.reason for r in store.read(RUN.FAILURES_TABLE).collect()] == ["status"]
    assert 0 < store.rows(RUN.ATTRIBUTION_TABLE) < 7 and result.report.count() == 7


def test_resend_adds_credit_once(spark):
    usable = json.dumps({"value": [{"conv_id": "c1", "session_id": "s1", "ihc": 1.0}]})
    answers = [(1, 1, 200, usable, None, None), (2, 2, 500, "error", None, None), (3, 3, 200, "{cut", None, None)]
    sent = [[("c1", "s1"), ("c3", "s6")], [("c2", "s1"), (None, "s1")], [("c1", "s2"), ("c4", "s1"), ("c9", "s1")], [("c3", "s6")]]
    requests = spark.createDataFrame([(i, i, rows) for i, rows in enumerate(sent, 1)], REQUEST_PAYLOADS)
    inputs, store = _inputs(spark, answers), _store(spark)
    RUN.store_attribution(store, RS.response_records(inputs.responses))
    # c2 failed, c3 was in a request without an answer; c1 has credit, c4 no journey, c9 doesn't exist
    assert RUN.resend_failed(inputs, requests, store, even_service(failing=(1,))) == 1
    assert store.read(RUN.ATTRIBUTION_TABLE).count() == 1 and store.read(RUN.FAILURES_TABLE).count() == 1
    assert RUN.resend_failed(inputs, requests, store, even_service()) == 1
    credit = as_multiset(store.read(RUN.ATTRIBUTION_TABLE, ATTRIBUTION).collect())
    third = round(1 / 3, 6)
    assert credit == as_multiset([("c1", "s1", 1.0), *(("c2", s, third) for s in ("s1", "s2", "s3")), ("c3", "s6", 0.5), ("c3", "s7", 0.5)])
    assert RUN.resend_failed(inputs, requests, store, even_service()) == 0
    assert as_multiset(store.read(RUN.ATTRIBUTION_TABLE).collect()) == credit


def test_http_transport(monkeypatch):
    seen = []

    class Answer(io.BytesIO):
        status = 200

    def answered(request, timeout):
        seen.append((request, timeout))
        return Answer(b'{"value": []}')

    monkeypatch.setattr(urllib.request, "urlopen", answered)
    transport = RM.HttpTransport("https://scores.example/api", {"id": "a b"}, {"X-Key": "made-up"}, timeout=7.0)
    assert transport(3, '{"customer_journeys": []}') == (200, '{"value": []}', None)
    request, timeout = seen[0]
    assert (request.method, request.full_url, request.data, timeout) == ("POST", "https://scores.example/api?id=a+b", b'{"customer_journeys": []}', 7.0)
    assert request.headers["X-key"] == "made-up" and request.headers["Content-type"] == "application/json"
    transport(3, "{}"), transport(4, "{}")
    names = [r.headers["Idempotency-key"] for r, _ in seen]
    assert names[0] == names[1] != names[2]

    def refused(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 429, "slow down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(urllib.request, "urlopen", refused)
    assert transport(1, "{}")[:2] == (429, "later")
    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: (_ for _ in ()).throw(TimeoutError("late")))
    assert transport(1, "{}") == (None, None, "TimeoutError: late")


def test_valid_json_has_one_value_and_may_repeat_keys(spark):
    bodies = ['{"value": [{"conv_id": "c", "conv_id": "c", "session_id": "s", "ihc": 1}]}', '{"value": []} trailing', "{}", "{cut", ""]
    table = spark.createDataFrame([(i, i, 200, b, None, None) for i, b in enumerate(bodies)], SCORE_RESPONSES)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")  # a session nobody configured
    assert RS.response_records(table).count() == 1
    assert {r.response_id for r in RS.failed_requests(table).collect()} == {1, 3, 4}
    assert {r.response_id for r in table.where(RS.malformed_body()).collect()} == {1, 3, 4}
