"""Whole attribution runs.

A run builds journeys, scores them, replaces the stored attribution table,
checks the weight sums (a warning, never a stop), builds the channel report
from the stored attribution, replaces the stored report, exports it as one CSV
file with CPO and ROAS, and stores a one-row summary.

Every stored output is a new committed version (see ``sources.store``), so a
run stopped at any point leaves no partial output visible; running it again
with the same inputs commits the same tables and file.

Scorers:

* ``native``: the built-in initializer-holder-closer rule.
* ``responses``: recorded answers of the external scoring service. Journeys
  are still packed into request batches and their bodies archived, as a live
  run would send them.
* ``service``: a live service behind a transport. What it failed to answer can be
  sent again later (``resend_failed``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoints.functions.text import strip_ws
from touchpoints.functions.timeparse import parse_bound
from touchpoints.operators import attribution as A
from touchpoints.operators import batching as B
from touchpoints.operators import cleaning as C
from touchpoints.operators import fallback as FB
from touchpoints.operators import journeys as J
from touchpoints.operators import payloads as PL
from touchpoints.operators import quality as Q
from touchpoints.operators import reporting as R
from touchpoints.operators import responses as RS
from touchpoints.operators import sizing as S
from touchpoints.operators.remote import Transport, score_and_store
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import ATTRIBUTION, CHANNEL_REPORT, Inputs

log = logging.getLogger("touchpoints")

ATTRIBUTION_TABLE = "attribution_customer_journey"
REPORT_TABLE = "channel_reporting"
SUMMARY_TABLE = "run_summary"
ARCHIVE_TABLE = "request_payloads"
ANSWERS_TABLE = "score_answers"
RESENT_TABLE = "resent_payloads"
RESENT_ANSWERS_TABLE = "resent_answers"
NATIVE_TABLE = "native_credit"
FALLBACK_TABLE = "natively_scored_conversions"
SOUND_TABLE = "soundly_answered_conversions"
QUARANTINE_TABLE = "quarantined_rows"
FAILURES_TABLE = "failed_score_requests"
EXPORT_NAME = "channel_reporting"

SUMMARY_COLUMNS = [
    "touchpoints",
    "conversions",
    "unmatched_conversions",
    "excluded_journeys",
    "batches",
    "scored_rows",
    "bad_sums",
    "orphan_credit",
    "report_rows",
]


@dataclass
class RunResult:
    """What a run leaves behind."""

    report: DataFrame
    export_path: str | None
    summary: DataFrame | None
    stored_attribution: bool


def ensure_tables(store: TableStore) -> list[str]:
    """Create the empty attribution and report tables where absent; returns the created."""
    created = []
    for name, schema in ((ATTRIBUTION_TABLE, ATTRIBUTION), (REPORT_TABLE, CHANNEL_REPORT)):
        if store.ensure(name, schema):
            created.append(name)
    return created


def store_attribution(store: TableStore, records: DataFrame) -> DataFrame:
    """Replace the stored attribution with ``records``; keep it when there are none.

    Then check the weight sums of what is stored, as a warning only. Returns
    the stored table as it is after the step.
    """
    credit = records.select(*A.ATTRIBUTION_COLUMNS)
    written = store.replace(ATTRIBUTION_TABLE, credit, keep_if_empty=True)
    if written is None:
        log.warning("no attribution records: the stored attribution table is left as it was")
    _warn_on_sums(store)
    return store.read(ATTRIBUTION_TABLE, ATTRIBUTION)


def report_from_store(store: TableStore, inputs: Inputs, cost_mode: str = "per_attribution") -> DataFrame:
    """Build the channel report from the stored attribution and replace the stored report."""
    attribution = store.read(ATTRIBUTION_TABLE, ATTRIBUTION)
    report = R.channel_report(
        inputs.sessions, inputs.costs, attribution, inputs.conversions, cost_mode
    )
    store.replace(REPORT_TABLE, report)
    return store.read(REPORT_TABLE)


def export_report(store: TableStore) -> tuple[DataFrame, str | None]:
    """Read the stored report back, add CPO and ROAS and export it as one CSV file."""
    final = R.with_ratios(store.read(REPORT_TABLE))
    return final, store.export_csv(EXPORT_NAME, final, store.rows(REPORT_TABLE))


SIZES_TABLE = "journey_sizes"


def _summary(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    max_sessions: int | None,
    max_conversions: int,
) -> DataFrame:
    """The one-row run summary, from the stored tables, in a handful of small jobs."""
    limit = max_sessions or B.DEFAULT_MAX_SESSIONS
    sizes = store.read(SIZES_TABLE)
    stored = store.read(ATTRIBUTION_TABLE, ATTRIBUTION)
    # sizes above the limit share one bucket, so the histogram stays bounded
    bucket = F.least(F.col("session_count"), F.lit(limit + 1))
    hist_rows = (
        sizes.groupBy(bucket.alias("_s"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("session_count").alias("_rows"))
        .collect()
    )
    touchpoints = sum(int(r["_rows"]) for r in hist_rows)
    conversions = sum(int(r["_n"]) for r in hist_rows)
    excluded = sum(int(r["_n"]) for r in hist_rows if r["_s"] > limit) if max_sessions else 0
    hist = {int(r["_s"]): int(r["_n"]) for r in hist_rows if r["_s"] <= limit}
    batches = B.batch_count(B.plan_layout(hist, limit, max_conversions))
    unmatched = (
        inputs.conversions.select("conv_id")
        .join(
            sizes.select(F.col("conversion_id").alias("_cid")),
            strip_ws(F.col("conv_id")) == F.col("_cid"),
            "left_anti",
        )
        .agg(F.count_distinct("conv_id").alias("n"))
    )
    bad = Q.weight_violations(stored).agg(F.count(F.lit(1)).alias("n"))
    orphan = stored.join(inputs.sessions.select("session_id"), "session_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        unmatched.select(F.lit("unmatched").alias("k"), "n")
        .unionByName(bad.select(F.lit("bad").alias("k"), "n"))
        .unionByName(orphan.select(F.lit("orphan").alias("k"), "n"))
        .collect()
    )
    got = {r["k"]: int(r["n"]) for r in counts}
    row = (
        touchpoints,
        conversions,
        got["unmatched"],
        excluded,
        batches,
        store.rows(ATTRIBUTION_TABLE) or 0,
        got["bad"],
        got["orphan"],
        store.rows(REPORT_TABLE) or 0,
    )
    return spark.createDataFrame([row], ", ".join(f"{c} long" for c in SUMMARY_COLUMNS))


def run_native(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    start_date=None,
    end_date=None,
    max_sessions: int | None = A.DEFAULT_MAX_SESSIONS,
    policy: J.SkewPolicy = J.DEFAULT_SKEW,
) -> RunResult:
    """The whole job with the native scorer, for conversions dated in the range."""
    parse_bound(start_date, "start_date")  # fail before anything is written
    parse_bound(end_date, "end_date")
    ensure_tables(store)
    before = store.latest(ATTRIBUTION_TABLE)
    sized = S.written(S.sized_conversions(inputs.sessions, inputs.conversions, start_date, end_date, policy))
    if max_sessions is None:
        parts = J.journey_parts(inputs.sessions, inputs.conversions, start_date, end_date, policy)
    else:
        parts = S.limited_parts(inputs.sessions, sized, max_sessions, policy)
    # credit and journey sizes in one job
    store.replace_many({ATTRIBUTION_TABLE: A.native_credit(parts, max_sessions), SIZES_TABLE: S.journey_sizes(sized)})
    _warn_on_sums(store)
    report_from_store(store, inputs)
    final, path = export_report(store)
    store.replace(
        SUMMARY_TABLE, _summary(spark, inputs, store, max_sessions, B.DEFAULT_MAX_CONVERSIONS), count=False
    )
    after = store.latest(ATTRIBUTION_TABLE)
    return RunResult(final, path, store.read(SUMMARY_TABLE), after != before)


def _warn_on_sums(store: TableStore) -> int:
    bad = Q.weight_violations(store.read(ATTRIBUTION_TABLE, ATTRIBUTION)).count()
    if bad:
        log.warning("%d conversions have weights summing outside 0.99..1.01", bad)
    return bad


def archive_requests(
    inputs: Inputs,
    store: TableStore,
    start_date=None,
    end_date=None,
    max_sessions: int = B.DEFAULT_MAX_SESSIONS,
    max_conversions: int = B.DEFAULT_MAX_CONVERSIONS,
) -> DataFrame:
    """Pack the journeys and store the body of every request; returns the archive."""
    sized = S.written(S.sized_conversions(inputs.sessions, inputs.conversions, start_date, end_date))
    store.replace(SIZES_TABLE, S.journey_sizes(sized), count=False)
    store.replace(ARCHIVE_TABLE, PL.packed_bodies(inputs.sessions, sized, max_sessions, max_conversions), count=False)
    return store.read(ARCHIVE_TABLE)


def _credited_run(
    spark: SparkSession, inputs: Inputs, store: TableStore, responses: DataFrame, max_sessions: int, max_conversions: int
) -> RunResult:
    """The rest of a run once its answers are known: failures, credit, report, export, summary."""
    store.replace(FAILURES_TABLE, RS.failed_requests(responses), count=False)
    before = store.latest(ATTRIBUTION_TABLE)
    store_attribution(store, RS.response_records(responses))
    report_from_store(store, inputs)
    final, path = export_report(store)
    store.replace(
        SUMMARY_TABLE, _summary(spark, inputs, store, max_sessions, max_conversions), count=False
    )
    after = store.latest(ATTRIBUTION_TABLE)
    return RunResult(final, path, store.read(SUMMARY_TABLE), after != before)


def run_from_responses(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    start_date=None,
    end_date=None,
    max_sessions: int = B.DEFAULT_MAX_SESSIONS,
    max_conversions: int = B.DEFAULT_MAX_CONVERSIONS,
) -> RunResult:
    """The whole job with recorded service responses standing in for the service.

    Journeys are packed and their request bodies archived first (numbered
    from 1), as a live run would send them; the recorded responses are then
    parsed, failures listed in a side table, and the run goes on.
    """
    if inputs.responses is None:
        raise ValueError("run_from_responses needs the score_responses input")
    parse_bound(start_date, "start_date")
    parse_bound(end_date, "end_date")
    ensure_tables(store)
    archive_requests(inputs, store, start_date, end_date, max_sessions, max_conversions)
    return _credited_run(spark, inputs, store, inputs.responses, max_sessions, max_conversions)


def run_with_service(
    spark: SparkSession,
    inputs: Inputs,
    store: TableStore,
    transport: Transport,
    start_date=None,
    end_date=None,
    max_sessions: int = B.DEFAULT_MAX_SESSIONS,
    max_conversions: int = B.DEFAULT_MAX_CONVERSIONS,
    concurrency: int = 4,
) -> RunResult:
    """The whole job with a live scoring service, reached through ``transport``.

    Exactly the archived bodies are sent. Every request has one stored answer,
    however often it was sent; failed requests are listed and the run goes on.
    """
    parse_bound(start_date, "start_date")
    parse_bound(end_date, "end_date")
    ensure_tables(store)
    archive = archive_requests(inputs, store, start_date, end_date, max_sessions, max_conversions)
    answers = score_and_store(store, ANSWERS_TABLE, archive.select("batch_id", "body"), transport, concurrency)
    return _credited_run(spark, inputs, store, answers, max_sessions, max_conversions)


def unanswered_conversions(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``conversion_id`` of every conversion named in a request that failed or was never answered."""
    answered = RS.distinct_responses(responses).select("response_id")
    failed = RS.failed_requests(responses).select("response_id")
    lost = requests.join(answered.join(failed, "response_id", "left_anti"), "response_id", "left_anti")
    return lost.select(F.explode("journey_rows.conversion_id").alias("conversion_id")).where("conversion_id is not null").distinct()


def resend_failed(
    inputs: Inputs,
    requests: DataFrame,
    store: TableStore,
    transport: Transport,
    max_sessions: int = B.DEFAULT_MAX_SESSIONS,
    max_conversions: int = B.DEFAULT_MAX_CONVERSIONS,
    concurrency: int = 4,
) -> int:
    """Send the conversions of failed requests again and add their credit to the stored attribution.

    ``requests`` has ``response_id`` and ``journey_rows``; ``inputs.responses``
    records how they ended. Conversions that have stored credit aren't sent, so a
    second call sends only what failed again. Their journeys are built anew from
    the inputs and packed into new requests, which are archived before sending. Stored rows
    stay as they are. Returns the number of requests sent.
    """
    stored = store.read(ATTRIBUTION_TABLE, ATTRIBUTION)
    lost = unanswered_conversions(requests, inputs.responses)
    open_ids = lost.join(stored.select(F.col("conv_id").alias("conversion_id")), "conversion_id", "left_anti")
    named = inputs.conversions.join(open_ids, strip_ws("conv_id") == F.col("conversion_id"), "left_semi")
    sized = S.written(S.sized_conversions(inputs.sessions, named))
    store.replace(RESENT_TABLE, PL.packed_bodies(inputs.sessions, sized, max_sessions, max_conversions))
    sent = store.rows(RESENT_TABLE)
    if not sent:
        return 0
    bodies = store.read(RESENT_TABLE).select("batch_id", "body")
    answers = score_and_store(store, RESENT_ANSWERS_TABLE, bodies, transport, concurrency)
    store.replace(FAILURES_TABLE, RS.failed_requests(answers), count=False)
    added = RS.response_records(answers).select(*A.ATTRIBUTION_COLUMNS)
    store.replace(ATTRIBUTION_TABLE, stored.unionByName(added))
    _warn_on_sums(store)
    return sent


def run_cleaned(inputs: Inputs, store: TableStore, max_sessions: int | None = A.DEFAULT_MAX_SESSIONS) -> RunResult:
    """The native job on cleaned inputs; rows it can't use are set aside and never stop it.

    Sessions in quarantine join no journey but count in the report; conversions in
    quarantine count nowhere. Each session's cost counts once.
    """
    ensure_tables(store)
    names = ("clean_session_sources", "clean_conversions", "clean_session_costs")
    found = C.cleaned_inputs(inputs)
    for name, df in zip(names, (found.sessions, found.conversions, found.costs), strict=True):
        store.replace(name, df, count=False)
    clean = Inputs(*map(store.read, names))
    store.replace(QUARANTINE_TABLE, C.quarantined(clean), count=False)
    usable = Inputs(clean.sessions, clean.conversions.where(C.conversion_fault().isNull()), clean.costs)
    credit = A.scored_credit(clean.sessions.where(C.session_fault().isNull()), usable.conversions, max_sessions)
    before = store.latest(ATTRIBUTION_TABLE)
    store.replace(ATTRIBUTION_TABLE, credit)
    _warn_on_sums(store)
    report_from_store(store, usable, cost_mode="once")
    final, path = export_report(store)
    return RunResult(final, path, None, store.latest(ATTRIBUTION_TABLE) != before)


def run_with_fallback(inputs: Inputs, store: TableStore, max_sessions: int | None = A.DEFAULT_MAX_SESSIONS) -> RunResult:
    """The whole job with recorded answers as the scorer and the native rule where they fail.

    A conversion keeps its answered credit only if that covers its journey (see
    ``fallback.sound_conversions``). Failed requests and natively scored conversions are listed.
    """
    ensure_tables(store)
    store.replace(FAILURES_TABLE, RS.failed_requests(inputs.responses), count=False)
    store.replace(ANSWERS_TABLE, RS.response_records(inputs.responses).select(*A.ATTRIBUTION_COLUMNS), count=False)
    store.replace(NATIVE_TABLE, A.scored_credit(inputs.sessions, inputs.conversions, max_sessions), count=False)
    answered, native = store.read(ANSWERS_TABLE), store.read(NATIVE_TABLE)
    store.replace(SOUND_TABLE, FB.sound_conversions(answered, native), count=False)
    sound = store.read(SOUND_TABLE)
    store.replace(FALLBACK_TABLE, native.select("conv_id").distinct().join(sound, "conv_id", "left_anti"), count=False)
    before = store.latest(ATTRIBUTION_TABLE)
    store.replace(ATTRIBUTION_TABLE, FB.credit_with_fallback(answered, native, sound))
    _warn_on_sums(store)
    report_from_store(store, inputs)
    final, path = export_report(store)
    return RunResult(final, path, None, store.latest(ATTRIBUTION_TABLE) != before)
