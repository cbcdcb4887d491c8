"""Data-quality and audit jobs over the raw inputs, the responses and stored credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.operators import profiling as P
from touchpoints.operators import quality as Q
from touchpoints.operators import reporting as R
from touchpoints.operators import responses as RS
from touchpoints.operators import sizing as S
from touchpoints.jobs.runs import stored_attribution_from_responses
from touchpoints.session import new_workspace
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import REQUEST_PAYLOADS, SCHEMAS, conform, load_inputs, read_table


def input_tables_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct first-column keys and repeated rows of each raw input."""
    frames = [Q.table_profile(name, read_table(spark, source_dir, name)) for name in SCHEMAS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def input_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking each assumption of the job, per table and named check."""
    i = load_inputs(spark, source_dir)
    return Q.input_checks(i.sessions, i.conversions, i.costs, i.responses)


def repeated_session_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session ids delivered more than once."""
    return Q.repeated_session_rows(read_table(spark, source_dir, "session_sources"))


def repeated_cost_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with more than one cost row."""
    return Q.repeated_cost_rows(read_table(spark, source_dir, "session_costs"))


def heaviest_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 visitor ids by session rows, with their share: the join's skew."""
    return Q.heaviest_visitors(read_table(spark, source_dir, "session_sources"), 20)


def channel_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw channel names that differ only by case, outer white space or Unicode form."""
    return Q.channel_name_variants(read_table(spark, source_dir, "session_sources"))


def cost_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost rows naming no known session."""
    return Q.cost_orphans(
        read_table(spark, source_dir, "session_costs"),
        read_table(spark, source_dir, "session_sources"),
    )


def revenue_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions and revenue by what the native run does with them."""
    i = load_inputs(spark, source_dir, with_responses=False)
    sizes = S.journey_sizes(S.sized_conversions(i.sessions, i.conversions))
    return P.outcome_of_conversions(i.sessions, i.conversions, sizes, 200)


def report_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final-report rows whose key (channel_name, date) has a null."""
    from touchpoints.jobs.reports import final_report

    return Q.report_key_violations(final_report(spark, source_dir))


def score_response_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribution records of every usable recorded response, each response once."""
    return RS.response_records(read_table(spark, source_dir, "score_responses"))


def failed_score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that returned nothing usable, with the reason."""
    return RS.failed_requests(read_table(spark, source_dir, "score_responses"))


def response_batch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, distinct conversions and total credit of each usable response."""
    return RS.response_stats(read_table(spark, source_dir, "score_responses"))


def response_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of responses per outcome."""
    return RS.failure_rate(read_table(spark, source_dir, "score_responses"))


def _stored(spark: SparkSession, source_dir: str, purpose: str) -> DataFrame:
    store = TableStore(spark, new_workspace(spark, purpose))
    return stored_attribution_from_responses(spark, source_dir, store)


def weight_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed stored weights per conversion."""
    return Q.weight_sums(_stored(spark, source_dir, "weight-sums"))


def weight_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions whose stored weights sum outside 0.99..1.01."""
    return Q.weight_violations(_stored(spark, source_dir, "weight-violations"))


def attribution_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate keys and nulls in the stored attribution."""
    return Q.attribution_key_violations(_stored(spark, source_dir, "key-violations"))


def unscored_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorable journeys that received no stored weight."""
    i = load_inputs(spark, source_dir, with_responses=False)
    sizes = S.journey_sizes(S.sized_conversions(i.sessions, i.conversions))
    return Q.unscored_conversions(sizes, _stored(spark, source_dir, "unscored"), 200)


def orphan_credit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored credit rows whose session or conversion is unknown."""
    i = load_inputs(spark, source_dir, with_responses=False)
    return Q.orphan_credit_rows(_stored(spark, source_dir, "orphan-credit"), i.sessions, i.conversions)


def credit_outside_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored credit rows whose (conversion, session) is no journey pair."""
    i = load_inputs(spark, source_dir, with_responses=False)
    journeys = J.journey_parts(i.sessions, i.conversions).rows()
    return Q.credit_outside_journey(_stored(spark, source_dir, "outside-journey"), journeys)


def scorer_comparison_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: native credit against the credit in the recorded service answers."""
    i = load_inputs(spark, source_dir, with_responses=False)
    native = A.scored_credit(i.sessions, i.conversions)
    remote = _stored(spark, source_dir, "scorer-comparison")
    both = R.credit_comparison_by_channel(i.sessions, i.costs, i.conversions, native, remote)
    return both.select(
        "channel_name",
        F.col("ihc_first").alias("ihc_native"),
        F.col("ihc_second").alias("ihc_remote"),
        (F.col("ihc_first") - F.col("ihc_second")).alias("difference"),
    )


def request_answer_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scoring request: journey rows its recorded answer left out, repeated or made up."""
    sent = spark.read.parquet(f"{source_dir}/request_payloads.parquet")
    requests = conform(sent, REQUEST_PAYLOADS, "request_payloads")
    return RS.answer_differences(requests, read_table(spark, source_dir, "score_responses"))
