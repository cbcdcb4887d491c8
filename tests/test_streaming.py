"""Streams and increments end equal to the batch results, across cuts and restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import as_multiset
from touchpoints.jobs import journeys as JJ
from touchpoints.jobs import reports
from touchpoints.operators import responses as RS
from touchpoints.sources.tables import read_table
from touchpoints.streaming.increments import IncrementalAttribution
from touchpoints.streaming.streams import ScoreIngest, run_attribution_stream, run_score_ingest


def _split_into_files(spark, sf, name, parts, folder):
    """Cut a table along its file order into ``parts`` files of one folder."""
    df = read_table(spark, sf, name).withColumn("_pos", F.monotonically_increasing_id())
    n = df.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    ordered = df.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1)
    for i in range(parts):
        piece = ordered.where((F.col("_rank") >= bounds[i]) & (F.col("_rank") < bounds[i + 1])).drop("_pos", "_rank")
        piece.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_increments_equal_batch(spark, sf_small):
    sessions = read_table(spark, sf_small, "session_sources")
    conversions = read_table(spark, sf_small, "conversions")
    costs = read_table(spark, sf_small, "session_costs")
    s = sessions.randomSplit([1.0, 1.0, 1.0], seed=7)
    c = conversions.randomSplit([1.0, 1.0], seed=3)
    state = IncrementalAttribution(spark, tempfile.mkdtemp(prefix="inc-test-"))
    state.apply("1", s[0], c[0], costs)
    state.apply("2", s[1], None, None)
    state.apply("3", s[2], c[1], None)
    assert not state.apply("3", s[2], c[1], None).applied  # a repeat changes nothing
    assert as_multiset(state.journeys().collect()) == as_multiset(JJ.customer_journeys(spark, sf_small).collect())
    assert as_multiset(state.attribution().collect()) == as_multiset(reports.native_attribution(spark, sf_small).collect())
    assert as_multiset(state.report().collect(), 6) == as_multiset(reports.channel_report_native(spark, sf_small).collect(), 6)


def test_stream_with_restart_equals_batch(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    _split_into_files(spark, sf_small, "session_sources", 3, folder)
    _split_into_files(spark, sf_small, "conversions", 2, folder)
    _split_into_files(spark, sf_small, "session_costs", 2, folder)
    root = tempfile.mkdtemp(prefix="stream-state-")
    sources = {"session": folder, "conversion": folder, "cost": folder}
    state = IncrementalAttribution(spark, f"{root}/state")
    run_attribution_stream(spark, sources, state, f"{root}/ckpt", files_per_trigger=2)
    # a restart from the same checkpoint finds nothing new and repeats nothing
    run_attribution_stream(spark, sources, state, f"{root}/ckpt", files_per_trigger=2)
    assert as_multiset(state.journeys().collect()) == as_multiset(JJ.customer_journeys(spark, sf_small).collect())
    assert as_multiset(state.report().collect(), 6) == as_multiset(reports.channel_report_native(spark, sf_small).collect(), 6)


def test_score_ingest_once_per_response(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="resp-src-")
    raw = read_table(spark, sf_small, "score_responses")
    # deliver every response twice, in two files
    raw.write.mode("append").parquet(f"{folder}/score_responses.parquet")
    raw.write.mode("append").parquet(f"{folder}/score_responses.parquet")
    root = tempfile.mkdtemp(prefix="ingest-")
    ingest = ScoreIngest(spark, f"{root}/tables")
    run_score_ingest(spark, folder, ingest, f"{root}/ckpt", files_per_trigger=1)
    run_score_ingest(spark, folder, ingest, f"{root}/ckpt", files_per_trigger=1)
    assert as_multiset(ingest.records().collect()) == as_multiset(RS.response_records(raw).collect())
    assert as_multiset(ingest.failures().collect()) == as_multiset(RS.failed_requests(raw).collect())
