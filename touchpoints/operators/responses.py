"""Answers of the external scoring service.

Each recorded response is taken once (re-delivered copies share a
``response_id`` and are equal). A usable response has status 200 and a body
that is valid JSON; its top-level ``value`` array holds one record per scored
session: ``conv_id`` (or ``conversion_id``), ``session_id`` and ``ihc``.
Failed requests are kept as rows with a reason instead of stopping the run.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
tells malformed text from valid JSON without a record, and reads fields of
any JSON type without a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_COLUMNS = ["response_id", "conv_id", "session_id", "ihc"]
FAILURE_REASONS = ("transport", "status", "malformed")
OUTCOMES = ("ok", "empty", "transport", "status", "malformed")


def with_repeated_keys(responses: DataFrame) -> DataFrame:
    """The same rows; from now on, the session accepts JSON objects that repeat a key."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``."""
    return with_repeated_keys(responses).dropDuplicates(["response_id"])


def _parsed_body() -> F.Column:
    """The body as JSON, or null: text after the first value makes it invalid."""
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(alone, F.try_parse_json("body"))


def malformed_body() -> F.Column:
    """Whether the body of an answer with status 200 is no valid JSON."""
    return F.coalesce((F.col("status_code") == 200) & _parsed_body().isNull(), F.lit(False))


def _failure_reason() -> F.Column:
    return (
        F.when(F.col("status_code").isNull(), F.lit("transport"))
        .when(F.col("status_code") != 200, F.lit("status"))
        .when(_parsed_body().isNull(), F.lit("malformed"))
    )


def response_records(responses: DataFrame, deduplicate: bool = True) -> DataFrame:
    """``(response_id, conv_id, session_id, ihc)``: one row per record of a usable response.

    ``conv_id`` is the record's ``conv_id`` when present and not null, else its
    ``conversion_id``. Text is kept exactly; a null ``ihc`` stays null;
    repeated records stay repeated.
    """
    src = distinct_responses(responses) if deduplicate else with_repeated_keys(responses)
    parsed = src.where(F.col("status_code") == 200).select(
        "response_id",
        F.try_variant_get(_parsed_body(), "$.value", "array<variant>").alias("_arr"),
    )
    e = F.col("_e")
    return parsed.select("response_id", F.explode("_arr").alias("_e")).select(
        "response_id",
        F.coalesce(
            F.try_variant_get(e, "$.conv_id", "string"),
            F.try_variant_get(e, "$.conversion_id", "string"),
        ).alias("conv_id"),
        F.try_variant_get(e, "$.session_id", "string").alias("session_id"),
        F.try_variant_get(e, "$.ihc", "double").alias("ihc"),
    )


def failed_requests(responses: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Responses that scored nothing because the request failed, with the reason."""
    src = distinct_responses(responses) if deduplicate else with_repeated_keys(responses)
    return src.select(
        "response_id", "request_no", "status_code", "error", _failure_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def answer_differences(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request: how its answer's (conversion, session) pairs differ from those it sent.

    ``requests`` has ``response_id``, ``request_no`` and ``journey_rows``. Pairs
    compare exactly and a null id equals a null id. ``missing`` pairs were sent
    but not answered, ``unexpected`` ones answered but not sent. A failed,
    empty or absent answer misses every pair.
    """
    pair = ["response_id", "conv_id", "session_id"]
    sent = (
        requests.select("response_id", F.explode("journey_rows").alias("_r"))
        .where(F.col("_r").isNotNull())
        .select("response_id", F.col("_r.conversion_id").alias("conv_id"), "_r.session_id")
        .withColumns({"_sent": F.lit(1), "_record": F.lit(0)})
    )
    answered = (
        response_records(responses).select(*pair).withColumns({"_sent": F.lit(0), "_record": F.lit(1)})
    )
    pairs = (
        sent.unionByName(answered)
        .groupBy(*pair)
        .agg((F.max("_sent") == 1).alias("_sent"), F.sum("_record").alias("_records"))
    )
    known = F.col("_records") > 0
    counts = pairs.groupBy("response_id").agg(
        F.count_if("_sent").alias("pairs_sent"),
        F.count_if(known).alias("pairs_answered"),
        F.count_if(F.col("_sent") & ~known).alias("missing"),
        F.count_if(~F.col("_sent")).alias("unexpected"),
        (F.sum("_records") - F.count_if(known)).alias("repeated_records"),
    )
    measures = [c for c in counts.columns if c != "response_id"]
    return requests.select("response_id", "request_no").join(counts, "response_id", "left").select(
        "response_id", "request_no", *(F.coalesce(c, F.lit(0)).alias(c) for c in measures)
    )


def response_stats(responses: DataFrame) -> DataFrame:
    """Per response with records: request_no, records, distinct conversions, summed ihc."""
    recs = response_records(responses)
    per = recs.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("conv_id").alias("conversions"),
        F.sum("ihc").alias("ihc_total"),
    )
    meta = distinct_responses(responses).select("response_id", "request_no")
    return per.join(meta, "response_id").select(
        "response_id",
        "request_no",
        "records",
        F.col("conversions").cast("long"),
        "ihc_total",
    )


def failure_rate(responses: DataFrame) -> DataFrame:
    """Share of distinct responses per outcome: ok, empty, transport, status, malformed."""
    uniq = distinct_responses(responses)
    with_records = response_records(uniq, deduplicate=False).select("response_id").distinct()
    outcome = F.coalesce(
        _failure_reason(), F.when(F.col("_has").isNotNull(), F.lit("ok")), F.lit("empty")
    )
    labelled = uniq.join(
        with_records.withColumn("_has", F.lit(True)), "response_id", "left"
    ).select(outcome.alias("reason"))
    counts = labelled.groupBy("reason").agg(F.count(F.lit(1)).alias("responses"))
    spark = responses.sparkSession
    names = spark.createDataFrame([(r,) for r in OUTCOMES], "reason string")
    full = names.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("responses", F.lit(0)).cast("long").alias("responses")
    )
    # five rows: one window over all of them gives the total
    n = F.sum("responses").over(Window.partitionBy())
    return full.select(
        "reason",
        "responses",
        F.when(n > 0, F.col("responses") / n).alias("share"),
    )
