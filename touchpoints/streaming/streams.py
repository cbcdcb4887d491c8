"""Structured Streaming jobs over the raw tables.

Each raw table is read as a file stream (new files are new rows; within the
stream, rows come in file order, late rows included). Micro-batches drive
``IncrementalAttribution`` through ``foreachBatch``; the stream checkpoint
records progress, and the increment log makes every micro-batch idempotent,
so a restart from the checkpoint neither loses nor repeats rows.

Response ingestion uses Spark's own streaming de-duplication on
``response_id`` (its state lives in the checkpoint), then routes records and
failures to two append-only tables, again one commit record per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchpoints.operators import responses as RS
from touchpoints.sources.store import TableStore
from touchpoints.sources.tables import (
    CONVERSIONS,
    SCORE_RESPONSES,
    SESSION_COSTS,
    SESSION_SOURCES,
    conform,
)
from touchpoints.streaming.increments import IncrementalAttribution


def stream_path(source_dir: str, name: str) -> str:
    """Path a file stream can watch: the table's folder, or its single file as a glob."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if os.path.isdir(path) or "://" in path and not path.startswith("file:"):
        return path
    # a single file: a one-character class keeps the match exact and lets
    # Spark take the parent folder as the stream's base path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, source_dir: str, name: str, schema: T.StructType, files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(source_dir, name))


_KINDS = {"session": SESSION_SOURCES, "conversion": CONVERSIONS, "cost": SESSION_COSTS}


def tagged_input_stream(
    spark: SparkSession,
    sources: dict[str, str],
    files_per_trigger: int | None = None,
) -> DataFrame:
    """One stream of ``(kind, row)`` over the raw tables named in ``sources``.

    ``sources`` maps a kind (session, conversion, cost) to a folder holding
    that table, so the three tables can arrive from different places.
    """
    names = {"session": "session_sources", "conversion": "conversions", "cost": "session_costs"}
    out = None
    for kind, folder in sources.items():
        schema = _KINDS[kind]
        s = read_stream(spark, folder, names[kind], schema, files_per_trigger)
        cols = {k: F.lit(None).cast(v) for k, v in _KINDS.items()}
        cols[kind] = F.struct(*[F.col(f.name) for f in schema.fields])
        tagged = s.select(F.lit(kind).alias("kind"), *[c.alias(k) for k, c in cols.items()])
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _part(batch: DataFrame, kind: str) -> DataFrame | None:
    return batch.where(F.col("kind") == kind).select(f"{kind}.*")


def run_attribution_stream(
    spark: SparkSession,
    sources: dict[str, str],
    state: IncrementalAttribution,
    checkpoint: str,
    files_per_trigger: int | None = None,
    stream_id: str = "attribution",
):
    """Consume every available input file into ``state``; returns the finished query."""
    stream = tagged_input_stream(spark, sources, files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        state.apply(
            f"{stream_id}:{epoch}",
            _part(batch, "session") if "session" in sources else None,
            _part(batch, "conversion") if "conversion" in sources else None,
            _part(batch, "cost") if "cost" in sources else None,
        )

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


RECORDS = "score_records"
FAILURES = "score_failures"
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("conv_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ihc", T.DoubleType()),
    ]
)
FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_no", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class ScoreIngest:
    """Append-only record and failure tables fed by a response stream."""

    LOG = "score_ingest"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def _paths(self, key: str) -> list[str]:
        return [r[key] for r in self.store.records(self.LOG) if r.get(key)]

    def records(self) -> DataFrame:
        paths = self._paths("records")
        if not paths:
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(*paths)

    def failures(self) -> DataFrame:
        paths = self._paths("failures")
        if not paths:
            return self.spark.createDataFrame([], FAILURE_SCHEMA)
        return self.spark.read.schema(FAILURE_SCHEMA).parquet(*paths)

    def apply(self, batch_id: str, responses: DataFrame) -> bool:
        """Route one batch of first-seen responses; a repeated batch id does nothing."""
        if any(r.get("batch") == batch_id for r in self.store.records(self.LOG)):
            return False
        rec_path = self.store.new_path(RECORDS)
        RS.response_records(responses, deduplicate=False).write.parquet(rec_path)
        fail_path = self.store.new_path(FAILURES)
        RS.failed_requests(responses, deduplicate=False).write.parquet(fail_path)
        self.store.append_record(self.LOG, {"batch": batch_id, "records": rec_path, "failures": fail_path})
        return True


def run_score_ingest(
    spark: SparkSession,
    source_dir: str,
    ingest: ScoreIngest,
    checkpoint: str,
    files_per_trigger: int | None = None,
):
    """Ingest every available response file, each response_id once."""
    stream = read_stream(spark, source_dir, "score_responses", SCORE_RESPONSES, files_per_trigger)
    # streaming de-duplication keeps every seen response_id in checkpointed state
    first_seen = conform(stream, SCORE_RESPONSES, "score_responses").dropDuplicates(["response_id"])

    def apply(batch: DataFrame, epoch: int) -> None:
        ingest.apply(f"responses:{epoch}", batch)

    query = (
        first_seen.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
