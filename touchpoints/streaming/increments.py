"""Journeys, native credit and the channel report kept current increment by increment.

Inputs arrive in increments (a micro-batch of a stream, or a slice of a
table). Lookback is unlimited, so a late session can join, and re-flag,
a conversion processed long ago: nothing is dropped for lateness.

For every increment:

1. The new raw rows are written once to fresh folders.
2. The conversions whose journeys changed are found: the new conversions,
   and the earlier conversions of the visitors that have a new session at or
   before them (one join of the earlier conversions with the new sessions).
3. Only those conversions' journeys are rebuilt, from all rows seen so far of
   their visitors, with the batch operators; their journey rows and credit
   rows replace the old ones. Both tables are kept in folders per conversion
   day, and only the days that hold a changed conversion are rewritten; new
   conversions and late sessions touch recent days, so an increment rewrites
   a few day folders, not the table.
4. The report rows whose (channel, date) key meets a new session, a new cost
   row or a changed credit row are recomputed and upserted.
5. One commit record names every folder of the increment. State is what the
   committed records name, so an increment stopped half-way leaves nothing
   visible, and an increment applied twice (a replayed micro-batch) is skipped.

After the last increment the stored tables equal the batch results on all
rows, whatever the cut into increments.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchpoints.functions.text import strip_ws
from touchpoints.functions.timeparse import iso_date
from touchpoints.operators import attribution as A
from touchpoints.operators import journeys as J
from touchpoints.operators import reporting as R
from touchpoints.sources.store import TableStore, _Fs
from touchpoints.sources.tables import (
    ATTRIBUTION,
    CHANNEL_REPORT,
    CONVERSIONS,
    SESSION_COSTS,
    SESSION_SOURCES,
)

LOG = "increments"
JOURNEY_SCHEMA = T.StructType(
    [
        T.StructField("conversion_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("channel_label", T.StringType()),
        T.StructField("holder_engagement", T.IntegerType()),
        T.StructField("closer_engagement", T.IntegerType()),
        T.StructField("impression_interaction", T.IntegerType()),
        T.StructField("conversion", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


@dataclass
class IncrementResult:
    applied: bool
    changed_conversions: int


class IncrementalAttribution:
    """State of an incrementally maintained attribution under one store root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_sessions: int | None = A.DEFAULT_MAX_SESSIONS,
        keep_report: bool = True,
        broadcast_rows: int = 500_000,
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.max_sessions = max_sessions
        self.keep_report = keep_report
        self.broadcast_rows = broadcast_rows

    # ---- reading committed state -------------------------------------------------

    def _records(self) -> list[dict]:
        return self.store.records(LOG)

    def _union(self, key: str, schema: T.StructType) -> DataFrame:
        paths = [r[key] for r in self._records() if r.get(key)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest(self, key: str, schema: T.StructType) -> DataFrame:
        paths = [r[key] for r in self._records() if r.get(key)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(paths[-1])

    def sessions(self) -> DataFrame:
        return self._union("sessions", SESSION_SOURCES)

    def conversions(self) -> DataFrame:
        return self._union("conversions", CONVERSIONS)

    def costs(self) -> DataFrame:
        return self._union("costs", SESSION_COSTS)

    def _day_paths(self, key: str) -> dict[str, str]:
        for r in reversed(self._records()):
            if r.get(key):
                return json.loads(r[key])
        return {}

    def _keyed(self, key: str, schema: T.StructType, days=None) -> DataFrame:
        """A day-partitioned table, whole or only the given conversion days."""
        paths = self._day_paths(key)
        chosen = [p for d, p in sorted(paths.items()) if days is None or d in days]
        with_day = T.StructType(schema.fields + [T.StructField("_day", T.DateType())])
        if not chosen:
            return self.spark.createDataFrame([], with_day)
        return self.spark.read.schema(with_day).parquet(*chosen)

    def journeys(self) -> DataFrame:
        return self._keyed("journeys", JOURNEY_SCHEMA).drop("_day")

    def attribution(self) -> DataFrame:
        return self._keyed("attribution", ATTRIBUTION).drop("_day")

    def report(self) -> DataFrame:
        return self._latest("report", CHANNEL_REPORT).orderBy("date", "channel_name")

    def applied(self, increment_id: str) -> bool:
        return any(r.get("increment") == str(increment_id) for r in self._records())

    # ---- applying one increment ---------------------------------------------------

    def _write(self, name: str, df: DataFrame | None) -> str | None:
        if df is None:
            return None
        path = self.store.new_path(name)
        df.write.parquet(path)
        return path

    def _small(self, df: DataFrame, rows: int) -> DataFrame:
        return F.broadcast(df) if rows <= self.broadcast_rows else df

    def apply(
        self,
        increment_id: str,
        new_sessions: DataFrame | None = None,
        new_conversions: DataFrame | None = None,
        new_costs: DataFrame | None = None,
    ) -> IncrementResult:
        """Merge one increment of raw rows; a second call with the same id does nothing."""
        if self.applied(increment_id):
            return IncrementResult(False, 0)
        spark = self.spark
        prev_s, prev_c, prev_k = self.sessions(), self.conversions(), self.costs()
        old_report = self.report() if self.keep_report else None

        s_path = self._write("sessions", new_sessions)
        c_path = self._write("conversions", new_conversions)
        k_path = self._write("costs", new_costs)
        empty_s = spark.createDataFrame([], SESSION_SOURCES)
        empty_c = spark.createDataFrame([], CONVERSIONS)
        new_s = spark.read.schema(SESSION_SOURCES).parquet(s_path) if s_path else empty_s
        new_c = spark.read.schema(CONVERSIONS).parquet(c_path) if c_path else empty_c
        new_k = spark.read.schema(SESSION_COSTS).parquet(k_path) if k_path else None

        all_s = prev_s.unionByName(new_s)
        all_c = prev_c.unionByName(new_c)
        all_k = prev_k.unionByName(new_k) if new_k is not None else prev_k

        # conversions whose journey changed: new ones, and earlier ones that a new session precedes
        fresh = J.prepare_conversions(new_c).select("conversion_id")
        first_new = J.prepare_sessions(J.sessions_of(new_s, prev_c), strip_text=False).groupBy("user_id").agg(F.min("_session_ts").alias("_first"))
        touched = J.prepare_conversions(prev_c).join(first_new, "user_id").where(F.col("_first") <= F.col("_conv_ts")).select("conversion_id")
        changed = fresh.unionByName(touched).distinct()
        changed_path = self._write("changed", changed)
        changed = spark.read.parquet(changed_path)
        n_changed = changed.count()

        journeys_paths = self._day_paths("journeys")
        credit_paths = self._day_paths("attribution")
        old_changed_credit = None
        fresh_credit = None
        if n_changed:
            c_sub = all_c.join(
                self._small(changed, n_changed), strip_ws(F.col("conv_id")) == F.col("conversion_id"), "left_semi"
            )
            # the conversion days the changed journeys live in; bounded by the calendar
            days = {
                str(r["_day"])
                for r in J.prepare_conversions(c_sub)
                .select(F.to_date("_conv_ts").alias("_day"))
                .distinct()
                .collect()
            }
            parts = J.journey_parts(J.sessions_of(all_s, c_sub), c_sub)
            day = F.to_date("_conv_ts").alias("_day")
            cols = J.JOURNEY_COLUMNS + [day]
            rows = J.checked_flags(parts.plain.select(*cols).unionByName(parts.split.select(*cols)))
            credit = A.native_credit(parts, self.max_sessions, keep=("_conv_ts",)).select(
                "conv_id", "session_id", "ihc", day
            )
            ids = self._small(changed, n_changed)
            keep_j = self._keyed("journeys", JOURNEY_SCHEMA, days).join(ids, "conversion_id", "left_anti")
            journeys_paths = self._rewrite_days("journeys", journeys_paths, days, keep_j.unionByName(rows))
            old_credit_days = self._keyed("attribution", ATTRIBUTION, days)
            cid = self._small(changed.withColumnRenamed("conversion_id", "conv_id"), n_changed)
            keep_c = old_credit_days.join(cid, "conv_id", "left_anti")
            credit_paths = self._rewrite_days("attribution", credit_paths, days, keep_c.unionByName(credit))
            old_changed_credit = old_credit_days.join(cid, "conv_id", "left_semi").drop("_day")
            fresh_credit = credit.drop("_day")
        new_credit = self._read_keyed(credit_paths, ATTRIBUTION)

        report_path = None
        if self.keep_report:
            report_path = self._update_report(
                old_report, old_changed_credit, fresh_credit, new_credit, new_s, new_k, all_s, all_k, all_c
            )

        self.store.append_record(
            LOG,
            {
                "increment": str(increment_id),
                "sessions": s_path,
                "conversions": c_path,
                "costs": k_path,
                "journeys": json.dumps(journeys_paths),
                "attribution": json.dumps(credit_paths),
                "report": report_path or self._last_path("report"),
            },
        )
        return IncrementResult(True, n_changed)

    def _read_keyed(self, paths: dict[str, str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        with_day = T.StructType(schema.fields + [T.StructField("_day", T.DateType())])
        return self.spark.read.schema(with_day).parquet(*sorted(paths.values())).drop("_day")

    def _rewrite_days(
        self, name: str, paths: dict[str, str], days: set[str], rows: DataFrame
    ) -> dict[str, str]:
        """Write ``rows`` (all rows of the given days) as new day folders; keep the other days."""
        folder = self.store.new_path(name)
        rows.withColumn("_part", F.col("_day")).write.partitionBy("_part").parquet(folder)
        fs = _Fs(self.spark)
        out = {d: p for d, p in paths.items() if d not in days}
        for d in days:
            path = f"{folder}/_part={d}"
            if fs.exists(path):
                out[d] = path
        return out

    def _last_path(self, key: str) -> str | None:
        paths = [r[key] for r in self._records() if r.get(key)]
        return paths[-1] if paths else None

    def _update_report(
        self, old_report, old_changed_credit, fresh_credit, new_credit, new_s, new_k, all_s, all_k, all_c
    ) -> str:
        """Recompute and upsert the report rows whose key meets anything new."""
        moved = new_s.select("session_id")
        if old_changed_credit is not None:
            moved = moved.unionByName(old_changed_credit.select("session_id")).unionByName(
                fresh_credit.select("session_id")
            )
        if new_k is not None:
            moved = moved.unionByName(new_k.select("session_id"))
        keyed = all_s.select("session_id", "channel_name", iso_date("event_date").alias("date"))
        touched_keys = (
            keyed.join(moved.distinct(), "session_id", "left_semi")
            .select("channel_name", "date")
            .unionByName(new_s.select("channel_name", iso_date("event_date").alias("date")))
            .distinct()
        )
        keys_path = self._write("report_keys", touched_keys)
        keys = self.spark.read.parquet(keys_path)

        def on_key(a: DataFrame, b: DataFrame):
            return a.channel_name.eqNullSafe(b.channel_name) & a.date.eqNullSafe(b.date)

        k = keys.alias("k")
        sessions_in = all_s.withColumn("_date", iso_date("event_date"))
        sessions_in = sessions_in.join(
            F.broadcast(k) if keys.count() <= self.broadcast_rows else k,
            sessions_in.channel_name.eqNullSafe(F.col("k.channel_name"))
            & sessions_in._date.eqNullSafe(F.col("k.date")),
            "left_semi",
        ).drop("_date")
        fresh = R.channel_report(sessions_in, all_k, new_credit, all_c)
        kept = old_report.join(keys, on_key(old_report, keys), "left_anti")
        return self._write("report", kept.unionByName(fresh))
