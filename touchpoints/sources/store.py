"""Stored result tables and the CSV export.

A stored table is a folder of immutable versions plus a commit log::

    <root>/<table>/v<seq>-<id>/        Parquet files of one version
    <root>/<table>/_log/<seq>-<id>.json  one commit record for it

"Replace" writes a new version through Spark's output committer, then its
commit record: one small JSON file written under a hidden name and renamed
into place. Readers take the newest committed version, so a run stopped in
the middle of a write leaves nothing visible, and a restarted run simply
commits a newer version. Records go through the Hadoop file-system API, so
they work wherever Spark writes (HDFS, object stores, local disk) and cost no
Spark job.

Old versions are kept; the library never deletes a version it did not write
in the same run.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _seq() -> int:
    return time.time_ns()


class _Fs:
    """The few Hadoop file-system calls Spark's Python API lacks."""

    def __init__(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, p: str):
        path = self._path(p)
        return path, path.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        path, fs = self._fs(p)
        return bool(fs.exists(path))

    def list_files(self, p: str) -> list[str]:
        path, fs = self._fs(p)
        return [str(s.getPath().toString()) for s in fs.listStatus(path) if s.isFile()]

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._fs(src)
        return bool(fs.rename(s, self._path(dst)))

    def delete_tree(self, p: str) -> None:
        path, fs = self._fs(p)
        fs.delete(path, True)

    def list_names(self, p: str) -> list[str]:
        path, fs = self._fs(p)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))

    def write_text(self, p: str, text: str) -> None:
        """Write a small file so that it appears whole or not at all.

        It is written under a hidden name (Spark's listings skip names that
        start with ``_``) and renamed into place.
        """
        path, fs = self._fs(p)
        tmp = self._path(path.getParent(), f"_tmp-{uuid.uuid4().hex}-{path.getName()}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, path):
            raise RuntimeError(f"could not commit {p}")

    def read_text(self, p: str) -> str:
        path, fs = self._fs(p)
        stream = fs.open(path)
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()


def write_single_csv(df: DataFrame, path: str, rows: int | None = None) -> str | None:
    """Write ``df`` as one CSV file with a header at ``path``; nothing if empty.

    Values are written as they are: white space in text is kept and a null is
    an empty field. Refuses to replace an existing file. Rows are written in
    the frame's order through one task, so use it for bounded outputs such as
    a channel-by-day report. ``rows``, when the caller knows it, saves the
    emptiness check.
    """
    spark = df.sparkSession
    fs = _Fs(spark)
    if fs.exists(path):
        raise FileExistsError(path)
    if rows == 0 or (rows is None and df.isEmpty()):
        return None
    parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')  # a quote inside a value is doubled, as CSV readers expect
        .csv(parts)
    )
    written = [f for f in fs.list_files(parts) if f.rsplit("/", 1)[-1].startswith("part-")]
    if len(written) != 1:
        raise RuntimeError(f"expected one CSV part in {parts}, found {len(written)}")
    if not fs.rename(written[0], path):
        raise RuntimeError(f"could not move {written[0]} to {path}")
    fs.delete_tree(parts)  # made above, in this run
    return path


class TableStore:
    """Versioned result tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # newest commit per table, as this store last read or wrote it
        self._latest: dict[str, dict | None] = {}
        self._records: dict[str, list[dict]] = {}

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _commit(self, name: str, seq: int, version: str, kind: str, rows: int) -> None:
        last = self._read_latest(name)
        if last and last["seq"] >= seq:  # this host's clock is behind that of an earlier writer
            seq = last["seq"] + 1
        record = {"seq": seq, "version": version, "kind": kind, "rows": rows}
        self._write_record(name, record)
        self._latest[name] = record

    def _write_record(self, name: str, record: dict) -> None:
        # one small JSON file per commit, named by sequence so names sort in order
        path = f"{self._log(name)}/{int(record['seq']):020d}-{uuid.uuid4().hex[:8]}.json"
        _Fs(self.spark).write_text(path, json.dumps(record))

    def _read_records(self, name: str) -> list[dict]:
        fs = _Fs(self.spark)
        log = self._log(name)
        names = [n for n in fs.list_names(log) if n.endswith(".json") and not n.startswith("_")]
        return [json.loads(fs.read_text(f"{log}/{n}")) for n in names]

    def latest(self, name: str) -> dict | None:
        """The newest commit record of ``name``, or None if never written.

        Read from the log once per store object, then kept up to date by the
        store's own commits.
        """
        if name not in self._latest:
            self._latest[name] = self._read_latest(name)
        return self._latest[name]

    def _read_latest(self, name: str) -> dict | None:
        fs = _Fs(self.spark)
        log = self._log(name)
        names = [n for n in fs.list_names(log) if n.endswith(".json") and not n.startswith("_")]
        return json.loads(fs.read_text(f"{log}/{names[-1]}")) if names else None

    def replace(
        self, name: str, df: DataFrame, keep_if_empty: bool = False, count: bool = True
    ) -> str | None:
        """Write ``df`` as the new current version of ``name``; returns its path.

        With ``keep_if_empty``, an empty ``df`` commits nothing: the current
        version stays as it was and None is returned. ``count=False`` skips
        recording the row count (one small job) when nobody needs it.
        """
        seq = _seq()
        version = f"{self.root}/{name}/v{seq:020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(version)
        rows = self.spark.read.parquet(version).count() if (count or keep_if_empty) else -1
        if rows == 0 and keep_if_empty:
            _Fs(self.spark).delete_tree(version)  # written above, in this run, never committed
            return None
        self._commit(name, seq, version, "parquet", rows)
        return version

    def replace_many(
        self, frames: dict[str, DataFrame], keep_if_empty: frozenset | set = frozenset()
    ) -> dict[str, str | None]:
        """Replace several tables from one Spark job.

        The frames are written as one dataset split by table, so inputs they
        share (a scan, a shuffle) are computed once. Each table then gets its
        own commit; a table named in ``keep_if_empty`` keeps its current
        version when its new rows are none.
        """
        seq = _seq()
        folder = f"{self.root}/_multi/v{seq:020d}-{uuid.uuid4().hex[:8]}"
        combined = None
        for name, df in frames.items():
            part = df.withColumn("_table", F.lit(name))
            combined = part if combined is None else combined.unionByName(
                part, allowMissingColumns=True
            )
        combined.write.partitionBy("_table").parquet(folder)
        out = {}
        for name, df in frames.items():
            version = f"{folder}/_table={name}"
            fs = _Fs(self.spark)
            rows = self.spark.read.parquet(version).count() if fs.exists(version) else 0
            if rows == 0 and name in keep_if_empty:
                out[name] = None
                continue
            if rows == 0:
                df.limit(0).write.parquet(version)
            self._commit(name, _seq(), version, "parquet:" + ",".join(df.columns), rows)
            out[name] = version
        return out

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create ``name`` as an empty table with ``schema`` if it was never written.

        Returns True when it created the table.
        """
        if self.latest(name) is not None:
            return False
        self.replace(name, self.spark.createDataFrame([], schema))
        return True

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The current version of ``name``; empty with ``schema`` (or None) if absent."""
        top = self.latest(name)
        if top is None:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        df = self.spark.read.parquet(top["version"])
        kind = top.get("kind") or ""
        if kind.startswith("parquet:"):
            df = df.select(*kind[len("parquet:"):].split(","))
        return df

    def rows(self, name: str) -> int | None:
        """Row count recorded when the current version of ``name`` was committed."""
        top = self.latest(name)
        return None if top is None else int(top["rows"])

    def export_csv(self, name: str, df: DataFrame, rows: int | None = None) -> str | None:
        """Export ``df`` as one CSV file with a header; an empty frame writes nothing.

        Returns the committed file's path (the newest export of ``name``).
        ``rows``, when the caller knows it, saves the emptiness check.
        """
        if rows == 0 or (rows is None and df.isEmpty()):
            return None
        seq = _seq()
        folder = f"{self.root}/_exports/{name}/v{seq:020d}-{uuid.uuid4().hex[:8]}"
        path = f"{folder}/{name}.csv"
        write_single_csv(df, path, rows)
        self._commit(f"_exports/{name}", seq, path, "csv", -1 if rows is None else rows)
        return path

    def append_record(self, name: str, record: dict) -> None:
        """Commit one small JSON record to the log ``name`` (e.g. an increment's paths)."""
        payload = {"seq": _seq(), **{k: (None if v is None else str(v)) for k, v in record.items()}}
        self._write_record(name, payload)
        if name in self._records:
            self._records[name].append(payload)

    def records(self, name: str) -> list[dict]:
        """All committed records of the log ``name``, oldest first.

        A log holds one record per commit (per increment or micro-batch), so
        it stays small enough to read on the driver.
        """
        if name not in self._records:
            self._records[name] = self._read_records(name)
        return list(self._records[name])

    def new_path(self, name: str) -> str:
        """A fresh, unused folder for data that a later record will commit."""
        return f"{self.root}/{name}/v{_seq():020d}-{uuid.uuid4().hex[:8]}"

    def latest_export(self, name: str) -> str | None:
        top = self.latest(f"_exports/{name}")
        return None if top is None else top["version"]


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back with its declared types."""
    schema = (
        "channel_name string, date date, cost double, ihc double, ihc_revenue double, "
        "CPO double, ROAS double"
    )
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
