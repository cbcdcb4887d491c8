"""Resampling of documents towards a target text distribution.

Texts are bags of hashed features, all runs of one to three words. A feature
bucket's gain tells how much more frequent it is in the target texts than in the
corpus; a document's weight is the sum of its features' gains. Gumbel noise from a
hash of the document's id turns the weights into scores whose highest values are a
draw without replacement.

Scores are ranked by a radix sort that starts with the least significant digit:
every pass is a stable counting sort, in which prefix sums over the counts by digit
and block tell each row its place. Blocks are ranges of places, so they are equally
large however the scores are distributed, and no task sorts the whole table.
"""

from __future__ import annotations

import hashlib
import math
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.session import new_workspace

BUCKETS = 10_000
LEAST_WORDS = 20
#: Bits of one digit, and rows of one block, in the radix sort.
DIGIT, BLOCK = 16, 1 << 20
#: Letters in lower case; everything below 0x80 but letters and digits is a blank.
_FOLD = bytes(i if i >= 128 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))


def features(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words; null has none."""
    words = (text or b"").translate(_FOLD).split()
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))  # a longer run's checksum goes on from that of the run before
    two = list(map(crc32, spaced[1:], one))
    three = map(crc32, spaced[2:], two)
    count = max(0, 3 * len(words) - 3) if len(words) > 1 else len(words)
    return len(words), np.fromiter(chain(one, two, three), np.uint32, count) % BUCKETS


def _texts(batch: pa.RecordBatch):
    return (x.as_py() for x in batch.column("text").cast(pa.large_binary()))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                np.add(total, np.bincount(features(text)[1], minlength=BUCKETS), out=total)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of its smoothed share in the target over that in the corpus."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """1000 times a Gumbel variate that depends on the seed and the id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def with_scores(documents: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score; rows without a doc_id have no score."""

    def scored(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            found = [(n, len(b), int(gain[b].sum())) for n, b in map(features, _texts(batch))]
            n_words, n_features, weight = (pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], [], [])))
            score = [None if i is None else w + noise(i, seed) for i, (_, _, w) in zip(ids.to_pylist(), found, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, n_words, n_features, weight, pa.array(score, pa.int64())], ["doc_id", "n_words", "n_features", "weight", "score"])

    long_ids = documents.select(F.col("doc_id").cast("long"), "text")
    return long_ids.mapInArrow(scored, "doc_id long, n_words long, n_features long, weight long, score long")


def _counting_sort(rows: DataFrame, digit: Column) -> DataFrame:
    """The rows with new places: ordered by the digit, and by their old places within it."""
    dealt = rows.withColumn("block", F.expr(f"place div {BLOCK}")).withColumn("digit", digit)
    counts = dealt.groupBy("digit", "block").count()
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # one row per digit
    before = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("count").alias("total")).select("digit", F.coalesce(F.sum("total").over(smaller), F.lit(0)).alias("start"))
    offsets = counts.select("digit", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")).join(F.broadcast(digits), "digit")
    own = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    return dealt.withColumn("own", own).join(offsets, ["digit", "block"]).withColumn("place", F.col("start") + F.col("earlier") + F.col("own")).select(*rows.columns)


def radix_sorted(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows with `place` from 0 in ascending order of the keys, the first of which counts most.

    `place` comes in as any distinct numbers. Keys are longs that aren't null, each
    spanning less than 2^63. Rows that are equal in all keys follow each other.
    """
    spark = rows.sparkSession
    ends = rows.agg(*(f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max))).first()
    if ends[0] is None:
        return rows
    for key in reversed(keys):
        least, bits = ends[f"min_{key}"], (ends[f"max_{key}"] - ends[f"min_{key}"]).bit_length()
        passes = -(-bits // DIGIT) or 1  # one at least: it turns distinct numbers into places
        width = -(-bits // passes) or 1
        for i in range(passes):
            digit = F.shiftright(F.col(key) - F.lit(least), i * width).bitwiseAND(F.lit((1 << width) - 1))
            path = new_workspace(spark, "sorted")
            _counting_sort(rows, digit).write.parquet(path)
            rows = spark.read.parquet(path)
    return rows


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and rank.

    Of the documents with at least LEAST_WORDS words, `percent` in a hundred are
    drawn, rounded down; they are ranked from 1 by falling score, ties by doc_id. Other
    rows have no rank. Null texts have no words; rows without a doc_id aren't drawn.
    Rows that repeat a doc_id are drawn one by one.
    """
    gain = gains(bucket_counts(documents), bucket_counts(target))
    path = new_workspace(documents.sparkSession, "scores")
    with_scores(documents, gain, seed).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    scored = documents.sparkSession.read.parquet(path)
    able = F.coalesce((F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull(), F.lit(False))
    entered = scored.filter(able)
    drawn = percent * entered.count() // 100
    ranked = radix_sorted(entered.withColumn("falling", -F.col("score")), "falling", "doc_id").drop("falling")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    both = ranked.withColumn("rank", rank).unionByName(scored.filter(~able).withColumn("rank", F.lit(None).cast("long")))
    return both.drop("place")
