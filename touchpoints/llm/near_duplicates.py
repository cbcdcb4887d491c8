"""Near-duplicate documents by Order MinHash and banded alignment.

A text's five-word windows are labelled with their occurrence number, so a
repeated window counts as often as it occurs. Each of several hash functions
picks the few smallest labelled windows; hashed in text order they make one
signature. Texts that share most of their windows in the same order are likely to
share signatures; texts with the same words in another order are not.

Texts with a common signature form a group. Each text is compared with the group's
hub, the text that shares signatures with the most others, and those not connected by
then with their neighbours when the group is ordered by further signatures. In groups that
still hold unconnected texts, all pairs of these are compared whose outlines, counts of
their windows by hash, do not rule a link out. Compared texts must have a Jaccard similarity of at least 0.8 in their windows, and an alignment
within a band must find an edit similarity of at least 0.8. Linked texts form classes.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoints.llm.textarrays import mix, runs, slices, windows
from touchpoints.session import new_workspace

WINDOW = 5
SIMILARITY = 0.8
SIGNATURES = 16
PICKED = 3
#: In each of these steps through its signatures, a text is compared with its neighbour in every group.
STEPS = (1, 3, 5, 7)
#: Counts in a text's outline.
OUTLINE = 128
#: Texts of one group whose outlines are compared with as many others at a time.
BLOCK = 1000


def occurrence_labels(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell the first, second, ... occurrence of a window in its text apart."""
    order = np.lexsort((hashes, rows))
    r, h = rows[order], hashes[order]
    new = np.concatenate([[True], (r[1:] != r[:-1]) | (h[1:] != h[:-1])]) if len(h) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0)) if len(h) else np.zeros(0, np.int64)
    labels = np.empty_like(hashes)
    labels[order] = mix(h + (np.arange(len(h)) - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return labels


def signatures(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """SIGNATURES hashes for each text (0 where it has no window), and its number of windows."""
    found, n = runs(column), len(column)
    hashes, first = windows(found, WINDOW)
    rows = found.rows[first]
    counts = np.bincount(rows, minlength=n)
    out = np.zeros((n, SIGNATURES), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out, counts
    labels = occurrence_labels(rows, hashes)
    starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
    largest = np.uint64(2**64 - 1)
    for s in range(SIGNATURES):
        value = mix(labels ^ np.uint64((s + 1) * 0x9E3779B97F4A7C15 % 2**64))
        places = []
        for _ in range(PICKED):
            least = np.minimum.reduceat(value, starts)
            at = np.flatnonzero(value == np.repeat(least, counts[full]))
            at = at[np.searchsorted(at, starts)]  # the first place, if all windows are taken
            places.append(np.where(least == largest, np.iinfo(np.int64).max, at))
            value[at] = largest
        total = np.full(len(full), s, np.uint64)
        for at in np.sort(np.array(places), axis=0):  # text order; texts with few windows pick fewer
            own = at < len(hashes)
            total = np.where(own, mix(total * np.uint64(31) + hashes[np.where(own, at, 0)]), total)
        out[full, s] = total
    return out, counts


def edit_distance_within(a: np.ndarray, b: np.ndarray, limit: int) -> int | None:
    """Insertions, deletions and replacements between two word sequences, or None above `limit`.

    Only diagonals within the distance reached so far are followed: the band grows by one a step.
    """
    n, m = len(a), len(b)
    if abs(n - m) > limit:
        return None

    def slide(i: int, k: int) -> int:
        size = 16
        while i < n and i + k < m:
            size = min(4 * size, n - i, m - i - k)
            unequal = a[i : i + size] != b[i + k : i + k + size]
            if unequal.any():
                return i + int(unequal.argmax())
            i += size
        return i

    reach = {0: slide(0, 0)}
    for distance in range(limit + 1):
        if reach.get(m - n, -1) >= n:
            return distance
        step = {}
        for k in range(-distance - 1, distance + 2):
            i = max(reach.get(k, -2) + 1, reach.get(k - 1, -2), reach.get(k + 1, -2) + 1)
            if 0 <= i <= n and 0 <= i + k <= m or i > n and k <= m - n:
                step[k] = slide(min(i, n, m - k), k)
        reach = step
    return None


def alike(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Whether each pair of texts is similar in its windows and in its order of words."""
    a, b = runs(left), runs(right)
    ends = [x.row_bounds(len(left)) for x in (a, b)]
    out = np.zeros(len(left), bool)
    wins = []
    for x in (a, b):
        hashes, first = windows(x, WINDOW)
        wins.append((hashes, np.searchsorted(x.rows[first], np.arange(len(left) + 1))))
    for i in range(len(left)):
        p, q = (np.unique(h[e[i] : e[i + 1]]) for h, e in wins)
        if min(len(p), len(q)) < SIMILARITY * max(len(p), len(q), 1):
            continue
        shared = len(np.intersect1d(p, q, assume_unique=True))
        if shared < SIMILARITY * (len(p) + len(q) - shared):
            continue
        x, y = a.hashes[ends[0][i] : ends[0][i + 1]], b.hashes[ends[1][i] : ends[1][i + 1]]
        out[i] = edit_distance_within(x, y, int((1 - SIMILARITY) * max(len(x), len(y)) + 1e-9)) is not None
    return out


def outlines(column: pa.Array) -> np.ndarray:
    """How many different windows of each text fall into each of OUTLINE buckets."""
    found, n = runs(column), len(column)
    hashes, first = windows(found, WINDOW)
    rows = found.rows[first]
    order = np.lexsort((hashes, rows))
    r, h = rows[order], hashes[order]
    new = np.ones(len(h), bool)
    new[1:] = (r[1:] != r[:-1]) | (h[1:] != h[:-1])
    places = r[new].astype(np.int64) * OUTLINE + (h[new] % np.uint64(OUTLINE)).astype(np.int64)
    return np.bincount(places, minlength=n * OUTLINE).reshape(n, OUTLINE).astype(np.int32)


def pairs_within_outlines(key: tuple, members: pa.Table) -> pa.Table:
    """Pairs of unconnected texts in one block of a group that may reach the similarity.

    Outlines differ by no more than the sets of windows do, so no similar pair is left out.
    """
    low, high = (x.as_py() for x in key[2:])
    ids, part, piece = (members.column(c).to_numpy() for c in ("doc_id", "part", "piece"))
    counts = np.frombuffer(b"".join(members.column("outline").to_pylist()), np.int32).reshape(-1, OUTLINE)
    most = (1 - SIMILARITY) / (1 + SIMILARITY) * counts.sum(axis=1) + 1e-6
    right, out = np.flatnonzero(piece == high), [np.zeros((0, 2), np.int64)]
    for a in np.flatnonzero(piece == low):
        b = right[(part[right] != part[a]) & ((ids[right] > ids[a]) | (low != high))]
        b = b[np.abs(counts[b] - counts[a]).sum(axis=1) <= most[b] + most[a]]
        out.append(np.stack([np.full(len(b), ids[a]), ids[b]], axis=1))
    pairs = np.sort(np.concatenate(out), axis=1)
    return pa.table({"hub": pairs[:, 0], "doc_id": pairs[:, 1]})


def _written(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    path = new_workspace(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id among its near duplicates.

    Equal texts are one class however short they are; null texts and texts
    without a word are in a class of their own. Rows without a doc_id take no part.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())

    def sketched(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found, counts = signatures(part.column("text"))
                lists = [x.tolist() if n else None for x, n in zip(found.view(np.int64), counts, strict=True)]
                keys = [hashlib.blake2b(t.encode(), digest_size=16).digest() if (t := x.as_py()) and t.strip(" \t\n\v\f\r") else None for x in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys, pa.binary()), pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "copy_key", "signatures"])

    sketches = _written(texts.mapInArrow(sketched, "doc_id long, copy_key binary, signatures array<long>"), spark, "sketches")
    one = F.min(F.struct("doc_id", "signatures")).alias("one")  # equal texts have equal signatures
    distinct = _written(sketches.filter("copy_key is not null").groupBy("copy_key").agg(one).select("copy_key", "one.*"), spark, "distinct-texts")

    links = _links(spark, texts, distinct.filter("signatures is not null").select("doc_id", "signatures"))
    labels = components(spark, links)
    named = distinct.select("copy_key", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("copy_key", F.coalesce("label", "doc_id").alias("class_id"))
    return sketches.select("doc_id", "copy_key").join(named, "copy_key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _links(spark: SparkSession, texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Verified pairs (a, b) of similar texts that connect every class.

    Every text carries a part, the id of a text it is known to be connected with
    (at first its own); texts of one part need no comparison. No step makes more pairs
    than texts have signatures, however large a group is.
    """
    groups = distinct.select("doc_id", F.posexplode("signatures").alias("first", "key"))
    sizes = groups.groupBy("first", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    groups = _written(groups.join(sizes, ["first", "key"]), spark, "groups")
    ranks = groups.groupBy("doc_id").agg((-F.sum("size")).alias("rank"))  # the lowest rank shares the most signatures
    parts = _written(ranks.select("*", F.col("doc_id").alias("part"), F.col("rank").alias("part_rank")), spark, "parts")
    texts = _written(texts.join(parts.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), spark, "candidates")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        both, out = pa.RecordBatch.from_arrays([left, right], ["a", "b"]), [np.zeros(0, bool)]
        for part in slices(both, "a"):
            out += [alike(x.column(0), x.column(1)) for x in slices(part, "b")]
        return pa.array(np.concatenate(out))

    left, right = texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("a")), texts.withColumnRenamed("text", "b")

    def compared(pairs: DataFrame) -> DataFrame:
        """The similar ones among pairs (hub, doc_id), as links (a, b)."""
        verdicts = pairs.join(right, "doc_id").join(left, "hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"), similar("a", "b").alias("similar"))
        return _written(verdicts.filter("similar").select("a", "b"), spark, "links")

    def joined(parts: DataFrame, found: DataFrame) -> DataFrame:
        """Parts in which each linked text has joined the most central part it is linked with."""
        both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        offers = both.join(parts.select(F.col("doc_id").alias("a"), "part_rank", "part"), "a").groupBy("b").agg(F.min(F.struct("part_rank", "part")).alias("offer"))
        nearest = F.least(F.struct("part_rank", "part"), F.coalesce("offer", F.struct("part_rank", "part")))
        moved = parts.join(offers.withColumnRenamed("b", "doc_id"), "doc_id", "left").select("doc_id", "rank", nearest.alias("part"))
        return _written(moved.select("doc_id", "rank", "part.part", "part.part_rank"), spark, "parts")

    # the most central text of each group, and of all groups that a text is in
    hubs = groups.join(ranks, "doc_id").groupBy("first", "key").agg(F.min(F.struct("rank", F.col("doc_id").alias("hub"))).alias("hub"))
    led = _written(groups.select("first", "key", "doc_id").join(hubs, ["first", "key"]).select("doc_id", "hub").distinct(), spark, "led")
    nearest = led.groupBy("doc_id").agg(F.min("hub").alias("hub")).select("doc_id", "hub.hub").filter("hub <> doc_id")
    found = compared(nearest)
    links, parts = [found], joined(parts, found)

    def apart(pairs: DataFrame) -> DataFrame:
        """Pairs whose texts aren't known to be connected."""
        own, other = parts.select("doc_id", "part"), parts.select(F.col("doc_id").alias("hub"), F.col("part").alias("hub_part"))
        return pairs.join(own, "doc_id").join(other, "hub").filter("part <> hub_part").select("hub", "doc_id")

    found = compared(apart(led.select("doc_id", "hub.hub").join(nearest, ["doc_id", "hub"], "left_anti")))
    links.append(found)
    parts = joined(parts, found)

    # texts that share a signature, ordered by their others: similar ones come to stand side by side
    for step in STEPS:
        rest = F.transform(F.sequence(F.lit(1), F.lit(SIGNATURES - 1)), lambda i: F.get("signatures", F.pmod(F.col("first") + i * step, F.lit(SIGNATURES))))
        open_groups = groups.join(parts, "doc_id").groupBy("first", "key").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least <> most")
        members = groups.join(open_groups.select("first", "key"), ["first", "key"]).join(distinct, "doc_id").select("first", "key", "doc_id", rest.alias("rest"))
        beside = Window.partitionBy("first", "key", F.get("rest", F.lit(0))).orderBy("rest", "doc_id")
        found = compared(apart(members.select("doc_id", F.lag("doc_id").over(beside).alias("hub")).filter("hub is not null").distinct()))
        links.append(found)
        parts = joined(parts, found)

    # whatever texts of a group are still apart: every pair that may be similar
    @F.arrow_udf("binary")
    def outline(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], ["text"])
        return pa.array([row.tobytes() for part in slices(batch, "text") for row in outlines(part.column("text"))], pa.binary())

    known = components(spark, reduce(DataFrame.unionByName, links)).withColumnRenamed("node", "doc_id")
    placed = groups.join(known, "doc_id", "left").select("first", "key", "doc_id", "size", F.coalesce("label", "doc_id").alias("part"))
    open_groups = placed.groupBy("first", "key").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least <> most")
    members = _written(placed.join(open_groups.select("first", "key"), ["first", "key"]), spark, "apart")
    outlined = texts.join(members.select("doc_id").distinct(), "doc_id").select("doc_id", outline("text").alias("outline"))
    pieces = F.ceil(F.col("size") / BLOCK)
    members = members.withColumn("piece", F.pmod(F.xxhash64("doc_id"), pieces)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    blocks = members.join(outlined, "doc_id").select(
        "first", "key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "doc_id", "part", "piece", "outline"
    )
    pairs = blocks.groupBy("first", "key", "low", "high").applyInArrow(pairs_within_outlines, "hub long, doc_id long")
    links.append(compared(_written(pairs.distinct(), spark, "pairs-apart")))
    return reduce(DataFrame.unionByName, links)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node and label, the smallest node it is connected with.

    Every round, nodes take the smallest label around them, then the label of
    their label, so long chains shrink by half; rounds end when nothing changes.
    """
    both = _written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), spark, "links")
    labels = _written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), spark, "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        step = _written(nearer.join(jump, "label", "left").select("node", "old", F.least("label", F.coalesce("further", "label")).alias("label")), spark, "labels")
        labels = step.select("node", "label")
        if step.filter("old <> label").isEmpty():
            return labels
