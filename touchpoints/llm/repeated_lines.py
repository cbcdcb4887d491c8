"""Lines that an earlier document already has, found from hashes and kept as bitmaps.

Every line is reduced to a 128-bit hash of its normal form. The hashes are dealt
out by range and sorted by document and position, so one pass over each range
meets the first document of every line and drops the line from later ones. What
comes back for a document is a bitmap of the lines that stay; texts are read once
to hash them and once to apply the bitmaps.

The few lines that very many documents share are found by a frequency sketch and
settled from a small table of their first documents, so no task holds them all.

Everything is DataFrame expressions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.session import new_workspace

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shorter lines may repeat.
LEAST_CHARS = 10
#: Lines on this many rows are settled from a table of at most FREQUENT_KEYS first documents.
FREQUENT_ROWS, FREQUENT_KEYS = 10_000, 10_000


def line_key(line: Column) -> Column:
    """A line without outer ASCII white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, CAPITALS, SMALL))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _hashed(documents: DataFrame, text: str) -> DataFrame:
    """doc_id, copy (hash of the text), position, h1 and h2 of every line that is long enough."""
    keys = F.transform(_lines(text), line_key)
    hashes = F.transform(keys, lambda k: F.when(F.length(k) >= LEAST_CHARS, F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))
    path = new_workspace(documents.sparkSession, "line-hashes")
    documents.filter(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64(text).alias("copy"), hashes.alias("hashes")).write.parquet(path)
    placed = documents.sparkSession.read.parquet(path).select("doc_id", "copy", F.posexplode("hashes").alias("position", "hash"))
    return placed.filter("hash is not null").select("doc_id", "copy", "position", "hash.*")


def _repeated(lines: DataFrame) -> DataFrame:
    """The rows of `lines` whose hash a document of smaller doc_id has."""
    sketch = lines.select(F.expr(f"approx_top_k(h1, {FREQUENT_KEYS}, {5 * FREQUENT_KEYS})").alias("top"))
    frequent = [(x["item"],) for x in sketch.first()["top"] or [] if x["count"] >= FREQUENT_ROWS]
    in_order = Window.partitionBy("h1", "h2").orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns, rest = lines.columns, lines
    if frequent:
        listed = F.broadcast(lines.sparkSession.createDataFrame(frequent, "h1 long"))
        rest = lines.join(listed, "h1", "left_anti")
    ranged = rest.repartitionByRange("h1", "h2").withColumn("first_id", F.first("doc_id").over(in_order))
    found = ranged.filter("first_id < doc_id").select(*columns)
    if frequent:
        shared = lines.join(listed, "h1")
        firsts = shared.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"))
        found = found.unionByName(shared.join(F.broadcast(firsts), ["h1", "h2"]).filter("first_id < doc_id").select(*columns))
    return found


def keep_bitmaps(documents: DataFrame, text: str = "text") -> DataFrame:
    """Which lines stay, for each document that loses one: doc_id, copy and keep.

    `copy` is the hash of the text, which tells rows of one doc_id apart. `keep` has
    one entry for every 64 lines: `word`, its number, and `bits`, bit i set if line
    64 * word + i stays. Words whose lines all stay are left out.
    """
    word = F.expr("position div 64").cast("int").alias("word")
    bit = F.expr("shiftleft(1L, position % 64)")
    dropped = _repeated(_hashed(documents, text)).groupBy("doc_id", "copy", word).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return dropped.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def dropped_positions(keep: str = "keep") -> Column:
    """Places of the lines that a bitmap drops, ascending."""
    bits = F.sequence(F.lit(0), F.lit(63))
    return F.flatten(F.transform(keep, lambda w: F.transform(F.filter(bits, lambda b: F.getbit(w["bits"], b) == 0), lambda b: w["word"] * 64 + b)))


def without_repeated_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and text, the lines that stay.

    A line of at least LEAST_CHARS characters goes if a document of smaller doc_id
    has it, whatever its outer white space and the case of A-Z; within its first
    document it may repeat. A null text is one empty line. Rows of one doc_id don't
    affect each other; rows without a doc_id keep all lines and take none from others.
    """
    kept = keep_bitmaps(documents, text).select(F.col("doc_id").alias("id"), "copy", "keep")
    texts = documents.select("doc_id", F.col(text).alias("text"))
    marked = texts.join(kept, (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("copy")), "left")
    split = marked.select("doc_id", _lines("text").alias("lines"), F.coalesce(dropped_positions(), F.array().cast("array<int>")).alias("dropped"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    left = F.when(F.size("dropped") == 0, F.col("lines")).otherwise(F.transform(stay, lambda i: F.get("lines", i)))
    return split.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"), F.array_join(left, "\n").alias("text"))
