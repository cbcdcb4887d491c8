"""Quality rules for texts: simple counts, and lines that many documents of a host share.

Everything is DataFrame expressions; texts never leave the JVM. A text's counts
are computed within its row. For the shared lines, each document's distinct
lines are hashed and counted by host; a line found in too many different texts is
boilerplate and is removed, and a document that loses most of its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: A line is removed when more than this share of its host's different texts hold it, and more than the floor.
MOST_TEXTS = 0.01
FLOOR = 10
#: A document is rejected when it keeps a smaller share of its lines' characters.
LEAST_LEFT = 0.5


def _repeated_positions(hashes: str, ordered: str) -> Column:
    """Places of the values found twice or more, ascending; `ordered` has (value, place) sorted."""
    at = F.transform(
        ordered,
        lambda x, i: F.when((F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]), x["i"]),
    )
    return F.sort_array(F.filter(at, lambda x: x.isNotNull()))


def with_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (null text: all 0).

    Words are runs of anything but ASCII white space. n_dup_lines counts lines
    with a word that equal an earlier line; n_repeat_words counts words in
    three-word windows that occur twice or more in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = documents.withColumns({"_words": F.array_remove(F.split(body, SPACE), ""), "_lines": lines, "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long")})
    size = F.size("_words")
    window = lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    hashed = words.withColumns({
        "n_words": size.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), window)).otherwise(F.array().cast("array<long>")),
    }).drop("_words", "_lines")
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    placed = hashed.withColumn("_ordered", ordered).withColumn("_places", F.when(F.col("_ordered").isNotNull(), _repeated_positions("_hashes", "_ordered")))
    # a window covers three words, less those that the window before it covers
    covered = F.transform("_places", lambda x, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), x - F.get("_places", i - 1))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_hashes", "_ordered", "_places")


def _host(host: str) -> Column:
    return F.coalesce(F.xxhash64(F.col(host)), F.lit(0)).alias("host")


def _boilerplate(documents: DataFrame, lines: DataFrame, host: str, text: str) -> DataFrame:
    """host and line of boilerplate; `lines` has host, line and copy, the hash of the whole text."""
    texts = documents.select(_host(host), F.xxhash64(text).alias("copy")).groupBy("host").agg(F.countDistinct("copy").alias("texts"))
    held = lines.groupBy("host", "line").agg(F.countDistinct("copy").alias("holders")).filter(F.col("holders") > FLOOR)
    return held.join(texts, "host").filter(F.col("holders") > MOST_TEXTS * F.col("texts")).select("host", "line")


def lines_left(documents: DataFrame, host: str, text: str = "text") -> DataFrame:
    """For each doc_id with a line: its lines' characters, and those in lines that are not boilerplate.

    Lines are compared in lower case with single spaces; each counts once per
    document. Rows without a host are one host.
    """
    normal = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.trim(F.lower(F.regexp_replace(x, SPACE, " "))))
    hashed = F.transform(F.array_distinct(F.array_remove(normal, "")), lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars")))
    lines = documents.select("doc_id", _host(host), F.xxhash64(text).alias("copy"), F.explode(hashed).alias("x")).select("doc_id", "host", "copy", "x.line", "x.chars")
    frequent = _boilerplate(documents, lines, host, text).withColumn("frequent", F.lit(True))
    marked = lines.join(frequent, ["host", "line"], "left")
    left = F.when(F.col("frequent").isNull(), F.col("chars")).otherwise(0)
    return marked.groupBy("doc_id").agg(F.sum("chars").alias("line_chars"), F.sum(left).alias("line_chars_left"))


def without_boilerplate(documents: DataFrame, host: str, text: str = "text") -> DataFrame:
    """The documents with their boilerplate lines taken out; other lines stay as they are.

    Rows of one doc_id must be equal; rows without one keep their text.
    """
    lines = documents.select("doc_id", _host(host), F.xxhash64(text).alias("copy"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    key = F.xxhash64(F.trim(F.lower(F.regexp_replace("line", SPACE, " "))))
    keyed = lines.withColumn("key", key)
    worded = keyed.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select("host", "copy", F.col("key").alias("line"))
    frequent = _boilerplate(documents, worded, host, text).withColumnRenamed("line", "key")
    kept = keyed.join(frequent, ["host", "key"], "left_anti").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "line"))).alias("lines"))
    cleaned = kept.select("doc_id", F.array_join("lines.line", "\n").alias("_cleaned"))
    return documents.join(cleaned, "doc_id", "left").withColumn(text, F.when(F.col("doc_id").isNull(), F.col(text)).when(F.col(text).isNotNull(), F.coalesce("_cleaned", F.lit("")))).select(*documents.columns)


def judged(documents: DataFrame, host: str, text: str = "text") -> DataFrame:
    """doc_id, the counts, base_failed (too short or too repetitive), the lines' characters and kept."""
    counts = with_counts(documents.select("doc_id", F.col(text).alias("text"))).drop("text")
    counts = counts.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    left = lines_left(documents, host, text).withColumnRenamed("doc_id", "_id")
    both = counts.join(left, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    enough = F.col("line_chars_left") >= LEAST_LEFT * F.col("line_chars")
    return both.withColumn("kept", ~F.col("base_failed") & F.coalesce(enough, F.lit(False)))
