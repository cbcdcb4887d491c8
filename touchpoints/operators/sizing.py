"""Journey sizes from running counts, and journeys built only where they are short enough.

A journey's size is the number of its visitor's sessions up to the conversion,
so it can be read off a running count of sessions on one time line with the conversions,
and no journey row is built. Sessions of crowded visitors are first counted per second, on the
map side too. Their line is counted day by day and the earlier days are added afterwards, so no
task holds more of such a visitor than the seconds of one day, or its days and conversions.

Jobs that leave out journeys over a limit know the sizes first and pair only
the conversions that stay. Every visitor then brings at most the limit's number
of sessions into the join, so no task can be overwhelmed and nothing needs salting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.functions.timeparse import event_time
from touchpoints.operators import journeys as J
from touchpoints.session import new_workspace


def _failing(conversion_id: str) -> Column:
    message = F.concat(F.lit("null engagement flag in the journey of "), F.coalesce(conversion_id, F.lit("null")))
    return F.raise_error(message).cast("boolean")


def sized_conversions(
    sessions: DataFrame, conversions: DataFrame, start_date=None, end_date=None, policy: J.SkewPolicy = J.DEFAULT_SKEW
) -> DataFrame:
    """Conversion rows that pair with a session, with ``_rows``, the number of sessions they pair with.

    Columns: ``conversion_id``, ``user_id``, ``revenue``, ``_conv_ts``, ``_rows``. Fails on a
    null engagement flag in any journey, like building the journeys does.
    """
    conv = J.prepare_conversions(conversions, start_date, end_date)
    n_conversions = conversions.count()
    missing = F.greatest(*(F.col(c).isNull() for c in J.FLAG_COLUMNS)).cast("int")
    sess = J.prepare_sessions(sessions, strip_text=False, valid_only=False)
    crowded = J.crowds(sess, policy)
    sess = J.sessions_before(sess, J.latest_conversions(conv), n_conversions, policy, timed=False, crowded=crowded)
    timed = sess.select(
        "user_id", event_time("event_date", "event_time").alias("_conv_ts"), F.lit(1).alias("_rows"), missing.alias("_missing")
    ).where(F.col("_conv_ts").isNotNull())
    marked = conv.withColumn("_mark", F.lit(True))
    if crowded.groups:
        held = crowded.hold("user_id")
        line = timed.where(~held).unionByName(marked.where(~held), allowMissingColumns=True)
        apart = _counted_by_day(timed.where(held), marked.where(held))
    else:
        line, apart = timed.unionByName(marked, allowMissingColumns=True), None
    line = J.dealt(line, crowded.rows + n_conversions, ["user_id"], policy)
    up_to_now = Window.partitionBy("user_id").orderBy("_conv_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = line.withColumns({c: F.sum(c).over(up_to_now) for c in ("_rows", "_missing")}).where("_mark")
    counted = counted if apart is None else counted.unionByName(apart.select(*counted.columns))
    fine = F.when(F.col("_missing") > 0, _failing("conversion_id")).otherwise(True)
    return counted.where("_rows > 0").where(fine).select("conversion_id", "user_id", "revenue", "_conv_ts", "_rows")


def _counted_by_day(timed: DataFrame, marked: DataFrame) -> DataFrame:
    """Conversions of crowded visitors with the sums of all sessions up to their time."""
    seconds = timed.groupBy("user_id", "_conv_ts").agg(F.sum("_rows").alias("_rows"), F.max("_missing").alias("_missing"))
    line = seconds.unionByName(marked, allowMissingColumns=True)
    line = line.withColumn("_day", F.unix_date(F.to_date("_conv_ts")))
    day = Window.partitionBy("user_id", "_day")
    up_to_now = day.orderBy("_conv_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ("_rows", "_missing")
    # of every day stay its conversions and one row that carries the day's sums
    by_day = line.withColumns(
        {c: F.coalesce(F.sum(c).over(up_to_now), F.lit(0)) for c in sums}
        | {f"_day{c}": F.sum(c).over(day.orderBy("_conv_ts").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) for c in sums}
        | {"_place": F.row_number().over(day.orderBy("_conv_ts"))}
    ).where("_mark OR _place = 1")
    before = Window.partitionBy("user_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    earlier = {c: F.sum(F.when(F.col("_place") == 1, F.col(f"_day{c}"))).over(before) for c in sums}
    return by_day.withColumns({c: F.col(c) + F.coalesce(x, F.lit(0)) for c, x in earlier.items()}).where("_mark")


def journey_sizes(sized: DataFrame) -> DataFrame:
    """``(conversion_id, session_count)``: journey rows per conversion, repeats included."""
    return sized.groupBy("conversion_id").agg(F.sum("_rows").alias("session_count"))


def written(rows: DataFrame, purpose: str = "sized-conversions") -> DataFrame:
    """Rows stored in the shared folder, for jobs that read them more than once."""
    path = new_workspace(rows.sparkSession, purpose)
    rows.write.option("maxRecordsPerFile", 200_000).parquet(path)  # so that many tasks can read what few wrote
    return rows.sparkSession.read.parquet(path)


def limited_parts(sessions: DataFrame, sized: DataFrame, max_sessions: int, policy: J.SkewPolicy = J.DEFAULT_SKEW) -> J.JourneyParts:
    """Journeys of at most ``max_sessions`` rows; longer ones are never built.

    ``sized`` is read several times, so pass a stored frame (see ``written``).
    """
    totals = sized.groupBy("conversion_id").agg(
        F.sum("_rows").alias("_size"), (F.min("user_id") != F.max("user_id")).alias("_split")
    )
    kept = totals.where(F.col("_size") <= max_sessions).drop("_size")
    conv = sized.drop("_rows").join(kept, "conversion_id").withColumn("_salt", F.lit(0))
    sess = J.prepare_sessions(sessions, strip_text=False, valid_only=False)
    crowded = J.crowds(sess, policy)
    sess = J.sessions_before(sess, J.latest_conversions(conv), sized.count(), policy, crowded=crowded)
    return J.paired_parts(conv, J.dealt(sess, crowded.rows, ["user_id"], policy), ["user_id"])
