"""Customer journeys.

A conversion's journey is every session of the same visitor (exact, untrimmed
``user_id``) whose time is at or before the conversion's time. Lookback is
unlimited, so one session can sit in many journeys, and repeated input rows
repeat journey rows. The latest session (greatest timestamp, then greatest
session id) is flagged ``conversion = 1``; exactly one row per conversion id.

Plan, and why it scales:

* The join is an equi-join on ``(user_id, salt)`` with the time bound as a
  residual condition, so Spark runs it as a sort-merge (or broadcast) join.
* Visitors whose join output would overwhelm one task (a kiosk or crawler id
  can hold a third of all sessions) are found with two partial aggregations.
  Their sessions are split into ``salt`` slices by a hash of the row and their
  conversions are replicated once per slice, so each task sees a bounded
  share. The table of such visitors is broadcast only after its row count is
  checked.
* Every per-journey step (flag, size, credit) runs in place on the join's
  ``(user_id, salt)`` partitioning with a window keyed on
  ``(user_id, salt, conversion_id)``: no second shuffle of the journey rows.
* Only "split" conversions, whose rows span several partitions (those of hot
  visitors, or a conversion id shared by two visitors), take an extra step:
  a small aggregate finds each one's closing row and size and is joined back
  (adaptive execution broadcasts it when it turns out small).
* Hot visitors and shared conversion ids are found in one small job; each
  list is collected and broadcast only up to ``broadcast_rows`` entries, and
  stays distributed beyond.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.functions.text import strip_ws
from touchpoints.functions.timeparse import (
    date_in_range,
    event_time,
    joined_timestamp_text,
    parse_bound,
)

JOURNEY_COLUMNS = [
    "conversion_id",
    "session_id",
    "timestamp",
    "channel_label",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
    "conversion",
    "revenue",
]

FLAG_COLUMNS = ["holder_engagement", "closer_engagement", "impression_interaction"]

# The order of a journey's rows, ascending with nulls first. Rows that tie in
# all of these are equal, so no result depends on the order of the input.
JOURNEY_ORDER = ["timestamp", "session_id", *FLAG_COLUMNS, "channel_label", "revenue"]


@dataclass(frozen=True)
class SkewPolicy:
    """Limits that decide when a visitor is split across tasks.

    pair_rows_per_task:    journey rows one join task should produce at most.
    session_rows_per_task: sessions of one visitor one task should hold at most.
    broadcast_rows:        largest key table (hot visitors, split conversions)
                           that is collected and broadcast; larger ones stay
                           distributed and are shuffle-joined.
    shuffled_rows_per_task: sessions of all its visitors one task should sort.
    """

    pair_rows_per_task: int = 2_000_000
    session_rows_per_task: int = 500_000
    broadcast_rows: int = 200_000
    shuffled_rows_per_task: int = 250_000


DEFAULT_SKEW = SkewPolicy()


def prepare_conversions(
    conversions: DataFrame, start_date=None, end_date=None
) -> DataFrame:
    """Conversions that can pair: in the date range, with a time and a visitor."""
    start = parse_bound(start_date, "start_date")
    end = parse_bound(end_date, "end_date")
    conv = conversions
    if start is not None or end is not None:
        conv = conv.where(date_in_range("conv_date", start, end))
    return conv.select(
        strip_ws("conv_id").alias("conversion_id"),
        "user_id",
        "revenue",
        event_time("conv_date", "conv_time").alias("_conv_ts"),
    ).where(F.col("_conv_ts").isNotNull() & F.col("user_id").isNotNull())


def prepare_sessions(
    sessions: DataFrame, strip_text: bool = True, valid_only: bool = True
) -> DataFrame:
    """Sessions that can pair: with a visitor and (``valid_only``) a readable time.

    With ``valid_only=False`` nothing is parsed yet: the raw ``session_id``,
    ``event_date``, ``event_time`` and ``channel_name`` are kept, and
    ``journey_session_columns`` adds the time and the journey text later --
    after the session shuffle, so the parsing is spread over its partitions.
    The journey join rejects rows without a time through ``pairs_in_time``.
    """
    raw = sessions.select(
        "user_id",
        "session_id",
        "event_date",
        "event_time",
        "channel_name",
        *FLAG_COLUMNS,
    ).where(F.col("user_id").isNotNull())
    if not valid_only:
        return raw
    prepared = raw.withColumn("_session_ts", event_time("event_date", "event_time")).where(
        F.col("_session_ts").isNotNull()
    )
    return strip_session_text(prepared) if strip_text else prepared


def journey_session_columns(sessions: DataFrame) -> DataFrame:
    """Add the session time and the stripped journey text to raw session rows."""
    return strip_session_text(
        sessions.withColumn("_session_ts", event_time("event_date", "event_time"))
    )


def pairs_in_time() -> Column:
    """Join condition: the session's time is at or before the conversion's.

    A session without a time stands in as later than any time with a
    four-digit year, so it never precedes a conversion.
    """
    no_time = F.lit("+10000-01-01 00:00:00").try_cast("timestamp_ntz")
    return F.coalesce(F.col("_session_ts"), no_time) <= F.col("_conv_ts")


def strip_session_text(sessions: DataFrame) -> DataFrame:
    """The journey text columns: stripped session_id, timestamp and channel_label."""
    keep = [c for c in sessions.columns if c not in ("session_id", "event_date", "event_time", "channel_name")]
    return sessions.select(
        strip_ws("session_id").alias("session_id"),
        strip_ws(joined_timestamp_text("event_date", "event_time")).alias("timestamp"),
        strip_ws("channel_name").alias("channel_label"),
        *keep,
    )


def hot_visitors(conversions: DataFrame, sessions: DataFrame, policy: SkewPolicy) -> DataFrame:
    """Visitors whose journeys need splitting, with their slice count ``_n_salt``.

    Counts raw rows per visitor (reading only ``user_id``); an upper bound of
    the journey rows a visitor can produce is sessions x conversions.
    """
    n_conv = conversions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n_conv"))
    n_sess = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n_sess"))
    load = n_conv.join(n_sess, "user_id")
    pairs = F.col("_n_conv") * F.col("_n_sess")
    return load.where(
        (pairs > policy.pair_rows_per_task) | (F.col("_n_sess") > policy.session_rows_per_task)
    ).select(
        "user_id",
        F.greatest(
            F.ceil(pairs / F.lit(policy.pair_rows_per_task)),
            F.ceil(F.col("_n_sess") / F.lit(policy.session_rows_per_task)),
            F.lit(2),
        )
        .cast("int")
        .alias("_n_salt"),
    )


@dataclass
class JourneyParts:
    """Journey rows in two parts, with internal columns for in-place work.

    ``plain``: conversions whose rows all sit in one ``(user_id, salt)`` group;
    columns ``_rank`` (1 = closing row), ``_count``, ``_nh``, ``_nc`` are exact.
    ``split``: conversions spread over several groups; ``conversion`` and
    ``session_count`` are exact, the local window columns are not.
    """

    plain: DataFrame
    split: DataFrame
    split_sizes: DataFrame

    def persist(self) -> "JourneyParts":
        """Keep the journey rows for several jobs (memory, spilling to disk).

        For runs that read the journeys more than once (sizes, then request
        bodies); lost blocks are recomputed from the plan.
        """
        self.plain.persist(StorageLevel.MEMORY_AND_DISK)
        self.split.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.plain.unpersist()
        self.split.unpersist()

    def rows(self) -> DataFrame:
        cols = JOURNEY_COLUMNS + ["session_count"]
        return self.plain.select(*cols).unionByName(self.split.select(*cols))

    def sizes(self) -> DataFrame:
        """``(conversion_id, session_count)``, one row per journey, no extra shuffle."""
        plain = self.plain.where(F.col("_rank") == 1).select(
            "conversion_id", F.col("_count").alias("session_count")
        )
        return plain.unionByName(self.split_sizes)


_GROUP = ["user_id", "_salt", "conversion_id"]


def _indicator(c: str) -> Column:
    return F.when(F.col(c) == 1, F.lit(1)).otherwise(F.lit(0)).cast("long")


def _desc_order() -> list[Column]:
    # The window runs the journey order backwards, so that rank 1 is the closing row.
    return [F.desc_nulls_last(c) for c in JOURNEY_ORDER]


def _local_window(df: DataFrame) -> DataFrame:
    """Per-group rank, size and engagement counts, in one sorted pass."""
    w = Window.partitionBy(*_GROUP).orderBy(*_desc_order())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flagged = df.withColumns(
        {"_h1": _indicator("holder_engagement"), "_c1": _indicator("closer_engagement")}
    )
    return flagged.withColumns(
        {
            "_rank": F.row_number().over(w),
            "_count": F.count(F.lit(1)).over(whole),
            "_nh": F.sum("_h1").over(whole),
            "_nc": F.sum("_c1").over(whole),
        }
    )


@dataclass(frozen=True)
class Crowds:
    """How many sessions there are, and which groups of visitors hold more than one task should.

    Visitors are grouped by a hash of their id, so that finding the crowds needs one short
    table of counts whatever the number of visitors. Few groups are crowded (at most one
    for every ``session_rows_per_task`` sessions); all visitors in them are treated alike.
    """

    rows: int
    groups: tuple[int, ...]

    def hold(self, user_id: str) -> Column:
        return _visitor_group(user_id).isin(*self.groups)


_VISITOR_BITS = 1 << 27


def _visitor_group(user_id: str) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(1 << 16)).cast("int")


def crowds(sessions: DataFrame, policy: SkewPolicy = DEFAULT_SKEW) -> Crowds:
    """Count the sessions in every group of visitors."""
    counts = sessions.groupBy(_visitor_group("user_id").alias("g")).count()
    crowded = F.col("count") > policy.session_rows_per_task
    found = counts.agg(F.sum("count").alias("rows"), F.collect_list(F.when(crowded, F.col("g"))).alias("groups")).first()
    return Crowds(found["rows"] or 0, tuple(found["groups"]))


def dealt(rows: DataFrame, n_rows: int, keys: list[str], policy: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """``rows`` shuffled by ``keys``, in as many tasks as keep each one short.

    Spark sizes tasks by their compressed bytes, which say little about the memory that sorting takes.
    """
    tasks = -(-n_rows // policy.shuffled_rows_per_task)
    return rows.repartition(tasks, *keys) if tasks > 32 else rows.repartition(*keys)


def sessions_of(sessions: DataFrame, visitors: DataFrame) -> DataFrame:
    """Sessions of ``visitors`` (``user_id``) and of a few others, found without shuffling any.

    Each visitor sets one bit among ``_VISITOR_BITS``. All bits together are broadcast: 16 MB,
    however many visitors there are. Others stay only where their bit is set too.
    """
    bit = F.pmod(F.xxhash64("user_id"), F.lit(_VISITOR_BITS))
    set_bits = (
        visitors.where(F.col("user_id").isNotNull())
        .select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_place"))
        .repartition("_bucket")  # so that numbers are shuffled, not bitmaps
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_place").alias("_bits"))
    )
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0
    return sessions.join(F.broadcast(set_bits), (F.bitmap_bucket_number(bit) == F.col("_bucket")) & is_set, "left_semi")


def sessions_before(
    sessions: DataFrame, latest: DataFrame, visitors: int, policy: SkewPolicy = DEFAULT_SKEW, timed: bool = True, crowded: Crowds | None = None
) -> DataFrame:
    """Sessions without those that surely pair with nothing, dropped before any shuffle.

    ``latest`` (``user_id``, ``_latest``) has one row per converting visitor and at most
    ``visitors`` rows. A short table is broadcast, and only sessions of its visitors stay, up to
    that time if ``timed``. Beyond that only crowds are judged so; of the rest, nearly all
    sessions of other visitors go (see ``sessions_of``), and the join drops what is left of them.
    """
    if visitors > policy.broadcast_rows:
        crowded = crowded or crowds(sessions, policy)
        sessions = sessions_of(sessions, latest)
        if not crowded.groups:
            return sessions
        latest = latest.where(crowded.hold("user_id"))
    latest = F.broadcast(latest.withColumnRenamed("user_id", "_visitor"))
    same = F.col("user_id") == F.col("_visitor")
    in_time = event_time("event_date", "event_time") <= F.col("_latest") if timed else F.col("_latest").isNotNull()
    if visitors <= policy.broadcast_rows:
        return sessions.join(latest, same & in_time, "left_semi")
    return sessions.join(latest, same, "left").where(~crowded.hold("user_id") | in_time).select(*sessions.columns)


def latest_conversions(conversions: DataFrame) -> DataFrame:
    """``(user_id, _latest)``: the latest time among each visitor's prepared conversions."""
    return conversions.groupBy("user_id").agg(F.max("_conv_ts").alias("_latest"))


def journey_parts(
    sessions: DataFrame,
    conversions: DataFrame,
    start_date=None,
    end_date=None,
    policy: SkewPolicy = DEFAULT_SKEW,
) -> JourneyParts:
    """Build journeys of any length for conversions dated within ``[start_date, end_date]``.

    Bounds are ISO date strings, ``None`` or ``''`` (no bound). Sessions are
    never date-filtered: a kept conversion keeps all its earlier sessions.
    Jobs that leave long journeys out use ``sizing.limited_parts``, which never
    builds them.
    """
    conv = prepare_conversions(conversions, start_date, end_date)
    spark = conversions.sparkSession

    # One small job finds both key lists: hot visitors, and conversion ids
    # shared by several visitors. Up to ``broadcast_rows`` of each travel as
    # small local tables; beyond that they stay distributed.
    cap = policy.broadcast_rows + 1
    hot_df = hot_visitors(conversions, sessions, policy)
    shared_df = (
        conv.groupBy("conversion_id")
        .agg((F.min("user_id") != F.max("user_id")).alias("_shared"))
        .where("_shared")
        .select("conversion_id")
    )
    found = (
        hot_df.select(F.lit("hot").alias("_k"), F.col("user_id").alias("_id"), "_n_salt")
        .limit(cap)
        .unionByName(
            shared_df.select(
                F.lit("shared").alias("_k"),
                F.col("conversion_id").alias("_id"),
                F.lit(None).cast("int").alias("_n_salt"),
            ).limit(cap)
        )
        .unionByName(
            conversions.select(F.lit("rows").alias("_k")).groupBy("_k").count().select("_k", F.col("count").cast("string").alias("_id"), F.lit(None).cast("int").alias("_n_salt"))
        )
        .collect()
    )
    hot_rows = [(r["_id"], r["_n_salt"]) for r in found if r["_k"] == "hot"]
    shared_rows = [(r["_id"],) for r in found if r["_k"] == "shared"]
    n_rows = sum(int(r["_id"]) for r in found if r["_k"] == "rows")

    sess = prepare_sessions(sessions, strip_text=False, valid_only=False)
    crowded = crowds(sess, policy)
    sess = sessions_before(sess, latest_conversions(conv), n_rows, policy, timed=False, crowded=crowded)

    def small_or_distributed(rows, schema, distributed):
        if len(rows) > policy.broadcast_rows:
            return distributed
        return F.broadcast(spark.createDataFrame(rows, schema)) if rows else None

    hot = small_or_distributed(hot_rows, "user_id string, _n_salt int", hot_df)
    shared = small_or_distributed(shared_rows, "conversion_id string", shared_df)

    if hot is not None:
        sess = sess.join(hot, "user_id", "left").withColumn(
            "_salt",
            F.when(F.col("_n_salt").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*sess.columns), F.col("_n_salt")).cast("int")
            ),
        ).drop("_n_salt")
        conv = conv.join(hot, "user_id", "left").withColumns(
            {
                "_salt": F.explode(
                    F.sequence(F.lit(0), F.coalesce(F.col("_n_salt"), F.lit(1)) - 1)
                ),
                "_split": F.col("_n_salt").isNotNull(),
            }
        ).drop("_n_salt")
        keys = ["user_id", "_salt"]
    else:
        conv = conv.withColumns({"_salt": F.lit(0), "_split": F.lit(False)})
        keys = ["user_id"]
    if shared is not None:
        conv = conv.join(shared.withColumn("_shared", F.lit(True)), "conversion_id", "left")
        conv = conv.withColumn("_split", F.col("_split") | F.col("_shared").isNotNull()).drop(
            "_shared"
        )
    return paired_parts(conv, dealt(sess, crowded.rows, keys, policy), keys, any_split=hot is not None or shared is not None)


def paired_parts(conv: DataFrame, sess: DataFrame, keys: list[str], any_split: bool = True) -> JourneyParts:
    """Journeys of conversions that know their ``_salt`` and whether they are ``_split``.

    ``sess`` comes shuffled by ``keys`` (see ``dealt``).
    """
    # The sessions (the inputs) are shuffled, not the journey rows: whichever join
    # Spark picks keeps this partitioning, and the per-journey windows reuse it.
    # Times are parsed and text stripped after the shuffle, spread over its
    # partitions.
    sess = journey_session_columns(sess)

    # A conversion is split when its rows span several (visitor, salt) groups.
    if any_split:
        conv_plain = conv.where(~F.col("_split")).drop("_split")
        conv_split = conv.where(F.col("_split")).drop("_split")
    else:
        conv_plain, conv_split = conv.drop("_split"), conv.drop("_split").limit(0)

    def pair(c: DataFrame) -> DataFrame:
        joined = c.join(sess, keys).where(pairs_in_time())
        return checked_flags(joined)

    plain = _local_window(pair(conv_plain)).withColumns(
        {"conversion": (F.col("_rank") == 1).cast("int"), "session_count": F.col("_count")}
    )

    split_pairs = _local_window(pair(conv_split))
    tops = (
        split_pairs.groupBy("conversion_id")
        .agg(
            F.max(F.struct(*JOURNEY_ORDER, "user_id", "_salt")).alias("_win"),
            F.count(F.lit(1)).alias("session_count"),
        )
    )
    # one row per split conversion; AQE broadcasts it when it turns out small
    split = split_pairs.join(tops, "conversion_id").withColumn(
        "conversion",
        (
            (F.col("_rank") == 1)
            & (F.col("user_id") == F.col("_win.user_id"))
            & (F.col("_salt") == F.col("_win._salt"))
        ).cast("int"),
    ).drop("_win")
    return JourneyParts(plain=plain, split=split, split_sizes=tops.drop("_win"))


def checked_flags(df: DataFrame) -> DataFrame:
    """Fail the job when any journey row has a null engagement flag.

    The check is a filter, so it runs whichever columns are read later. Its
    message names the conversion, which keeps it above the journey join:
    sessions outside every journey may lack flags.
    """
    missing = F.greatest(*(F.col(c).isNull() for c in FLAG_COLUMNS))
    message = F.concat(F.lit("null engagement flag in the journey of "), F.coalesce("conversion_id", F.lit("null")))
    checked = df.where(F.when(missing, F.raise_error(message).cast("boolean")).otherwise(True))
    return checked.withColumns({c: F.col(c).cast("int") for c in FLAG_COLUMNS})


def build_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    start_date: str | _dt.date | None = None,
    end_date: str | _dt.date | None = None,
    policy: SkewPolicy = DEFAULT_SKEW,
) -> DataFrame:
    """The nine journey columns, one row per (conversion row, earlier session row)."""
    parts = journey_parts(sessions, conversions, start_date, end_date, policy)
    return checked_flags(parts.rows().select(*JOURNEY_COLUMNS))


def order_journeys(journeys: DataFrame) -> DataFrame:
    """Journey rows sorted by conversion, then in journey order (a global sort)."""
    return journeys.orderBy("conversion_id", *JOURNEY_ORDER)
