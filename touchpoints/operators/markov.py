"""Channel credit by removal: how much conversion would drop without a channel.

Visitors' channel sequences, those that end in a conversion and those that never
do, are read as one Markov chain. A channel's removal effect is the share of
conversions that is lost when every step into it leads nowhere.

The chain needs only how often one channel follows another. A journey is the
beginning of its visitor's time line, so every session counts once for each later
conversion and no journey is built: later conversions are counted per visitor
and hour, which also spreads one visitor's sessions over the tasks. Only conversion
ids that several visitors share have journeys of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.operators import journeys as J

_ORDER = [c for c in J.JOURNEY_ORDER if c != "revenue"]


def _hour(ts: str) -> Column:
    """Hours since 1970 of a zone-less time, read field by field."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def _time_lines(sessions: DataFrame, conv: DataFrame) -> DataFrame:
    """Steps along all visitors' time lines; ids that several visitors share (``_shared``) only mark them as converting."""
    own = conv.where("not _shared")
    none = F.lit(None)
    zero = {"ids": F.lit(0), "rows": F.lit(0), "touch": none.cast("struct<label: string>"), "_known": none.cast("timestamp_ntz")}
    touches = sessions.select("user_id", F.col("_session_ts").alias("_ts"), *_ORDER).withColumns({**zero, "touch": F.struct(F.col("channel_label").alias("label"))})
    blank = [none.cast(touches.schema[c].dataType).alias(c) for c in _ORDER]

    def marks(df: DataFrame, **values) -> DataFrame:
        return df.select("user_id", F.col("_conv_ts").alias("_ts"), *blank).withColumns({**zero, **values})

    last = own.groupBy("user_id", "conversion_id").agg(F.max("_conv_ts").alias("_conv_ts"))
    line = touches.unionByName(marks(last, ids=F.lit(1))).unionByName(marks(own, rows=F.lit(1)))
    line = line.unionByName(marks(conv, _known=F.col("_ts"))).withColumn("_hour", _hour("_ts"))

    from_now = Window.partitionBy("user_id", "_hour").orderBy(F.desc("_ts")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("user_id", "_hour").orderBy(*(F.asc_nulls_first(c) for c in _ORDER))
    within = line.withColumns({"ids": F.sum("ids").over(from_now), "rows": F.sum("rows").over(from_now)}).where("touch is not null")
    within = within.withColumn("previous", F.lag("touch").over(in_order))

    seen = F.col("touch").isNotNull()
    hours = line.groupBy("user_id", "_hour").agg(
        F.sum("ids").alias("ids"), F.sum("rows").alias("rows"), F.max("_known").alias("known"), F.min(F.when(seen, F.col("_ts"))).alias("first"),
        F.max(F.when(seen, F.struct(*_ORDER, "touch")))["touch"].alias("last_touch"),
    )
    visitor = Window.partitionBy("user_id")
    later = visitor.orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = visitor.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    around = hours.select(
        "user_id", "_hour", F.coalesce(F.sum("ids").over(later), F.lit(0)).alias("ids_later"), F.coalesce(F.sum("rows").over(later), F.lit(0)).alias("rows_later"),
        F.last("last_touch", ignorenulls=True).over(earlier).alias("touch_before"),
        F.coalesce(F.max("known").over(visitor) >= F.min("first").over(visitor), F.lit(False)).alias("converts"),
    )
    counted = within.join(around, ["user_id", "_hour"]).select(
        "converts", F.coalesce("previous", "touch_before").alias("previous"), "touch", *J.FLAG_COLUMNS,
        # a visitor without any journey has one path of all sessions
        F.when(F.col("converts"), F.col("ids") + F.col("ids_later")).otherwise(1).alias("paths"),
        F.when(F.col("converts"), F.col("rows") + F.col("rows_later")).otherwise(1).alias("visits"),
    )
    missing = F.greatest(*(F.col(c).isNull() for c in J.FLAG_COLUMNS)) & F.col("converts") & (F.col("visits") > 0)
    counted = counted.where(F.when(missing, F.raise_error(F.lit("null engagement flag in a journey")).cast("boolean")).otherwise(True))
    steps = F.array(
        F.struct("previous", F.col("paths").alias("n")),
        F.struct(F.col("touch").alias("previous"), (F.col("visits") - F.col("paths")).alias("n")),  # repeated conversion rows repeat sessions
    )
    found = counted.select("converts", F.col("touch.label").alias("label"), F.explode(steps).alias("step")).where("step.n > 0")
    return found.groupBy("converts", "step.previous", "label").agg(F.sum("step.n").alias("n"))


def channel_steps(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """How often each channel follows another: ``converts``, ``previous``, ``label``, ``n``.

    ``previous`` is null at the start of a path, else it holds the label, which may be null
    itself. ``converts`` tells paths that end in a conversion from those of visitors
    without any journey.
    """
    conv = J.prepare_conversions(conversions)
    shared = conv.groupBy("conversion_id").agg((F.min("user_id") != F.max("user_id")).alias("_shared"))
    conv = conv.join(shared, "conversion_id")
    steps = _time_lines(J.prepare_sessions(sessions), conv)

    ids = conv.where("_shared").select("conversion_id").distinct()
    whole = conversions.withColumn("conversion_id", J.strip_ws("conv_id")).join(ids, "conversion_id", "left_semi").drop("conversion_id")
    in_order = Window.partitionBy("conversion_id").orderBy(*(F.asc_nulls_first(c) for c in J.JOURNEY_ORDER))
    touch = F.struct(F.col("channel_label").alias("label"))
    rows = J.build_journeys(sessions, whole).withColumn("previous", F.lag(touch).over(in_order))
    own = rows.groupBy(F.lit(True).alias("converts"), "previous", F.col("channel_label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return steps.unionByName(own).groupBy("converts", "previous", "label").agg(F.sum("n").alias("n"))


def removal_effects(steps: list[tuple]) -> list[tuple[str | None, float, float]]:
    """``(label, removal effect, credit)`` per channel from rows of ``channel_steps``; none without a journey."""
    labels = sorted({s[2] for s in steps}, key=lambda x: (x is not None, x or ""))
    at = {label: i for i, label in enumerate(labels)}
    start, moves, wins = np.zeros(len(labels)), np.zeros((len(labels), len(labels))), np.zeros(len(labels))
    journeys = 0
    for converts, previous, label, n in steps:
        wins[at[label]] += n if converts else 0  # visits less steps onwards are the ends
        if previous is None:
            start[at[label]] += n
            journeys += n if converts else 0
        else:
            moves[at[previous[0]], at[label]] += n
            wins[at[previous[0]]] -= n if converts else 0
    if not journeys:
        return []
    visits = start + moves.sum(0)  # every visit is followed by a step or an end
    moves, wins, start = moves / visits[:, None], wins / visits, start / start.sum()

    def reached(kept: np.ndarray) -> float:
        inner = moves[np.ix_(kept, kept)]
        return float(start[kept] @ np.linalg.solve(np.eye(len(kept)) - inner, wins[kept])) if len(kept) else 0.0

    every = np.arange(len(labels))
    total = reached(every)
    effects = [min(1.0, max(0.0, 1 - reached(np.delete(every, i)) / total)) for i in every]
    return [(label, e, e / sum(effects) * journeys) for label, e in zip(labels, effects, strict=True)]


def markov_credit(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """``(channel_label, removal_effect, credit)``; the credit adds up to the number of journeys.

    The table of steps has at most two rows for each pair of channels, so it is solved in one place.
    """
    steps = channel_steps(sessions, conversions).collect()
    return sessions.sparkSession.createDataFrame(removal_effects([tuple(s) for s in steps]), "channel_label string, removal_effect double, credit double")
