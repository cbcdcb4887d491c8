"""Native initializer-holder-closer (IHC) credit.

This rule is the library's own, not the external scoring service's. Each of
three roles gets an equal share of a conversion's credit:

* initializer: the journey's first session;
* holder: split evenly over sessions with ``holder_engagement = 1``; with none,
  the other two roles get half each;
* closer: split evenly over sessions with ``closer_engagement = 1``; with none,
  it goes to the session flagged ``conversion = 1``.

Rows are in journey order (``journeys.JOURNEY_ORDER``). With ``nh``/``nc`` holder/closer
rows, ``H = max(nh, 1)``, ``C = max(nc, 1)``::

    num = first*H*C + holder*C + closes*H
    den = (3 if nh > 0 else 2) * H * C
    cum = running sum of num in journey order
    ihc = (floor(10000*cum/den) - floor(10000*(cum-num)/den)) / 10000

Integer arithmetic makes the weights exact: four decimals, never negative,
summing to exactly 1 per conversion.

Plain journeys are scored in place, on the window the journey build already
sorted, so credit costs no shuffle. Split journeys (hot visitors) are
regrouped by conversion id; large ones are scored with a distributed prefix
sum so no journey, however long, lands whole in one task.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.operators import sizing as S
from touchpoints.operators.journeys import JOURNEY_ORDER, JourneyParts, _desc_order, _GROUP, _indicator, journey_parts

ATTRIBUTION_COLUMNS = ["conv_id", "session_id", "ihc"]
DEFAULT_MAX_SESSIONS = 200


def _weights(df: DataFrame, w_desc: Window, first: Column) -> DataFrame:
    """Add ``ihc`` given ``_nh``, ``_nc``, ``_h1``, ``_c1``, ``conversion`` and ``first``."""
    H = F.greatest(F.col("_nh"), F.lit(1)).cast("long")
    C = F.greatest(F.col("_nc"), F.lit(1)).cast("long")
    closes = F.when(F.col("_nc") > 0, F.col("_c1")).otherwise(F.col("conversion").cast("long"))
    den = F.when(F.col("_nh") > 0, F.lit(3)).otherwise(F.lit(2)).cast("long") * H * C
    upto = w_desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the three role terms of num, kept for role reports
    roles = {
        "_init": first.cast("long") * H * C,
        "_hold": F.col("_h1") * C,
        "_close": closes * H,
    }
    # running sum in descending order = the num of this row and all later rows;
    # the running sum in journey order is then den - suffix + num
    return (
        df.withColumns({**roles, "_den": den})
        .withColumn("_num", F.col("_init") + F.col("_hold") + F.col("_close"))
        .withColumn("_suffix", F.sum("_num").over(upto))
        .withColumns(
            {
                "_cum": F.col("_den") - F.col("_suffix") + F.col("_num"),
                "ihc": F.expr(
                    "((10000 * (_den - _suffix + _num)) div _den"
                    " - (10000 * (_den - _suffix)) div _den) / 10000D"
                ),
            }
        )
    )


def _plain_credit(plain: DataFrame, max_sessions: int | None) -> DataFrame:
    if max_sessions is not None:
        plain = plain.where(F.col("_count") <= max_sessions)
    w = Window.partitionBy(*_GROUP).orderBy(*_desc_order())
    return _weights(plain, w, F.col("_rank") == F.col("_count"))


def score_rows(rows: DataFrame, max_sessions: int | None = DEFAULT_MAX_SESSIONS) -> DataFrame:
    """Native credit for any journey rows, regrouped by ``conversion_id``.

    Needs ``conversion_id``, the columns of the journey order and
    ``conversion``; adds ``ihc``.
    """
    if "session_count" not in rows.columns:
        rows = rows.withColumn(
            "session_count", F.count(F.lit(1)).over(Window.partitionBy("conversion_id"))
        )
    if "_h1" not in rows.columns:
        rows = rows.withColumn("_h1", _indicator("holder_engagement")).withColumn(
            "_c1", _indicator("closer_engagement")
        )
    return _split_credit(rows, max_sessions)


def _split_credit(split: DataFrame, max_sessions: int | None) -> DataFrame:
    if max_sessions is not None:
        split = split.where(F.col("session_count") <= max_sessions)
    w = Window.partitionBy("conversion_id").orderBy(*_desc_order(), F.desc("conversion"))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = split.withColumns(
        {
            "_nh": F.sum("_h1").over(whole),
            "_nc": F.sum("_c1").over(whole),
            "_pos": F.row_number().over(w),
        }
    )
    return _weights(df, w, F.col("_pos") == F.col("session_count"))


def _ntz_seconds(c: str) -> Column:
    """Seconds since 1970 of a zone-less timestamp, read field by field.

    No session time zone takes part, so daylight-saving gaps cannot reorder
    two times.
    """
    ts = F.col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _long_split_credit(split: DataFrame, quantiles: int, accuracy: int) -> DataFrame:
    """Native credit for long split journeys without gathering one into a task.

    The running sum is cut into up to ``quantiles`` time buckets per journey at
    approximate quantiles of the session time, so buckets hold similar numbers
    of rows. Rows of one second share a bucket, so bucket order agrees with the
    journey order. Each row's sum is its bucket's offset (the totals of the
    buckets before it) plus the running sum inside its bucket.
    """
    split = split.drop("_nh", "_nc", "_rank", "_count", "_pos").withColumn("_at", _ntz_seconds("_session_ts"))
    per = split.groupBy("conversion_id").agg(
        F.sum("_h1").alias("_nh"),
        F.sum("_c1").alias("_nc"),
        F.min(F.struct(*JOURNEY_ORDER, "conversion")).alias("_first"),
        F.percentile_approx("_at", [i / quantiles for i in range(1, quantiles)], accuracy).alias("_bounds"),
    )
    # the bounds in short pieces: a row looks for its piece first, then within it
    piece = math.isqrt(quantiles)
    starts = F.sequence(F.lit(1), F.size("_bounds"), F.lit(piece))
    per = per.withColumn("_pieces", F.transform(starts, lambda i: F.slice("_bounds", i, piece))).drop("_bounds")
    per = per.withColumn("_ends", F.transform("_pieces", lambda x: F.element_at(x, -1)))
    passed = F.size(F.filter("_ends", lambda b: b < F.col("_at")))
    within = F.filter(F.get("_pieces", passed), lambda b: b < F.col("_at"))
    # only long journeys get here, so ``per`` is short; a shuffle by journey would gather each in one task
    rows = split.join(F.broadcast(per), "conversion_id").withColumn(
        "_bucket", passed * piece + F.when(passed < F.size("_ends"), F.size(within)).otherwise(0)
    ).drop("_pieces", "_ends")
    is_first = F.struct(*JOURNEY_ORDER, "conversion").eqNullSafe(F.col("_first"))
    H = F.greatest(F.col("_nh"), F.lit(1)).cast("long")
    C = F.greatest(F.col("_nc"), F.lit(1)).cast("long")
    closes = F.when(F.col("_nc") > 0, F.col("_c1")).otherwise(F.col("conversion").cast("long"))
    asc = [F.asc_nulls_first(c) for c in (*JOURNEY_ORDER, "conversion")]
    in_bucket = Window.partitionBy("conversion_id", "_bucket").orderBy(*asc)
    # the first key lies in one bucket; among identical copies only the first counts
    rows = rows.withColumn(
        "_is_first", (is_first & (F.row_number().over(in_bucket) == 1)).cast("long")
    )
    rows = rows.withColumns(
        {
            "_init": F.col("_is_first") * H * C,
            "_hold": F.col("_h1") * C,
            "_close": closes * H,
            "_den": F.when(F.col("_nh") > 0, F.lit(3)).otherwise(F.lit(2)).cast("long") * H * C,
        }
    ).withColumn("_num", F.col("_init") + F.col("_hold") + F.col("_close"))
    totals = rows.groupBy("conversion_id", "_bucket").agg(F.sum("_num").alias("_total"))
    before = Window.partitionBy("conversion_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "conversion_id", "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = (
        rows.withColumn("_run", F.sum("_num").over(upto))
        .join(offsets, ["conversion_id", "_bucket"])
        .withColumn("_cum", F.col("_offset") + F.col("_run"))
    )
    return scored.withColumn(
        "ihc", F.expr("((10000 * _cum) div _den - (10000 * (_cum - _num)) div _den) / 10000D")
    )


def _scored_frames(
    parts: JourneyParts, max_sessions: int | None, window_rows: int, quantiles: int
) -> list[DataFrame]:
    """Scored journey rows of every kind of journey, all columns kept."""
    frames = [_plain_credit(parts.plain, max_sessions)]
    split = parts.split
    if max_sessions is not None:
        split = split.where(F.col("session_count") <= max_sessions)
    frames.append(_split_credit(split.where(F.col("session_count") <= window_rows), None))
    if max_sessions is None or max_sessions > window_rows:
        long = split.where(F.col("session_count") > window_rows)
        frames.append(_long_split_credit(long, quantiles, 10_000))
    return frames


def native_credit(
    parts: JourneyParts,
    max_sessions: int | None = DEFAULT_MAX_SESSIONS,
    window_rows: int = 100_000,
    quantiles: int = 1024,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(conv_id, session_id, ihc)``, one row per journey row of a scored journey.

    Journeys with more than ``max_sessions`` rows are left out whole; ``None``
    scores every journey. Split journeys of more than ``window_rows`` rows are
    scored with time-bucketed running sums instead of one window. ``keep``
    names further journey columns to carry along (e.g. ``_conv_ts``).
    """
    out = [F.col("conversion_id").alias("conv_id"), "session_id", "ihc", *keep]
    frames = [f.select(*out) for f in _scored_frames(parts, max_sessions, window_rows, quantiles)]
    credit = frames[0]
    for f in frames[1:]:
        credit = credit.unionByName(f)
    return credit


def scored_parts(sessions: DataFrame, conversions: DataFrame, max_sessions: int | None = DEFAULT_MAX_SESSIONS) -> JourneyParts:
    """The journeys that get native credit: those of at most ``max_sessions`` rows, or all."""
    if max_sessions is None:
        parts = journey_parts(sessions, conversions)
        return replace(parts, split=S.written(parts.split, "split-journeys"))  # scoring reads these rows several times
    return S.limited_parts(sessions, S.written(S.sized_conversions(sessions, conversions)), max_sessions)


def scored_credit(sessions: DataFrame, conversions: DataFrame, max_sessions: int | None = DEFAULT_MAX_SESSIONS) -> DataFrame:
    """Native credit straight from raw sessions and conversions."""
    return native_credit(scored_parts(sessions, conversions, max_sessions), max_sessions)


def role_shares(
    parts: JourneyParts,
    max_sessions: int | None = DEFAULT_MAX_SESSIONS,
    window_rows: int = 100_000,
    quantiles: int = 1024,
) -> DataFrame:
    """Each scored journey row's share of its conversion per role, unrounded.

    ``(conv_id, session_id, channel_label, initializer, holder, closer)``; the
    three shares of a conversion's rows add up to 1, and a row's three shares
    add up to its weight before the four-decimal rounding of ``ihc``.
    """
    out = [
        F.col("conversion_id").alias("conv_id"),
        "session_id",
        "channel_label",
        (F.col("_init") / F.col("_den")).alias("initializer"),
        (F.col("_hold") / F.col("_den")).alias("holder"),
        (F.col("_close") / F.col("_den")).alias("closer"),
    ]
    frames = [f.select(*out) for f in _scored_frames(parts, max_sessions, window_rows, quantiles)]
    shares = frames[0]
    for f in frames[1:]:
        shares = shares.unionByName(f)
    return shares
