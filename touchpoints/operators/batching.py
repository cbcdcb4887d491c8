"""Packing whole journeys into size-limited request batches.

A scoring request may hold at most ``max_sessions`` journey rows and
``max_conversions`` conversions, and a journey is never split. Journeys over
``max_sessions`` rows are left out whole. The rest are packed next-fit in
decreasing size: a journey joins the open batch unless that would pass a
limit, otherwise a new batch opens. Batches are numbered 1, 2, ... in opening
order; which equal-size journeys share a batch is left open.

Next-fit looks serial, but sizes are integers from 1 to ``max_sessions``, so
the size histogram alone fixes the layout:

1. Aggregate the histogram (at most ``max_sessions`` rows) and walk it on the
   driver from the largest size down. For each size ``s`` with ``n`` journeys
   record the open batch ``b``, how many still ``fit`` into it, and how many go
   into each fresh batch (``per``).
2. Give every journey a distinct rank ``i`` within its size. To keep any one
   task small, journeys of one size are hashed into ``groups`` (sized from the
   histogram), ranked within their group, and offset by the counts of the
   groups before them.
3. Broadcast the per-size layout (bounded by ``max_sessions`` rows):
   ``batch_id = b`` if ``i < fit`` else ``b + 1 + (i - fit) div per``.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_SESSIONS = 200
DEFAULT_MAX_CONVERSIONS = 100

log = logging.getLogger("touchpoints")


@dataclass(frozen=True)
class SizeLayout:
    """Where the journeys of one size go."""

    size: int
    count: int
    batch: int
    fit: int
    per: int


def plan_layout(histogram: dict[int, int], max_sessions: int, max_conversions: int) -> list[SizeLayout]:
    """Next-fit decreasing over a size histogram ``{size: journeys}``."""
    if max_sessions < 1 or max_conversions < 1:
        raise ValueError("batch limits must be positive")
    b, used, held = 1, 0, 0
    out = []
    for s in sorted(histogram, reverse=True):
        n = histogram[s]
        if not 1 <= s <= max_sessions:
            raise ValueError(f"journey size {s} outside 1..{max_sessions}")
        fit = min(n, (max_sessions - used) // s, max_conversions - held)
        per = min(max_sessions // s, max_conversions)
        out.append(SizeLayout(s, n, b, fit, per))
        rest = n - fit
        if rest == 0:
            used, held = used + fit * s, held + fit
        else:
            b += math.ceil(rest / per)
            held = (rest - 1) % per + 1
            used = held * s
    return out


def batch_count(layout: list[SizeLayout]) -> int:
    """Number of batches the layout opens."""
    if not layout:
        return 0
    last = layout[-1]
    rest = last.count - last.fit
    return last.batch + (math.ceil(rest / last.per) if rest > 0 else 0)


def assign_batches(
    sizes: DataFrame,
    max_sessions: int = DEFAULT_MAX_SESSIONS,
    max_conversions: int = DEFAULT_MAX_CONVERSIONS,
    rows_per_group: int = 1_000_000,
    broadcast_rows: int = 500_000,
) -> DataFrame:
    """``(conversion_id, session_count, batch_id)`` for every journey that fits.

    ``sizes`` holds one row per journey: ``conversion_id`` and
    ``session_count``. It is read three times (histogram, group counts,
    ranks), so pass a checkpointed or stored frame.
    """
    spark = sizes.sparkSession
    eligible = sizes.where(F.col("session_count") <= max_sessions).select(
        "conversion_id", F.col("session_count").cast("int").alias("session_count")
    )
    # sizes above the limit share one bucket: the histogram has at most limit + 1 rows
    bucket = F.least(F.col("session_count"), F.lit(max_sessions + 1)).alias("_s")
    counts_by_size = {
        int(r["_s"]): int(r["n"])
        for r in sizes.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    excluded = counts_by_size.pop(max_sessions + 1, 0)
    hist = counts_by_size
    layout = plan_layout(hist, max_sessions, max_conversions)
    log.info(
        "packing %d journeys into %d batches; %d journeys over %d sessions left out",
        sum(hist.values()),
        batch_count(layout),
        excluded,
        max_sessions,
    )
    if not layout:
        return spark.createDataFrame([], "conversion_id string, session_count int, batch_id int")
    groups = max(1, math.ceil(max(hist.values()) / rows_per_group))
    plan = spark.createDataFrame(
        [(x.size, x.batch, x.fit, x.per) for x in layout],
        "session_count int, _b int, _fit long, _per long",
    )

    keyed = eligible.withColumn("_g", F.pmod(F.xxhash64("conversion_id"), F.lit(groups)))
    counts = keyed.groupBy("session_count", "_g").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("session_count").orderBy("_g").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "session_count", "_g", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    if len(layout) * groups <= broadcast_rows:
        offsets = F.broadcast(offsets)
    local = Window.partitionBy("session_count", "_g").orderBy("conversion_id")
    ranked = keyed.withColumn("_local", F.row_number().over(local) - 1)
    placed = ranked.join(offsets, ["session_count", "_g"]).join(F.broadcast(plan), "session_count")
    i = F.col("_off") + F.col("_local")
    batch = F.when(i < F.col("_fit"), F.col("_b")).otherwise(
        F.col("_b") + 1 + F.expr("(_off + _local - _fit) div _per")
    )
    return placed.select("conversion_id", "session_count", batch.cast("int").alias("batch_id"))


def batch_stats(assignment: DataFrame) -> DataFrame:
    """``(batch_id, conversions, sessions)`` per batch, sorted by batch."""
    return (
        assignment.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("conversions"),
            F.sum("session_count").cast("int").alias("sessions"),
        )
        .orderBy("batch_id")
    )
