"""Packing texts into training sequences of fixed capacity, as few as possible.

The histogram of lengths, which has at most `capacity` rows, decides the
layout on Spark's driver: a configuration linear program (how often to use each
combination of lengths) is solved by multiplicative weights, where a knapsack
over the current weights prices the next combinations. The solution is rounded
down to whole sequences, and what is left goes to the fullest sequence that
has room. Spark then ranks the items of each length and gives each its place.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpoints.llm.encoding import encoder

#: Items of one length that one task ranks at most.
RANKED_TOGETHER = 200_000

#: How often a combination of lengths is used: [copies, {length: times}].
Layout = list[tuple[int, dict[int, int]]]


def _best_fills(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the greatest value that fits each room, and the item to take there (-1: none)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fits[room]:
            worth = best[room - lengths[:n]] + values[:n]
            if worth[at := int(np.argmax(worth))] > best[room]:
                best[room], choice[room] = worth[at], at
    return best, choice


def _fill(lengths: np.ndarray, choice: np.ndarray, room: int) -> Counter:
    """The items behind the greatest value for a room: how often each is taken."""
    fill = Counter()
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            fill[int(choice[room])] += 1
            room -= int(lengths[choice[room]])
    return fill


def fractional_layout(counts: dict[int, int], capacity: int, rate: float = 0.1, near: float = 0.03) -> list[tuple[float, dict[int, int]]]:
    """Approximate solution of the configuration program: fractions of combinations that cover every length.

    A length starts with a weight a little above its share of the capacity if it is
    long, so that short items are left to fill gaps. One knapsack a round prices, for
    each open length, the best combination that holds it. Those within `near` of the
    best are used as often as their scarcest length allows, and the weights fall by the
    share that the round has covered. Every round closes a length at least, so
    there are at most as many rounds as lengths.
    """
    lengths = np.array(sorted(counts))
    needed = np.array([counts[x] for x in lengths.tolist()], float)
    weights, left = (lengths / capacity) ** 1.2, needed.copy()
    used: dict[tuple, float] = defaultdict(float)
    while len(open_ := np.flatnonzero(left)):
        sizes, before = lengths[open_], left.copy()
        best, choice = _best_fills(sizes, weights[open_], capacity)
        worth = weights[open_] + best[capacity - sizes]
        for at in np.argsort(-worth, kind="stable").tolist():
            if worth[at] < (1 - near) * worth.max():
                break
            fill = _fill(sizes, choice, capacity - int(sizes[at]))
            fill[at] += 1
            held, times = open_[list(fill)], np.array(list(fill.values()))
            step = left[held] / times
            if step.min() > 0:
                left[held] -= step.min() * times
                left[held[np.argmin(step)]] = 0
                used[tuple(sorted(zip(lengths[held].tolist(), times.tolist(), strict=True)))] += float(step.min())
        left[left <= 1e-12 * needed] = 0
        weights *= np.exp(-rate * (before - left) / needed)
    return [(x, dict(fill)) for fill, x in used.items()]


def layout(counts: dict[int, int], capacity: int) -> Layout:
    """Whole sequences that hold `counts[length]` items of each length exactly."""
    left = Counter({k: v for k, v in counts.items() if v})
    bins: dict[int, list[list]] = defaultdict(list)  # by free room: [copies, combination]
    for x, fill in fractional_layout(dict(left), capacity) if left else []:
        copies = min([int(x + 1e-6), *(left[k] // n for k, n in fill.items())])
        if copies:
            left.subtract({k: n * copies for k, n in fill.items()})
            bins[capacity - sum(k * n for k, n in fill.items())].append([copies, fill])
    for length in sorted(left, reverse=True):
        while (n := left[length]) > 0:
            room = min((r for r, held in bins.items() if r >= length and held), default=None)
            copies, fill = bins[room].pop() if room is not None else (n, {})
            room = capacity if room is None else room
            times = min(room // length, max(1, n // copies)) if copies <= n else 1
            if copies > (most := n // times):
                if fill:
                    bins[room].append([copies - most, fill])
                copies = most
            bins[room - times * length].append([copies, {**fill, length: fill.get(length, 0) + times}])
            left[length] -= copies * times
    return [(copies, fill) for held in bins.values() for copies, fill in held]


class Places:
    """The place of the k-th item of each length."""

    def __init__(self, plan: Layout):
        rows, taken, sequence = [], Counter(), 0
        for copies, fill in plan:
            offset = 0
            for length, times in fill.items():
                rows.append((length, taken[length], times, sequence, offset))
                taken[length] += copies * times
                offset += length * times
            sequence += copies
        self.sequences = sequence
        self.table = np.array(sorted(rows), np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of items given by length and rank from 0."""
        lengths, firsts, times, sequences, offsets = self.table.T
        # ranks are below 2**40 and lengths below 2**22: both fit one sortable key
        at = np.searchsorted((lengths << 40) + firsts, (length << 40) + rank, "right") - 1
        turn, copy = np.divmod(rank - firsts[at], times[at])
        return sequences[at] + turn, offsets[at] + copy * length


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add sequence_id and offset to every item; sequences are gapless from offset 0.

    `items` is read several times, so give a written table. Columns named
    sequence_id or offset are replaced. A length that is null or outside
    1..capacity fits nowhere: both columns are null.
    """
    fits = F.col(length).between(1, capacity)
    counts = {r[0]: r[1] for r in items.filter(fits).groupBy(F.col(length).cast("long")).count().collect()}
    places = Places(layout(counts, capacity))
    names = [c for c in items.columns if c not in ("sequence_id", "offset")]

    # items of a frequent length are ranked in several groups, one after the other
    groups = {k: -(-n // RANKED_TOGETHER) for k, n in counts.items() if n > RANKED_TOGETHER}
    group = F.lit(0)
    if groups:
        many = F.create_map(*(F.lit(x) for pair in groups.items() for x in pair))
        group = F.coalesce(F.pmod(F.xxhash64(*names), many[F.col(length).cast("long")]), F.lit(0))
    inner = items.select(F.struct(*names).alias("item"), F.col(length).cast("long").alias("length"), group.cast("long").alias("group"), fits.alias("fits"))
    before: dict[int, dict[int, int]] = defaultdict(dict)
    if groups:
        sizes = inner.filter("fits").filter(F.col("length").isin(list(groups))).groupBy("length", "group").count().collect()
        for k in groups:
            total = 0
            for row in sorted(r for r in sizes if r[0] == k):
                before[k][row[1]] = total
                total += row[2]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, groups_: pa.Array, ranks: pa.Array) -> pa.Array:
        length_, group_, rank = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lengths, groups_, ranks))
        if before:
            rank = rank + [before[k].get(g, 0) if k in before else 0 for k, g in zip(length_.tolist(), group_.tolist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array(x) for x in places.find(length_, rank - 1)], ["sequence_id", "offset"])

    order = Window.partitionBy("length", "group").orderBy(F.xxhash64("item"), "item")
    ranked = inner.filter("fits").withColumn("rank", F.row_number().over(order))
    placed = ranked.select("item.*", place("length", "group", "rank").alias("place")).select(*names, "place.sequence_id", "place.offset")
    nowhere = inner.filter(~F.coalesce("fits", F.lit(False))).select("item.*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    return placed.unionByName(nowhere)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every text (null: empty) and `end_id`, cut into pieces of at most `capacity` ids.

    Columns: doc_id, piece (from 0), start (the document's ids before it), length
    and ids (little-endian unsigned 32-bit integers).
    """

    def pieces(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(x.as_py() for x in batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                rows += [(doc_id, at // capacity, at, min(capacity, len(ids) - at), ids[at : at + capacity].tobytes()) for at in range(0, len(ids), capacity)]
                size += len(ids)
                if size > 1 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    def batch_of(rows):
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))

    return documents.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")
