"""Packing: the layout equals a serial next-fit, and Spark's assignment follows it."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from touchpoints.operators import batching as B


def serial_next_fit(sizes, max_sessions, max_conversions):
    """Straightforward next-fit decreasing: per-batch (conversions, sessions)."""
    batches, convs, used = [], 0, 0
    for s in sorted((s for s in sizes if s <= max_sessions), reverse=True):
        if convs and (used + s > max_sessions or convs >= max_conversions):
            batches.append((convs, used))
            convs, used = 0, 0
        convs, used = convs + 1, used + s
    if convs:
        batches.append((convs, used))
    return batches


def layout_batches(sizes, max_sessions, max_conversions):
    hist = Counter(s for s in sizes if s <= max_sessions)
    layout = B.plan_layout(dict(hist), max_sessions, max_conversions)
    per_batch = Counter()
    for x in layout:
        for i in range(x.count):
            b = x.batch if i < x.fit else x.batch + 1 + (i - x.fit) // x.per
            per_batch[b] += 0
            per_batch[(b, "c")] += 1
            per_batch[(b, "s")] += x.size
    n = B.batch_count(layout)
    return [(per_batch[(b, "c")], per_batch[(b, "s")]) for b in range(1, n + 1)]


def test_examples():
    assert layout_batches([201, 200, 120, 90, 80, 30], 200, 100) == [(1, 200), (1, 120), (3, 200)]
    assert layout_batches([1] * 250, 200, 100) == [(100, 100), (100, 100), (50, 50)]
    assert layout_batches([2] * 101, 200, 100) == [(100, 200), (1, 2)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(min_value=1, max_value=60), max_size=120),
    st.integers(min_value=1, max_value=60),
    st.integers(min_value=1, max_value=12),
)
def test_layout_equals_serial(sizes, max_sessions, max_conversions):
    assert layout_batches(sizes, max_sessions, max_conversions) == serial_next_fit(
        sizes, max_sessions, max_conversions
    )


def test_spark_assignment_follows_layout(spark):
    sizes = [201, 200, 120, 90, 80, 30] + [1] * 250 + [2] * 101 + [7] * 33
    df = spark.createDataFrame([(f"c{i:04d}", s) for i, s in enumerate(sizes)], "conversion_id string, session_count int")
    for max_s, max_c, groups in [(200, 100, 1_000_000), (40, 5, 7)]:
        assignment = B.assign_batches(df, max_s, max_c, rows_per_group=groups)
        got = [(r["conversions"], r["sessions"]) for r in B.batch_stats(assignment).collect()]
        assert got == serial_next_fit(sizes, max_s, max_c)
        assert assignment.count() == sum(1 for s in sizes if s <= max_s)
