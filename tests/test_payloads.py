"""Request bodies parsed back: every packed journey row once, in order, limits kept."""

from __future__ import annotations

import json
from collections import Counter

from touchpoints.operators import batching as B
from touchpoints.operators import journeys as J
from touchpoints.operators import payloads as PL
from touchpoints.operators import sizing as S
from touchpoints.sources.tables import read_table

FIELDS = list(J.JOURNEY_COLUMNS)


def test_bodies_hold_each_packed_row_once(spark, sf_small):
    sessions, conversions = read_table(spark, sf_small, "session_sources"), read_table(spark, sf_small, "conversions")
    parts = J.journey_parts(sessions, conversions)
    sized = S.written(S.sized_conversions(sessions, conversions))
    assignment = B.assign_batches(S.journey_sizes(sized), 200, 100)
    bodies = PL.packed_bodies(sessions, sized).collect()
    seen = Counter()
    for b in bodies:
        doc = json.loads(b["body"])
        assert list(doc) == ["customer_journeys"]
        rows = doc["customer_journeys"]
        assert len(rows) == b["sessions"] <= 200
        assert len({r["conversion_id"] for r in rows}) == b["conversions"] <= 100
        keys = [(r["conversion_id"], r["timestamp"], r["session_id"]) for r in rows]
        assert keys == sorted(keys)
        assert all(set(r) == set(FIELDS) for r in rows)
        seen.update(tuple(r[f] for f in FIELDS) for r in rows)
    assert sorted(b["batch_id"] for b in bodies) == list(range(1, len(bodies) + 1))
    packed = PL.batched_rows(parts.rows(), assignment).collect()
    assert seen == Counter(tuple(r[f] for f in FIELDS) for r in packed)
