"""Removal effects against journeys walked one by one."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from cases import SESSIONS, frames
from touchpoints.operators import journeys as J
from touchpoints.operators import markov as M


def _key(row):
    return [(row[c] is not None, row[c] if row[c] is not None else 0) for c in J.JOURNEY_ORDER if c in row]


def _steps(spark, s, c):
    """Steps of all paths, from journeys that were built row by row."""
    journeys, idle = collections.defaultdict(list), collections.defaultdict(list)
    for r in J.build_journeys(s, c).collect():
        journeys[r.conversion_id].append(r.asDict())
    latest = {r.user_id: r._latest for r in J.latest_conversions(J.prepare_conversions(c)).collect()}
    for r in J.prepare_sessions(s).collect():
        idle[r.user_id].append(r.asDict())
    idle = {u: rows for u, rows in idle.items() if u not in latest or min(r["_session_ts"] for r in rows) > latest[u]}
    steps = collections.Counter()
    for converts, paths in ((True, journeys), (False, idle)):
        for rows in paths.values():
            labels = [(r["channel_label"],) for r in sorted(rows, key=_key)]
            steps.update((converts, a, b[0]) for a, b in zip([None, *labels], labels, strict=False))
    return steps, len(journeys)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_steps_equal_those_of_built_journeys(spark, seed):
    rnd = random.Random(seed)
    time = lambda: (f"2023-09-{rnd.randint(1, 3):02d}", f"{rnd.randint(0, 23):02d}:{rnd.choice(['00', '30'])}:00")
    sessions = [(f"s{rnd.randint(0, 60)}", rnd.choice(["u1", "u1", "u2", "u3", "u5", "u6", None]), *time(), rnd.choice(["A", "B", "C", None]), *(rnd.randint(0, 1) for _ in range(3))) for _ in range(150)]
    sessions += sessions[:20]
    conversions = [(f"c{rnd.randint(0, 9)}", rnd.choice(["u1", "u2", "u3", "u4", "u5"]), *time(), rnd.choice([1.0, None])) for _ in range(14)]
    conversions += conversions[:3] + [(f"own{u}", u, *time(), 1.0) for u in ("u1", "u2", "u2")]
    s, _, c = frames(spark, sessions=sessions, conversions=conversions)
    expected, n = _steps(spark, s, c)
    found = M.channel_steps(s, c).collect()
    assert {(r.converts, r.previous and tuple(r.previous), r.label): r.n for r in found} == expected
    rows = M.markov_credit(s, c).collect()
    assert sum(r.credit for r in rows) == pytest.approx(n) and all(0 <= r.removal_effect <= 1 for r in rows)


def test_effects_of_a_small_chain():
    # paths: A B converts, A converts, B ends; without A half of B's only path is left
    steps = [(True, None, "A", 2), (True, ("A",), "B", 1), (False, None, "B", 1)]
    start_a, a_to_b, a_wins, b_wins = 2 / 3, 1 / 2, 1 / 2, 1 / 2
    total = start_a * (a_wins + a_to_b * b_wins) + b_wins / 3
    effects = np.array([1 - b_wins / 3 / total, 1 - start_a * a_wins / total])
    found = M.removal_effects(steps)
    assert [x[0] for x in found] == ["A", "B"]
    assert np.allclose([x[1] for x in found], effects) and np.allclose([x[2] for x in found], 2 * effects / effects.sum())


def test_without_journeys_there_are_no_rows(spark):
    s, _, c = frames(spark, sessions=SESSIONS, conversions=[])
    assert M.markov_credit(s, c).count() == 0
