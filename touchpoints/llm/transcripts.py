"""Chat transcripts to canonical turns.

A transcript is plain text: speakers are marked in many ways, or not at all.
Each line shows a speaker marker, its place after a blank line, its length and
its last character. A hidden Markov model, counted from a bounded sample of
transcripts with known roles, explains the lines by roles that begin or continue a
turn; the most likely explanation (Viterbi) gives the turns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names by which transcripts call the roles.
NAMES = {
    "system": ("system", "sys", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompt", "instruction", "input", "me"),
    "assistant": ("assistant", "ai", "bot", "model", "answer", "a", "response", "output", "agent", "support"),
}
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in NAMES[role]}
#: A name in brackets of any kind, or a name before a colon.
_MARKER = re.compile(r"\s*(?:(?:<\|?|\[)\s*(?P<a>[^\W\d_]+)\s*\d*\s*(?:\|?>|\])\s*:?|(?:[#*]+\s*)?(?P<b>[^\W\d_]+)\s*\d*\s*:(?:\*+)?)[ \t]*")
#: What the marker says: none, one of the roles, or the first or another unknown name.
KINDS = 6
SYMBOLS = KINDS * 2 * 3 * 2


def observe(lines: list[str]) -> tuple[np.ndarray, list[int]]:
    """The symbol that each line shows, and where its text begins after the marker.

    An unknown name that marks a single line may be part of the text ("Warning: ..."), and stays in it.
    """
    symbols, begins, names, blank = [], [], {}, True
    markers = [_MARKER.match(line) for line in lines]
    called = [(found["a"] or found["b"]).lower() if found else None for found in markers]
    times = Counter(called)
    for line, found, name in zip(lines, markers, called, strict=True):
        kind, begin = 0, 0
        if found:
            known = _ROLE_OF.get(name)
            kind = 1 + known if known is not None else 4 + min(names.setdefault(name, len(names)), 1)
            begin = found.end() if known is not None or times[name] > 1 else 0
        size = np.searchsorted((80, 400), len(line) - begin)
        symbols.append(((kind * 2 + blank) * 3 + int(size)) * 2 + line.rstrip().endswith("?"))
        begins.append(begin)
        blank = not line.strip()
    return np.array(symbols, np.int64), begins


@dataclass
class TurnModel:
    """Log probabilities; state 2 * role begins a turn of that role, 2 * role + 1 continues it."""

    start: np.ndarray
    move: np.ndarray
    show: np.ndarray

    def states(self, symbols: np.ndarray) -> list[int]:
        """The most likely states (Viterbi)."""
        score, back = self.start + self.show[:, symbols[0]], []
        for symbol in symbols[1:]:
            ways = score[:, None] + self.move
            back.append(ways.argmax(0))
            score = ways.max(0) + self.show[:, symbol]
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        """Roles and texts in order; none for a null or blank transcript."""
        lines = (transcript or "").split("\n")
        if not any(x.strip() for x in lines):
            return []
        symbols, begins = observe(lines)
        found: list[tuple[int, list[str]]] = []
        for line, begin, state in zip(lines, begins, self.states(symbols), strict=True):
            if state % 2 == 0 or not found:
                found.append((state // 2, [line[begin:]]))
            else:
                found[-1][1].append(line)
        return [{"role": ROLES[role], "text": text} for role, own in found if (text := "\n".join(own).strip())]


def fit(labelled: DataFrame, sample: int = 2_000) -> TurnModel:
    """Count the model from at most `sample` transcripts with known turns.

    `labelled` has id and turns, an array of (role, text) where text is as it
    stands in the transcript, marker included. The smallest hashed ids are taken.
    """
    known = labelled.select("id", "turns").filter(F.col("id").isNotNull() & F.col("turns").isNotNull())
    start, move, show = np.ones(6), np.full((6, 6), 0.01), np.full((6, SYMBOLS), 0.01)
    move[:, 1::2] = 0
    for i in range(6):
        move[i, i | 1] = 0.01  # only a role's own turn goes on
    start[1::2] = 0
    for row in known.orderBy(F.xxhash64("id"), "id").limit(sample).collect():
        lines, states = [], []
        for turn in row.turns:
            if turn.role in ROLES:
                own = (turn.text or "").split("\n")
                lines += own
                states += [2 * ROLES.index(turn.role)] + [2 * ROLES.index(turn.role) + 1] * (len(own) - 1)
        if lines:
            symbols, _ = observe(lines)
            start[states[0]] += 1
            np.add.at(move, (states[:-1], states[1:]), 1)
            np.add.at(show, (states, symbols), 1)
    with np.errstate(divide="ignore"):
        return TurnModel(*(np.log(x / x.sum(-1, keepdims=True)) for x in (start, move, show)))


def render(turns: list[dict[str, str]]) -> str:
    """Canonical form: each turn between a marker of its role and an end marker.

    Marker openings inside a text are broken up, so that a text can't begin a turn.
    """
    return "".join(f"<|{t['role']}|>\n{t['text'].replace('<|', '< |')}\n<|end|>\n" for t in turns)


def with_turns(transcripts: DataFrame, model: TurnModel, text: str = "transcript") -> DataFrame:
    """Add turns (role and text) and chat, their canonical form; columns of these names are replaced."""

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, chat: string>")
    def parsed(column: pa.Array) -> pa.Array:
        turns = [model.turns(x.as_py()) for x in column]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, kind), pa.array([render(t) for t in turns], pa.string())], ["turns", "chat"])

    found = parsed(F.col(text))
    return transcripts.withColumns({"turns": found["turns"], "chat": found["chat"]})
