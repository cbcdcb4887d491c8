"""Resampling against plain Python. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from touchpoints.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def _expected(documents, target):
    bags = [_features(text) for _, text in documents]
    s, t = (collections.Counter(b for _, found in x for b in found) for x in (bags, map(_features, target)))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = []
    for (doc_id, _), (words, found) in zip(documents, bags, strict=True):
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append([doc_id, words, len(found), weight, None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: 5 * len(able) // 100], 1):
        row[5] = rank
    return out


def test_draw_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(importance, "DIGIT", 5)
    monkeypatch.setattr(importance, "BLOCK", 64)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(50)] + ["Ünder", "naïve", "x1"]
    documents = [(i * 7 - 900, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(700)]
    documents += [(9001, None), (9002, ""), (9003, "one"), (9004, "Two  WORDS"), (9005, "long " * 40_000), (None, "word " * 30), (9006, "\x00[]{}"), (9007, "中文 " * 21)]
    target = ["w1 w2 w3", None, "w1, W2 w3 w4 naïve"]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, place int, score string")
    found = importance.resampled(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(map(list, found), key=repr) == sorted(_expected(documents, target), key=repr)


@pytest.mark.parametrize("digit,block", [(3, 10), (16, 1 << 20)])
def test_radix_sort_orders_ties_and_repeats(spark, monkeypatch, digit, block):
    monkeypatch.setattr(importance, "DIGIT", digit)
    monkeypatch.setattr(importance, "BLOCK", block)
    rng = random.Random(2)
    rows = [(rng.choice([-5, 0, 3, 1000]), rng.randrange(-20, 20), i * 3) for i in range(400)]
    found = importance.radix_sorted(spark.createDataFrame(rows, "a long, b long, place long"), "a", "b").orderBy("place").collect()
    assert [(r.a, r.b) for r in found] == sorted((a, b) for a, b, _ in rows)
    assert [r.place for r in found] == list(range(400))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(none, none).count() == 0
    few = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r)[1:4] + (r.rank,) for r in importance.resampled(few, none).collect()} == {(0, 0, 0, None)}
