"""Repeated lines against a plain loop over all documents. All texts are made up."""

from __future__ import annotations

import pytest

from touchpoints.llm import repeated_lines


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def _expected(rows):
    first = {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(_key(line), doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(_key(x)) < 10 or first[_key(x)] == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


ROWS = [
    (5, "A line of some length\nshort\nÄrger mit Zeilen\n"), (2, "\ta LINE of some length \r\nshort\nown own own own"),
    (7, "ärger mit Zeilen\nÄrger mit zeilen\nA line of some length"), (8, None), (9, ""), (10, "A line of some length"), (11, "\n\n"),
    (12, "twice in one text\ntwice in one text"), (13, "twice in one text\nend"), (14, "\n".join(f"line number {i % 300}" for i in range(5000))),
    (15, "\n".join(f"line number {i}" for i in range(100, 400))), (15, "line number 7\nanother text of this id"), (15, "line number 7\nanother text of this id"),
    (None, "A line of some length"), (16, "123456789\n1234567890"), (17, "123456789\n1234567890 "), (18, "123456789\n1234567890"),
]


@pytest.mark.parametrize("frequent", [1, 3, 10_000])
def test_lines_stay_in_their_first_document_only(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_lines, "FREQUENT_ROWS", frequent)
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in ROWS], "doc_id long, text string, position int, keep string")
    found = [tuple(r) for r in repeated_lines.without_repeated_lines(documents).collect()]
    order = lambda rows: sorted(rows, key=repr)
    assert order(found) == order(_expected(ROWS))


def test_bitmaps_name_only_words_with_a_dropped_line(spark):
    shared = "a line that both texts have"
    text = "\n".join([shared if i in (3, 63, 64, 200) else f"own line {i:06}" for i in range(300)])
    documents = spark.createDataFrame([(1, shared), (2, text)], "doc_id long, text string")
    bitmaps = repeated_lines.keep_bitmaps(documents)
    row = bitmaps.select("doc_id", "keep", repeated_lines.dropped_positions().alias("dropped")).collect()
    assert [(r.doc_id, [w.word for w in r.keep], r.dropped) for r in row] == [(2, [0, 1, 3], [3, 63, 64, 200])]


def test_no_documents(spark):
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
