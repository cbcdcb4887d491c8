"""Passages that repeat across documents are removed from all but the first.

Documents are dealt into shards by ranges of doc_id. Hashes of all 13-word
windows of a shard meet those of the other shards, which confirms the windows that
an earlier shard holds too. Each shard then compiles one Aho-Corasick automaton
from phrases of its recurring passages, one in every window, and streams all its
documents through it: every occurrence is found, is confirmed by the hash of the
whole window, and is removed where an earlier document has it.

Windows of different shards are matched by 64-bit hashes: in a corpus of n
windows about n * n / 2**65 are taken for repeats by chance.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoints.llm.textarrays import Runs, column_bytes, mix, runs, slices, windows

WINDOW = 13
#: Words of the phrases that the automata look for; every window holds one.
PHRASE = 6
#: Letters that the automata spell words with, one a word.
LETTERS = 64
#: Text characters of one shard, and window hashes of one bucket, on average.
SHARD_CHARS, BUCKET_WINDOWS = 3_000_000, 2_000_000


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte plane by byte plane: the upper planes compress to little."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def shard_bounds(documents: DataFrame, shards: int) -> list[int]:
    """Ids at which a new shard begins, for shards of about equally many documents."""
    found = documents.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    return sorted({int(x) for x in found})


def _window_hashes(documents: DataFrame, bounds: np.ndarray, buckets: int) -> DataFrame:
    """Distinct window hashes of each slice of texts, by shard and bucket."""

    def hashed(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = runs(part.column("text"))
                hashes, first = windows(found, WINDOW)
                ids = part.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                shard = np.searchsorted(bounds, ids, "right")[found.rows[first]]
                rows = []
                for s in np.unique(shard):
                    own = np.unique(hashes[shard == s])
                    edges = np.searchsorted(own, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
                    rows += [(b, int(s), _pack(x)) for b, x in enumerate(np.split(own, edges)) if len(x)]
                if rows:
                    yield _batch(rows)

    return documents.mapInArrow(hashed, "bucket int, shard int, hashes binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary()), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns], ["bucket", "shard", "hashes"])


def _held_earlier(group: pa.Table) -> pa.Table:
    """Of one bucket: the hashes of each shard that a shard before it holds too."""
    lists = [_unpack(x.as_py()) for x in group["hashes"]]
    hashes = np.concatenate(lists)
    shards = np.repeat(group["shard"].to_numpy().astype(np.int32), [len(x) for x in lists])
    order = np.argsort(hashes, kind="stable")
    hashes, shards = hashes[order], shards[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    first = np.repeat(np.minimum.reduceat(shards, starts), np.diff(np.append(starts, len(hashes))))
    hashes, shards = hashes[shards > first], shards[shards > first]
    order = np.argsort(shards, kind="stable")  # hashes stay sorted within each shard
    hashes, shards = hashes[order], shards[order]
    present, at = np.unique(shards, return_index=True)
    parts = [_pack(x) for x in np.split(hashes, at[1:])] if len(present) else []
    return pa.table({"shard": pa.array(present, pa.int32()), "hashes": pa.array(parts, pa.binary())})


def _phrases(found: Runs, at: np.ndarray) -> np.ndarray:
    """Where the phrase begins that stands for the window at each of the given words.

    It is the phrase of least hash in the window, so equal windows have equal
    phrases, and neighbouring windows mostly share one.
    """
    hashes = np.zeros(len(found.hashes) - PHRASE + 1, np.uint64)
    for k in range(PHRASE):
        hashes = mix(hashes + found.hashes[k : k + len(hashes)])
    best, where = hashes[at], at.copy()
    for k in range(1, WINDOW - PHRASE + 1):
        less = hashes[at + k] < best
        best[less], where[less] = hashes[at + k][less], at[less] + k
    return np.unique(where)


def _candidates(found: Runs, at: np.ndarray) -> np.ndarray:
    """Which words may begin one of the recurring windows, of which one occurrence each is at `at`.

    The automaton's letters stand for words. There are few of them, as its nodes
    search their branches one by one. Words share letters, so what it finds is a
    superset, to be confirmed by the caller.
    """
    text = (found.hashes % np.uint64(LETTERS)).astype(np.uint8).tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in _phrases(found, at).tolist():
        automaton.add_word(text[start : start + PHRASE])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    near = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(near, np.maximum(ends - WINDOW + 1, 0), 1)
    np.add.at(near, ends - PHRASE + 2, -1)
    return np.cumsum(near[:-1]) > 0


def _occurrences(found: Runs, ids: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which words lie in a window that an earlier document holds.

    `earlier` has the sorted hashes that earlier shards hold. A window's owner is
    the smallest doc_id of this shard that has it, or -1 if an earlier shard does.
    """
    hashes, first = windows(found, WINDOW)
    covered = np.zeros(len(found.hashes) + 1, np.int64)
    if not len(hashes):
        return covered[:-1] > 0
    order = np.argsort(hashes, kind="stable")
    ordered, owner = hashes[order], ids[found.rows[first]][order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least, most = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
    before = _among(ordered[starts], earlier) >= 0
    recurring = np.flatnonzero(before | (most > least))
    if not len(recurring):
        return covered[:-1] > 0
    known, owners = ordered[starts[recurring]], np.where(before, -1, least)[recurring]
    near = np.flatnonzero(_candidates(found, first[order[starts[recurring]]])[first])
    place = _among(hashes[near], known)
    near, place = near[place >= 0], place[place >= 0]
    hits = first[near[owners[place] < ids[found.rows[first[near]]]]]
    covered[hits] += 1
    covered[hits + WINDOW] -= 1  # hits are distinct words, so no addition is lost
    return np.cumsum(covered[:-1]) > 0


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Index of each value in a sorted array, or -1 if it is not there."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _cleaned(documents: pa.Table, held: pa.Table) -> pa.Table:
    """One shard's documents without the words that earlier documents have."""
    texts = documents["text"].combine_chunks()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ids = documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    earlier = np.sort(np.concatenate([np.zeros(0, np.uint64), *(_unpack(x.as_py()) for x in held["hashes"])]))
    found = runs(texts)
    gone, ends = _occurrences(found, ids, earlier), found.row_bounds(len(ids))
    data, offsets = column_bytes(texts)
    data, kept, removed = data.tobytes(), [], []
    for row in range(len(ids)):
        words, lost = data[offsets[row] : offsets[row + 1]].split(), gone[ends[row] : ends[row + 1]]
        removed.append(int(lost.sum()))
        kept.append(b" ".join(words if not removed[-1] else [w for w, x in zip(words, lost.tolist(), strict=True) if not x]))
    return pa.table({"doc_id": documents["doc_id"], "n_words": pa.array(np.diff(ends), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and text, the kept words joined by one space.

    A word goes if a window of 13 words around it also occurs in a document of
    smaller doc_id. Null texts have no words. Rows of one doc_id don't affect each
    other; rows without a doc_id count as last.
    """
    texts = documents.select("doc_id", "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bounds = np.array(shard_bounds(texts, -(-chars // SHARD_CHARS) or 1), np.int64)
    hashes = _window_hashes(texts, bounds, buckets=-(-chars // (6 * BUCKET_WINDOWS)) or 1)
    held = hashes.groupBy("bucket").applyInArrow(_held_earlier, "shard int, hashes binary")

    @F.arrow_udf("int")
    def shard_of(column: pa.Array) -> pa.Array:
        ids = column.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, ids, "right"), pa.int32())

    dealt = texts.withColumn("shard", shard_of("doc_id"))
    return dealt.groupBy("shard").cogroup(held.groupBy("shard")).applyInArrow(_cleaned, "doc_id long, n_words long, n_removed long, text string")


def digest(text: str = "text") -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex."""
    return F.sha2(F.col(text), 256)
