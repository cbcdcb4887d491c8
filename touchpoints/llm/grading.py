"""Ordinal quality grades of texts: a cumulative-link regression on hashed text.

Ratings are ordered grades 0..K-1. One weight vector over hashed tokens is
shared by all grades; K-1 ordered thresholds cut its score, so that
P(grade > k) = sigmoid(score - threshold[k]). Expected grade and tail
probability select documents.

The model is fitted on a bounded sample of rated texts (`sample` rows) and
applied to whole texts of every document, in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoints.llm.textarrays import TOKENS, runs, slices

#: Hash buckets for tokens; the last ones mark how repetitive a text is.
BUCKETS = 1 << 24
REPEAT_STEPS = (0.05, 0.15, 0.3, 0.5)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature codes of each text, and where each text's codes begin."""
    found = runs(column, TOKENS)
    n, h = len(column), found.hashes
    codes = (h % np.uint64(BUCKETS - len(REPEAT_STEPS))).astype(np.int64)
    again = np.zeros(len(h), bool)
    for back in (1, 2):
        again[back:] |= (h[back:] == h[:-back]) & (found.rows[back:] == found.rows[:-back])
    total = np.bincount(found.rows, minlength=n)
    share = np.bincount(found.rows, again, n) / np.maximum(total, 1)
    marks = [(np.flatnonzero(share >= step), BUCKETS - 1 - k) for k, step in enumerate(REPEAT_STEPS)]
    rows = np.concatenate([found.rows, *(rows for rows, _ in marks)])
    codes = np.concatenate([codes, *(np.full(len(rows), code) for rows, code in marks)])
    keys = np.unique(rows * BUCKETS + codes)
    return keys % BUCKETS, np.searchsorted(keys, np.arange(n + 1) * BUCKETS)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])


@dataclass
class GradeModel:
    """The tokens that speak (sorted codes), their shared weights, and ordered thresholds."""

    codes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and k = 0..K-2; they fall with k."""
        score = np.zeros(len(bounds) - 1)
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            score = _sums(np.where(self.codes[at] == codes, self.weights[at], 0.0), bounds)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -60, 60)))


def fit(codes: np.ndarray, bounds: np.ndarray, grades: np.ndarray, n_grades: int, *, least_texts: int = 5, least_z: float = 3.0, least_effect: float = 0.7, penalty: float = 1e-5, steps: int = 600) -> GradeModel:
    """Fit by accelerated gradient descent on the likelihood of the observed grades.

    Only tokens of at least `least_texts` texts get a weight, and only if their
    share of grades above some threshold lies `least_z` standard errors and
    `least_effect` standard deviations off the overall share: neither chance nor a
    long text's many common words speak. With no ratings, every grade is equally
    likely.
    """
    even = np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1))
    if not len(grades):
        return GradeModel(np.zeros(0, np.int64), np.zeros(0), even)
    tokens, codes, counts = np.unique(codes, return_inverse=True, return_counts=True)
    effect = np.zeros(len(tokens))
    for cut in range(n_grades - 1):
        above = (grades > cut).astype(float)
        off = np.bincount(codes, np.repeat(above - above.mean(), np.diff(bounds)), len(tokens))
        effect = np.maximum(effect, np.abs(off) / np.maximum(above.std() * counts, 1e-9))
    speaks = (counts >= least_texts) & (effect * np.sqrt(counts) >= least_z) & (effect >= least_effect)
    used = speaks[codes]
    bounds = np.concatenate([[0], np.cumsum(used)])[bounds]
    codes = (np.cumsum(speaks) - 1)[codes[used]]
    tokens, n = tokens[speaks], int(speaks.sum())
    rows = np.repeat(np.arange(len(grades)), np.diff(bounds))
    weights, everything = np.zeros(n), np.arange(n)
    above = (grades[:, None] > np.arange(n_grades - 1)).mean(0)
    cuts = -np.log((above + 1e-3) / (1 - above + 1e-3))
    speed, cut_speed, moment = np.zeros(n), np.zeros(n_grades - 1), np.zeros(n)
    cut_moment = np.zeros(n_grades - 1)
    for step in range(1, steps + 1):
        tails = GradeModel(everything, weights, cuts).tails(codes, bounds)
        edge = np.hstack([np.ones((len(grades), 1)), tails, np.zeros((len(grades), 1))])
        slope = edge * (1 - edge)
        at = np.arange(len(grades))
        chance = np.maximum(edge[at, grades] - edge[at, grades + 1], 1e-9)
        pull = (slope[at, grades] - slope[at, grades + 1]) / chance
        gradient = np.bincount(codes, pull[rows], n) / len(grades) - penalty * weights
        inner = np.zeros((len(grades), n_grades + 1))
        inner[at, grades] -= slope[at, grades] / chance
        inner[at, grades + 1] += slope[at, grades + 1] / chance
        cut_gradient = inner[:, 1:-1].mean(0)
        speed, moment = 0.9 * speed + 0.1 * gradient, 0.95 * moment + 0.05 * gradient**2
        cut_speed, cut_moment = 0.9 * cut_speed + 0.1 * cut_gradient, 0.95 * cut_moment + 0.05 * cut_gradient**2
        rate = 0.2 * (1 - step / (steps + 1))
        weights = weights + rate * (speed / (1 - 0.9**step)) / (np.sqrt(moment / (1 - 0.95**step)) + 1e-5)
        cuts = np.sort(cuts + rate * (cut_speed / (1 - 0.9**step)) / (np.sqrt(cut_moment / (1 - 0.95**step)) + 1e-5))
    return GradeModel(tokens, weights, cuts)


def grade_of(quality: Column, toxic: Column) -> Column:
    """Grades from two yes/no ratings: 0 junk, 1 well written but toxic, 2 good; null where a rating is missing."""
    return F.when(quality == 0, 0).when((quality == 1) & (toxic == 1), 1).when((quality == 1) & (toxic == 0), 2)


def fit_on_sample(texts: DataFrame, rated: DataFrame, n_grades: int = 3, sample: int = 20_000, **options) -> GradeModel:
    """Fit on at most `sample` rated texts.

    `texts` has doc_id and text, `rated` doc_id and grade. The rated rows with
    the smallest hashed ids are taken, so the sample does not depend on the
    order of rows. Only this sample's token codes reach the driver.
    """
    chosen = (
        rated.select("doc_id", F.col("grade").cast("int").alias("grade"))
        .filter(F.col("grade").between(0, n_grades - 1) & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(sample)
    )

    def codes_of(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                codes, bounds = text_features(part.column("text"))
                packed = codes.astype(np.int32)
                rows = [packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("grade"), pa.array(rows, pa.binary())], ["doc_id", "grade", "codes"])

    found = (
        texts.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most `sample` rows
        .select("doc_id", "grade", "text")
        .mapInArrow(codes_of, "doc_id long, grade int, codes binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    lists = [np.frombuffer(x.as_py(), np.int32) for x in found["codes"]]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    codes = np.concatenate([*lists, np.zeros(0, np.int32)]).astype(np.int64)
    return fit(codes, bounds, found["grade"].to_numpy().astype(np.int64), n_grades, **options)


def with_grades(documents: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """Add expected_grade and top_probability, P(grade = highest), to every document.

    Columns of these names are replaced. A null or empty text has no tokens and
    gets the model's base probabilities.
    """

    @F.arrow_udf("struct<expected_grade: double, top_probability: double>")
    def graded(column: pa.Array) -> pa.Array:
        tails = [np.zeros((0, len(model.thresholds)))]
        for part in slices(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            tails.append(model.tails(*text_features(part.column(0))))
        tails = np.concatenate(tails)
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, -1])], ["expected_grade", "top_probability"])

    return documents.withColumns({
        name: graded(F.col(text))[name] for name in ("expected_grade", "top_probability")
    })
