"""Mixing documents so that their domains reach target shares of the tokens.

Documents belong to domains softly: a classifier fitted on a bounded labelled
sample gives every document a probability for each domain. Each document then
gets a rate, how often it is used. Nonnegative rates are found by projected
gradient descent on the squared distance between the domains' expected token
totals and their targets; every step is one Spark aggregation over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoints.llm.textarrays import TOKENS, runs, slices

BUCKETS = 1 << 20


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct token codes of each text, where each text's begin, and its number of tokens."""
    found, n = runs(column, TOKENS), len(column)
    keys = np.unique(found.rows * BUCKETS + (found.hashes % np.uint64(BUCKETS)).astype(np.int64))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(n + 1) * BUCKETS), np.bincount(found.rows, minlength=n)


@dataclass
class DomainModel:
    """Softmax regression over the mean weight of a text's known tokens."""

    domains: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each domain for each text; without known tokens, the domains' shares."""
        n = len(bounds) - 1
        rows = np.repeat(np.arange(n), np.diff(bounds))
        score = np.zeros((n, len(self.domains)))
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            known = self.codes[at] == codes
            size = np.maximum(np.bincount(rows[known], minlength=n), 1)
            for k in range(len(self.domains)):
                score[:, k] = np.bincount(rows[known], self.weights[at[known], k], n) / size
        score += self.bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)


def fit_domains(texts: DataFrame, domain: str, among: DataFrame | None = None, sample: int = 5_000, least_texts: int = 20, steps: int = 100) -> DomainModel:
    """Fit on the `sample` labelled rows of the smallest hashed ids (all, if fewer).

    `texts` has doc_id, text and the label column; rows without a label take no
    part. With `among`, only its doc_ids do. The sample is chosen from ids alone,
    so no text is shuffled, and only its token codes reach the driver.
    """
    labelled = texts.filter(F.col(domain).isNotNull() & F.col("doc_id").isNotNull())
    ids = labelled.select("doc_id")
    if among is not None:
        ids = ids.join(among.select("doc_id"), "doc_id", "left_semi")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def codes_of(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                codes, bounds, _ = _features(part.column("text"))
                packed = codes.astype(np.int32)
                rows = [packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("domain"), pa.array(rows, pa.binary())], ["doc_id", "domain", "codes"])

    found = (
        labelled.select("doc_id", F.col(domain).cast("string").alias("domain"), "text")
        .join(F.broadcast(chosen.distinct()), "doc_id")  # at most `sample` ids
        .mapInArrow(codes_of, "doc_id long, domain string, codes binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    )
    labels = np.array(found["domain"].to_pylist(), dtype=object)
    domains = sorted(set(labels))
    if not domains:
        return DomainModel([], np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    lists = [np.frombuffer(x.as_py(), np.int32) for x in found["codes"]]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    tokens, codes, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    common = counts >= least_texts
    bounds = np.concatenate([[0], np.cumsum(common[codes])])[bounds]
    codes, tokens = (np.cumsum(common) - 1)[codes[common[codes]]], tokens[common].astype(np.int64)
    truth = (labels[:, None] == np.array(domains, dtype=object)).astype(float)
    model = DomainModel(domains, np.arange(len(tokens)), np.zeros((len(tokens), len(domains))), np.log(truth.mean(0)))
    rows, size = np.repeat(np.arange(len(labels)), np.diff(bounds)), np.maximum(np.diff(bounds), 1)
    for step in range(steps):
        off = truth - model.posteriors(codes, bounds)
        for k in range(len(domains)):
            pull = np.bincount(codes, (off[:, k] / size)[rows], len(tokens))
            model.weights[:, k] += 4 * (1 - step / steps) * pull / np.sqrt(1 + counts[common])
        model.bias = model.bias + 0.2 * off.mean(0)
    model.codes = tokens
    return model


def with_domains(documents: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add n_tokens and domain_probabilities (in the model's order); columns of these names are replaced.

    Tokens are runs of letters and digits, and runs of symbols. A null text has none.
    """

    @F.arrow_udf("struct<n_tokens: long, probabilities: array<double>>")
    def described(column: pa.Array) -> pa.Array:
        totals, chances = [np.zeros(0, np.int64)], [np.zeros((0, len(model.domains)))]
        for part in slices(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            codes, bounds, n = _features(part.column(0))
            totals.append(n)
            chances.append(model.posteriors(codes, bounds) if model.domains else np.zeros((len(n), 0)))
        chances = np.concatenate(chances)
        lists = pa.ListArray.from_arrays(np.arange(len(chances) + 1, dtype=np.int32) * chances.shape[1], chances.ravel())
        return pa.StructArray.from_arrays([pa.array(np.concatenate(totals).astype(np.int64)), lists], ["n_tokens", "probabilities"])

    found = described(F.col(text))
    return documents.withColumns({"n_tokens": found["n_tokens"], "domain_probabilities": found["probabilities"]})


def rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after these steps: each moves it along its own domains and never below 0."""
    value = F.lit(1.0)
    for step in steps:
        along = sum((F.col("domain_probabilities")[k] * float(x) for k, x in enumerate(step)), F.lit(0.0))
        value = F.greatest(F.lit(0.0), value - along)
    return value


def solve(described: DataFrame, model: DomainModel, targets: dict[str, float], budget: float | None = None, rounds: int = 12, tolerance: float = 1e-4) -> list[np.ndarray]:
    """Steps that bring the domains' expected token totals to their targets.

    `described` has n_tokens and domain_probabilities and is read once a round,
    so give a written table. `targets` are shares of the budget by domain, scaled
    to sum to 1; domains that are not named get none. Without a budget it is the
    smallest at which no domain has to shrink, so that rates below 1 are rare.
    If the targets can't be met, as when a domain has no text, the rates come as
    close as they can.
    """
    n = len(model.domains)
    share = np.array([max(0.0, targets.get(d, 0.0)) for d in model.domains])
    if not n or not share.sum():
        return []
    share, steps = share / share.sum(), []
    p, w = F.col("domain_probabilities"), F.col("n_tokens").cast("double")
    for _ in range(rounds):
        use = described.select("n_tokens", "domain_probabilities", rate(steps).alias("rate"))
        active = F.when(F.col("rate") > 0, w).otherwise(0.0)
        sums = use.agg(
            *(F.coalesce(F.sum(w * F.col("rate") * p[i]), F.lit(0.0)) for i in range(n)),
            *(F.coalesce(F.sum(active * p[i] * p[j]), F.lit(0.0)) for i in range(n) for j in range(n)),
        ).first()
        totals, bend = np.array(sums[:n]), np.array(sums[n:]).reshape(n, n)
        if budget is None:
            budget = float(max(totals[share > 0] / share[share > 0]))
        off = totals - budget * share
        if np.abs(off).max() <= tolerance * max(budget, 1.0):
            break
        # the gradient in the metric of the active documents' own tokens
        steps.append(np.linalg.lstsq(bend, off, rcond=1e-9)[0])
    return steps


def copies(rates: Column, doc_id: Column, least: int = 0) -> Column:
    """Whole copies whose expected number is the rate; the id decides on the fraction."""
    chance = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return F.greatest(F.floor(rates + chance), F.lit(least)).cast("int")
