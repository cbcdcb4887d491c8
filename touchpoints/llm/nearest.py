"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then stored with its
leaf. A query walks the tree best bin first: a priority queue hands out the
closest node, whose children join the queue. How many leaves a query visits is
calibrated on the sample, where the true neighbours are known.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BRANCHES = 8
LEAF_SAMPLE = 64
#: Vectors of one leaf, and queries that visit it, that one task compares at most.
VECTORS_TOGETHER, QUERIES_TOGETHER = 20_000, 2_000


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = np.unique(points[rng.choice(len(points), min(4 * k, len(points)), replace=False)], axis=0)
    centres = centres[rng.permutation(len(centres))[:k]]
    for _ in range(rounds):
        own = _closest(points, centres)
        centres = np.array([points[own == i].mean(0) if (own == i).any() else centres[i] for i in range(len(centres))])
    return centres


def _closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


@dataclass
class Tree:
    """Nodes with their centres and children; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    visits: int = 1

    def grow(self, points: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> int:
        """Add a node for these points, and its subtree; returns its number."""
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append([])
        if len(points) > LEAF_SAMPLE:
            centres = _k_means(points, BRANCHES, rng)
            own = _closest(points, centres)
            if len(np.unique(own)) > 1:
                self.children[node] = [self.grow(points[own == i], centres[i], rng) for i in np.unique(own)]
        return node

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: at every level the closest child."""
        out = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if below := self.children[node]:
                own = _closest(points[rows], np.array([self.centres[c] for c in below]))
                waiting += [(c, rows[own == i]) for i, c in enumerate(below) if (own == i).any()]
            else:
                out[rows] = node
        return out

    def walk(self, query: np.ndarray):
        """Leaves in the order in which best-bin-first search visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (float(((query - self.centres[child]) ** 2).sum()), child))

    def calibrate(self, points: np.ndarray, recall: float, neighbours: int, queries: int = 300) -> None:
        """Set `visits` so that this share of the sample's true neighbours is found."""
        own, needed = self.leaves(points), []
        for i in range(min(queries, len(points))):
            distance = ((points - points[i]) ** 2).sum(1)
            distance[i] = np.inf
            turn = {leaf: t for t, leaf in enumerate(self.walk(points[i]), 1)}
            near = np.argsort(distance, kind="stable")[: min(neighbours, len(points) - 1)]
            needed += [turn[leaf] for leaf in own[near]]
        self.visits = int(np.quantile(needed, recall, method="higher")) if needed else 1


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not 0."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(x) > 0) & finite & F.exists(x, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit(vectors: DataFrame, neighbours: int, sample: int = 20_000, recall: float = 0.97) -> Tree | None:
    """A calibrated tree from the `sample` usable vectors of the smallest hashed ids; None without any."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    if not len(rows):
        return None
    points, tree, rng = _matrix(rows["embedding"]), Tree(), np.random.default_rng(7)
    tree.grow(points, points.mean(0), rng)
    tree.calibrate(points, recall, neighbours)
    return tree


def nearest_in_block(queries: pa.Table, vectors: pa.Table, neighbours: int) -> pa.Table:
    """The nearest vectors of one block for each of its queries, by exact distance, ties to smaller ids."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        ids, points = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"])
        squares = (points**2).sum(1)
        for query_id, query in zip(queries["query_id"].to_pylist(), _matrix(queries["query"]), strict=True):
            rough = squares - 2 * points @ query
            rough[ids == query_id] = np.inf
            n = min(neighbours, len(ids)) - 1
            slack = 1e-9 * (squares.max() + query @ query)
            near = np.flatnonzero((rough <= np.partition(rough, n)[n] + slack) & (ids != query_id))
            exact = np.sqrt(((points[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:neighbours]
            out["query_id"] += [query_id] * len(best)
            out["vec_id"] += ids[near][best].tolist()
            out["score"] += exact[best].tolist()
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})


def search(vectors: DataFrame, is_query: Column, neighbours: int = 10) -> DataFrame:
    """Nearest neighbours of the query rows among all other rows, by Euclidean distance.

    `vectors` has vec_id and embedding (of one length). Returns query_id, rank
    (from 1), vec_id and score. Rows without an id, and vectors that are null,
    all zero or not finite, take no part.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    usable_rows = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable("embedding"))
    tree = fit(usable_rows, neighbours)
    if tree is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    @F.arrow_udf("long")
    def leaf_of(column: pa.Array) -> pa.Array:
        return pa.array(tree.leaves(_matrix(column)))

    stored = usable_rows.withColumn("leaf", leaf_of("embedding"))
    sizes = {r[0]: r[1] for r in stored.groupBy("leaf").count().collect()}  # one row per leaf of the sample's tree

    @F.arrow_udf("array<long>")
    def visited(column: pa.Array) -> pa.Array:
        found = []
        for query in _matrix(column):
            leaves, seen = [], 0
            for leaf in tree.walk(query):
                if len(leaves) >= tree.visits and seen > neighbours:
                    break
                leaves.append(leaf)
                seen += sizes.get(leaf, 0)
            found.append(leaves)
        return pa.array(found, pa.list_(pa.int64()))

    queries = usable_rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.explode(visited("embedding")).alias("leaf"))
    visits = {r[0]: r[1] for r in queries.groupBy("leaf").count().collect()}
    # a leaf's vectors and queries are cut into parts, and every part meets every other
    parts = {leaf: (-(-n // VECTORS_TOGETHER), -(-visits.get(leaf, 0) // QUERIES_TOGETHER)) for leaf, n in sizes.items()}
    table = spark.createDataFrame([(k, a, b) for k, (a, b) in parts.items() if b], "leaf long, vector_parts int, query_parts int")
    part = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(F.broadcast(table), "leaf").withColumn("query_part", part("query_id", "query_parts")).withColumn("vector_part", every("vector_parts"))
    right = stored.join(F.broadcast(table), "leaf").withColumn("vector_part", part("vec_id", "vector_parts")).withColumn("query_part", every("query_parts"))
    key = ["leaf", "vector_part", "query_part"]
    found = left.select(*key, "query_id", "query").groupBy(*key).cogroup(right.select(*key, "vec_id", "embedding").groupBy(*key)).applyInArrow(lambda a, b: nearest_in_block(a, b, neighbours), result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
