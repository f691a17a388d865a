"""Nearest neighbours by inner product, through a hierarchical k-means tree.

Vectors get one more component that gives all of them the same length, so the
largest inner product is the smallest distance. Best-bin-first traversal keeps
the tree's open branches in a priority queue and visits the nearest leaf
first; once a query has its first results, further leaves only return rows
that improve on them. How many leaves a query visits is widened until calibration queries
reach the recall asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.tables import saved

BRANCHES = 8
SAMPLE = 50_000  # vectors that the tree is fitted on
LEAF_ROWS = 1000  # rows that a leaf should hold
LEAST_SAMPLED = 16  # sampled vectors that a leaf needs, which bounds the number of leaves
CHUNK_ROWS = 5_000  # rows of one leaf that are compared in one group
CHUNK_QUERIES = 5_000  # queries that visit one leaf and are answered in one group
FIRST_VISITS = 8  # leaves whose best rows set the score that rows of further leaves must reach
CALIBRATION = 200  # queries held against all vectors


@dataclass
class VectorTree:
    """Centroids of all nodes, each node's children and, for leaves, the leaf's number."""

    longest: float
    centroids: np.ndarray
    children: list[list[int]]
    leaves: list[int]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf in which each vector is stored: the nearest child at every branch."""
        points, found = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                found[rows] = self.leaves[node]
            elif len(rows):
                nearest = _distances(points[rows], self.centroids[self.children[node]]).argmin(axis=1)
                waiting += [(child, rows[nearest == at]) for at, child in enumerate(self.children[node])]
        return found

    def visits(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """The first ``most`` leaves of each query, in best-bin-first order."""
        far = _distances(np.column_stack([queries, np.zeros(len(queries))]), self.centroids)
        every = []
        for distance in far:
            queue, order = [(0.0, 0)], []
            while queue and len(order) < most:
                _, node = heappop(queue)
                if not self.children[node]:
                    order.append(self.leaves[node])
                for child in self.children[node]:
                    heappush(queue, (distance[child], child))
            every.append(order)
        return every


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)


def grow_tree(sample: np.ndarray, longest: float, leaves: int) -> VectorTree:
    """Split the largest cluster by k-means into up to BRANCHES parts until there are ``leaves`` leaves."""
    tree = VectorTree(longest, np.zeros((0, sample.shape[1] + 1)), [[]], [0])
    points = tree.lifted(sample)
    centroids, random = [points.mean(axis=0)], np.random.default_rng(0)
    open_, closed = [(-len(points), 0, np.arange(len(points)))], 0
    while open_ and len(open_) + closed < leaves:
        _, node, rows = heappop(open_)
        own = points[rows]
        centres = np.unique(own[random.permutation(len(own))[: 4 * BRANCHES]], axis=0)
        centres = centres[random.permutation(len(centres))[:BRANCHES]]
        for _ in range(8):
            nearest = _distances(own, centres).argmin(axis=1)
            centres = np.array([own[nearest == at].mean(axis=0) for at in range(len(centres)) if np.any(nearest == at)])
        nearest = _distances(own, centres).argmin(axis=1)
        parts = [rows[nearest == at] for at in range(len(centres))]
        if len(own) < 2 * LEAST_SAMPLED or sum(len(p) > 0 for p in parts) < 2:
            closed += 1  # too few or equal vectors: a leaf for good
            continue
        for centre, part in zip(centres, parts):
            tree.children[node].append(len(centroids))
            heappush(open_, (-len(part), len(centroids), part))
            centroids.append(centre)
            tree.children.append([])
    tree.centroids = np.array(centroids)
    ends = [node for node, below in enumerate(tree.children) if not below]
    tree.leaves = [ends.index(node) if not below else -1 for node, below in enumerate(tree.children)]
    return tree


def _best(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` rows nearest to each query among these rows, without the query itself and rows below its ``least`` score."""
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
    parts = []
    for query, vector, least, near in zip(queries["vec_id"], queries["vector"], queries["least"], np.stack(queries["vector"]) @ vectors.T):
        near[ids == query] = -np.inf
        edge = max(least, np.partition(near, -count)[-count] if len(near) > count else -np.inf)
        chosen = np.flatnonzero(near >= edge - 1e-9 * (1 + abs(edge)) if np.isfinite(edge) else near > -np.inf)  # with all that might tie with the last one
        if not len(chosen):
            continue
        chosen = chosen[ids[chosen] != query]
        scores = (vectors[chosen] * vector).sum(axis=1)  # the same sum for equal vectors, wherever they are
        first = np.lexsort((ids[chosen], -scores))[:count]
        parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen][first], "score": scores[first]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_neighbours(embeddings: DataFrame, every: int = 20, count: int = 20, recall: float = 0.97) -> DataFrame:
    """Rows (query_id, rank, vec_id, score, leaves_visited): the ``count`` nearest of each query.

    Queries are the vectors whose vec_id is divisible by ``every``; all others
    and the other queries are candidates. Ties go to the smaller vec_id.
    Vectors that are null, all zero, of another length than most, or hold a null
    or non-finite component take no part, nor do rows without vec_id; repeated
    rows count once. Fewer candidates than ``count`` are all returned. Tables
    without usable vectors give no rows; other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    given = embeddings.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).dropDuplicates(["vec_id"])
    given = saved(given.withColumn("width", F.size("vector")), "vectors")
    width = given.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if width is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double, leaves_visited int")
    rows = given.where(F.col("width") == width["width"]).drop("width")
    total, longest = width["count"], rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    share = min(1.0, SAMPLE / total)
    sampled = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(SAMPLE + SAMPLE // 10)
    sample = np.array([r["vector"] for r in sampled.orderBy("vec_id").select("vector").collect()] or [[1.0] * width["width"]])
    tree = grow_tree(sample, longest, max(1, min(total // LEAF_ROWS, len(sample) // LEAST_SAMPLED)))
    leaves = sum(leaf >= 0 for leaf in tree.leaves)

    def stored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.leaf_of(np.stack(batch["vector"])) if len(batch) else [])

    index = saved(rows.mapInPandas(stored, "vec_id long, vector array<double>, leaf int"), "leaves")
    queries = rows.where(F.col("vec_id") % every == 0)

    trial = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION).toPandas().assign(least=-np.inf)

    def exhaustive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _best(trial, batch, count).merge(batch[["vec_id", "leaf"]], on="vec_id")

    true = _ranked(index.mapInPandas(exhaustive, f"{schema}, leaf int"), count).toPandas() if len(trial) else pd.DataFrame()
    visited = leaves
    if len(true):
        place = {q: {leaf: at for at, leaf in enumerate(order)} for q, order in zip(trial["vec_id"], tree.visits(np.stack(trial["vector"]), leaves))}
        needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
        visited = int(needed[int(np.ceil(recall * len(needed))) - 1])

    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.visits(np.stack(batch["vector"]), visited) if len(batch) else [])

    plans = saved(queries.mapInPandas(planned, "vec_id long, vector array<double>, leaf array<int>"), "plans")
    visits = plans.select("vec_id", "vector", F.posexplode("leaf").alias("visit", "leaf"))
    # Rows and queries of a busy leaf are dealt over groups, so that each row meets each query in exactly one of them.
    chunks = index.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    parts = visits.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK_QUERIES).cast("int").alias("parts"))
    groups = saved(chunks.join(parts, "leaf"), "groups")
    number = F.xxhash64("vec_id")
    dealt = index.join(groups, "leaf").withColumn("chunk", F.pmod(number, "chunks").cast("int"))
    candidates = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = visits.join(groups, "leaf").withColumn("part", F.pmod(number, "parts").cast("int"))
    asked = own.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    asked = asked.toDF(*asked.columns)  # columns of its own, as both sides come from the same groups

    def compared(own: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        return _best(own, stored, count) if len(own) and len(stored) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def searched(visits: DataFrame) -> DataFrame:
        return visits.groupBy("leaf", "chunk", "part").cogroup(candidates.groupBy("leaf", "chunk", "part")).applyInPandas(compared, schema)

    found = saved(_ranked(searched(asked.where(F.col("visit") < FIRST_VISITS).withColumn("least", F.lit(float("-inf")))), count).drop("rank"), "first")
    if visited > FIRST_VISITS:
        full = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == count).drop("n")
        further = asked.where(F.col("visit") >= FIRST_VISITS).join(full, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        found = found.unionAll(searched(further))
    return _ranked(found, count).select("query_id", "rank", "vec_id", "score", F.lit(visited).alias("leaves_visited"))
