"""Hard negatives for contrastive training, from exact integer inner products.

Anchors and candidates are cut into tiles, and each pair of tiles is one
product of integer matrices, by Strassen's recursion: seven products of halves
instead of eight. Each tile keeps short heaps of its best rows per anchor, which
are merged across tiles: first an anchor's positives, then, for the window of
scores that each positive opens, the rows of other labels within it.
"""

from __future__ import annotations

from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.tables import saved

SMALLEST = 16  # a matrix with a side of so many rows or fewer is multiplied as it is
ANCHOR_ROWS = 1024
TILE_ROWS = 2048


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices, with odd sides padded by zeros on the way down."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALLEST:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = strassen(a11 + a22, b11 + b22)
    lower, upper = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    right, left = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    out = np.empty((rows, columns), np.int64)
    out[:r, :c] = both + left - upper + strassen(a12 - a22, b21 + b22)
    out[:r, c:] = right + upper
    out[r:, :c] = lower + left
    out[r:, c:] = both - lower + right + strassen(a21 - a11, b11 + b12)
    return out


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Inner products of every anchor with every row; shorter vectors end in zeros."""
    width = max(map(len, (*anchors["vector"], *rows["vector"])))

    def matrix(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), width), np.int64)
        for at, vector in enumerate(vectors):
            out[at, : len(vector)] = vector
        return out

    return strassen(matrix(anchors["vector"]), np.ascontiguousarray(matrix(rows["vector"]).T))


def _first(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` best rows (score, id) of those at the places ``among``: higher scores first, ties by smaller id."""
    if len(among) > count:
        edge = np.partition(scores[among], -count)[-count]
        among = among[scores[among] >= edge]
    return [(score, -id_) for score, id_ in nlargest(count, zip(scores[among].tolist(), (-ids[among]).tolist()))]


def _merged(found: DataFrame, group: list[str], score: str, id_: str, count: int) -> DataFrame:
    """The best ``count`` rows of each group over all tiles, with their rank; each task first keeps as many itself."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), id_)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose vec_id is divisible by ``every``. A score is the
    inner product of two vectors whose components were multiplied by ``scale``
    and rounded down; it is exact while it fits 64 bits. An anchor's positives
    are the best ``positives`` other rows of its label. For each of them, the
    best ``negatives`` rows of other labels are returned whose score is within
    ``window`` percent of the positive's. Ties go to the smaller vec_id, and all
    rows there are come back if they are fewer. Rows with a null vec_id, label
    or vector, or with a null or non-finite component, take no part; of rows
    that share a vec_id the smallest (label, vector) counts. Shorter vectors
    end in zeros. Other columns are ignored; no anchors give no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    exact = F.transform(vector, lambda x: F.floor(x * scale).cast("long"))
    given = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    once = given.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), exact.alias("vector"))).alias("own"))
    rows = saved(once.select("vec_id", "own.label", "own.vector"), "vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    blocks, tiles = max(1, -(-anchors.count() // ANCHOR_ROWS)), max(1, -(-rows.count() // TILE_ROWS))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int):
        """Rows in tiles by their id, repeated for each tile of the other side."""
        every_other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        placed = frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(other, every_other)
        return placed.toDF(*placed.columns).groupBy("block", "tile")  # columns of its own, as both sides come from the same rows

    def nearest_alike(own: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        found = []
        for label in np.intersect1d(own["label"], tile["label"]) if len(own) and len(tile) else ():
            alike, among = own[own["label"] == label], tile[tile["label"] == label]
            ids = among["vec_id"].to_numpy()
            for anchor, scores in zip(alike["vec_id"], _scores(alike, among)):
                found += [(anchor, score, id_) for score, id_ in _first(scores, ids, np.flatnonzero(ids != anchor), positives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_score", "positive_id"])

    def within_windows(own: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(tile):
            ids, labels = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
            for anchor, label, opened, scores in zip(own["vec_id"], own["label"], own["positives"], _scores(own, tile)):
                for positive in opened:
                    score = int(positive["positive_score"])
                    least, most = -(-window[0] * score // 100), window[1] * score // 100
                    inside = np.flatnonzero((scores >= least) & (scores <= most) & (labels != label))
                    found += [(anchor, positive["positive_id"], score, *best) for best in _first(scores, ids, inside, negatives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_score", "negative_id"])

    candidates = dealt(rows, "tile", tiles, "block", blocks)
    alike = dealt(anchors, "block", blocks, "tile", tiles).cogroup(candidates).applyInPandas(nearest_alike, "anchor_id long, positive_score long, positive_id long")
    best = _merged(alike, ["anchor_id"], "positive_score", "positive_id", positives)
    opened = saved(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_score long, negative_id long"
    found = dealt(anchors.join(opened, "vec_id"), "block", blocks, "tile", tiles).cogroup(candidates).applyInPandas(within_windows, schema)
    return _merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
