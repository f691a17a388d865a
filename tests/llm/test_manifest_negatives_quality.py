"""Hard negatives, the Merkle manifest and quality scores against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.llm import hard_negatives as mining
from profitlens.llm import merkle_manifest as merkle
from profitlens.llm.word_vectors import score_quality, train_quality_network


def test_strassen_equals_the_plain_product():
    rng = np.random.default_rng(4)
    for shape in [(1, 1, 1), (17, 33, 50), (64, 64, 64), (100, 7, 90)]:
        a, b = rng.integers(-(10**6), 10**6, shape[:2]), rng.integers(-(10**6), 10**6, shape[1:])
        assert np.array_equal(mining.strassen(a, b), a @ b)


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(mining, "TILE_ROWS", 60)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 8)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4, 12))[rng.integers(0, 4, 400)] + rng.normal(size=(400, 12)) * 0.4
    vectors[50:90] = vectors[50]  # equal scores
    labels = rng.integers(0, 3, 400)
    rows = [(i, [float(x) for x in v], int(label), "own") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1, ""), (1010, [1.0], None, ""), (1020, [float("nan")] * 12, 1, ""), (1030, [None] * 12, 1, ""), (None, [1.0] * 12, 1, ""), rows[3]]
    found = mining.hard_negatives(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank string"), every=10).collect()
    exact, expected = np.floor(vectors * 256).astype(np.int64), []
    for anchor in range(0, 400, 10):
        scores = exact @ exact[anchor]
        order = np.lexsort((np.arange(400), -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            inside = [i for i in order if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            expected += [(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(inside[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and expected
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert mining.hard_negatives(empty).count() == 0


@pytest.mark.parametrize("levels", [2, 10])
def test_every_proof_leads_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", None]), rng.choice(["en", "en", "vi", "é", None]), i if i % 5 else None, rng.choice([None, "", "text é", "x" * 3000]), "own") for i in range(75)]
    rows += [rows[4], (None, None, "solo", None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, root string")
    found = merkle.merkle_manifest(documents).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    leaf = lambda row: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], row[4])))

    def top(level):
        while len(level) > 1:
            level = [digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        return level[0]

    trees: dict = {}
    for row in rows:
        trees.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    roots = {lang: top([own for _, own in sorted(trees[lang])]) for lang in sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))}
    assert len(found) == len(rows) and {r["root"] for r in found} == {r["folded"] for r in found} == {top(list(roots.values()))}
    assert {r["subroot"] for r in found} == set(roots.values()) and sorted(r["leaf"] for r in found) == sorted(map(leaf, rows))
    assert merkle.merkle_manifest(documents.limit(0)).count() == 0


def test_quality_scores_hold_on_unseen_documents(spark):
    rng = random.Random(7)
    plain = ["river", "stone", "window", "garden", "letter", "market", "silver", "morning"]
    text = lambda good: " ".join(rng.choice(plain) + rng.choice("abcdef") + ("" if good else rng.choice(["$$$", "###", " |"])) for _ in range(60))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(450)] + [(900, None, 1), (901, "", 0), (None, "river", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = train_quality_network(documents, documents.where("doc_id < 300").select("doc_id", "quality"))
    scored = {r["doc_id"]: r for r in score_quality(documents, network).collect()}
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in scored.values())
    assert np.mean([scored[i]["predicted"] == quality for i, _, quality in rows[300:450]]) >= 0.95
    unlabelled = train_quality_network(documents, documents.limit(0).select("doc_id", "quality"))
    assert {r["score"] for r in score_quality(documents, unlabelled).collect()} == {0.5}
    assert score_quality(documents.limit(0), network).count() == 0
