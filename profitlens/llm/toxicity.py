"""Toxicity grades by cumulative-link ordinal regression on sparse word counts.

One score per document, a weighted sum of its word features, is held against
ordered thresholds; every grade shares the same weights. The expected grade
is the sum of the chances of passing each threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(4, 9)  # letters of the word beginnings that stand for inflected forms
GRADES = 3
TRAINING_DOCUMENTS = 10_000
VOCABULARY = 500
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.01  # of the toxic training documents, for a telling word
LEAST_SURPRISE = 4.0  # standard deviations by which a word must prefer toxic documents


def word_features(word: str) -> list[str]:
    """A word and its beginnings, which end in a star."""
    return [word, *(word[:letters] + "*" for letters in STEMS if letters <= len(word))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Word weights, shared by all grades, and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def __post_init__(self):
        self.beginnings = {feature.rstrip("*")[: STEMS[0]] for feature in self.weights}

    def features(self, text: str | None) -> Counter:
        """How often each weighted feature occurs in a text."""
        words = Counter(word for word in WORD.findall((text or "").lower()) if word[: STEMS[0]] in self.beginnings)
        counts: Counter = Counter()
        for word, count in words.items():
            for feature in word_features(word):
                if feature in self.weights:
                    counts[feature] += count
        return counts

    def chances(self, text: str | None) -> np.ndarray:
        """The chance of each grade from 1 up being reached."""
        score = sum(self.weights[feature] * np.log1p(count) for feature, count in sorted(self.features(text).items()))
        return _sigmoid(score - self.thresholds)


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood weights and thresholds of P(grade >= k) = sigmoid(features @ weights - threshold k)."""
    weights = np.full(features.shape[1], 0.5)
    thresholds = np.arange(1.0, GRADES + 1)
    speeds = [np.zeros_like(weights), np.zeros_like(thresholds)]
    for _ in range(steps):
        score = features @ weights
        edges = np.column_stack([np.ones(len(score)), _sigmoid(score[:, None] - thresholds), np.zeros(len(score))])
        rows = np.arange(len(score))
        upper, lower = edges[rows, grades], edges[rows, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        slope_upper, slope_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.array([slope_lower[grades == k].sum() - slope_upper[grades == k + 1].sum() for k in range(GRADES)])
        for values, gradient, speed in zip((weights, thresholds), (features.T @ (slope_upper - slope_lower) / len(score) - 1e-4 * weights, by_threshold / len(score)), speeds):
            speed += 0.1 * (gradient**2 - speed)
            values += 0.05 * gradient / (np.sqrt(speed) + 1e-5)
        thresholds[:] = np.maximum.accumulate(thresholds + np.arange(GRADES) * 1e-6)
    return weights, thresholds


def train_toxicity(documents: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the model on at most TRAINING_DOCUMENTS labelled documents (doc_id, toxic 0 or 1).

    Toxic documents get a grade from 1 to 3 by how many telling words they
    hold, in three groups of equal size. Telling words (or
    beginnings of words, as many languages inflect them) prefer toxic documents
    by LEAST_SURPRISE standard deviations and occur in enough of them; equal
    texts count once. Without such words no document is toxic.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").distinct().cache()
    size, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / size if size else 0.0

    def distinct_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((kind, feature) for kind, text in zip(batch["toxic"], batch["text"]) for feature in {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)})
            yield pd.DataFrame(list(found), columns=["toxic", "feature"])

    telling = []
    if 0 < share < 1:
        surprise = (F.col("hits") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share))
        seen = sample.mapInPandas(distinct_features, "toxic int, feature string").groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
        best = seen.where(F.col("hits") >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic)).withColumn("surprise", surprise).where(F.col("surprise") >= LEAST_SURPRISE)
        telling = sorted(r["feature"] for r in best.orderBy(F.desc("surprise"), "feature").limit(VOCABULARY).collect())
    if not telling:
        sample.unpersist()
        return OrdinalModel({}, np.full(GRADES, 40.0))
    finder = OrdinalModel(dict.fromkeys(telling, 1.0), np.zeros(GRADES))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [dict(finder.features(text)) for text in batch["text"]]})

    rows = sample.mapInPandas(counted, "toxic int, found map<string,int>").collect()  # bounded by the sample and the vocabulary
    sample.unpersist()
    place = {word: at for at, word in enumerate(telling)}
    counts = np.zeros((len(rows), len(telling)), np.float32)
    for at, row in enumerate(rows):
        for word, count in row["found"].items():
            counts[at, place[word]] = count
    is_toxic = np.array([r["toxic"] for r in rows]) == 1
    total = counts.sum(axis=1)
    grades = np.where(is_toxic, 1 + np.searchsorted(np.quantile(total[is_toxic], [1 / 3, 2 / 3]), total), 0)
    weights, thresholds = fit_ordinal(np.log1p(counts), grades)
    return OrdinalModel(dict(zip(telling, weights.tolist())), thresholds)


def grade_toxicity(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """Per document: doc_id, expected severity (0 to 3), most likely grade and whether it is toxic (grade 1 or more is likelier than not).

    A null or empty text has no words and is graded like any text without
    telling words. Rows are graded one by one; other columns are ignored.
    """

    def graded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = np.array([model.chances(text) for text in batch["text"]]).reshape(-1, GRADES)
            exact = -np.diff(np.column_stack([np.ones(len(chances)), chances, np.zeros(len(chances))]), axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": chances.sum(axis=1), "grade": exact.argmax(axis=1), "toxic": chances[:, 0] >= 0.5})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(graded, f"doc_id {kind}, severity double, grade int, toxic boolean")
