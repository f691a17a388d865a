"""Document quality from word vectors by random indexing and a small neural network.

Every word has a sparse random index vector. A word's own vector sums the index
vectors of its neighbours over the whole corpus, so words that occur in the
same surroundings lie close to each other. A document is the mean and the
spread of its words' vectors, and how often it repeats a word at once. A network with one hidden layer turns that into a
chance of good quality, and a temperature fitted on documents that the network
has not seen keeps the chance honest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[a-z0-9_\x80-\xff]+|[^a-z0-9_\x80-\xff\s]+")  # letters and digits, or signs, in lower-cased UTF-8
PLACES = 2**15  # words are hashed to so many places, so the vectors' size does not depend on the vocabulary
DIMENSIONS = 32
INPUTS = 2 * DIMENSIONS + 1  # of the network
NEIGHBOURS = (1, 2)  # distances at which words count as neighbours
CHUNK = 1_000_000  # words, about, that are counted at once
TRAINING_DOCUMENTS = 20_000
HIDDEN = 32
STEPS = 500
BATCH = 1024


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The dimensions in which each place's index vector holds +1 and -1."""
    random = np.random.default_rng(11)
    plus, minus = random.integers(0, DIMENSIONS, PLACES), random.integers(0, DIMENSIONS - 1, PLACES)
    return plus, minus + (minus >= plus)


def word_places(text: str | None) -> np.ndarray:
    """The places of a text's words, in order."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(PLACES)).astype(np.int64)


def contexts(texts: list[np.ndarray]) -> np.ndarray:
    """Per place, the sum of the index vectors of all neighbours in these texts (given by their words' places)."""
    plus, minus = index_vectors()
    places, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), list(map(len, texts)))
    sums = np.zeros(PLACES * DIMENSIONS, np.int64)
    for distance in NEIGHBOURS:
        near = np.flatnonzero(owner[distance:] == owner[:-distance])
        before, after = places[near], places[near + distance]
        for own, other in ((before, after), (after, before)):
            sums += np.bincount(own * DIMENSIONS + plus[other], minlength=sums.size) - np.bincount(own * DIMENSIONS + minus[other], minlength=sums.size)
    return sums.reshape(PLACES, DIMENSIONS)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """One vector of length 1 (or 0, if never seen) for every place, from the neighbours of all words of all documents."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, waiting, size = np.zeros((PLACES, DIMENSIONS), np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(word_places(text))
                size += len(waiting[-1])
                if size >= CHUNK:
                    sums += contexts(waiting)
                    waiting, size = [], 0
        if waiting:
            sums += contexts(waiting)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"place": seen, "context": list(sums[seen].astype(float))})

    sums = documents.select("text").mapInPandas(counted, "place int, context array<double>")
    total = sums.groupBy("place").agg(vector_to_array(Summarizer.sum(array_to_vector("context"))).alias("context"))
    vectors = np.zeros((PLACES, DIMENSIONS), np.float32)
    for row in total.collect():  # PLACES rows at most
        vectors[row["place"]] = row["context"]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the vectors of a text's words, and the share of words that repeat the one before; zeros without words."""
    words = word_places(text)
    again = np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words))
    places, counts = np.unique(words, return_counts=True)
    share = (counts / max(1, counts.sum())).astype(np.float32)
    mean = share @ vectors[places]
    return np.concatenate([mean, np.sqrt(np.maximum(share @ vectors[places] ** 2 - mean**2, 0)), [again]])


@dataclass
class QualityNetwork:
    """Word vectors, the two layers over standardised inputs, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        return np.maximum((inputs - self.centre) / self.scale @ first + bias, 0) @ second + offset[0]

    def chances(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(vectors: np.ndarray, inputs: np.ndarray, labels: np.ndarray) -> QualityNetwork:
    """Fit both layers on four fifths of the rows and the temperature on the rest."""
    random = np.random.default_rng(3)
    width = inputs.shape[1]
    layers = [random.normal(size=(width, HIDDEN)) * np.sqrt(2 / width), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    network = QualityNetwork(vectors, inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, layers)
    order = random.permutation(len(inputs))
    unseen, seen = order[: len(order) // 5], order[len(order) // 5 :]
    moments, speeds = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
    for step in range(1, STEPS + 1):
        rows = random.choice(seen, min(BATCH, len(seen)), replace=False)
        x = (inputs[rows] - network.centre) / network.scale
        hidden = np.maximum(x @ layers[0] + layers[1], 0)
        miss = (_sigmoid(hidden @ layers[2] + layers[3][0]) - labels[rows]) / len(rows)
        back = np.outer(miss, layers[2]) * (hidden > 0)
        for values, gradient, moment, speed in zip(layers, (x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ miss + 1e-4 * layers[2], miss.sum(keepdims=True)), moments, speeds):
            moment += 0.1 * (gradient - moment)
            speed += 0.01 * (gradient**2 - speed)
            values -= 0.01 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    if len(unseen):
        logits, own = network.logits(inputs[unseen]), labels[unseen]
        loss = lambda t: -np.log(np.maximum(np.where(own == 1, _sigmoid(logits / t), _sigmoid(-logits / t)), 1e-12)).mean()
        network.temperature = float(min(np.geomspace(0.25, 16, 97), key=loss))
    return network


def train_quality_network(documents: DataFrame, labels: DataFrame) -> QualityNetwork:
    """Word vectors from all documents, and a network fitted on at most TRAINING_DOCUMENTS labelled ones (doc_id, quality 0 or 1).

    If a doc_id has several labels, the lowest counts. Without labels every
    document gets a chance of one half.
    """
    vectors = word_vectors(documents)
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["inputs"] = [pooled(text, vectors).tolist() for text in batch.pop("text")]
            yield batch

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInPandas(featured, f"doc_id {kind}, quality int, inputs array<float>").toPandas()  # bounded by the sample
    if rows.empty:
        return QualityNetwork(vectors, np.zeros(INPUTS), np.ones(INPUTS), [np.zeros((INPUTS, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    rows["first"] = rows["inputs"].map(lambda x: x[0])
    rows = rows.sort_values(["doc_id", "first"])  # the same fit however the tables are stored
    return fit_network(vectors, np.stack(rows["inputs"]).astype(float), rows["quality"].to_numpy())


def score_quality(documents: DataFrame, network: QualityNetwork, least: float = 0.3) -> DataFrame:
    """Per document: doc_id, score (the chance of good quality) and predicted (1 from ``least`` on).

    Only the text counts. A null or empty text is scored as one without words.
    Rows are scored one by one; other columns are ignored.
    """

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inputs = np.array([pooled(text, network.vectors) for text in batch["text"]]).reshape(-1, INPUTS)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": network.chances(inputs)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(scored, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= least).cast("int"))
