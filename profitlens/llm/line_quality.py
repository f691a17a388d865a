"""Document quality from line labels: a conditional random field marks each line as content or boilerplate.

The field has one weight per line feature and one per pair of neighbouring
labels. Viterbi decoding finds a document's best sequence of labels, and the
share of its words in content lines decides whether it stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
SPACES = b" \t\n\x0b\x0c\r"
FEWEST_WORDS = 50
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 200  # training documents have at most so many lines
FEATURES = ("always", "symbols", "exclamations", "capitals", "digits", "repeated words", "word length", "short", "full stop", "seen before")


def line_features(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    """Values between 0 and 1 for the names in FEATURES."""
    length = len(line) or 1
    count = len(words) or 1
    return (
        1.0,
        min(1.0, 4 * (len(line) - len(line.translate(None, SYMBOLS))) / length),
        min(1.0, line.count(b"!") / count),
        (len(line) - len(line.translate(None, UPPER))) / length,
        (len(line) - len(line.translate(None, b"0123456789"))) / length,
        1 - len(set(words)) / count if words else 0.0,
        min(1.0, length / count / 20),
        1.0 if len(words) < 4 else 0.0,
        1.0 if line[-1:] in (b".", b"!", b"?", b":") else 0.0,
        1.0 if seen else 0.0,
    )


def _lines(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word counts of the lines with a word, and how many of them equal an earlier line."""
    seen: set[bytes] = set()
    features, counts, repeats = [], [], 0
    for line in text.split(b"\n"):
        if words := line.split():
            features.append(line_features(line, words, line in seen))
            counts.append(len(words))
            repeats += line in seen
            seen.add(line)
    return np.array(features, np.float32).reshape(-1, len(FEATURES)), np.array(counts, np.int64), repeats


@dataclass
class LineField:
    """Weights for the label ``boilerplate`` (1) against ``content`` (0), and for pairs of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best label sequence, by Viterbi's recursion."""
        (stay0, to1), (to0, stay1) = self.pairs.tolist()
        content, boilerplate, back = 0.0, 0.0, []
        for at, score in enumerate((features @ self.weights).tolist()):
            if at:
                from0, from1 = content, boilerplate
                back.append((from1 + to0 > from0 + stay0, from1 + stay1 > from0 + to1))
                content, boilerplate = max(from0 + stay0, from1 + to0), max(from0 + to1, from1 + stay1)
            boilerplate += score
        labels = [int(boilerplate > content)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return np.array(labels[::-1][: len(features)], dtype=np.int64)


def _gradient(field: LineField, lines: list[np.ndarray], labels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected counts, for documents in order of falling length, all of them a line at a time."""
    lengths = np.array([len(x) for x in lines])
    scores = np.zeros((len(lines), lengths[0], 2))
    for row, features in enumerate(lines):
        scores[row, : len(features), 1] = features @ field.weights
    active = [int(np.sum(lengths > at)) for at in range(lengths[0])]
    forward, backward = scores.copy(), np.zeros_like(scores)
    for at in range(1, lengths[0]):
        n = active[at]
        forward[:n, at] += np.logaddexp.reduce(forward[:n, at - 1, :, None] + field.pairs, axis=1)
    for at in range(lengths[0] - 2, -1, -1):
        n = active[at + 1]
        backward[:n, at] = np.logaddexp.reduce(field.pairs + (scores[:n, at + 1] + backward[:n, at + 1])[:, None, :], axis=2)
    total = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)
    likely = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
    weights, pairs = np.zeros_like(field.weights), np.zeros((2, 2))
    for row, (features, own) in enumerate(zip(lines, labels)):
        weights += (own - likely[row, : len(own)]) @ features
        np.add.at(pairs, (own[:-1], own[1:]), 1)
    for at in range(1, lengths[0]):
        n = active[at]
        joint = forward[:n, at - 1, :, None] + field.pairs + (scores[:n, at] + backward[:n, at])[:, None, :] - total[:n, None, None]
        pairs -= np.exp(joint).sum(axis=0)
    return weights, pairs


def _fit(lines: list[np.ndarray], labels: list[np.ndarray], steps: int, chained: bool) -> LineField:
    """Maximum likelihood with a small penalty, by gradient steps of adaptive size."""
    field = LineField(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    speed = [np.zeros(len(FEATURES)), np.zeros((2, 2))]
    size = sum(map(len, lines))
    for _ in range(steps):
        for at, (values, gradient) in enumerate(zip((field.weights, field.pairs), _gradient(field, lines, labels))):
            gradient = gradient / size - 1e-4 * values
            speed[at] = 0.9 * speed[at] + 0.1 * gradient**2
            if chained or at == 0:
                values += 0.2 * gradient / (np.sqrt(speed[at]) + 1e-4)
    return field


def train_line_field(documents: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on at most TRAINING_DOCUMENTS labelled documents (doc_id, quality 0 or 1).

    Labels are per document. A first fit without neighbours tells which lines
    of poor documents look poor themselves; the field is then fitted to those
    line labels. Without poor documents everything counts as content.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [_lines((text or "").encode("utf-8", "surrogatepass"))[0] for text in batch["text"]]
            rows = [(id_, quality, x.tobytes()) for id_, quality, x in zip(batch["doc_id"], batch["quality"], features) if 0 < len(x) <= TRAINING_LINES]
            yield pd.DataFrame(rows, columns=["doc_id", "quality", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInPandas(featured, f"doc_id {kind}, quality int, features binary").collect()  # bounded by the two parameters
    rows = sorted(rows, key=lambda r: (-len(r["features"]), r["doc_id"]))
    lines = [np.frombuffer(r["features"], np.float32).reshape(-1, len(FEATURES)) for r in rows]
    poor = [r["quality"] == 0 for r in rows]
    if not any(poor):
        return LineField(np.where(np.arange(len(FEATURES)) == 0, -1.0, 0.0), np.zeros((2, 2)))
    first = _fit(lines, [np.full(len(x), int(bad)) for x, bad in zip(lines, poor)], 60, chained=False)
    own = [(x @ first.weights > 0).astype(np.int64) * bad for x, bad in zip(lines, poor)]
    return _fit(lines, own, 80, chained=True)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more in the text."""
    if len(words) < 4:
        return 0
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    factor = np.uint64(0x9E3779B97F4A7C15)
    runs = (hashed[:-2] * factor + hashed[1:-1]) * factor + hashed[2:]
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.concatenate([counts[which] > 1, [False, False]])
    again[1:] |= again[:-1].copy()
    again[2:] |= np.concatenate([counts[which] > 1])[: len(words) - 2]
    return int(again.sum())


def judge_quality(documents: DataFrame, field: LineField, least_content: float = 0.5) -> DataFrame:
    """All columns of ``documents`` plus word and line counts, base_failed, content_share and kept.

    A document fails the base rules with fewer than 50 words or with over half
    of its words in repeated runs of three. Of the others, those with at least
    ``least_content`` of their words in content lines are kept. A null text
    has no words and fails. Rows are judged one by one; columns whose names
    clash with an added one are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                raw = (text or "").encode("utf-8", "surrogatepass")
                words = raw.split()
                features, line_words, repeats = _lines(raw)
                word_chars = len(text or "") - (len(raw) - len(raw.translate(None, SPACES)))
                content = float(line_words[field.decode(features) == 0].sum() / len(words)) if words else 0.0
                rows.append((len(words), word_chars, len(raw) - len(raw.translate(None, SYMBOLS)), repeats, _repeated_words(words), content))
            yield batch.assign(**{name: list(column) for name, column in zip([*counts, "content_share"], zip(*rows))}) if rows else batch.reindex(columns=[*batch.columns, *counts, "content_share"])

    own = documents.drop(*counts, "content_share", "base_failed", "kept")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        own.mapInPandas(judged, f"{schema}, {', '.join(f'{c} long' for c in counts)}, content_share double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))
    )


def content_documents(documents: DataFrame, field: LineField) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with exactly their own columns."""
    plain = [c if c == "text" else f"column_{at}" for at, c in enumerate(documents.columns)]
    kept = judge_quality(documents.toDF(*plain), field).where("kept")
    return kept.select(*plain).toDF(*documents.columns)
