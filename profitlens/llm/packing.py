"""Packing tokenised documents into training windows by the sum-of-squares rule.

Each document's ids end with a separator. Full windows are cut off its front;
the rest goes to the open window whose fill level keeps the sum of squared
counts of open windows per level smallest. That rule keeps many different gaps
on offer, so later pieces close windows exactly.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits text before merging, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SEPARATOR = 1


class ByteLevelIds:
    """Token ids of texts, as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    def of(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@lru_cache(maxsize=1)
def byte_level_ids(ranks_file: str) -> ByteLevelIds:
    """One encoder for all tasks that a Python worker runs."""
    return ByteLevelIds(ranks_file)


class LevelArray:
    """Open windows by fill level, and the sum-of-squares choice among them.

    A piece is (document, start in the document's ids, ids as bytes, number of
    ids of the document). ``place`` and ``finish`` yield windows as lists of pieces.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)  # open windows at each level; level 0 is a new window
        self.windows: dict[int, list[list]] = {}

    def level_for(self, length: int) -> int:
        """The level whose choice adds least to the sum of squared counts; the fullest on ties."""
        levels = self.size - length
        change = 2 * self.counts[length:] + 2  # the level that the window reaches gains one
        change[levels] = 1  # a full window is closed and counts nowhere
        change -= 2 * self.counts[: levels + 1]  # the level that it leaves loses one
        change[0] -= 1  # a new window leaves no level
        usable = self.counts[: levels + 1] > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        return levels - int(np.argmin(change[::-1]))

    def place(self, document: object, ids: bytes) -> Iterator[list]:
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            yield [(document, start, ids[4 * start : 4 * (start + self.size)], total)]
            start += self.size
        if length := total - start:
            level = self.level_for(length)
            window = []
            if level:
                window = self.windows[level].pop()
                self.counts[level] -= 1
            window.append((document, start, ids[4 * start :], total))
            if level + length == self.size:
                yield window
            else:
                self.windows.setdefault(level + length, []).append(window)
                self.counts[level + length] += 1

    def finish(self) -> Iterator[list]:
        """Pour what is left into full windows, cutting pieces to fit; the last ids form windows of a power of two each."""
        pieces = [piece for level in sorted(self.windows, reverse=True) for window in self.windows[level] for piece in window]
        left = sum(len(piece[2]) for piece in pieces) // 4
        window, room = [], 0
        for document, start, ids, total in pieces:
            while ids:
                if not room:
                    room = min(self.size, 1 << (left.bit_length() - 1))
                part, ids = ids[: 4 * room], ids[4 * room :]
                taken = len(part) // 4
                window.append((document, start, part, total))
                start, room, left = start + taken, room - taken, left - taken
                if not room:
                    yield window
                    window = []


def pack_documents(documents: DataFrame, tokenizer_folder: str | None = None, window: int = 2048) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    ``window`` must be a power of two. Every task packs the documents that it
    reads, with no shuffle, and keeps only its open windows in memory. What
    is left at its end is cut to full windows and to shorter ones that are a
    power of two long, so no sequence needs padding. A null text is empty
    and still has its separator; repeated rows are packed one by one; a null
    doc_id stays null; other columns are ignored; no rows give no pieces.

    ``tokenizer_folder`` (default: TOKENIZER_DIR) holds ``byte_bpe_50k.tiktoken``.
    """
    ranks_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    separator = np.array([SEPARATOR], dtype="<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, levels = byte_level_ids(ranks_file), LevelArray(window)
        next_sequence = TaskContext.get().partitionId() << 33

        def rows(windows: Iterator[list]) -> Iterator[tuple]:
            nonlocal next_sequence
            for pieces in windows:
                offset = 0
                for document, start, part, total in pieces:
                    length = len(part) // 4
                    yield document, start, length, zlib.crc32(part), total, next_sequence, offset
                    offset += length
                next_sequence += 1

        for batch in batches:
            placed = (w for doc, text in zip(batch["doc_id"].astype(object), batch["text"]) for w in levels.place(doc, ids.of(text) + separator))
            yield pd.DataFrame(list(rows(placed)), columns=names)
        yield pd.DataFrame(list(rows(levels.finish())), columns=names)

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kinds = [texts.schema["doc_id"].dataType.simpleString(), *["long"] * 6]
    return texts.mapInPandas(packed, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
