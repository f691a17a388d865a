"""Token counts by byte-pair merging, without producing token ids.

The vocabulary comes from a SentencePiece BPE model file. A text's tokens are
what remains of its characters after merging: the adjacent pair with the best
score merges first, the leftmost on ties, until no pair is in the vocabulary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
WORDS_REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class PairMerger(dict):
    """Counts the tokens of text chunks; as a dict, it remembers the counts of short words.

    Words are stored without their leading space mark. The store is emptied
    when full, so its memory is bounded.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ordinary = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        self.costs = {model.id_to_piece(i): -model.get_score(i) for i in ordinary}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.costs):
            raise ValueError("the vocabulary has pieces that span words")

    def __missing__(self, word: str) -> int:
        count = self.merged(SPACE + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= WORDS_REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def merged(self, chunk: str) -> int:
        """Initial symbols minus merges; a character outside the vocabulary counts as its UTF-8 bytes."""
        costs = self.costs
        symbols: list[str | None] = list(chunk)
        size = len(symbols)
        heap = [(costs[pair], at, pair) for at, pair in enumerate(map(add, chunk, chunk[1:])) if pair in costs]
        heapify(heap)
        following = list(range(1, size + 1))
        previous = list(range(-1, size - 1))
        symbols.append(None)  # what follows the last symbol
        merges = 0
        while heap:
            _, at, pair = heappop(heap)
            left, right = symbols[at], symbols[following[at]]
            if left is None or right is None or left + right != pair:
                continue  # one of the two has merged with another neighbour since
            merges += 1
            symbols[at], symbols[following[at]] = pair, None
            after = following[at] = following[following[at]]
            if after < size:
                previous[after] = at
                longer = pair + symbols[after]
                if longer in costs:
                    heappush(heap, (costs[longer], at, longer))
            before = previous[at]
            if before >= 0:
                longer = symbols[before] + pair
                if longer in costs:
                    heappush(heap, (costs[longer], before, longer))
        more_bytes = 0 if chunk.isascii() else sum(len(c.encode()) - 1 for c in chunk if c not in costs)
        return size - merges + more_bytes

    def count(self, text: str) -> int:
        """Tokens of a whole text. No piece spans words, so words are counted one by one."""
        if not text:
            return 0
        if "  " not in text and SPACE not in text and text[-1] != " " and text[0] != " ":
            return sum(map(self.__getitem__, text.split(" ")))
        chunks = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        return sum(self[c[1:]] if c[0] == SPACE and c[1:2] != SPACE and len(c) > 1 else self.merged(c) for c in chunks)


@lru_cache(maxsize=1)
def pair_merger(model_file: str) -> PairMerger:
    """One merger for all tasks that a Python worker runs."""
    return PairMerger(model_file)


def count_tokens(documents: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it exceeds ``limit`` tokens.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names. A null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows are counted one by one; other columns are ignored; a null
    doc_id stays null. No shuffle: each task reads its own texts once.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merger = pair_merger(model_file)
        for batch in batches:
            batch["n_tokens"] = [merger.count(text) for text in batch.pop("text")]
            yield batch

    texts = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return texts.mapInPandas(counted, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
