"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of five-word shingles. Equal sets form one class, which
takes part once. Independent trees branch the classes by selected minwise
tokens: similar sets tend to follow the same path. A node small enough is
compared exhaustively on sketches; a larger one branches by its tree's next
tokens. The candidates found are then compared on their full sets, so every
link is exact; the number of trees makes missing one unlikely.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.components import connected_components
from profitlens.llm.tables import possible_groups, saved

SHINGLE_WORDS = 5
SKETCH_TOKENS = 128
TREES = 12  # a pair at a threshold of 0.85 follows one path of two tokens with 0.85^2, and misses all twelve in 2e-7
DEPTHS = (1, 2, 4, 8)  # tokens after which a tree's nodes are looked at
MISSED = 0.001  # pairs at the threshold that may not meet in any of the deepest nodes
SMALL_NODE = 500
BLOCK = 500
MOST_SENT = 500_000  # ids of candidates, of 24 bytes, that are sent to every task; more are joined by a shuffle
REPRESENTATIVES = 8  # members of a large group, about, that are compared with all others first
#: Four standard deviations of a sketch's estimate; what it lets through is compared exactly.
SKETCH_MARGIN = 0.13
MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, SKETCH_TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def paths(percent: int) -> list[list[int]]:
    """The tokens that each tree branches by: as many trees as members of crowded nodes need."""
    followed = (percent / 100) ** DEPTHS[-1]
    trees = max(TREES, math.ceil(math.log(MISSED) / math.log1p(-followed))) if followed < 1 else TREES
    return [np.random.default_rng(tree).permutation(SKETCH_TOKENS)[: DEPTHS[-1]].tolist() for tree in range(trees)]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles; fewer words count as one shingle.

    A-Z are lower-cased and words are separated by ASCII white space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashed[at : at + len(rolled)]
    rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled * np.uint64(0xBF58476D1CE4E5B9))


def sketch(hashes: np.ndarray) -> bytes:
    """The minwise token of each of the sketch's hash functions, as 32-bit values."""
    least = np.full(SKETCH_TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[at : at + 1024, None] * MULTIPLIERS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4").tobytes()


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(text) for text in batch.pop("text")]
        batch["n_shingles"] = [len(s) for s in sets]
        batch["same"] = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        batch["sketch"] = [sketch(s) if len(s) else None for s in sets]
        # One byte of each token is enough to compare two sketches: different tokens agree in 1 of 256 cases.
        batch["marks"] = [own[::4] if own else None for own in batch["sketch"]]
        yield batch


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Whole groups of rows that are sorted by ``key``, also where batches cut them."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if rest and rest[0][key].iloc[0] != keys[0]:
            yield pd.concat(rest)
            rest = []
        for start, end in zip(cuts, cuts[1:-1]):
            part = batch.iloc[start:end]
            yield pd.concat([*rest, part]) if rest else part
            rest = []
        rest.append(batch.iloc[cuts[-2] :])
    if rest:
        yield pd.concat(rest)


def _spanning(linked: np.ndarray, nodes: np.ndarray) -> Iterator[tuple]:
    """One link for each node but the first of every component of a symmetric 0/1 matrix."""
    open_ = np.ones(len(nodes), bool)
    for root in range(len(nodes)):
        if not open_[root]:
            continue
        open_[root], reached = False, [root]
        while reached:
            for at in np.flatnonzero(linked[reached.pop()] & open_):
                open_[at] = False
                reached.append(at)
                yield nodes[root], nodes[at]


def _similar_sketches(threshold: float):
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, "key"):
            tokens = np.frombuffer(b"".join(group["marks"]), np.uint8).reshape(len(group), SKETCH_TOKENS)
            equal = np.zeros((len(group), len(group)), np.uint8)
            for column in tokens.T:
                equal += column[:, None] == column
            links = list(_spanning(equal >= (threshold - SKETCH_MARGIN) * SKETCH_TOKENS, group["node"].to_numpy()))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return compared


def _similar_sets(percent: int):
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, "key"):
            group = group.drop_duplicates("node")
            sets = [shingles(text) for text in group["text"]]
            sizes = np.array([len(s) for s in sets])
            owners = np.repeat(np.arange(len(sets)), sizes)
            _, members = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(members, kind="stable")
            owners, members = owners[order], members[order]
            shared = np.zeros((len(sets), len(sets)), np.float32)  # exact for counts below 2^24
            width = 4096
            for first in range(0, int(members[-1]) + 1, width):
                start, end = np.searchsorted(members, [first, first + width])
                holds = np.zeros((len(sets), width), np.float32)
                holds[owners[start:end], members[start:end] - first] = 1
                shared += holds @ holds.T
            union = sizes[:, None] + sizes - shared
            links = list(_spanning(100 * shared.astype(np.int64) >= percent * union.astype(np.int64), group["node"].to_numpy()))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return compared


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes whose sketches look similar, found by the trees.

    Members of a node that stays large after four tokens are branched by more
    trees, since two similar sets seldom share all eight tokens of a path.
    """
    tokens = paths(percent)

    def key(depth: int) -> Column:
        own = (f"substring(sketch, 4 * get(array({', '.join(str(p[level]) for p in tokens)}), tree) + 1, 4)" for level in range(depth))
        return F.expr(f"xxhash64({depth}, tree, {', '.join(own)})")

    def trees(members: DataFrame, number: int) -> DataFrame:
        return members.select("node", "sketch", F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias("tree"))

    rows = trees(classes, TREES)
    entries = rows.select("node", key(1).alias("key"))
    small, links = [], None
    for depth, deeper in zip(DEPTHS, (*DEPTHS[1:], None)):
        nodes = saved(entries.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1"), "nodes")
        small.append(entries.join(nodes.where(F.col("size") <= SMALL_NODE), "key", "left_semi").select("key", "node"))
        large = nodes.where(F.col("size") > SMALL_NODE)
        crowds = large.count()
        if not crowds:
            break
        # There is one at most for every SMALL_NODE entries, so the entries seldom need a shuffle to meet them.
        large = F.broadcast(large) if crowds <= MOST_SENT else large
        if deeper is None:  # sets that share so many tokens are candidates without a look at their sketches
            links = entries.join(large, "key").select(F.col("first").alias("a"), F.col("node").alias("b"))
        elif deeper == DEPTHS[-1]:
            # Saved, so its size is known: the sketches are shuffled only if there are many such members.
            crowded = saved(entries.join(large, "key", "left_semi").select("node").distinct(), "crowded")
            entries = trees(classes.join(crowded, "node", "left_semi"), len(tokens)).select("node", key(deeper).alias("key"))
        else:
            # Both keys come from the class's own row, so keys are shuffled and sketches are not.
            further = rows.select("node", key(depth).alias("parent"), key(deeper).alias("key"))
            entries = further.join(large.withColumnRenamed("key", "parent"), "parent", "left_semi").select("node", "key")
    # The nodes of all depths are compared in one pass: their keys differ.
    members = reduce(DataFrame.unionAll, small).join(classes.select("node", "marks"), "node").select("key", "node", "marks")
    similar = members.repartition("key").sortWithinPartitions("key").mapInPandas(_similar_sketches(percent / 100), "a long, b long")
    return similar.unionAll(links) if links else similar


def _confirmed(texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of the classes whose full sets are similar, among the classes of each group (node, component).

    ``texts`` holds a text of every node. Groups are cut into blocks of about
    BLOCK classes. Each block is compared in itself and with a few
    representatives of its group, which connects nearly all of a group of near
    copies. Only classes still apart from their group's largest part are then
    compared with all its blocks: a link that is left has one of them at an end.
    """

    def linked(pairs: DataFrame) -> DataFrame:
        whole = texts.join(pairs, "node").repartition("key").sortWithinPartitions("key")
        return saved(whole.mapInPandas(_similar_sets(percent), "a long, b long"), "confirmed")

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    number = F.pmod(F.xxhash64("node"), F.lit(1 << 40))
    dealt = saved(groups.join(sizes, "component").withColumn("blocks", blocks).withColumn("block", (number % F.col("blocks")).cast("int")), "dealt")
    known = (F.col("blocks") > 1) & (F.floor(number / F.col("blocks")) % F.floor(F.col("size") / REPRESENTATIVES) == 0)
    seen = F.explode(F.when(known, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    first = linked(dealt.withColumn("at", seen).select("node", F.xxhash64("component", "at").alias("key")))
    connected = connected_components(first)

    large = dealt.where("blocks > 1").join(connected.withColumnRenamed("component", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    parts = large.groupBy("component", "part").agg(F.count("*").alias("members"))
    most = parts.groupBy("component").agg(F.max(F.struct("members", "part"))["part"].alias("most"))
    apart = saved(large.join(most, "component").where("part <> most").select("node", "component", "blocks"), "apart")
    if apart.isEmpty():
        return connected
    rows = apart.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rows"))
    own = apart.join(rows, "component").select("node", "component", F.pmod(F.xxhash64("node", F.lit(1)), "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    every = dealt.join(rows, "component").select("node", "component", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), "block")
    return connected_components(first.unionAll(linked(own.unionAll(every).select("node", F.xxhash64("component", "row", "block").alias("key")))))


def _judged(documents: DataFrame, percent: int) -> DataFrame:
    """Per document: doc_id, text_hash, n_shingles, and the first (doc_id, text_hash) of its component, or null if it is alone."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    hashed = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    rows = saved(hashed.mapInPandas(_sketched, f"doc_id {kind}, text_hash long, n_shingles long, same binary, sketch binary, marks binary"), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    classes = saved(
        rows.where("same is not null")
        .groupBy("same")
        .agg(first, F.first("sketch").alias("sketch"), F.first("marks").alias("marks"), F.count("*").alias("rows"))
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    groups = saved(connected_components(_candidates(classes, percent)), "groups")
    wanted = saved(groups.join(classes, "node").select("node", F.col("first.doc_id").alias("own_id"), F.col("first.text_hash").alias("own_hash")), "wanted")
    sent = F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted
    own = hashed["doc_id"].eqNullSafe(sent["own_id"]) & (F.col("text_hash") == F.col("own_hash"))
    texts = saved(hashed.join(sent, own).select("node", "text"), "candidates")
    components = _confirmed(texts, groups, percent)
    changed = classes.join(components, "node", "left").where("rows > 1 or component is not null").select("same", F.coalesce("component", "node").alias("component"), "first")
    firsts = changed.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(changed.select("same", "component").join(firsts, "component"), "same", "left").select("doc_id", "text_hash", "n_shingles", "first")


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets' intersection is at least
    ``percent`` hundredths of their union; a component's id is its smallest
    doc_id, and only that document is kept. Texts without words (or null) are
    linked with nothing. Different texts under one doc_id are judged one by
    one. A row without doc_id takes its component from its equals; without
    any, its component_id is null and it is kept. Other columns are ignored; an
    empty table gives an empty result.
    """
    return _judged(documents, percent).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.doc_id") == F.col("doc_id"), F.col("first.doc_id").isNull()).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One document of every component, the one with the smallest doc_id; all columns stay.

    Of rows that agree in doc_id and text one stays, and a row without doc_id
    goes if it is alike to another.
    """
    id_, hash_ = F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit("")))
    key = F.concat_ws(" ", F.col("text_hash"), F.col("doc_id").cast("string"))
    other = F.col("first").isNotNull() & ~(id_.eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")))
    # Rows that come twice are alike to each other or have no words.
    alike = _judged(documents, percent).where("first is not null or n_shingles = 0").groupBy(key.alias("key"))
    changed = saved(alike.agg(F.bool_or(other).alias("removed"), F.count("*").alias("rows")).where("removed or rows > 1"), "changed")
    # The row travels as a whole, so no name of its columns can clash.
    keyed = documents.select(F.concat_ws(" ", hash_, id_.cast("string")).alias("key"), F.struct("*").alias("row"))
    found = possible_groups(keyed, changed.select("key", F.lit(0).alias("group")), 1)
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    left = found.where(F.size("groups") > 0).join(changed.where("removed"), "key", "left_anti").withColumn("place", place).where("place = 1")
    return found.where(F.size("groups") == 0).select("row").unionAll(left.select("row")).select("row.*")
