"""Merkle manifest of a dataset: one root that stands for all rows, and a proof for each row.

Rows are leaves of one tree per language; the trees' roots are the leaves of a
top tree. Two consecutive nodes hash to their parent, and a last one alone to
its own. Trees are cut into aligned subtrees of BLOCK_LEVELS levels, and the
roots of the subtrees are in turn the leaves of a smaller tree. A subtree's
digests are stored in van Emde Boas order: the top half of the levels first,
then each subtree below it, and so on within the parts. A path from a leaf to
the root then reads few stretches of memory, whatever their size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.tables import running_total, saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 10  # a block holds up to 1,024 leaves and 2,047 digests of 32 bytes
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its UTF-8 length, a colon and the value, or ``-`` if null."""
    written = (field.cast("string") for field in fields)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in written)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat_ws("", step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, one after the other."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.coalesce(step["left"], step["right"], F.lit(""))), ""), 256)


@cache
def addresses(levels: int, depth: int) -> np.ndarray:
    """Places of the nodes of one depth (the root has 0) in the layout of a complete tree, from left to right."""
    if levels == 1:
        return np.zeros(1, np.int64)
    top = levels // 2
    if depth < top:
        return addresses(top, depth)
    below = 2**top - 1 + np.arange(2**top) * (2 ** (levels - top) - 1)
    return (below[:, None] + addresses(levels - top, depth - top)).ravel()


def laid_out(leaves: list[bytes], height: int) -> np.ndarray:
    """The digests of a subtree over up to 2 ** height leaves; places without a node stay zero."""
    nodes, level = np.zeros((2 ** (height + 1) - 1, 32), np.uint8), leaves
    for depth in range(height, -1, -1):
        nodes[addresses(height + 1, depth)[: len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, 32)
        level = [sha256(b"".join(level[at : at + 2]).hex().encode()).digest() for at in range(0, len(level), 2)]
    return nodes


def siblings(nodes: np.ndarray, height: int, size: int, leaf: int) -> list[dict]:
    """The sibling on each level from a leaf to the subtree's root; both sides are None where a node is alone."""
    steps = []
    for depth in range(height, 0, -1):
        other = leaf ^ 1
        found = nodes[addresses(height + 1, depth)[other]].tobytes().hex() if other < size else None
        steps.append({"left": found if other < leaf else None, "right": found if other > leaf else None})
        leaf, size = leaf // 2, (size + 1) // 2
    return steps


def _height(total: Column) -> Column:
    """Levels above the leaves of a block: as many as the tree has, BLOCK_LEVELS at most."""
    return F.when(total > 1, F.least(F.length(F.bin(total - 1)), F.lit(BLOCK_LEVELS))).otherwise(0)


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    first = rows.iloc[0]
    nodes = laid_out(list(map(bytes.fromhex, rows["digest"])), int(first["height"]))
    return pd.DataFrame({"tree": [first["tree"]], "block": [first["block"]], "total": [first["total"]], "digest": [nodes[0].tobytes().hex()], "nodes": [nodes.tobytes()]})


def _proved(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each leaf's proof to leaves (tree, place, total, digest, more), and give the roots (tree, root) of all trees."""
    cut = leaves.withColumn("block", F.shiftright("place", BLOCK_LEVELS)).withColumn("height", _height(F.col("total")).cast("int"))
    own = cut.select("tree", "block", "place", "total", "height", "digest")
    blocks = saved(own.groupBy("tree", "block").applyInPandas(_block, "tree string, block long, total long, digest string, nodes binary"), "blocks")

    def looked_up(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        height, start = int(rows["height"].iloc[0]), int(rows["block"].iloc[0]) << BLOCK_LEVELS
        nodes = np.frombuffer(stored["nodes"].iloc[0], np.uint8).reshape(-1, 32)
        return rows.assign(proof=[siblings(nodes, height, len(rows), int(place) - start) for place in rows["place"]])

    stored = blocks.select("tree", "block", "nodes")
    proved = cut.groupBy("tree", "block").cogroup(stored.groupBy("tree", "block")).applyInPandas(looked_up, f"{_ddl(cut)}, proof {PROOF}")
    if blocks.where(F.col("total") > 2**BLOCK_LEVELS).isEmpty():
        return proved.drop("block", "height"), blocks.select("tree", F.col("digest").alias("root"))
    parents = F.ceil(F.col("total") / 2**BLOCK_LEVELS).cast("long")
    above, roots = _proved(blocks.select("tree", F.col("block").alias("place"), parents.alias("total"), "digest"))
    further = above.select("tree", F.col("place").alias("block"), F.col("proof").alias("further"))
    return proved.join(further, ["tree", "block"]).withColumn("proof", F.concat("proof", "further")).drop("block", "height", "further"), roots


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in frame.schema)


def merkle_manifest(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, leaf, subroot, root, proof and the ``carried`` columns.

    ``proof`` holds the sibling on each level from the leaf to the root, on the
    left or on the right; ``folded_root`` gives the root again from both. Trees
    ascend by lang (null first), leaves by doc_id (null first) and then by
    digest, so equal tables have equal roots however they are stored. Repeated
    rows are leaves of their own. Columns other than FIELDS are not covered; an
    empty table gives an empty result and has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    kept = F.struct(F.col("doc_id"), *carried)
    hashed = documents.select(tree.alias("tree"), "doc_id", leaf_digest(*map(F.col, FIELDS)).alias("digest"), kept.alias("kept"))
    placed = running_total(hashed, ["tree"], ["doc_id", "digest"], name="place").drop("doc_id")
    totals = placed.groupBy("tree").agg(F.count("*").alias("total"))
    leaves, subroots = _proved(saved(placed.join(totals, "tree"), "leaves"))
    subroots = saved(subroots, "subroots")
    placed = running_total(subroots, [], ["tree"], name="place").withColumn("total", F.lit(subroots.count()).cast("long"))
    tops, roots = _proved(placed.select(F.lit("").alias("tree"), "place", "total", F.col("root").alias("digest"), F.col("tree").alias("lower")))
    tops = tops.select(F.col("lower").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("upper"))
    found = roots.first()
    root = F.lit(found["root"] if found else None).cast("string").alias("root")
    kept = (F.col("kept")[c].alias(c) for c in carried)
    return leaves.join(tops, "tree").select("kept.doc_id", F.col("digest").alias("leaf"), "subroot", root, F.concat("proof", "upper").alias("proof"), *kept)
