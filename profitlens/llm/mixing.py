"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected ``target / source size`` times. The
running sum of these expectations, plus one random offset, crosses an integer
boundary for every copy that the mix takes. Documents are summed in order of
size, so each stretch of similar sizes contributes its share and the words
taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.tables import possible_groups, running_total, saved

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of (source, size): its number, size and target.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the size of the whole corpus. A target stops at three times its source's
    size and the excess goes to the other sources by weight. With the sources
    in order of how soon they reach their limit, the limited ones come first,
    so running sums over the sources give the common level. Sources may be
    as many as web domains: no task needs to hold them all.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    numbered = running_total(totals, [], ["last", "source"], name="before").withColumn("source_no", F.col("before") + 1)
    weighed = numbered.withColumn("weight", F.col("before") % 3 + 1).withColumn("limit", MOST_COPIES * F.col("source_size")).withColumn("reached", F.col("limit") / F.col("weight"))
    limited = running_total(weighed.drop("before"), [], ["reached", "source_no"], F.col("limit"), "limits")
    ordered = saved(running_total(limited, [], ["reached", "source_no"], F.col("weight"), "weights"), "sources")
    size, weight = ordered.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (F.lit(size) - F.col("limits")) / (F.lit(weight) - F.col("weights"))
    common = ordered.agg(F.max(F.when(level * F.col("weight") <= F.col("limit"), level))).first()[0]
    return ordered.select("source", "source_no", "source_size", F.least(F.col("limit").cast("double"), F.lit(common).cast("double") * F.col("weight")).alias("target"))


def _crossings(offset: Column) -> Column:
    """Integer boundaries that the running sum of expected copies crosses at this document."""
    rate = F.col("target") / F.nullif(F.col("source_size"), F.lit(0))
    crossed = F.floor(rate * (F.col("earlier") + 1) + offset) - F.floor(rate * F.col("earlier") + offset)
    return F.coalesce(F.least(crossed, F.lit(MOST_COPIES)), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target, copies, taken and text_crc32.

    Size is the number of words (null text: 0). A source without words has
    target 0 and gives no copies. Repeated rows are drawn one by one; a null
    source is a source of its own; other columns are ignored; an empty table
    gives an empty result. The same rows and seed give the same mix, however
    the table is split into files.
    """
    sizes = saved(
        documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")),
        "sizes",
    )
    targets = saved(source_targets(sizes).withColumnRenamed("source", "known"), "targets")
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["known"])).drop("known", "source")
    ordered = running_total(numbered, ["source_no"], ["size", "doc_id", "text_crc32"], name="earlier")
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(2**20)) / 2**20
    return ordered.withColumn("copies", _crossings(offset)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "text_crc32"
    )


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The documents themselves, each repeated as often as the mix takes it; all columns stay.

    Rows that agree in doc_id and text share one decision.
    """
    decision = saved(mix_sources(documents, seed).groupBy("doc_id", "text_crc32").agg(F.max("copies").cast("int").alias("copies")), "copies")
    # The row travels as a whole, so no name of its columns can clash.
    rows = documents.select(F.col("doc_id").alias("id"), F.crc32(F.coalesce("text", F.lit(""))).alias("crc"), F.struct("*").alias("row"))
    keyed = decision.select(F.xxhash64("doc_id", "text_crc32").alias("key"), F.col("copies").alias("group"))
    found = possible_groups(rows.withColumn("key", F.xxhash64("id", "crc")), keyed, MOST_COPIES + 1)
    # Every document has one number of copies; only where several are possible is it looked up.
    clear = found.where(F.size("groups") == 1).select("row", F.col("groups")[0].alias("copies"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("crc") == F.col("text_crc32"))
    unclear = found.where(F.size("groups") > 1).join(decision, same).select("row", "copies")
    return clear.unionAll(unclear).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
