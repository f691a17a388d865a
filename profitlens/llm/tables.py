"""Reading corpus tables, cutting lineage through the shared folder, finding rows by key in place, and running totals over any number of tasks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.session import output_path

MAP_BITS = 32_768  # of one bitmap, as Spark builds them
BITS_PER_KEY = 32  # over the bitmaps of all groups: about 3 % of other keys share a bit with one of a single group, 12 % if there are four
MOST_MAPS = 8_192  # bitmaps of 4 KB that are sent to every task


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new table in the shared folder and read them back.

    Later steps start from these files, so a lost executor never repeats what
    led to them, and a value that depends on the physical layout (such as a
    partition number) is fixed once.
    """
    path = output_path(frame.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def possible_groups(rows: DataFrame, keyed: DataFrame, number: int) -> DataFrame:
    """Add ``groups``: the groups, from 0 to ``number`` - 1, that ``keyed`` (key, group) may hold the row's ``key`` in.

    Every task gets a bitmap of hashed keys for each group, so the rows stay
    where they are. The groups that hold a key are always found; keys that
    share a bit can add another. So no group is certain to mean none, and a
    key known to have one group has it for certain if one is found. Only the
    other rows need a join. The bitmaps have a largest size: beyond it more
    keys share bits, and more rows are left to that join.
    """
    maps = max(1, min(MOST_MAPS // number, keyed.count() * BITS_PER_KEY // (number * MAP_BITS) + 1))
    place = F.pmod(F.xxhash64("key"), F.lit(maps * MAP_BITS))
    part, bit = F.floor(place / MAP_BITS).alias("part"), place % MAP_BITS
    # Dealt first, so that each bitmap is built once and not in every task.
    dealt = keyed.select(part, bit.alias("bit"), "group").repartition("part")
    built = dealt.groupBy("part").agg(F.array(*(F.bitmap_construct_agg(F.when(F.col("group") == g, F.col("bit"))) for g in range(number))).alias("maps"))
    byte = lambda bits: F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.array(*(F.when(F.getbit(byte(F.col("maps")[g]), (bit % 8).cast("int")) == 1, F.lit(g)) for g in range(number)))
    return rows.withColumn("part", part).join(F.broadcast(built), "part", "left").select(*rows.columns, F.array_compact(held).alias("groups"))


def running_total(frame: DataFrame, group: Sequence[str], order: Sequence[str], value: Column | None = None, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` (default 1) over the rows of the same group that come earlier in ``order``.

    Rows are dealt out by ranges of (group, order), so a group with most of the
    rows spreads over all tasks; only one total per range and group is summed
    across ranges. Group columns must not hold nulls. Rows that are equal in
    all of ``order`` are placed one after the other in no fixed order.
    """
    spark = frame.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in (*group, *order)]
    dealt = saved(
        frame.withColumn("_value", (F.lit(1) if value is None else value).cast("long"))
        .repartitionByRange(ranges, *keys)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("_range", *group)
        .agg(F.sum("_value").alias("_sum"))
        .select("_range", *group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(starts, ["_range", *group])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .select(*frame.columns, name)
    )
