"""Writers for scored tables and exports.

Scored tables are written partitioned by their period column and sorted by
ticker inside each file. Rows are dealt out by hash, so the plan that makes
them runs once (ranges would need a sample first). Adaptive execution then
splits a period by its size, so the number of writing tasks grows with the
rows. Writes use ``overwrite`` so a rerun replaces the table instead of adding
to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.sources.tables import TABLE_COLUMNS, typed


def write_sorted_table(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    sort_by: list[str],
    fmt: str = "parquet",
) -> None:
    """Write ``df`` sorted by ``sort_by`` (within ``partition_by`` folders), replacing ``path``."""
    order = ([partition_by] if partition_by else []) + sort_by
    # Static overwrite replaces the whole table even if the session prefers dynamic partition overwrite.
    dealt = df.hint("rebalance", F.col(partition_by or sort_by[0]))
    writer = dealt.sortWithinPartitions(*order).write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_table_back(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read a table written by :func:`write_sorted_table` with declared column types."""
    ddl = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
    return typed(spark.read.schema(ddl).parquet(path), columns)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def input_files(spark: SparkSession, root: str) -> frozenset[tuple[str, int, int]]:
    """Path, size and modification time of every file of the input tables in ``root``."""
    found = set()
    for name in TABLE_COLUMNS:
        fs, path = hadoop_fs(spark, f"{root.rstrip('/')}/{name}.parquet")
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                file = files.next()
                found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return frozenset(found)


def write_single_csv(df: DataFrame, folder: str, file_name: str, order_by: list[str]) -> str:
    """Write ``df`` as one CSV file with a header at ``folder/file_name``, replacing it.

    The frame is sorted and coalesced to one partition (meant for report-sized
    outputs such as one period's table). Spark writes into a staging folder made
    for this call; its single part file is then renamed into place and the
    staging folder removed.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.orderBy(*order_by).coalesce(1).write.mode("overwrite").option("header", True).csv(staging)
    fs, staging_path = hadoop_fs(spark, staging)
    jvm = spark.sparkContext._jvm
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move export to {target}")
    fs.delete(staging_path, True)
    return target.toString()
