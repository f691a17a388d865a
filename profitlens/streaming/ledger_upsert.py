"""Keep the current ledger up to date from a stream of postings.

Design:

* The postings folder is read with Structured Streaming (any file order, any
  number of files per micro-batch, no watermark: a posting for a quarter
  years back is still applied).
* ``dropDuplicates(posting_id)`` keeps the ids seen so far in the state store,
  so a re-delivered posting changes nothing, whichever batch it arrives in.
* A streaming aggregation keeps, per ledger line, the latest posting and the
  number of distinct postings. This state *is* the current ledger; it lives in
  the checkpoint, partitioned by line across executors (RocksDB keeps it on
  local disk, not in memory).
* ``update`` output mode emits only the lines a batch changed. Each batch's
  changed lines are written to ``<table>/batch_id=<n>``, overwriting that one
  folder, so replaying a batch after a failure writes the same rows again
  (exactly once). Reading the table resolves each line to its row from the
  latest batch (merge on read).
* Postings that fail validation are appended to a quarantine table by a second
  query with its own checkpoint (the file sink commits each batch once).

A stop at any point and a restart with the same checkpoint resume from the
last committed batch; the final table equals the batch resolution of the same
postings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitlens.operators.ledger import LINE_KEY, quarantine_reason, valid_postings
from profitlens.sources.sinks import hadoop_fs
from profitlens.sources.tables import LEDGER_POSTINGS_COLUMNS, table_path, typed

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CURRENT_LEDGER_COLUMNS = {
    "ticker": "string", "year": "int", "quarter": "int", "keycode": "string",
    "value": "double", "posted_at": "timestamp", "posting_id": "bigint", "revisions": "bigint",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on executor disk) unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def postings_source(spark: SparkSession, root: str) -> dict[str, str]:
    """Where a stream finds the postings table of ``root``: ``folder``, and ``file_glob`` if the table is a single file.

    A table written by Spark is a folder of files. A stream cannot watch a
    single file, so for that form it watches ``root`` for the file's name.
    """
    fs, path = hadoop_fs(spark, table_path(root, "ledger_postings"))
    if fs.getFileStatus(path).isDirectory():
        return {"folder": path.toString()}
    return {"folder": root, "file_glob": path.getName()}


def posting_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ledger postings under ``folder`` as a stream, typed like the batch table."""
    batch_reader = spark.read
    stream_reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        stream_reader = stream_reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream_reader = stream_reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    schema = batch_reader.parquet(folder).schema
    return typed(stream_reader.schema(schema).parquet(folder), LEDGER_POSTINGS_COLUMNS)


def new_postings(postings: DataFrame) -> DataFrame:
    """Postings not seen before (by id); the seen ids are kept in the state store."""
    return postings.dropDuplicates(["posting_id"])


def line_updates(postings: DataFrame) -> DataFrame:
    """Streaming current ledger: per changed line, its latest posting and revision count."""
    lines = valid_postings(new_postings(postings)).select(
        *LINE_KEY,
        F.struct("posted_at", "posting_id", F.nanvl("value", F.lit(None).cast("double")).alias("value")).alias("posting"),
    )
    agg = lines.groupBy(*LINE_KEY).agg(F.max("posting").alias("latest"), F.count(F.lit(1)).alias("revisions"))
    return agg.select(
        *LINE_KEY,
        F.col("latest.value").alias("value"),
        F.col("latest.posted_at").alias("posted_at"),
        F.col("latest.posting_id").alias("posting_id"),
        "revisions",
    )


class BatchVersionedTable:
    """A table upserted by micro-batches and resolved on read (merge on read).

    Each batch writes its rows to ``<path>/batch_id=<n>`` (overwriting only
    that folder, so a replayed batch is idempotent). Reading keeps, for every
    key, the row from the latest batch that wrote the key.

    With ``bucket_by`` the rows of each batch are also split into
    ``bucket=<k>`` folders by a hash of that column, so a reader interested in
    a few entities can prune the folders of all other buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: dict[str, str], key: list[str],
        bucket_by: str | None = None, buckets: int = 64,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.key = key
        self.bucket_by = bucket_by
        self.buckets = buckets

    def bucket_of(self, column: str | None = None):
        return F.pmod(F.xxhash64(F.col(column or self.bucket_by)), F.lit(self.buckets)).cast("int")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*self.columns)
        target = f"{self.path}/batch_id={batch_id}"
        if self.bucket_by:
            # Each bucket is dealt over its share of the shuffle partitions, so a full first load uses every task.
            share = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)
            slot = F.pmod(F.hash(self.bucket_by), F.lit(share))
            bucketed = out.withColumn("bucket", self.bucket_of()).repartition("bucket", slot)
            # Static overwrite: a replayed batch replaces every bucket folder of its earlier attempt.
            writer = bucketed.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy("bucket").parquet(target)
        else:
            out.write.mode("overwrite").parquet(target)

    def exists(self) -> bool:
        fs, p = hadoop_fs(self.spark, self.path)
        return fs.exists(p)

    def versions(self, buckets: list[int] | None = None) -> DataFrame:
        """Every written row with its ``batch_id``; ``buckets`` limits the read to those bucket folders."""
        ddl = ", ".join(f"`{n}` {t}" for n, t in self.columns.items()) + ", batch_id bigint"
        if self.bucket_by:
            ddl += ", bucket int"
        if not self.exists():
            return self.spark.createDataFrame([], ddl)
        rows = self.spark.read.schema(ddl).parquet(self.path)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(*buckets))
        return rows

    def latest_batch(self) -> int | None:
        """The largest batch id written so far (one aggregated row), or None for an empty table."""
        return self.versions().agg(F.max("batch_id")).collect()[0][0]

    def compact(self, target: str) -> "BatchVersionedTable":
        """Write the current rows to a new table at ``target`` as one batch and return that table.

        The batch id is one below the latest, so batches that a restarted
        stream writes into the new table afterwards still win, and a replay of
        the latest batch does not overwrite the compacted rows. The old folders are
        left in place; whoever owns them removes them once nothing reads them.
        """
        compacted = BatchVersionedTable(self.spark, target, self.columns, self.key, self.bucket_by, self.buckets)
        latest = self.latest_batch()
        if latest is not None:
            compacted.write_batch(self.read(), latest - 1)
        return compacted

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows: for each key, the version from the latest batch."""
        values = [c for c in self.columns if c not in self.key]
        latest = self.versions(buckets).groupBy(*self.key).agg(F.max(F.struct("batch_id", *values)).alias("_row"))
        return latest.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*self.columns)


def start_ledger_upsert(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    quarantine_path: str,
    line_codes: DataFrame,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the upsert query and the quarantine query; returns both handles."""
    use_rocksdb_state(spark)
    table = BatchVersionedTable(spark, table_path, CURRENT_LEDGER_COLUMNS, LINE_KEY)
    postings = posting_stream(spark, folder, file_glob, max_files_per_trigger)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        table.write_batch(updates, batch_id)

    writer = line_updates(postings).writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/ledger")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    upsert_query = writer.queryName(f"ledger_upsert_{uuid.uuid4().hex[:8]}").start()

    # Only rejected postings reach the state store, so it does not hold the ids of the whole ledger again.
    rejected = new_postings(quarantine_reason(postings, line_codes).where(F.col("reason").isNotNull()))
    rejected = rejected.select("posting_id", "ticker", "year", "quarter", "keycode", "value", "posted_at", "source", "reason")
    qwriter = rejected.writeStream.outputMode("append").format("parquet").option("path", quarantine_path)
    qwriter = qwriter.option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
    qwriter = qwriter.trigger(availableNow=True) if available_now else qwriter.trigger(processingTime="10 seconds")
    return [upsert_query, qwriter.start()]


def run_ledger_upsert(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint: str,
    quarantine_path: str,
    line_codes: DataFrame,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every posting available now, wait for it, and return the current ledger table."""
    for query in start_ledger_upsert(
        spark, folder, table_path, checkpoint, quarantine_path, line_codes, file_glob, max_files_per_trigger
    ):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return BatchVersionedTable(spark, table_path, CURRENT_LEDGER_COLUMNS, LINE_KEY).read()
