"""Rescore only the companies a micro-batch of postings touched.

Each micro-batch of the posting stream:

1. upserts its changed ledger lines (see :mod:`profitlens.streaming.ledger_upsert`);
2. takes the tickers of those lines - the only companies whose scores can change;
3. resolves the current ledger of just those tickers, rebuilds their panel
   and rescores every quarter of them (a restated early quarter moves the
   baselines, and so the scores, of later quarters);
4. writes the rescored rows under ``batch_id=<n>``. Reading resolves each
   ticker to its rows from the latest batch that touched it (as recorded by
   the ledger store), so a company's rows are replaced as a whole and no
   stale row survives.

Work per batch grows with the touched companies' history, not with the whole
ledger; batches are idempotent, so a restart from the checkpoint neither loses
nor double-counts postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitlens.operators.ledger import LINE_KEY, mapped_postings
from profitlens.plans import corporate as corp
from profitlens.sources.tables import Tables
from profitlens.streaming.ledger_upsert import (
    CURRENT_LEDGER_COLUMNS,
    BatchVersionedTable,
    line_updates,
    posting_stream,
    use_rocksdb_state,
)

# Hash buckets of the ledger store: a batch reads only the buckets of the tickers it touched.
TICKER_BUCKETS = 32


class RescoreStore:
    """The two batch-versioned tables the incremental rescoring maintains.

    ``ledger`` holds the changed lines of each batch (bucketed by ticker hash);
    ``scored`` holds, per batch, every scored row of the tickers that batch
    touched. A ticker's current rows are those of the latest batch that
    touched it, which the ledger store records.
    """

    def __init__(self, spark: SparkSession, path: str):
        root = path.rstrip("/")
        self.ledger = BatchVersionedTable(
            spark, f"{root}/ledger", CURRENT_LEDGER_COLUMNS, LINE_KEY, bucket_by="ticker", buckets=TICKER_BUCKETS
        )
        self.scored = BatchVersionedTable(spark, f"{root}/scored", corp.SCORED_TABLE_COLUMNS, corp.SCORED_KEY)

    def scored_table(self) -> DataFrame:
        """Current scored rows: each ticker's rows from the latest batch that touched it."""
        latest = self.ledger.versions().groupBy("ticker").agg(F.max("batch_id").alias("batch_id"))
        rows = self.scored.versions()
        return rows.join(latest, ["ticker", "batch_id"]).select(*corp.SCORED_TABLE_COLUMNS)

    def compact(self, target: str) -> "RescoreStore":
        """Write the current rows of both tables to a new store at ``target`` and return it.

        Both tables get the same batch id, because a ticker's scored rows are
        found by the batch that last touched its ledger lines. A stream
        restarted on the new store goes on as on the old one.
        """
        compacted = RescoreStore(self.ledger.spark, target)
        latest = self.ledger.latest_batch()
        if latest is not None:
            compacted.scored.write_batch(self.scored_table(), latest - 1)
            self.ledger.compact(compacted.ledger.path)
        return compacted


def rescore_batch(store: RescoreStore, tables: Tables, updates: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch: upsert lines, rescore the tickers they belong to.

    Only the ledger buckets of the touched tickers are read. The list of
    buckets is at most ``TICKER_BUCKETS`` small integers, so it is collected
    and applied as a partition filter.
    """
    store.ledger.write_batch(updates, batch_id)
    # The batch frame would be recomputed by a second action; read back what was written instead.
    written = store.ledger.versions().where(F.col("batch_id") == F.lit(batch_id))
    buckets = [r[0] for r in written.select("bucket").distinct().collect()]
    touched = written.select("ticker").distinct()
    current = store.ledger.read(buckets).join(touched, "ticker", "left_semi")
    scored = corp.score_panel(corp.panel_from_ledger(current, tables))
    store.scored.write_batch(corp.scored_table(scored), batch_id)


def start_incremental_rescore(
    spark: SparkSession,
    folder: str,
    tables: Tables,
    store_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the scored table current; ``tables`` supplies line codes and sectors."""
    use_rocksdb_state(spark)
    store = RescoreStore(spark, store_path)
    # Codes that feed no model line change no score; they stay out of the state and the store.
    postings = mapped_postings(posting_stream(spark, folder, file_glob, max_files_per_trigger), tables.line_codes)
    writer = line_updates(postings).writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda updates, batch_id: rescore_batch(store, tables, updates, batch_id))
    writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/rescore")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_incremental_rescore(
    spark: SparkSession,
    folder: str,
    tables: Tables,
    store_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every posting available now and return the maintained scored table."""
    query = start_incremental_rescore(spark, folder, tables, store_path, checkpoint, file_glob, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return RescoreStore(spark, store_path).scored_table()
