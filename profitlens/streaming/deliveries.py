"""Keep the table of filing deliveries up to date while postings stream in.

A late posting can join two deliveries into one or turn a later delivery's
lines into restated ones, so a delivery is never closed and no watermark drops
anything. Each micro-batch stores its postings, bucketed by ticker, and works
out anew all deliveries of the tickers it brought. Re-delivered postings are
recognised when the store is read, so the stream itself keeps no state. Both
tables are written per batch id: a batch replayed after a stop replaces its
own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profitlens.operators.deliveries import DELIVERY_COLUMNS, POSTING_COLUMNS, filing_deliveries, timed_postings
from profitlens.streaming.ledger_upsert import BatchVersionedTable, posting_stream

TICKER_BUCKETS = 32


class DeliveryStore:
    """The postings seen so far, and per batch all deliveries of the tickers it brought."""

    def __init__(self, spark: SparkSession, path: str):
        root = path.rstrip("/")
        self.postings = BatchVersionedTable(spark, f"{root}/postings", POSTING_COLUMNS, list(POSTING_COLUMNS), bucket_by="ticker", buckets=TICKER_BUCKETS)
        self.deliveries = BatchVersionedTable(spark, f"{root}/deliveries", DELIVERY_COLUMNS, ["ticker", "started_at"])

    def current(self) -> DataFrame:
        """Each ticker's deliveries as of the latest batch that brought postings of it."""
        rows = self.deliveries.versions()
        latest = rows.groupBy("ticker").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["ticker", "batch_id"]).select(*DELIVERY_COLUMNS)

    def apply(self, postings: DataFrame, batch_id: int, gap_minutes: int) -> None:
        """Store one micro-batch and renew the deliveries of its tickers, reading only their buckets."""
        self.postings.write_batch(timed_postings(postings), batch_id)
        brought = self.postings.versions().where(F.col("batch_id") == batch_id)
        buckets = [row[0] for row in brought.select("bucket").distinct().collect()]  # TICKER_BUCKETS numbers at most
        history = self.postings.read(buckets).join(brought.select("ticker").distinct(), "ticker", "left_semi")
        self.deliveries.write_batch(filing_deliveries(history, gap_minutes), batch_id)


def start_filing_deliveries(
    spark: SparkSession, folder: str, store_path: str, checkpoint: str, gap_minutes: int = 60,
    file_glob: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the deliveries at ``store_path`` current."""
    store = DeliveryStore(spark, store_path)
    writer = posting_stream(spark, folder, file_glob, max_files_per_trigger).writeStream
    writer = writer.foreachBatch(lambda postings, batch_id: store.apply(postings, batch_id, gap_minutes))
    writer = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/deliveries")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def run_filing_deliveries(
    spark: SparkSession, folder: str, store_path: str, checkpoint: str, gap_minutes: int = 60,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every posting available now and return the current deliveries."""
    query = start_filing_deliveries(spark, folder, store_path, checkpoint, gap_minutes, file_glob, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return DeliveryStore(spark, store_path).current()
