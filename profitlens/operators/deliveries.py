"""Filing deliveries: a company's postings that arrive close together belong to one delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.operators.ledger import LINE_KEY, valid_postings

# What tells two postings apart; a re-delivered copy agrees in all of it.
POSTING_COLUMNS = {"ticker": "string", "year": "int", "quarter": "int", "keycode": "string", "posted_at": "timestamp", "posting_id": "bigint"}
DELIVERY_COLUMNS = {
    "ticker": "string", "started_at": "timestamp", "ended_at": "timestamp",
    "postings": "bigint", "quarters": "bigint", "lines": "bigint", "restated_lines": "bigint",
}


def timed_postings(postings: DataFrame) -> DataFrame:
    """Valid postings with a posting time, once each, whatever their value."""
    return valid_postings(postings).where(F.col("posted_at").isNotNull()).select(*POSTING_COLUMNS).distinct()


def filing_deliveries(postings: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """One row per delivery, from postings as :func:`timed_postings` gives them.

    A posting at most ``gap_minutes`` after the ticker's posting before it
    belongs to the same delivery. A line counts as restated if the ticker had
    posted it before the delivery started. Everything is worked out per ticker,
    so the rows are shuffled by ticker once.
    """
    in_time = Window.partitionBy("ticker").orderBy("posted_at")
    waited = F.unix_micros("posted_at") - F.unix_micros(F.lag("posted_at").over(in_time))
    opens = F.when(waited.isNull() | (waited > gap_minutes * 60_000_000), F.col("posted_at"))
    started = postings.withColumn("opens", opens).withColumn("started_at", F.max("opens").over(in_time))
    lines = started.groupBy("ticker", "started_at", "year", "quarter", "keycode").agg(
        F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"), F.count(F.lit(1)).alias("postings")
    )
    known = F.min("first_at").over(Window.partitionBy(*LINE_KEY)) < F.col("started_at")
    return lines.withColumn("known", known).groupBy("ticker", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("postings").alias("postings"),
        F.count_distinct(F.struct("year", "quarter")).alias("quarters"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("known").alias("restated_lines"),
    )
