"""Operators over the ledger revision log.

The ledger arrives as postings: every statement line of a company and quarter
can be posted many times (filings, restatements, corrections, vendor fixes),
and some rows are plain re-deliveries of an earlier posting. The *current*
value of a line is its latest posting, by ``posted_at`` and then by the larger
``posting_id``.

Scale notes. Resolution is a two-level hash aggregate: first per (line,
instant), which spreads even a very hot line (a market aggregate re-posted
thousands of times) across all tasks, then per line, pre-combined map-side
before its shuffle. No line is ever gathered into one task or into driver
memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions import nan_to_null, quarter_end_date

LINE_KEY = ["ticker", "year", "quarter", "keycode"]
PERIOD_KEY = ["ticker", "year", "quarter"]

# The two spellings under which interest expense is posted (older and newer).
INTEREST_LEGACY_CODE = "Interest_Expense"
INTEREST_CURRENT_CODE = "Interest_expense"

# Ticker of the vendor's whole-market aggregate series.
MARKET_AGGREGATE_TICKER = "ALL-MKT"


def is_valid_posting() -> Column:
    """A posting can be resolved into a line: ticker and keycode present, quarter 1 to 4."""
    return F.col("ticker").isNotNull() & F.col("keycode").isNotNull() & F.col("quarter").between(1, 4)


def valid_postings(postings: DataFrame) -> DataFrame:
    return postings.where(is_valid_posting())


def resolve_lines(postings: DataFrame) -> DataFrame:
    """One row per ledger line with its latest and earliest posting and revision count.

    Output: the line key, ``latest`` and ``earliest`` structs of
    ``(posted_at, posting_id, value)``, ``revisions`` (distinct posting ids).
    Re-delivered copies of a posting do not change any of these. Unused outputs
    are pruned by the optimizer, so callers pay only for what they select.

    Two hash aggregates with fixed-width buffers do the work: one drops
    re-delivered copies, the next picks each line's first and last posting by
    one number that orders them by instant and then by id. Both combine
    map-side, so a line with very many postings shrinks before it is shuffled.
    """
    rows = valid_postings(postings).select(
        *LINE_KEY, "posted_at", "posting_id", nan_to_null("value").alias("value")
    )
    postings_once = rows.groupBy(*LINE_KEY, "posted_at", "posting_id").agg(F.max("value").alias("value"))
    instant = F.unix_micros("posted_at").cast("decimal(18,0)") * F.lit("10000000000000000000").cast("decimal(20,0)")
    order = (instant + F.col("posting_id").cast("decimal(19,0)")).cast("decimal(38,0)")
    per_line = postings_once.withColumn("order", order).groupBy(*LINE_KEY).agg(
        F.max("posted_at").alias("hi_at"),
        F.max_by("posting_id", "order").alias("hi_id"),
        F.max_by("value", "order").alias("hi_value"),
        F.min("posted_at").alias("lo_at"),
        F.min_by("posting_id", "order").alias("lo_id"),
        F.min_by("value", "order").alias("lo_value"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return per_line.select(
        *LINE_KEY,
        F.struct(F.col("hi_at").alias("posted_at"), F.col("hi_id").alias("posting_id"), F.col("hi_value").alias("value")).alias("latest"),
        F.struct(F.col("lo_at").alias("posted_at"), F.col("lo_id").alias("posting_id"), F.col("lo_value").alias("value")).alias("earliest"),
        F.col("revisions").cast("bigint").alias("revisions"),
    )


def mapped_postings(postings: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Postings whose code feeds a model line; the others need no resolving where only the model is wanted."""
    return postings.join(line_codes.where(F.col("line").isNotNull()).select("keycode"), "keycode", "left_semi")


def current_ledger(postings: DataFrame) -> DataFrame:
    """Current value of every valid ledger line (latest posting wins)."""
    lines = resolve_lines(postings)
    return lines.select(
        *LINE_KEY,
        F.col("latest.value").alias("value"),
        F.col("latest.posted_at").alias("posted_at"),
        F.col("latest.posting_id").alias("posting_id"),
        "revisions",
    )


def first_reported_ledger(postings: DataFrame) -> DataFrame:
    """First-reported value of every valid ledger line (earliest posting wins)."""
    lines = resolve_lines(postings)
    return lines.select(
        *LINE_KEY,
        F.col("earliest.value").alias("value"),
        F.col("earliest.posted_at").alias("posted_at"),
        F.col("earliest.posting_id").alias("posting_id"),
        "revisions",
    )


def ledger_as_of(postings: DataFrame, as_of) -> DataFrame:
    """Postings known at ``as_of`` (inclusive): the ledger as it looked then."""
    return postings.where(F.col("posted_at") <= F.lit(as_of).cast("timestamp"))


def revision_summary(postings: DataFrame) -> DataFrame:
    """Restated lines (two or more postings): first and current value, change, revision count."""
    lines = resolve_lines(postings).where(F.col("revisions") >= 2)
    return lines.select(
        *LINE_KEY,
        F.col("earliest.value").alias("first_value"),
        F.col("latest.value").alias("current_value"),
        (F.col("latest.value") - F.col("earliest.value")).alias("change"),
        "revisions",
        F.col("earliest.posted_at").alias("first_posted_at"),
        F.col("latest.posted_at").alias("last_posted_at"),
    )


def quarantine_reason(postings: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or NULL when the posting is usable.

    Keycodes must match exactly (case and white space matter). The code
    dictionary is a few dozen rows, so the planner broadcasts it on its size
    estimate; a larger dictionary would fall back to a shuffle join.
    """
    known = line_codes.select(F.col("keycode").alias("_known_code")).distinct()
    joined = postings.join(known, postings["keycode"] == known["_known_code"], "left")
    reason = (
        F.when(F.col("ticker").isNull(), F.lit("null_ticker"))
        .when(F.col("keycode").isNull(), F.lit("null_keycode"))
        .when(~F.col("quarter").between(1, 4), F.lit("bad_quarter"))
        .when(F.col("_known_code").isNull(), F.lit("unknown_keycode"))
        .when(nan_to_null("value").isNull(), F.lit("missing_value"))
    )
    return joined.withColumn("reason", reason).drop("_known_code")


QUARANTINE_COLUMNS = ["posting_id", "ticker", "year", "quarter", "keycode", "value", "posted_at", "source", "reason"]


def ledger_quarantine(postings: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Distinct postings that fail a check, with the first failing reason."""
    failed = quarantine_reason(postings, line_codes).where(F.col("reason").isNotNull())
    return failed.select(*QUARANTINE_COLUMNS).dropDuplicates()


def ledger_quality_report(postings: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Posting counts per validation outcome, plus the number of re-delivered rows.

    Reason rows count distinct postings (share of all distinct postings); the
    ``redelivered`` row counts rows repeating an earlier row (share of all rows).
    The postings are scanned once: one grouped aggregate gives, per outcome,
    distinct postings and rows; those few outcome rows are gathered into one, which
    adds the totals and the ``redelivered`` row.
    """
    classified = quarantine_reason(postings, line_codes).select(
        F.coalesce("reason", F.lit("ok")).alias("reason"), "posting_id"
    )
    per_reason = classified.groupBy("reason").agg(
        F.count_distinct("posting_id").alias("postings"), F.count(F.lit(1)).alias("rows")
    )
    # At most six outcome rows, gathered so that an empty ledger still reports its repeats.
    gathered = per_reason.agg(
        F.sort_array(F.collect_list(F.struct("reason", "postings"))).alias("outcomes"),
        F.coalesce(F.sum("postings"), F.lit(0)).alias("all_postings"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("all_rows"),
    )
    repeats = F.col("all_rows") - F.col("all_postings")

    def outcome(reason: Column, postings: Column, whole: Column) -> Column:
        return F.struct(reason.alias("reason"), postings.cast("bigint").alias("postings"), F.try_divide(postings, whole).cast("double").alias("share"))

    own = F.transform("outcomes", lambda o: outcome(o["reason"], o["postings"], F.col("all_postings")))
    return gathered.select(F.inline(F.concat(own, F.array(outcome(F.lit("redelivered"), repeats, F.col("all_rows"))))))


def interest_alias_conflicts(current: DataFrame) -> DataFrame:
    """Company quarters whose two interest-expense spellings carry different current values."""
    interest = current.where(F.col("keycode").isin(INTEREST_LEGACY_CODE, INTEREST_CURRENT_CODE))
    pairs = interest.groupBy(*PERIOD_KEY).agg(
        F.max(F.when(F.col("keycode") == INTEREST_LEGACY_CODE, F.col("value"))).alias("ie_legacy"),
        F.max(F.when(F.col("keycode") == INTEREST_CURRENT_CODE, F.col("value"))).alias("ie_current"),
    )
    return pairs.where(
        F.col("ie_legacy").isNotNull() & F.col("ie_current").isNotNull() & (F.col("ie_legacy") != F.col("ie_current"))
    ).withColumn("ie_used", F.greatest("ie_legacy", "ie_current"))


def unmapped_tickers(current: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Ledger tickers without a sector: no sector-map row, or only rows with a NULL sector."""
    quarters = current.groupBy("ticker").agg(F.count_distinct("year", "quarter").alias("quarters"))
    mapping = sector_map.groupBy("ticker").agg(
        F.max(F.col("sector").isNotNull()).alias("_mapped"),
        F.max(F.col("sector").isNull()).alias("_null_row"),
    )
    joined = quarters.join(mapping, "ticker", "left")
    return joined.where(F.col("_mapped").isNull() | ~F.col("_mapped")).select(
        "ticker", "quarters", F.coalesce("_null_row", F.lit(False)).alias("has_row")
    )


def filing_lag_report(postings: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Per quarter: companies that filed, how many first filed over a year late, the longest lag.

    The lag is whole days from the quarter's last day (at midnight) to the
    first posting of any line of that company and quarter. The market
    aggregate series is not a company and is left out.
    """
    firsts = (
        valid_postings(postings)
        .where(F.col("ticker") != F.lit(MARKET_AGGREGATE_TICKER))
        .groupBy(*PERIOD_KEY)
        .agg(F.min("posted_at").alias("first_posted_at"))
    )
    lagged = firsts.withColumn(
        "lag_days", F.datediff(F.to_date("first_posted_at"), quarter_end_date("year", "quarter"))
    )
    return lagged.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("lag_days") > F.lit(late_after_days)).alias("late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
