"""Studies of profit over time: every version of the scores, how long growth lasts, margin levels, and who carries a market's growth.

Each is a function ``(spark, root, **parameters) -> DataFrame`` over the same
folder and shared scored tables as :mod:`profitlens.queries`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens import queries as q
from profitlens.functions import pct_of, period_idx, period_label
from profitlens.operators import bridges, history, reports
from profitlens.operators.baselines import QUARTERLY_COMPARISONS
from profitlens.operators.ledger import MARKET_AGGREGATE_TICKER
from profitlens.operators.panel import CORPORATE_LINES, corporate_components, cost_ratios, is_non_financial, sector_lookup
from profitlens.operators.segments import best_cut
from profitlens.plans import corporate as corp
from profitlens.session import output_path
from profitlens.sources.sinks import read_table_back, write_sorted_table
from profitlens.streaming.deliveries import run_filing_deliveries
from profitlens.streaming.ledger_upsert import postings_source

HISTORY_COLUMNS = {
    **{c: corp.SCORED_TABLE_COLUMNS[c] for c in q.CORPORATE_ROW_KEY}, "valid_from": "timestamp", "valid_to": "timestamp",
    **{c: kind for c, kind in corp.SCORED_TABLE_COLUMNS.items() if c not in q.CORPORATE_ROW_KEY},
}


def corporate_score_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every version that each scored row ever had, with the time in which it held, for tests that may know only the past.

    Rows whose ``valid_from`` is at or before an instant, and whose ``valid_to``
    is later or null, are the scored table as of that instant. Postings of
    one instant take effect together.
    """
    tables = q.workload(spark, root).tables
    panels = history.panels_at_changes(history.line_versions(tables.ledger_postings, tables.line_codes), QUARTERLY_COMPARISONS)
    sectored = panels.join(sector_lookup(tables.sector_map), "ticker", "left").where(is_non_financial(F.col("sector")))
    # What a row's key tells is added after the rows of an instant were brought together.
    snapshots = sectored.select(F.struct("ticker", "at").alias("snapshot"), "year", "quarter", "new", "changed", period_idx().alias("period_idx"), "sector", *CORPORATE_LINES)
    touched = snapshots.withColumn("touched", history.touched_comparisons(QUARTERLY_COMPARISONS))
    labelled = touched.select("*", "snapshot.ticker", "snapshot.at", period_label().alias("period"))
    changes = corp.period_changes(cost_ratios(corporate_components(labelled)), entity="snapshot").where(F.array_contains("touched", F.col("comparison")))
    values = [c for c, kind in corp.SCORED_TABLE_COLUMNS.items() if kind in ("double", "boolean")]
    versions = corp.score_changes(changes).select("at", *corp.SCORED_TABLE_COLUMNS)
    out = out or output_path(spark, "corporate_score_history")
    write_sorted_table(history.validity_intervals(versions, q.CORPORATE_ROW_KEY, values).select(*HISTORY_COLUMNS), out, partition_by="period", sort_by=[*q.CORPORATE_ROW_KEY, "valid_from"])
    return read_table_back(spark, out, HISTORY_COLUMNS)


def filing_deliveries(spark: SparkSession, root: str, gap_minutes: int = 60, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the postings into deliveries: when each filing was complete, and how many of its lines were restated."""
    base = output_path(spark, "streams", f"deliveries-{uuid.uuid4().hex}")
    return run_filing_deliveries(
        spark, **postings_source(spark, root), store_path=f"{base}/store", checkpoint=f"{base}/checkpoint", gap_minutes=gap_minutes, max_files_per_trigger=max_files_per_trigger
    )


def profit_growth_contributors(spark: SparkSession, root: str) -> DataFrame:
    """How many points each company adds to the profit growth of its sector and of the whole market.

    The vendor's market aggregate is left out, as it would count every company twice.
    """
    changes = corp.period_changes(q.workload(spark, root).panel).select(*q.CORPORATE_ROW_KEY, "sector", "base_pbt", "chg_pbt")
    rows = changes.where(F.col("ticker") != MARKET_AGGREGATE_TICKER).dropna(subset=["base_pbt", "chg_pbt"])
    period = ["year", "quarter", "comparison"]
    # One row per sector and quarter; a market's total adds up its sectors.
    sectors = rows.groupBy(*period, "sector").agg(F.sum("base_pbt").alias("sector_base"), F.sum("chg_pbt").alias("sector_change"))
    market = sectors.groupBy(*period).agg(F.sum("sector_base").alias("market_base"), F.sum("sector_change").alias("market_change"))

    def points(change: str, base: str) -> Column:
        return pct_of(F.col(change), F.abs(F.col(base)))

    return rows.join(market, period).join(sectors, [*period, "sector"], "left").select(
        *q.CORPORATE_ROW_KEY, "sector", F.col("chg_pbt").alias("pbt_change"),
        points("chg_pbt", "market_base").alias("market_points"), points("market_change", "market_base").alias("market_growth_pct"),
        points("chg_pbt", "sector_base").alias("sector_points"), points("sector_change", "sector_base").alias("sector_growth_pct"),
    )


def growth_durability(spark: SparkSession, root: str, comparison: str = "YoY") -> DataFrame:
    """How often higher profit still held one, two and three years later, by the component that drove the growth."""
    rows = reports.filter_equals(q.workload(spark, root).corporate_table, comparison=comparison)
    by_time = Window.partitionBy("ticker").orderBy("period_idx")
    later = [F.struct(F.lit(years).alias("years_later"), F.max("pbt").over(by_time.rangeBetween(4 * years, 4 * years)).alias("later_pbt")) for years in (1, 2, 3)]
    followed = reports.primary_driver(rows.withColumn("later", F.array(*later))).select("driver", "pbt", F.inline("later"))
    counted = followed.where("later_pbt is not null").groupBy("driver", "years_later").agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("later_pbt") >= F.col("pbt")).alias("held"))
    return counted.withColumn("held_share", pct_of(F.col("held").cast("double"), F.col("cases").cast("double")))


def margin_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Quarters in which a company's gross margin moved to a new lasting level: one row per level."""
    series = q.workload(spark, root).panel.where("gross_margin_pct is not null").select("ticker", "period_idx", "period", "gross_margin_pct")

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period_idx")  # one company's quarters
        values, periods = rows["gross_margin_pct"].to_numpy(), rows["period"].to_numpy()
        starts = best_cut(values)
        ends = [*starts[1:], len(values)]
        means = pd.Series([values[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame(
            {
                "ticker": rows["ticker"].iloc[0], "segment_no": range(1, len(starts) + 1), "first_period": periods[starts], "last_period": [periods[end - 1] for end in ends],
                "quarters": [b - a for a, b in zip(starts, ends)], "mean_margin_pct": means, "shift": means.diff().astype(object).where(means.diff().notna(), None),
            }
        )

    return series.groupBy("ticker").applyInPandas(levels, "ticker string, segment_no int, first_period string, last_period string, quarters bigint, mean_margin_pct double, shift double")


def corporate_screen_tables(
    spark: SparkSession, root: str, year: int | None = None, quarter: int | None = None, comparison: str = "T12M", sector: str = "All", tickers: Iterable[str] = ()
) -> DataFrame:
    """Every corporate screen for one selection, one row per screen, item, period and metric.

    Sector and tickers limit all screens; the period (default: the latest scored
    one) all but the history and the trend.
    """
    w = q.workload(spark, root)
    if year is None or quarter is None:
        latest = q.latest_period(spark, root).where("dataset = 'corporate'").first()
        year, quarter = year or latest["year"], quarter or latest["quarter"]
    tickers = list(tickers)
    chosen = {"year": year, "quarter": quarter, "comparison": comparison, "sector": sector, "tickers": tickers}
    shown = F.lit(f"{year}Q{quarter}")

    def long(table: DataFrame, screen: str, item: str, period: Column = shown) -> DataFrame:
        metrics = [name for name, kind in table.dtypes if kind != "string" and name not in (item, "year", "quarter")]
        values = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return table.select(F.lit(screen).alias("screen"), F.col(item).cast("string").alias("item"), period.cast("string").alias("period"), F.inline(F.array(*values)))

    def named(table: DataFrame, screen: str, metric: str, period: Column = shown) -> DataFrame:
        return table.select(F.lit(screen).alias("screen"), F.col("ticker").alias("item"), period.alias("period"), F.col(metric).alias("metric"), "value")

    own_period = period_label()
    panel = reports.filter_equals(w.panel, sector=sector, ticker=tickers)
    tables = [
        long(q.attribution_overview(spark, root, **chosen), "overview", "ticker"),
        long(q.growth_breadth(spark, root, **chosen), "breadth", "bucket"),
        long(q.primary_driver_mix(spark, root, **chosen), "drivers", "driver"),
        long(q.growth_histogram(spark, root, **chosen), "growth", "bin"),
        long(q.company_snapshot(spark, root, **chosen), "snapshot", "ticker"),
        long(q.peer_comparison(spark, root, **chosen), "peers", "ticker"),
        named(q.profit_bridge(panel, comparison).where((F.col("year") == year) & (F.col("quarter") == quarter)), "bridge", "step"),
        long(q.profit_history(panel), "history", "ticker", own_period),
        named(bridges.unpivot_metrics(reports.filter_equals(w.corporate_table, comparison=comparison, sector=sector, ticker=tickers), q.CORPORATE_KEY, ["pbt_growth_pct", *q.MAIN_IMPACTS]), "trend", "metric", own_period),
    ]
    return reduce(DataFrame.unionByName, tables)
