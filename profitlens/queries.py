"""Every query of the workload as a function ``(spark, root, **parameters) -> DataFrame``.

``root`` is the folder holding the input tables (``ledger_postings``,
``sector_map``, ``line_codes``, ``bank_quarterly``, ``bank_yearly`` as Parquet).
Parameters have the defaults the screens open with. Each function returns a
lazy DataFrame with a fixed column order; nothing is collected. Jobs that
persist results (the scoring jobs, quarantine tables, exports) write under the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back. Screens read the scored tables a :class:`Workload` writes
once per session and state of the input files.
"""

from __future__ import annotations

import threading
import uuid
import weakref
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens.functions import round1, share_r1
from profitlens.operators import reports
from profitlens.operators.baselines import QUARTERLY_COMPARISONS
from profitlens.operators.ledger import (
    current_ledger as resolve_current_ledger,
    filing_lag_report as lag_report,
    first_reported_ledger,
    interest_alias_conflicts as alias_conflicts,
    ledger_as_of,
    ledger_quality_report as quality_report,
    ledger_quarantine as quarantine,
    revision_summary,
    unmapped_tickers as unmapped,
)
from profitlens.operators.panel import bank_quarterly_panel as validate_bank_quarterly
from profitlens.operators.panel import bank_yearly_panel as validate_bank_yearly
from profitlens.operators.panel import malformed_bank_quarters
from profitlens.plans import bank as bank_plan
from profitlens.plans import corporate as corp
from profitlens.session import output_path
from profitlens.sources.sinks import input_files, read_table_back, write_single_csv
from profitlens.sources.tables import Tables
from profitlens.streaming.ledger_upsert import postings_source, run_ledger_upsert
from profitlens.streaming.rescore import run_incremental_rescore

CORPORATE_KEY = ["ticker", "year", "quarter"]
CORPORATE_ROW_KEY = ["ticker", "year", "quarter", "comparison"]
MAIN_IMPACTS = ["gross_margin_impact", "sga_impact", "interest_impact", "non_recurring_impact"]


class Workload:
    """What the queries of one input folder share within a session.

    * Plans: building the scoring plan costs driver time (thousands of calls
      into the JVM), so the panel and scored frames are built once; each query
      still runs its own job from the files.
    * Stored scored tables: the screens and reports that read scoring-job rows
      use tables written once (corporate: partitioned by period, sorted by
      ticker) and read back, so a screen for one quarter scans one partition
      folder and no screen repeats the scoring. Nothing is held in memory.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = Tables.load(spark, root)
        self._lock = threading.RLock()
        self.inputs = input_files(spark, root)
        self._stored: dict[str, DataFrame] = {}
        self._store_root = output_path(spark, "scored", uuid.uuid4().hex)

    def _stored_table(self, name: str, write) -> DataFrame:
        """Write a scored table once (under a folder private to this workload) and read it back."""
        with self._lock:
            if name not in self._stored:
                self._stored[name] = write(f"{self._store_root}/{name}")
            return self._stored[name]

    @property
    def corporate_table(self) -> DataFrame:
        """The corporate scored table, written once and read back (partitioned by period)."""
        return self._stored_table("corporate", lambda path: corp.write_scored_table(self.scored, path))

    @property
    def bank_quarterly_table(self) -> DataFrame:
        """The quarterly bank scored table, written once and read back."""
        return self._stored_table("bank_quarterly", lambda path: bank_plan.write_bank_quarterly_table(self.bank_quarterly, path))

    @property
    def bank_yearly_table(self) -> DataFrame:
        """The yearly bank scored table, written once and read back."""
        return self._stored_table("bank_yearly", lambda path: bank_plan.write_bank_yearly_table(self.bank_yearly, path))

    @cached_property
    def current(self) -> DataFrame:
        return resolve_current_ledger(self.tables.ledger_postings)

    @cached_property
    def panel(self) -> DataFrame:
        return corp.corporate_panel_frame(self.tables)

    @cached_property
    def scored(self) -> DataFrame:
        return corp.score_panel(self.panel)

    @cached_property
    def bank_quarterly_panel(self) -> DataFrame:
        return validate_bank_quarterly(self.tables.bank_quarterly)

    @cached_property
    def bank_quarterly(self) -> DataFrame:
        return bank_plan.score_bank_panel(self.bank_quarterly_panel, QUARTERLY_COMPARISONS, order="period_idx")

    @cached_property
    def bank_yearly(self) -> DataFrame:
        return bank_plan.bank_yearly_scored(self.tables)


_WORKLOADS: "weakref.WeakKeyDictionary[SparkSession, dict[str, Workload]]" = weakref.WeakKeyDictionary()


_WORKLOADS_LOCK = threading.Lock()


def workload(spark: SparkSession, root: str) -> Workload:
    """The shared :class:`Workload` of ``root`` in this session (safe to call from several threads).

    It is built anew once an input file was added, removed or rewritten.
    """
    with _WORKLOADS_LOCK:
        per_session = _WORKLOADS.setdefault(spark, {})
        if root not in per_session or per_session[root].inputs != input_files(spark, root):
            per_session[root] = Workload(spark, root)
        return per_session[root]


def forget_workloads(spark: SparkSession) -> None:
    """Drop the shared plans and stored tables of a session (to free their plans)."""
    with _WORKLOADS_LOCK:
        _WORKLOADS.pop(spark, None)


def _tables(spark: SparkSession, root: str) -> Tables:
    return workload(spark, root).tables


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root).scored


def _corp_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored corporate scored table (what the screens read)."""
    return workload(spark, root).corporate_table


def _bank_rows(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root).bank_quarterly_table


def _bank_year_rows(spark: SparkSession, root: str) -> DataFrame:
    return workload(spark, root).bank_yearly_table


# ---------------------------------------------------------------------------
# Ledger


def current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every ledger line: the latest posting wins, copies count once."""
    return workload(spark, root).current


QUARANTINE_TABLE_COLUMNS = {
    "posting_id": "bigint", "ticker": "string", "year": "int", "quarter": "int", "keycode": "string",
    "value": "double", "posted_at": "timestamp", "source": "string", "reason": "string",
}


def ledger_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Postings that cannot enter the model, with the first failed check, written to their own table.

    The table (default: ``ledger_quarantine`` under the shared folder) is
    replaced on each run; the returned rows are read back from it.
    """
    t = _tables(spark, root)
    out = out or output_path(spark, "ledger_quarantine")
    quarantine(t.ledger_postings, t.line_codes).write.mode("overwrite").parquet(out)
    return read_table_back(spark, out, QUARANTINE_TABLE_COLUMNS)


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Posting counts and shares per validation outcome, plus re-delivered rows."""
    t = _tables(spark, root)
    return quality_report(t.ledger_postings, t.line_codes)


def ledger_revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Restated lines: first-reported and current value, change and revision count."""
    return revision_summary(_tables(spark, root).ledger_postings)


def interest_alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Company quarters posting interest under both spellings with different values."""
    return alias_conflicts(workload(spark, root).current).select(
        *CORPORATE_KEY, "ie_legacy", "ie_current", "ie_used"
    )


def unmapped_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Ledger companies the sector map does not classify (kept by the financial filter)."""
    t = _tables(spark, root)
    return unmapped(workload(spark, root).current, t.sector_map)


def filing_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: companies filed, those first filing over a year late, the longest lag."""
    return lag_report(_tables(spark, root).ledger_postings)


# ---------------------------------------------------------------------------
# Panels


def corporate_panel(spark: SparkSession, root: str) -> DataFrame:
    """Wide income statement per company and quarter, with sector, financials excluded."""
    return workload(spark, root).panel.select(
        *CORPORATE_KEY, "period", "period_idx", "sector", "net_revenue", "cogs", "sga", "ie", "ebit", "pbt", "npatmi"
    )


def corporate_components(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin, operating costs and income, core profit and non-recurring items."""
    return workload(spark, root).panel.select(
        *CORPORATE_KEY, "gross_margin", "operating_costs", "operating_income", "core_pbt", "non_recurring", "pbt_check"
    )


def cost_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin and cost lines as a percentage of revenue."""
    return workload(spark, root).panel.select(
        *CORPORATE_KEY, "gross_margin_pct", "operating_cost_ratio", "cogs_ratio", "sga_ratio", "ie_ratio"
    )


BANK_QUARTERLY_PANEL_OUTPUT = [
    "ticker", "bank_type", "date_quarter", "year", "quarter", "period_idx", "toi", "nii", "fees", "opex",
    "provision", "pbt", "loan", "nim", "core_toi", "core_pbt", "non_recurring",
]


def bank_quarterly_panel(spark: SparkSession, root: str, rejected: str | None = None) -> DataFrame:
    """Validated quarterly bank panel with core income, core profit and non-recurring income.

    Feed rows with a malformed period label are written to their own table
    (default: ``bank_quarterly_rejected`` under the shared folder) and kept
    out of the panel; two different rows for one bank and quarter fail the query.
    """
    rejected = rejected or output_path(spark, "bank_quarterly_rejected")
    malformed_bank_quarters(_tables(spark, root).bank_quarterly).write.mode("overwrite").parquet(rejected)
    return workload(spark, root).bank_quarterly_panel.select(*BANK_QUARTERLY_PANEL_OUTPUT)


def bank_yearly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Validated yearly bank panel with core income, core profit and non-recurring income."""
    return validate_bank_yearly(_tables(spark, root).bank_yearly)


# ---------------------------------------------------------------------------
# Corporate attribution


def corporate_period_changes(spark: SparkSession, root: str) -> DataFrame:
    """Baselines and changes of the corporate measures for T12M, QoQ and YoY."""
    changes = corp.period_changes(workload(spark, root).panel)
    cols = []
    for m in ["net_revenue", "gross_margin", "sga", "ie", "non_recurring", "pbt", "npatmi"]:
        cols += [f"base_{m}", f"chg_{m}"]
    return changes.select(*CORPORATE_ROW_KEY, *cols)


def calendar_aligned_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes against exactly the previous calendar quarter and the same quarter a year earlier."""
    pairs = corp.calendar_changes(workload(spark, root).panel)
    return pairs.select(
        *CORPORATE_ROW_KEY, "base_pbt", "chg_pbt", "chg_net_revenue", "chg_gross_margin", "chg_sga", "chg_ie",
        "chg_non_recurring",
    )


def corporate_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Raw money contributions and the revenue-growth / margin-expansion split."""
    return _scored(spark, root).select(
        *CORPORATE_ROW_KEY, "gross_margin_contrib", "sga_contrib", "ie_contrib", "non_recurring_contrib",
        "gm_pct", "base_gm_pct", "revenue_growth", "margin_expansion", "residual",
    )


def corporate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Percentage scores of the profit change, with the small-change floor and rescaling."""
    return _corp_rows(spark, root).select(*CORPORATE_ROW_KEY, "pbt_change", "small_change", *corp.SCORE_COLUMNS)


def corporate_growth(spark: SparkSession, root: str) -> DataFrame:
    """Profit-before-tax and net-profit growth rates per comparison."""
    return _corp_rows(spark, root).select(*CORPORATE_ROW_KEY, "pbt_growth_pct", "npatmi_growth_pct")


def corporate_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Scores restated as points of profit growth."""
    return _corp_rows(spark, root).select(*CORPORATE_ROW_KEY, *corp.IMPACT_COLUMNS)


def corporate_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per comparison, rows whose parts fail to rebuild profit or its change."""
    return reports.reconciliation_counts(_scored(spark, root)).select(
        "comparison", "rows", "pbt_mismatch", "contrib_mismatch", "split_residual"
    )


def corporate_scoring_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw postings to the written corporate scored table (partitioned by period), read back."""
    out = out or output_path(spark, "corporate_scores")
    return corp.run_corporate_scoring_job(_tables(spark, root), out, f"{out.rstrip('/')}_quarantine")


def corporate_wide_scores(spark: SparkSession, root: str) -> DataFrame:
    """The three comparisons side by side, one row per company and quarter."""
    scored = _corp_rows(spark, root)
    aggs = []
    for c in QUARTERLY_COMPARISONS:
        s = c.lower()
        hit = F.col("comparison") == F.lit(c)
        aggs += [
            F.max(F.when(hit, F.col("total_score"))).alias(f"total_score_{s}"),
            F.max(F.when(hit, F.col("small_change"))).alias(f"small_change_{s}"),
            F.max(F.when(hit, F.col("pbt_growth_pct"))).alias(f"pbt_growth_pct_{s}"),
            F.max(F.when(hit, F.col("total_impact"))).alias(f"total_impact_{s}"),
        ]
    return scored.groupBy(*CORPORATE_KEY).agg(*aggs)


def drop_empty_periods(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows, minus those without any revenue, EBIT or profit (removed after scoring)."""
    kept = _corp_rows(spark, root).where(F.coalesce("net_revenue", "ebit", "pbt").isNotNull())
    return kept.select(*CORPORATE_ROW_KEY, "total_score")


def point_in_time_scores(spark: SparkSession, root: str, as_of: str = "2020-01-01 00:00:00") -> DataFrame:
    """Scores computed only from postings known at ``as_of`` (inclusive)."""
    t = _tables(spark, root)
    scored = corp.corporate_scored(t.replace(ledger_postings=ledger_as_of(t.ledger_postings, as_of)))
    return scored.select(*CORPORATE_ROW_KEY, "pbt", "total_score", "pbt_growth_pct")


def restatement_effect(spark: SparkSession, root: str) -> DataFrame:
    """How restatements moved QoQ profit growth: first-reported against current figures."""
    t = _tables(spark, root)
    first_panel = corp.panel_from_ledger(first_reported_ledger(t.ledger_postings), t)
    first = corp.score_panel(first_panel, ("QoQ",)).select(*CORPORATE_KEY, F.col("pbt_growth_pct").alias("first_growth"))
    current = reports.filter_equals(_corp_rows(spark, root), comparison="QoQ").select(*CORPORATE_KEY, F.col("pbt_growth_pct").alias("current_growth"))
    both = current.join(first, CORPORATE_KEY)
    diff = F.col("current_growth") - F.col("first_growth")
    changed = (F.abs(diff) > F.lit(1e-9)) | (F.col("current_growth").isNull() != F.col("first_growth").isNull())
    return both.where(changed).select(*CORPORATE_KEY, "first_growth", "current_growth", diff.alias("diff"))


# ---------------------------------------------------------------------------
# Corporate screens


def _in_quarter(rows: DataFrame, year, quarter) -> DataFrame:
    """Filter the stored table to one quarter; the ``period`` predicate prunes partition folders."""
    if year is not None and quarter is not None:
        rows = rows.where(F.col("period") == F.lit(f"{year}Q{quarter}"))
    return reports.filter_equals(rows, year=year, quarter=quarter)


def overview_rows(scored: DataFrame, year, quarter, comparison, sector, tickers=()) -> DataFrame:
    rows = reports.filter_equals(_in_quarter(scored, year, quarter), comparison=comparison, sector=sector, ticker=list(tickers))
    return rows.where(
        F.col("pbt_growth_pct").isNotNull()
        & F.col("gross_margin_impact").isNotNull()
        & F.coalesce("net_revenue", "ebit", "pbt").isNotNull()
    )


def growth_breadth(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3, comparison: str = "QoQ", sector: str = "All", tickers=()) -> DataFrame:
    """Companies that grew profit in a quarter against all others."""
    return reports.growth_breadth(overview_rows(_corp_rows(spark, root), year, quarter, comparison, sector, tickers))


def primary_driver(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3, comparison: str = "QoQ") -> DataFrame:
    """Main component behind each growing company's profit growth."""
    rows = overview_rows(_corp_rows(spark, root), year, quarter, comparison, "All")
    return reports.primary_driver(rows).select("ticker", "driver", "impact")


def primary_driver_mix(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3, comparison: str = "QoQ", sector: str = "All", tickers=()) -> DataFrame:
    """Growing companies per main component, with rounded shares."""
    rows = overview_rows(_corp_rows(spark, root), year, quarter, comparison, sector, tickers)
    return reports.primary_driver_mix(reports.primary_driver(rows)).select("driver", "companies", "share")


def growth_histogram(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3, comparison: str = "QoQ", sector: str = "All", tickers=()) -> DataFrame:
    """Companies per five-point growth bin between -100 and 100."""
    return reports.growth_histogram(overview_rows(_corp_rows(spark, root), year, quarter, comparison, sector, tickers))


def driver_persistence(spark: SparkSession, root: str, comparison: str = "QoQ") -> DataFrame:
    """Per company, how often each main component drove its profit growth."""
    rows = reports.filter_equals(_corp_rows(spark, root), comparison=comparison)
    return reports.driver_persistence(reports.primary_driver(rows)).select("ticker", "driver", "quarters", "share")


def sector_driver_mix(spark: SparkSession, root: str, comparison: str = "QoQ") -> DataFrame:
    """Per sector and quarter: growing companies by main driver, and each driver's share of them.

    The time-series counterpart of ``primary_driver_mix``: shows whether a
    sector grows on margins, overhead, interest or one-off items, quarter by
    quarter. Groups are (sector, quarter, driver) counts, so a large sector
    costs one partial row per task.
    """
    rows = reports.filter_equals(_corp_rows(spark, root), comparison=comparison).where(F.col("sector").isNotNull())
    drivers = reports.primary_driver(rows)
    counted = drivers.groupBy("sector", "year", "quarter", "driver").agg(F.count(F.lit(1)).alias("companies"))
    # At most four driver rows per (sector, quarter).
    total = F.sum("companies").over(Window.partitionBy("sector", "year", "quarter"))
    return counted.withColumn("share", share_r1(F.col("companies"), total)).select(
        "sector", "year", "quarter", "driver", "companies", "share"
    )


def bank_cap_report(spark: SparkSession, root: str, comparison: str = "T12M") -> DataFrame:
    """Capped bank quarters: which scores exceeded +/-500 and whether the total still reaches +/-100.

    Audits how often the cap breaks the +/-100 convention of the scores.
    """
    rows = reports.filter_equals(_bank_rows(spark, root), comparison=comparison).where(F.col("capped"))
    total_ok = F.abs(F.abs(F.col("total_score")) - F.lit(100.0)) <= F.lit(0.1)
    return rows.select(
        "ticker", "date_quarter", "comparison", "bank_type", "small_change", "capped_scores", "total_score",
        F.coalesce(total_ok, F.lit(False)).alias("total_is_100"),
    )


SECTOR_SUMMARY_COLUMNS = [
    "gross_margin_score", "sga_score", "interest_score", "non_recurring_score", "total_score",
    "npatmi_growth_pct", "pbt_growth_pct", "gross_margin_pct", "operating_cost_ratio",
]


def sector_summary(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3) -> DataFrame:
    """Per sector: mean YoY attribution, growth and margins for one quarter."""
    rows = reports.filter_equals(_in_quarter(_corp_rows(spark, root), year, quarter), comparison="YoY")
    return reports.sector_summary(rows, SECTOR_SUMMARY_COLUMNS).select("sector", *SECTOR_SUMMARY_COLUMNS, "company_count")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the latest known value of every YoY attribution column."""
    rows = reports.filter_equals(_corp_rows(spark, root), comparison="YoY")
    return reports.latest_values(rows, SECTOR_SUMMARY_COLUMNS).select("ticker", "sector", *SECTOR_SUMMARY_COLUMNS)


def sector_summary_latest(spark: SparkSession, root: str) -> DataFrame:
    """Sector means over each company's latest known values."""
    rows = reports.filter_equals(_corp_rows(spark, root), comparison="YoY")
    latest = reports.latest_values(rows, SECTOR_SUMMARY_COLUMNS)
    columns = ["total_score", "pbt_growth_pct", "gross_margin_pct"]
    return reports.sector_summary(latest, columns).select("sector", *columns, "company_count")


def sector_period_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sector means for every quarter and comparison at once."""
    rows = _corp_rows(spark, root).where(F.col("sector").isNotNull())
    columns = ["total_score", "pbt_growth_pct", *MAIN_IMPACTS]
    keys = ["sector", "year", "quarter", "comparison"]
    return rows.groupBy(*keys).agg(*reports.rounded_means(columns), F.count(F.lit(1)).alias("company_count"))


def growth_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate growth quantiles per quarter and comparison, with exact counts."""
    return reports.growth_quantiles(_corp_rows(spark, root), ["year", "quarter", "comparison"])


def company_snapshot(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3, comparison: str = "QoQ", sector: str = "All", tickers=()) -> DataFrame:
    """Sector, profit growth and gross margin of every company in one quarter."""
    rows = reports.filter_equals(_in_quarter(_corp_rows(spark, root), year, quarter), comparison=comparison, sector=sector, ticker=list(tickers))
    return rows.select("ticker", "sector", "pbt_growth_pct", "gross_margin_pct")


def peer_comparison(spark: SparkSession, root: str, tickers=None, year: int = 2024, quarter: int = 3, comparison: str = "QoQ", sector: str = "All") -> DataFrame:
    """Chosen companies side by side in one quarter: growth and four main impacts."""
    rows = reports.filter_equals(_in_quarter(_corp_rows(spark, root), year, quarter), ticker=tickers, comparison=comparison, sector=sector)
    return rows.select("ticker", "pbt_growth_pct", *MAIN_IMPACTS)


def slice_panel(spark: SparkSession, root: str, year=None, quarter=None, sector: str = "All", tickers=()) -> DataFrame:
    """Scored rows filtered by period, sector and ticker list ("All"/empty means no filter)."""
    rows = reports.filter_equals(_in_quarter(_corp_rows(spark, root), year, quarter), sector=sector, ticker=list(tickers))
    return rows.select(*CORPORATE_ROW_KEY, "total_score")


# ---------------------------------------------------------------------------
# Bank attribution


BANK_SCORES_OUTPUT = [
    "ticker", "bank_type", "date_quarter", "comparison", "pbt_change", "small_change", "capped",
    "top_line_score", "cost_score", "non_recurring_score", "nii_score", "fee_score", "opex_score",
    "provision_score", "loan_score", "nim_score", "total_score", "loan_growth_pct", "nim_change_bps",
]


def bank_scores(spark: SparkSession, root: str) -> DataFrame:
    """Bank scores for T12M, QoQ and YoY with floor, cap at 500 and rescaling."""
    return _bank_rows(spark, root).select(*BANK_SCORES_OUTPUT)


def bank_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Bank impacts (quarterly comparisons and prior year), including loan and margin split."""
    cols = ["ticker", "period", "comparison", "pbt_growth_pct", *bank_plan.BANK_IMPACT_COLUMNS]
    quarterly = _bank_rows(spark, root).withColumn("period", F.col("date_quarter")).select(*cols)
    yearly = _bank_year_rows(spark, root).withColumn("period", F.col("year").cast("string")).select(*cols)
    return quarterly.unionByName(yearly)


def bank_quarterly_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the quarterly bank feed and write it sorted by ticker and period; returns it read back."""
    out = out or output_path(spark, "bank_quarterly_scores")
    table = bank_plan.run_bank_quarterly_job(_tables(spark, root), out, f"{out.rstrip('/')}_rejected")
    return table.select(
        "ticker", "date_quarter", "comparison", "bank_type", "small_change", "capped", "total_score",
        "pbt_growth_pct", "total_impact",
    )


BANK_YEARLY_JOB_OUTPUT = [
    "ticker", "year", "comparison", "bank_type", "pbt_change", "small_change", "capped",
    "top_line_score", "cost_score", "non_recurring_score", "nii_score", "fee_score", "opex_score",
    "provision_score", "loan_score", "nim_score", "total_score", "pbt_growth_pct", "total_impact",
]


def bank_yearly_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the yearly bank feed against the prior year; write sorted by ticker and year; read back."""
    out = out or output_path(spark, "bank_yearly_scores")
    return bank_plan.run_bank_yearly_job(_tables(spark, root), out).select(*BANK_YEARLY_JOB_OUTPUT)


def bank_wide_scores(spark: SparkSession, root: str) -> DataFrame:
    """Bank T12M, QoQ and YoY scores side by side, flags per comparison."""
    scored = _bank_rows(spark, root)
    aggs = []
    for c in QUARTERLY_COMPARISONS:
        s = c.lower()
        hit = F.col("comparison") == F.lit(c)
        for col in ("total_score", "small_change", "capped", "pbt_growth_pct"):
            aggs.append(F.max(F.when(hit, F.col(col))).alias(f"{col}_{s}"))
    return scored.groupBy("ticker", "date_quarter").agg(*aggs)


# ---------------------------------------------------------------------------
# Bank screens and the batch report


def _latest_bank_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly scored rows of the latest year in the table, with a top-line score."""
    latest = reports.at_latest(_bank_year_rows(spark, root), ["year"])
    return latest.where(F.col("top_line_score").isNotNull())


def _latest_bank_quarter(scored: DataFrame, comparison: str, require: str) -> DataFrame:
    rows = scored.where((F.col("comparison") == F.lit(comparison)) & F.col(require).isNotNull())
    return reports.at_latest(rows, ["year", "quarter"])


def bank_latest_year_averages(spark: SparkSession, root: str) -> DataFrame:
    """Means of seven bank scores over the latest scored year."""
    rows = _latest_bank_year(spark, root)
    agg = rows.agg(F.max("year").alias("year"), F.count(F.lit(1)).alias("banks"), *[F.avg(c).alias(c) for c in reports.BANK_SUMMARY_SCORES])
    return agg.select("year", "banks", *reports.BANK_SUMMARY_SCORES)


def impact_averages(spark: SparkSession, root: str, date_quarter: str = "2024Q3", comparison: str = "QoQ", bank_type: str = "All") -> DataFrame:
    """Mean revenue, cost and non-recurring impacts over one sliced period."""
    rows = reports.filter_equals(_bank_rows(spark, root), date_quarter=date_quarter, comparison=comparison, bank_type=bank_type)
    return reports.mean_row(rows, ["top_line_impact", "cost_impact", "non_recurring_impact"])


TYPE_SUMMARY_SCORES = [
    "top_line_score", "nii_score", "fee_score", "cost_score", "opex_score", "provision_score", "non_recurring_score", "total_score",
]


def bank_type_summary(spark: SparkSession, root: str, comparison: str = "T12M") -> DataFrame:
    """Rounded mean scores per bank type at the latest scored quarter."""
    return type_means(_latest_bank_quarter(_bank_rows(spark, root), comparison, "top_line_score"))


def type_means(rows: DataFrame) -> DataFrame:
    """Number of banks and rounded mean scores per bank type."""
    agg = rows.groupBy("bank_type").agg(F.count(F.lit(1)).alias("banks"), *reports.rounded_means(TYPE_SUMMARY_SCORES))
    return agg.select("bank_type", "banks", *TYPE_SUMMARY_SCORES)


def score_histogram(spark: SparkSession, root: str, score: str = "top_line_score") -> DataFrame:
    """Banks per score bin, with edges adapted to the score range, at the latest T12M quarter."""
    if score not in ("top_line_score", "cost_score"):
        raise ValueError("score must be 'top_line_score' or 'cost_score'")
    rows = _latest_bank_quarter(_bank_rows(spark, root), "T12M", "total_score")
    return reports.score_histogram(rows, score)


def score_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of seven bank scores over the latest scored year."""
    return reports.score_correlations(_latest_bank_year(spark, root))


BANK_IMPACT_TABLE_COLUMNS = [
    "ticker", "bank_type", "rank", "pbt_growth_pct", "top_line_impact", "nii_impact", "loan_impact", "nim_impact",
    "fee_impact", "cost_impact", "opex_impact", "provision_impact", "non_recurring_impact",
]


BANK_SCORE_TABLE_COLUMNS = [
    "ticker", "bank_type", "rank", "top_line_score", "nii_score", "fee_score", "loan_score", "nim_score",
    "cost_score", "opex_score", "provision_score", "non_recurring_score", "total_score", "small_change",
    "capped", "pbt_change_bn",
]


BANK_TREND_METRICS = [
    "pbt_growth_pct", "top_line_impact", "nii_impact", "loan_impact", "nim_impact", "fee_impact",
    "cost_impact", "opex_impact", "provision_impact", "non_recurring_impact",
]


def search_ticker(spark: SparkSession, root: str, text: str = "A") -> DataFrame:
    """Bank tickers matching the upper-cased text as an unanchored regular expression."""
    panel = workload(spark, root).bank_quarterly_panel
    return panel.select("ticker").distinct().where(F.col("ticker").rlike(text.upper()))


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    """Latest period of each scored data set."""
    t = _tables(spark, root)
    w = workload(spark, root)
    corp_rows = w.corporate_table.where(F.col("total_score").isNotNull())
    bank_rows = w.bank_quarterly_table.where(F.col("top_line_score").isNotNull())
    yearly = w.bank_yearly_table

    def latest_quarter(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.max(F.struct("year", "quarter")).alias("p")).select(
            F.lit(name).alias("dataset"), F.col("p.year").alias("year"), F.col("p.quarter").alias("quarter")
        )

    years = yearly.agg(F.max("year").alias("year")).select(
        F.lit("bank_yearly").alias("dataset"), "year", F.lit(None).cast("int").alias("quarter")
    )
    return latest_quarter(corp_rows, "corporate").unionByName(latest_quarter(bank_rows, "bank_quarterly")).unionByName(years)


def small_change_share(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and comparison, rows that hit the small-change floor or the bank cap."""
    keys = ["comparison", "year", "quarter"]
    corporate = reports.small_change_counts(_corp_rows(spark, root), "corporate", keys, has_cap=False)
    banks = reports.small_change_counts(_bank_rows(spark, root), "bank", keys, has_cap=True)
    return corporate.unionByName(banks)


def attribution_identity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the documented identities, per model and comparison."""
    w = workload(spark, root)
    corporate = reports.identity_checks(
        w.corporate_table, "corporate",
        [(["revenue_growth_score", "margin_expansion_score"], "gross_margin_score")], has_cap=False,
    )
    bank_checks = [(["nii_score", "fee_score"], "top_line_score"), (["opex_score", "provision_score"], "cost_score")]
    quarterly = reports.identity_checks(w.bank_quarterly_table, "bank", bank_checks, has_cap=True)
    yearly = reports.identity_checks(w.bank_yearly_table, "bank", bank_checks, has_cap=True)
    return corporate.unionByName(quarterly).unionByName(yearly)


# ---------------------------------------------------------------------------
# Streaming


def ledger_stream_upsert(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the postings into a current-ledger table by upsert and return the final table."""
    base = output_path(spark, "streams", f"ledger-{uuid.uuid4().hex}")
    return run_ledger_upsert(
        spark, **postings_source(spark, root), table_path=f"{base}/current_ledger", checkpoint=f"{base}/checkpoint", quarantine_path=f"{base}/quarantine",
        line_codes=_tables(spark, root).line_codes, max_files_per_trigger=max_files_per_trigger,
    )


def corporate_incremental_rescore(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the postings, rescoring only touched companies; return the maintained scored rows."""
    base = output_path(spark, "streams", f"rescore-{uuid.uuid4().hex}")
    scored = run_incremental_rescore(
        spark, **postings_source(spark, root), tables=_tables(spark, root), store_path=f"{base}/store", checkpoint=f"{base}/checkpoint",
        max_files_per_trigger=max_files_per_trigger,
    )
    return scored.select(*CORPORATE_ROW_KEY, "total_score")


# ---------------------------------------------------------------------------
# All screens at once
