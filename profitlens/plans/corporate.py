"""Corporate scoring: from raw ledger postings to the scored table.

Plan shape (see ``explain``): scan postings (only the seven columns needed) ->
two-level aggregate resolving each line -> one shuffle of the resolved lines
by ticker -> pivot, sector join (broadcast while small), one window sort per
ticker -> projections for every comparison and score. The scored table is
written partitioned by period and sorted by ticker, then read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators import attribution as attr
from profitlens.operators.baselines import (
    QUARTERLY_COMPARISONS,
    calendar_baselines,
    calendar_scoring_baselines,
    row_baselines,
    with_changes,
)
from profitlens.operators.ledger import current_ledger, ledger_quarantine, mapped_postings
from profitlens.operators.panel import corporate_components, corporate_panel, cost_ratios
from profitlens.sources.sinks import read_table_back, write_sorted_table
from profitlens.sources.tables import Tables

SCORE_COLUMNS = [
    "gross_margin_score", "sga_score", "interest_score", "non_recurring_score",
    "revenue_growth_score", "margin_expansion_score", "total_score",
]
IMPACT_COLUMNS = [
    "gross_margin_impact", "sga_impact", "interest_impact", "non_recurring_impact",
    "revenue_growth_impact", "margin_expansion_impact", "total_impact",
]
SCORED_KEY = ["ticker", "year", "quarter", "comparison"]

# Column -> type of the written corporate scored table, in order.
SCORED_TABLE_COLUMNS = {
    "ticker": "string", "year": "int", "quarter": "int", "comparison": "string",
    "period": "string", "sector": "string", "net_revenue": "double", "ebit": "double", "pbt": "double",
    "pbt_change": "double", "small_change": "boolean",
    **{c: "double" for c in SCORE_COLUMNS},
    "pbt_growth_pct": "double", "npatmi_growth_pct": "double",
    **{c: "double" for c in IMPACT_COLUMNS},
}


# Extra columns kept in the stored table for the screens (ordering, margins).
SCREEN_COLUMNS = {"period_idx": "int", "gross_margin_pct": "double", "operating_cost_ratio": "double"}
STORED_TABLE_COLUMNS = {**SCORED_TABLE_COLUMNS, **SCREEN_COLUMNS}


def panel_from_ledger(current: DataFrame, tables: Tables) -> DataFrame:
    """Corporate panel with components and cost ratios, from a resolved ledger."""
    panel = corporate_panel(current, tables.line_codes, tables.sector_map)
    return cost_ratios(corporate_components(panel))


def corporate_panel_frame(tables: Tables) -> DataFrame:
    """Corporate panel (current figures) with components and cost ratios."""
    return panel_from_ledger(current_ledger(mapped_postings(tables.ledger_postings, tables.line_codes)), tables)


def period_changes(panel: DataFrame, comparisons=QUARTERLY_COMPARISONS, align: str = "rows", entity: str = "ticker") -> DataFrame:
    """Panel rows times comparisons, with ``base_`` and ``chg_`` of every corporate measure.

    ``align="rows"`` counts the company's own rows (a missing quarter makes the
    baseline reach further back); ``align="calendar"`` counts calendar
    quarters (a missing quarter gives no baseline). ``entity`` names the column
    whose rows form one history.
    """
    if align == "rows":
        based = row_baselines(panel, attr.CORPORATE_MEASURES, comparisons, entity)
    elif align == "calendar":
        based = calendar_scoring_baselines(panel, attr.CORPORATE_MEASURES, comparisons, entity)
    else:
        raise ValueError(f"align must be 'rows' or 'calendar', not {align!r}")
    return with_changes(based, attr.CORPORATE_MEASURES)


def score_changes(changes: DataFrame) -> DataFrame:
    """Contributions, scores, growth and impacts on rows that carry baselines and changes."""
    contributed = attr.corporate_contributions(changes)
    scored = attr.score(contributed, attr.CORPORATE_MODEL)
    grown = scored.withColumns(
        {
            "pbt_change": F.col("chg_pbt"),
            "pbt_growth_pct": attr.growth_pct(F.col("chg_pbt"), F.col("base_pbt")),
            "npatmi_growth_pct": attr.growth_pct(F.col("chg_npatmi"), F.col("base_npatmi")),
        }
    )
    return attr.drop_work_columns(attr.impacts(grown, attr.CORPORATE_MODEL))


def score_panel(panel: DataFrame, comparisons=QUARTERLY_COMPARISONS, align: str = "rows") -> DataFrame:
    """Every column of the scoring chain for every panel row and comparison (lazy)."""
    return score_changes(period_changes(panel, comparisons, align))


def corporate_scored(tables: Tables, comparisons=QUARTERLY_COMPARISONS) -> DataFrame:
    """Scored corporate rows with all intermediate columns, from raw postings."""
    return score_panel(corporate_panel_frame(tables), comparisons)


def scored_table(scored: DataFrame, columns=SCORED_TABLE_COLUMNS) -> DataFrame:
    """The published columns of the corporate scored table."""
    return scored.select(*columns)


def calendar_changes(panel: DataFrame, comparisons=("QoQ", "YoY")) -> DataFrame:
    """Calendar-aligned baselines and changes of the corporate measures."""
    measures = ["net_revenue", "cogs", "gross_margin", "sga", "ie", "non_recurring", "pbt"]
    return with_changes(calendar_baselines(panel, measures, comparisons), measures)


def write_scored_table(scored: DataFrame, path: str, columns=STORED_TABLE_COLUMNS) -> DataFrame:
    """Write the scored table partitioned by period, sorted by ticker; return it read back.

    Screens filter the stored table by period, which prunes whole partition
    folders, and by ticker, which skips row groups thanks to the sort.
    """
    write_sorted_table(scored_table(scored, columns), path, partition_by="period", sort_by=["ticker", "year", "quarter", "comparison"])
    return read_table_back(scored.sparkSession, path, columns)


def run_corporate_scoring_job(tables: Tables, scored_path: str, quarantine_path: str) -> DataFrame:
    """Score every non-financial company and quarter against all three baselines.

    Writes the postings that cannot enter the model (with their reason) to
    ``quarantine_path`` and the scored table to ``scored_path``; both writes
    replace earlier output. Returns the scored table as read back from storage.
    """
    ledger_quarantine(tables.ledger_postings, tables.line_codes).write.mode("overwrite").parquet(quarantine_path)
    return write_scored_table(corporate_scored(tables), scored_path).select(*SCORED_TABLE_COLUMNS)
