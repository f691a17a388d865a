"""Bank scoring: quarterly (T12M, QoQ, YoY) and yearly (prior year) batch jobs.

The bank feeds arrive as wide panels. Each is validated (exact copies dropped,
malformed period labels set aside, conflicting rows for one bank and period
fail the job), partitioned by ticker once, and scored by the same kernel as
the corporate model with the bank description (cap at +/-500). Errors are
never swallowed: a failing stage fails the job, so no stale output is
summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.operators import attribution as attr
from profitlens.operators.baselines import (
    QUARTERLY_COMPARISONS,
    calendar_scoring_baselines,
    row_baselines,
    with_changes,
)
from profitlens.operators.panel import bank_quarterly_panel, bank_yearly_panel, malformed_bank_quarters
from profitlens.sources.sinks import read_table_back, write_sorted_table
from profitlens.sources.tables import Tables

BANK_SCORE_COLUMNS = [
    "top_line_score", "cost_score", "non_recurring_score", "nii_score", "fee_score",
    "opex_score", "provision_score", "loan_score", "nim_score", "total_score",
]
BANK_IMPACT_COLUMNS = [
    "top_line_impact", "cost_impact", "non_recurring_impact", "nii_impact", "fee_impact",
    "opex_impact", "provision_impact", "loan_impact", "nim_impact", "total_impact",
]

# Column -> type of the written quarterly bank scored table.
BANK_QUARTERLY_TABLE_COLUMNS = {
    "ticker": "string", "date_quarter": "string", "comparison": "string", "bank_type": "string",
    "year": "int", "quarter": "int",
    "pbt_change": "double", "small_change": "boolean", "capped": "boolean", "capped_scores": "array<string>",
    **{c: "double" for c in BANK_SCORE_COLUMNS},
    "loan_growth_pct": "double", "nim_change_bps": "double", "pbt_growth_pct": "double",
    **{c: "double" for c in BANK_IMPACT_COLUMNS},
}
# Column -> type of the written yearly bank scored table.
BANK_YEARLY_TABLE_COLUMNS = {
    "ticker": "string", "year": "int", "comparison": "string", "bank_type": "string",
    "pbt_change": "double", "small_change": "boolean", "capped": "boolean",
    **{c: "double" for c in BANK_SCORE_COLUMNS},
    "loan_growth_pct": "double", "nim_change_bps": "double", "pbt_growth_pct": "double",
    **{c: "double" for c in BANK_IMPACT_COLUMNS},
}


def score_bank_panel(panel: DataFrame, comparisons, order: str, align: str = "rows") -> DataFrame:
    """Baselines, contributions, scores, growth and impacts for a bank panel (lazy).

    ``align="rows"`` counts the bank's own rows; ``align="calendar"`` counts
    calendar periods, so a missing quarter (or year) gives no baseline.
    """
    measures = attr.BANK_MEASURES_FOR_BASELINE
    if align == "rows":
        based = row_baselines(panel, measures, comparisons, order=order)
    elif align == "calendar":
        based = calendar_scoring_baselines(panel, measures, comparisons, order=order)
    else:
        raise ValueError(f"align must be 'rows' or 'calendar', not {align!r}")
    changes = with_changes(based, measures)
    scored = attr.score(attr.bank_contributions(changes), attr.BANK_MODEL)
    grown = scored.withColumns(
        {"pbt_change": F.col("chg_pbt"), "pbt_growth_pct": attr.growth_pct(F.col("chg_pbt"), F.col("base_pbt"))}
    )
    return attr.drop_work_columns(attr.bank_impacts(grown))


def bank_quarterly_scored(tables: Tables, comparisons=QUARTERLY_COMPARISONS) -> DataFrame:
    return score_bank_panel(bank_quarterly_panel(tables.bank_quarterly), comparisons, order="period_idx")


def bank_yearly_scored(tables: Tables) -> DataFrame:
    return score_bank_panel(bank_yearly_panel(tables.bank_yearly), ("PY",), order="year")


def bank_quarterly_table(scored: DataFrame) -> DataFrame:
    return scored.select(*BANK_QUARTERLY_TABLE_COLUMNS)


def bank_yearly_table(scored: DataFrame) -> DataFrame:
    return scored.select(*BANK_YEARLY_TABLE_COLUMNS)


def write_bank_quarterly_table(scored: DataFrame, path: str) -> DataFrame:
    """Write a quarterly scored bank table sorted by ticker and period; return it read back."""
    write_sorted_table(bank_quarterly_table(scored), path, partition_by=None, sort_by=["ticker", "year", "quarter", "comparison"])
    return read_table_back(scored.sparkSession, path, BANK_QUARTERLY_TABLE_COLUMNS)


def write_bank_yearly_table(scored: DataFrame, path: str) -> DataFrame:
    """Write a yearly scored bank table sorted by ticker and year; return it read back."""
    write_sorted_table(bank_yearly_table(scored), path, partition_by=None, sort_by=["ticker", "year"])
    return read_table_back(scored.sparkSession, path, BANK_YEARLY_TABLE_COLUMNS)


def run_bank_quarterly_job(tables: Tables, scored_path: str, rejected_path: str) -> DataFrame:
    """Score the quarterly bank feed (three comparisons) and write it sorted by ticker and period.

    Feed rows with a malformed period label are written to ``rejected_path``.
    Returns the written table read back.
    """
    malformed_bank_quarters(tables.bank_quarterly).write.mode("overwrite").parquet(rejected_path)
    return write_bank_quarterly_table(bank_quarterly_scored(tables), scored_path)


def run_bank_yearly_job(tables: Tables, scored_path: str) -> DataFrame:
    """Score the yearly bank feed against the prior year; write sorted by ticker and year."""
    return write_bank_yearly_table(bank_yearly_scored(tables), scored_path)
