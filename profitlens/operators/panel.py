"""Panels: one wide income-statement row per entity and period.

Corporate rows come from pivoting the current ledger; bank rows arrive wide
and are validated here. Both get the derived "core" measures that the
attribution splits profit into. Costs are negative throughout, so every
profit measure is a plain sum.

Partitioning. The ledger lines are hash-partitioned by ticker once, before the
pivot. The pivot (grouped by ticker, year, quarter), the sector join and the
per-ticker baseline windows downstream all accept that partitioning, so the
panel and everything scored from it needs no further shuffle. A ticker has at
most (quarters x line codes) lines, so no partition can be dominated by one
company even when its raw postings are hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions import (
    is_quarter_label,
    label_quarter,
    label_year,
    nan_to_null,
    pct_of,
    period_idx,
    period_label,
    safe_div,
)
from profitlens.sources.tables import BANK_MEASURES

# Model lines of the corporate income statement, in panel column order.
CORPORATE_LINES = ("net_revenue", "cogs", "sga", "ie", "ebit", "pbt", "npatmi")

# Sector labels treated as financial and excluded from the corporate model
# (exact labels; variants in case or spacing are not excluded).
FINANCIAL_SECTORS = ("Banking", "Bank", "Brokerage", "Insurance")

PANEL_KEY = ["ticker", "year", "quarter"]


def sector_lookup(sector_map: DataFrame) -> DataFrame:
    """One ``(ticker, sector)`` row per mapped ticker (the map repeats some rows)."""
    return sector_map.groupBy("ticker").agg(F.max("sector").alias("sector"))


def pivot_ledger(current: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Long current ledger to one wide row per (ticker, year, quarter).

    Only codes whose ``line`` is set in ``line_codes`` enter. A line fed by two
    codes (interest expense has two spellings) takes the greater value,
    ignoring NULLs; an absent line is NULL. The code dictionary is joined
    without a hint: the planner broadcasts it on its (tiny) size estimate and
    would shuffle instead if it were large.
    """
    codes = line_codes.where(F.col("line").isNotNull()).select("keycode", "line")
    lines = current.select(*PANEL_KEY, "keycode", "value").join(codes, "keycode")
    return (
        lines.repartition("ticker")
        .groupBy(*PANEL_KEY)
        .agg(*[F.max(F.when(F.col("line") == F.lit(name), F.col("value"))).alias(name) for name in CORPORATE_LINES])
    )


def is_non_financial(sector: Column) -> Column:
    """Keeps unmapped (NULL) sectors; ``NOT IN`` alone would drop them."""
    return sector.isNull() | ~sector.isin(*FINANCIAL_SECTORS)


def corporate_panel(current: DataFrame, line_codes: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Wide corporate panel with period label and index, financial sectors excluded.

    The sector map grows with the number of companies, so the join is left to
    the planner: it broadcasts the map while its size is under the broadcast
    threshold (checked from statistics, and again at run time by adaptive
    execution) and shuffles it by ticker beyond that.
    """
    wide = pivot_ledger(current, line_codes)
    joined = wide.join(sector_lookup(sector_map), "ticker", "left").where(is_non_financial(F.col("sector")))
    return joined.select(
        *PANEL_KEY,
        period_label().alias("period"),
        period_idx().alias("period_idx"),
        "sector",
        *CORPORATE_LINES,
    )


def corporate_components(panel: DataFrame) -> DataFrame:
    """Add gross margin, operating costs and income, core profit and non-recurring items."""
    gross_margin = F.col("net_revenue") + F.col("cogs")
    core_pbt = gross_margin + F.col("sga") + F.col("ie")
    non_recurring = F.col("pbt") - core_pbt
    return panel.withColumns(
        {
            "gross_margin": gross_margin,
            "operating_costs": F.col("cogs") + F.col("sga"),
            "operating_income": F.col("net_revenue") + F.col("cogs") + F.col("sga"),
            "core_pbt": core_pbt,
            "non_recurring": non_recurring,
            "pbt_check": gross_margin + F.col("sga") + F.col("ie") + non_recurring,
        }
    )


def cost_ratios(panel: DataFrame) -> DataFrame:
    """Gross margin and cost lines as a percentage of revenue; NULL on zero or missing revenue."""
    rev = F.col("net_revenue")
    return panel.withColumns(
        {
            "gross_margin_pct": pct_of(rev + F.col("cogs"), rev),
            "operating_cost_ratio": pct_of(-(F.col("cogs") + F.col("sga")), rev),
            "cogs_ratio": pct_of(-F.col("cogs"), rev),
            "sga_ratio": pct_of(-F.col("sga"), rev),
            "ie_ratio": pct_of(-F.col("ie"), rev),
        }
    )


def margin_percent(gross_margin: Column, revenue: Column) -> Column:
    """Gross margin in percent of revenue: 0 for zero revenue, NULL for missing revenue."""
    return F.when(revenue == F.lit(0.0), F.lit(0.0)).otherwise(safe_div(gross_margin, revenue) * F.lit(100.0))


def bank_components(df: DataFrame) -> DataFrame:
    """Core operating income, core profit and non-recurring income of a bank panel."""
    core_toi = F.col("nii") + F.col("fees")
    core_pbt = F.col("nii") + F.col("fees") + F.col("opex") + F.col("provision")
    return df.withColumns(
        {"core_toi": core_toi, "core_pbt": core_pbt, "non_recurring": F.col("pbt") - core_pbt}
    )


def _one_row_per_key(df: DataFrame, key: list[str], what: str) -> DataFrame:
    """Drop exact copies, then fail the query if two different rows share ``key``.

    Copies are dropped first, with partial aggregation before the shuffle, so
    re-deliveries never pile up on one task. What remains (at most one row per
    bank and period unless the feed conflicts) is partitioned by ticker once;
    the per-key count and the scoring windows after it reuse that partitioning.
    """
    distinct = df.dropDuplicates().repartition("ticker")
    per_key = Window.partitionBy(*key)
    counted = distinct.withColumn("_rows_for_key", F.count(F.lit(1)).over(per_key))
    conflict = F.raise_error(
        F.concat(F.lit(f"conflicting {what} rows for "), F.concat_ws("/", *[F.col(k).cast("string") for k in key]))
    )
    return counted.where(F.when(F.col("_rows_for_key") > 1, conflict).otherwise(F.lit(True))).drop("_rows_for_key")


def _bank_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({m: nan_to_null(m) for m in BANK_MEASURES})


BANK_QUARTERLY_PANEL_COLUMNS = [
    "ticker", "bank_type", "date_quarter", "year", "quarter", "period_idx",
    *BANK_MEASURES, "core_toi", "core_pbt", "non_recurring",
]
BANK_YEARLY_PANEL_COLUMNS = ["ticker", "bank_type", "year", *BANK_MEASURES, "core_toi", "core_pbt", "non_recurring"]


def malformed_bank_quarters(bank_quarterly: DataFrame) -> DataFrame:
    """Feed rows whose period label is not exactly ``YYYYQn``; they are kept out of the panel."""
    return bank_quarterly.where(~is_quarter_label("date_quarter")).dropDuplicates()


def bank_quarterly_panel(bank_quarterly: DataFrame) -> DataFrame:
    """Validated quarterly bank panel with period index and core measures."""
    valid = _bank_measures(bank_quarterly).where(is_quarter_label("date_quarter"))
    rows = _one_row_per_key(valid, ["ticker", "date_quarter"], "bank quarter")
    with_period = rows.withColumns(
        {"year": label_year("date_quarter"), "quarter": label_quarter("date_quarter")}
    ).withColumn("period_idx", period_idx())
    return bank_components(with_period).select(*BANK_QUARTERLY_PANEL_COLUMNS)


def bank_yearly_panel(bank_yearly: DataFrame) -> DataFrame:
    """Validated yearly bank panel with core measures, used as delivered."""
    rows = _one_row_per_key(_bank_measures(bank_yearly), ["ticker", "year"], "bank year")
    return bank_components(rows).select(*BANK_YEARLY_PANEL_COLUMNS)
