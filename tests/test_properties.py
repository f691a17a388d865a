"""Identities of the attribution on generated panels, and independence from row order and partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from profitlens.operators.panel import bank_components, corporate_components, cost_ratios
from profitlens.plans import bank as bank_plan
from profitlens.plans import corporate as corp

CORP_DDL = (
    "ticker string, year int, quarter int, period string, period_idx int, sector string, net_revenue double, "
    "cogs double, sga double, ie double, ebit double, pbt double, npatmi double"
)
BANK_DDL = (
    "ticker string, bank_type string, date_quarter string, year int, quarter int, period_idx int, toi double, "
    "nii double, fees double, opex double, provision double, pbt double, loan double, nim double"
)


def corporate_rows(seed: int = 21, tickers: int = 12, quarters: int = 14):
    rng = random.Random(seed)
    rows = []
    for t in range(tickers):
        scale = rng.choice([1e9, 1e10, 1e11, 1e12])
        for i in range(quarters):
            if rng.random() < 0.08:
                continue  # a missing quarter
            y, q = 2015 + i // 4, i % 4 + 1
            rev = scale * rng.uniform(0.5, 2.0)
            cogs = -rev * rng.uniform(0.4, 0.9)
            sga = -rev * rng.uniform(0.02, 0.2)
            ie = -rev * rng.uniform(0.0, 0.05) if rng.random() > 0.1 else None
            other = scale * rng.uniform(-0.05, 0.05)
            pbt = rev + cogs + sga + (ie or 0.0) + other
            rows.append((f"C{t:02d}", y, q, f"{y}Q{q}", y * 4 + q - 1, "S", rev, cogs, sga, ie, rev + cogs + sga, pbt, pbt * 0.8))
    return rows


def scored_corporate(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, CORP_DDL)
    if partitions:
        df = df.repartition(partitions)
    return corp.score_panel(cost_ratios(corporate_components(df)))


def test_corporate_identities(spark):
    out = scored_corporate(spark, corporate_rows()).where(F.col("total_score").isNotNull()).collect()
    assert len(out) > 100
    for r in out:
        d = r["chg_pbt"]
        parts = r["gross_margin_contrib"] + r["sga_contrib"] + r["ie_contrib"] + r["non_recurring_contrib"]
        assert parts == pytest.approx(d, rel=1e-9, abs=1e-3)
        assert abs(abs(r["total_score"]) - 100.0) <= 0.1 + 1e-9
        # Floor and rescale cancel on complete rows: each score is its share of |change|.
        assert abs(r["gross_margin_score"] - r["gross_margin_contrib"] / abs(d) * 100) <= 0.05 + 1e-6
        if r["base_net_revenue"] and r["net_revenue"]:
            split = r["revenue_growth_score"] + r["margin_expansion_score"]
            assert abs(split - r["gross_margin_score"]) <= 0.15 + 1e-9
        g = abs(r["pbt_growth_pct"])
        assert abs(r["total_impact"] - r["pbt_growth_pct"]) <= 0.25 + 0.002 * g + 1e-9


def test_corporate_scores_ignore_row_order_and_partitioning(spark):
    rows = corporate_rows(seed=5)
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    cols = ["ticker", "year", "quarter", "comparison", "total_score", "gross_margin_score", "total_impact", "pbt_growth_pct"]
    a = sorted(tuple(r) for r in scored_corporate(spark, rows).select(*cols).collect())
    b = sorted(tuple(r) for r in scored_corporate(spark, shuffled, partitions=7).select(*cols).collect())
    assert a == b


def bank_rows(seed: int = 8, banks: int = 10, quarters: int = 14):
    rng = random.Random(seed)
    rows = []
    for b in range(banks):
        scale = rng.choice([1e11, 1e12, 1e13])
        loan = scale * 20
        for i in range(quarters):
            y, q = 2016 + i // 4, i % 4 + 1
            nii = scale * rng.uniform(0.8, 1.5)
            fees = scale * rng.uniform(0.05, 0.3)
            opex = -scale * rng.uniform(0.3, 0.6)
            prov = -scale * rng.uniform(0.0, 0.4)
            other = scale * rng.uniform(-0.05, 0.05)
            loan *= rng.uniform(0.97, 1.06)
            pbt = nii + fees + opex + prov + other
            rows.append((f"B{b:02d}", "SOCB", f"{y}Q{q}", y, q, y * 4 + q - 1, nii + fees + other, nii, fees, opex, prov, pbt, loan, 3.0))
    return rows


def test_bank_identities(spark):
    panel = bank_components(spark.createDataFrame(bank_rows(), BANK_DDL))
    out = bank_plan.score_bank_panel(panel, ("T12M", "QoQ", "YoY"), order="period_idx")
    rows = out.where(F.col("total_score").isNotNull() & ~F.col("capped")).collect()
    assert len(rows) > 50
    for r in rows:
        assert abs(abs(r["total_score"]) - 100.0) <= 0.1 + 1e-9
        assert abs(r["nii_score"] + r["fee_score"] - r["top_line_score"]) <= 0.15 + 1e-9
        assert abs(r["opex_score"] + r["provision_score"] - r["cost_score"]) <= 0.15 + 1e-9
        assert abs(r["nim_score"] + r["loan_score"] - r["nii_score"]) <= 0.15 + 1e-9


def test_bank_calendar_alignment_skips_missing_quarters(spark):
    rows = [r for r in bank_rows(seed=3, banks=2, quarters=10) if not (r[0] == "B00" and r[3] == 2017 and r[4] == 2)]
    panel = bank_components(spark.createDataFrame(rows, BANK_DDL))
    cal = bank_plan.score_bank_panel(panel, ("QoQ",), order="period_idx", align="calendar")
    after_gap = cal.where((F.col("ticker") == "B00") & (F.col("date_quarter") == "2017Q3")).collect()[0]
    assert after_gap["pbt_change"] is None and after_gap["total_score"] is None
    by_rows = bank_plan.score_bank_panel(panel, ("QoQ",), order="period_idx")
    assert by_rows.where((F.col("ticker") == "B00") & (F.col("date_quarter") == "2017Q3")).collect()[0]["pbt_change"] is not None
    same = cal.where(F.col("ticker") == "B01").select("date_quarter", "total_score").collect()
    assert sorted(same) == sorted(by_rows.where(F.col("ticker") == "B01").select("date_quarter", "total_score").collect())
