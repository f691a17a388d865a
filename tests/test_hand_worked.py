"""Hand-worked attribution cases, computed from the formulas by hand.

Money is in billions (so the small-change threshold is 50). Each case is one
entity with a baseline quarter and a current quarter, compared QoQ.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profitlens.operators.panel import bank_components, corporate_components, cost_ratios
from profitlens.plans import bank as bank_plan
from profitlens.plans import corporate as corp

BN = 1e9
CORP_SCHEMA = (
    "ticker string, year int, quarter int, period string, period_idx int, sector string, net_revenue double, "
    "cogs double, sga double, ie double, ebit double, pbt double, npatmi double"
)
BANK_SCHEMA = (
    "ticker string, bank_type string, date_quarter string, year int, quarter int, period_idx int, toi double, "
    "nii double, fees double, opex double, provision double, pbt double, loan double, nim double"
)


def corp_row(ticker, quarter, rev, cogs, sga, ie, pbt):
    vals = [v * BN for v in (rev, cogs, sga, ie)]
    ebit = vals[0] + vals[1] + vals[2]
    return (ticker, 2023, quarter, f"2023Q{quarter}", 2023 * 4 + quarter - 1, "Test", *vals, ebit, pbt * BN, pbt * BN * 0.8)


def score_corporate_pair(spark, current):
    base = corp_row("T", 1, 1000, -600, -150, -50, 200)
    cur = corp_row("T", 2, *current)
    panel = cost_ratios(corporate_components(spark.createDataFrame([base, cur], CORP_SCHEMA)))
    rows = corp.score_panel(panel, ("QoQ",)).where(F.col("quarter") == 2).collect()
    assert len(rows) == 1
    return rows[0]


CORPORATE_CASES = {
    # name: (current revenue, COGS, SG&A, IE, PBT), small, main scores, sub-scores, growth, main impacts, sub impacts
    "N1 growth": ((1200, -660, -180, -60, 300), False, (140, -30, -10, 0), (80, 60), 50, (70, -15, -5, 0), (40, 30)),
    "N2 small change": ((1100, -660, -160, -50, 220), True, (200, -50, 0, -50), (200, 0), 10, (20, -5, 0, -5), (20, 0)),
    "N3 decline": ((800, -520, -140, -50, 100), False, (-120, 10, 0, 10), (-80, -40), -50, (-60, 5, 0, 5), (-40, -20)),
}


@pytest.mark.parametrize("case", sorted(CORPORATE_CASES))
def test_corporate_cases(spark, case):
    current, small, main, subs, growth, main_impacts, sub_impacts = CORPORATE_CASES[case]
    r = score_corporate_pair(spark, current)
    assert r["small_change"] is small
    got_main = (r["gross_margin_score"], r["sga_score"], r["interest_score"], r["non_recurring_score"])
    assert got_main == pytest.approx(main, abs=1e-9)
    assert (r["revenue_growth_score"], r["margin_expansion_score"]) == pytest.approx(subs, abs=1e-9)
    assert r["total_score"] == pytest.approx(100.0 if growth > 0 else -100.0)
    assert r["pbt_growth_pct"] == pytest.approx(growth)
    got_impacts = (r["gross_margin_impact"], r["sga_impact"], r["interest_impact"], r["non_recurring_impact"])
    assert got_impacts == pytest.approx(main_impacts, abs=1e-9)
    assert (r["revenue_growth_impact"], r["margin_expansion_impact"]) == pytest.approx(sub_impacts, abs=1e-9)


def bank_row(ticker, quarter, nii, fees, opex, provision, other, loan):
    core = nii + fees + opex + provision
    return (
        ticker, "Private_1", f"2023Q{quarter}", 2023, quarter, 2023 * 4 + quarter - 1,
        (nii + fees + other) * BN, nii * BN, fees * BN, opex * BN, provision * BN, (core + other) * BN, loan * BN, 3.0,
    )


def score_bank_pair(spark, base, current):
    rows = [bank_row("B", 1, *base), bank_row("B", 2, *current)]
    panel = bank_components(spark.createDataFrame(rows, BANK_SCHEMA))
    out = bank_plan.score_bank_panel(panel, ("QoQ",), order="period_idx").where(F.col("quarter") == 2).collect()
    assert len(out) == 1
    return out[0]


def test_bank_documented_example(spark):
    # Changes: NII +25, fees +10, OPEX -3, provisions -2, nothing else; base PBT 120; loans 95 -> 105.
    r = score_bank_pair(spark, (100, 30, -5, -5, 0, 95), (125, 40, -8, -7, 0, 105))
    assert r["small_change"] is True and r["capped"] is False
    assert (r["top_line_score"], r["cost_score"], r["non_recurring_score"]) == pytest.approx((116.7, -16.7, 0.0))
    assert r["total_score"] == pytest.approx(100.0)
    assert (r["nii_score"], r["fee_score"], r["opex_score"], r["provision_score"]) == pytest.approx((83.3, 33.3, -10.0, -6.7))
    assert (r["loan_score"], r["nim_score"]) == pytest.approx((8.3, 75.0))
    assert (r["top_line_impact"], r["cost_impact"], r["non_recurring_impact"]) == pytest.approx((29.2, -4.2, 0.0))
    assert (r["nii_impact"], r["loan_impact"], r["nim_impact"]) == pytest.approx((20.8, 5.0, 15.8))


def test_bank_cap_breaks_the_total(spark):
    r = score_bank_pair(spark, (1000, 0, -500, -300, 0, 100), (1700, 0, -900, -300, -200, 100))
    assert r["small_change"] is False and r["capped"] is True
    assert (r["top_line_score"], r["cost_score"], r["non_recurring_score"]) == pytest.approx((500.0, -400.0, -200.0))
    assert r["total_score"] == pytest.approx(-100.0)
    assert (r["top_line_impact"], r["cost_impact"], r["non_recurring_impact"]) == pytest.approx((250.0, -200.0, -100.0))


def test_bank_rescale_flips_signs(spark):
    r = score_bank_pair(spark, (1000, 0, -500, -300, 0, 100), (1300, 0, -700, -300, -90, 100))
    assert r["small_change"] is True and r["capped"] is True
    assert (r["top_line_score"], r["cost_score"], r["non_recurring_score"]) == pytest.approx((-625.0, 500.0, 225.0))
    assert r["total_score"] == pytest.approx(100.0)
    assert (r["top_line_impact"], r["cost_impact"], r["non_recurring_impact"]) == pytest.approx((-31.2, 25.0, 11.2))


def test_bank_capped_total_of_zero_gives_nulls(spark):
    r = score_bank_pair(spark, (1000, 0, -500, -300, 0, 100), (1400, 0, -890, -300, 0, 100))
    assert r["small_change"] is True and r["capped"] is True
    assert r["top_line_score"] is None and r["cost_score"] is None and r["total_score"] is None
    assert r["top_line_impact"] is None and r["total_impact"] is None
