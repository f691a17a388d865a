"""The corporate and bank kernels against a plain-Python scorer written from the definitions.

Each case is one entity with a baseline quarter and a current quarter
(QoQ). Values are drawn to hit the edges: NULLs, zeros, changes of exactly
the threshold, zero revenue, capped and zero totals.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.operators.panel import bank_components, corporate_components, cost_ratios
from profitlens.plans import bank as bank_plan
from profitlens.plans import corporate as corp

T = 50e9
CORP_DDL = (
    "ticker string, year int, quarter int, period string, period_idx int, sector string, net_revenue double, "
    "cogs double, sga double, ie double, ebit double, pbt double, npatmi double"
)
BANK_DDL = (
    "ticker string, bank_type string, date_quarter string, year int, quarter int, period_idx int, toi double, "
    "nii double, fees double, opex double, provision double, pbt double, loan double, nim double"
)


def r1(x):
    return None if x is None else float(np.round(x * 10.0) / 10.0) + 0.0


def sub(a, b):
    return None if a is None or b is None else a - b


def add(*xs):
    if any(x is None for x in xs):
        return None
    total = xs[0]
    for x in xs[1:]:
        total = total + x
    return total


def growth(change, base):
    if base is None or base == 0:
        return 0.0
    return None if change is None else change / abs(base) * 100.0


def floor_and_denominator(d):
    small = d is not None and abs(d) < T
    denominator = None if d is None or d == 0 else max(abs(d), T)
    return small, denominator


def rescale(small, d, total):
    if small and total is not None:
        return None if total == 0 else (100.0 if d > 0 else -100.0) / total
    return 1.0


def corporate_reference(base, cur):
    """Scores and impacts of the current row from the written definitions."""
    def gm(row):
        return add(row["net_revenue"], row["cogs"])

    def core(row):
        return add(gm(row), row["sga"], row["ie"])

    def nr(row):
        return sub(row["pbt"], core(row))

    def gm_pct(row):
        rev = row["net_revenue"]
        if rev is None:
            return None
        if rev == 0:
            return 0.0
        g = gm(row)
        return None if g is None else g / rev * 100.0

    d = sub(cur["pbt"], base["pbt"])
    b_pct, c_pct = gm_pct(base), gm_pct(cur)
    if b_pct is None:
        rev_growth, margin_exp = 0.0, 0.0
    else:
        chg_rev = sub(cur["net_revenue"], base["net_revenue"])
        rev_growth = None if chg_rev is None else chg_rev * (b_pct / 100.0)
        margin_exp = None if cur["net_revenue"] is None or c_pct is None else cur["net_revenue"] * ((c_pct - b_pct) / 100.0)
    contrib = {
        "gross_margin": sub(gm(cur), gm(base)), "sga": sub(cur["sga"], base["sga"]),
        "interest": sub(cur["ie"], base["ie"]), "non_recurring": sub(nr(cur), nr(base)),
        "revenue_growth": rev_growth, "margin_expansion": margin_exp,
    }
    small, den = floor_and_denominator(d)
    s = {k: (None if v is None or den is None else v / den * 100.0) for k, v in contrib.items()}
    total = add(s["gross_margin"], s["sga"], s["interest"], s["non_recurring"])
    factor = rescale(small, d, total)
    raw = {k: (None if v is None or factor is None else v * factor) for k, v in s.items()}
    out = {f"{k}_score": r1(v) for k, v in raw.items()}
    out["total_score"] = r1(add(raw["gross_margin"], raw["sga"], raw["interest"], raw["non_recurring"]))
    out["small_change"] = small
    g = growth(d, base["pbt"])
    out["pbt_growth_pct"] = g
    for k in ["gross_margin", "sga", "interest", "non_recurring"]:
        sc = out[f"{k}_score"]
        out[f"{k}_impact"] = None if sc is None or g is None else r1(sc * abs(g) / 100.0)
    for k in ["revenue_growth", "margin_expansion"]:
        out[f"{k}_impact"] = None if raw[k] is None or g is None else r1(raw[k] * abs(g) / 100.0)
    main = [out[f"{k}_impact"] for k in ["gross_margin", "sga", "interest", "non_recurring"]]
    out["total_impact"] = r1(add(*main))
    return out


def pick(rng, choices, scale):
    roll = rng.random()
    if roll < 0.08:
        return None
    if roll < 0.14:
        return 0.0
    if roll < 0.5:
        return float(rng.choice(choices)) * 1e9
    return float(round(rng.uniform(-1, 1) * scale / 1e6)) * 1e6


def corp_case(rng, i):
    base = {"net_revenue": pick(rng, [100, 1000], 2e12), "cogs": pick(rng, [-60, -600], 1e12),
            "sga": pick(rng, [-10, -150], 2e11), "ie": pick(rng, [-5, -50], 5e10), "pbt": pick(rng, [0, 200], 3e11)}
    cur = dict(base)
    for k in cur:
        if rng.random() < 0.7:
            cur[k] = pick(rng, [100, 250, -50, 1000], 3e11)
    if rng.random() < 0.15 and base["pbt"] is not None:
        cur["pbt"] = base["pbt"] + rng.choice([T, -T, 0.0, T / 2])  # exactly the threshold, zero, or small
    return base, cur


def corp_rows(ticker, base, cur):
    rows = []
    for q, row in ((1, base), (2, cur)):
        ebit = add(row["net_revenue"], row["cogs"], row["sga"])
        npatmi = None if row["pbt"] is None else row["pbt"] * 0.8
        rows.append((ticker, 2023, q, f"2023Q{q}", 2023 * 4 + q - 1, "S", row["net_revenue"], row["cogs"], row["sga"], row["ie"], ebit, row["pbt"], npatmi))
    return rows


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_corporate_kernel_matches_plain_python(spark):
    rng = random.Random(17)
    cases = [corp_case(rng, i) for i in range(300)]
    rows = [r for i, (b, c) in enumerate(cases) for r in corp_rows(f"T{i:03d}", b, c)]
    panel = cost_ratios(corporate_components(spark.createDataFrame(rows, CORP_DDL)))
    got = {r["ticker"]: r.asDict() for r in corp.score_panel(panel, ("QoQ",)).where(F.col("quarter") == 2).collect()}
    failures = []
    for i, (b, c) in enumerate(cases):
        want = corporate_reference(b, c)
        have = got[f"T{i:03d}"]
        for k, v in want.items():
            if not close(have[k], v):
                failures.append((i, k, have[k], v))
    assert not failures, failures[:10]


def bank_reference(base, cur):
    def core_toi(r):
        return add(r["nii"], r["fees"])

    def core_pbt(r):
        return add(r["nii"], r["fees"], r["opex"], r["provision"])

    def nr(r):
        return sub(r["pbt"], core_pbt(r))

    d = sub(cur["pbt"], base["pbt"])
    small, den = floor_and_denominator(d)
    chg = {
        "top_line": sub(core_toi(cur), core_toi(base)),
        "cost": add(sub(cur["opex"], base["opex"]), sub(cur["provision"], base["provision"])),
        "non_recurring": sub(nr(cur), nr(base)),
        "nii": sub(cur["nii"], base["nii"]), "fee": sub(cur["fees"], base["fees"]),
        "opex": sub(cur["opex"], base["opex"]), "provision": sub(cur["provision"], base["provision"]),
    }
    s = {k: (None if v is None or den is None else v / den * 100.0) for k, v in chg.items()}
    loan, bloan = cur["loan"], base["loan"]
    mid = None if loan is None or bloan is None else (loan + bloan) / 2.0
    loan_growth = None if mid is None else (0.0 if mid == 0 else (loan - bloan) / mid * 100.0)
    s["loan"] = None if loan_growth is None else loan_growth / 2.0
    s["nim"] = None if s["nii"] is None or s["loan"] is None else s["nii"] - s["loan"]
    capped = any(v is not None and abs(v) > 500 for v in s.values())
    s = {k: (None if v is None else min(max(v, -500.0), 500.0)) for k, v in s.items()}
    total = add(s["top_line"], s["cost"], s["non_recurring"])
    factor = rescale(small, d, total)
    raw = {k: (None if v is None or factor is None else v * factor) for k, v in s.items()}
    out = {f"{k}_score": r1(v) for k, v in raw.items()}
    out["total_score"] = r1(add(raw["top_line"], raw["cost"], raw["non_recurring"]))
    out.update({"small_change": small, "capped": capped})
    g = growth(d, base["pbt"])
    out["pbt_growth_pct"] = g
    for k in ["top_line", "cost", "non_recurring", "nii", "fee", "opex", "provision"]:
        sc = out[f"{k}_score"]
        out[f"{k}_impact"] = None if sc is None or g is None else r1(sc * abs(g) / 100.0)
    out["total_impact"] = r1(add(out["top_line_impact"], out["cost_impact"], out["non_recurring_impact"]))
    out["loan_impact"] = None if loan_growth is None else r1(loan_growth / 2.0)
    out["nim_impact"] = None if out["nii_impact"] is None or out["loan_impact"] is None else r1(out["nii_impact"] - out["loan_impact"])
    return out


def bank_case(rng):
    base = {"nii": pick(rng, [100, 1000], 2e12), "fees": pick(rng, [10, 30], 3e11), "opex": pick(rng, [-5, -500], 8e11),
            "provision": pick(rng, [-5, -300], 5e11), "loan": pick(rng, [95, 0], 3e13)}
    base["pbt"] = add(base["nii"], base["fees"], base["opex"], base["provision"]) if rng.random() < 0.8 else pick(rng, [120, 200], 1e12)
    cur = dict(base)
    for k in cur:
        if rng.random() < 0.7:
            cur[k] = pick(rng, [105, 700, -400, 0], 1e12)
    if rng.random() < 0.15 and base["pbt"] is not None:
        cur["pbt"] = base["pbt"] + rng.choice([T, -T, 0.0, 10e9])
    return base, cur


def test_bank_kernel_matches_plain_python(spark):
    rng = random.Random(23)
    cases = [bank_case(rng) for _ in range(300)]
    rows = []
    for i, (b, c) in enumerate(cases):
        for q, r in ((1, b), (2, c)):
            rows.append((f"B{i:03d}", "SOCB", f"2023Q{q}", 2023, q, 2023 * 4 + q - 1, None, r["nii"], r["fees"], r["opex"], r["provision"], r["pbt"], r["loan"], 3.0))
    panel = bank_components(spark.createDataFrame(rows, BANK_DDL))
    got = {r["ticker"]: r.asDict() for r in bank_plan.score_bank_panel(panel, ("QoQ",), order="period_idx").where(F.col("quarter") == 2).collect()}
    failures = []
    for i, (b, c) in enumerate(cases):
        want = bank_reference(b, c)
        have = got[f"B{i:03d}"]
        for k, v in want.items():
            if not close(have[k], v):
                failures.append((i, k, have[k], v))
    assert not failures, failures[:10]


@pytest.mark.parametrize("value", [0.05, 0.15, 0.25, -0.25, 2.675, 1e15 + 0.5])
def test_half_even_rounding_matches_numpy(spark, value):
    from profitlens.functions import round1

    got = spark.range(1).select(round1(F.lit(value)).alias("r")).collect()[0]["r"]
    assert got == r1(value)
