"""Edge cases of ledger resolution, panels, baselines and scoring, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from profitlens.operators.baselines import calendar_baselines, row_baselines
from profitlens.operators.ledger import current_ledger, ledger_quarantine, revision_summary
from profitlens.operators.panel import (
    bank_quarterly_panel,
    corporate_components,
    corporate_panel,
    cost_ratios,
)
from profitlens.plans import corporate as corp
from profitlens.sources.tables import BANK_QUARTERLY_COLUMNS, LEDGER_POSTINGS_COLUMNS, typed

POSTINGS_DDL = ", ".join(f"{k} {v}" for k, v in LEDGER_POSTINGS_COLUMNS.items())
LINE_CODES = [
    ("Net_Revenue", "net_revenue"), ("COGS", "cogs"), ("SG_A", "sga"), ("EBIT", "ebit"), ("PBT", "pbt"),
    ("NPATMI", "npatmi"), ("Interest_Expense", "ie"), ("Interest_expense", "ie"), ("Cash", None),
]
T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def postings(spark, rows):
    full = [
        (pid, t, y, q, k, v, ts or T0, "filing", None, f"{t}/{y}Q{q}/A0") for pid, t, y, q, k, v, ts in rows
    ]
    return spark.createDataFrame(full, POSTINGS_DDL)


def line_codes(spark):
    return spark.createDataFrame(
        [(k, line, "income", k) for k, line in LINE_CODES], "keycode string, line string, statement string, description string"
    )


def test_latest_posting_wins_and_copies_count_once(spark):
    later = T0 + dt.timedelta(days=30)
    # Made-up postings of one company, with re-deliveries and invalid rows.
    rows = [
        (1, "AAA", 2024, 1, "PBT", 10.0, T0),
        (1, "AAA", 2024, 1, "PBT", 10.0, T0),  # an exact re-delivery
        (2, "AAA", 2024, 1, "PBT", 12.0, later),
        (3, "AAA", 2024, 1, "PBT", 11.0, later),  # same instant as id 2: the larger id wins
        (4, "AAA", 2024, 1, "COGS", 5.0, T0),
        (5, "AAA", 2024, 1, "COGS", None, later),  # a NULL value stays NULL
        (6, "AAA", 2024, 1, "SG_A", float("nan"), T0),  # NaN is read as NULL
        (7, None, 2024, 1, "PBT", 1.0, T0),
        (8, "AAA", 2024, 5, "PBT", 1.0, T0),
    ]
    cur = {(r["keycode"]): r for r in current_ledger(postings(spark, rows)).collect()}
    assert set(cur) == {"PBT", "COGS", "SG_A"}
    assert cur["PBT"]["value"] == 11.0 and cur["PBT"]["posting_id"] == 3 and cur["PBT"]["revisions"] == 3
    assert cur["COGS"]["value"] is None and cur["COGS"]["revisions"] == 2
    assert cur["SG_A"]["value"] is None


def test_revision_summary_first_and_current(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [(1, "AAA", 2024, 1, "PBT", 10.0, T0), (2, "AAA", 2024, 1, "PBT", 13.0, later), (3, "AAA", 2024, 1, "COGS", 1.0, T0)]
    out = revision_summary(postings(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0]["first_value"], out[0]["current_value"], out[0]["change"], out[0]["revisions"]) == (10.0, 13.0, 3.0, 2)


def test_quarantine_reasons_in_order(spark):
    # Deliberately broken postings, made up for this test.
    rows = [
        (1, None, 2024, 0, None, None, None),
        (2, "AAA", 2024, 1, None, 1.0, None),
        (3, "AAA", 2024, 7, "PBT", 1.0, None),
        (4, "AAA", 2024, 1, "PBT ", 1.0, None),  # trailing space: not a known code
        (5, "AAA", 2024, 1, "PBT", float("nan"), None),
        (6, "AAA", 2024, 1, "PBT", 1.0, None),
        (6, "AAA", 2024, 1, "PBT", 1.0, None),
    ]
    out = {r["posting_id"]: r["reason"] for r in ledger_quarantine(postings(spark, rows), line_codes(spark)).collect()}
    assert out == {1: "null_ticker", 2: "null_keycode", 3: "bad_quarter", 4: "unknown_keycode", 5: "missing_value"}


def panel_from(spark, rows, sectors):
    sector_map = spark.createDataFrame(
        [(t, s, None, T0) for t, s in sectors], "ticker string, sector string, company_name string, updated_at timestamp"
    )
    return corporate_panel(current_ledger(postings(spark, rows)), line_codes(spark), sector_map)


def test_interest_takes_the_greater_spelling_and_sectors_filter(spark):
    rows = [
        (1, "AAA", 2024, 1, "Interest_Expense", -10.0, None),
        (2, "AAA", 2024, 1, "Interest_expense", -30.0, None),
        (3, "BNK", 2024, 1, "PBT", 5.0, None),
        (4, "LOW", 2024, 1, "PBT", 5.0, None),
        (5, "NOS", 2024, 1, "PBT", 5.0, None),
        (6, "AAA", 2024, 2, "Cash", 5.0, None),  # not a model line: no panel row
    ]
    panel = {r["ticker"]: r for r in panel_from(spark, rows, [("BNK", "Banking"), ("LOW", "banking")]).collect()}
    assert set(panel) == {"AAA", "LOW", "NOS"}
    assert panel["AAA"]["ie"] == -10.0
    assert panel["AAA"]["period"] == "2024Q1" and panel["AAA"]["period_idx"] == 2024 * 4
    assert panel["NOS"]["sector"] is None


def make_panel(spark, quarters, pbt, rev=None, cogs=None, ticker="AAA"):
    rows = []
    for i, (y, q) in enumerate(quarters):
        r = rev[i] if rev else 100e9
        c = cogs[i] if cogs else -50e9
        rows.append((ticker, y, q, f"{y}Q{q}", y * 4 + q - 1, "S", r, c, -10e9, -5e9, r + c - 10e9, pbt[i], pbt[i]))
    df = spark.createDataFrame(rows, corp_schema())
    return cost_ratios(corporate_components(df))


def corp_schema():
    return (
        "ticker string, year int, quarter int, period string, period_idx int, sector string, net_revenue double, "
        "cogs double, sga double, ie double, ebit double, pbt double, npatmi double"
    )


def test_four_quarters_give_no_t12m_or_yoy(spark):
    panel = make_panel(spark, [(2024, q) for q in (1, 2, 3, 4)], [10e9, 20e9, 30e9, 40e9])
    rows = corp.score_panel(panel).where(F.col("comparison").isin("T12M", "YoY")).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["total_score"] is None and r["pbt_growth_pct"] == 0.0
        assert r["revenue_growth_score"] is None or r["revenue_growth_score"] == 0.0


def test_fifth_quarter_t12m_is_mean_of_four(spark):
    panel = make_panel(spark, [(2024, 1), (2024, 2), (2024, 3), (2024, 4), (2025, 1)], [10e9, 20e9, 30e9, 40e9, 125e9])
    out = row_baselines(panel, ["pbt"]).where((F.col("year") == 2025) & (F.col("comparison") == "T12M")).collect()
    assert out[0]["base_pbt"] == pytest.approx(25e9)


def test_missing_quarter_rows_versus_calendar(spark):
    panel = make_panel(spark, [(2024, 1), (2024, 3)], [10e9, 30e9])
    rows = row_baselines(panel, ["pbt"], ("QoQ",)).where(F.col("quarter") == 3).collect()
    assert rows[0]["base_pbt"] == 10e9  # counts rows: reaches back over the gap
    cal = calendar_baselines(panel, ["pbt"], ("QoQ",)).where(F.col("quarter") == 3).collect()
    assert cal[0]["base_pbt"] is None and cal[0]["has_baseline"] is False


def test_zero_change_and_threshold_edge(spark):
    panel = make_panel(spark, [(2024, 1), (2024, 2), (2024, 3)], [100e9, 100e9, 150e9])
    rows = {r["quarter"]: r for r in corp.score_panel(panel, ("QoQ",)).collect()}
    assert rows[2]["small_change"] is True and rows[2]["gross_margin_score"] is None
    assert rows[3]["small_change"] is False  # exactly 50e9 is not small


def test_zero_and_negative_base_growth(spark):
    panel = make_panel(spark, [(2024, 1), (2024, 2), (2024, 3)], [0.0, -100e9, -50e9])
    rows = {r["quarter"]: r for r in corp.score_panel(panel, ("QoQ",)).collect()}
    assert rows[2]["pbt_growth_pct"] == 0.0
    assert rows[3]["pbt_growth_pct"] == pytest.approx(50.0)  # improvement from a loss is positive


def test_zero_revenue_margin_and_ratios(spark):
    panel = make_panel(spark, [(2024, 1), (2024, 2)], [10e9, 20e9], rev=[100e9, 0.0], cogs=[-50e9, -5e9])
    row = corp.score_panel(panel, ("QoQ",)).where(F.col("quarter") == 2).collect()[0]
    assert row["gm_pct"] == 0.0 and row["gross_margin_pct"] is None and row["cogs_ratio"] is None
    assert row["residual"] != 0.0


def test_bank_feed_validation(spark):
    ddl = ", ".join(f"{k} {v}" for k, v in BANK_QUARTERLY_COLUMNS.items())
    base = ("ABCD", "SOCB")
    vals = (10.0, 8.0, 2.0, -3.0, -1.0, 6.0, 100.0, 3.0)
    # A made-up bank feed with copies and deliberately malformed period labels.
    rows = [
        (*base, "2024Q1", *vals),
        (*base, "2024Q1", *vals),  # exact copy: counted once
        (*base, "2024 Q2", *vals),  # malformed label: dropped
        (*base, "2024Q2\n", *vals),
        (*base, "2024Q5", *vals),
        (*base, "2024Q2", *vals[:-1], float("nan")),
    ]
    panel = bank_quarterly_panel(typed(spark.createDataFrame(rows, ddl), BANK_QUARTERLY_COLUMNS)).collect()
    assert sorted(r["date_quarter"] for r in panel) == ["2024Q1", "2024Q2"]
    q2 = [r for r in panel if r["date_quarter"] == "2024Q2"][0]
    assert q2["nim"] is None and q2["core_toi"] == 10.0 and q2["core_pbt"] == 6.0 and q2["non_recurring"] == 0.0


def test_bank_conflicting_rows_fail(spark):
    ddl = ", ".join(f"{k} {v}" for k, v in BANK_QUARTERLY_COLUMNS.items())
    rows = [("ABCD", "SOCB", "2024Q1", *([1.0] * 8)), ("ABCD", "SOCB", "2024Q1", *([2.0] * 8))]
    with pytest.raises(Exception, match="conflicting"):
        bank_quarterly_panel(spark.createDataFrame(rows, ddl)).collect()


def test_calendar_aligned_scoring_leaves_gaps_without_baseline(spark):
    quarters = [(2023, 1), (2023, 2), (2023, 3), (2023, 4), (2024, 1), (2024, 3)]  # 2024Q2 is missing
    panel = make_panel(spark, quarters, [10e9, 20e9, 30e9, 40e9, 50e9, 200e9])
    rows = {(r["comparison"], r["year"], r["quarter"]): r for r in corp.score_panel(panel, align="calendar").collect()}
    assert rows[("QoQ", 2024, 3)]["base_pbt"] is None and rows[("QoQ", 2024, 3)]["total_score"] is None
    assert rows[("QoQ", 2024, 1)]["base_pbt"] == 40e9
    assert rows[("T12M", 2024, 1)]["base_pbt"] == pytest.approx(25e9)
    assert rows[("T12M", 2024, 3)]["base_pbt"] is None  # 2024Q2 missing from the four previous quarters
    assert rows[("YoY", 2024, 3)]["base_pbt"] == 30e9
    by_rows = {(r["comparison"], r["year"], r["quarter"]): r for r in corp.score_panel(panel).collect()}
    assert by_rows[("QoQ", 2024, 3)]["base_pbt"] == 50e9  # counting rows reaches over the gap
    with pytest.raises(ValueError):
        corp.score_panel(panel, align="weekly")
