"""DuckDB SQL that states what the analyses return, for testing their Spark plans on small data."""

from __future__ import annotations

from profitlens.reference_sql import (
    CORPORATE_CTES, CORPORATE_SCORING_JOB_SQL, IMPACT_COLUMNS, KEY, SCORE_COLUMNS, bank_scoring_ctes, corporate_scoring_ctes, growth, ledger_ctes, panel_ctes, r1,
)

YEARLY_LINES = ("net_revenue", "cogs", "sga", "ie", "pbt", "npatmi")
CORPORATE_YEARLY_SCORES_SQL = f"""WITH {ledger_ctes()},{panel_ctes()},
year_sums AS (
    SELECT ticker, year, any_value(sector) AS sector, year AS period_idx,
        {", ".join(f"CASE WHEN count({line}) = 4 THEN sum({line} ORDER BY quarter) END AS {line}" for line in YEARLY_LINES)}
    FROM panel GROUP BY ticker, year
),
year_rows AS (
    SELECT *, net_revenue + cogs AS gross_margin, pbt - (net_revenue + cogs + sga + ie) AS non_recurring FROM year_sums
),{corporate_scoring_ctes("year_rows", ("PY",))}
SELECT ticker, year, comparison, sector, net_revenue, pbt, npatmi, pbt_change, small_change, {SCORE_COLUMNS},
    pbt_growth_pct, npatmi_growth_pct, {IMPACT_COLUMNS}
FROM scored"""

MAIN = {"gross_margin": "gross_margin_contrib", "sga": "sga_contrib", "interest": "ie_contrib", "non_recurring": "non_recurring_contrib"}
SECTOR_ATTRIBUTION_SQL = f"""WITH {CORPORATE_CTES},
sums AS (
    SELECT sector, year, quarter, comparison, count(*) AS companies, sum(base_pbt) AS base_pbt, sum(chg_pbt) AS pbt_change,
        {", ".join(f"sum({c}) AS {c}" for c in MAIN.values())}
    FROM scored
    WHERE sector IS NOT NULL AND base_pbt IS NOT NULL AND chg_pbt IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in MAIN.values())}
    GROUP BY ALL
),
parts AS (
    SELECT *, abs(pbt_change) < 50e9 AS small_change, {growth("pbt_change", "base_pbt")} AS pbt_growth_pct,
        CASE WHEN pbt_change <> 0 THEN greatest(abs(pbt_change), 50e9) END AS denominator,
        {" + ".join(MAIN.values())} AS whole
    FROM sums
),
factors AS (
    SELECT *, CASE WHEN small_change THEN sign(pbt_change) * 100e0 / nullif(whole / denominator * 100e0, 0) ELSE 1e0 END AS factor FROM parts
),
scores AS (
    SELECT *, {", ".join(f"{r1(f'{c} / denominator * 100e0 * factor')} AS {name}_score" for name, c in MAIN.items())},
        {r1('whole / denominator * 100e0 * factor')} AS total_score
    FROM factors
)
SELECT *, {", ".join(f"{r1(f'{name}_score * abs(pbt_growth_pct) / 100e0')} AS {name}_impact" for name in MAIN)} FROM scores"""

EARNINGS_QUALITY_SCREEN_SQL = f"""
WITH changes AS (
    SELECT 'corporate' AS model, * FROM (WITH {CORPORATE_CTES} SELECT {KEY}, chg_pbt, chg_non_recurring FROM scored)
    UNION ALL
    SELECT 'bank', * FROM (WITH {bank_scoring_ctes(yearly=False)} SELECT {KEY}, chg_pbt, chg_non_recurring FROM bank_scored)
)
SELECT model, {KEY}, chg_pbt AS pbt_change, chg_pbt - chg_non_recurring AS core_change, chg_non_recurring AS non_recurring_change
FROM changes WHERE chg_pbt > 0 AND chg_pbt - chg_non_recurring <= 0"""

MISALIGNED_BASELINES_SQL = f"""WITH {CORPORATE_CTES},
placed AS (
    SELECT ticker, period_idx, lag(period_idx, 1) OVER w AS one, lag(period_idx, 4) OVER w AS four FROM panel
    WINDOW w AS (PARTITION BY ticker ORDER BY period_idx)
),
pairs AS (
    SELECT s.*, CASE WHEN comparison = 'QoQ' THEN one ELSE four END AS oldest,
        s.period_idx - CASE WHEN comparison = 'QoQ' THEN 1 ELSE 4 END AS expected
    FROM scored s JOIN placed p ON p.ticker = s.ticker AND p.period_idx = s.period_idx
)
SELECT p.ticker, p.year, p.quarter, comparison, (oldest // 4) || 'Q' || (oldest % 4 + 1) AS baseline_period,
    (expected // 4) || 'Q' || (expected % 4 + 1) AS expected_period, expected - oldest AS quarters_off, pbt_growth_pct,
    CASE WHEN comparison = 'YoY' AND b.ticker IS NOT NULL THEN {growth("(p.pbt - b.pbt)", "b.pbt")} END AS calendar_growth_pct
FROM pairs p LEFT JOIN panel b ON b.ticker = p.ticker AND b.period_idx = p.expected
WHERE oldest <> expected"""

KEYCODE_NEAR_MISSES_SQL = f"""WITH {ledger_ctes()}
SELECT ticker, year, quarter, c.keycode, k.keycode AS known_keycode, value, posting_id
FROM current_ledger c JOIN line_codes k
    ON regexp_replace(lower(c.keycode), '[\\s\\p{{Z}}_./-]', '', 'g') = regexp_replace(lower(k.keycode), '[\\s\\p{{Z}}_./-]', '', 'g')
WHERE c.keycode NOT IN (SELECT keycode FROM line_codes)"""

OVERVIEW_STATISTICS_SQL = f"""
WITH shown AS (
    SELECT * FROM ({CORPORATE_SCORING_JOB_SQL}) s
    WHERE year = 2024 AND quarter = 3 AND comparison = 'QoQ' AND pbt_growth_pct IS NOT NULL AND gross_margin_impact IS NOT NULL
        AND coalesce(net_revenue, ebit, pbt) IS NOT NULL
),
selected AS (SELECT 'All' AS selection, * FROM shown UNION ALL SELECT sector, * FROM shown WHERE sector <> 'All'),
sized AS (
    SELECT *, greatest(abs(gross_margin_impact), abs(sga_impact), abs(interest_impact), abs(non_recurring_impact)) AS largest FROM selected
),
counts AS (
    SELECT selection, 'breadth' AS statistic, 'positive' AS item, count(*) FILTER (WHERE pbt_growth_pct > 0) AS companies FROM selected GROUP BY 1
    UNION ALL
    SELECT selection, 'breadth', 'non_positive', count(*) FILTER (WHERE pbt_growth_pct <= 0) FROM selected GROUP BY 1
    UNION ALL
    SELECT 'All', 'breadth', item, 0 FROM (VALUES ('positive'), ('non_positive')) v(item) WHERE NOT EXISTS (SELECT 1 FROM shown)
    UNION ALL
    SELECT selection, 'driver', CASE largest WHEN abs(gross_margin_impact) THEN 'gross_margin' WHEN abs(sga_impact) THEN 'sga'
        WHEN abs(interest_impact) THEN 'interest' ELSE 'non_recurring' END, count(*)
    FROM sized WHERE pbt_growth_pct > 0 AND largest IS NOT NULL GROUP BY 1, 3
    UNION ALL
    SELECT selection, 'growth', CAST(CAST(least(floor((greatest(least(pbt_growth_pct, 100), -100) + 100) / 5) + 1, 40) AS INT) AS VARCHAR), count(*)
    FROM selected GROUP BY 1, 3
)
SELECT *, companies / nullif(sum(companies) OVER (PARTITION BY selection, statistic), 0) * 100e0 AS share FROM counts"""


def _digest_side(until: str) -> str:
    return f"""(WITH {ledger_ctes(f"posted_at <= TIMESTAMP '{until}'")},{panel_ctes()},{corporate_scoring_ctes(comparisons=("QoQ",))} SELECT * FROM scored)"""


DIGEST_VALUES = ("pbt", "pbt_growth_pct", "gross_margin_impact", "sga_impact", "interest_impact", "non_recurring_impact")
RESULTS_DIGEST_SQL = f"""
SELECT a.ticker, a.year, a.quarter, CASE WHEN b.ticker IS NULL THEN 'new' ELSE 'changed' END AS change,
    b.pbt AS pbt_before, a.pbt AS pbt_after, b.pbt_growth_pct AS growth_before, a.pbt_growth_pct AS growth_after,
    CASE WHEN a.pbt_growth_pct > 0 THEN CASE greatest(abs(a.gross_margin_impact), abs(a.sga_impact), abs(a.interest_impact), abs(a.non_recurring_impact))
        WHEN abs(a.gross_margin_impact) THEN 'gross_margin' WHEN abs(a.sga_impact) THEN 'sga'
        WHEN abs(a.interest_impact) THEN 'interest' WHEN abs(a.non_recurring_impact) THEN 'non_recurring' END END AS driver
FROM {_digest_side('2024-11-30 00:00:00')} a LEFT JOIN {_digest_side('2024-10-15 00:00:00')} b USING (ticker, year, quarter)
WHERE b.ticker IS NULL OR {" OR ".join(
    f"(a.{c} IS NULL) <> (b.{c} IS NULL) OR coalesce(abs(a.{c} - b.{c}) > 1e-9 * greatest(abs(a.{c}), abs(b.{c})), false)" for c in DIGEST_VALUES)}"""

ANALYSES_SQL = {
    "corporate_yearly_scores": CORPORATE_YEARLY_SCORES_SQL,
    "sector_attribution": SECTOR_ATTRIBUTION_SQL,
    "earnings_quality_screen": EARNINGS_QUALITY_SCREEN_SQL,
    "misaligned_baselines": MISALIGNED_BASELINES_SQL,
    "keycode_near_misses": KEYCODE_NEAR_MISSES_SQL,
    "overview_statistics": OVERVIEW_STATISTICS_SQL,
    "results_digest": RESULTS_DIGEST_SQL,
}
