"""DuckDB SQL that states what each query returns, for testing the Spark plans.

Every statement runs over views named after the input tables
(``ledger_postings``, ``sector_map``, ``line_codes``, ``bank_quarterly``,
``bank_yearly``) and returns the same columns as the query of the same name.
The SQL is written independently of the Spark operators: revisions are
resolved with ``row_number()``, baselines with ``lag()``, ranks with window
functions over whole groups. It is meant for small test data, not for scale.

Arithmetic follows the same operation order as the library so results agree
to the last bit where the definition allows: half-even rounding to one decimal
is ``round_even(x * 10, 0) / 10``, and a division by a zero that must give
NULL uses ``nullif``.
"""

from __future__ import annotations

FINANCIAL_SECTORS = "('Banking', 'Bank', 'Brokerage', 'Insurance')"
CORPORATE_MEASURES = ["net_revenue", "gross_margin", "sga", "ie", "non_recurring", "pbt", "npatmi"]
BANK_MEASURES = ["core_toi", "pbt", "opex", "provision", "non_recurring", "nii", "fees", "loan", "nim"]
LINE_KEY = "ticker, year, quarter, keycode"


def r1(x: str) -> str:
    """Half-even rounding to one decimal."""
    return f"(round_even(({x}) * 10e0, 0) / 10e0 + 0e0)"


def half_even_div(num: str, den: str) -> str:
    """Exact half-even rounding of integer ``num / den`` (``den`` > 0)."""
    rem = f"((({num}) % ({den}) + ({den})) % ({den}))"
    q = f"((({num}) - {rem}) // ({den}))"
    return f"({q} + CASE WHEN 2 * {rem} > ({den}) THEN 1 WHEN 2 * {rem} = ({den}) AND abs({q} % 2) = 1 THEN 1 ELSE 0 END)"


def mean_r1(c: str) -> str:
    """Mean of one-decimal values, exactly, rounded half-even to one decimal."""
    s = f"sum(CAST(round_even({c} * 10e0, 0) AS BIGINT))"
    return f"(CASE WHEN count({c}) > 0 THEN {half_even_div(s, f'count({c})')} / 10e0 END)"


def avg_r1(c: str) -> str:
    return mean_r1(c) if c.endswith("_score") or c.endswith("_impact") else r1(f"avg({c})")


def growth(change: str, base: str) -> str:
    return f"(CASE WHEN {base} IS NULL OR {base} = 0 THEN 0e0 ELSE {change} / abs({base}) * 100e0 END)"


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# ---------------------------------------------------------------------------
# Ledger resolution


def ledger_ctes(posting_filter: str = "TRUE") -> str:
    """``valid_postings``, ``ranked_postings``, ``current_ledger`` and ``first_ledger``."""
    return f"""
valid_postings AS (
    SELECT DISTINCT posting_id, ticker, year, quarter, keycode, {nan_null('value')} AS value, posted_at
    FROM ledger_postings
    WHERE ticker IS NOT NULL AND keycode IS NOT NULL AND quarter BETWEEN 1 AND 4 AND ({posting_filter})
),
ranked_postings AS (
    SELECT *,
        row_number() OVER (PARTITION BY {LINE_KEY} ORDER BY posted_at DESC, posting_id DESC) AS newest,
        row_number() OVER (PARTITION BY {LINE_KEY} ORDER BY posted_at, posting_id) AS oldest,
        count(*) OVER (PARTITION BY {LINE_KEY}) AS revisions,
        min(posted_at) OVER (PARTITION BY {LINE_KEY}) AS first_posted_at,
        max(posted_at) OVER (PARTITION BY {LINE_KEY}) AS last_posted_at
    FROM valid_postings
),
current_ledger AS (
    SELECT ticker, year, quarter, keycode, value, posted_at, posting_id, revisions
    FROM ranked_postings WHERE newest = 1
),
first_ledger AS (
    SELECT ticker, year, quarter, keycode, value, posted_at, posting_id, revisions
    FROM ranked_postings WHERE oldest = 1
)"""


CURRENT_LEDGER_SQL = f"WITH {ledger_ctes()} SELECT * FROM current_ledger"

QUARANTINE_CTE = """
distinct_postings AS (
    SELECT DISTINCT posting_id, ticker, year, quarter, keycode, value, posted_at, source FROM ledger_postings
),
classified AS (
    SELECT p.*,
        CASE
            WHEN p.ticker IS NULL THEN 'null_ticker'
            WHEN p.keycode IS NULL THEN 'null_keycode'
            WHEN p.quarter NOT BETWEEN 1 AND 4 THEN 'bad_quarter'
            WHEN p.keycode NOT IN (SELECT keycode FROM line_codes) THEN 'unknown_keycode'
            WHEN p.value IS NULL OR isnan(p.value) THEN 'missing_value'
        END AS reason
    FROM distinct_postings p
)"""

LEDGER_QUARANTINE_SQL = f"WITH {QUARANTINE_CTE} SELECT * FROM classified WHERE reason IS NOT NULL"

LEDGER_QUALITY_REPORT_SQL = f"""
WITH {QUARANTINE_CTE},
per_reason AS (SELECT coalesce(reason, 'ok') AS reason, count(*) AS postings FROM classified GROUP BY 1),
totals AS (
    SELECT (SELECT count(*) FROM ledger_postings) AS all_rows, (SELECT count(*) FROM classified) AS all_postings
)
SELECT reason, postings, postings / all_postings AS share FROM per_reason, totals
UNION ALL
SELECT 'redelivered', all_rows - all_postings, (all_rows - all_postings) / nullif(all_rows, 0) FROM totals
"""

LEDGER_REVISION_SUMMARY_SQL = f"""
WITH {ledger_ctes()}
SELECT c.ticker, c.year, c.quarter, c.keycode, f.value AS first_value, c.value AS current_value,
       c.value - f.value AS change, c.revisions, r.first_posted_at, r.last_posted_at
FROM current_ledger c
JOIN first_ledger f USING (ticker, year, quarter, keycode)
JOIN ranked_postings r ON r.newest = 1 AND r.ticker = c.ticker AND r.year = c.year AND r.quarter = c.quarter AND r.keycode = c.keycode
WHERE c.revisions >= 2
"""

INTEREST_ALIAS_CONFLICTS_SQL = f"""
WITH {ledger_ctes()}
SELECT a.ticker, a.year, a.quarter, a.value AS ie_legacy, b.value AS ie_current,
       CASE WHEN a.value > b.value THEN a.value ELSE b.value END AS ie_used
FROM current_ledger a JOIN current_ledger b
  ON a.ticker = b.ticker AND a.year = b.year AND a.quarter = b.quarter
WHERE a.keycode = 'Interest_Expense' AND b.keycode = 'Interest_expense'
  AND a.value IS NOT NULL AND b.value IS NOT NULL AND a.value <> b.value
"""

UNMAPPED_TICKERS_SQL = f"""
WITH {ledger_ctes()},
quarters AS (SELECT ticker, count(DISTINCT (year, quarter)) AS quarters FROM current_ledger GROUP BY ticker)
SELECT q.ticker, q.quarters,
       EXISTS (SELECT 1 FROM sector_map s WHERE s.ticker = q.ticker AND s.sector IS NULL) AS has_row
FROM quarters q
WHERE NOT EXISTS (SELECT 1 FROM sector_map s WHERE s.ticker = q.ticker AND s.sector IS NOT NULL)
"""

FILING_LAG_REPORT_SQL = f"""
WITH {ledger_ctes()},
firsts AS (
    SELECT ticker, year, quarter, min(posted_at) AS first_posted_at FROM valid_postings
    WHERE ticker <> 'ALL-MKT' GROUP BY ticker, year, quarter
),
lags AS (
    SELECT *, date_diff('day', last_day(make_date(year, quarter * 3, 1)), CAST(first_posted_at AS DATE)) AS lag_days FROM firsts
)
SELECT year, quarter, count(*) AS companies, count(*) FILTER (WHERE lag_days > 365) AS late,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lags GROUP BY year, quarter
"""


# ---------------------------------------------------------------------------
# Corporate panel and scoring


def panel_ctes(ledger: str = "current_ledger") -> str:
    """``panel`` (with sector, financials excluded) and ``components`` (with cost ratios)."""
    pivots = ",\n        ".join(
        f"max(CASE WHEN line = '{m}' THEN value END) AS {m}"
        for m in ["net_revenue", "cogs", "sga", "ie", "ebit", "pbt", "npatmi"]
    )
    return f"""
model_lines AS (
    SELECT c.ticker, c.year, c.quarter, l.line, c.value
    FROM {ledger} c JOIN line_codes l ON c.keycode = l.keycode WHERE l.line IS NOT NULL
),
wide AS (
    SELECT ticker, year, quarter,
        {pivots}
    FROM model_lines GROUP BY ticker, year, quarter
),
sector_of AS (SELECT ticker, max(sector) AS sector FROM sector_map GROUP BY ticker),
panel AS (
    SELECT w.ticker, w.year, w.quarter,
        CAST(w.year AS VARCHAR) || 'Q' || CAST(w.quarter AS VARCHAR) AS period,
        w.year * 4 + w.quarter - 1 AS period_idx, s.sector,
        w.net_revenue, w.cogs, w.sga, w.ie, w.ebit, w.pbt, w.npatmi
    FROM wide w LEFT JOIN sector_of s ON w.ticker = s.ticker
    WHERE s.sector IS NULL OR s.sector NOT IN {FINANCIAL_SECTORS}
),
components0 AS (
    SELECT *, net_revenue + cogs AS gross_margin, cogs + sga AS operating_costs,
        net_revenue + cogs + sga AS operating_income, net_revenue + cogs + sga + ie AS core_pbt
    FROM panel
),
components1 AS (SELECT *, pbt - core_pbt AS non_recurring FROM components0),
components AS (
    SELECT *, gross_margin + sga + ie + non_recurring AS pbt_check,
        (net_revenue + cogs) / nullif(net_revenue, 0) * 100e0 AS gross_margin_pct,
        -(cogs + sga) / nullif(net_revenue, 0) * 100e0 AS operating_cost_ratio,
        -cogs / nullif(net_revenue, 0) * 100e0 AS cogs_ratio,
        -sga / nullif(net_revenue, 0) * 100e0 AS sga_ratio,
        -ie / nullif(net_revenue, 0) * 100e0 AS ie_ratio
    FROM components1
)"""


def row_baseline_ctes(source: str, measures: list[str], comparisons: list[str], order: str, out: str) -> str:
    """``{out}``: one row per source row and comparison with ``base_`` and ``chg_`` columns."""
    lags = ",\n        ".join(f"lag({m}, {k}) OVER w AS {m}_lag{k}" for m in measures for k in (1, 2, 3, 4))
    base = {
        "T12M": lambda m: f"({m}_lag4 + {m}_lag3 + {m}_lag2 + {m}_lag1) / 4e0",
        "QoQ": lambda m: f"{m}_lag1",
        "YoY": lambda m: f"{m}_lag4",
        "PY": lambda m: f"{m}_lag1",
    }
    parts = []
    for c in comparisons:
        cols = ", ".join(f"{base[c](m)} AS base_{m}" for m in measures)
        parts.append(f"SELECT *, '{c}' AS comparison, {cols} FROM {out}_lagged")
    union = "\n    UNION ALL ".join(parts)
    chg = ", ".join(f"{m} - base_{m} AS chg_{m}" for m in measures)
    return f"""
{out}_lagged AS (
    SELECT *,
        {lags}
    FROM {source} WINDOW w AS (PARTITION BY ticker ORDER BY {order})
),
{out}_based AS (
    {union}
),
{out} AS (SELECT *, {chg} FROM {out}_based)"""


def corporate_scoring_ctes(source: str = "components", comparisons=("T12M", "QoQ", "YoY")) -> str:
    """``scored``: every column of the corporate scoring chain."""
    main = ["gross_margin", "sga", "interest", "non_recurring"]
    subs = ["revenue_growth", "margin_expansion"]
    contrib = {
        "gross_margin": "chg_gross_margin", "sga": "chg_sga", "interest": "chg_ie",
        "non_recurring": "chg_non_recurring", "revenue_growth": "revenue_growth", "margin_expansion": "margin_expansion",
    }
    s_cols = ", ".join(f"{contrib[n]} / denominator * 100e0 AS s_{n}" for n in main + subs)
    raw_cols = ", ".join(f"s_{n} * factor AS raw_{n}" for n in main + subs)
    score_cols = ", ".join(f"{r1('raw_' + n)} AS {n}_score" for n in main + subs)
    impact_main = ", ".join(f"{r1(f'{n}_score * abs(pbt_growth_pct) / 100e0')} AS {n}_impact" for n in main)
    impact_subs = ", ".join(f"{r1(f'raw_{n} * abs(pbt_growth_pct) / 100e0')} AS {n}_impact" for n in subs)
    return f"""
{row_baseline_ctes(source, CORPORATE_MEASURES, list(comparisons), "period_idx", "changes")},
contributions0 AS (
    SELECT *,
        CASE WHEN net_revenue = 0 THEN 0e0 ELSE gross_margin / net_revenue * 100e0 END AS gm_pct,
        CASE WHEN base_net_revenue = 0 THEN 0e0 ELSE base_gross_margin / base_net_revenue * 100e0 END AS base_gm_pct
    FROM changes
),
contributions AS (
    SELECT *,
        chg_gross_margin AS gross_margin_contrib, chg_sga AS sga_contrib, chg_ie AS ie_contrib,
        chg_non_recurring AS non_recurring_contrib,
        CASE WHEN base_gm_pct IS NULL THEN 0e0 ELSE chg_net_revenue * (base_gm_pct / 100e0) END AS revenue_growth,
        CASE WHEN base_gm_pct IS NULL THEN 0e0 ELSE net_revenue * ((gm_pct - base_gm_pct) / 100e0) END AS margin_expansion
    FROM contributions0
),
floor0 AS (
    SELECT *, revenue_growth + margin_expansion - chg_gross_margin AS residual,
        coalesce(abs(chg_pbt) < 50e9, false) AS small_change,
        CASE WHEN chg_pbt <> 0 THEN greatest(abs(chg_pbt), 50e9) END AS denominator
    FROM contributions
),
scores0 AS (SELECT *, {s_cols} FROM floor0),
scores1 AS (SELECT *, s_gross_margin + s_sga + s_interest + s_non_recurring AS total0 FROM scores0),
scores2 AS (
    SELECT *, CASE WHEN small_change AND total0 IS NOT NULL
        THEN (CASE WHEN chg_pbt > 0 THEN 100e0 ELSE -100e0 END) / nullif(total0, 0) ELSE 1e0 END AS factor
    FROM scores1
),
scores3 AS (SELECT *, {raw_cols} FROM scores2),
scores4 AS (
    SELECT *, {score_cols},
        {r1('raw_gross_margin + raw_sga + raw_interest + raw_non_recurring')} AS total_score,
        chg_pbt AS pbt_change,
        {growth('chg_pbt', 'base_pbt')} AS pbt_growth_pct,
        {growth('chg_npatmi', 'base_npatmi')} AS npatmi_growth_pct
    FROM scores3
),
scores5 AS (SELECT *, {impact_main}, {impact_subs} FROM scores4),
scored AS (
    SELECT *, {r1('gross_margin_impact + sga_impact + interest_impact + non_recurring_impact')} AS total_impact
    FROM scores5
)"""


CORPORATE_CTES = f"{ledger_ctes()},{panel_ctes()},{corporate_scoring_ctes()}"
SCORE_COLUMNS = (
    "gross_margin_score, sga_score, interest_score, non_recurring_score, revenue_growth_score, "
    "margin_expansion_score, total_score"
)
IMPACT_COLUMNS = (
    "gross_margin_impact, sga_impact, interest_impact, non_recurring_impact, revenue_growth_impact, "
    "margin_expansion_impact, total_impact"
)
JOB_COLUMNS = (
    f"ticker, year, quarter, comparison, period, sector, net_revenue, ebit, pbt, pbt_change, small_change, "
    f"{SCORE_COLUMNS}, pbt_growth_pct, npatmi_growth_pct, {IMPACT_COLUMNS}"
)
KEY = "ticker, year, quarter, comparison"

CORPORATE_PANEL_SQL = f"""WITH {ledger_ctes()},{panel_ctes()}
SELECT ticker, year, quarter, period, period_idx, sector, net_revenue, cogs, sga, ie, ebit, pbt, npatmi FROM panel"""

CORPORATE_COMPONENTS_SQL = f"""WITH {ledger_ctes()},{panel_ctes()}
SELECT ticker, year, quarter, gross_margin, operating_costs, operating_income, core_pbt, non_recurring, pbt_check
FROM components"""

COST_RATIOS_SQL = f"""WITH {ledger_ctes()},{panel_ctes()}
SELECT ticker, year, quarter, gross_margin_pct, operating_cost_ratio, cogs_ratio, sga_ratio, ie_ratio FROM components"""

COMPANY_HISTORY_SQL = f"""WITH {ledger_ctes()},{panel_ctes()}
SELECT ticker, year, quarter, period, npatmi / 1e9 AS npatmi_bn, pbt / 1e9 AS pbt_bn,
       (net_revenue + cogs) / 1e9 AS gross_margin_bn
FROM panel"""

CORPORATE_PERIOD_CHANGES_SQL = f"""WITH {CORPORATE_CTES}
SELECT {KEY}, {", ".join(f"base_{m}, chg_{m}" for m in CORPORATE_MEASURES)} FROM scored"""

CORPORATE_CONTRIBUTIONS_SQL = f"""WITH {CORPORATE_CTES}
SELECT {KEY}, gross_margin_contrib, sga_contrib, ie_contrib, non_recurring_contrib, gm_pct, base_gm_pct,
       revenue_growth, margin_expansion, residual
FROM scored"""

CORPORATE_SCORES_SQL = f"WITH {CORPORATE_CTES} SELECT {KEY}, pbt_change, small_change, {SCORE_COLUMNS} FROM scored"
CORPORATE_GROWTH_SQL = f"WITH {CORPORATE_CTES} SELECT {KEY}, pbt_growth_pct, npatmi_growth_pct FROM scored"
CORPORATE_IMPACTS_SQL = f"WITH {CORPORATE_CTES} SELECT {KEY}, {IMPACT_COLUMNS} FROM scored"
CORPORATE_SCORING_JOB_SQL = f"WITH {CORPORATE_CTES} SELECT {JOB_COLUMNS} FROM scored"

CORPORATE_RECONCILIATION_SQL = f"""WITH {CORPORATE_CTES}
SELECT comparison, count(chg_pbt) AS rows,
    count(*) FILTER (WHERE abs(pbt_check - pbt) > tol) AS pbt_mismatch,
    count(*) FILTER (WHERE abs(gross_margin_contrib + sga_contrib + ie_contrib + non_recurring_contrib - chg_pbt) > tol) AS contrib_mismatch,
    count(*) FILTER (WHERE abs(residual) > tol) AS split_residual
FROM (SELECT *, greatest(0.01, 1e-9 * greatest(abs(net_revenue), abs(pbt), abs(base_net_revenue), abs(base_pbt))) AS tol FROM scored)
GROUP BY comparison"""

CORPORATE_WIDE_SCORES_SQL = f"""WITH {CORPORATE_CTES}
SELECT ticker, year, quarter,
    {", ".join(
        f"max(total_score) FILTER (WHERE comparison = '{c}') AS total_score_{c.lower()}, "
        f"bool_or(small_change) FILTER (WHERE comparison = '{c}') AS small_change_{c.lower()}, "
        f"max(pbt_growth_pct) FILTER (WHERE comparison = '{c}') AS pbt_growth_pct_{c.lower()}, "
        f"max(total_impact) FILTER (WHERE comparison = '{c}') AS total_impact_{c.lower()}"
        for c in ("T12M", "QoQ", "YoY")
    )}
FROM scored GROUP BY ticker, year, quarter"""

DROP_EMPTY_PERIODS_SQL = f"""WITH {CORPORATE_CTES}
SELECT {KEY}, total_score FROM scored
WHERE NOT (net_revenue IS NULL AND ebit IS NULL AND pbt IS NULL)"""

CALENDAR_ALIGNED_CHANGES_SQL = f"""WITH {ledger_ctes()},{panel_ctes()},
pairs AS (
    SELECT c.ticker, c.year, c.quarter, k.comparison, b.pbt AS base_pbt, c.pbt - b.pbt AS chg_pbt,
        c.net_revenue - b.net_revenue AS chg_net_revenue, c.gross_margin - b.gross_margin AS chg_gross_margin,
        c.sga - b.sga AS chg_sga, c.ie - b.ie AS chg_ie, c.non_recurring - b.non_recurring AS chg_non_recurring
    FROM components c
    CROSS JOIN (VALUES ('QoQ', 1), ('YoY', 4)) k(comparison, back)
    LEFT JOIN components b ON b.ticker = c.ticker AND b.period_idx = c.period_idx - k.back
)
SELECT * FROM pairs"""

POINT_IN_TIME_SCORES_SQL = f"""WITH {ledger_ctes("posted_at <= TIMESTAMP '2020-01-01 00:00:00'")},{panel_ctes()},{corporate_scoring_ctes()}
SELECT {KEY}, pbt, total_score, pbt_growth_pct FROM scored"""

RESTATEMENT_EFFECT_SQL = f"""WITH {ledger_ctes()},{panel_ctes("first_ledger")},{corporate_scoring_ctes(comparisons=("QoQ",))},
first_growth AS (SELECT ticker, year, quarter, pbt_growth_pct AS first_growth FROM scored),
current_growth AS (
    SELECT ticker, year, quarter, pbt_growth_pct AS current_growth
    FROM ({CORPORATE_SCORING_JOB_SQL}) j WHERE comparison = 'QoQ'
)
SELECT c.ticker, c.year, c.quarter, f.first_growth, c.current_growth, c.current_growth - f.first_growth AS diff
FROM current_growth c JOIN first_growth f USING (ticker, year, quarter)
WHERE abs(c.current_growth - f.first_growth) > 1e-9 OR ((c.current_growth IS NULL) <> (f.first_growth IS NULL))"""

LINE_ITEM_WATERFALL_SQL = f"""WITH {ledger_ctes()},{panel_ctes()},
pairs AS (
    SELECT c.ticker, c.year, c.quarter, b.pbt AS base_pbt, c.pbt AS pbt,
        c.net_revenue - b.net_revenue AS d_revenue, c.cogs - b.cogs AS d_cogs, c.sga - b.sga AS d_sga,
        c.ie - b.ie AS d_ie, c.non_recurring - b.non_recurring AS d_nr
    FROM components c JOIN components b ON b.ticker = c.ticker AND b.period_idx = c.period_idx - 1
)
SELECT ticker, year, quarter, s.step_no, s.step, s.value FROM pairs,
LATERAL (VALUES (1, 'previous_pbt', base_pbt), (2, 'revenue', d_revenue), (3, 'cogs', d_cogs), (4, 'sga', d_sga),
                (5, 'interest', d_ie), (6, 'non_recurring', d_nr), (7, 'current_pbt', pbt)) s(step_no, step, value)"""

COMPONENT_WATERFALL_SQL = f"""WITH {ledger_ctes()},{panel_ctes()},{corporate_scoring_ctes(comparisons=("QoQ",))},
steps AS (
    SELECT ticker, year, quarter, coalesce(base_pbt / 1e9, 0e0) AS v1, gross_margin_contrib / 1e9 AS v2,
        sga_contrib / 1e9 AS v3, ie_contrib / 1e9 AS v4, non_recurring_contrib / 1e9 AS v5
    FROM scored
),
ends AS (SELECT *, v1 + coalesce(v2, 0e0) + coalesce(v3, 0e0) + coalesce(v4, 0e0) + coalesce(v5, 0e0) AS v6 FROM steps),
long AS (
    SELECT ticker, year, quarter, s.step_no, s.step, s.value FROM ends,
    LATERAL (VALUES (1, 'baseline_pbt', v1), (2, 'gross_margin', v2), (3, 'sga', v3), (4, 'interest', v4),
                    (5, 'non_recurring', v5), (6, 'end', v6)) s(step_no, step, value)
)
SELECT *, sum(CASE WHEN step_no < 6 THEN coalesce(value, 0e0) ELSE 0e0 END) OVER (PARTITION BY ticker, year, quarter ORDER BY step_no) AS running
FROM long"""


# ---------------------------------------------------------------------------
# Corporate screens (over the scored rows)

JOB = f"({CORPORATE_SCORING_JOB_SQL})"
SCORED_WITH_RATIOS = f"""(SELECT s.*, c.gross_margin_pct, c.operating_cost_ratio
    FROM ({CORPORATE_SCORING_JOB_SQL}) s
    JOIN ({COST_RATIOS_SQL}) c USING (ticker, year, quarter))"""


def overview_rows(year: int = 2024, quarter: int = 3, comparison: str = "QoQ") -> str:
    return f"""(SELECT * FROM {JOB} j
    WHERE year = {year} AND quarter = {quarter} AND comparison = '{comparison}'
      AND pbt_growth_pct IS NOT NULL AND gross_margin_impact IS NOT NULL
      AND NOT (net_revenue IS NULL AND ebit IS NULL AND pbt IS NULL))"""


ATTRIBUTION_OVERVIEW_SQL = f"""
SELECT ticker, sector, CAST(row_number() OVER (ORDER BY pbt_growth_pct DESC, ticker) AS INTEGER) AS rank,
    pbt_growth_pct, npatmi_growth_pct, gross_margin_impact, sga_impact, interest_impact, non_recurring_impact,
    revenue_growth_impact, margin_expansion_impact, total_impact
FROM {overview_rows()} o"""

GROWTH_BREADTH_SQL = f"""
WITH o AS {overview_rows()},
t AS (SELECT count(*) FILTER (WHERE pbt_growth_pct > 0) AS pos, count(*) AS n FROM o)
SELECT 'positive' AS bucket, pos AS companies, pos / nullif(n, 0) * 100e0 AS share FROM t
UNION ALL SELECT 'non_positive', n - pos, (n - pos) / nullif(n, 0) * 100e0 FROM t"""

DRIVER_CASE = """CASE
    WHEN abs(gross_margin_impact) = greatest(abs(gross_margin_impact), abs(sga_impact), abs(interest_impact), abs(non_recurring_impact)) THEN 'gross_margin'
    WHEN abs(sga_impact) = greatest(abs(gross_margin_impact), abs(sga_impact), abs(interest_impact), abs(non_recurring_impact)) THEN 'sga'
    WHEN abs(interest_impact) = greatest(abs(gross_margin_impact), abs(sga_impact), abs(interest_impact), abs(non_recurring_impact)) THEN 'interest'
    WHEN abs(non_recurring_impact) = greatest(abs(gross_margin_impact), abs(sga_impact), abs(interest_impact), abs(non_recurring_impact)) THEN 'non_recurring'
END"""

PRIMARY_DRIVER_SQL = f"""
WITH d AS (SELECT *, {DRIVER_CASE} AS driver FROM {overview_rows()} o WHERE pbt_growth_pct > 0)
SELECT ticker, driver,
    CASE driver WHEN 'gross_margin' THEN gross_margin_impact WHEN 'sga' THEN sga_impact
                WHEN 'interest' THEN interest_impact ELSE non_recurring_impact END AS impact
FROM d WHERE driver IS NOT NULL"""

PRIMARY_DRIVER_MIX_SQL = f"""
WITH p AS ({PRIMARY_DRIVER_SQL})
SELECT driver, count(*) AS companies, {half_even_div('count(*) * 1000', '(SELECT count(*) FROM p)')} / 10e0 AS share
FROM p GROUP BY driver"""

DRIVER_PERSISTENCE_SQL = f"""
WITH d AS (SELECT *, {DRIVER_CASE} AS driver FROM {JOB} j WHERE comparison = 'QoQ' AND pbt_growth_pct > 0),
c AS (SELECT ticker, driver, count(*) AS quarters FROM d WHERE driver IS NOT NULL GROUP BY ticker, driver)
SELECT ticker, driver, quarters, quarters / sum(quarters) OVER (PARTITION BY ticker) * 100e0 AS share FROM c"""

GROWTH_HISTOGRAM_SQL = f"""
WITH g AS (SELECT least(greatest(pbt_growth_pct, -100e0), 100e0) AS v FROM {overview_rows()} o),
b AS (SELECT CAST(least(floor((v + 100e0) / 5e0) + 1, 40) AS INTEGER) AS bin FROM g)
SELECT bin, -100e0 + 5e0 * (bin - 1) AS lower, -100e0 + 5e0 * bin AS upper, count(*) AS companies FROM b GROUP BY bin"""

SECTOR_COLUMNS = [
    "gross_margin_score", "sga_score", "interest_score", "non_recurring_score", "total_score",
    "npatmi_growth_pct", "pbt_growth_pct", "gross_margin_pct", "operating_cost_ratio",
]

SECTOR_SUMMARY_SQL = f"""
SELECT sector, {", ".join(f"{avg_r1(c)} AS {c}" for c in SECTOR_COLUMNS)}, count(*) AS company_count
FROM {SCORED_WITH_RATIOS} s
WHERE comparison = 'YoY' AND year = 2024 AND quarter = 3 AND sector IS NOT NULL
GROUP BY sector"""

LATEST_SNAPSHOT_SQL = f"""
WITH y AS (SELECT *, year * 4 + quarter - 1 AS period_idx FROM {SCORED_WITH_RATIOS} s WHERE comparison = 'YoY')
SELECT ticker, max(sector) AS sector,
    {", ".join(f"arg_max({c}, period_idx) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in SECTOR_COLUMNS)}
FROM y GROUP BY ticker"""

SECTOR_SUMMARY_LATEST_SQL = f"""
SELECT sector, {avg_r1('total_score')} AS total_score, {avg_r1('pbt_growth_pct')} AS pbt_growth_pct,
    {avg_r1('gross_margin_pct')} AS gross_margin_pct, count(*) AS company_count
FROM ({LATEST_SNAPSHOT_SQL}) l WHERE sector IS NOT NULL GROUP BY sector"""

SECTOR_PERIOD_TREND_SQL = f"""
SELECT sector, year, quarter, comparison,
    {", ".join(f"{avg_r1(c)} AS {c}" for c in ["total_score", "pbt_growth_pct", "gross_margin_impact", "sga_impact", "interest_impact", "non_recurring_impact"])},
    count(*) AS company_count
FROM {JOB} j WHERE sector IS NOT NULL GROUP BY sector, year, quarter, comparison"""

SECTOR_GROWTH_RANK_SQL = f"""
WITH r AS (
    SELECT ticker, year, quarter, comparison, sector,
        CAST(rank() OVER g AS INTEGER) AS rank, count(*) OVER (PARTITION BY sector, year, quarter, comparison) AS peers
    FROM {JOB} j WHERE sector IS NOT NULL AND pbt_growth_pct IS NOT NULL
    WINDOW g AS (PARTITION BY sector, year, quarter, comparison ORDER BY pbt_growth_pct DESC)
)
SELECT *, CASE WHEN peers = 1 THEN 0e0 ELSE (rank - 1) / (peers - 1) END AS pct_rank FROM r"""

COMPANY_SNAPSHOT_SQL = f"""
SELECT ticker, sector, pbt_growth_pct, gross_margin_pct FROM {SCORED_WITH_RATIOS} s
WHERE year = 2024 AND quarter = 3 AND comparison = 'QoQ'"""

METRIC_TREND_SQL = f"""
SELECT ticker, year, quarter, m.metric, m.value FROM {JOB} j,
LATERAL (VALUES ('pbt_growth_pct', pbt_growth_pct), ('gross_margin_impact', gross_margin_impact),
                ('sga_impact', sga_impact), ('interest_impact', interest_impact),
                ('non_recurring_impact', non_recurring_impact)) m(metric, value)
WHERE comparison = 'QoQ'"""

PEER_COMPARISON_SQL = f"""
SELECT ticker, pbt_growth_pct, gross_margin_impact, sga_impact, interest_impact, non_recurring_impact
FROM {JOB} j WHERE year = 2024 AND quarter = 3 AND comparison = 'QoQ'"""

SLICE_PANEL_SQL = f"SELECT {KEY}, total_score FROM {JOB} j"

DIMENSION_VALUES_SQL = f"""
WITH {ledger_ctes()},{panel_ctes()},
bank_types AS (
    SELECT DISTINCT bank_type FROM bank_quarterly
    WHERE regexp_full_match(date_quarter, '[0-9]{{4}}Q[1-4]')
)
SELECT 'period' AS dimension, period AS value, CAST(row_number() OVER (ORDER BY max(period_idx) DESC) AS INTEGER) AS rank
FROM panel GROUP BY period
UNION ALL
SELECT 'sector', sector, CAST(row_number() OVER (ORDER BY sector) AS INTEGER)
FROM (SELECT DISTINCT sector FROM panel WHERE sector IS NOT NULL)
UNION ALL
SELECT 'ticker', ticker, CAST(row_number() OVER (ORDER BY ticker) AS INTEGER)
FROM (SELECT DISTINCT ticker FROM panel)
UNION ALL
SELECT 'bank_type', bank_type, CAST(row_number() OVER (ORDER BY bank_type) AS INTEGER) FROM bank_types"""


# ---------------------------------------------------------------------------
# Bank panels and scoring

BANK_NUMERIC = ["toi", "nii", "fees", "opex", "provision", "pbt", "loan", "nim"]


def bank_panel_ctes(yearly: bool) -> str:
    measures = ", ".join(f"{nan_null(m)} AS {m}" for m in BANK_NUMERIC)
    if yearly:
        rows = f"SELECT DISTINCT ticker, bank_type, year, {measures} FROM bank_yearly"
        period = "year"
    else:
        rows = (
            f"SELECT DISTINCT ticker, bank_type, date_quarter, {measures} FROM bank_quarterly "
            f"WHERE regexp_full_match(date_quarter, '[0-9]{{4}}Q[1-4]')"
        )
        period = (
            "date_quarter, CAST(substr(date_quarter, 1, 4) AS INTEGER) AS year, "
            "CAST(substr(date_quarter, 6, 1) AS INTEGER) AS quarter, "
            "CAST(substr(date_quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(date_quarter, 6, 1) AS INTEGER) - 1 AS period_idx"
        )
    return f"""
bank_rows AS ({rows}),
bank_panel AS (
    SELECT ticker, bank_type, {period}, {", ".join(BANK_NUMERIC)},
        nii + fees AS core_toi, nii + fees + opex + provision AS core_pbt,
        pbt - (nii + fees + opex + provision) AS non_recurring
    FROM bank_rows
)"""


def bank_scoring_ctes(yearly: bool) -> str:
    comparisons = ["PY"] if yearly else ["T12M", "QoQ", "YoY"]
    order = "year" if yearly else "period_idx"
    raw = {
        "top_line": "chg_core_toi", "cost": "(chg_opex + chg_provision)", "non_recurring": "chg_non_recurring",
        "nii": "chg_nii", "fee": "chg_fees", "opex": "chg_opex", "provision": "chg_provision",
    }
    names = list(raw) + ["loan", "nim"]
    s_cols = ", ".join(f"{raw[n]} / denominator * 100e0 AS s_{n}" for n in raw)
    capped = " OR ".join(f"abs(s_{n}) > 500" for n in names)
    over = "list_filter([" + ", ".join(f"CASE WHEN abs(s_{n}) > 500 THEN '{n}' END" for n in names) + "], lambda x: x IS NOT NULL)"
    clip_cols = ", ".join(f"CASE WHEN s_{n} IS NULL THEN NULL ELSE least(greatest(s_{n}, -500e0), 500e0) END AS c_{n}" for n in names)
    raw_cols = ", ".join(f"c_{n} * factor AS raw_{n}" for n in names)
    score_cols = ", ".join(f"{r1('raw_' + n)} AS {n}_score" for n in names)
    impacts = ", ".join(
        f"{r1(f'{n}_score * abs(pbt_growth_pct) / 100e0')} AS {n}_impact"
        for n in ["top_line", "cost", "non_recurring", "nii", "fee", "opex", "provision"]
    )
    return f"""
{bank_panel_ctes(yearly)},
{row_baseline_ctes("bank_panel", BANK_MEASURES, comparisons, order, "bank_changes")},
bank0 AS (
    SELECT *,
        CASE WHEN (loan + base_loan) / 2e0 = 0 THEN 0e0 ELSE (loan - base_loan) / ((loan + base_loan) / 2e0) * 100e0 END AS loan_growth_pct,
        (nim - base_nim) * 100e0 AS nim_change_bps,
        coalesce(abs(chg_pbt) < 50e9, false) AS small_change,
        CASE WHEN chg_pbt <> 0 THEN greatest(abs(chg_pbt), 50e9) END AS denominator
    FROM bank_changes
),
bank1 AS (SELECT *, {s_cols} FROM bank0),
bank2 AS (SELECT *, loan_growth_pct / 2e0 AS s_loan FROM bank1),
bank3 AS (SELECT *, s_nii - s_loan AS s_nim FROM bank2),
bank4 AS (SELECT *, coalesce({capped}, false) AS capped, {over} AS capped_scores, {clip_cols} FROM bank3),
bank5 AS (SELECT *, c_top_line + c_cost + c_non_recurring AS total0 FROM bank4),
bank6 AS (
    SELECT *, CASE WHEN small_change AND total0 IS NOT NULL
        THEN (CASE WHEN chg_pbt > 0 THEN 100e0 ELSE -100e0 END) / nullif(total0, 0) ELSE 1e0 END AS factor
    FROM bank5
),
bank7 AS (SELECT *, {raw_cols} FROM bank6),
bank8 AS (
    SELECT *, {score_cols}, {r1('raw_top_line + raw_cost + raw_non_recurring')} AS total_score,
        chg_pbt AS pbt_change, {growth('chg_pbt', 'base_pbt')} AS pbt_growth_pct
    FROM bank7
),
bank9 AS (SELECT *, {impacts}, {r1('loan_growth_pct / 2e0')} AS loan_impact FROM bank8),
bank_scored AS (
    SELECT *, {r1('nii_impact - loan_impact')} AS nim_impact,
        {r1('top_line_impact + cost_impact + non_recurring_impact')} AS total_impact
    FROM bank9
)"""


BANK_IMPACT_LIST = (
    "top_line_impact, cost_impact, non_recurring_impact, nii_impact, fee_impact, opex_impact, provision_impact, "
    "loan_impact, nim_impact, total_impact"
)

BANK_QUARTERLY_PANEL_SQL = f"""WITH {bank_panel_ctes(False)}
SELECT ticker, bank_type, date_quarter, year, quarter, period_idx, toi, nii, fees, opex, provision, pbt, loan, nim,
       core_toi, core_pbt, non_recurring FROM bank_panel"""

BANK_YEARLY_PANEL_SQL = f"""WITH {bank_panel_ctes(True)}
SELECT ticker, bank_type, year, toi, nii, fees, opex, provision, pbt, loan, nim, core_toi, core_pbt, non_recurring
FROM bank_panel"""

BANK_QUARTERLY_ALL = f"(WITH {bank_scoring_ctes(False)} SELECT * FROM bank_scored)"
BANK_YEARLY_ALL = f"(WITH {bank_scoring_ctes(True)} SELECT * FROM bank_scored)"

BANK_SCORES_SQL = f"""
SELECT ticker, bank_type, date_quarter, comparison, pbt_change, small_change, capped, top_line_score, cost_score,
    non_recurring_score, nii_score, fee_score, opex_score, provision_score, loan_score, nim_score, total_score,
    loan_growth_pct, nim_change_bps
FROM {BANK_QUARTERLY_ALL} b"""

BANK_IMPACTS_SQL = f"""
SELECT ticker, date_quarter AS period, comparison, pbt_growth_pct, {BANK_IMPACT_LIST} FROM {BANK_QUARTERLY_ALL} q
UNION ALL
SELECT ticker, CAST(year AS VARCHAR), comparison, pbt_growth_pct, {BANK_IMPACT_LIST} FROM {BANK_YEARLY_ALL} y"""

BANK_QUARTERLY_JOB_SQL = f"""
SELECT ticker, date_quarter, comparison, bank_type, small_change, capped, total_score, pbt_growth_pct, total_impact
FROM {BANK_QUARTERLY_ALL} b"""

BANK_YEARLY_JOB_SQL = f"""
SELECT ticker, year, comparison, bank_type, pbt_change, small_change, capped, top_line_score, cost_score,
    non_recurring_score, nii_score, fee_score, opex_score, provision_score, loan_score, nim_score, total_score,
    pbt_growth_pct, total_impact
FROM {BANK_YEARLY_ALL} b"""

BANK_WIDE_SCORES_SQL = f"""
SELECT ticker, date_quarter,
    {", ".join(
        f"max(total_score) FILTER (WHERE comparison = '{c}') AS total_score_{c.lower()}, "
        f"bool_or(small_change) FILTER (WHERE comparison = '{c}') AS small_change_{c.lower()}, "
        f"bool_or(capped) FILTER (WHERE comparison = '{c}') AS capped_{c.lower()}, "
        f"max(pbt_growth_pct) FILTER (WHERE comparison = '{c}') AS pbt_growth_pct_{c.lower()}"
        for c in ("T12M", "QoQ", "YoY")
    )}
FROM {BANK_QUARTERLY_ALL} b GROUP BY ticker, date_quarter"""

LATEST_YEAR_ROWS = f"""(SELECT * FROM {BANK_YEARLY_ALL} y
    WHERE year = (SELECT max(year) FROM {BANK_YEARLY_ALL} z) AND top_line_score IS NOT NULL)"""

BANK_SUMMARY = ["top_line_score", "nii_score", "fee_score", "cost_score", "opex_score", "provision_score", "non_recurring_score"]

BANK_LATEST_YEAR_AVERAGES_SQL = f"""
SELECT (SELECT max(year) FROM {BANK_YEARLY_ALL} z) AS year, count(*) AS banks,
    {", ".join(f"avg({c}) AS {c}" for c in BANK_SUMMARY)}
FROM {LATEST_YEAR_ROWS} l"""

TOP_NII_BANKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nii_score DESC, ticker) AS INTEGER) AS rank, ticker, bank_type,
    nii_score, fee_score, total_score
FROM {LATEST_YEAR_ROWS} l WHERE nii_score IS NOT NULL
ORDER BY nii_score DESC, ticker LIMIT 5"""

SCORE_CORRELATIONS_SQL = f"""
WITH l AS {LATEST_YEAR_ROWS},
pairs AS (
    SELECT a.name AS a, b.name AS b, a.pos AS pa, b.pos AS pb
    FROM (SELECT unnest({BANK_SUMMARY!r}) AS name, generate_subscripts({BANK_SUMMARY!r}, 1) AS pos) a,
         (SELECT unnest({BANK_SUMMARY!r}) AS name, generate_subscripts({BANK_SUMMARY!r}, 1) AS pos) b
),
vals AS (
    SELECT * FROM l, LATERAL (VALUES {", ".join(f"('{c}', {c})" for c in BANK_SUMMARY)}) v(name, x)
),
joined AS (
    SELECT p.a, p.b, va.x AS xa, vb.x AS xb
    FROM pairs p JOIN vals va ON va.name = p.a JOIN vals vb ON vb.name = p.b AND vb.ticker = va.ticker
),
stats AS (
    SELECT a, b, regr_sxy(xb, xa) AS sxy, regr_sxx(xb, xa) AS sxx, regr_syy(xb, xa) AS syy FROM joined GROUP BY a, b
)
SELECT p.a, p.b, s.sxy / nullif(sqrt(s.sxx * s.syy), 0) AS r
FROM pairs p LEFT JOIN stats s ON s.a = p.a AND s.b = p.b"""

QUARTER_SLICE = f"""(SELECT * FROM {BANK_QUARTERLY_ALL} b
    WHERE date_quarter = '2024Q3' AND comparison = 'QoQ')"""

IMPACT_AVERAGES_SQL = f"""
SELECT count(*) AS banks, avg(top_line_impact) AS top_line_impact, avg(cost_impact) AS cost_impact,
    avg(non_recurring_impact) AS non_recurring_impact
FROM {QUARTER_SLICE} s"""

BANK_IMPACT_TABLE_SQL = f"""
SELECT ticker, bank_type,
    CAST(row_number() OVER (ORDER BY abs(top_line_impact) DESC NULLS LAST, ticker) AS INTEGER) AS rank,
    pbt_growth_pct, top_line_impact, nii_impact, loan_impact, nim_impact, fee_impact, cost_impact, opex_impact,
    provision_impact, non_recurring_impact
FROM {QUARTER_SLICE} s"""

BANK_SCORE_TABLE_SQL = f"""
SELECT ticker, bank_type,
    CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, ticker) AS INTEGER) AS rank,
    top_line_score, nii_score, fee_score, loan_score, nim_score, cost_score, opex_score, provision_score,
    non_recurring_score, total_score, small_change, capped, pbt_change / 1e9 AS pbt_change_bn
FROM {QUARTER_SLICE} s"""


def latest_quarter_rows(comparison: str, column: str) -> str:
    return f"""(SELECT * FROM {BANK_QUARTERLY_ALL} b
    WHERE comparison = '{comparison}' AND {column} IS NOT NULL
      AND year * 4 + quarter = (SELECT max(year * 4 + quarter) FROM {BANK_QUARTERLY_ALL} c
                                WHERE comparison = '{comparison}' AND {column} IS NOT NULL))"""


BANK_TYPE_SUMMARY_SQL = f"""
SELECT bank_type, count(*) AS banks,
    {", ".join(f"{avg_r1(c)} AS {c}" for c in BANK_SUMMARY + ["total_score"])}
FROM {latest_quarter_rows("T12M", "top_line_score")} l GROUP BY bank_type"""

TOP_BOTTOM_PERFORMERS_SQL = f"""
WITH l AS {latest_quarter_rows("T12M", "total_score")}
SELECT * FROM (
    SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY total_score DESC, ticker) AS INTEGER) AS rank,
        ticker, bank_type, total_score, top_line_score, cost_score FROM l
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
    SELECT 'bottom', CAST(row_number() OVER (ORDER BY total_score, ticker) AS INTEGER) AS rank,
        ticker, bank_type, total_score, top_line_score, cost_score FROM l
) WHERE rank <= 10"""

SCORE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ticker, year, quarter) AS INTEGER) AS rank, ticker, date_quarter,
    top_line_score, nii_score, fee_score, cost_score, opex_score, provision_score
FROM {BANK_QUARTERLY_ALL} b WHERE comparison = 'T12M' AND top_line_score IS NOT NULL
ORDER BY ticker, year, quarter LIMIT 10"""

LAST_N = f"""(SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY year DESC, quarter DESC) AS INTEGER) AS seq
    FROM {BANK_QUARTERLY_ALL} b WHERE comparison = 'T12M' AND top_line_score IS NOT NULL)"""

LAST_N_PERIODS_SQL = f"SELECT ticker, date_quarter, seq, total_score FROM {LAST_N} l WHERE seq <= 10"

BANK_TREND_SQL = f"""
SELECT ticker, date_quarter, m.metric, m.value FROM {LAST_N} l,
LATERAL (VALUES {", ".join(f"('{c}', {c})" for c in ["pbt_growth_pct", "top_line_impact", "nii_impact", "loan_impact", "nim_impact", "fee_impact", "cost_impact", "opex_impact", "provision_impact", "non_recurring_impact"])}) m(metric, value)
WHERE seq <= 10 AND ticker = 'Sector'"""

SEARCH_TICKER_SQL = f"""
WITH {bank_panel_ctes(False)}
SELECT DISTINCT ticker FROM bank_panel WHERE regexp_matches(ticker, 'A')"""

SCORE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT top_line_score AS x FROM {latest_quarter_rows("T12M", "total_score")} l WHERE top_line_score IS NOT NULL),
mm AS (SELECT min(x) AS lo, max(x) AS hi FROM v HAVING count(*) > 0),
fixed AS (SELECT unnest([-500e0, -300e0, -200e0, -150e0, -100e0, -75e0, -50e0, -30e0, -20e0, -10e0, -5e0, 0e0,
                         5e0, 10e0, 20e0, 30e0, 50e0, 75e0, 100e0, 150e0, 200e0, 300e0, 500e0]) AS e),
edges AS (
    SELECT DISTINCT e FROM (SELECT lo AS e FROM mm UNION ALL SELECT hi FROM mm
                            UNION ALL SELECT e FROM fixed, mm WHERE e > lo AND e < hi)
),
ordered AS (SELECT e, row_number() OVER (ORDER BY e) AS i, count(*) OVER () AS n FROM edges),
bins AS (
    SELECT CAST(a.i AS INTEGER) AS bin, a.e AS lower, coalesce(b.e, a.e) AS upper, a.n AS n
    FROM ordered a LEFT JOIN ordered b ON b.i = a.i + 1
    WHERE a.i < a.n OR a.n = 1
)
SELECT bin, lower, upper,
    (SELECT count(*) FROM v WHERE (x >= lower AND x < upper) OR (bin = greatest(n - 1, 1) AND x >= lower AND x <= upper)) AS banks
FROM bins"""

LATEST_PERIOD_SQL = f"""
SELECT 'corporate' AS dataset, max(year) AS year,
    max(quarter) FILTER (WHERE year = (SELECT max(year) FROM {JOB} j WHERE total_score IS NOT NULL)) AS quarter
FROM {JOB} j WHERE total_score IS NOT NULL
UNION ALL
SELECT 'bank_quarterly', max(year),
    max(quarter) FILTER (WHERE year = (SELECT max(year) FROM {BANK_QUARTERLY_ALL} c WHERE top_line_score IS NOT NULL))
FROM {BANK_QUARTERLY_ALL} b WHERE top_line_score IS NOT NULL
UNION ALL
SELECT 'bank_yearly', max(year), CAST(NULL AS INTEGER) FROM {BANK_YEARLY_ALL} y"""

SMALL_CHANGE_SHARE_SQL = f"""
SELECT 'corporate' AS model, comparison, year, quarter, count(*) AS rows,
    count(*) FILTER (WHERE small_change) AS small, CAST(0 AS BIGINT) AS capped,
    count(*) FILTER (WHERE small_change) / count(*) * 100e0 AS small_share
FROM {JOB} j WHERE pbt_change IS NOT NULL GROUP BY comparison, year, quarter
UNION ALL
SELECT 'bank', comparison, year, quarter, count(*), count(*) FILTER (WHERE small_change),
    count(*) FILTER (WHERE capped), count(*) FILTER (WHERE small_change) / count(*) * 100e0
FROM {BANK_QUARTERLY_ALL} b WHERE pbt_change IS NOT NULL GROUP BY comparison, year, quarter"""


def identity_sql(model: str, source: str, sub_off: str, capped: str) -> str:
    return f"""
SELECT '{model}' AS model, comparison, count(*) AS rows,
    count(*) FILTER (WHERE NOT (abs(total_score - 100) <= 0.1 OR abs(total_score + 100) <= 0.1)) AS total_off,
    count(*) FILTER (WHERE {sub_off}) AS sub_off,
    count(*) FILTER (WHERE abs(total_impact - pbt_growth_pct) > 0.1) AS impact_off,
    {capped} AS capped
FROM {source} s WHERE total_score IS NOT NULL GROUP BY comparison"""


ATTRIBUTION_IDENTITY_CHECKS_SQL = "\nUNION ALL\n".join(
    [
        identity_sql(
            "corporate", f"({CORPORATE_SCORING_JOB_SQL})",
            "abs(round(revenue_growth_score * 10) + round(margin_expansion_score * 10) - round(gross_margin_score * 10)) > 1", "CAST(0 AS BIGINT)",
        ),
        identity_sql(
            "bank", BANK_QUARTERLY_ALL,
            "abs(round(nii_score * 10) + round(fee_score * 10) - round(top_line_score * 10)) > 1 OR abs(round(opex_score * 10) + round(provision_score * 10) - round(cost_score * 10)) > 1",
            "count(*) FILTER (WHERE capped)",
        ),
        identity_sql(
            "bank", BANK_YEARLY_ALL,
            "abs(round(nii_score * 10) + round(fee_score * 10) - round(top_line_score * 10)) > 1 OR abs(round(opex_score * 10) + round(provision_score * 10) - round(cost_score * 10)) > 1",
            "count(*) FILTER (WHERE capped)",
        ),
    ]
)


SECTOR_DRIVER_MIX_SQL = f"""
WITH d AS (SELECT *, {DRIVER_CASE} AS driver FROM {JOB} j WHERE comparison = 'QoQ' AND pbt_growth_pct > 0 AND sector IS NOT NULL),
c AS (SELECT sector, year, quarter, driver, count(*) AS companies FROM d WHERE driver IS NOT NULL GROUP BY ALL)
SELECT *, {half_even_div('companies * 1000', 'sum(companies) OVER (PARTITION BY sector, year, quarter)')} / 10e0 AS share FROM c"""

BANK_CAP_REPORT_SQL = f"""
SELECT ticker, date_quarter, comparison, bank_type, small_change, capped_scores, total_score,
    coalesce(abs(abs(total_score) - 100) <= 0.1, false) AS total_is_100
FROM {BANK_QUARTERLY_ALL} b WHERE comparison = 'T12M' AND capped"""

# Query name -> reference SQL (queries whose result the SQL states exactly).
REFERENCE_SQL = {
    "current_ledger": CURRENT_LEDGER_SQL,
    "ledger_stream_upsert": CURRENT_LEDGER_SQL,
    "ledger_quarantine": LEDGER_QUARANTINE_SQL,
    "ledger_quality_report": LEDGER_QUALITY_REPORT_SQL,
    "ledger_revision_summary": LEDGER_REVISION_SUMMARY_SQL,
    "interest_alias_conflicts": INTEREST_ALIAS_CONFLICTS_SQL,
    "unmapped_tickers": UNMAPPED_TICKERS_SQL,
    "filing_lag_report": FILING_LAG_REPORT_SQL,
    "corporate_panel": CORPORATE_PANEL_SQL,
    "corporate_components": CORPORATE_COMPONENTS_SQL,
    "cost_ratios": COST_RATIOS_SQL,
    "corporate_period_changes": CORPORATE_PERIOD_CHANGES_SQL,
    "calendar_aligned_changes": CALENDAR_ALIGNED_CHANGES_SQL,
    "corporate_contributions": CORPORATE_CONTRIBUTIONS_SQL,
    "corporate_scores": CORPORATE_SCORES_SQL,
    "corporate_growth": CORPORATE_GROWTH_SQL,
    "corporate_impacts": CORPORATE_IMPACTS_SQL,
    "corporate_reconciliation": CORPORATE_RECONCILIATION_SQL,
    "corporate_scoring_job": CORPORATE_SCORING_JOB_SQL,
    "corporate_incremental_rescore": f"SELECT {KEY}, total_score FROM {JOB} j",
    "corporate_wide_scores": CORPORATE_WIDE_SCORES_SQL,
    "drop_empty_periods": DROP_EMPTY_PERIODS_SQL,
    "point_in_time_scores": POINT_IN_TIME_SCORES_SQL,
    "restatement_effect": RESTATEMENT_EFFECT_SQL,
    "growth_breadth": GROWTH_BREADTH_SQL,
    "primary_driver": PRIMARY_DRIVER_SQL,
    "primary_driver_mix": PRIMARY_DRIVER_MIX_SQL,
    "driver_persistence": DRIVER_PERSISTENCE_SQL,
    "growth_histogram": GROWTH_HISTOGRAM_SQL,
    "sector_summary": SECTOR_SUMMARY_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "sector_summary_latest": SECTOR_SUMMARY_LATEST_SQL,
    "sector_period_trend": SECTOR_PERIOD_TREND_SQL,
    "company_snapshot": COMPANY_SNAPSHOT_SQL,
    "peer_comparison": PEER_COMPARISON_SQL,
    "slice_panel": SLICE_PANEL_SQL,
    "bank_quarterly_panel": BANK_QUARTERLY_PANEL_SQL,
    "bank_yearly_panel": BANK_YEARLY_PANEL_SQL,
    "bank_scores": BANK_SCORES_SQL,
    "bank_impacts": BANK_IMPACTS_SQL,
    "bank_quarterly_job": BANK_QUARTERLY_JOB_SQL,
    "bank_yearly_job": BANK_YEARLY_JOB_SQL,
    "bank_wide_scores": BANK_WIDE_SCORES_SQL,
    "bank_latest_year_averages": BANK_LATEST_YEAR_AVERAGES_SQL,
    "score_correlations": SCORE_CORRELATIONS_SQL,
    "impact_averages": IMPACT_AVERAGES_SQL,
    "bank_type_summary": BANK_TYPE_SUMMARY_SQL,
    "search_ticker": SEARCH_TICKER_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "latest_period": LATEST_PERIOD_SQL,
    "small_change_share": SMALL_CHANGE_SHARE_SQL,
    "attribution_identity_checks": ATTRIBUTION_IDENTITY_CHECKS_SQL,
    "sector_driver_mix": SECTOR_DRIVER_MIX_SQL,
    "bank_cap_report": BANK_CAP_REPORT_SQL,
}
