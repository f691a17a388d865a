"""DuckDB SQL that states what the studies return, for testing their Spark plans on small data."""

from __future__ import annotations

from profitlens.reference_sql import CORPORATE_CTES, DRIVER_CASE, JOB

PROFIT_GROWTH_CONTRIBUTORS_SQL = f"""WITH {CORPORATE_CTES},
rows AS (SELECT * FROM scored WHERE ticker <> 'ALL-MKT' AND base_pbt IS NOT NULL AND chg_pbt IS NOT NULL),
sums AS (
    SELECT *, abs(sum(base_pbt) OVER market) AS market_base, sum(chg_pbt) OVER market AS market_change,
        abs(sum(base_pbt) OVER own) AS own_base, sum(chg_pbt) OVER own AS own_change
    FROM rows WINDOW market AS (PARTITION BY year, quarter, comparison), own AS (PARTITION BY year, quarter, comparison, sector)
)
SELECT ticker, year, quarter, comparison, sector, chg_pbt AS pbt_change,
    chg_pbt / nullif(market_base, 0) * 100e0 AS market_points, market_change / nullif(market_base, 0) * 100e0 AS market_growth_pct,
    CASE WHEN sector IS NOT NULL THEN chg_pbt / nullif(own_base, 0) * 100e0 END AS sector_points,
    CASE WHEN sector IS NOT NULL THEN own_change / nullif(own_base, 0) * 100e0 END AS sector_growth_pct
FROM sums"""

GROWTH_DURABILITY_SQL = f"""
WITH job AS (SELECT * FROM {JOB} j WHERE comparison = 'YoY'),
cases AS (SELECT *, {DRIVER_CASE} AS driver FROM job WHERE pbt_growth_pct > 0)
SELECT driver, years_later, count(*) AS cases, count(*) FILTER (later.pbt >= cases.pbt) AS held,
    count(*) FILTER (later.pbt >= cases.pbt) / count(*) * 100e0 AS held_share
FROM cases CROSS JOIN (SELECT unnest([1, 2, 3])::INTEGER AS years_later)
JOIN job later ON later.ticker = cases.ticker AND later.quarter = cases.quarter AND later.year = cases.year + years_later
WHERE driver IS NOT NULL AND later.pbt IS NOT NULL
GROUP BY driver, years_later"""

FILING_DELIVERIES_SQL = """
WITH once AS (
    SELECT DISTINCT ticker, year, quarter, keycode, posted_at, posting_id FROM ledger_postings
    WHERE ticker IS NOT NULL AND keycode IS NOT NULL AND quarter BETWEEN 1 AND 4 AND posted_at IS NOT NULL
),
breaks AS (
    SELECT *, CASE WHEN posted_at - lag(posted_at) OVER own <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
    FROM once WINDOW own AS (PARTITION BY ticker ORDER BY posted_at, posting_id, keycode, year, quarter)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY ticker ORDER BY posted_at, posting_id, keycode, year, quarter ROWS UNBOUNDED PRECEDING) AS number FROM breaks),
dated AS (SELECT *, min(posted_at) OVER (PARTITION BY ticker, number) AS started_at FROM numbered)
SELECT ticker, started_at, max(posted_at) AS ended_at, count(*) AS postings, count(DISTINCT (year, quarter)) AS quarters,
    count(DISTINCT (year, quarter, keycode)) AS lines,
    count(DISTINCT (year, quarter, keycode)) FILTER (EXISTS (
        SELECT 1 FROM once e WHERE e.ticker = d.ticker AND e.year IS NOT DISTINCT FROM d.year AND e.quarter = d.quarter
            AND e.keycode = d.keycode AND e.posted_at < d.started_at)) AS restated_lines
FROM dated d GROUP BY ticker, started_at"""

STUDIES_SQL = {
    "filing_deliveries": FILING_DELIVERIES_SQL,
    "profit_growth_contributors": PROFIT_GROWTH_CONTRIBUTORS_SQL,
    "growth_durability": GROWTH_DURABILITY_SQL,
}
