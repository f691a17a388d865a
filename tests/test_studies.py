"""The studies against DuckDB SQL, brute force, scores as of single instants and the single screens."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from compare import duckdb_result, mismatches

from profitlens import queries, studies
from profitlens.operators import history
from profitlens.operators.baselines import QUARTERLY_COMPARISONS
from profitlens.operators.ledger import ledger_as_of
from profitlens.operators.segments import best_cut
from profitlens.plans import corporate as corp
from profitlens.sources.tables import Tables
from profitlens.studies_sql import STUDIES_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STUDIES_SQL))
def test_matches_reference(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    problems = mismatches(getattr(studies, name)(spark, root), duckdb_result(root, STUDIES_SQL[name]))
    assert not problems, "\n".join(problems)


def test_history_gives_the_scores_of_every_instant(spark, data_root, scratch):
    root = f"{data_root}/odd"
    tables = Tables.load(spark, root)
    versions = studies.corporate_score_history(spark, root, out=f"{scratch}/history")
    columns = list(corp.SCORED_TABLE_COLUMNS)
    for instant in ("2012-06-01 00:00:00", "2018-03-02 12:00:00", "2030-01-01 00:00:00"):
        held = versions.where(f"valid_from <= timestamp'{instant}' and (valid_to is null or valid_to > timestamp'{instant}')").select(*columns)
        known = corp.scored_table(corp.corporate_scored(tables.replace(ledger_postings=ledger_as_of(tables.ledger_postings, instant))))
        assert not mismatches(held, known.toPandas())
    rows = versions.count()
    assert studies.corporate_score_history(spark, root, out=f"{scratch}/history").count() == rows  # replaced, not added to


def test_postings_that_change_nothing_start_no_version(spark, data_root, scratch):
    # Made-up postings: one quarter is posted, repeated, restated, and the quarter after it follows.
    rows = [
        (1, "AAA", 2024, 1, "PBT", 100e9, "2024-04-01"), (2, "AAA", 2024, 1, "PBT", 100e9, "2024-05-01"),
        (3, "AAA", 2024, 2, "PBT", 300e9, "2024-07-01"), (4, "AAA", 2024, 1, "PBT", 200e9, "2024-08-01"),
    ]
    spark.createDataFrame(rows, "posting_id long, ticker string, year int, quarter int, keycode string, value double, day string").selectExpr(
        "posting_id", "ticker", "year", "quarter", "keycode", "value", "timestamp(day) posted_at", "'filing' source", "'' note", "'' filing_ref"
    ).write.parquet(f"{scratch}/ledger_postings.parquet")
    for name in ("sector_map", "line_codes", "bank_quarterly", "bank_yearly"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    found = studies.corporate_score_history(spark, scratch, out=f"{scratch}/history").where("comparison = 'QoQ'").orderBy("quarter", "valid_from").collect()
    assert [(r["quarter"], r["valid_from"].month, r["valid_to"] and r["valid_to"].month, r["pbt"], r["pbt_growth_pct"]) for r in found] == [
        (1, 4, 8, 100e9, 0.0), (1, 8, None, 200e9, 0.0), (2, 7, 8, 300e9, 200.0), (2, 8, None, 300e9, 50.0),
    ]


def test_a_change_brings_only_the_quarters_its_baselines_touch(spark):
    # Made-up versions: forty quarters posted at once, then one in the middle restated.
    lines = "named_struct('pbt', double(id)) lines"
    first = spark.range(40).selectExpr("'AAA' ticker", "int(2010 + id div 4) year", "int(id % 4 + 1) quarter", "timestamp'2020-01-01' since", lines)
    restated = spark.range(1).selectExpr("'AAA' ticker", "2015 year", "1 quarter", "timestamp'2021-01-01' since", lines)
    panels = history.panels_at_changes(first.unionAll(restated), QUARTERLY_COMPARISONS)
    rows = panels.where("year(at) = 2021").orderBy("year", "quarter").collect()
    assert [(r["year"], r["quarter"]) for r in rows] == [(2014 + i // 4, i % 4 + 1) for i in range(9)]
    assert [r["changed"] for r in rows] == [i == 4 for i in range(9)]
    assert panels.where("year(at) = 2020 and new and changed").count() == 40


def _cheapest(values: np.ndarray) -> list[int]:
    n, noise = len(values), (np.diff(values) ** 2).mean() / 2
    found = []
    for cuts in range(n // 4):
        for starts in combinations(range(4, n - 3), cuts):
            edges = [0, *starts, n]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 3 * noise * math.log(n) for a, b in zip(edges, edges[1:]))
                found.append((round(cost, 6), len(edges), edges[:-1]))
    return min(found)[2]


def test_cuts_equal_a_full_search():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(8, 19))
        values = np.repeat(rng.normal(0, 8, 5), 5)[:n] + rng.normal(0, 1, n)
        assert best_cut(values) == _cheapest(values) == best_cut(values + 1000)
    assert best_cut(np.full(30, 0.1)) == best_cut(np.arange(7.0)) == best_cut(np.array([])) == [0]


def test_levels_cover_every_series_without_gaps(spark, data_root):
    levels = studies.margin_level_shifts(spark, f"{data_root}/sf0.001").toPandas().sort_values(["ticker", "segment_no"])
    margins = queries.cost_ratios(spark, f"{data_root}/sf0.001").where("gross_margin_pct is not null").toPandas()
    assert levels.groupby("ticker")["quarters"].sum().to_dict() == margins.groupby("ticker").size().to_dict()
    assert levels[levels.segment_no == 1]["shift"].isna().all() and levels[levels.segment_no > 1]["shift"].notna().all()
