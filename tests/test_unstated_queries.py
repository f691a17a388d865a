"""Queries without reference SQL, checked against brute force or against the queries they summarise."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from profitlens import queries


def test_growth_quantiles_are_group_values_at_the_right_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = queries.growth_quantiles_approx(spark, folder).collect()
    growth = (
        queries.workload(spark, folder).corporate_table.where(F.col("pbt_growth_pct").isNotNull())
        .select("year", "quarter", "comparison", "pbt_growth_pct").collect()
    )
    groups: dict[tuple, list[float]] = {}
    for r in growth:
        groups.setdefault((r["year"], r["quarter"], r["comparison"]), []).append(r["pbt_growth_pct"])
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["year"], r["quarter"], r["comparison"])])
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[name]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{name} is not a value of the group"
            assert any(abs(p - q * n) <= max(0.01 * n, 1.0) for p in positions)


def canonical(row: dict) -> str:
    return json.dumps(row, sort_keys=True)
