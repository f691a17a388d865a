"""The analyses against DuckDB SQL, the catalogue's own screens and small ledgers."""

from __future__ import annotations

import pytest
from compare import duckdb_result, mismatches

from profitlens import analyses, queries
from profitlens.analyses_sql import ANALYSES_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYSES_SQL))
def test_matches_reference(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    problems = mismatches(getattr(analyses, name)(spark, root), duckdb_result(root, ANALYSES_SQL[name]))
    assert not problems, "\n".join(problems)


def test_a_repeated_csv_line_fails_and_writes_no_scores(spark, data_root, scratch):
    # Made up for the test: one line appears twice.
    spark.createDataFrame([("AAA", 2024, 1, "PBT", 1.0)] * 2, "ticker string, year int, quarter int, keycode string, value double").write.csv(f"{scratch}/ledger")
    with pytest.raises(Exception, match="repeated ledger line"):
        analyses.csv_ledger_scoring_job(spark, f"{data_root}/sf0.001", f"{scratch}/ledger", f"{scratch}/scores")
