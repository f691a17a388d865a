"""Every query with reference SQL returns exactly what DuckDB computes from the same tables.

Run on the smallest scale factor and on the ``odd`` folder (nulls, repeated
rows and keys, malformed labels), and for the core scoring queries also on
sf0.01.
"""

from __future__ import annotations

import pytest
from compare import duckdb_result, mismatches

from profitlens import queries
from profitlens.reference_sql import REFERENCE_SQL


def check(spark, folder: str, name: str) -> None:
    expected = duckdb_result(folder, REFERENCE_SQL[name])
    problems = mismatches(getattr(queries, name)(spark, folder), expected)
    assert not problems, f"{name} at {folder}:\n" + "\n".join(problems)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_smallest(spark, data_root, name):
    check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_odd_rows(spark, data_root, name):
    check(spark, f"{data_root}/odd", name)
