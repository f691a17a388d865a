"""Properties of reusable operators, checked against brute-force versions on generated rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from profitlens.functions import div_round_half_even, mean_of_tenths, round1
from profitlens.operators.reports import primary_driver, score_correlations, score_histogram


def generated_rows(n: int = 400, seed: int = 11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = rng.choice(["a", "b", "b", "b", "c"])  # "b" is a hot group
        value = rng.choice([None, 0.0, 1.5, -1.5, 1e6, -3e-3]) if i % 7 == 0 else round(rng.gauss(0, 50), rng.choice([0, 1, 6]))
        rows.append((f"t{i:04d}", group, value))
    return rows


def generated_with_ties(n: int = 600, seed: int = 13):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = rng.choice(["a", "b", "b", "b", "c"])  # "b" is a hot group
        roll = rng.random()
        if roll < 0.3:
            value = 100.0  # a large block of ties
        elif roll < 0.35:
            value = None
        else:
            value = round(rng.gauss(0, 50), rng.choice([0, 1, 6]))
        rows.append((f"t{i:04d}", group, value))
    return rows


def test_exact_half_even_division(spark):
    pairs = [(n, d) for n in range(-40, 41) for d in (1, 2, 3, 4, 8)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint").withColumn("q", div_round_half_even(F.col("n"), F.col("d")))
    for r in df.collect():
        assert r["q"] == round(r["n"] / r["d"])  # Python rounds half to even


def test_mean_of_tenths_is_exact_on_ties(spark):
    df = spark.createDataFrame([(-16.3,), (-16.2,), (-16.3,), (-16.2,), (None,)], "x double")
    row = df.agg(mean_of_tenths("x").alias("m"), round1(F.avg("x")).alias("plain")).collect()[0]
    assert row["m"] == -16.2  # exact mean -16.25 rounds half to even
    assert spark.createDataFrame([(None,)], "x double").agg(mean_of_tenths("x")).collect()[0][0] is None


def test_primary_driver_ties_and_nulls(spark):
    rows = [
        ("A", 10.0, 5.0, -10.0, None, 1.0),  # tie on |10|: first listed wins
        ("B", None, -7.0, 3.0, 2.0, 1.0),  # negative winner
        ("C", None, None, None, None, 1.0),  # no impacts: left out
        ("D", 9.0, 1.0, 1.0, 1.0, 0.0),  # not growing: left out
    ]
    ddl = "ticker string, gross_margin_impact double, sga_impact double, interest_impact double, non_recurring_impact double, pbt_growth_pct double"
    got = {r["ticker"]: (r["driver"], r["impact"]) for r in primary_driver(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {"A": ("gross_margin", 10.0), "B": ("sga", -7.0)}


def test_correlations_against_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    x = rng.normal(size=30)
    y = 2 * x + rng.normal(size=30)
    z = np.full(30, 4.0)  # constant: correlation undefined
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(x, y, z)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["a"], r["b"]): r["r"] for r in score_correlations(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == pytest.approx(np.corrcoef(x, y)[0, 1]) and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == pytest.approx(1.0) and got[("a", "c")] is None


def test_score_histogram_bins(spark):
    values = [(-12.0,), (-5.0,), (0.0,), (3.0,), (40.0,), (40.0,), (None,)]
    df = spark.createDataFrame(values, "s double")
    bins = [(r["bin"], r["lower"], r["upper"], r["banks"]) for r in score_histogram(df, "s").orderBy("bin").collect()]
    assert [b[1] for b in bins] == [-12.0, -10.0, -5.0, 0.0, 5.0, 10.0, 20.0, 30.0]
    assert bins[-1][2] == 40.0 and sum(b[3] for b in bins) == 6 and bins[-1][3] == 2
    one = score_histogram(spark.createDataFrame([(7.0,), (7.0,)], "s double"), "s").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["banks"]) for r in one] == [(1, 7.0, 7.0, 2)]
    assert score_histogram(spark.createDataFrame([(None,)], "s double"), "s").count() == 0
