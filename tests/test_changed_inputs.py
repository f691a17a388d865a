"""Results follow the input files; ranks, identities and reports hold at the edges of their ranges."""

from __future__ import annotations

import os
import random
import shutil

import pytest

from profitlens import queries as q
from profitlens.operators.ledger import ledger_quality_report
from profitlens.operators.reports import identity_checks
from profitlens.session import shared_dir


def test_a_rewritten_input_gives_new_results(spark, data_root, scratch):
    for name in os.listdir(f"{data_root}/sf0.001"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}", f"{scratch}/{name}")  # without the original's permissions
    before = q.bank_scores(spark, scratch).count(), q.corporate_scores(spark, scratch).count()
    half = spark.read.parquet(f"{data_root}/sf0.001/bank_quarterly.parquet").where("date_quarter < '2015Q1'")
    half.toPandas().to_parquet(f"{scratch}/bank_quarterly.parquet")
    some = spark.read.parquet(f"{data_root}/sf0.001/ledger_postings.parquet").where("year < 2015")
    some.toPandas().to_parquet(f"{scratch}/ledger_postings.parquet", coerce_timestamps="us")
    after = q.bank_scores(spark, scratch).count(), q.corporate_scores(spark, scratch).count()
    assert 0 < after[0] < before[0] and 0 < after[1] < before[1]


def test_sub_scores_may_miss_their_parent_by_one_tenth(spark):
    rows = [("QoQ", 100.0, 10.2, 20.1, 30.4, 5.0, 5.0), ("QoQ", 100.0, 10.2, 20.1, 30.5, 5.0, 5.0)]
    frame = spark.createDataFrame(rows, "comparison string, total_score double, a double, b double, parent double, total_impact double, pbt_growth_pct double")
    assert identity_checks(frame, "m", [(["a", "b"], "parent")], has_cap=False).first()["sub_off"] == 1


def test_an_empty_ledger_reports_no_repeats(spark, data_root):
    postings = spark.read.parquet(f"{data_root}/sf0.001/ledger_postings.parquet").limit(0)
    codes = spark.read.parquet(f"{data_root}/sf0.001/line_codes.parquet")
    assert [(r["reason"], r["postings"]) for r in ledger_quality_report(postings, codes).collect()] == [("redelivered", 0)]


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        """Stands in for a session on a cluster without the setting."""

        class sparkContext:
            master = "spark://host:7077"

            @staticmethod
            def getCheckpointDir():
                return None

        class conf:
            @staticmethod
            def get(name, default):
                return default

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Cluster)
