"""Round trips through the CSV layouts and sinks, and the shape of the main physical plans."""

from __future__ import annotations

import csv
import os
import re

import pytest
from compare import mismatches
from pyspark.sql import functions as F

from profitlens import queries
from profitlens.plans import bank as bank_plan
from profitlens.plans import corporate as corp
from profitlens.operators.panel import corporate_panel
from profitlens.sources.csv import read_bank_csv, read_ledger_csv, read_sector_map_csv, write_bank_csv
from profitlens.sources.sinks import write_single_csv, write_sorted_table
from profitlens.sources.tables import Tables


def test_bank_csv_round_trip(spark, data_root, scratch):
    tables = Tables.load(spark, f"{data_root}/sf0.001")
    write_bank_csv(tables.bank_quarterly, f"{scratch}/bank_q")
    back = read_bank_csv(spark, f"{scratch}/bank_q")
    assert not mismatches(back, tables.bank_quarterly.toPandas())
    write_bank_csv(tables.bank_yearly, f"{scratch}/bank_y", yearly=True)
    assert not mismatches(read_bank_csv(spark, f"{scratch}/bank_y", yearly=True), tables.bank_yearly.toPandas())


def test_ledger_csv_rejects_a_repeated_line(spark, scratch):
    # A made-up ledger export; the appended line deliberately repeats a key.
    path = os.path.join(scratch, "ledger.csv")
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([["AAA", 2024, 1, "PBT", 5.0], ["AAA", 2024, 1, "COGS", -2.0]])
    assert read_ledger_csv(spark, path).count() == 2
    with open(path, "a", newline="") as f:
        csv.writer(f).writerow(["AAA", 2024, 1, "PBT", 6.0])
    with pytest.raises(ValueError, match="repeated ledger line: AAA/2024/1/PBT"):
        read_ledger_csv(spark, path)


@pytest.mark.parametrize("line", [("AAA", 2024, 9, "PBT"), (None, 2024, 1, "PBT"), ("AAA", 2024, 1, None)])
def test_ledger_csv_rejects_repeated_lines_that_scoring_would_skip(spark, scratch, line):
    # Made-up lines: a quarter that does not exist, a missing ticker and a missing line code, each posted twice.
    rows = [(*line, 1.0), (*line, 2.0), ("BBB", 2024, 1, "PBT", 3.0)]
    spark.createDataFrame(rows, "ticker string, year int, quarter int, keycode string, value double").write.csv(f"{scratch}/ledger")
    with pytest.raises(ValueError, match="repeated ledger line"):
        read_ledger_csv(spark, f"{scratch}/ledger")


def test_single_csv_export_replaces_the_file(spark, scratch):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "rank int, ticker string")
    path = write_single_csv(df, scratch, "table_2024Q3.csv", ["rank"])
    write_single_csv(df, scratch, "table_2024Q3.csv", ["rank"])
    files = [n for n in os.listdir(scratch) if not n.startswith(".")]
    assert files == ["table_2024Q3.csv"]
    with open(path.removeprefix("file:")) as f:
        lines = f.read().splitlines()
    assert lines == ["rank,ticker", "1,a", "2,b", "3,c"]


def test_scoring_job_rerun_replaces_output(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = queries.corporate_scoring_job(spark, folder, out=f"{scratch}/scores").count()
    second = queries.corporate_scoring_job(spark, folder, out=f"{scratch}/scores").count()
    assert first == second > 0
    periods = [p for p in os.listdir(f"{scratch}/scores") if p.startswith("period=")]
    assert len(periods) > 1


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_shape(spark, data_root):
    tables = Tables.load(spark, f"{data_root}/sf0.001")
    plan = physical_plan(corp.scored_table(corp.corporate_scored(tables)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One sort and one window per ticker serve every comparison.
    assert plan.count("Window [") == 1
    # Postings are resolved per (line, instant) then per line, both combined map-side; resolved lines are
    # shuffled once by ticker; the sector map is de-duplicated by ticker. Nothing else shuffles.
    assert plan.count("Exchange hashpartitioning") <= 4
    bank = physical_plan(bank_plan.bank_quarterly_table(bank_plan.bank_quarterly_scored(tables)))
    # Copies are dropped (one shuffle), then everything runs on one shuffle by ticker.
    assert bank.count("Exchange") == 2 and "PythonUDF" not in bank


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    tables = Tables.load(spark, f"{data_root}/sf0.001")
    plan = physical_plan(corp.corporate_scored(tables).select("ticker", "total_score"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_postings" in line][0]
    assert "note" not in scan and "filing_ref" not in scan and "source" not in scan
    assert "PushedFilters: [IsNotNull(quarter)" in scan or "GreaterThanOrEqual(quarter,1)" in scan


def test_quarantine_and_rejected_labels_are_written(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    rows = queries.ledger_quarantine(spark, folder, out=f"{scratch}/quarantine")
    written = spark.read.parquet(f"{scratch}/quarantine")
    assert rows.count() == written.count() > 0
    assert written.where(F.col("reason").isNull()).count() == 0
    queries.bank_quarterly_panel(spark, folder, rejected=f"{scratch}/rejected").count()
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert rejected and all(re.fullmatch(r"[0-9]{4}Q[1-4]", r["date_quarter"]) is None for r in rejected)


def test_rewrite_replaces_every_period_even_with_dynamic_overwrite(spark, scratch):
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        first = spark.createDataFrame([("A", "2024Q1"), ("B", "2024Q2")], "ticker string, period string")
        write_sorted_table(first, scratch, "period", ["ticker"])
        second = spark.createDataFrame([("A", "2024Q1")], "ticker string, period string")
        write_sorted_table(second, scratch, "period", ["ticker"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert sorted(p for p in os.listdir(scratch) if p.startswith("period=")) == ["period=2024Q1"]


def test_csv_ledger_and_sector_map_feed_the_panel(spark, scratch):
    ledger = os.path.join(scratch, "ledger.csv")
    with open(ledger, "w", newline="") as f:
        csv.writer(f).writerows(
            [
                ["AAA", 2024, 1, "Net_Revenue", 100.0],
                ["AAA", 2024, 1, "COGS", -60.0],
                ["AAA", 2024, 1, "Interest_Expense", -3.0],
                ["AAA", 2024, 1, "Interest_expense", -5.0],
                ["BNK", 2024, 1, "Net_Revenue", 50.0],
                ["NEW", 2024, 1, "PBT", 7.0],
            ]
        )
    sectors = os.path.join(scratch, "sectors.csv")
    with open(sectors, "w", newline="") as f:
        csv.writer(f).writerows([["Ticker", "Sector"], ["AAA", "Retail"], ["BNK", "Bank"]])
    line_codes = spark.createDataFrame(
        [("Net_Revenue", "net_revenue"), ("COGS", "cogs"), ("PBT", "pbt"), ("Interest_Expense", "ie"), ("Interest_expense", "ie")],
        "keycode string, line string",
    )
    lines = read_ledger_csv(spark, ledger)
    panel = {r["ticker"]: r for r in corporate_panel(lines, line_codes, read_sector_map_csv(spark, sectors)).collect()}
    assert set(panel) == {"AAA", "NEW"}  # the bank is excluded, the unmapped ticker kept
    assert panel["AAA"]["net_revenue"] == 100.0 and panel["AAA"]["ie"] == -3.0 and panel["AAA"]["sector"] == "Retail"
    assert panel["NEW"]["sector"] is None and panel["NEW"]["pbt"] == 7.0


def test_a_large_period_is_written_by_more_tasks(spark, scratch):
    frame = spark.range(200_000).selectExpr("cast(id as string) ticker", "'2024Q1' period", "rand(1) value")
    sizes = {}
    for size in ("64m", "256k"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
        try:
            write_sorted_table(frame, f"{scratch}/{size}", "period", ["ticker"])
        finally:
            spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        sizes[size] = len([n for n in os.listdir(f"{scratch}/{size}/period=2024Q1") if n.startswith("part-")])
        assert spark.read.parquet(f"{scratch}/{size}").count() == 200_000
    assert sizes["64m"] == 1 < sizes["256k"]


def test_the_scoring_projection_is_small_enough_for_the_jvm_to_compile(spark, data_root):
    tables = Tables.load(spark, f"{data_root}/sf0.001")
    debug = getattr(getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package$"), "MODULE$")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = corp.scored_table(corp.corporate_scored(tables), corp.STORED_TABLE_COLUMNS)._jdf.queryExecution().executedPlan()
        stages = debug.codegenStringSeq(plan)
        assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
