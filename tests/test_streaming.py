"""The streaming upsert and incremental rescoring end where the batch jobs do.

The postings table is cut into files in shuffled order, with some postings
delivered twice in different files. The stream first sees part of the files,
stops, and restarts with the same checkpoint after the rest arrive.
"""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
from compare import duckdb_result, mismatches

from profitlens import queries as q
from profitlens import studies
from profitlens.operators.ledger import LINE_KEY, current_ledger
from profitlens.plans import corporate as corp
from profitlens.sources.tables import Tables
from profitlens.streaming.deliveries import run_filing_deliveries
from profitlens.streaming.ledger_upsert import CURRENT_LEDGER_COLUMNS, BatchVersionedTable, run_ledger_upsert
from profitlens.streaming.rescore import RescoreStore, run_incremental_rescore
from profitlens.studies_sql import FILING_DELIVERIES_SQL


def split_postings(source: str, folder: str, parts: int = 6) -> list[str]:
    """Write the postings as ``parts`` files in a shuffled order, re-delivering some rows."""
    table = pq.read_table(source).to_pandas()
    shuffled = table.sample(frac=1.0, random_state=7).reset_index(drop=True)
    chunks = [shuffled.iloc[i::parts] for i in range(parts)]
    redelivered = shuffled.sample(n=min(50, len(shuffled)), random_state=3)
    chunks[-1] = pd.concat([chunks[-1], redelivered], ignore_index=True)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"postings-{i:02d}.parquet")
        chunk.to_parquet(path, index=False, coerce_timestamps="us")
        paths.append(path)
    return paths


def stage(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def foldered_tables(data_root: str, scratch: str) -> str:
    """A copy of the smallest input whose postings table is a folder of files, as Spark writes tables."""
    small, copy = f"{data_root}/sf0.001", os.path.join(scratch, "foldered")
    split_postings(f"{small}/ledger_postings.parquet", f"{copy}/ledger_postings.parquet", parts=3)
    for name in ("line_codes", "sector_map"):
        shutil.copy(f"{small}/{name}.parquet", copy)
    return copy


def test_upsert_survives_restart_and_late_files(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    files = split_postings(f"{small}/ledger_postings.parquet", os.path.join(scratch, "all"))
    source = os.path.join(scratch, "source")
    stage(files[:3], source)
    tables = Tables.load(spark, small)
    args = (f"{scratch}/table", f"{scratch}/ck", f"{scratch}/quarantine", tables.line_codes)
    run_ledger_upsert(spark, source, *args, max_files_per_trigger=1)
    stage(files[3:], source)
    final = run_ledger_upsert(spark, source, *args, max_files_per_trigger=2)
    expected = current_ledger(tables.ledger_postings).toPandas()
    assert not mismatches(final, expected)
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.count() == quarantined.select("posting_id").distinct().count()


def test_incremental_rescore_matches_full_scoring(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    files = split_postings(f"{small}/ledger_postings.parquet", os.path.join(scratch, "all"), parts=4)
    source = os.path.join(scratch, "source")
    stage(files[:2], source)
    tables = Tables.load(spark, small)
    run_incremental_rescore(spark, source, tables, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    stage(files[2:], source)
    final = run_incremental_rescore(spark, source, tables, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    expected = corp.scored_table(corp.corporate_scored(tables)).toPandas()
    assert not mismatches(final, expected)


def test_compacted_table_keeps_taking_batches(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    files = split_postings(f"{small}/ledger_postings.parquet", os.path.join(scratch, "all"), parts=4)
    source = os.path.join(scratch, "source")
    stage(files[:2], source)
    tables = Tables.load(spark, small)
    run_ledger_upsert(spark, source, f"{scratch}/t1", f"{scratch}/ck", f"{scratch}/q", tables.line_codes, max_files_per_trigger=1)
    compacted = BatchVersionedTable(spark, f"{scratch}/t1", CURRENT_LEDGER_COLUMNS, LINE_KEY).compact(f"{scratch}/t2")
    assert [p for p in os.listdir(f"{scratch}/t2") if p.startswith("batch_id=")] == [f"batch_id={compacted.latest_batch()}"]
    stage(files[2:], source)
    final = run_ledger_upsert(spark, source, f"{scratch}/t2", f"{scratch}/ck", f"{scratch}/q", tables.line_codes, max_files_per_trigger=1)
    assert not mismatches(final, current_ledger(tables.ledger_postings).toPandas())


def test_compacted_rescore_store_keeps_taking_batches(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    files = split_postings(f"{small}/ledger_postings.parquet", os.path.join(scratch, "all"), parts=3)
    source = os.path.join(scratch, "source")
    stage(files[:2], source)
    tables = Tables.load(spark, small)
    before = run_incremental_rescore(spark, source, tables, f"{scratch}/s1", f"{scratch}/ck", max_files_per_trigger=1)
    compacted = RescoreStore(spark, f"{scratch}/s1").compact(f"{scratch}/s2")
    assert not mismatches(compacted.scored_table(), before.toPandas())
    stage(files[2:], source)
    final = run_incremental_rescore(spark, source, tables, f"{scratch}/s2", f"{scratch}/ck", max_files_per_trigger=1)
    assert not mismatches(final, corp.scored_table(corp.corporate_scored(tables)).toPandas())


def test_a_bucket_is_written_by_several_tasks(spark, scratch):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as inside a stream; it would join such small tasks
    try:
        table = BatchVersionedTable(spark, f"{scratch}/t", {"ticker": "string", "value": "bigint"}, ["ticker"], bucket_by="ticker", buckets=1)
        table.write_batch(spark.range(500).selectExpr("concat('T', id) AS ticker", "id AS value"), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len([f for f in os.listdir(f"{scratch}/t/batch_id=0/bucket=0") if f.startswith("part-")]) > 1
    assert table.read().count() == 500


def test_deliveries_survive_a_restart_and_late_postings(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    files = split_postings(f"{small}/ledger_postings.parquet", os.path.join(scratch, "all"), parts=4)
    source = os.path.join(scratch, "source")
    stage(files[:2], source)
    run_filing_deliveries(spark, source, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    stage(files[2:], source)
    final = run_filing_deliveries(spark, source, f"{scratch}/store", f"{scratch}/ck", max_files_per_trigger=1)
    assert not mismatches(final, duckdb_result(small, FILING_DELIVERIES_SQL))


def test_a_late_posting_joins_two_deliveries(spark, scratch):
    # Postings made up for the test: two deliveries 100 minutes apart, then a late one halfway and an early one of a known line.
    def post(name: str, *rows: tuple[int, str, str]) -> None:
        table = pd.DataFrame(rows, columns=["posting_id", "keycode", "posted_at"]).assign(
            ticker="AAA", year=2024, quarter=1, value=None, source="filing", note="", filing_ref="", posted_at=lambda t: pd.to_datetime(t["posted_at"])
        )
        table.astype({"value": "float64"}).to_parquet(f"{source}/{name}.parquet", index=False, coerce_timestamps="us")

    def deliveries() -> list[tuple]:
        found = run_filing_deliveries(spark, source, f"{scratch}/store", f"{scratch}/ck").orderBy("started_at")
        return [tuple(row) for row in found.select("postings", "quarters", "lines", "restated_lines").collect()]

    source = os.path.join(scratch, "source")
    os.makedirs(source)
    post("first", (1, "Revenue", "2024-05-01 10:00"), (2, "Revenue", "2024-05-01 11:40"), (2, "Revenue", "2024-05-01 11:40"))
    assert deliveries() == [(1, 1, 1, 0), (1, 1, 1, 1)]
    post("late", (3, "COGS", "2024-05-01 10:50"))
    assert deliveries() == [(3, 1, 2, 0)]
    post("earlier", (4, "COGS", "2024-04-01 10:00"))
    assert deliveries() == [(1, 1, 1, 0), (3, 1, 2, 1)]


def test_upsert_reads_a_table_of_several_files(spark, data_root, scratch):
    final = q.ledger_stream_upsert(spark, foldered_tables(data_root, scratch), max_files_per_trigger=2)
    assert not mismatches(final, q.current_ledger(spark, f"{data_root}/sf0.001").toPandas())


def test_rescore_reads_a_table_of_several_files(spark, data_root, scratch):
    final = q.corporate_incremental_rescore(spark, foldered_tables(data_root, scratch), max_files_per_trigger=2)
    assert not mismatches(final, q.corporate_scoring_job(spark, f"{data_root}/sf0.001").select(*q.CORPORATE_ROW_KEY, "total_score").toPandas())


def test_deliveries_read_a_table_of_several_files(spark, data_root, scratch):
    final = studies.filing_deliveries(spark, foldered_tables(data_root, scratch), max_files_per_trigger=2)
    assert not mismatches(final, duckdb_result(f"{data_root}/sf0.001", FILING_DELIVERIES_SQL))
