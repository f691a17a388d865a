"""Every stage of the corpus pipeline on odd rows: nulls, no rows and columns named like its own. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from profitlens.llm.tables import possible_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _key string, _hash string, key string, row string, copies string, spans string, place int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with labels for the quality stage."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 4 != 1), 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark):
    prose = lambda i: " ".join(f"river{i} stone{i * k} and window{k} of the garden{k}." for k in range(30))
    noise = "\n".join("$$$ ### | | |" for _ in range(80))
    rows = [(i, noise if i % 4 == 1 else prose(i), "en", "a", 5, *"abcdefg", 1) for i in range(20)]
    rows += [(30, None, None, None, None, *[None] * 8), (31, "", "en", None, 0, *[None] * 8), (None, prose(99), None, "b", None, *[None] * 8), (None, None, None, None, None, *[None] * 8), rows[2]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_odd_rows(spark, documents, folder, name, stage):
    found = stage(spark, documents, folder)
    assert stage(spark, documents.limit(0), folder).count() == 0
    if name == "packing":
        assert {r["doc_id"] for r in found.select("doc_id").collect()} == {r["doc_id"] for r in documents.select("doc_id").collect()}
    else:
        assert found.schema.simpleString() == documents.schema.simpleString()
        assert 0 < found.count() and found.select("_key").distinct().count() <= 2


def test_different_texts_under_one_id_are_judged_one_by_one(spark):
    words = [" ".join(f"{start}{i}" for i in range(50)) for start in ("a", "b")]
    rows = spark.createDataFrame([(1, words[0]), (5, words[0]), (5, words[1]), (5, words[1])], "doc_id long, text string")
    left = corpus_pipeline.near_duplicates(spark, rows, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, words[0]), (5, words[1])]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_documents_without_changes_stay_in_place(spark, name, stage):
    """However many decisions there are, only the documents that they may change are shuffled."""
    words = "concat_ws(' ', transform(sequence(1, 30), k -> concat('w', if(id % 50 = 1, id - 1, id), 'x', k)))"
    text = f"if(id % 40 = 3, concat({words}, ' write to ann', id, '@example.org'), {words})"
    documents = spark.range(0, 800, 1, 4).selectExpr("id doc_id", f"{text} text", "if(id % 3 = 0, 'a', 'b') source")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stage(spark, documents, "").select("doc_id", "text", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    stayed = [r for r in found if r["part"] == r["doc_id"] // 200]
    assert len(stayed) > 0.9 * len(found)
    if name == "near duplicates":
        assert {r["doc_id"] for r in found} == {i for i in range(800) if i % 50 != 1}
    if name == "personal data":
        assert len(found) == 800 and all(("[email]" in r["text"]) == (r["doc_id"] % 40 == 3) for r in found)


def test_possible_groups_hold_the_own_group_of_every_key(spark):
    keyed = spark.range(20_000).selectExpr("id key", "cast(id % 4 as int) group")
    found = possible_groups(spark.range(40_000).selectExpr("id key"), keyed, 4).collect()
    assert len(found) == 40_000 and all(r["key"] % 4 in r["groups"] for r in found if r["key"] < 20_000)
    assert sum(len(r["groups"]) == (r["key"] < 20_000) for r in found) > 0.8 * len(found)
    none = possible_groups(spark.range(5).selectExpr("id key"), keyed.limit(0), 4).collect()
    assert [r["groups"] for r in none] == [[]] * 5
