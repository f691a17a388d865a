"""From raw documents to packed training windows: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, documents, folder) and returns a DataFrame. ``run``
writes what a stage returns to the shared folder and gives it to the next one.
All stages but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitlens.llm.line_quality import content_documents, train_line_field
from profitlens.llm.mixing import mixed_documents
from profitlens.llm.near_duplicates import without_near_duplicates
from profitlens.llm.packing import pack_documents
from profitlens.llm.personal_data import redact_documents
from profitlens.llm.tables import read_table, saved


def quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    field = train_line_field(documents, read_table(spark, folder, "labels", "doc_id", "quality"))
    return content_documents(documents, field)


def near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies, which share 80 % of their five-word shingles or more."""
    return without_near_duplicates(documents, percent=80)


def personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_documents(documents)


def source_mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop and repeat documents so that sources reach their target weights."""
    return mixed_documents(documents)


def packing(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and lay them into training windows."""
    return pack_documents(documents)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all training windows made from the folder's documents."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        documents = saved(stage(spark, documents, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, folder)
