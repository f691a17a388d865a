"""The corpus operators applied to whole tables, each with its production settings and its result as a flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.byte_pair_counts import count_tokens
from profitlens.llm.license_scan import scan_licenses, train_license_model
from profitlens.llm.line_quality import judge_quality, train_line_field
from profitlens.llm.mixing import mix_sources
from profitlens.llm.near_duplicates import near_duplicates
from profitlens.llm.packing import pack_documents
from profitlens.llm.personal_data import find_personal_data
from profitlens.llm.sharding import assign_shards
from profitlens.llm.tables import read_table
from profitlens.llm.toxicity import grade_toxicity, train_toxicity
from profitlens.llm.vector_tree import nearest_neighbours
from profitlens.llm.word_vectors import score_quality, train_quality_network


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4,096 tokens."""
    return count_tokens(read_table(spark, folder, "documents", "doc_id", "text"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training windows of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents", "doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of equal row counts, equal texts together."""
    return assign_shards(read_table(spark, folder, "documents", "doc_id", "text"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, against its source's target."""
    return mix_sources(read_table(spark, folder, "documents", "doc_id", "text", "source")).drop("copies", "text_crc32")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near copies (85 % of five-word shingles shared) and whether it stays."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word and line counts and whether its content share keeps it."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    field = train_line_field(documents, read_table(spark, folder, "labels", "doc_id", "quality"))
    return judge_quality(documents, field).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity and grade of toxicity."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return grade_toxicity(documents, train_toxicity(documents, read_table(spark, folder, "labels", "doc_id", "toxic")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, well-formed or given away by its surroundings."""
    return find_personal_data(read_table(spark, folder, "documents", "doc_id", "text")).drop("text_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, folder, "embeddings", "vec_id", "embedding"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of every document that states a licence, with its family."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return scan_licenses(documents, train_license_model(documents))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of good quality; a fifth of the documents, by a hash of their ids, lends no labels."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = train_quality_network(documents, read_table(spark, folder, "labels", "doc_id", "quality").where(~held_out))
    return score_quality(documents, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")
