"""Prepares a document table for language-model training, from raw documents to packed sequences.

Every stage takes the documents that the one before it left, and all but the last return
documents again: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import find_benchmark_items
from ordermart.llm.line_dedup import remove_repeated_lines
from ordermart.llm.near_duplicates import near_duplicate_groups
from ordermart.llm.packing import pack_documents, word_tokenizer
from ordermart.llm.quality_rules import apply_quality_rules
from ordermart.llm.rows import with_row_keys
from ordermart.session import new_workspace
from ordermart.sources.tables import read_table


def _by_row(rows: DataFrame) -> DataFrame:
    """The documents of ``rows`` with row_key in place of doc_id, so that verdicts hold for single rows."""
    return rows.select(F.col("row_key").alias("doc_id"), "row.text", "row.lang", "row.source")


def _only(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents of ``rows`` whose row_key is a doc_id of ``keys`` (or, with left_anti, is not)."""
    return rows.join(keys.select(F.col("doc_id").alias("row_key")), "row_key", how).select("row.*")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = with_row_keys(docs, stored=True)
    return _only(rows, apply_quality_rules(_by_row(rows)).filter("kept"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those that held nothing else go."""
    cut = remove_repeated_lines(docs, stored=True).filter("n_lines_removed = 0 or text <> ''")
    return cut.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest doc_id of each group of near duplicates (similarity 0.8 or
    more), and all documents without a group.  Copies that repeat a doc_id or have none count too."""
    rows = with_row_keys(docs, stored=True)
    groups = near_duplicate_groups(_by_row(rows), threshold=0.8).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    return _only(rows, groups.join(rows.select("row_key", "row.doc_id"), "row_key").groupBy("component_id").agg(
        first["row_key"].alias("doc_id")))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_row_keys(docs, stored=True)
    return _only(rows, find_benchmark_items(_by_row(rows), read_table(spark, folder, "benchmark")), "left_anti")


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in the training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages, each written to the shared scratch
    folder and read again, so that a failure costs one stage at most."""
    docs, scratch = read_table(spark, folder, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return docs
