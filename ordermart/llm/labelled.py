"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, chosen by a hash of doc_id.

    Labels of NULL and documents without a text are left out, and one row stays of those that share a
    doc_id.  Only the chosen ids and labels are broadcast, so no other documents are shuffled.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    chosen = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    found = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("row")).select("doc_id", "row.*")
