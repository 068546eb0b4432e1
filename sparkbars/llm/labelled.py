"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value at most, the same ones in every run.

    Rows are kept by a hash of ``doc_id``, so the choice does not depend on how they are stored.
    Rare labels are kept whole. Labels are classes, so there are few different values.
    """
    shares = labelled.groupBy(label).agg((F.lit(float(per_label)) / F.count(F.lit(1))).alias("share"))
    even = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return labelled.join(F.broadcast(shares), label).where(even < F.col("share")).drop("share")


def with_labels(documents: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and the non-null ``label`` of a bounded sample of the documents that have one.

    The sample is drawn from the labels alone and holds ``per_label`` ids of each value, about, so it is sent
    to the documents and no text moves.
    """
    sample = bounded_sample(labels.select("doc_id", label).where(F.col(label).isNotNull()), label, per_label)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")


def label_counts(labels: DataFrame, label: str) -> dict[int, int]:
    """How many documents have each class, 1 for values above 0 and 0 for others."""
    classes = labels.where(F.col(label).isNotNull()).groupBy((F.col(label) > 0).cast("int").alias("class")).count()
    return {row["class"]: row["count"] for row in classes.collect()}
