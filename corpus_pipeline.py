"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, tables_dir). It works on everything its predecessor kept,
and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.language import keep_identified, learn_languages
from sparkbars.llm.near_duplicates import near_duplicates
from sparkbars.llm.packing import pack_documents
from sparkbars.llm.personal_data import redact
from sparkbars.llm.quality import keep_good, learned_from
from sparkbars.llm.shared import read_documents, stored


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus names; texts in none of them go."""
    return keep_identified(docs, learn_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return keep_good(docs, learned_from(docs, labels))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, and one row of each id."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identified_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
