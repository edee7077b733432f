"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what goes on to the
next: documents with good lines, then documents that the quality model
accepts, one document of each group of near duplicates, those documents with
their credentials blanked out, and at last their places in training sequences.
`run` writes the result of every stage to shared storage and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import additive_model, credentials, jaccard_join, jobs, line_labels, packing
from tillroll.llm.storage import materialise


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the line labeller learns from the labelled source documents."""
    model = line_labels.train_line_model(jobs.table(spark, tables_dir, "documents"), jobs.table(spark, tables_dir, "labels"))
    return line_labels.apply_quality_rules(docs, model, docs.columns).where("result.kept").select("row.*")


def keep_by_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model scores 0.3 or more."""
    labels = jobs.table(spark, tables_dir, "labels")
    return additive_model.keep_good(docs, jobs.table(spark, tables_dir, "documents"), labels)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by near duplicates, the one with the smallest id."""
    return jaccard_join.keep_first(docs)


def blank_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with "[kind]" in place of each credential found."""
    clean = credentials.redact_credentials(docs, docs.columns).withColumn("text", F.when(F.col("row.text").isNotNull(), F.col("result.text")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near duplicates", keep_one_of_each_group),
    ("secret scans", blank_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
