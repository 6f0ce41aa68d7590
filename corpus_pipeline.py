"""From raw documents to packed training sequences.

Documents pass the quality rules and the quality classifier, one of each group
of near-duplicates stays, benchmark passages are cut out, and what remains is
packed into sequences.  Every stage reads what the one before it stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, graded_quality, ngram_join, packing, quality_rules
from tessera.session import materialize, read_table

#: What a document keeps beside its text; it travels as one column where an operator takes an id of any type.
_FIELDS = ("doc_id", "lang", "source", "n_chars")


def _tagged(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*_FIELDS).alias("doc_id"), "text", "source")


def _untagged(rows: DataFrame) -> DataFrame:
    """The columns of documents, with the text's new length."""
    return rows.select("doc_id.doc_id", "text", "doc_id.lang", "doc_id.source", F.length("text").cast(rows.schema["doc_id"].dataType["n_chars"].dataType).alias("n_chars"))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep the rules, without their boilerplate lines.

    Near copies count as one document when lines are counted: their common
    lines are no boilerplate, and one of each class is to stay.
    """
    docs = _tagged(docs)
    return _untagged(quality_rules.without_boilerplate(quality_rules.judge_documents(docs, alike=quality_rules.near_copies(docs))))


def select_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably good, by a model of the labelled ones."""
    ratings = graded_quality.ratings_of(read_table(spark, sf_dir, "labels"))
    model = graded_quality.learn_grades(docs, ratings, 3)
    return _untagged(graded_quality.grade_documents(_tagged(docs), model).where("selected"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and every document without an id.

    Rows may share an id, so each is stored with a key of its own first.
    """
    key = F.struct("doc_id", F.col("_row").alias("row"))
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).withColumn("_key", F.when(F.col("doc_id").isNotNull(), key)).drop("_row")
    rows = materialize(rows, spark, "keyed-documents")
    classes = ngram_join.duplicate_classes(rows.select(F.col("_key").alias("doc_id"), "text"))
    others = classes.where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("_key"))
    return rows.join(others, "_key", "left_anti").select("doc_id", "text", "lang", "source", "n_chars")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    return _untagged(decontamination.without_passages(_tagged(docs), read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", select_by_grade),
    ("n-gram join", keep_one_of_each_class),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
