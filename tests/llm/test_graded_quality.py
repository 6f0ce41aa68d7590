import numpy as np
from pyspark.sql import functions as F

from tessera.llm import graded_quality as G
from tests.llm.conftest import ODD_DOCUMENTS


def test_held_out_documents_are_told_apart(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/../sf0.1/documents.parquet")
    ratings = G.ratings_of(spark.read.parquet(f"{sf001}/../sf0.1/labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    model = G.learn_grades(documents, ratings.where(~held_out), 3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = G.grade_documents(documents, model).join(ratings.where(held_out), "doc_id")
    rows = {r.grade: r for r in graded.groupBy("grade").agg(F.avg(F.col("selected").cast("int")).alias("kept"), F.avg("expected_grade").alias("grade_mean")).collect()}
    assert rows[2].kept > 0.97 and rows[1].kept < 0.3 and rows[0].kept < 0.15
    assert rows[0].grade_mean < rows[1].grade_mean < rows[2].grade_mean


def test_odd_documents_and_ratings(spark, odd_documents):
    ratings = spark.createDataFrame([(1, 2), (2, 0), (3, 1), (None, 1), (5, None), (6, 9), (99, 1), (10, 2)], "doc_id long, grade int")
    for model in (G.learn_grades(odd_documents, ratings, 3), G.learn_grades(odd_documents, ratings.limit(0), 3)):
        rows = G.grade_documents(odd_documents, model).collect()
        assert len(rows) == len(ODD_DOCUMENTS) and all(0 <= r.expected_grade <= 2 for r in rows)
    assert all(r.selected for r in rows)  # nothing is rejected without ratings
    assert G.grade_documents(odd_documents.limit(0), model).count() == 0
