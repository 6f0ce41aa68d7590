import os

from tessera.session import materialize, new_table_path, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    path = shared_dir(spark)
    assert os.path.isdir(path.replace("file:", ""))
    assert spark.sparkContext.getCheckpointDir() is not None


def test_materialize_stores_a_readable_copy(spark):
    df = spark.range(10)
    stored = materialize(df, spark, "copy")
    assert sorted(r.id for r in stored.collect()) == list(range(10))
    assert new_table_path(spark, "x") != new_table_path(spark, "x")
