from pyspark.sql import functions as F

from tessera.plans import udfs as U


def test_both_kinds_agree_and_range_holds(spark, sf001):
    df = U.udf_triples_job(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    assert df.count() == orders.count()
    bad = df.where((F.col("python_triple") != F.col("start_int") * 3) | (F.col("sql_triple") != F.col("start_int") * 3))
    assert bad.count() == 0
    r = df.agg(F.min("start_int"), F.max("start_int")).first()
    assert 0 <= r[0] and r[1] <= 1000


def test_null_gives_null(spark):
    U.register(spark)
    df = spark.createDataFrame([(None,), (2,)], "i long")
    got = df.select(U.triple_py("i").alias("p"), F.expr("triple_sql(i)").alias("s")).collect()
    assert [(r.p, r.s) for r in got] == [(None, None), (6, 6)]


def test_sql_function_stays_in_the_jvm(spark):
    U.register(spark)
    plan = spark.range(5).selectExpr("triple_sql(id) AS t")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
