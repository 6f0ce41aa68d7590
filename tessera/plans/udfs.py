"""One integer function defined twice: as a vectorised Python UDF and as a
SQL function, applied to random integers drawn per order row.

The SQL function is inlined by Catalyst into the projection (whole-stage
code generation); the Python one is an Arrow-batched ``pandas_udf``, so
values cross to Python workers in column batches rather than row by row.
NULL input gives NULL from both.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.session import read_table

SQL_FUNCTION = "CREATE OR REPLACE TEMPORARY FUNCTION triple_sql(i BIGINT) RETURNS BIGINT RETURN i * 3"


def _triple(i: pd.Series) -> pd.Series:
    """Three times each value; NULL stays NULL."""
    return (i * 3).astype("Int64")


def triple_py(col):
    """The Python function as an Arrow-batched UDF applied to ``col``."""
    return pandas_udf(_triple, "long")(col)


def register(spark: SparkSession) -> None:
    """Make both functions callable from SQL as ``triple_py`` and ``triple_sql``."""
    spark.udf.register("triple_py", pandas_udf(_triple, "long"))
    spark.sql(SQL_FUNCTION)


def random_integers(rows: DataFrame, key: str, low: int = 0, high: int = 1000, seed: int = 42) -> DataFrame:
    """One random integer from ``low`` to ``high`` (both included) per row."""
    return rows.select(key, F.uniform(F.lit(low), F.lit(high + 1), F.lit(seed)).cast("long").alias("start_int"))


def udf_triples(rows: DataFrame, key: str) -> DataFrame:
    """``start_int`` beside its triple from each function kind."""
    spark = rows.sparkSession
    register(spark)
    ints = random_integers(rows, key)
    return ints.select(
        key, "start_int", triple_py("start_int").alias("python_triple"), F.expr("triple_sql(start_int)").alias("sql_triple")
    )


def udf_triples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return udf_triples(read_table(spark, tables_dir, "orders"), "o_orderkey")


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so Python workers run them
    without having the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
