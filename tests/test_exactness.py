"""Inputs at the edge of what a rule allows."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions import dates
from tessera.plans import audit, documents, staff


def test_headings_may_hold_any_character(spark):
    assert spark.createDataFrame([("## a b\rc",)], "ln string").where(F.col("ln").rlike(documents.HEADING)).count() == 1


def test_one_baseline_row_for_each_employee(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    employees, updates = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("employees", "employee_updates"))
    current = staff.employee_current_snapshot(employees, updates)
    assert current.count() == current.select("employee_id").distinct().count()
    assert staff.tracked_changes(employees, updates.limit(0)).count() == 0


@pytest.mark.parametrize("users", [1, 45, 95])
def test_small_user_counts_are_near_exact(spark, users):
    reads = spark.range(300 * users).select(
        F.col("id").cast("string").alias("query_id"), F.lit(None).cast("timestamp").alias("query_start_time"), F.concat(F.lit("u"), F.col("id")).alias("user_name"),
        F.array(F.struct(F.lit("TABLE").alias("objectDomain"), (F.col("id") % 300).alias("objectId"), F.lit("t").alias("objectName"))).alias("base_objects_accessed"),
    )
    worst = audit.object_distinct_users_approx(reads).agg(F.max(F.abs(F.col("approx_users") - users))).first()[0]
    assert worst <= 1
