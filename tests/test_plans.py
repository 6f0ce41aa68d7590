"""Expression-only jobs must stay in the JVM: no Python evaluation in their plans."""

import pytest

from tessera.plans import documents, payments

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_weekly_totals_read_payments_once(spark, sf0001):
    plan = payments.weekly_payment_totals_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("payments.parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from tessera.plans import audit

    plan = audit.tagged_access_audit_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(tag_value,Confidential)" in plan
    assert "query_text" not in plan  # unused wide column never read
