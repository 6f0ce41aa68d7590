"""Change capture between two table states.

* :func:`keyed_changes` compares two keyed snapshots of chosen columns with
  one full outer join and emits a change feed (``INSERT``/``DELETE`` rows,
  an update being a delete and insert pair).
* :func:`multiset_changes` compares two keyless snapshots as multisets of
  whole rows: both sides are unioned with a +1/-1 sign and grouped on every
  column once, so no join is needed and NULLs group together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_changes(before: DataFrame, after: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Net change feed from ``before`` to ``after`` on ``tracked`` columns.

    Output columns: ``key``, ``tracked``..., ``action``, ``is_update``.
    Equal values (NULL equal to NULL) give nothing.
    """
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in tracked]).withColumn("_b", F.lit(True))
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in tracked]).withColumn("_a", F.lit(True))
    j = b.join(a, key, "full_outer")
    in_b = F.col("_b").isNotNull()
    in_a = F.col("_a").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    changed = in_b & in_a & ~same
    old = F.struct(
        *[F.col(f"_b_{c}").alias(c) for c in tracked],
        F.lit("DELETE").alias("action"),
        changed.alias("is_update"),
        (in_b & (~in_a | changed)).alias("_keep"),
    )
    new = F.struct(
        *[F.col(f"_a_{c}").alias(c) for c in tracked],
        F.lit("INSERT").alias("action"),
        changed.alias("is_update"),
        (in_a & (~in_b | changed)).alias("_keep"),
    )
    rows = j.select(key, F.inline(F.filter(F.array(old, new), lambda s: s["_keep"])))
    return rows.select(key, *tracked, "action", "is_update")


def multiset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added (``INSERT``) and removed (``DELETE``) between two keyless
    snapshots with the same columns; a row ``b`` times before and ``a`` times
    after gives ``|a - b|`` rows."""
    cols = before.columns
    signed = before.select(*cols, F.lit(-1).alias("_s")).unionByName(after.select(*cols, F.lit(1).alias("_s")))
    net = signed.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    action = F.when(F.col("_d") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE"))
    return net.select(
        *cols, action.alias("action"), F.explode(F.sequence(F.lit(1), F.abs(F.col("_d")))).alias("_n")
    ).drop("_n")
