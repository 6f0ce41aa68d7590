"""Number all rows of a DataFrame 1, 2, 3 ... in a total order, at scale.

``row_number().over(Window.orderBy(...))`` moves every row into a single
partition.  Here the rows are range-partitioned and sorted by the order
columns (a distributed sort), each row gets its partition id and position
from ``monotonically_increasing_id``, the sorted rows are checkpointed to the
shared folder so both passes see the same partitioning, and each
partition's starting offset comes from a table with one row per partition,
which is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str = "row_num") -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic.
    """
    spark = df.sparkSession
    from tessera.session import shared_dir

    shared_dir(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(name, F.col("_off") + local + 1)
        .drop("_mid", "_pid", "_off")
    )
