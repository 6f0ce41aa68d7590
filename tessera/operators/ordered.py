"""Per-key ordered scans (previous row, next row, running minimum) that stay
parallel when one key holds a large share of the rows.

``Window.partitionBy(key)`` hands every row of a key to one task.  Here the
rows are range-sorted by ``(key, order...)`` instead, so a hot key spreads
over many partitions; each row learns its partition id and position from
``monotonically_increasing_id`` (the sorted rows are checkpointed so the
ids stay fixed).  Windows then run per ``(partition, key)``, groups no
larger than a partition, and the value that crosses a partition boundary
comes from a table with one row per partition, which is broadcast.

That path costs a range sort and a checkpoint, so it is taken only when it
is needed: one partial aggregation first finds the largest key group, and
while no key holds more than ``hot_rows`` rows a plain per-key window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33
HOT_ROWS = 1_000_000


def has_hot_key(df: DataFrame, key: str, hot_rows: int | None = None) -> bool:
    """Whether some key holds more than ``hot_rows`` rows (default
    :data:`HOT_ROWS`), found with one aggregate."""
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    biggest = df.groupBy(key).count().agg(F.max("count")).first()[0]
    return biggest is not None and biggest > hot_rows


def _tagged(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    from tessera.session import shared_dir

    shared_dir(df.sparkSession)
    s = df.orderBy(F.col(key).asc_nulls_first(), *order).withColumn("_mid", F.monotonically_increasing_id())
    s = s.checkpoint(eager=True)
    return s.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )


def _neighbour_partition(edge: DataFrame, step: int) -> DataFrame:
    """For each partition id, the edge row of the partition before (step 1)
    or after (step -1) it, skipping empty partitions."""
    w = Window.orderBy("_pid")
    other = F.lag("_edge").over(w) if step == 1 else F.lead("_edge").over(w)
    return edge.select("_pid", other.alias("_other"))


def _shifted(df: DataFrame, key: str, order: list[Column], cols: list[str], prefix: str, step: int) -> DataFrame:
    t = _tagged(df, key, order)
    w = Window.partitionBy("_pid", key).orderBy("_pos" if step == 1 else F.col("_pos").desc())
    inner = t.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols],
    )
    pick = F.max_by if step == 1 else F.min_by
    edge = t.groupBy("_pid").agg(pick(F.struct(F.col(key).alias("k"), *[F.col(c) for c in cols]), "_pos").alias("_edge"))
    across = _neighbour_partition(edge, step)
    j = inner.join(F.broadcast(across), "_pid", "left")
    crosses = (F.col("_rn") == 1) & F.col("_other").isNotNull() & (F.col("_other.k") == F.col(key))
    out = j.select(
        "*",
        *[
            F.when(F.col("_rn") > 1, F.col(f"_in_{c}")).when(crosses, F.col(f"_other.{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
        F.when(F.col("_rn") > 1, F.lit(True)).otherwise(crosses).alias(f"{prefix}exists"),
    )
    return out.drop("_mid", "_pid", "_pos", "_rn", "_other", *[f"_in_{c}" for c in cols])


def _shifted_small(df: DataFrame, key: str, order: list[Column], cols: list[str], prefix: str, step: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    shift = F.lag if step == 1 else F.lead
    return df.select(
        "*",
        *[shift(c).over(w).alias(f"{prefix}{c}") for c in cols],
        shift(F.lit(True)).over(w).isNotNull().alias(f"{prefix}exists"),
    )


def previous_by_key(
    df: DataFrame,
    key: str,
    order: list[Column],
    cols: list[str],
    prefix: str = "prev_",
    hot_rows: int | None = None,
    hot: bool | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = column ``c`` of the previous row with the same key
    under ``order`` (NULL for a key's first row), and ``prefix + 'exists'``.

    ``order`` must make rows of a key totally ordered.  ``hot`` skips the
    key-size check when the caller already knows the answer."""
    if has_hot_key(df, key, hot_rows) if hot is None else hot:
        return _shifted(df, key, order, cols, prefix, 1)
    return _shifted_small(df, key, order, cols, prefix, 1)


def next_by_key(
    df: DataFrame,
    key: str,
    order: list[Column],
    cols: list[str],
    prefix: str = "next_",
    hot_rows: int | None = None,
    hot: bool | None = None,
) -> DataFrame:
    """Like :func:`previous_by_key` for the following row."""
    if has_hot_key(df, key, hot_rows) if hot is None else hot:
        return _shifted(df, key, order, cols, prefix, -1)
    return _shifted_small(df, key, order, cols, prefix, -1)


def min_before_by_key(
    df: DataFrame, key: str, order: list[Column], value: str, out: str, hot_rows: int | None = None
) -> DataFrame:
    """Add ``out`` = the minimum of ``value`` over the earlier rows of the same
    key under ``order`` (NULL for a key's first row).

    Within a partition a running window per ``(partition, key)`` does the
    work.  A key continuing from earlier partitions appears there only as
    their last key, so its carried minimum is the smallest last-key minimum
    of those partitions: one row per partition, joined on the key.
    """
    if not has_hot_key(df, key, hot_rows):
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.min(value).over(w))
    t = _tagged(df, key, order)
    w = Window.partitionBy("_pid", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    inner = t.withColumn("_run", F.min(value).over(w))
    per_part = t.groupBy("_pid").agg(
        F.max_by(F.col(key), "_pos").alias("_last_key"), F.min_by(F.col(key), "_pos").alias("_first_key")
    )
    seg = t.groupBy("_pid", key).agg(F.min(value).alias("_seg_min"))
    last_seg = per_part.join(seg, (seg["_pid"] == per_part["_pid"]) & (seg[key] == per_part["_last_key"])).select(
        per_part["_pid"].alias("_q"), F.col("_last_key").alias("_k"), "_seg_min"
    )
    firsts = per_part.select("_pid", F.col("_first_key").alias("_k"))
    carry = (
        firsts.join(last_seg, "_k")
        .where(F.col("_q") < F.col("_pid"))
        .groupBy("_pid", "_k")
        .agg(F.min("_seg_min").alias("_carry"))
    )
    j = inner.join(F.broadcast(carry), (inner["_pid"] == carry["_pid"]) & (inner[key] == carry["_k"]), "left")
    result = F.when(F.col("_run").isNull(), F.col("_carry")).when(F.col("_carry").isNull(), F.col("_run")).otherwise(
        F.least("_run", "_carry")
    )
    return j.select(*[inner[c] for c in df.columns], result.alias(out))
