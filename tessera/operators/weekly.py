"""Weekly series: weeks run Tuesday through Monday and are labelled by the
Monday (see :func:`tessera.functions.dates.week_ending_monday`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_weeks(weekly: DataFrame, zero: Column, out: str = "amount") -> DataFrame:
    """Add the empty weeks between the first and last label, with ``zero``.

    Each week row also emits the missing labels up to the next week present
    (found with ``lead``), so the filled series comes from one pass over the
    weekly aggregate; the window holds one row per week with payments, a
    table bounded by the calendar rather than by the data.
    """
    with_next = weekly.withColumn("_next", F.lead("week").over(Window.orderBy("week")))
    gaps = with_next.select(
        "week",
        F.col(out),
        F.explode(
            F.sequence(F.col("week"), F.coalesce(F.date_sub("_next", 7), F.col("week")), F.expr("interval 1 week"))
        ).alias("_w"),
    )
    return gaps.select(
        F.col("_w").alias("week"), F.when(F.col("_w") == F.col("week"), F.coalesce(F.col(out), zero)).otherwise(zero).alias(out)
    )
