"""Weekly payment totals maintained from a stream of arriving payments.

Rows whose ``loaded_at`` is more than seven days after the payment time are
late: they go to a side output and never reach the totals.  On-time rows are
deduplicated on ``payment_id`` in the stream's state store, then summed per
week in a streaming aggregation; each micro-batch's updated weeks are
written under their batch id, and the current table is the newest row per
week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_payment_time, week_ending_monday
from tessera.streaming.common import batch_writer, file_stream, run_until_caught_up

LATE_AFTER = dt.timedelta(days=7)
AMOUNT = "decimal(22,2)"


def _classified(stream: DataFrame) -> DataFrame:
    t = F.col("payment_time")
    s = stream.withColumn("payment_time", parse_payment_time("payment_date")).where(t.isNotNull())
    return s.withColumn("late", F.col("loaded_at") > t + F.expr("INTERVAL 7 DAYS"))


def run_weekly_totals(
    spark: SparkSession, source: str, schema, totals: str, late: str, checkpoints: str, files_per_batch: int | None = None
) -> None:
    """Process every payment file in ``source`` not yet seen, then stop."""
    rows = _classified(file_stream(spark, source, schema, files_per_batch))
    late_q = (
        rows.where("late")
        .dropDuplicates(["payment_id"])
        .writeStream.format("parquet")
        .option("path", late)
        .option("checkpointLocation", f"{checkpoints}/late")
        .trigger(availableNow=True)
        .start()
    )
    weekly = (
        rows.where(~F.col("late"))
        .dropDuplicates(["payment_id"])
        .groupBy(week_ending_monday(F.to_date("payment_time")).alias("week"))
        .agg(
            F.coalesce(F.sum("amount_spent"), F.lit(0)).cast(AMOUNT).alias("amount"),
            F.count(F.lit(1)).alias("payments"),
        )
    )
    totals_q = (
        weekly.writeStream.outputMode("update")
        .foreachBatch(batch_writer(totals))
        .option("checkpointLocation", f"{checkpoints}/totals")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(late_q)
    run_until_caught_up(totals_q)


def current_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The weekly totals table: the newest update of each week."""
    t = spark.read.parquet(totals)
    return t.groupBy("week").agg(F.max_by(F.struct("amount", "payments"), "batch_id").alias("v")).select(
        "week", "v.amount", "v.payments"
    )
