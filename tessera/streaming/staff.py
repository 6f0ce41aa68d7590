"""Tracked staff columns maintained from the change log read as a stream.

Each micro-batch first keeps the changes that arrive for the first time: of
the deliveries of one ``change_id`` the earliest in the batch, if no earlier
batch took that id, whichever employee it concerned.  These changes are
appended to a log, written under the batch id, so that a replayed batch
replaces its own part and a restart takes nothing twice.

Only the last change of an employee in the order ``(seq, changed_at,
change_id)`` counts.  So a batch compares each employee's last change with the
last one in the log before it; where it is newer, the difference in the tracked
columns goes to the feed.  An employee without changes in the log has the
columns of the baseline, which therefore seeds the state without emitting.
All of this is partial aggregation and joins, however many changes one
employee has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.staff import baseline_rows, clean_changes
from tessera.streaming.common import file_stream, run_until_caught_up

TRACKED = ["dept", "job_title"]
ORDER = ["seq", "changed_at", "change_id"]
FEED_SCHEMA = (
    "employee_id long, dept string, job_title string, action string, is_update boolean, "
    "seq long, changed_at timestamp_ntz, change_id long"
)
LOG_SCHEMA = "change_id long, employee_id long, seq long, changed_at timestamp_ntz, op string, dept string, job_title string"


def _last_changes(changes: DataFrame, name: str) -> DataFrame:
    """Per employee the last change's order and the tracked columns after it."""
    after = F.struct(
        F.struct(*ORDER).alias("at"), (F.col("op") != "DELETE").alias("present"), *[F.when(F.col("op") != "DELETE", F.col(c)).alias(c) for c in TRACKED]
    )
    return changes.groupBy("employee_id").agg(F.max_by(after, F.struct(*ORDER)).alias(name))


def _applier(spark: SparkSession, baseline: DataFrame, feed: str, log: str):
    columns = [c.split()[0] for c in LOG_SCHEMA.split(", ")]

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.parquet(log).where(F.col("batch_id") != batch_id).select(*columns)
        first = clean_changes(batch).select(*columns).join(earlier.select("change_id"), "change_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        taken = spark.read.schema(LOG_SCHEMA).parquet(f"{log}/batch_id={batch_id}")

        new = _last_changes(taken, "new")
        touched = new.select("employee_id")
        old = _last_changes(earlier.join(touched, "employee_id", "left_semi"), "old")
        base = baseline_rows(baseline.join(touched, "employee_id", "left_semi")).select("employee_id", F.struct(*TRACKED).alias("base"))
        states = new.join(old, "employee_id", "left").join(base, "employee_id", "left").where("old IS NULL OR new.at > old.at")

        def before(column: str) -> Column:
            return F.when(F.col("old").isNotNull(), F.col(f"old.{column}")).otherwise(F.col(f"base.{column}"))

        was, present = F.when(F.col("old").isNotNull(), F.col("old.present")).otherwise(F.col("base").isNotNull()), F.col("new.present")
        same = before("dept").eqNullSafe(F.col("new.dept")) & before("job_title").eqNullSafe(F.col("new.job_title"))
        rows = F.array(
            F.when(was & (~present | ~same), F.struct(*[before(c).alias(c) for c in TRACKED], F.lit("DELETE").alias("action"), present.alias("is_update"))),
            F.when(present & (~was | ~same), F.struct(*[F.col(f"new.{c}").alias(c) for c in TRACKED], F.lit("INSERT").alias("action"), was.alias("is_update"))),
        )
        changed = states.select("employee_id", F.inline(F.array_compact(rows)), "new.at.*")
        changed.write.mode("overwrite").parquet(f"{feed}/batch_id={batch_id}")

    return apply


def run_tracked_changes(
    spark: SparkSession, source: str, schema, baseline: DataFrame, feed: str, log: str, checkpoints: str, files_per_batch: int | None = None
) -> None:
    """Apply every change file in ``source`` not yet seen, appending the net
    tracked changes of each batch to the feed table at ``feed`` and the changes
    taken to the table at ``log``."""
    for path, columns in ((log, LOG_SCHEMA), (feed, FEED_SCHEMA)):
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    q = (
        file_stream(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(_applier(spark, baseline, feed, log))
        .option("checkpointLocation", checkpoints)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def current_tracked(spark: SparkSession, baseline: DataFrame, log: str) -> DataFrame:
    """The baseline's tracked columns overlaid with each employee's last change."""
    last = _last_changes(spark.read.parquet(log), "last")
    base = baseline_rows(baseline).select("employee_id", *TRACKED)
    untouched = base.join(last, "employee_id", "left_anti")
    return untouched.unionByName(last.where("last.present").select("employee_id", *[f"last.{c}" for c in TRACKED]))
