"""Alerts on reads of tagged objects, from access records read as a stream.

Each arriving access record is exploded into its reads; reads of objects
carrying the tag value are kept by a stream-static semi-join with the tag
table, the role comes from the query history (a static lookup read whole),
and ``dropDuplicates`` on ``(query_id, object_id)`` in the state store makes
every read an alert once, however often its access record repeats.  The
file sink's commit log makes appends exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.audit import DEFAULT_TAG_VALUE, object_reads, tagged_objects
from tessera.streaming.common import file_stream, run_until_caught_up

ALERT_COLUMNS = ["query_id", "object_id", "table_name", "role_name", "user_name", "query_start_time"]


def _one_name_each(objects: str) -> Column:
    """Each object of one access record once, under the smallest of its names."""
    ranked = F.array_sort(F.transform(objects, lambda o: F.struct(o["objectId"].alias("id"), o["objectName"].isNull().alias("unnamed"), o["objectName"].alias("name"), o.alias("object"))))
    first = F.filter(ranked, lambda o, i: (i == 0) | ~o["id"].eqNullSafe(F.get(ranked, i - 1)["id"]))
    return F.transform(first, lambda o: o["object"])


def run_tagged_alerts(
    spark: SparkSession,
    source: str,
    schema,
    tags: DataFrame,
    queries: DataFrame,
    alerts: str,
    checkpoints: str,
    value: str = DEFAULT_TAG_VALUE,
    files_per_batch: int | None = None,
) -> None:
    """Append an alert for every new read of an object tagged ``value``."""
    access = file_stream(spark, source, schema, files_per_batch).withColumn("base_objects_accessed", _one_name_each("base_objects_accessed"))
    reads = object_reads(access).where(F.col("object_id").isNotNull())
    tagged_ids = tagged_objects(tags, value).select("object_id").distinct()
    hits = reads.join(tagged_ids, "object_id", "left_semi").dropDuplicates(["query_id", "object_id"])
    out = hits.join(queries.select("query_id", "role_name"), "query_id", "left").select(
        "query_id", "object_id", F.col("object_name").alias("table_name"), "role_name", "user_name", "query_start_time"
    )
    q = (
        out.writeStream.format("parquet")
        .option("path", alerts)
        .option("checkpointLocation", checkpoints)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
