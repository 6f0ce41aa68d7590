"""Publishing pages continuously as Markdown documents are added or changed.

A document version is ``(name, modified_at)``.  Versions are deduplicated in
the stream's state store, rendered with the batch renderer and appended to
a pages table through the exactly-once file sink, so each version is written
once and a stopped job resumes where it left off.  The live site is the
newest version of each name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.documents import PAGE_TEMPLATE, page_html, split_title
from tessera.streaming.common import file_stream, run_until_caught_up


def run_publish(
    spark: SparkSession, source: str, schema, target: str, checkpoints: str, template: str = PAGE_TEMPLATE, files_per_batch: int | None = None
) -> None:
    """Render and append every document version in ``source`` not yet published."""
    docs = split_title(file_stream(spark, source, schema, files_per_batch).dropDuplicates(["name", "modified_at"]))
    out = docs.select("name", "modified_at", page_html(F.col("title"), F.col("body"), template).alias("html"))
    q = (
        out.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoints)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def live_pages(spark: SparkSession, target: str) -> DataFrame:
    """Newest published version of each page."""
    p = spark.read.parquet(target)
    return p.groupBy("name").agg(F.max_by(F.struct("modified_at", "html"), "modified_at").alias("v")).select(
        "name", "v.modified_at", "v.html"
    )
