"""Shared pieces of the incremental jobs.

Every job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint folder and writes durable outputs, so it can be stopped and
started again at any point: the file source remembers which files were
processed, stateful operators keep their state in the checkpoint, and
``foreachBatch`` outputs are written per batch id so a replayed batch
overwrites its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a replay after a failure
    idempotent.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write
