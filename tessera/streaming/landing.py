"""Auto-loading people files as they land.

The stream's unit is a file's lines (one Parquet file of line rows per
landed file).  Each micro-batch is parsed, validated and typed exactly like
the batch load; lines that are in the table of lines taken are skipped, then
the loaded rows, the quarantined lines and the batch's line numbers are
written under the batch id, so a replayed batch replaces its own output and
a restart loads nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import landing as L
from tessera.streaming.common import file_stream, run_until_caught_up

TASK_BYTES = 32 << 20  # text that one task sorts


def _loader(spark: SparkSession, target: str, quarantine: str, files: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        lines = L.under(batch, L.PEOPLE_PREFIX)
        seen = spark.read.parquet(files).where(F.col("batch_id") != batch_id).select("file_name", "line_number")
        # As many parts as the text needs: the number of shuffle partitions is fixed in a stream, however much has landed.
        size = lines.agg(F.sum(F.octet_length("file_name") + F.octet_length("line"))).first()[0] or 0
        lines = lines.repartition(size // TASK_BYTES + 1, "file_name", "line_number")
        # a file that landed twice since the last run brings each line twice
        lines = lines.dropDuplicates(["file_name", "line_number"]).join(seen, ["file_name", "line_number"], "left_anti")
        classified = L.classify_people(lines).persist()
        L.loaded(classified).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        L.rejected(classified).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        lines.select("file_name", "line_number").write.mode("overwrite").parquet(f"{files}/batch_id={batch_id}")
        classified.unpersist()

    return load


def run_autoload(
    spark: SparkSession,
    source: str,
    schema,
    target: str,
    quarantine: str,
    files: str,
    checkpoints: str,
    files_per_batch: int | None = None,
) -> None:
    """Load every landed file in ``source`` that no earlier run loaded.

    ``files`` is the durable list of lines taken, by file name and number; a
    line found there is never loaded again, even if its file lands a second
    time.  A file whose lines reach several micro-batches is loaded whole.
    """
    spark.createDataFrame([], "file_name string, line_number long").write.mode("ignore").parquet(f"{files}/batch_id=-1")
    q = (
        file_stream(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(_loader(spark, target, quarantine, files))
        .option("checkpointLocation", checkpoints)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def loaded_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*L.TYPED_PEOPLE)
