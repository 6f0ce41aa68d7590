"""Session-level helpers: reading named tables and locating shared scratch space.

Jobs that cut lineage or write intermediate tables need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; it is
read from the session.  Only a ``local``-mode session that names none gets a
fresh folder of its own, since there one machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    On a cluster the setting is required.  Also makes it the SparkContext checkpoint directory so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get(CHECKPOINT_KEY, None)
        if not path:
            try:
                path = spark.conf.get(CHECKPOINT_KEY)
            except Exception:
                path = None
        if not path and sc.master.startswith("local"):
            # In local mode the driver machine is the whole cluster, so a
            # fresh folder on it is shared by every executor thread.
            path = tempfile.mkdtemp(prefix="tessera-")
        if not path:
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared folder for one job's table."""
    return f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where a result is reused (model answers, numbered rows) so that a
    lost executor recomputes from stored files instead of the whole lineage.
    """
    path = new_table_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
