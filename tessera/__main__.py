"""Run one job from the command line and store its result as Parquet.

    python -m tessera list
    python -m tessera weekly_payment_totals /data/warehouse /data/out/weekly

Jobs are the ``<name>_job(spark, tables_dir)`` functions of ``tessera.plans``.
The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import importlib
import pkgutil
import sys

import tessera.plans


def jobs() -> dict:
    """Every ``<name>_job`` function of the plan modules, by name."""
    found = {}
    for mod in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if len(argv) == 2 and argv[1] == "list":
        print("\n".join(sorted(available)))
        return 0
    if len(argv) != 4 or argv[1] not in available:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tessera-{argv[1]}").getOrCreate()
    available[argv[1]](spark, argv[2]).write.mode("errorifexists").parquet(argv[3])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
