"""tessera: warehouse data jobs written as Spark DataFrame plans.

The package is organised by role:

* ``sources``   - readers that turn raw inputs (landed file lines, JSON
  documents, Parquet snapshots) into typed DataFrames.
* ``functions`` - Column-level helpers (date parsing, CSV fields, escaping).
* ``operators`` - reusable DataFrame operators (global numbering, weekly
  buckets, snapshot diffs, spatial join, connected components, model calls).
* ``plans``     - one function per job, taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
