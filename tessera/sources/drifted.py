"""One table from Parquet files whose columns changed over the years.

Files of a folder may lack columns that came later, write column names in
another case, or declare narrower types than later files.  The column
definitions are read from the files' footers in a Spark job; from these the
narrowest table that fits every file is derived, and Spark's reader widens the
values of older files while it loads them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import materialize
from tessera.sources.files import list_files

#: Integers from narrow to wide, with the decimal digits that each may need.
INTEGERS = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 20}
FILES_PER_TASK = 200
FOOTER_ROW = pa.schema({"path": pa.string(), "position": pa.int64(), "name": pa.string(), "type": pa.string()})


def declared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, position, name, type)`` of every top-level column of every Parquet file under ``folder``.

    Only footers are read, by the tasks themselves; the folder must be on a
    file system that Arrow opens (local or mounted, HDFS, S3, GCS).
    """

    def read_footers(batches):
        import pyarrow.parquet as pq
        from pyarrow import fs
        from pyspark.sql.pandas.types import from_arrow_type

        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                system, inner = fs.FileSystem.from_uri(quote(re.sub(r"\Afile:/+", "file:///", path), safe=":/@"))
                with system.open_input_file(inner) as file:
                    footer = pq.ParquetFile(file)
                    legacy = {c.path for c in map(footer.schema.column, range(len(footer.schema))) if c.physical_type == "INT96"}
                    for position, field in enumerate(footer.schema_arrow, 1):
                        # Legacy timestamps are moments, though Arrow gives them no time zone.
                        kind = "timestamp" if field.name in legacy else from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
                        found.append({"path": path, "position": position, "name": field.name, "type": kind})
            yield pa.RecordBatch.from_pylist(found, schema)

    paths = materialize(list_files(spark, folder).where(F.col("file_name").endswith(".parquet")).select("path"), spark, "parquet_files")
    schema = FOOTER_ROW  # tasks get it by value
    tasks = max(1, min(paths.count() // FILES_PER_TASK + 1, 10_000))
    return paths.repartition(tasks).mapInArrow(read_footers, "path string, position long, name string, type string")


def common_type(one: T.DataType, other: T.DataType) -> T.DataType:
    """The narrowest type that holds every value of both; a ``ValueError`` if there is none."""
    if one == other:
        return one
    kinds = {one, other}
    if kinds <= INTEGERS.keys():
        return max(kinds, key=INTEGERS.get)
    if all(k in INTEGERS or isinstance(k, T.DecimalType) for k in kinds):
        digits = [(INTEGERS[k], 0) if k in INTEGERS else (k.precision - k.scale, k.scale) for k in kinds]
        scale = max(s for _, s in digits)
        precision = max(d for d, _ in digits) + scale
        if precision <= 38:
            return T.DecimalType(precision, scale)
    elif T.DoubleType() in kinds and kinds <= {T.DoubleType(), T.FloatType(), T.ByteType(), T.ShortType(), T.IntegerType()}:
        return T.DoubleType()
    elif kinds == {T.DateType(), T.TimestampNTZType()}:
        return T.TimestampNTZType()
    raise ValueError(f"no type holds both {one.simpleString()} and {other.simpleString()}")


def fitting_schema(columns: DataFrame) -> T.StructType:
    """The narrowest columns that fit all files of :func:`declared_columns`, with lower-case names in file order."""
    declared = defaultdict(list)
    # One row for each distinct definition, however many files there are.
    distinct = columns.groupBy(F.lower("name").alias("name"), "type").agg(F.min("position").alias("position")).orderBy("position", "name", "type")
    for name, kind, _ in distinct.collect():
        declared[name].append(T.DataType.fromDDL(kind))
    schema = T.StructType()
    for name, kinds in declared.items():
        try:
            schema.add(name, reduce(common_type, kinds))
        except ValueError as error:
            raise ValueError(f"column {name}: {error}") from None
    return schema
