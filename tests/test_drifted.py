import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T
from tessera.sources.drifted import common_type


def _type(text):
    return T.DataType.fromDDL(text)


@pytest.mark.parametrize("one, other, both", [
    ("int", "bigint", "bigint"), ("tinyint", "smallint", "smallint"), ("decimal(5,2)", "decimal(6,4)", "decimal(7,4)"),
    ("int", "decimal(5,2)", "decimal(12,2)"), ("bigint", "decimal(5,2)", "decimal(22,2)"), ("float", "double", "double"),
    ("int", "double", "double"), ("date", "timestamp_ntz", "timestamp_ntz"), ("string", "string", "string"),
    ("bigint", "double", None), ("string", "int", None), ("decimal(38,0)", "decimal(5,2)", None), ("timestamp", "timestamp_ntz", None),
])
def test_common_type(spark, one, other, both):
    for a, b in ((one, other), (other, one)):
        if both:
            assert common_type(_type(a), _type(b)) == _type(both)
        else:
            with pytest.raises(ValueError):
                common_type(_type(a), _type(b))


def _write(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
