import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.sources.json_array import read_json_array

#: Elements made up for the test: marks inside strings, escapes, repeated keys, numbers and white space as written.
ELEMENTS = [
    '{"Era": "first", "n": 1.10}', '{"Era":"a","Era":"last, one"}', '"a, [b] {c}"', r'"quote \" and \\\\"', r'"\\"', "1e5", "null", "[]", "[[1, 2], [3,\n 4]]", '{"Era": 5}',
    '{"x": {"Era": "inner", "y": "],[,"}, "Era": "é 日本 \U0001f600, \\u00e9"}', '{"era": "lower"}', "true", '""', '{"Era": "first", "n": 1.10}', '{"long": "' + "x, " * 100 + '"}',
]


def _era(text):
    value = json.loads(text)
    era = value.get("Era") if isinstance(value, dict) else None
    return era if isinstance(era, str) else None


@pytest.mark.parametrize("text", ["[]", " [ \n ] ", "[0]", '["]"]'])
def test_small_arrays(spark, text):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write(text)
    assert [r.element for r in read_json_array(spark, folder).collect()] == [json.dumps(x) for x in json.loads(text)]
