"""Property tests for the parsing primitives the jobs share."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from tessera.functions.dates import week_ending_monday

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\'x1é\t;')), max_size=8)
FIELD = st.one_of(st.none(), TEXT)
ROW = st.lists(FIELD, min_size=1, max_size=5).filter(lambda r: r != [None])  # a lone empty field is an empty line


def _write(row):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_NOTNULL, lineterminator="").writerow(row)
    return buf.getvalue()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=50))
def test_week_label_is_the_next_monday_or_same(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_ending_monday("d").alias("w")).collect()]
    assert got == [d + dt.timedelta(days=(7 - d.weekday()) % 7) for d in days]


def _python_payment_time(s):
    import re

    if s is None:
        return None
    t = s.strip(" ")
    for shape, fmt in (
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    ):
        if re.fullmatch(shape, t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


TIME_TEXT = st.builds(
    lambda pad1, y, m, d, sep, hh, mm, ss, with_time, pad2: (
        " " * pad1 + f"{y:04d}-{m:02d}-{d:02d}" + (f"{sep}{hh:02d}:{mm:02d}:{ss:02d}" if with_time else "") + " " * pad2
    ),
    st.integers(0, 2), st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from([" ", "T", "  ", "/"]),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.booleans(), st.integers(0, 2),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(TIME_TEXT, st.sampled_from(["", "N/A", None, "2021-1-5"])), min_size=1, max_size=40))
def test_payment_time_matches_strptime(spark, texts):
    from tessera.functions.dates import parse_payment_time

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, payment_date string")
    got = {r.i: r.t for r in df.select("i", parse_payment_time("payment_date").alias("t")).collect()}
    assert [got[i] for i in range(len(texts))] == [_python_payment_time(t) for t in texts]
