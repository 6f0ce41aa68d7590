import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordered import min_before_by_key, next_by_key, previous_by_key


@pytest.fixture
def hot_rows(spark):
    """Key 0 holds most rows; partitions are small and not coalesced, so the
    hot key spans many partitions and some keys sit on a boundary."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 37).alias("k"),
        F.col("id").alias("seq"),
        ((F.col("id") * 7919) % 1000).alias("v"),
    )
    yield df
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("hot", [0, 10**9], ids=["ordered_scan", "plain_window"])
def test_previous_and_next_match_windows(spark, hot_rows, hot):
    w = Window.partitionBy("k").orderBy("seq")
    want_prev = hot_rows.select("k", "seq", F.lag("v").over(w).alias("prev_v"))
    want_next = hot_rows.select("k", "seq", F.lead("v").over(w).alias("next_v"))
    got_prev = previous_by_key(hot_rows, "k", [F.col("seq")], ["v"], hot_rows=hot)
    got_next = next_by_key(hot_rows, "k", [F.col("seq")], ["v"], hot_rows=hot)
    assert _rows(got_prev, ["k", "seq", "prev_v"]) == _rows(want_prev, ["k", "seq", "prev_v"])
    assert _rows(got_next, ["k", "seq", "next_v"]) == _rows(want_next, ["k", "seq", "next_v"])


@pytest.mark.parametrize("hot", [0, 10**9], ids=["ordered_scan", "plain_window"])
def test_running_minimum_matches_window(spark, hot_rows, hot):
    w = Window.partitionBy("k").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    want = hot_rows.select("k", "seq", F.min("v").over(w).alias("m"))
    got = min_before_by_key(hot_rows, "k", [F.col("seq").desc()], "v", "m", hot_rows=hot)
    assert _rows(got, ["k", "seq", "m"]) == _rows(want, ["k", "seq", "m"])


def test_hot_key_really_spans_partitions(spark, hot_rows):
    parts = hot_rows.orderBy("k", "seq").where("k = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 5


def test_exists_flag(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, 5)], "k long, seq long")
    for hot in (0, 10**9):
        got = sorted((r.k, r.seq, r.prev_exists) for r in previous_by_key(df, "k", [F.col("seq")], ["seq"], hot_rows=hot).collect())
        assert got == [(1, 1, False), (1, 2, True), (2, 5, False)]

