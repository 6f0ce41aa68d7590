import datetime as dt
from decimal import Decimal

import pytest

from tessera.plans import payments as P
from tests.helpers import assert_same_as_sql, duck, sql_rows

ORACLES = [
    ("weekly_payment_totals_job", P.WEEKLY_PAYMENT_TOTALS_SQL),
    ("weekly_payment_totals_midnight_end_job", P.WEEKLY_PAYMENT_TOTALS_MIDNIGHT_END_SQL),
    ("payment_time_extent_job", P.PAYMENT_TIME_EXTENT_SQL),
    ("payment_date_rejects_job", P.PAYMENT_DATE_REJECTS_SQL),
    ("payments_dedup_job", P.PAYMENTS_DEDUP_SQL),
    ("customer_weekly_totals_job", P.CUSTOMER_WEEKLY_TOTALS_SQL),
    ("top_customers_by_spend_job", P.TOP_CUSTOMERS_BY_SPEND_SQL),
    ("payer_cohort_retention_job", P.PAYER_COHORT_RETENTION_SQL),
    ("payments_global_numbering_job", P.PAYMENTS_GLOBAL_NUMBERING_SQL),
    ("payments_late_arrivals_job", P.PAYMENTS_LATE_ARRIVALS_SQL),
    ("double_charges_job", P.DOUBLE_CHARGES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES)
def test_against_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(P, job)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", ORACLES)
def test_against_sql_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(getattr(P, job)(spark, odd_dir), odd_dir, sql)


SCHEMA = "payment_id long, customer_id long, payment_date string, amount_spent decimal(12,2), loaded_at timestamp_ntz"


def _payments(spark, rows):
    t = dt.datetime(2021, 3, 1)
    return spark.createDataFrame([(i, c, d, a, t) for i, c, d, a in rows], SCHEMA)


def test_weekly_fill_and_week_edges(spark):
    rows = [
        (1, 1, "2021-01-04 00:00:00", Decimal(1)),  # Monday closes its own week
        (2, 1, "2021-01-04T18:00:00", Decimal(2)),
        (2, 1, "2021-01-04T18:00:00", Decimal(2)),  # re-sent copy
        (3, 1, " 2021-01-05 ", Decimal(4)),  # Tuesday opens the next week, padded
        (4, 1, "2021-01-20", Decimal(8)),
        (5, 1, "2021-13-01 00:00:00", Decimal(16)),  # month 13
        (6, 1, "N/A", Decimal(32)),
        (7, 1, "2020-12-31 10:00:00", Decimal(64)),  # other year
        (8, 1, "2021-01-20 10:00:00", None),
    ]
    got = [tuple(r) for r in P.weekly_payment_totals(_payments(spark, rows)).orderBy("week").collect()]
    assert got == [
        (dt.date(2021, 1, 4), Decimal("3.00")),
        (dt.date(2021, 1, 11), Decimal("4.00")),
        (dt.date(2021, 1, 18), Decimal("0.00")),
        (dt.date(2021, 1, 25), Decimal("8.00")),
    ]
    cut = P.weekly_payment_totals(_payments(spark, rows), midnight_end=True)
    # the last day is 2021-01-20; its 10:00 row is cut, its midnight row stays
    assert {tuple(r) for r in cut.collect()} == {
        (dt.date(2021, 1, 4), Decimal("3.00")),
        (dt.date(2021, 1, 11), Decimal("4.00")),
        (dt.date(2021, 1, 18), Decimal("0.00")),
        (dt.date(2021, 1, 25), Decimal("8.00")),
    }


def test_start_after_end_gives_nothing(spark):
    rows = [(1, 1, "2021-02-01 00:00:00", Decimal(1))]
    df = P.weekly_payment_totals(_payments(spark, rows), start=dt.date(2021, 3, 1), end=dt.date(2021, 2, 1))
    assert df.count() == 0


def test_approx_within_bounds(spark, sf001):
    got = {r.week: r.approx_payers for r in P.weekly_distinct_payers_approx_job(spark, sf001).collect()}
    _, exact = sql_rows(sf001, P._CLEAN_SQL + f"SELECT {P._WEEK} AS w, count(DISTINCT customer_id) FROM parsed WHERE t IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for w, n in exact:
        assert abs(got[w] - n) <= 0.02 * n


def test_quantiles_rank_bounds(spark, sf001):
    got = {r.month: r for r in P.payment_amount_quantiles_approx_job(spark, sf001).collect()}
    con = duck(sf001)
    amounts = con.execute(P._CLEAN_SQL + "SELECT date_trunc('month', t)::DATE, list(amount_spent::DOUBLE ORDER BY amount_spent) FROM clean WHERE t IS NOT NULL AND amount_spent IS NOT NULL GROUP BY 1").fetchall()
    assert len(amounts) == len(got)
    for month, values in amounts:
        n = len(values)
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_numbering_matches_plain_window_under_tiny_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.operators.numbering import number_rows

    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).alias("k"), F.col("id"))
    got = number_rows(df.repartition(13), [F.col("k"), F.col("id")])
    want = df.withColumn("row_num", F.row_number().over(Window.orderBy("k", "id")))
    assert sorted(map(tuple, got.select("id", "row_num").collect())) == sorted(map(tuple, want.select("id", "row_num").collect()))


@pytest.mark.parametrize("job,sql", ORACLES[:3] + ORACLES[-1:])
def test_session_time_zone_does_not_matter(spark, sf001, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_as_sql(getattr(P, job)(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_double_charges_at_the_edges_of_a_day(spark):
    at = ["2021-01-01 00:00:00", "2021-01-02 00:00:00", "2021-01-03 00:00:01", "2021-01-03 23:59:59", "2021-01-04 00:00:01", "2021-01-04 00:00:01"]
    rows = [(k, 1, t, 5) for k, t in enumerate(at)] * 2 + [(10, 1, at[0], 6), (11, 2, at[0], 5), (12, 1, at[0], -5), (13, 1, at[1], -5), (14, 1, None, 5)]
    payments = spark.createDataFrame(rows, "payment_id long, customer_id long, payment_date string, amount_spent int")
    payments = payments.selectExpr("payment_id", "customer_id", "payment_date", "CAST(amount_spent AS decimal(12,2)) AS amount_spent", "TIMESTAMP_NTZ '2021-02-01 00:00:00' AS loaded_at")
    got = P.double_charges(payments).select("payment_id", "previous_payment_id", "seconds_apart").collect()
    assert sorted(map(tuple, got)) == [(1, 0, 86400), (3, 2, 86398), (4, 3, 2), (5, 4, 0)]
