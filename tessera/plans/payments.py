"""Payment jobs: cleaning, weekly totals for a dashboard, per-customer rollups,
approximate statistics and a global numbering.

Raw ``payments`` rows carry the time as text, may be re-sent (identical rows
sharing a ``payment_id``) and are skewed: one payer can hold a tenth of all
rows.  Every job parses with :func:`parse_payment_time`, filters as early as
possible, deduplicates on ``payment_id`` (one shuffle on a near-unique key)
and then aggregates with map-side partial aggregation, so a hot customer or
week collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_payment_time, week_ending_monday
from tessera.operators.numbering import number_rows
from tessera.operators.weekly import fill_weeks
from tessera.session import materialize, read_table

AMOUNT = "decimal(22,2)"


def parsed_payments(payments: DataFrame) -> DataFrame:
    """Raw payments with ``payment_time`` parsed from ``payment_date``."""
    return payments.withColumn("payment_time", parse_payment_time("payment_date"))


def dedup_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id`` with its parsed time (copies are identical)."""
    return parsed_payments(payments).dropDuplicates(["payment_id"])


# --------------------------------------------------------------------------
# Weekly totals for the dashboard


def _midnight(d: dt.date):
    """Midnight of ``d`` as a ``timestamp_ntz`` literal (no time zone involved)."""
    return F.expr(f"TIMESTAMP_NTZ '{d.isoformat()} 00:00:00'")


def weekly_payment_totals(
    payments: DataFrame,
    year: int = 2021,
    start: dt.date | None = None,
    end: dt.date | None = None,
    midnight_end: bool = False,
) -> DataFrame:
    """Sum one year's payments into Tuesday-to-Monday weeks, empty weeks as 0.

    ``start``/``end`` default to the first and last payment date of the year.
    The end day is included whole unless ``midnight_end`` is set, which keeps
    only payments at or before 00:00:00 of the end date.
    """
    spark = payments.sparkSession
    t = F.col("payment_time")
    p = parsed_payments(payments).select("payment_id", "payment_time", "amount_spent")
    p = p.where((t >= _midnight(dt.date(year, 1, 1))) & (t < _midnight(dt.date(year + 1, 1, 1))))
    if start is not None:
        p = p.where(t >= _midnight(start))
    if end is None and midnight_end:
        end = p.agg(F.max(F.to_date(t))).first()[0]
        if end is None:
            return spark.createDataFrame([], f"week date, amount {AMOUNT}")
    if end is not None:
        if midnight_end:
            p = p.where(t <= _midnight(end))
        else:
            p = p.where(t < _midnight(end + dt.timedelta(days=1)))
    weekly = (
        p.dropDuplicates(["payment_id"])
        .groupBy(week_ending_monday(F.to_date(t)).alias("week"))
        .agg(F.sum("amount_spent").cast(AMOUNT).alias("amount"))
    )
    return fill_weeks(weekly, F.lit(0).cast(AMOUNT))


def weekly_payment_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_payment_totals(read_table(spark, tables_dir, "payments"))


def weekly_payment_totals_midnight_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_payment_totals(read_table(spark, tables_dir, "payments"), midnight_end=True)


_CLEAN_SQL = """
WITH parsed AS (
  SELECT payment_id, customer_id, payment_date, amount_spent, loaded_at,
         CASE WHEN regexp_full_match(trim(payment_date, ' '),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(trim(payment_date, ' ') AS TIMESTAMP) END AS t
  FROM payments
), clean AS (
  SELECT DISTINCT ON (payment_id) * FROM parsed
)
"""

_WEEK = "(CAST(t AS DATE) + CAST((8 - isodow(CAST(t AS DATE))) % 7 AS INTEGER))"

WEEKLY_PAYMENT_TOTALS_SQL = (
    _CLEAN_SQL
    + f""", kept AS (
  SELECT * FROM clean WHERE t >= TIMESTAMP '2021-01-01' AND t < TIMESTAMP '2022-01-01'
), weekly AS (
  SELECT {_WEEK} AS week, sum(amount_spent) AS amount FROM kept GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM weekly HAVING count(*) > 0
)
SELECT cal.week, CAST(coalesce(weekly.amount, 0) AS DECIMAL(22,2)) AS amount
FROM cal LEFT JOIN weekly USING (week)
"""
)

WEEKLY_PAYMENT_TOTALS_MIDNIGHT_END_SQL = (
    _CLEAN_SQL
    + f""", yr AS (
  SELECT * FROM clean WHERE t >= TIMESTAMP '2021-01-01' AND t < TIMESTAMP '2022-01-01'
), kept AS (
  SELECT * FROM yr WHERE t <= (SELECT CAST(max(CAST(t AS DATE)) AS TIMESTAMP) FROM yr)
), weekly AS (
  SELECT {_WEEK} AS week, sum(amount_spent) AS amount FROM kept GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM weekly HAVING count(*) > 0
)
SELECT cal.week, CAST(coalesce(weekly.amount, 0) AS DECIMAL(22,2)) AS amount
FROM cal LEFT JOIN weekly USING (week)
"""
)


# --------------------------------------------------------------------------
# Cleaning and validation


def payment_time_extent(payments: DataFrame) -> DataFrame:
    """Per calendar year: first and last payment date and distinct payments."""
    t = F.col("payment_time")
    return (
        parsed_payments(payments)
        .where(t.isNotNull())
        .groupBy(F.year(t).alias("year"))
        .agg(
            F.to_date(F.min(t)).alias("first_date"),
            F.to_date(F.max(t)).alias("last_date"),
            F.countDistinct("payment_id").alias("payments"),
        )
    )


def payment_time_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_time_extent(read_table(spark, tables_dir, "payments"))


PAYMENT_TIME_EXTENT_SQL = (
    _CLEAN_SQL
    + """
SELECT CAST(year(t) AS INTEGER) AS year, CAST(min(t) AS DATE) AS first_date,
       CAST(max(t) AS DATE) AS last_date, count(DISTINCT payment_id) AS payments
FROM clean WHERE t IS NOT NULL GROUP BY 1
"""
)


def payment_date_rejects(payments: DataFrame) -> DataFrame:
    """Payments whose date does not parse (``bad_date``) or whose amount is
    missing (``null_amount``), one row per payment, raw date text kept."""
    p = dedup_payments(payments)
    reason = (
        F.when(F.col("payment_time").isNull(), F.lit("bad_date"))
        .when(F.col("amount_spent").isNull(), F.lit("null_amount"))
    )
    return (
        p.select("payment_id", "payment_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def payment_date_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_date_rejects(read_table(spark, tables_dir, "payments"))


PAYMENT_DATE_REJECTS_SQL = (
    _CLEAN_SQL
    + """
SELECT payment_id, payment_date,
       CASE WHEN t IS NULL THEN 'bad_date' ELSE 'null_amount' END AS reason
FROM clean WHERE t IS NULL OR amount_spent IS NULL
"""
)


def payments_dedup(payments: DataFrame) -> DataFrame:
    """The clean payments table: one row per payment with a typed time."""
    return dedup_payments(payments).select(
        "payment_id", "customer_id", "payment_time", "amount_spent", "loaded_at"
    )


def payments_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the payments and store them as a table in the shared folder."""
    return materialize(payments_dedup(read_table(spark, tables_dir, "payments")), spark, "payments_clean")


PAYMENTS_DEDUP_SQL = (
    _CLEAN_SQL
    + """
SELECT payment_id, customer_id, t AS payment_time, amount_spent, loaded_at FROM clean
"""
)


# --------------------------------------------------------------------------
# Per-customer rollups


def customer_weekly_totals(payments: DataFrame) -> DataFrame:
    """Per (customer, week): summed amount and distinct payments.

    After deduplication the aggregation is partial on the map side, so the
    hot customer contributes one row per task and week to the shuffle.
    """
    t = F.col("payment_time")
    return (
        dedup_payments(payments)
        .where(t.isNotNull())
        .groupBy("customer_id", week_ending_monday(F.to_date(t)).alias("week"))
        .agg(
            F.coalesce(F.sum("amount_spent"), F.lit(0)).cast(AMOUNT).alias("amount"),
            F.count(F.lit(1)).alias("payments"),
        )
    )


def customer_weekly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_weekly_totals(read_table(spark, tables_dir, "payments"))


CUSTOMER_WEEKLY_TOTALS_SQL = (
    _CLEAN_SQL
    + f"""
SELECT customer_id, {_WEEK} AS week,
       CAST(coalesce(sum(amount_spent), 0) AS DECIMAL(22,2)) AS amount, count(*) AS payments
FROM clean WHERE t IS NOT NULL GROUP BY 1, 2
"""
)


def top_customers_by_spend(payments: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest total, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge, so only ``n`` rows per task reach the final ordering.
    """
    totals = (
        payments.select("payment_id", "customer_id", "amount_spent")
        .dropDuplicates(["payment_id"])
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum("amount_spent"), F.lit(0)).cast(AMOUNT).alias("total"),
            F.count(F.lit(1)).alias("payments"),
        )
    )
    top = totals.orderBy(F.col("total").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total", "payments")


def top_customers_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_spend(read_table(spark, tables_dir, "payments"))


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH clean AS (SELECT DISTINCT ON (payment_id) * FROM payments),
tot AS (
  SELECT customer_id, CAST(coalesce(sum(amount_spent), 0) AS DECIMAL(22,2)) AS total,
         count(*) AS payments
  FROM clean GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total, payments
FROM tot ORDER BY total DESC, customer_id LIMIT 100
"""


# --------------------------------------------------------------------------
# Approximate statistics


def payment_amount_quantiles_approx(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: approximate 50th, 90th and 99th percentile amounts.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    present in the data, with rank error about ``1 / accuracy``.
    """
    t = F.col("payment_time")
    q = F.percentile_approx(F.col("amount_spent").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        dedup_payments(payments)
        .where(t.isNotNull() & F.col("amount_spent").isNotNull())
        .groupBy(F.trunc(F.to_date(t), "month").alias("month"))
        .agg(q.alias("q"))
        .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def payment_amount_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_amount_quantiles_approx(read_table(spark, tables_dir, "payments"))


def weekly_distinct_payers_approx(payments: DataFrame, precision: int = 16) -> DataFrame:
    """Per week: estimate of distinct paying customers from a sketch of ``2 ** precision`` buckets."""
    t = F.col("payment_time")
    return (
        parsed_payments(payments)
        .where(t.isNotNull())
        .groupBy(week_ending_monday(F.to_date(t)).alias("week"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).cast("double").alias("approx_payers"))
    )


def weekly_distinct_payers_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_distinct_payers_approx(read_table(spark, tables_dir, "payments"))


# --------------------------------------------------------------------------
# Global numbering


def payments_global_numbering(payments: DataFrame) -> DataFrame:
    """Number distinct payments 1..n by payment time (NULL last), then id."""
    p = dedup_payments(payments).select("payment_id", "payment_time")
    numbered = number_rows(p, [F.col("payment_time").asc_nulls_last(), F.col("payment_id").asc()])
    return numbered.select("payment_id", "row_num")


def payments_global_numbering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments_global_numbering(read_table(spark, tables_dir, "payments"))


PAYMENTS_GLOBAL_NUMBERING_SQL = (
    _CLEAN_SQL
    + """
SELECT payment_id, row_number() OVER (ORDER BY t ASC NULLS LAST, payment_id) AS row_num FROM clean
"""
)


# --------------------------------------------------------------------------
# Arrival delays


def payments_late_arrivals(payments: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per week of payment time: distinct payments, how many arrived more than
    ``late_after_days`` after the payment, and the longest delay in hours."""
    t = F.col("payment_time")
    delay = F.expr("timestampdiff(SECOND, payment_time, loaded_at)")
    late = F.col("loaded_at") > t + F.expr(f"INTERVAL {int(late_after_days)} DAYS")
    return (
        dedup_payments(payments)
        .where(t.isNotNull())
        .groupBy(week_ending_monday(F.to_date(t)).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(late, 1)).alias("late_payments"),
            F.round(F.max(delay) / 3600.0, 3).alias("max_delay_hours"),
        )
    )


def payments_late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments_late_arrivals(read_table(spark, tables_dir, "payments"))


PAYMENTS_LATE_ARRIVALS_SQL = (
    _CLEAN_SQL
    + f"""
SELECT {_WEEK} AS week, count(*) AS payments,
       count(*) FILTER (WHERE loaded_at > t + INTERVAL 7 DAY) AS late_payments,
       round(max(epoch(loaded_at) - epoch(t)) / 3600.0, 3) AS max_delay_hours
FROM clean WHERE t IS NOT NULL GROUP BY 1
"""
)


def payer_cohort_retention(payments: DataFrame) -> DataFrame:
    """Per month of first payment, how many of its customers paid in each later month.

    Payments are first reduced to one row per customer and month, so a
    customer with very many payments is as light as any other.
    """
    month = F.trunc(F.to_date("payment_time"), "month")
    active = parsed_payments(payments).where("payment_time IS NOT NULL").select("customer_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    # Everyone of a cohort pays in its first month, which also has the largest count.
    return counts.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_number"),
        "customers",
        F.max("customers").over(Window.partitionBy("cohort_month")).alias("cohort_size"),
    )


def payer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payer_cohort_retention(read_table(spark, tables_dir, "payments"))


PAYER_COHORT_RETENTION_SQL = (
    _CLEAN_SQL
    + """, months AS (
  SELECT customer_id, CAST(date_trunc('month', t) AS DATE) AS month FROM clean WHERE t IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_number,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
"""
)


# --------------------------------------------------------------------------
# Probable double charges


def double_charges(payments: DataFrame, within_hours: int = 24) -> DataFrame:
    """Payments whose customer paid the same amount at most ``within_hours`` before, each with that earlier payment.

    Re-sent rows count once; payments without a readable time or a positive
    amount don't count.  Time is cut into spans of ``within_hours``, and every
    payment is also shown to the span after its own.  A group is thus one
    span of a customer's equal amounts, however many payments a customer has.
    """
    seconds = within_hours * 3600
    charges = dedup_payments(payments).where("payment_time IS NOT NULL AND amount_spent > 0").select(
        "payment_id", "customer_id", "amount_spent", "payment_time",
        F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', payment_time)").alias("_second"),
    )
    span = F.floor(F.col("_second") / seconds)
    shown = charges.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("_span", F.when(F.col("_own"), span).otherwise(span + 1))
    order = Window.partitionBy("customer_id", "amount_spent", "_span").orderBy("_second", "payment_id")
    apart = F.col("_second") - F.lag("_second").over(order)
    found = shown.withColumns({"previous_payment_id": F.lag("payment_id").over(order), "seconds_apart": apart})
    return found.where(F.col("_own") & (F.col("seconds_apart") <= seconds)).select(
        "payment_id", "customer_id", "amount_spent", "payment_time", "previous_payment_id", "seconds_apart"
    )


def double_charges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_charges(read_table(spark, tables_dir, "payments"))


DOUBLE_CHARGES_SQL = (
    _CLEAN_SQL
    + """
, charges AS (
  SELECT payment_id, customer_id, amount_spent, t AS payment_time, lag(payment_id) OVER w AS previous_payment_id,
         CAST(epoch(t) - epoch(lag(t) OVER w) AS BIGINT) AS seconds_apart
  FROM clean WHERE t IS NOT NULL AND amount_spent > 0
  WINDOW w AS (PARTITION BY customer_id, amount_spent ORDER BY t, payment_id)
)
SELECT * FROM charges WHERE seconds_apart <= 86400
"""
)
