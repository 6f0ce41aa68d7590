"""Staff snapshot jobs: load by name, merge the change log, change feeds,
version history, predicate updates and change-log validation.

``employees`` is a keyless Parquet snapshot; ``employee_updates`` is a log of
full after-images with a per-employee ``seq``.  A change delivered more than
once counts once, from its earliest delivery; that is one aggregation on
``change_id`` followed by a partial ``max_by`` per employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators.changes import keyed_changes, multiset_changes
from tessera.operators.ordered import has_hot_key, min_before_by_key, next_by_key, previous_by_key
from tessera.session import materialize, new_table_path, read_table

STAFF_COLUMNS = ["employee_id", "first_name", "last_name", "email", "country", "dept", "title", "job_title"]
STAFF_SCHEMA = StructType(
    [StructField("employee_id", LongType())] + [StructField(c, StringType()) for c in STAFF_COLUMNS[1:]]
)
TRACKED = ["dept", "job_title"]


def load_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to ``schema`` by name, ignoring case: extra file columns
    are dropped, missing target columns are NULL."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        col = F.col(f"`{src}`").cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def append_to_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def employee_snapshot_load(employees: DataFrame) -> DataFrame:
    """The staff snapshot bound to the declared staff schema."""
    return load_by_name(employees, STAFF_SCHEMA)


def employee_snapshot_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the snapshot to a new staff table and read the table back."""
    target = new_table_path(spark, "staff")
    spark.createDataFrame([], STAFF_SCHEMA).write.parquet(target)
    append_to_table(employee_snapshot_load(read_table(spark, tables_dir, "employees")), target)
    return spark.read.schema(STAFF_SCHEMA).parquet(target)


EMPLOYEE_SNAPSHOT_LOAD_SQL = "SELECT * FROM employees"


def clean_changes(updates: DataFrame) -> DataFrame:
    """One row per ``change_id`` from its earliest delivery, ``op`` upper-cased."""
    cols = [c for c in updates.columns if c != "change_id"]
    first = F.min_by(F.struct(*cols), F.struct("arrived_at", "employee_id", "seq"))
    return (
        updates.groupBy("change_id")
        .agg(first.alias("_c"))
        .select("change_id", "_c.*")
        .withColumn("op", F.upper("op"))
    )


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per employee, the change with the highest ``seq`` (partial aggregation).

    Distinct changes sharing a ``seq`` are ordered by ``changed_at`` and then
    ``change_id``, the later one winning, so the result is deterministic.
    """
    image = F.struct(F.upper("op").alias("op"), *[F.col(c) for c in STAFF_COLUMNS[1:]])
    order = F.struct("seq", "changed_at", "change_id")
    return updates.groupBy("employee_id").agg(F.max_by(image, order).alias("_last")).select(
        "employee_id", "_last.*"
    )


def baseline_rows(employees: DataFrame) -> DataFrame:
    """One row per employee: the first by the other staff columns in turn, NULLs last."""
    others = [c for c in STAFF_COLUMNS[1:] if c in employees.columns]
    ranked = F.struct(*[x for c in others for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    first = employees.groupBy("employee_id").agg(F.min(ranked).alias("_first"))
    return first.select("employee_id", *[F.col(f"_first.{c}") for c in others])


def employee_current_snapshot(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Current row of every employee present after applying all changes.

    The latest change per employee is found by a partial aggregation
    (``max_by``), so even an employee holding a large share of the log is
    reduced map-side to one row per task.  That one row is unioned with the
    baseline rows and a window per employee, over groups of a few rows,
    keeps the baseline where there is no change, otherwise the latest
    change unless it is a ``DELETE``.  The log is read and aggregated once.
    """
    base = baseline_rows(employees).select(
        *STAFF_COLUMNS, F.lit(0).alias("_kind"), F.lit("BASE").alias("op")
    )
    last = latest_changes(clean_changes(updates)).select(*STAFF_COLUMNS, F.lit(1).alias("_kind"), "op")
    whole = Window.partitionBy("employee_id")
    marked = base.unionByName(last).withColumn("_changed", F.max("_kind").over(whole))
    keep = (F.col("_changed") == 0) | ((F.col("_kind") == 1) & (F.col("op") != "DELETE"))
    return marked.where(keep).select(*STAFF_COLUMNS)


def employee_current_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the merged snapshot as a new table; the input stays as it is."""
    merged = employee_current_snapshot(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "employee_updates"))
    return materialize(merged, spark, "staff_current")


_CURRENT_SQL = """
WITH base AS (
  SELECT DISTINCT ON (employee_id) employee_id, first_name, last_name, email, country, dept, title, job_title FROM employees
  ORDER BY employee_id, first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST, country NULLS LAST,
           dept NULLS LAST, title NULLS LAST, job_title NULLS LAST
),
ch AS (SELECT DISTINCT ON (change_id) * FROM employee_updates ORDER BY change_id, arrived_at, employee_id, seq),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC, changed_at DESC, change_id DESC) AS rn
    FROM ch) WHERE rn = 1
),
cur AS (
  SELECT b.* FROM base b WHERE b.employee_id NOT IN (SELECT employee_id FROM last)
  UNION ALL
  SELECT employee_id, first_name, last_name, email, country, dept, title, job_title
  FROM last WHERE upper(op) <> 'DELETE'
)
"""

EMPLOYEE_CURRENT_SNAPSHOT_SQL = _CURRENT_SQL + "SELECT * FROM cur"


def tracked_changes(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Net changes to ``employee_id, dept, job_title`` between the snapshot
    and the state after all changes."""
    before = baseline_rows(employees).select("employee_id", *TRACKED)
    after = employee_current_snapshot(employees, updates).select("employee_id", *TRACKED)
    return keyed_changes(before, after, "employee_id", TRACKED)


def tracked_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracked_changes(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "employee_updates"))


TRACKED_CHANGES_SQL = (
    _CURRENT_SQL
    + """
, b AS (SELECT employee_id, dept, job_title FROM base),
a AS (SELECT employee_id, dept, job_title FROM cur),
j AS (
  SELECT coalesce(b.employee_id, a.employee_id) AS employee_id,
         b.employee_id IS NOT NULL AS in_b, a.employee_id IS NOT NULL AS in_a,
         b.dept AS bd, b.job_title AS bj, a.dept AS ad, a.job_title AS aj
  FROM b FULL OUTER JOIN a ON a.employee_id = b.employee_id
)
SELECT employee_id, bd AS dept, bj AS job_title, 'DELETE' AS action, in_a AS is_update
FROM j WHERE in_b AND (NOT in_a OR bd IS DISTINCT FROM ad OR bj IS DISTINCT FROM aj)
UNION ALL
SELECT employee_id, ad, aj, 'INSERT', in_b
FROM j WHERE in_a AND (NOT in_b OR bd IS DISTINCT FROM ad OR bj IS DISTINCT FROM aj)
"""
)


def _events(employees: DataFrame, updates: DataFrame, order: list) -> tuple[DataFrame, bool]:
    """The baseline rows and all changes, each with its employee's state before it (``_p_`` columns).

    Also tells whether some employee has too many changes for one task.
    """
    base = baseline_rows(employees).select(
        "employee_id",
        F.lit(None).cast("long").alias("seq"),
        F.lit("BASE").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        *TRACKED,
    )
    ch = clean_changes(updates).select("employee_id", "seq", "op", "changed_at", "change_id", *TRACKED)
    ev = base.unionByName(ch).withColumn("_present", F.col("op") != "DELETE")
    hot = has_hot_key(ch, "employee_id")
    return previous_by_key(ev, "employee_id", order, ["_present", *TRACKED], prefix="_p_", hot=hot), hot


def tracked_column_history(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of each employee's ``dept, job_title`` with validity intervals.

    Each event (the baseline row, then changes in ``seq`` order) leaves the
    employee present with its after-image, or absent after a ``DELETE``.  An
    event opens a version when the employee was absent before it, or its
    tracked values differ; a version ends at the next opening or deleting
    event.  The previous and next events come from ordered scans that stay
    parallel even when one employee holds a large share of the log.
    """
    order = [F.col(c).asc_nulls_first() for c in ("seq", "changed_at", "change_id", *TRACKED)]
    ev, hot = _events(employees, updates, order)
    prev_present = F.coalesce(F.col("_p__present"), F.lit(False))
    differs = ~(F.col("dept").eqNullSafe(F.col("_p_dept")) & F.col("job_title").eqNullSafe(F.col("_p_job_title")))
    opens = F.col("_present") & (~prev_present | differs)
    closes = ~F.col("_present") & prev_present
    bounds = ev.where(opens | closes).select("employee_id", "seq", "changed_at", "change_id", *TRACKED, opens.alias("_opens"))
    versions = next_by_key(bounds, "employee_id", order, ["changed_at"], prefix="_n_", hot=hot)
    return versions.where("_opens").select(
        "employee_id",
        *TRACKED,
        F.col("changed_at").alias("valid_from"),
        F.col("_n_changed_at").alias("valid_to"),
        F.col("_n_changed_at").isNull().alias("is_current"),
    )


def tracked_column_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracked_column_history(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "employee_updates"))


def employee_bulk_update(employees: DataFrame, value: str = "Unassigned") -> DataFrame:
    """``UPDATE staff SET dept = value WHERE dept is NULL or blank``, as a new snapshot."""
    blank = F.col("dept").isNull() | (F.trim(F.col("dept")) == "")
    return employees.select(
        *[F.when(blank, F.lit(value)).otherwise(F.col("dept")).alias("dept") if c == "dept" else F.col(c) for c in STAFF_COLUMNS]
    )


def employee_bulk_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the updated snapshot to a new location, never over the one read."""
    return materialize(employee_bulk_update(read_table(spark, tables_dir, "employees")), spark, "staff_updated")


EMPLOYEE_BULK_UPDATE_SQL = """
SELECT employee_id, first_name, last_name, email, country,
       CASE WHEN dept IS NULL OR trim(dept, ' ') = '' THEN 'Unassigned' ELSE dept END AS dept,
       title, job_title
FROM employees
"""


def change_log_clean(updates: DataFrame) -> DataFrame:
    """One row per change from its earliest delivery, with ``op`` upper-cased,
    the number of extra deliveries, and whether a later change of the same
    employee arrived before it.

    "Later change arrived earlier" needs, per employee and ``seq``, the
    earliest arrival among strictly higher ``seq`` values: changes are first
    reduced to one minimum per ``(employee, seq)``, then a running minimum
    in descending ``seq`` order supplies it, without one task per employee.
    """
    first = updates.groupBy("change_id").agg(
        F.min_by(F.struct("employee_id", "seq", "op", "changed_at", "arrived_at"), "arrived_at").alias("_f"),
        (F.count(F.lit(1)) - 1).alias("resent"),
    ).select("change_id", "_f.*", "resent")
    per_seq = first.where(F.col("seq").isNotNull()).groupBy("employee_id", "seq").agg(F.min("arrived_at").alias("_a"))
    later = min_before_by_key(per_seq, "employee_id", [F.col("seq").desc()], "_a", "_later_min").drop("_a")
    j = first.join(later, ["employee_id", "seq"], "left")
    return j.select(
        "change_id",
        "employee_id",
        "seq",
        F.upper("op").alias("op"),
        "changed_at",
        "arrived_at",
        F.coalesce(F.col("_later_min") < F.col("arrived_at"), F.lit(False)).alias("is_late"),
        F.col("resent").cast("long").alias("resent"),
    )


def change_log_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_log_clean(read_table(spark, tables_dir, "employee_updates"))


CHANGE_LOG_CLEAN_SQL = """
WITH f AS (
  SELECT change_id, arg_min(employee_id, arrived_at) AS employee_id, arg_min(seq, arrived_at) AS seq,
         upper(arg_min(op, arrived_at)) AS op, arg_min(changed_at, arrived_at) AS changed_at,
         min(arrived_at) AS arrived_at, count(*) - 1 AS resent
  FROM employee_updates GROUP BY change_id
)
SELECT f.change_id, f.employee_id, f.seq, f.op, f.changed_at, f.arrived_at,
       EXISTS (SELECT 1 FROM f g WHERE g.employee_id = f.employee_id AND g.seq > f.seq
               AND g.arrived_at < f.arrived_at) AS is_late,
       f.resent
FROM f
"""


def snapshot_diff_keyless(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Whole-row multiset difference between the snapshot and the merged one."""
    before = employees.select(*STAFF_COLUMNS)
    after = employee_current_snapshot(employees, updates)
    return multiset_changes(before, after)


def snapshot_diff_keyless_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_diff_keyless(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "employee_updates"))


SNAPSHOT_DIFF_KEYLESS_SQL = (
    _CURRENT_SQL
    + """
, s AS (
  SELECT *, -1 AS sgn FROM employees UNION ALL SELECT *, 1 FROM cur
), n AS (
  SELECT employee_id, first_name, last_name, email, country, dept, title, job_title, sum(sgn) AS d
  FROM s GROUP BY ALL HAVING sum(sgn) <> 0
)
SELECT employee_id, first_name, last_name, email, country, dept, title, job_title,
       CASE WHEN d > 0 THEN 'INSERT' ELSE 'DELETE' END AS action
FROM n, range(CAST(abs(d) AS BIGINT)) AS r(i)
"""
)


def department_movements(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Per day and department: who joined, departed, moved in or out, and the headcount after it.

    Each change compares its employee just before and just after it.  A
    missing department counts as a department of its own.  The baseline staff
    are arrivals without a day, which open each department's running headcount.
    """
    order = [F.col(c).asc_nulls_first() for c in ("seq", "changed_at", "change_id", *TRACKED)]
    ev, _ = _events(employees, updates, order)
    before, after = F.coalesce("_p__present", F.lit(False)), F.col("_present")
    stays = before & after & F.col("dept").eqNullSafe(F.col("_p_dept"))
    arrival = F.when(after & ~stays, F.struct("dept", F.when(before, "moved_in").otherwise("joined").alias("kind")))
    leaving = F.when(before & ~stays, F.struct(F.col("_p_dept").alias("dept"), F.when(after, "moved_out").otherwise("departed").alias("kind")))
    moves = ev.select(F.to_date("changed_at").alias("day"), F.explode(F.array_compact(F.array(arrival, leaving))).alias("m"))
    kinds = ["joined", "departed", "moved_in", "moved_out"]
    daily = moves.groupBy("day", "m.dept").agg(*[F.count_if(F.col("m.kind") == k).alias(k) for k in kinds])
    so_far = Window.partitionBy("dept").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("joined") + F.col("moved_in") - F.col("departed") - F.col("moved_out")
    return daily.withColumn("headcount", F.sum(net).over(so_far)).where("day IS NOT NULL").select("day", "dept", *kinds, "headcount")


def department_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_movements(read_table(spark, tables_dir, "employees"), read_table(spark, tables_dir, "employee_updates"))


DEPARTMENT_MOVEMENTS_SQL = (
    _CURRENT_SQL
    + """, states AS (
  SELECT employee_id, NULL AS day, dept, true AS present, -1 AS seq, NULL AS changed_at, NULL AS change_id FROM base
  UNION ALL
  SELECT employee_id, CAST(changed_at AS DATE), dept, upper(op) <> 'DELETE', seq, changed_at, change_id FROM ch
), steps AS (
  SELECT *, coalesce(lag(present) OVER w, false) AS was, lag(dept) OVER w AS old
  FROM states WINDOW w AS (PARTITION BY employee_id ORDER BY seq, changed_at NULLS FIRST, change_id NULLS FIRST)
), moves AS (
  SELECT day, dept, CAST(NOT was AS INT) AS j, 0 AS d, CAST(was AS INT) AS i, 0 AS o
  FROM steps WHERE present AND (NOT was OR dept IS DISTINCT FROM old)
  UNION ALL
  SELECT day, old, 0, CAST(NOT present AS INT), 0, CAST(present AS INT)
  FROM steps WHERE was AND (NOT present OR dept IS DISTINCT FROM old)
), daily AS (SELECT day, dept, sum(j) AS j, sum(d) AS d, sum(i) AS i, sum(o) AS o FROM moves GROUP BY day, dept),
running AS (SELECT *, sum(j + i - d - o) OVER (PARTITION BY dept ORDER BY day NULLS FIRST) AS headcount FROM daily)
SELECT day, dept, CAST(j AS BIGINT) AS joined, CAST(d AS BIGINT) AS departed, CAST(i AS BIGINT) AS moved_in,
       CAST(o AS BIGINT) AS moved_out, CAST(headcount AS BIGINT) AS headcount
FROM running WHERE day IS NOT NULL
"""
)
