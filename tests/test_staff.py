import datetime as dt

import pytest

from tessera.plans import staff as S
from tests.helpers import assert_same_as_sql

ORACLES = [
    ("employee_snapshot_load_job", S.EMPLOYEE_SNAPSHOT_LOAD_SQL),
    ("employee_current_snapshot_job", S.EMPLOYEE_CURRENT_SNAPSHOT_SQL),
    ("tracked_changes_job", S.TRACKED_CHANGES_SQL),
    ("employee_bulk_update_job", S.EMPLOYEE_BULK_UPDATE_SQL),
    ("change_log_clean_job", S.CHANGE_LOG_CLEAN_SQL),
    ("snapshot_diff_keyless_job", S.SNAPSHOT_DIFF_KEYLESS_SQL),
    ("department_movements_job", S.DEPARTMENT_MOVEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES)
def test_against_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(S, job)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", ORACLES)
def test_against_sql_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(getattr(S, job)(spark, odd_dir), odd_dir, sql)


def test_load_by_name_ignores_case_and_order(spark):
    df = spark.createDataFrame([("x", 7, "Sales", "zzz")], "FIRST_NAME string, Employee_Id long, DEPT string, extra string")
    got = S.employee_snapshot_load(df)
    assert got.columns == S.STAFF_COLUMNS
    r = got.first()
    assert (r.employee_id, r.first_name, r.dept, r.email) == (7, "x", "Sales", None)


def _history_brute_force(base_rows, changes):
    """Walk each employee's events in seq order, one at a time."""
    out = []
    by_emp = {}
    for e, d, j in base_rows:
        by_emp.setdefault(e, []).append((None, "BASE", None, d, j))
    first = {}
    for cid, e, seq, op, at, d, j, arrived in changes:
        k = (arrived, e, seq)
        if cid not in first or k < first[cid][0]:
            first[cid] = (k, (cid, e, seq, op, at, d, j))
    for _, (cid, e, seq, op, at, d, j) in first.values():
        by_emp.setdefault(e, []).append((seq, op.upper(), at, d, j, cid))
    for e, evs in by_emp.items():
        evs = [x if len(x) == 6 else x + (None,) for x in evs]
        evs.sort(key=lambda x: (-1, x[3] is not None, x[3] or "", x[4] is not None, x[4] or "") if x[0] is None else (x[0], x[2], x[5]))
        open_v = None
        for seq, op, at, d, j, _ in evs:
            if op == "DELETE":
                if open_v is not None:
                    out.append((e, open_v[0], open_v[1], open_v[2], at, False))
                    open_v = None
                continue
            if open_v is None or (open_v[0], open_v[1]) != (d, j):
                if open_v is not None:
                    out.append((e, open_v[0], open_v[1], open_v[2], at, False))
                open_v = (d, j, at)
        if open_v is not None:
            out.append((e, open_v[0], open_v[1], open_v[2], None, True))
    # the current flag is defined by the interval: open exactly when valid_to is NULL
    return sorted(((e, d, j, f, t, t is None) for e, d, j, f, t, _ in out), key=str)


def test_history_matches_brute_force(spark, odd_dir):
    emp = spark.read.parquet(f"{odd_dir}/employees.parquet")
    upd = spark.read.parquet(f"{odd_dir}/employee_updates.parquet")
    first = {}  # one baseline row for each employee: the first by the other columns, None last
    for r in sorted(emp.select(*S.STAFF_COLUMNS).collect(), key=lambda r: [(x is None, x or "") for x in r[1:]]):
        first.setdefault(r.employee_id, (r.employee_id, r.dept, r.job_title))
    base = set(first.values())
    ch = [(r.change_id, r.employee_id, r.seq, r.op, r.changed_at, r.dept, r.job_title, r.arrived_at) for r in upd.collect()]
    got = sorted(map(tuple, S.tracked_column_history(emp, upd).collect()), key=str)
    assert got == _history_brute_force(base, ch)


def test_history_small_story(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    emp = spark.createDataFrame([(1, "A", "x")], "employee_id long, dept string, job_title string")
    cols = "change_id long, employee_id long, seq long, op string, changed_at timestamp_ntz, dept string, job_title string, arrived_at timestamp_ntz"
    upd = spark.createDataFrame(
        [
            (1, 1, 1, "UPDATE", t[0], "A", "x", t[0]),  # untracked change only
            (2, 1, 2, "update", t[1], None, "x", t[1]),  # to NULL
            (3, 1, 3, "DELETE", t[2], None, None, t[2]),
            (4, 1, 4, "INSERT", t[3], None, "x", t[3]),  # re-insert opens a version
            (5, 2, 1, "INSERT", t[4], "B", "y", t[4]),
            (5, 2, 1, "INSERT", t[4], "B", "y", t[4]),  # re-sent
        ],
        cols,
    )
    got = sorted(map(tuple, S.tracked_column_history(emp, upd).collect()), key=str)
    assert got == sorted(
        [
            (1, "A", "x", None, t[1], False),
            (1, None, "x", t[1], t[2], False),
            (1, None, "x", t[3], None, True),
            (2, "B", "y", t[4], None, True),
        ],
        key=str,
    )


@pytest.fixture
def every_key_hot(monkeypatch):
    from tessera.operators import ordered

    monkeypatch.setattr(ordered, "HOT_ROWS", 0)


def test_history_on_the_hot_key_path(spark, odd_dir, every_key_hot):
    test_history_matches_brute_force(spark, odd_dir)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_change_log_on_the_hot_key_path(spark, request, which, every_key_hot):
    d = request.getfixturevalue(which)
    assert_same_as_sql(S.change_log_clean_job(spark, d), d, S.CHANGE_LOG_CLEAN_SQL)
