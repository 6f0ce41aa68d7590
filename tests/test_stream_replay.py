"""A micro-batch that runs again after a failure replaces its own output."""

import tempfile

from pyspark.sql import functions as F

from tessera.streaming.common import batch_writer
from tessera.streaming.landing import _loader, loaded_table


def test_replayed_batch_overwrites_its_output(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = batch_writer(f"{root}/out")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    write(df, 0)
    write(df, 0)  # the same batch again, as after a crash before the commit
    write(spark.range(5, 7).withColumn("v", F.col("id") * 2), 1)
    assert spark.read.parquet(f"{root}/out").count() == 7


def test_autoload_batch_replay_loads_each_line_once(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/dump_lines.parquet").where(F.col("file_name").startswith("landing/people/"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target, quarantine, files = f"{root}/people", f"{root}/quarantine", f"{root}/files"
    spark.createDataFrame([], "file_name string, line_number long").write.mode("ignore").parquet(f"{files}/batch_id=-1")
    load = _loader(spark, target, quarantine, files)
    load(lines, 0)
    first = loaded_table(spark, target).count()
    load(lines, 0)  # replay of batch 0
    assert loaded_table(spark, target).count() == first > 0
    load(lines, 1)  # the same files landing again in a later batch
    assert loaded_table(spark, target).count() == first
    load(lines.union(lines), 0)  # landing twice in one batch
    assert loaded_table(spark, target).count() == first


def test_autoload_deals_out_lines_by_their_size(spark, sf001, monkeypatch):
    from tessera.streaming import landing

    monkeypatch.setattr(landing, "TASK_BYTES", 50_000)
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "file_name string, line_number long").write.parquet(f"{root}/files/batch_id=-1")
    _loader(spark, f"{root}/people", f"{root}/quarantine", f"{root}/files")(lines, 0)
    loaded = loaded_table(spark, f"{root}/people")
    assert loaded.select(F.input_file_name()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_change_ids_count_once_whoever_they_concern(spark):
    from tessera.plans.staff import STAFF_COLUMNS, employee_current_snapshot
    from tessera.streaming import staff as ST

    # made-up changes: ids delivered again, for other employees, out of order, and a delete
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = "employee_id long, " + ", ".join(f"{c} string" for c in STAFF_COLUMNS[1:])

    def staff(rows):
        return spark.createDataFrame([(e, *[{"dept": d, "job_title": j}.get(c) for c in STAFF_COLUMNS[1:]]) for e, d, j in rows], names)

    employees = staff([(1, "a", "x"), (1, "a", "x"), (2, "b", None), (3, "c", "z")])
    batches = [
        [(1, 1, 1, "UPDATE", 1, "a2", "x"), (2, 3, 5, "delete", 2, None, None)],
        [(1, 2, 1, "UPDATE", 3, "stolen", None), (3, 3, 4, "INSERT", 4, "late", None), (4, 4, 1, "insert", 5, "new", "n"), (4, 2, 9, "UPDATE", 6, "stolen", None)],
        [(5, 1, 2, "UPDATE", 7, None, "x"), (6, 1, 3, "UPDATE", 8, "a3", "x"), (6, 1, 3, "UPDATE", 9, "a3", "x"), (7, 4, 2, "DELETE", 10, None, None)],
    ]
    changes = []
    for k, rows in enumerate(batches):
        at = [F.lit(f"2024-01-01 00:00:{r[4]:02}").cast("timestamp_ntz") for r in rows]
        parts = [
            staff([(r[1], r[5], r[6])]).withColumns({"change_id": F.lit(r[0]).cast("long"), "seq": F.lit(r[2]).cast("long"), "op": F.lit(r[3]), "changed_at": t, "arrived_at": t})
            for r, t in zip(rows, at)
        ]
        changes += parts
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(f"{root}/source")
        ST.run_tracked_changes(spark, f"{root}/source", part.schema, employees, f"{root}/feed", f"{root}/log", f"{root}/ck", 2 if k == 2 else None)
    everything = changes[0]
    for part in changes[1:]:
        everything = everything.unionByName(part)
    want = employee_current_snapshot(employees, everything).select("employee_id", *ST.TRACKED)
    got = ST.current_tracked(spark, employees, f"{root}/log")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) == [(1, "a3", "x"), (2, "b", None)]
    feed = [(r.employee_id, r.dept, r.action, r.is_update) for r in spark.read.parquet(f"{root}/feed").where("batch_id < 2").collect()]
    assert sorted(feed) == [(1, "a", "DELETE", True), (1, "a2", "INSERT", True), (3, "c", "DELETE", False), (4, "new", "INSERT", False)]


def test_alert_takes_the_smallest_name_of_an_object(spark):
    from tessera.streaming.audit import _one_name_each

    # made-up access record for the test
    objects = [("Table", 2, "b"), ("Table", 1, "z"), ("Table", 1, None), ("Table", 1, "a")]
    df = spark.createDataFrame([(objects,), (None,)], "objects array<struct<objectDomain:string, objectId:long, objectName:string>>")
    got = [r[0] for r in df.select(_one_name_each("objects")).collect()]
    assert [tuple(o) for o in got[0]] == [("Table", 1, "a"), ("Table", 2, "b")] and got[1] is None
