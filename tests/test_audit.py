import pytest

from tessera.plans import audit as A
from tests.helpers import assert_same_as_sql, sql_rows

ORACLES = [
    ("tagged_access_audit_job", A.TAGGED_ACCESS_AUDIT_SQL),
    ("tagged_access_detail_job", A.TAGGED_ACCESS_DETAIL_SQL),
    ("access_objects_flat_job", A.ACCESS_OBJECTS_FLAT_SQL),
    ("orphan_accesses_job", A.ORPHAN_ACCESSES_SQL),
    ("role_object_access_counts_job", A.ROLE_OBJECT_ACCESS_COUNTS_SQL),
    ("object_access_review_job", A.OBJECT_ACCESS_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES)
def test_against_sql(spark, sf001, job, sql):
    assert_same_as_sql(getattr(A, job)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", ORACLES)
def test_against_sql_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(getattr(A, job)(spark, odd_dir), odd_dir, sql)


def test_distinct_users_estimate_is_close(spark, sf001):
    got = {r.object_id: r.approx_users for r in A.object_distinct_users_approx_job(spark, sf001).collect()}
    _, exact = sql_rows(sf001, A.OBJECT_DISTINCT_USERS_EXACT_SQL)
    assert len(got) == len(exact)
    for oid, n in exact:
        assert abs(got[oid] - n) <= (1 if n < 100 else 0.05 * n)


ACCESS = "query_id string, query_start_time timestamp_ntz, user_name string, base_objects_accessed array<struct<objectDomain:string, objectId:long, objectName:string>>"


def test_two_tag_names_same_value_and_missing_query(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    tags = spark.createDataFrame(
        [("PII", "Confidential", 1), ("SECURITY", "Confidential", 1), ("PII", "confidential", 2), ("PII", "Confidential", 3)],
        "tag_name string, tag_value string, object_id long",
    )
    queries = spark.createDataFrame([("q2", "R1"), ("q1", "R1"), ("q3", "R2")], "query_id string, role_name string")
    access = spark.createDataFrame(
        [
            ("q1", t0, "u1", [("Table", 1, "DB.S.VILLAINS"), ("Table", 2, "DB.S.MONSTERS")]),
            ("q2", t0, "u1", [("Table", 1, "DB.S.VILLAINS")]),
            ("q2", t0, "u1", [("Table", 1, "DB.S.VILLAINS")]),  # repeated access row
            ("q3", t0, "u3", [("Table", 3, "DB.S.WEAPONS"), ("Table", None, "DB.S.X")]),
            ("q9", t0, "u9", [("Table", 3, "DB.S.WEAPONS")]),  # no query row
            ("q4", t0, "u4", None),
            ("q5", t0, "u5", []),
        ],
        ACCESS,
    )
    got = sorted(map(tuple, A.tagged_access_audit(tags, queries, access).collect()))
    assert got == [
        ("PII", "Confidential", "q1", "DB.S.VILLAINS", "R1"),
        ("PII", "Confidential", "q3", "DB.S.WEAPONS", "R2"),
        ("SECURITY", "Confidential", "q1", "DB.S.VILLAINS", "R1"),
    ]
    detail = {(r.query_id, r.object_id): r.role_name for r in A.tagged_access_detail(tags, queries, access).collect()}
    assert detail == {("q1", 1): "R1", ("q2", 1): "R1", ("q3", 3): "R2", ("q9", 3): None}
    orphans = {r.query_id: r.object_count for r in A.orphan_accesses(queries, access).collect()}
    assert orphans == {"q9": 1, "q4": None, "q5": 0}


def test_tag_value_variants(spark):
    tags = spark.createDataFrame(
        [("PII", "Confidential", 1), ("PII", "confidential ", 2), ("PII", "Confidential", 3), ("PII", "Public", 4), ("SEC", "Confidential", 5)],
        "tag_name string, tag_value string, object_id long",
    )
    got = [(r.tag_name, r.folded_value, r.spellings, [tuple(v) for v in r.variants]) for r in A.tag_value_variants(tags).collect()]
    assert got == [("PII", "confidential", 2, [("Confidential", 2), ("confidential ", 1)])]
