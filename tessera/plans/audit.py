"""Access-audit jobs over governance tags, query history and access history.

An access row lists the objects one query read in ``base_objects_accessed``.
Exploding that array gives one *read* per element.  The tag table is small
next to the logs; it is filtered to the searched value before joining, so
the adaptive planner sees its real size at run time and broadcasts it when
it fits ``spark.sql.autoBroadcastJoinThreshold`` (and sort-merges it
otherwise).  Query history joins on its unique ``query_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

DEFAULT_TAG_VALUE = "Confidential"


def object_reads(access: DataFrame) -> DataFrame:
    """One row per element of ``base_objects_accessed``, with its 0-based index.

    NULL and empty arrays give no rows.
    """
    return access.select(
        "query_id",
        "query_start_time",
        "user_name",
        F.posexplode("base_objects_accessed").alias("element_index", "obj"),
    ).select(
        "query_id",
        "query_start_time",
        "user_name",
        F.col("element_index").cast("long").alias("element_index"),
        F.col("obj.objectDomain").alias("object_domain"),
        F.col("obj.objectId").alias("object_id"),
        F.col("obj.objectName").alias("object_name"),
    )


def tagged_objects(tags: DataFrame, value: str) -> DataFrame:
    """Tag rows whose value equals ``value`` exactly (case and spaces count)."""
    return tags.where(F.col("tag_value") == F.lit(value)).select("tag_name", "tag_value", "object_id")


def tagged_access_audit(tags: DataFrame, queries: DataFrame, access: DataFrame, value: str = DEFAULT_TAG_VALUE) -> DataFrame:
    """Roles that read objects carrying ``value``: one row per (tag, table, role)
    with the smallest query id as its representative."""
    reads = object_reads(access).where(F.col("object_id").isNotNull())
    tagged = reads.join(tagged_objects(tags, value), "object_id")
    with_role = tagged.join(queries.select("query_id", "role_name"), "query_id")
    return with_role.groupBy(
        "tag_name", "tag_value", F.col("object_name").alias("table_name"), "role_name"
    ).agg(F.min("query_id").alias("query_id")).select(
        "tag_name", "tag_value", "query_id", "table_name", "role_name"
    )


def tagged_access_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_access_audit(
        read_table(spark, tables_dir, "object_tags"),
        read_table(spark, tables_dir, "query_history"),
        read_table(spark, tables_dir, "access_history"),
    )


_READS_SQL = """
WITH ex AS (
  SELECT query_id, query_start_time, user_name, base_objects_accessed AS arr,
         unnest(generate_series(1, len(base_objects_accessed))) AS i
  FROM access_history
), reads AS (
  SELECT query_id, query_start_time, user_name, i - 1 AS element_index,
         arr[i].objectDomain AS object_domain, arr[i].objectId AS object_id,
         arr[i].objectName AS object_name
  FROM ex
)
"""

TAGGED_ACCESS_AUDIT_SQL = (
    _READS_SQL
    + """
SELECT t.tag_name, t.tag_value, min(r.query_id) AS query_id, r.object_name AS table_name, q.role_name
FROM reads r
JOIN object_tags t ON t.object_id = r.object_id AND t.tag_value = 'Confidential'
JOIN query_history q ON q.query_id = r.query_id
GROUP BY t.tag_name, t.tag_value, r.object_name, q.role_name
"""
)


def tagged_access_detail(tags: DataFrame, queries: DataFrame, access: DataFrame, value: str = DEFAULT_TAG_VALUE) -> DataFrame:
    """Every (query, object) read of an object carrying ``value``, with the
    query's role (NULL if the query is unknown), user and start time."""
    reads = object_reads(access).where(F.col("object_id").isNotNull())
    tagged_ids = tagged_objects(tags, value).select("object_id").distinct()
    hits = reads.join(tagged_ids, "object_id", "left_semi")
    per_pair = hits.groupBy("query_id", "object_id").agg(
        F.min("object_name").alias("table_name"),
        F.min("user_name").alias("user_name"),
        F.min("query_start_time").alias("query_start_time"),
    )
    return per_pair.join(queries.select("query_id", "role_name"), "query_id", "left").select(
        "query_id", "object_id", "table_name", "role_name", "user_name", "query_start_time"
    )


def tagged_access_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_access_detail(
        read_table(spark, tables_dir, "object_tags"),
        read_table(spark, tables_dir, "query_history"),
        read_table(spark, tables_dir, "access_history"),
    )


TAGGED_ACCESS_DETAIL_SQL = (
    _READS_SQL
    + """
, hits AS (
  SELECT query_id, object_id, min(object_name) AS table_name, min(user_name) AS user_name,
         min(query_start_time) AS query_start_time
  FROM reads
  WHERE object_id IN (SELECT object_id FROM object_tags WHERE tag_value = 'Confidential')
  GROUP BY query_id, object_id
)
SELECT h.query_id, h.object_id, h.table_name, q.role_name, h.user_name, h.query_start_time
FROM hits h LEFT JOIN query_history q ON q.query_id = h.query_id
"""
)


def access_objects_flat(access: DataFrame) -> DataFrame:
    """One row per accessed object of each distinct access record."""
    return object_reads(access.dropDuplicates(["query_id"])).select(
        "query_id", "element_index", "object_domain", "object_id", "object_name"
    )


def access_objects_flat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_objects_flat(read_table(spark, tables_dir, "access_history"))


ACCESS_OBJECTS_FLAT_SQL = """
WITH d AS (SELECT DISTINCT ON (query_id) * FROM access_history),
ex AS (
  SELECT query_id, base_objects_accessed AS arr, unnest(generate_series(1, len(base_objects_accessed))) AS i FROM d
)
SELECT query_id, i - 1 AS element_index, arr[i].objectDomain AS object_domain,
       arr[i].objectId AS object_id, arr[i].objectName AS object_name
FROM ex
"""


def orphan_accesses(queries: DataFrame, access: DataFrame) -> DataFrame:
    """Access records whose query id has no row in the query history."""
    arr = F.col("base_objects_accessed")
    return (
        access.join(queries.select("query_id"), "query_id", "left_anti")
        .dropDuplicates(["query_id"])
        .select(
            "query_id",
            "query_start_time",
            "user_name",
            F.when(arr.isNotNull(), F.size(arr)).cast("long").alias("object_count"),
        )
    )


def orphan_accesses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_accesses(read_table(spark, tables_dir, "query_history"), read_table(spark, tables_dir, "access_history"))


ORPHAN_ACCESSES_SQL = """
SELECT DISTINCT ON (query_id) query_id, query_start_time, user_name,
       CAST(len(base_objects_accessed) AS BIGINT) AS object_count
FROM access_history a
WHERE NOT EXISTS (SELECT 1 FROM query_history q WHERE q.query_id = a.query_id)
"""


def role_object_access_counts(queries: DataFrame, access: DataFrame) -> DataFrame:
    """Per (role, object): distinct queries and first/last read time."""
    reads = object_reads(access).where(F.col("object_id").isNotNull())
    return (
        reads.join(queries.select("query_id", "role_name"), "query_id")
        .groupBy("role_name", "object_id")
        .agg(
            F.countDistinct("query_id").alias("queries"),
            F.min("query_start_time").alias("first_read"),
            F.max("query_start_time").alias("last_read"),
        )
    )


def role_object_access_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return role_object_access_counts(read_table(spark, tables_dir, "query_history"), read_table(spark, tables_dir, "access_history"))


ROLE_OBJECT_ACCESS_COUNTS_SQL = (
    _READS_SQL
    + """
SELECT q.role_name, r.object_id, count(DISTINCT r.query_id) AS queries,
       min(r.query_start_time) AS first_read, max(r.query_start_time) AS last_read
FROM reads r JOIN query_history q ON q.query_id = r.query_id
WHERE r.object_id IS NOT NULL
GROUP BY q.role_name, r.object_id
"""
)


def object_distinct_users_approx(access: DataFrame, precision: int = 14) -> DataFrame:
    """Per object: estimate of the distinct users reading it, near exact for small counts.

    The sketch has ``2 ** precision`` buckets.
    """
    return (
        object_reads(access)
        .where(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", precision)).cast("double").alias("approx_users"))
    )


def object_distinct_users_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return object_distinct_users_approx(read_table(spark, tables_dir, "access_history"))


OBJECT_DISTINCT_USERS_EXACT_SQL = (
    _READS_SQL
    + """
SELECT object_id, CAST(count(DISTINCT user_name) AS DOUBLE) AS approx_users
FROM reads WHERE object_id IS NOT NULL GROUP BY object_id
"""
)


def tag_value_variants(tags: DataFrame) -> DataFrame:
    """Tag values written several ways: per tag name and value folded to
    lower case without surrounding spaces, the distinct spellings in use and
    the objects tagged under each.  Exact-match audits miss the other
    spellings, so these are worth fixing at the source."""
    folded = F.lower(F.trim(F.col("tag_value")))
    per_spelling = tags.groupBy("tag_name", folded.alias("folded_value"), "tag_value").agg(
        F.countDistinct("object_id").alias("objects")
    )
    return (
        per_spelling.groupBy("tag_name", "folded_value")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_sort(F.collect_list(F.struct("tag_value", "objects"))).alias("variants"),
        )
        .where(F.col("spellings") > 1)
    )


def tag_value_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_value_variants(read_table(spark, tables_dir, "object_tags"))


def object_access_review(tags: DataFrame, queries: DataFrame, access: DataFrame) -> DataFrame:
    """One line per tagged object: its tags, the roles that read it, how often and when last.

    Reads are counted per object and role set before they meet at the object,
    so an object that most queries read does not gather them in one task.
    """
    tag = F.concat("tag_name", F.lit("="), "tag_value")
    objects = tags.groupBy("object_id").agg(
        F.min("object_name").alias("object_name"), F.array_join(F.array_sort(F.collect_set(tag)), ", ").alias("tags")
    )
    reads = (
        object_reads(access)
        .join(objects.select("object_id"), "object_id", "left_semi")
        .groupBy("object_id", "query_id")
        .agg(F.max("query_start_time").alias("read_at"))
    )
    roles = queries.groupBy("query_id").agg(F.array_sort(F.collect_set("role_name")).alias("roles"))
    by_roles = reads.join(roles, "query_id", "left").groupBy("object_id", "roles").agg(
        F.count(F.lit(1)).alias("queries"), F.max("read_at").alias("last_read")
    )
    every_role = F.array_sort(F.array_distinct(F.flatten(F.collect_set("roles"))))
    usage = by_roles.groupBy("object_id").agg(
        F.nullif(F.array_join(every_role, ", "), F.lit("")).alias("roles"),
        F.sum("queries").alias("queries"),
        F.max("last_read").alias("last_read"),
    )
    return objects.join(usage, "object_id", "left").select(
        "object_id", "object_name", "tags", "roles", F.coalesce("queries", F.lit(0)).alias("queries"), "last_read"
    )


def object_access_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return object_access_review(
        read_table(spark, tables_dir, "object_tags"),
        read_table(spark, tables_dir, "query_history"),
        read_table(spark, tables_dir, "access_history"),
    )


OBJECT_ACCESS_REVIEW_SQL = (
    _READS_SQL
    + """, objects AS (
  SELECT object_id, min(object_name) AS object_name,
         string_agg(DISTINCT tag_name || '=' || tag_value, ', ' ORDER BY tag_name || '=' || tag_value) AS tags
  FROM object_tags GROUP BY object_id
)
SELECT o.object_id, any_value(o.object_name) AS object_name, any_value(o.tags) AS tags,
       string_agg(DISTINCT q.role_name, ', ' ORDER BY q.role_name) AS roles,
       count(DISTINCT r.query_id) AS queries, max(r.query_start_time) AS last_read
FROM objects o LEFT JOIN reads r ON r.object_id = o.object_id LEFT JOIN query_history q ON q.query_id = r.query_id
GROUP BY o.object_id
"""
)
