"""Cutting a document table into shards of nearly equal size in bytes.

Documents are put in the order of a key that scatters texts but keeps equal
texts together.  Splitters drawn from a sample of keys, weighted by size, cut
that order into many ranges.  Every range is measured; one that is too full,
as a much-copied text makes it, is cut further.  Neighbouring ranges then fill
the shards one after the other.  Only the ranges' sizes reach the driver, and
a document is moved once, with the others of its range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize, read_table

SHARDS = 16
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
RANGE_BYTES = 256 << 20  # a fuller range is cut further
ID_BITS = 24  # key bits that tell documents with equal texts apart


def sharding_key(text: Column, doc_id: Column) -> Column:
    """A number that scatters texts; copies of a text lie side by side."""
    low = (1 << ID_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def _splitters(keys: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the order into ranges of about equal size."""
    share = total / (ranges * SAMPLES_PER_RANGE)
    # A document is drawn with a chance in proportion to its size, one larger than a share always.
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = keys.where(draw < F.col("bytes") / F.lit(share)).select("key", F.greatest("bytes", F.lit(share)).alias("weight"))
    cuts, held = [], 0.0
    for key, weight in sorted(tuple(r) for r in drawn.collect()):  # about SAMPLES_PER_RANGE for each range
        held += weight
        if held >= total / ranges * (len(cuts) + 1) and (not cuts or key > cuts[-1]):
            cuts.append(key)
    return cuts


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many splitters are at or below the key, found in two steps."""
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    groups = [cuts[k : k + width] for k in range(0, len(cuts), width)]
    heads = F.array(*[F.lit(g[0]) for g in groups])
    group = F.size(F.filter(heads, lambda c: c <= key))
    table = F.array(*[F.array(*[F.lit(c) for c in g]) for g in groups])
    return F.when(group == 0, 0).otherwise((group - 1) * width + F.size(F.filter(F.get(table, group - 1), lambda c: c <= key)))


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, text, bytes, shard, slot)`` for every row of ``documents(doc_id, text)``.

    ``bytes`` is the UTF-8 size of the text (a null text has none) plus 1.
    Shards run from 0 and differ by at most two ranges or one document in
    bytes; slots number a shard's documents from 0.  Repeated rows get a slot
    each.  Equal texts share a shard unless a boundary falls among them.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    documents = documents.withColumn("key", sharding_key(F.col("text"), F.col("doc_id")))
    keys = materialize(documents.select("key", "bytes"), spark, "shard-keys")
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    cuts = _splitters(keys, total, shards * RANGES_PER_SHARD) if total else []

    ranged = _range_of(F.col("key"), cuts)
    full = keys.groupBy(ranged.alias("range")).agg(F.sum("bytes").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
    most = max(1, min(RANGE_BYTES, 2 * total // (shards * RANGES_PER_SHARD)))
    full = full.where(F.col("bytes") > most).select(
        F.col("range").alias("_range"), F.ceil(F.col("bytes") / most).alias("parts"), F.col("low").cast("double"), F.col("high").cast("double")
    )

    def in_parts(rows: DataFrame) -> DataFrame:
        """Rows with their range, and their part of it where it is too full."""
        rows = rows.withColumn("range", ranged).join(F.broadcast(full), F.col("range") == F.col("_range"), "left")
        place = (F.col("key") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1.0))
        return rows.withColumn("part", F.coalesce(F.least(F.floor(place * F.col("parts")), F.col("parts") - 1), F.lit(0))).drop("_range", "parts", "low", "high")

    # One row for each part: at most (2 + total / most) and the number of ranges.
    parts = in_parts(keys).groupBy("range", "part").agg(F.sum("bytes").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("_bytes").over(before), F.lit(0)) + F.col("_bytes") / 2
    parts = parts.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("range", "part", "shard", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))

    own = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text")
    numbered = in_parts(documents).withColumn("_number", F.row_number().over(own) - 1)
    return numbered.join(F.broadcast(parts), ["range", "part"]).select(
        "doc_id", "text", "bytes", "shard", (F.col("_first") + F.col("_number")).cast("long").alias("slot")
    )


def sharded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table in 16 shards, with a checksum of each text (0 for a null one)."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.col("bytes").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
