"""Near-duplicate documents: pairs whose word n-gram sets have a Jaccard similarity over a threshold.

Each text gets a MinHash signature cut into bands.  Texts that agree on a band
share a bucket, and only texts in one bucket are compared, on their full
n-gram sets.  Equal sets are one text from the start, so exact copies cost
nothing.  Large buckets are cut into blocks, and each pair of blocks is a task
of its own that returns counts and one link per text, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import words_of
from tessera.operators.components import star_links
from tessera.session import materialize, read_table

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999  # chance that a pair at the threshold shares a bucket
MAX_HASHES = 100
BLOCK_TEXTS = 400  # texts compared with as many others in one task

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the most rows (fewest false candidates) that reach the recall with so many hashes."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        agree = similarity**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTOR
    x = (x ^ (x >> np.uint64(29))) * _FACTOR
    return x ^ (x >> np.uint64(32))


def ngram_set(text: str | None, n: int = NGRAM) -> np.ndarray:
    """Sorted 64-bit hashes of the text's word n-grams; a shorter text is one n-gram, a wordless one has none."""
    from xxhash import xxh3_64_intdigest

    words = words_of((text or "").lower())
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    if n == 0:
        return hashes
    grams = hashes[: len(words) - n + 1].copy()
    for k in range(1, n):
        grams = _mix(grams) + hashes[k : len(words) - n + 1 + k]
    return np.unique(_mix(grams))


def _signature(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash for each band."""
    factors = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for k in range(0, len(grams), 4096):
        np.minimum(least, (factors[:, None] * grams[None, k : k + 4096]).min(axis=1), out=least)
    least = least.reshape(bands, rows)
    band = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        band = _mix(band) + least[:, k]
    return _mix(band).view(np.int64)


def signatures(documents: DataFrame, bands: int, rows: int, n: int = NGRAM) -> DataFrame:
    """``(doc_id, key, bands)``; ``key`` identifies the n-gram set and is null for a wordless text."""

    def sign(batches):
        from xxhash import xxh3_128_digest

        for batch in batches:
            keys, signed = [], []
            for text in batch.column(1):
                grams = ngram_set(text.as_py(), n)
                keys.append(xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                signed.append(_signature(grams, bands, rows) if len(grams) else None)
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.binary()), pa.array(signed, pa.list_(pa.int64()))], ["doc_id", "key", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, key binary, bands array<long>")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    often = times[place] > 1
    owner, place = owner[often], column[place[often]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], place[a:b] - first] = 1
        shared += held @ held.T
    return shared


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the texts of one bucket, or of two blocks of it."""
    keys = table["key"].to_pylist()
    first = {key: k for k, key in reversed(list(enumerate(keys)))}  # a repeated document counts once
    rows = sorted(first.values())
    keys = [keys[k] for k in rows]
    grams = [np.frombuffer(table["grams"][k].as_py(), np.uint64) for k in rows]
    block = table["block"].to_numpy()[rows]
    bucket, low, high = (table[c][0].as_py() for c in ("bucket", "low", "high"))
    shared, sizes = _common(grams), np.array([len(g) for g in grams], np.float32)
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= block[:, None] != block[None, :]
    if linked.any():  # a pair counts in the first bucket that it shares
        earlier = [np.array([b for b in table["buckets"][k].as_py() if b < bucket], np.int64) for k in rows]
        linked &= _common(earlier) == 0
    label = np.arange(len(keys))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(keys)).min(axis=1, initial=len(keys)))
        if (lower == label).all():
            break
        label = lower
    some = np.flatnonzero(linked.any(axis=1)).tolist()
    return pa.table({
        "a": pa.array([keys[k] for k in some], pa.binary()), "b": pa.array([keys[label[k]] for k in some], pa.binary()),
        "n_links": pa.array([int(linked[k].sum()) for k in some], pa.int64()),
    })


def similar_texts(documents: DataFrame, signed: DataFrame, similarity: float = SIMILARITY, n: int = NGRAM) -> DataFrame:
    """``(a, b, n_links)``: for texts ``a`` with links, how many, and a text ``b`` connected to it.

    A text may have several rows; its links are their sum.  ``signed`` is the
    stored result of :func:`signatures` for ``documents``.
    """
    texts = signed.where("key is not null and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("_id"), F.any_value("bands").alias("bands"))
    placed = texts.select("key", "_id", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("key")).alias("_members"), F.min("_id").alias("_first")
    ).where("size > 1")
    # Buckets with the same members find the same pairs: one of them is enough.
    buckets = buckets.groupBy("size", "_members", "_first").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    members = placed.join(buckets, "bucket").groupBy("key", "_id").agg(F.collect_list(F.struct("bucket", "size")).alias("_buckets"))

    def with_grams(batches):
        from xxhash import xxh3_128_digest

        for batch in batches:
            grams = [ngram_set(t.as_py(), n).tobytes() for t in batch.column(2)]
            # documents that share an id may have other texts
            same = [xxh3_128_digest(g) == key for g, key in zip(grams, batch.column(0).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(grams, pa.binary())], ["key", "_buckets", "grams"]).filter(pa.array(same, pa.bool_()))

    fetched = documents.select("doc_id", "text").join(members, F.col("doc_id") == F.col("_id")).select("key", "_buckets", "text")
    grams = fetched.mapInArrow(with_grams, "key binary, _buckets array<struct<bucket:long,size:long>>, grams binary")
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    rows = (
        grams.select("key", "grams", F.col("_buckets.bucket").alias("buckets"), F.inline("_buckets"))
        .withColumn("block", F.pmod(F.xxhash64("key"), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
        .select("bucket", "low", "high", "block", "key", "buckets", "grams")
    )
    return rows.groupBy("bucket", "low", "high").applyInArrow(lambda table: _compare(table, similarity), "a binary, b binary, n_links long")


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, n: int = NGRAM) -> DataFrame:
    """``(doc_id, class_id, n_links, n_copies)`` for every row of ``documents(doc_id, text)``.

    ``class_id`` is the smallest ``doc_id`` among the documents connected to
    this one by similar or equal texts.  ``n_links`` counts the different texts
    similar to this one, ``n_copies`` the other documents with the same n-gram
    set.  A null or wordless text and a document without an id are alone in
    their class.
    """
    spark = documents.sparkSession
    bands, rows = choose_bands(similarity, recall)
    signed = materialize(signatures(documents, bands, rows, n), spark, "text-signatures")
    links = materialize(similar_texts(documents, signed, similarity, n), spark, "text-links")
    per_text = signed.where("key is not null and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("_id"), (F.count(F.lit(1)) - 1).alias("n_copies"))
    stars = star_links(links.select("a", "b"))
    linked = (
        per_text.join(links.groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("n_links")), "key", "left")
        .join(stars.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    )
    classes = linked.groupBy("component").agg(F.min("_id").alias("class_id"))
    linked = linked.join(classes, "component").select("key", "class_id", "n_links", "n_copies")
    found = signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("key")).alias("key")).join(linked, "key", "left")
    return found.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
    )


def duplicate_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
