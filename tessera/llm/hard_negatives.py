"""Mining hard negatives for training embedding models.

For an anchor and a similar row of its label (a positive), hard negatives are
the rows of other labels that come nearest to the positive's score without
coming so near that they are probably positives themselves.

Rows are spread over shards by a hash of their id, so equal or crowded vectors
never meet in one task.  Each shard is an inverted multi-index
(:mod:`tessera.llm.multi_index`) that an anchor visits from its best cell on,
until no later row can enter the result.  The shards' best rows together hold
the exact result.  Anchors meet shards in blocks, so a task holds a bounded
number of both.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.multi_index import MultiIndex, learn_codes
from tessera.session import materialize

STEPS = 256  # a component of 1 in whole numbers
POSITIVES = 5
NEGATIVES = 10
SCORE_PERCENT = (30, 90)  # of the positive's score, that a negative may have
CODES = 16  # for each half
SAMPLED_ROWS = 5_000  # that the codebooks are learned from
SHARD_ROWS, BLOCK_ANCHORS = 50_000, 20_000  # in one task
ANY_SCORE = np.iinfo(np.int64).max


def _usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """One row of whole numbers for each id; see :func:`mine_hard_negatives`."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * STEPS))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & finite)
    rows = rows.select("vec_id", is_anchor.alias("anchor"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.bool_or("anchor").alias("anchor"), F.min("row").alias("row")).select("vec_id", "anchor", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes, values = pc.list_value_length(column).to_numpy(), column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width)[None, :] < sizes[:, None]] = values
    return matrix


def _found(parts: list[tuple]) -> pa.Table:
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "id", "score"), map(np.concatenate, zip(*parts)))))


def _exact_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The quickest number type that holds all inner products of these whole numbers exactly.

    No sum on the way to a product is larger than the product of the two lengths.
    """
    lengths = [math.sqrt(np.einsum("nd,nd->n", m, m, dtype=np.float64).max()) for m in (vectors, queries)]
    largest = 1.01 * lengths[0] * lengths[1]  # with room for rounding
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def _search(rows: pa.Table, anchors: pa.Table, codebooks, n: int, percent: tuple[int, int] | None) -> pa.Table:
    """The shard's best ``n`` rows for each anchor, or for each of an anchor's positives.

    Without ``percent``, these are rows of the anchor's label; with it, rows of
    other labels with such a part of the positive's score.
    """
    width = codebooks[0].shape[1] + codebooks[1].shape[1]
    none = np.zeros(0, np.int64)
    out = [(none,) * 5]
    if not rows.num_rows or not anchors.num_rows:
        return _found(out)
    vectors, ids, labels = _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    queries = _matrix(anchors["vector"], width)
    index = MultiIndex(vectors, codebooks)
    first, second = index.bounds(queries)
    exact = _exact_type(vectors, queries)
    vectors, queries = vectors.astype(exact, copy=False), queries.astype(exact, copy=False)
    for k, (anchor, label) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist())):
        # for each positive, the lowest and highest score that its negatives may have
        if percent is None:
            windows = [(anchor, 0, -ANY_SCORE, ANY_SCORE)]
        else:
            windows = [(p["id"], p["score"], -(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in anchors["positives"][k].as_py()]
        windows = [w for w in windows if w[2] <= w[3]]
        if not windows:
            continue
        positive, positive_score, low, high = np.array(windows, np.int64).T
        found, scores, least = none, none, low.copy()  # least: the score with which a row can still enter a window's result
        for lot, later in index.visit(first[k], second[k]):
            lot = lot[(labels[lot] == label) & (ids[lot] != anchor) if percent is None else labels[lot] != label]
            new = np.einsum("nd,d->n", vectors.take(lot, axis=0), queries[k]).astype(np.int64)
            near = (new >= least.min()) & (new <= high.max())
            found, scores = np.concatenate([found, ids[lot[near]]]), np.concatenate([scores, new[near]])
            order = np.lexsort((found, -scores))
            found, scores = found[order], scores[order]
            starts = np.searchsorted(-scores, -high)
            stops = np.minimum(starts + n, np.searchsorted(-scores, -low, side="right"))
            full = stops - starts == n
            least[full] = scores[stops[full] - 1]
            found, scores = found[: stops.max()], scores[: stops.max()]
            if later < least.min():
                break
        sizes = stops - starts
        best = np.concatenate([np.arange(a, b) for a, b in zip(starts, stops)])
        out.append((np.full(len(best), anchor), np.repeat(positive, sizes), np.repeat(positive_score, sizes), found[best], scores[best]))
    return _found(out)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: tuple[int, int] = SCORE_PERCENT,
    shard_rows: int = SHARD_ROWS, block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors(vec_id, embedding, label)`` that ``is_anchor`` chooses.

    Components are rounded down to whole numbers of 1/256, and scores are their
    exact inner products.  An anchor's positives are the ``positives`` best other
    rows of its label; each gets the ``negatives`` best rows of other labels whose
    score is within ``percent`` of its own.  Equal scores are ordered by id.
    Gives ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Rows with a null id, label, vector or component, or one that is not finite,
    take no part.  Of rows with the same id, the one with the smallest label and
    vector counts.  Shorter vectors are read as ending in zeros.  Scores must fit
    a long.
    """
    spark = vectors.sparkSession
    rows = materialize(_usable(vectors, is_anchor), spark, "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_ROWS).select("vector").toArrow()
    sampled, half = _matrix(sample["vector"], size.width), size.width // 2
    codebooks = learn_codes(sampled[:, :half], CODES), learn_codes(sampled[:, half:], CODES)

    shards = max(spark.sparkContext.defaultParallelism, -(-size.n // shard_rows))
    blocks = max(1, -(-size.anchors // block_anchors))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def search(anchors: DataFrame, n: int, percent: tuple[int, int] | None) -> DataFrame:
        def task(rows: pa.Table, anchors: pa.Table) -> pa.Table:
            return _search(rows, anchors, codebooks, n, percent)

        left = rows.select(part(shards).alias("shard"), every(blocks).alias("block"), "vec_id", "label", "vector").groupBy("shard", "block")
        # new names for the columns, since both sides come from one table
        right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], part(blocks).alias("block"), every(shards).alias("shard")).groupBy("shard", "block")
        found = left.cogroup(right).applyInArrow(task, "anchor_id long, positive_id long, positive_score long, id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    best = search(anchors, positives, None).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    best = materialize(anchors.join(best, "vec_id"), spark, "anchors")
    return search(best, negatives, percent).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
