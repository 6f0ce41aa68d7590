"""Reading one large JSON array in parts.

Spark cuts the file at commas, so every task reads its own range of it, and a
range may start anywhere: inside a string, or deep in an element.  Two facts
per range settle that for all others: whether it turns the inside of strings
into the outside, and by how much it opens or closes brackets in either case.
Adding these up along the file gives every range its starting state, with
which it finds the commas between elements.  An element that reaches over the
end of a range is put together from its pieces.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize

_SPACE = " \t\n\r"


def _marks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``text``: its bytes, how many quotes stand before each, odd or even, and which brackets open or close."""
    plain = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    odd = (np.cumsum(plain == ord('"')) & 1).astype(bool)
    step = np.isin(plain, list(b"[{")).astype(np.int64) - np.isin(plain, list(b"]}"))
    return plain, odd, step


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, dict]]:
    """Parts of the file in order: the range they belong to, their bytes and the other columns' values."""
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        for a, b in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))([0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)])):
            if b > a:
                text = b",".join(batch.column(1).slice(a, b - a).to_pylist()) + b","
                yield int(blocks[a]), text, {name: batch.column(name)[a].as_py() for name in batch.schema.names[2:]}


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range: whether it holds an odd number of quotes, and its brackets if it starts outside or inside a string."""
    found: dict[int, list] = {}
    for block, text, _ in _blocks(batches):
        _, odd, step = _marks(text)
        turned, outside, inside = found.setdefault(block, [False, 0, 0])
        here, there = int(step[~odd].sum()), int(step[odd].sum())
        found[block] = [turned ^ bool(odd[-1]), outside + (there if turned else here), inside + (here if turned else there)]
    rows = [(block, *values) for block, values in found.items()]
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
    yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["block", "turned", "outside", "inside"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of elements in each range, numbered from 0; ``ended`` tells if the element ends with the piece."""
    current, quoted, depth, number, rest = None, False, 0, 0, []

    def pieces(texts: list[bytes], first: int, ended: bool) -> pa.RecordBatch:
        n = len(texts)
        return pa.record_batch(
            [pa.array([current] * n, pa.int64()), pa.array(range(first, first + n), pa.int64()), pa.array(texts, pa.binary()), pa.array([ended] * n, pa.bool_())],
            ["block", "number", "piece", "ended"],
        )

    for block, text, start in _blocks(batches):
        if block != current:
            if current is not None:
                yield pieces([b"".join(rest)], number, False)
            current, quoted, depth, number, rest = block, start["quoted"], start["depth"], 0, []
        plain, odd, step = _marks(text)
        outside = odd == quoted
        depths = depth + np.cumsum(np.where(outside, step, 0))
        ends = np.flatnonzero(outside & (plain == ord(",")) & (depths == 1)).tolist()
        if ends:
            whole = [text[a + 1 : b] for a, b in zip([-1, *ends], ends)]
            whole[0] = b"".join([*rest, whole[0]])
            yield pieces(whole, number, True)
            number, rest, text = number + len(ends), [], text[ends[-1] + 1 :]
        rest.append(text)
        quoted, depth = quoted ^ bool(odd[-1]), int(depths[-1])
    if current is not None:
        yield pieces([b"".join(rest)], number, False)


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """``(element_index, element)`` for the elements of the JSON array that is the file at ``path``.

    ``element`` is the element's exact text, without the white space around it.
    The file must hold one valid array in UTF-8; an empty array has no rows.
    """
    scan = spark.read.option("lineSep", ",").text(path).select(F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("text"))
    ranges = scan.mapInArrow(_summarize, "block long, turned boolean, outside long, inside long")
    # One row for each range of the file from here on.
    ranges = materialize(ranges, spark, "array_ranges")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("quoted", F.coalesce(F.sum(F.col("turned").cast("long")).over(earlier) % 2 == 1, F.lit(False)))
    opened = F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside"))
    starts = ranges.withColumn("opened", opened).select("block", "quoted", F.coalesce(F.sum("opened").over(earlier), F.lit(0)).alias("depth"))

    cut = scan.join(F.broadcast(starts), "block").select("block", "text", "quoted", "depth")
    pieces = materialize(cut.mapInArrow(_cut, "block long, number long, piece binary, ended boolean"), spark, "array_pieces")
    counts = pieces.groupBy("block").agg(F.count_if("ended").alias("n"))
    counts = counts.select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(F.broadcast(counts), "block").select((F.col("before") + F.col("number")).alias("element_index"), "number", "block", "piece", "ended")
    inner = F.col("ended") & (F.col("number") > 0)
    glued = placed.where(~inner).groupBy("element_index").agg(
        F.array_sort(F.collect_list(F.struct("block", "piece"))).alias("pieces"), F.bool_or("ended").alias("ended")
    )
    glued = glued.select("element_index", F.array_join(F.transform("pieces", lambda p: p["piece"].cast("string")), "").alias("element"), "ended")
    elements = placed.where(inner).select("element_index", F.col("piece").cast("string").alias("element"), "ended").union(glued)
    # The array's own brackets stand before its first element and after its last.
    text = F.when(F.col("element_index") == 0, F.regexp_replace("element", r"\A[ \t\n\r]*\[", "")).otherwise(F.col("element"))
    text = F.when(F.col("ended"), text).otherwise(F.regexp_replace(text, r"\][ \t\n\r]*,\z", ""))
    return elements.select("element_index", F.btrim(text, F.lit(_SPACE)).alias("element")).where("element <> ''")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
