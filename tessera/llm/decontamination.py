"""Finding and cutting out benchmark passages in training documents.

Each task indexes its documents in shards: the words of a shard become
numbers in an FM-index (:mod:`tessera.llm.fm_index`), every test phrase is
searched in it, and the places found are merged into spans.  Documents are
never shuffled.  Only stretches of words that all occur in the benchmark are
indexed, since no phrase can lie anywhere else.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fm_index import FMIndex
from tessera.session import read_table

WINDOW = 10
SHARD_BYTES = 4 << 20  # text indexed at once
BLOCK_WORDS = 2_000_000  # benchmark words broadcast at once

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes as words see them: A-Z lower-cased, digits, letters and non-ASCII kept, all others a space.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_DOCUMENT_END = b"|"  # never part of a word


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_AS_WORDS).split()


def _phrases(items: list[tuple[str, list[bytes]]], window: int) -> dict:
    """Word numbers, and the phrases by length as (numbers, items that hold each)."""
    number: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = {}
    for item, words in items:
        ids = [number.setdefault(w, len(number) + 2) for w in words]
        for k in range(max(1, len(ids) - window + 1)):
            holders.setdefault(tuple(ids[k : k + window]), set()).add(item)
    by_length: dict[int, tuple[list, list]] = {}
    for phrase, held_by in holders.items():
        phrases, held = by_length.setdefault(len(phrase), ([], []))
        phrases.append(phrase)
        held.append(sorted(held_by))
    return {"number": number, "phrases": {n: (np.array(p, np.int64), h) for n, (p, h) in by_length.items()}}


def _blocks(benchmark: DataFrame, window: int):
    """The benchmark's phrases in blocks of a bounded number of words."""
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row[1])
        if row[0] is None or not words:
            continue
        items.append((row[0], words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield _phrases(items, window)
            items, size = [], 0
    yield _phrases(items, window)


def _stretches(ids: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Runs of benchmark words (numbers over 1) that are long enough for a phrase."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 1, [0]]).astype(np.int8)))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least]


def _find(ids: np.ndarray, block: dict) -> tuple[np.ndarray, np.ndarray, list]:
    """Start and end of every phrase occurrence in ``ids``, and the items that hold the phrase."""
    none = np.zeros(0, np.int64)
    if not block["phrases"]:
        return none, none, []
    places: dict[bytes, list[int]] = {}  # equal stretches are indexed once
    for a, b in _stretches(ids, min(block["phrases"])):
        places.setdefault(ids[a:b].tobytes(), []).append(a)
    if not places:
        return none, none, []
    runs = [np.frombuffer(run, np.int64) for run in places]
    text = np.concatenate([part for run in runs for part in (run, [1])])
    run_start = np.cumsum([0, *(len(run) + 1 for run in runs)])
    copies = list(places.values())
    index = FMIndex(text)
    present = np.zeros(len(block["number"]) + 2, bool)
    present[text] = True
    starts, ends, items = [none], [none], []
    for length, (phrases, held) in block["phrases"].items():
        chosen = np.flatnonzero(present[phrases].all(axis=1))
        low, high = index.search(phrases[chosen])
        times = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]) if len(low) else low, times) + np.arange(times.sum())
        found = np.repeat(chosen, times)
        at = index.locate(rows)
        run = np.searchsorted(run_start, at, "right") - 1
        repeats = np.array([len(c) for c in copies])[run]
        spread = np.fromiter(chain.from_iterable(copies[r] for r in run.tolist()), np.int64, int(repeats.sum()))
        begin = spread + np.repeat(at - run_start[run], repeats)
        starts.append(begin)
        ends.append(begin + length)
        items.extend(held[k] for k in np.repeat(found, repeats).tolist())
    return np.concatenate(starts), np.concatenate(ends), items


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _search_shard(texts: list[str | None], block: dict) -> list[tuple[int, list, set]]:
    """Words, merged spans of hit words and items found, for each text."""
    number = block["number"]
    words = (b" " + _DOCUMENT_END + b" ").join((t or "").encode("utf-8", "replace").translate(_AS_WORDS) for t in texts).split()
    # 0: a word that the benchmark lacks, 1: end of a document
    ids = np.fromiter((number.get(w, 0) for w in words), np.int64, len(words))
    document_ends = np.append(np.flatnonzero(ids == 1), len(ids))
    document_starts = np.concatenate([[0], document_ends[:-1] + 1])
    out = [(int(b - a), [], set()) for a, b in zip(document_starts, document_ends)]
    starts, ends, items = _find(ids, block)
    document = np.searchsorted(document_starts, starts, "right") - 1
    seen = set()
    for d, a, b, held in zip(document.tolist(), starts.tolist(), ends.tolist(), items):
        begin = int(document_starts[d])
        out[d][1].append((a - begin, b - begin))
        if (d, id(held)) not in seen:
            seen.add((d, id(held)))
            out[d][2].update(held)
    return [(n, _merge(spans), found) for n, spans, found in out]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with the benchmark passages found in each.

    ``documents(doc_id, text)`` gives ``(doc_id, text, n_words, spans, items)``:
    ``spans`` lists the merged word ranges ``(first, end)`` that lie in an
    occurrence of ``window`` consecutive words of an item, ``items`` the sorted
    ids of the items concerned.  An item of fewer words is one phrase.  Null and
    wordless texts have no words and no spans; repeated rows are searched each;
    items without an id or without words find nothing.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.array().cast("array<struct<first:long,end:long>>"), "items": F.array().cast("array<string>"),
    })
    names = found.columns
    span_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    for block in _blocks(benchmark, window):
        block["number"][_DOCUMENT_END] = 1
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def search(batches, shared=shared):
            for batch in batches:
                sizes = np.cumsum([len(t.as_py() or "") for t in batch.column(1)]) // SHARD_BYTES
                cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
                for a, b in zip(cuts, cuts[1:]):
                    shard = batch.slice(a, b - a)
                    results = _search_shard(shard.column(1).to_pylist(), shared.value)
                    earlier = zip(shard.column(3).to_pylist(), shard.column(4).to_pylist())
                    spans, items = [], []
                    for (_, new_spans, new_items), (old_spans, old_items) in zip(results, earlier):
                        merged = _merge(new_spans + [(s["first"], s["end"]) for s in old_spans])
                        spans.append([{"first": x, "end": y} for x, y in merged])
                        items.append(sorted(new_items.union(old_items)))
                    columns = [pa.array([r[0] for r in results], pa.int64()), pa.array(spans, span_type), pa.array(items, pa.list_(pa.string()))]
                    yield pa.record_batch([shard.column(0), shard.column(1), *columns], names)

        found = found.mapInArrow(
            search, f"doc_id {kind}, text string, n_words long, spans array<struct<first:long,end:long>>, items array<string>"
        )
    return found


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text)`` with the benchmark passages cut out; a document left without a word by that goes."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            texts = [
                cut_spans(t, [(s["first"], s["end"]) for s in spans]) if spans else t
                for t, spans in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())
            ]
            keep = [not spans or bool(words_of(t)) for t, spans in zip(texts, batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"]).filter(pa.array(keep, pa.bool_()))

    return find_passages(documents, benchmark, window).mapInArrow(cut, f"doc_id {kind}, text string")


def passage_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every document."""
    found = find_passages(documents, benchmark, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return passage_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
