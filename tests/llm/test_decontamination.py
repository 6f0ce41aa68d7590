import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import decontamination as D
from tessera.llm.fm_index import FMIndex
from tests.llm.conftest import ODD_DOCUMENTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(documents, items, window=10):
    phrases = {}
    for item, text in items:
        words = _words(text)
        if item is not None and words:
            for k in range(max(1, len(words) - window + 1)):
                phrases.setdefault(tuple(words[k : k + window]), set()).add(str(item))
    lengths = {len(p) for p in phrases}
    out = []
    for doc_id, text in documents:
        words, hit, found = _words(text), set(), set()
        for k in range(len(words)):
            for n in lengths:
                held = phrases.get(tuple(words[k : k + n])) if k + n <= len(words) else None
                if held:
                    hit.update(range(k, k + n))
                    found |= held
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def test_index_counts_and_locates_like_a_scan():
    rng = np.random.default_rng(1)
    for symbols in (rng.integers(1, 4, 500), np.ones(40, int), rng.integers(1, 300, 700), np.array([5])):
        index = FMIndex(symbols)
        phrases = np.array([symbols[k : k + 3] for k in range(0, max(1, len(symbols) - 2), 7)] + [[9999] * 3]) if len(symbols) > 2 else np.array([[5], [6]])
        low, high = index.search(phrases)
        for phrase, a, b in zip(phrases, low, high):
            n = len(phrase)
            want = [k for k in range(len(symbols) - n + 1) if (symbols[k : k + n] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_odd_documents_and_items(spark, odd_documents, monkeypatch):
    items = [(3, "thing is on the table and THE rest of it and more"), (20, "it's"), (7, None), (None, "spaces here"), (5, "..."), (6, "café 日本語"), (9, "rest of")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = _expected([r[:2] for r in ODD_DOCUMENTS], items)
    assert sorted(map(tuple, D.passage_report(odd_documents, benchmark).collect()), key=str) == want
    monkeypatch.setattr(D, "BLOCK_WORDS", 3)  # several blocks give the same
    assert sorted(map(tuple, D.passage_report(odd_documents, benchmark).collect()), key=str) == want
    assert D.passage_report(odd_documents.limit(0), benchmark).count() == 0
    assert D.passage_report(odd_documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_stored_documents(spark, sf0001):
    rows = {n: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{n}.parquet").select(k, "text").collect()] for n, k in (("documents", "doc_id"), ("benchmark", "item_id"))}
    want = _expected(rows["documents"], rows["benchmark"])
    assert sorted(map(tuple, D.contaminated_documents_job(spark, sf0001).collect()), key=str) == want
    assert any(r[-1] for r in want)


def test_cut_texts_keep_everything_else(spark):
    documents = spark.createDataFrame([(1, "Before, one two three four. After!"), (2, "One, two, three four"), (3, None), (4, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", "ONE two three FOUR")], "item_id string, text string")
    got = {r.doc_id: r.text for r in D.without_passages(documents, benchmark).orderBy(F.col("doc_id")).collect()}
    assert got == {1: "Before, . After!", 3: None, 4: "clean"}
