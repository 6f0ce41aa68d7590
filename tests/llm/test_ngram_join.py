import random

import pytest

from tessera.llm import ngram_join as J
from tests.llm.conftest import ODD_DOCUMENTS


def _expected(rows, similarity=0.8):
    """Classes and links by comparing all different texts."""
    sets = {i: frozenset(J.ngram_set(t).tolist()) for i, t in rows if i is not None}
    texts = {s for s in sets.values() if s}
    near = {a: [b for b in texts if a != b and len(a & b) >= similarity * len(a | b)] for a in texts}
    ids = {s: min(i for i, x in sets.items() if x == s) for s in texts}
    label = {}
    for start in sorted(texts, key=ids.get):
        stack = [start]
        while stack:
            s = stack.pop()
            if s not in label:
                label[s] = ids[start]
                stack += near[s]
    return {i: (label.get(s, i), len(near.get(s, []))) for i, s in sets.items()}


def _found(df):
    return {r.doc_id: (r.class_id, r.n_links) for r in df.collect() if r.doc_id is not None}


def test_band_choice_reaches_the_recall():
    bands, rows = J.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= J.MAX_HASHES and rows > 3


@pytest.mark.parametrize("block", [400, 7])
def test_groups_of_copies_and_chains(spark, monkeypatch, block):
    monkeypatch.setattr(J, "BLOCK_TEXTS", block)
    rng = random.Random(4)
    words = [f"w{k}" for k in range(3000)]
    base = [rng.choices(words, k=120) for _ in range(25)]
    rows = [" ".join(x) for x in base]
    for k in range(60):  # one large group, each text with a changed word
        rows.append(" ".join([*base[0][:k], "new" + str(k), *base[0][k + 1 :]]))
    rows += [" ".join(base[1][: 120 - 4 * k]) for k in range(12)]  # a chain whose ends differ
    rows += [rows[2]] * 5 + ["Few words", "few WORDS!"]
    rows = list(enumerate(rows))
    got = J.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert _found(got) == _expected(rows)


def test_odd_and_stored_documents(spark, odd_documents, sf0001):
    got = J.duplicate_classes(odd_documents)
    assert got.count() == len(ODD_DOCUMENTS)
    assert _found(got) == _expected([r[:2] for r in ODD_DOCUMENTS])
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert _found(J.duplicate_classes_job(spark, sf0001)) == _expected(rows)
    assert J.duplicate_classes(odd_documents.limit(0)).count() == 0
