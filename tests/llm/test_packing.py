import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import cutting_stock as C
from tessera.llm import packing as P
from tests.llm.conftest import ODD_DOCUMENTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], P.TOKENIZER)


def _check(packed, documents, capacity):
    """Sequences without gaps, and each document's ids in exactly one place."""
    tokenizer = Tokenizer.from_file(PATH)
    sequences, pieces = defaultdict(list), Counter()
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(n for _, n in places) <= capacity
    want = Counter()
    for doc_id, text in documents:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for k in range(0, len(ids), capacity):
            want[doc_id, k, len(ids[k : k + capacity]), zlib.crc32(ids[k : k + capacity].tobytes()), len(ids)] += 1
    assert pieces == want
    assert sorted(sequences) == list(range(len(sequences)))
    return 1 - sum(n for p in sequences.values() for _, n in p) / (capacity * len(sequences))


def test_odd_documents(spark, odd_documents):
    _check(P.pack_documents(odd_documents, PATH, 256), [r[:2] for r in ODD_DOCUMENTS], 256)
    assert P.pack_documents(odd_documents.limit(0), PATH).count() == 0


def test_stored_documents_with_little_padding(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert _check(P.packed_documents_job(spark, sf0001), rows, 4096) < 0.05


def test_plan_holds_every_piece_and_stays_near_the_least_number():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(6.5, 1, 20_000).astype(int) + 1, 4096)
    sizes = C.size_class(lengths, 4096)
    assert (sizes >= lengths).all()
    plan = C.plan(dict(Counter(sizes.tolist())), 4096)
    held = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 4096
        for size in pattern:
            held[size] += times
    assert held == Counter(sizes.tolist())
    assert sum(times for _, times in plan) < 1.02 * lengths.sum() / 4096
    assert C.plan({}, 4096) == [] and C.plan({4096: 3}, 4096) == [((4096,), 3)]
