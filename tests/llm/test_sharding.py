import zlib
from collections import Counter, defaultdict

from tessera.llm import sharding as S
from tests.llm.conftest import ODD_DOCUMENTS


def _shards(df):
    slots, sizes = defaultdict(list), Counter()
    for r in df.collect():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.bytes
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_odd_documents_keep_every_row(spark, odd_documents):
    got = S.assign_shards(odd_documents, 4)
    assert sorted(map(str, got.select("doc_id", "text").collect())) == sorted(map(str, odd_documents.select("doc_id", "text").collect()))
    assert _shards(got).total() == sum(len((r[1] or "").encode()) + 1 for r in ODD_DOCUMENTS)
    assert S.assign_shards(odd_documents.limit(0)).count() == 0


def test_shards_stay_even_under_a_much_copied_text(spark):
    rows = [(i, "one text " * 20 if i % 3 else f"text {i} " * (1 + i % 50)) for i in range(6000)]
    sizes = _shards(S.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)))
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.05 * min(sizes.values())


def test_stored_documents(spark, sf001):
    rows = S.sharded_documents_job(spark, sf001).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= max(map(len, texts.values())) + 2 * sizes.total() // 1024
