import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import source_divergence as S


def _audit(rows, least, top):
    """The same audit in plain Python, every term of every source in turn."""
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang, source].update(words)
        holders[lang].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        terms = [t for t, n in holders[lang].items() if n >= least]
        sources = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(count):
            n = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 2) // (n + 2 * len(terms)) for t in terms}

        share = {s: shares(c) for s, c in sources.items()}
        usual = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(sum((share[s][t] - share[o][t]) ** 2 // (share[s][t] + share[o][t]) for t in terms), o) for o in sources if o != s]
            apart = [((share[s][t] - usual[t]) ** 2 // (share[s][t] + usual[t]), t) for t in terms if sources[s][t] and share[s][t] > usual[t]]
            for part, found in (("pair", pairs), ("term", apart)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found[: None if part == "pair" else top], 1)]
    return sorted(out)


#: Texts made up for the test: shared and own terms, odd characters, nulls, groups without terms.
ROWS = [
    ("en", "a", "The cat, the CAT and the dog!"), ("en", "a", "the cat sat"), ("en", "b", "a dog and a bird"), ("en", "b", None), ("en", None, "the the 12 the_end"),
    ("en", "empty", "12 34 ..."), ("en", "empty", ""), (None, None, None), ("fr", "a", "été İ É\x00été naïve"), ("fr", "b", "été x"), ("de", "only", "ein Wort"),
    ("en", "a", "the cat sat"), ("en", "long", "cat " * 50_000 + "x" * 70_000), ("xx", "a", "one"), ("xx", "b", "two"), ("", "", "\U0001f600 zebra Zebra"),
]


@pytest.mark.parametrize("least, cells", [(1, 5), (2, 1_000_000)])
def test_same_as_plain_python(spark, least, cells):
    documents = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "lang string, source string, text string, term string, n int").repartition(3)
    got = S.audit_sources(documents, least, 3, cells)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == _audit(ROWS, least, 3)
    assert S.audit_sources(documents.limit(0)).count() == 0


def test_counts_passed_on_early_add_up(spark):
    documents = spark.createDataFrame(ROWS, "lang string, source string, text string")
    rows = [sorted(map(tuple, S.count_terms(documents, n).collect())) for n in (0, 10**6)]
    assert rows[0] == rows[1]


def test_stored_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in documents.select("lang", "source", "text").collect()]
    assert sorted(tuple(r) for r in S.source_divergence_job(spark, sf001).collect()) == _audit(rows, S.MIN_DOCUMENTS, S.TOP_TERMS)
