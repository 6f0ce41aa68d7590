import re

from tessera.llm import license_scan as L


def _names(text):
    """Words and licence names of a text, place by place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for label, name in L.NAMES for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
    return len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted({f[1] for f in found}))


GPL, BSD, MIT = (next(n for label, n, _ in L.NOTICES if label == name) for name in ("gpl", "bsd", "mit"))

#: Texts made up for the test, with the licences that they hold.
TEXTS = [
    ("Released under the MIT License.", "mit"), ("MIT license, mit-LICENSE and Apache license", "apache,mit"), ("mit der license, general license public", ""),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa"), ("Licensed under CC BY 3.0 and the MIT License", "cc-by,mit"),
    ("A cc by the way.", ""), ("general public license " * 5000, "gpl"), ("Intro words. " * 30 + BSD + ":\n1. Redistributions", "bsd"),
    (BSD.replace("are permitted", "are hereby kindly permitted").replace("or without ", ""), "bsd"), (f"{GPL}\n\n{MIT} and {BSD}", "bsd,gpl,mit"),
    (GPL.replace("General", "Lesser General").replace("program", "library").replace("version 3", "version 2.1"), "gpl,lgpl"),
    ("The following conditions are met by source and binary forms of speech.", ""), ("permission is granted free of charge", ""), ("", ""), (None, ""), ("İMIT\x00license É", ""),
]


def test_names_and_notices(spark):
    documents = spark.createDataFrame([(k, t, "x") for k, (t, _) in enumerate(TEXTS + TEXTS[:2])], "doc_id long, text string, labels string").repartition(3)
    got = {r.doc_id: r for r in L.license_report(documents).collect()}
    assert len(got) == len(TEXTS) + 2
    for k, (text, labels) in enumerate(TEXTS + TEXTS[:2]):
        r = got[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _names(text), text
        assert r.labels == labels, text
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(labels)
    assert L.license_report(documents.limit(0)).count() == 0


def test_places_of_notices(spark):
    text = f"one two {BSD} three. {BSD}"
    n = len(BSD.split())
    found = L.scan_licenses(spark.createDataFrame([("a", text)], "doc_id string, text string")).first().found
    assert [(f.label, f.by, f.first, f.end, round(f.score, 6)) for f in found] == [("bsd", "notice", 2, 2 + n, 1), ("bsd", "notice", 3 + n, 3 + 2 * n, 1)]


def test_stored_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    got = L.licensed_documents_job(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _names(texts[r.doc_id])
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert ("cc-by-nc" in r.labels) == ("CC BY-NC" in (texts[r.doc_id] or ""))
