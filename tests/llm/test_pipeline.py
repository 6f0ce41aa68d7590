import corpus_pipeline as P


def test_stages_hand_documents_on(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in P.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        assert 0.4 * before < docs.count() <= before
    pieces = P.STAGES[-1][1](spark, docs, sf001)
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_one_row_of_each_class_stays(spark, sf001):
    texts = [" ".join(f"{word}{k}" for k in range(30)) for word in ("red", "blue", "green", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (7, texts[2] + " more"), (5, texts[3]), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = P.keep_one_of_each_class(spark, docs, sf001).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[2], rows[5], rows[6]], key=str)


def test_copies_survive_the_quality_rules(spark, sf001):
    # made-up texts: near copies of one document, and documents of little but a notice
    own = [[f"{a}{b}{c}" for c in "bcdfghjklmnp"] for a in "aeiou" for b in "bcdfgh"]
    copies = ["\n".join(" ".join(line) + (" more" if k == i % 30 else "") for k, line in enumerate(own)) for i in range(60)]
    notice = "\n".join(" ".join(line[:10]) for line in own[:3])
    pages = [f"{notice}\nq{chr(97 + i % 26)} w{chr(97 + i // 26)} e{chr(97 + i % 26)} r{chr(97 + i // 26)} t" for i in range(60)]
    rows = [(i, t, "en", s, len(t)) for i, (t, s) in enumerate([(t, "a") for t in copies] + [(t, "b") for t in pages])]
    rows += [(None, copies[0], "en", "a", 1), (3, copies[3], None, "a", None), (500, None, "en", None, 0), (501, "", "en", "a", 0)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, kept string")
    kept = P.pass_quality_rules(spark, docs, sf001)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*range(60), 3, None], key=str)
    assert P.keep_one_of_each_class(spark, kept, sf001).where("doc_id is not null").count() == 1


def test_quality_rules_are_column_expressions(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    monkeypatch.setattr(type(docs), "mapInArrow", None)
    monkeypatch.setattr(type(docs.groupBy()), "applyInArrow", None)
    assert P.pass_quality_rules(spark, docs, sf001).count()


def test_empty_table(spark, sf001):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in P.STAGES:
        last, docs = docs, stage(spark, docs, sf001)
        assert docs.count() == 0
