import re
from collections import Counter

from tessera.llm import quality_rules as Q
from tests.llm.conftest import ODD_DOCUMENTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(doc_id, text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)


def _measured(df):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return sorted((tuple(r) for r in df.select(names).collect()), key=str)


def test_measures_equal_a_plain_count(spark, odd_documents, sf001):
    assert _measured(Q.judge_documents(odd_documents)) == sorted((_expected(*r[:2]) for r in ODD_DOCUMENTS), key=str)
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert _measured(Q.judged_documents_job(spark, sf001)) == sorted((_expected(*r) for r in stored), key=str)
    assert Q.judge_documents(odd_documents.limit(0)).count() == 0


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "Subscribe now and get all our news by mail, page {}."
    own = [" ".join(chr(97 + i % 26) * (2 + i // 26) + chr(97 + j) for j in range(12)) for i in range(30)]
    rows = [(i, f"{own[i]}\n{notice.format(i)}", "a") for i in range(30)]  # a notice under different texts
    rows += [(100, f"{own[0]} tail\n" + "\n".join([notice.format(7)] * 3), "a")]  # little else than notices
    rows += [(200 + i, "\n".join(own[5:9]), "a") for i in range(40)]  # copies of one text
    rows += [(300, f"{own[1]}\n{notice.format(1)}", None)]  # another source
    judged = Q.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), least=20, share=0.1)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert not kept.pop(100) and all(kept.values())
    texts = {r.doc_id: r.text for r in Q.without_boilerplate(judged).collect()}
    assert texts[3] == own[3] and texts[205] == "\n".join(own[5:9]) and texts[300] == rows[-1][1] and 100 not in texts


def _own_lines(n):
    """Different lines of 24 made-up words."""
    return [" ".join(chr(97 + i % 26) * (2 + i // 26) + chr(97 + j) for j in range(24)) for i in range(n)]


def test_lines_count_by_the_documents_that_hold_them(spark):
    own = _own_lines(90)
    notice = "All rights are with the author.\nCopies need a written permit.\nAsk the office for one."
    header = "The Daily Example\nNews from here and there"
    refrain = "and so we sing along"
    rows = [(i, f"{own[i]}\n{notice}", "a") for i in range(25)]
    rows += [(100 + i, f"{header}\n{own[30 + i]}", "a") for i in range(25)]
    rows += [(200, "\n".join(f"{line}\n{refrain}" for line in own[60:85]), "a"), (201, f"{own[85]}\n{refrain}", "a")]
    texts = {r.doc_id: r.text for r in Q.without_boilerplate(Q.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()}
    assert texts == {i: own[i] for i in range(25)} | {100 + i: own[30 + i] for i in range(25)} | {r[0]: r[1] for r in rows[50:]}


def test_known_copies_are_no_boilerplate(spark):
    own = _own_lines(10)
    rows = [(i, "\n".join(line + " x" * (i // 10 + 1) if k == i % 10 else line for k, line in enumerate(own)), "a") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    alike = documents.selectExpr("doc_id", "0L AS class_id", "'other' AS source")
    assert {tuple(r) for r in Q.judge_documents(documents, alike=alike).select("kept", "lost_words").distinct().collect()} == {(True, 0)}
    assert not any(r.kept for r in Q.judge_documents(documents).collect())


def test_near_copies_share_a_class(spark):
    own = _own_lines(60)  # made-up texts: near copies of one, and different ones under a common notice
    rows = [(i, "\n".join(line + " more" * (i // 10 + 1) if k == i % 10 else line for k, line in enumerate(own[:10])), "a") for i in range(30)]
    rows += [(100 + i, f"Ask the office for a written permit.\n{own[20 + i]}", "a") for i in range(30)]
    rows += [(200, None, "a"), (201, "", None), (None, rows[0][1], "a")]
    found = Q.near_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted((r[0] for r in rows), key=str)
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert len({classes[i] for i in range(30)}) == 1
    assert len({classes[i] for i in [0, *range(100, 130)]}) == 31


def test_documents_of_little_but_boilerplate_are_rejected(spark):
    lines = _own_lines(3)
    shared = "\n".join(" ".join(line.split()[:10]) for line in lines)
    rows = [(i, f"{shared}\nmy own words q{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}", "a") for i in range(1000)]
    judged = Q.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {tuple(r) for r in judged.select("kept", "lost_words", "n_words").distinct().collect()} == {(False, 30, 34)}


def _boilerplate(rows, least, share):
    """Lines of each source that too many different texts hold, one by one."""
    texts, sizes = {}, {}
    for _, text, source in rows:
        lines = frozenset(re.sub(r"[0-9 \t-\r]+", " ", line).lower().strip(" ") for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line))
        texts.setdefault(source, set()).add(lines)
        sizes[source] = sizes.get(source, 0) + 1
    return {(s, line) for s, held in texts.items() for line in set().union(*held) if sum(line in t for t in held) > max(least, share * sizes[s])}


def test_lines_over_the_limit_equal_a_plain_count(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source")
    rows = [tuple(r) for r in documents.collect()]
    want = _boilerplate(rows, 3, 0.002)
    assert want
    judged = Q.judge_documents(documents, least=3)
    for r in judged.collect():
        lines = {re.sub(r"[0-9 \t-\r]+", " ", line).lower().strip(" ") for line in (r.text or "").split("\n")}
        assert len(r.removed or []) == sum((r.source, line) in want for line in lines)


def test_paragraph_breaks_stay_when_boilerplate_goes(spark):
    own = _own_lines(50)
    rows = [(i, f"{own[i]}\n\n{own[25 + i]}\n \nAsk the office for more.\n", "a") for i in range(25)]
    judged = Q.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in Q.without_boilerplate(judged).collect()} == {i: f"{own[i]}\n\n{own[25 + i]}\n \n" for i in range(25)}
