"""Quality rules for documents: repetition inside a text and boilerplate across texts.

Each text is measured by itself (words, symbols, repeated lines and phrases).
Across texts, every normalised line is hashed and the documents of its source
that hold it are counted.  Lines in too many documents are boilerplate and are
removed; a document that loses most of its words to that is rejected.

A text that was copied a thousand times shares all its lines with its copies
without being boilerplate.  So documents with the same lines count as one, and
so do near copies where the caller knows them; :func:`near_copies` finds them.

Everything is column expressions; only line hashes and counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import star_links
from tessera.session import materialize, read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PHRASE_WORDS = 5
LINE_LIMIT = 20  # documents of one source that may share a line, at least ...
LINE_SHARE = 0.002  # ... or this part of the source's documents
MAX_LOST = 0.5  # part of the words that a document may lose with its boilerplate
SIMILARITY = 0.8  # part of their phrases that near copies share
SKETCH = 10  # phrases by which a text looks for its near copies

_SPACE = r"[ \t-\r]+"
_WORDED = r"[^ \t-\r]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def _split_words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _phrases(words: Column, size: int = PHRASE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words; fewer words are one run."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1))), lambda k: F.xxhash64(*[F.get(words, k + (j - 1)) for j in range(size)]))


def repeated_words(words: Column, size: int = PHRASE_WORDS) -> Column:
    """How many words lie in a run of ``size`` words that the text holds more than once."""
    def covered(hashes: Column) -> Column:
        # Sorted with their places, equal phrases stand side by side.
        placed = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        places = _let(placed, lambda p: F.filter(p, lambda x, i: x["h"].eqNullSafe(F.get(p, i - 1)["h"]) | x["h"].eqNullSafe(F.get(p, i + 1)["h"])))
        return _let(
            F.array_sort(F.transform(places, lambda x: x["k"])),
            lambda p: F.aggregate(
                F.transform(p, lambda k, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - k, F.lit(size)))), F.lit(0), lambda a, b: a + b
            ),
        )

    count = _let(_let(words, lambda w: _phrases(w, size)), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) > size, count).otherwise(F.lit(0)).cast("long")


def _measures(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORDED))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.lower(F.regexp_replace(line, r"[0-9 \t-\r]+", " "))))


def _line_hashes(text: Column) -> Column:
    """``(line, n)`` of each line with a word: its hash and its number of words.

    Case, digits and white space do not tell lines apart.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORDED))
    return F.transform(
        lines,
        lambda line: F.struct(
            _line_hash(line).alias("line"),
            F.size(F.split(F.btrim(line, F.lit(" \t\x0b\f\r")), _SPACE)).alias("n"),
        ),
    )


def boilerplate_lines(documents: DataFrame, least: int = LINE_LIMIT, share: float = LINE_SHARE) -> DataFrame:
    """``(source, line)``: hashes of the lines that too many different documents of a source hold.

    ``documents(source, alike, lines)`` has the line hashes of each document.
    Documents with the same value in ``alike`` count as one.
    """
    held = documents.select("source", "alike", F.explode(F.array_distinct("lines")).alias("line")).distinct()
    counted = held.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least)
    sizes = documents.groupBy(F.col("source").alias("_of")).agg(F.count(F.lit(1)).alias("_documents"))
    often = counted.join(sizes, F.col("source").eqNullSafe(F.col("_of"))).where(F.col("n") > share * F.col("_documents"))
    return often.select("source", "line")


def near_copies(documents: DataFrame, least: int = LINE_LIMIT, share: float = LINE_SHARE, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)``: the class of near copies of every row of ``documents(doc_id, text, source)``.

    Only texts with a line that too many different texts hold are compared, as
    no other class changes what is boilerplate.  Texts that share one of their
    smallest phrase hashes are each compared with two of them, on all phrases,
    so the work grows with the number of texts, however many are alike.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    hashed = documents.select("doc_id", "source", F.xxhash64(text).alias("alike"), _line_hashes(F.col("text"))["line"].alias("lines"))
    hashed = materialize(hashed, spark, "text-lines")
    common = boilerplate_lines(hashed, least, share).groupBy(F.col("source").alias("_of")).agg(F.collect_list("line").alias("_common"))
    common = materialize(common, spark, "common-lines")

    words = F.filter(F.split(F.lower(text), r"[\x00-/:-`{-\x7F]+"), lambda w: w != "")
    sharing = documents.join(common, F.col("source").eqNullSafe(F.col("_of"))).where(F.arrays_overlap(_line_hashes(F.col("text"))["line"], "_common"))
    texts = sharing.groupBy(F.xxhash64(text).alias("alike")).agg(F.first("text").alias("text"))
    texts = texts.select("alike", F.sort_array(F.array_distinct(_let(words, lambda w: _phrases(w)))).alias("phrases"))
    texts = materialize(texts, spark, "text-phrases")
    placed = texts.select("alike", F.explode(F.slice("phrases", 1, SKETCH)).alias("phrase"))
    ends = placed.groupBy("phrase").agg(F.min("alike").alias("a"), F.max("alike").alias("b")).where("a < b")
    pairs = placed.join(ends, "phrase").select("alike", F.explode(F.array("a", "b")).alias("other")).where("alike <> other").distinct()
    others = texts.select(F.col("alike").alias("other"), F.col("phrases").alias("_phrases"))
    shared = F.size(F.array_intersect("phrases", "_phrases"))
    links = pairs.join(texts, "alike").join(others, "other").where(shared >= similarity * (F.size("phrases") + F.size("_phrases") - shared))
    stars = star_links(links.select(F.col("alike").alias("a"), F.col("other").alias("b")))
    return hashed.join(stars, F.col("alike") == F.col("node"), "left").select("doc_id", F.coalesce("component", "alike").alias("class_id"))


def judge_documents(
    documents: DataFrame, least: int = LINE_LIMIT, share: float = LINE_SHARE, max_lost: float = MAX_LOST, alike: DataFrame | None = None
) -> DataFrame:
    """Measures and verdict for every row of ``documents(doc_id, text, source)``.

    Gives ``doc_id, text, source``, the measures of the text itself,
    ``base_failed``, ``removed`` (hashes of its boilerplate lines),
    ``lost_words`` and ``kept``.  A null text has no words and fails.  Rows
    without a source form a source of their own; rows that share a ``doc_id``
    are judged each by its own text.

    Documents with the same lines count as one when lines are counted.  Where
    further documents are known to be copies, ``alike(doc_id, class_id)`` names
    the class of each, and a class counts as one.
    """
    documents = documents.select("doc_id", "text", "source")
    text = F.coalesce("text", F.lit(""))
    hashed = documents.select("doc_id", "source", _line_hashes(F.col("text"))["line"].alias("lines"))
    if alike is None:
        hashed = hashed.withColumn("alike", F.xxhash64(F.array_sort(F.array_distinct("lines"))))
    else:
        classes = alike.groupBy(F.col("doc_id").alias("_of")).agg(F.min("class_id").alias("alike"))
        hashed = hashed.join(classes, F.col("doc_id") == F.col("_of"), "left")
    hashed = materialize(hashed.select("source", "alike", "lines"), documents.sparkSession, "document-lines")
    # A line in every 500th document or more: a source has at most 500 times as many as one document has lines.
    common = boilerplate_lines(hashed, least, share).groupBy(F.col("source").alias("_source")).agg(F.collect_list("line").alias("_common"))
    common = materialize(common, documents.sparkSession, "boilerplate-lines")
    measured = documents.withColumn("_words", _split_words(text))
    measured = measured.select("*", *[c.alias(n) for n, c in _measures(text, F.col("_words")).items()], _line_hashes(text).alias("_lines"))
    # Found once for each document, also where a filter on the verdict repeats the expression.
    own = _let(F.coalesce(F.array_intersect("_lines.line", "_common"), F.array().cast("array<long>")), lambda removed: F.struct(
        F.when(F.size(removed) > 0, removed).alias("removed"),
        F.aggregate("_lines", F.lit(0), lambda a, x: a + F.when(F.array_contains(removed, x["line"]), x["n"]).otherwise(0)).cast("long").alias("lost_words"),
    ))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.drop("_words").join(common, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_own", own).withColumns({c: F.col(f"_own.{c}") for c in ("removed", "lost_words")})
        .withColumn("base_failed", failed)
        # one expression: a condition in parts would be moved below the join and measure texts twice
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.col("lost_words") <= max_lost * F.col("n_words")))
        .drop("_source", "_common", "_lines", "_own")
    )


def without_boilerplate(judged: DataFrame) -> DataFrame:
    """``(doc_id, text)`` of the documents kept by :func:`judge_documents`, without their boilerplate lines."""
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~(line.rlike(_WORDED) & F.array_contains("removed", _line_hash(line)))), "\n")
    return judged.where("kept").select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text"))


def judged_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdicts for the whole ``documents`` table."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
