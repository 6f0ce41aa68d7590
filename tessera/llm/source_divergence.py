"""Auditing how the sources of a corpus differ in their words.

Within a language, every source is a distribution over the frequent terms.
Two distributions are compared term by term: the squared difference of the
two shares over their sum.  The audit gives the difference of every pair of
sources, and the terms that set a source apart from its language.

Texts become terms in one pass over their bytes: a table lowers A-Z and blanks
whatever separates terms.  Only terms that occur are counted and shuffled; the
shares of absent terms are filled in where a block of terms is compared.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize, read_table

MIN_DOCUMENTS = 10  # of a language, that hold a term
TOP_TERMS = 10
COUNTED_TERMS = 400_000  # terms that a task counts before it passes the counts on
BLOCK_CELLS = 200_000  # terms times sources that are compared at once

#: A-Z lower-cased, a-z and all bytes beyond ASCII kept, everything else a space.
_AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_AS_TERMS).split()


def count_terms(documents: DataFrame, at_once: int = COUNTED_TERMS) -> DataFrame:
    """``(lang, source, term, n, documents)`` from ``documents(lang, source, text)``.

    Nulls are read as empty strings.  Every group of language and source also
    has a row for the empty term with ``n`` 0, so that groups without terms are
    not lost.
    """

    def count(batches):
        groups: dict[tuple, tuple[Counter, Counter]] = {}

        def counts():
            for (lang, source), (times, holders) in groups.items():
                terms = list(times)
                yield pa.record_batch([
                    pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()),
                    pa.array(list(times.values()), pa.int64()), pa.array([holders[t] for t in terms], pa.int64()),
                ], ["lang", "source", "term", "n", "documents"])
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                times, holders = groups.setdefault((lang.as_py(), source.as_py()), (Counter({b"": 0}), Counter()))
                found = Counter(terms_of(text.as_py()))
                times.update(found)
                holders.update(found.keys())
            if sum(len(times) for times, _ in groups.values()) > at_once:
                yield from counts()
        yield from counts()

    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = rows.mapInArrow(count, "lang string, source string, term binary, n long, documents long")
    return (
        counted.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )


def _share(times: str, words: str) -> Column:
    """The smoothed share of a term in billionths; null where the language has no terms."""
    return F.expr(f"1 + 1000000000BD * cast({times} + 2 as decimal(20, 0)) div nullif(cast({words} + 2 * n_terms as decimal(20, 0)), 0)")


def _compare_block(rows: pa.Table) -> pa.Table:
    """Summed differences of every two sources over the terms of one block.

    Rows without a term have the share of an absent term in their source.
    """
    absent = rows.filter(pc.is_null(rows["term"]))
    sources = absent["source"].to_pylist()
    place = {s: k for k, s in enumerate(sources)}
    present = rows.filter(pc.is_valid(rows["term"]))
    terms = present["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent["share"].fill_null(0).to_numpy()[None, :], len(terms.dictionary), axis=0)
    shares[terms.indices.to_numpy(), [place[s] for s in present["source"].to_pylist()]] = present["share"].to_numpy()
    first, second, values = [], [], [np.zeros(0, np.int64)]
    for k, source in enumerate(sources):
        own, others = shares[:, k : k + 1], shares[:, k + 1 :]
        first += [source] * (len(sources) - k - 1)
        second += sources[k + 1 :]
        values.append(((own - others) ** 2 // (own + others)).sum(axis=0))
    langs = pa.array([rows["lang"][0].as_py()] * len(first), pa.string())
    return pa.table({"lang": langs, "source": pa.array(first, pa.string()), "item": pa.array(second, pa.string()), "value": np.concatenate(values)})


def audit_sources(documents: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """How the sources of ``documents(lang, source, text)`` differ within each language.

    Gives ``(lang, source, part, item, value, rank)``.  Part ``pair`` has all
    other sources of the language by descending difference.  Part ``term`` has
    the ``top`` terms that the source uses more than its language, by their part
    in the difference.  Equal values are ordered by item.

    Terms in fewer than ``least`` documents of the language are left out.  Null
    languages, sources and texts are read as empty; a language without frequent
    terms has differences of 0; repeated rows count each.
    """
    spark = documents.sparkSession
    term, lang, group = Window.partitionBy("lang", "term"), Window.partitionBy("lang"), Window.partitionBy("lang", "source")
    kept = count_terms(documents).withColumns({
        "n_lang": F.sum("n").over(term), "holders": F.sum("documents").over(term), "named": F.col("source") == F.min("source").over(term),
    }).where((F.col("holders") >= least) | (F.col("term") == "")).drop("documents", "holders")
    kept = materialize(kept, spark, "source-terms")
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n_words"), F.count_if(F.col("named") & (F.col("term") != "")).alias("named"))
    sizes = sizes.withColumns({
        "n_terms": F.sum("named").over(lang), "lang_words": F.sum("n_words").over(lang), "n_sources": F.count(F.lit(1)).over(lang),
    }).drop("named")
    sizes = sizes.withColumn("blocks", F.ceil((F.col("n_terms") * F.col("n_sources") + 1) / block_cells))
    sizes = materialize(sizes, spark, "source-sizes")

    shares = kept.where("term != ''").join(sizes, ["lang", "source"]).withColumns({"share": _share("n", "n_words"), "usual": _share("n_lang", "lang_words")})
    apart = shares.where("n > 0 and share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"),
    )
    order = group.orderBy(F.desc("value"), "item")
    apart = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    absent = sizes.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), _share("0", "n_words").alias("share"),
    )
    blocks = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "share").union(absent)
    halves = blocks.groupBy("lang", "block").applyInArrow(_compare_block, "lang string, source string, item string, value long")
    halves = halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = halves.select("lang", "value", both).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).union(apart)


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the whole ``documents`` table."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
