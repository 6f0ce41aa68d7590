"""Translation requests: normalise the target-language fan-out, translate
with a caller-supplied model sending each distinct input once, translate
back for a round-trip comparison, and fold accented characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.inference import ModelFactory, answer_distinct, join_answers
from tessera.session import materialize, read_table

FOLD_FROM = "éøüñåçł"
FOLD_TO = "eounacl"


def translation_fanout(requests: DataFrame, *others: Column) -> DataFrame:
    """One row per request and distinct normalised target language."""
    codes = F.array_distinct(
        F.filter(F.transform("target_langs", lambda c: F.upper(F.trim(c))), lambda c: c.isNotNull() & (c != ""))
    )
    return (
        requests.where(F.col("text").isNotNull())
        .select(
            "request_id",
            F.lower(F.trim("source_lang")).alias("source_lang"),
            F.explode(codes).alias("language_code"),
            "text",
            *others,
        )
    )


def translation_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return translation_fanout(read_table(spark, tables_dir, "translation_requests"))


TRANSLATION_FANOUT_SQL = """
WITH ex AS (
  SELECT request_id, lower(trim(source_lang, ' ')) AS source_lang, upper(trim(unnest(target_langs), ' ')) AS language_code, text
  FROM translation_requests WHERE text IS NOT NULL
)
SELECT DISTINCT request_id, source_lang, language_code, text FROM ex
WHERE language_code IS NOT NULL AND language_code <> ''
"""


def multilingual_translate(requests: DataFrame, factory: ModelFactory, **call) -> DataFrame:
    """Each request's text in each target language; the model sees every
    distinct ``(text, source_lang, language_code)`` once."""
    rows = translation_fanout(requests)
    keys = ["text", "source_lang", "language_code"]
    answers = answer_distinct(rows.select(*keys), factory, **call)
    return join_answers(rows, answers, keys).select(
        "request_id", "language_code", F.col("answer").alias("translated_text"), "error"
    )


def translate_round_trip(requests: DataFrame, factory: ModelFactory, **call) -> DataFrame:
    """Forward and back translations of each distinct input, stored in turn."""
    spark = requests.sparkSession
    inputs = translation_fanout(requests).select(
        "text", F.coalesce("source_lang", F.lit("en")).alias("source_lang"), "language_code"
    ).distinct()
    fwd = answer_distinct(inputs, factory, **call)
    forward = materialize(
        fwd.select("text", "source_lang", "language_code", F.col("answer").alias("translated_text"), F.col("error").alias("fwd_error")),
        spark,
        "translations_forward",
    )
    back_in = forward.where(F.col("fwd_error").isNull()).select(
        F.col("translated_text").alias("text"), F.col("language_code").alias("source_lang"), F.col("source_lang").alias("language_code")
    )
    back = answer_distinct(back_in, factory, **call).select(
        F.col("text").alias("_t"), F.col("source_lang").alias("_s"), F.col("language_code").alias("_l"),
        F.col("answer").alias("back_text"), F.col("error").alias("back_error"),
    )
    cond = (
        F.col("translated_text").eqNullSafe(F.col("_t"))
        & (F.col("language_code") == F.col("_s"))
        & (F.col("source_lang") == F.col("_l"))
        & F.col("fwd_error").isNull()
    )
    j = forward.join(back, cond, "left")
    ok = F.col("fwd_error").isNull() & F.col("back_error").isNull() & F.col("_t").isNotNull()
    return j.select(
        "text",
        "source_lang",
        "language_code",
        "translated_text",
        "back_text",
        F.when(ok, F.col("back_text").eqNullSafe(F.col("text"))).alias("same_text"),
    )


def translate_chars(requests: DataFrame, source: str = FOLD_FROM, target: str = FOLD_TO) -> DataFrame:
    """Replace characters one for one; those without a partner are deleted."""
    return requests.select("request_id", F.translate("text", source, target).alias("folded_text"))


def text_translate_chars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return translate_chars(read_table(spark, tables_dir, "translation_requests"))


TEXT_TRANSLATE_CHARS_SQL = """
SELECT request_id, translate(text, 'éøüñåçł', 'eounacl') AS folded_text FROM translation_requests
"""


def translation_model_usage(requests: DataFrame) -> DataFrame:
    """Per day and target language: translations requested, inputs sent for the first time, and their characters.

    An input is a text with its source and target language.  It is sent once,
    on the first day that asks for it.
    """
    day = F.to_date("requested_at")
    given = ["text", "source_lang", "language_code"]
    daily = translation_fanout(requests, day.alias("day")).groupBy(*given, "day").agg(F.count(F.lit(1)).alias("requests"))
    new = F.col("day") == F.min("day").over(Window.partitionBy(*given))
    return daily.withColumn("new", new).groupBy("day", "language_code").agg(
        F.sum("requests").alias("requests"),
        F.count_if("new").alias("new_inputs"),
        F.sum(F.when(F.col("new"), F.length("text")).otherwise(0)).alias("new_characters"),
    )


def translation_model_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return translation_model_usage(read_table(spark, tables_dir, "translation_requests"))


TRANSLATION_MODEL_USAGE_SQL = f"""
WITH fanout AS ({TRANSLATION_FANOUT_SQL}),
dated AS (SELECT f.*, CAST(r.requested_at AS DATE) AS day FROM fanout f JOIN translation_requests r USING (request_id)),
firsts AS (SELECT text, source_lang, language_code, min(day) AS day FROM dated GROUP BY ALL),
sent AS (SELECT day, language_code, count(*) AS n, sum(length(text)) AS characters FROM firsts GROUP BY ALL),
asked AS (SELECT day, language_code, count(*) AS requests FROM dated GROUP BY ALL)
SELECT day, language_code, requests, coalesce(n, 0) AS new_inputs, CAST(coalesce(characters, 0) AS BIGINT) AS new_characters
FROM asked LEFT JOIN sent USING (day, language_code)
"""
