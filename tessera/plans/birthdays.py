"""Birthday cleaning: read raw date text by a format cascade, by automatic
detection and by the person's country's convention; report what could not
be read; learn conventions from unambiguous dates; and hand leftovers to a
caller-supplied model.

All parsing is Column expressions (see :mod:`tessera.functions.dates`), so
the reads are one narrow projection; the reports are one aggregation each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import auto_date, cascade_date, country_date, normalize_country
from tessera.operators.inference import ModelFactory, answer_distinct, join_answers
from tessera.session import read_table


def _text(df: DataFrame) -> DataFrame:
    s = F.trim(F.col("birthday"))
    return df.withColumn("_s", F.when(s != "", s)).withColumn("_country", normalize_country("country"))


def clean_birthdays(people: DataFrame) -> DataFrame:
    """The raw birthday beside its cascade, automatic and country readings."""
    p = _text(people)
    s = F.col("_s")
    return p.select(
        "person_id",
        "birthday",
        "country",
        cascade_date(s).alias("cascade_date"),
        auto_date(s).alias("auto_date"),
        country_date(s, F.col("_country")).alias("country_date"),
    )


def clean_birthdays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_birthdays(read_table(spark, tables_dir, "birthdays_raw"))


def birthday_unparsed_report(people: DataFrame) -> DataFrame:
    """Per normalised country: rows, read by the country rule, unreadable, empty."""
    p = _text(people)
    read = country_date(F.col("_s"), F.col("_country"))
    return p.groupBy(F.col("_country").alias("country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(read).alias("parsed"),
        F.count(F.when(F.col("_s").isNotNull() & read.isNull(), 1)).alias("unparsed"),
        F.count(F.when(F.col("_s").isNull(), 1)).alias("empty"),
    )


def birthday_unparsed_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return birthday_unparsed_report(read_table(spark, tables_dir, "birthdays_raw"))


SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def country_date_convention_learn(people: DataFrame) -> DataFrame:
    """Per normalised country, votes from slash dates whose day cannot be a
    month, and the convention they point to."""
    p = _text(people)
    slash = F.coalesce(F.col("_s"), F.lit("")).rlike(SLASH_DATE)
    a = F.regexp_extract("_s", SLASH_DATE, 1).try_cast("int")
    b = F.regexp_extract("_s", SLASH_DATE, 2).try_cast("int")
    votes = p.groupBy(F.col("_country").alias("country")).agg(
        F.count(F.when(slash & (a > 12) & (b <= 12), 1)).alias("day_first_votes"),
        F.count(F.when(slash & (b > 12) & (a <= 12), 1)).alias("month_first_votes"),
    )
    d, m = F.col("day_first_votes"), F.col("month_first_votes")
    conv = F.when(d > m, F.lit("day_first")).when(d < m, F.lit("month_first")).otherwise(F.lit("unknown"))
    return votes.withColumn("convention", conv)


def country_date_convention_learn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_date_convention_learn(read_table(spark, tables_dir, "birthdays_raw"))


COUNTRY_DATE_CONVENTION_LEARN_SQL = r"""
WITH p AS (
  SELECT CASE WHEN lower(trim(country, ' ')) = 'united state' THEN 'united states'
              ELSE lower(trim(country, ' ')) END AS country,
         regexp_extract(trim(birthday, ' '), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a', 'b']) AS m
  FROM birthdays_raw
), v AS (
  SELECT country,
         count(*) FILTER (WHERE m.a <> '' AND TRY_CAST(m.a AS INT) > 12 AND TRY_CAST(m.b AS INT) <= 12) AS day_first_votes,
         count(*) FILTER (WHERE m.a <> '' AND TRY_CAST(m.b AS INT) > 12 AND TRY_CAST(m.a AS INT) <= 12) AS month_first_votes
  FROM p GROUP BY country
)
SELECT country, day_first_votes, month_first_votes,
       CASE WHEN day_first_votes > month_first_votes THEN 'day_first'
            WHEN day_first_votes < month_first_votes THEN 'month_first' ELSE 'unknown' END AS convention
FROM v
"""


def birthday_parse_by_model(people: DataFrame, factory: ModelFactory, **call) -> DataFrame:
    """Send birthdays no country rule reads, with their country, to a model.

    Each distinct (trimmed birthday, country) pair is answered once and the
    stored answer joined back to every person holding it.
    """
    p = _text(people).withColumn("_read", country_date(F.col("_s"), F.col("_country")))
    cand = p.where(F.col("_s").isNotNull() & F.col("_read").isNull()).select(
        "person_id", F.col("_s").alias("birthday"), "country"
    )
    answers = answer_distinct(cand.select("birthday", "country"), factory, **call)
    joined = join_answers(cand, answers, ["birthday", "country"])
    return joined.select(
        "person_id",
        F.try_to_date(F.regexp_extract("answer", r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$", 1), "yyyy-MM-dd").alias("model_date"),
        F.col("error").alias("model_error"),
    )


PROMPT_PREFIX = "Convert this date to ISO format YYYY-MM-DD and answer only the date. Country: "


def prompts(people: DataFrame) -> DataFrame:
    """The model prompt built from each row with a non-empty birthday."""
    kept = people.where(F.col("birthday").isNotNull() & (F.col("birthday") != ""))
    prompt = F.concat(
        F.lit(PROMPT_PREFIX), F.coalesce(F.col("country"), F.lit("")), F.lit(". Date: "), F.coalesce(F.col("birthday"), F.lit(""))
    )
    return kept.select("person_id", prompt.alias("prompt"))


def prompt_completion(people: DataFrame, factory: ModelFactory, **call) -> DataFrame:
    """One stored model answer per person, each distinct prompt sent once."""
    rows = prompts(people)
    answers = answer_distinct(rows.select("prompt"), factory, **call)
    return join_answers(rows, answers, ["prompt"]).select("person_id", "prompt", "answer", "error")
