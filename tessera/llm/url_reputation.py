"""Filtering pages by URL rules and, where no rule fits, by the host's reputation.

Pages that a rule settles are outcomes: allowed or blocked.  A host's share of
allowed pages is estimated from its own outcomes and, as far as those are few,
from its registered domain's, which in turn leans on its suffix's.  How much
each level leans on the one above is learned from how much its members differ
(beta-binomial priors fitted by moments).  A host is blocked when even the
upper bound of its estimate says that most of its pages would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, read_table

#: (verdict, host, path): a rule holds for the host, its subdomains, and paths that start with its own.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
SECOND_LEVEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br")
BOUND = 1.645  # standard deviations: a bound that holds with 95 %
MIN_ALLOWED = 0.5
STRENGTH_RANGE = (1.0, 1000.0)  # prior strength in pages, when members hardly differ or differ fully

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty without ``://``."""
    pattern, text = "(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2)


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(members: DataFrame, group: str | None, above: DataFrame | None) -> DataFrame:
    """``members`` (with outcomes ``n`` and ``good``) and their beta posteriors ``a`` and ``b``.

    The prior's mean is the estimate of the member's group in ``above``.
    """
    if above is None:
        rows = members.withColumn("prior", F.lit(0.5))
    else:
        rows = members.join(above.select(group, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")), group)
    p, n = F.col("prior"), F.col("n")
    # Members differ by more than chance alone explains; the surplus gives the prior's strength.
    spread = rows.where("n > 0").agg(
        F.sum(n * (F.col("good") / n - p) ** 2 - p * (1 - p)).alias("surplus"), F.sum((n - 1) * p * (1 - p)).alias("scale")
    ).first()
    low, high = STRENGTH_RANGE
    surplus, scale = spread["surplus"] or 0.0, spread["scale"] or 0.0
    strength = high if surplus <= 0 else min(high, max(low, scale / surplus - 1))
    return rows.withColumns({"a": F.col("good") + strength * p, "b": n - F.col("good") + strength * (1 - p)}).drop("prior")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, n, good, allowed_mean, allowed_bound)`` from ``outcomes(host, allowed)``.

    ``allowed`` is true, false or null for a page without an outcome; a host
    without any takes its estimate from its domain, suffix or all pages.
    """
    counted = outcomes.groupBy("host").agg(F.count("allowed").alias("n"), F.count_if("allowed").alias("good"))
    counted = materialize(counted, outcomes.sparkSession, "host-outcomes")  # every level and its prior read them
    labels = F.split("host", r"\.")
    last_two = F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2))
    last_three = F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), 3))
    known = last_two.isin(*SECOND_LEVEL_SUFFIXES)
    hosts = counted.withColumn("suffix", F.when(known, last_two).otherwise(F.element_at(labels, -1))).withColumn("domain", F.when(known, last_three).otherwise(last_two))
    total = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    everything = _shrunk(hosts.agg(*total).select(F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("good", F.lit(0)).alias("good"), F.lit("all").alias("root")), None, None)
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*total).withColumn("root", F.lit("all")), "root", everything)
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*total), "suffix", suffixes)
    judged = _shrunk(hosts, "domain", domains)
    size = F.col("a") + F.col("b")
    mean = F.col("a") / size
    return judged.select("host", "n", "good", mean.alias("allowed_mean"), (mean + BOUND * F.sqrt(mean * (1 - mean) / (size + 1))).alias("allowed_bound"))


def filter_urls(pages: DataFrame, rules=RULES, min_allowed: float = MIN_ALLOWED) -> DataFrame:
    """``(page_id, host, path, rule, verdict, allowed_mean, allowed_bound)`` for every row of ``pages(page_id, url)``.

    A null URL or one without ``://`` has an empty host, which is judged like any other.
    Repeated rows count each, and URLs of any length are read whole.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(parts.select("host", (F.col("_rule.verdict") == "allow").alias("allowed"))).drop("n", "good")
    own = F.when(F.col("allowed_bound") < min_allowed, "block").otherwise("allow")
    return parts.join(reputation, "host").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"), "allowed_mean", "allowed_bound"
    )


def filtered_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
