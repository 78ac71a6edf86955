"""Allow and block rules for URLs, matched by short hashes of URL expressions.

A rule names a host and the start of a path. It fits that host and its subdomains. Each
URL is expanded into the expressions that a rule could have: every suffix of the host
at a dot, with every start of the path that is as long as some rule's path. Expressions
and rules meet in an equi-join on the first four bytes of their digests; the full digest
then confirms the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.landed import read_landed

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: What holds for a URL that no rule fits.
DEFAULT_VERDICT = "allow"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def expressions(urls: DataFrame, path_lengths: list[int]) -> DataFrame:
    """A row for each host suffix and path start of each ``host`` and ``path``."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.char_length("path"))
    return (urls.withColumn("suffix", F.explode(suffixes)).withColumn("length", F.explode(lengths))
            .withColumn("expression", F.concat("suffix", F.expr("substring(path, 1, length)"))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row's ``page_id``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule decides; of
    equally long ones that with the longer host, then the one that blocks. A URL that is
    null or has no ``://`` has an empty host and path and gets the default, as does every
    URL that no rule fits. Each input row gives one row.
    """
    def hashed(expression: str) -> list[Column]:
        digest = F.unhex(F.sha2(F.col(expression), 256))
        return [F.substring(digest, 1, 4).alias("prefix"), digest.alias("digest")]

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    listed = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.char_length("host").alias("host_length"))
    listed = listed.select("*", *hashed("rule"))
    # One number for each length of a rule's path.
    lengths = sorted(r[0] for r in rules.select(F.char_length("path")).dropna().distinct().collect())
    found = expressions(parts.select("host", "path").distinct(), lengths).select(
        "host", "path", *hashed("expression"))
    rank = F.struct(F.char_length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    best = (found.join(listed.withColumnRenamed("digest", "full"), "prefix")
            .filter(F.col("digest") == F.col("full"))
            .groupBy("host", "path").agg(F.max(rank).alias("best")))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def run_url_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every url of ``pages`` by the standard rules."""
    return judge_urls(read_landed(spark, source_dir, "pages"), rule_table(spark, RULES))
