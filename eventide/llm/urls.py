"""Match URLs against host and path rules by hashed expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import broadcast_if_small

RULE = "verdict string, host string, path string"

# Verdict, host and start of the path.
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/")]
# Leading hexadecimal digits of a digest that are joined on.
PREFIX_DIGITS = 8


def url_parts(url: str) -> dict:
    """Host and path of a URL column: host up to ``/``, ``?`` or ``#``, in lower case; path up to ``?`` or ``#``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": F.coalesce(F.translate(host, upper, lower), F.lit("")),
            "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1), F.lit(""))}


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``urls``, replacing columns of these names.

    A rule fits its host and all subdomains, where the path starts with the
    rule's.  The rule with the longest text wins, then the one with the longer
    host, then ``block``.  Without a rule that fits, ``rule`` is null and the
    verdict is ``default``.  A null URL, or one without ``://``, has an empty
    host and path.  Repeated rows, null keys and other columns are kept.

    Every distinct host and path is expanded into the suffixes of the host
    that are as long as some rule's host, each with the starts of the path
    that are as long as some rule's path.
    Expressions are joined to rules on a short digest prefix; the full digest
    then confirms.
    """
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    rules = rules.select("verdict", F.lower("host").alias("rule_host"), F.col("path").alias("rule_path")).distinct()
    hashed = rules.select("verdict", digest.alias("rule_digest"), digest.substr(1, PREFIX_DIGITS).alias("prefix"),
                          F.concat("rule_host", "rule_path").alias("rule"), F.length("rule_host").alias("host_size"))
    # No longer than the distinct lengths of rules' hosts and paths.
    lengths = rules.agg(F.collect_set(F.length("rule_host")).alias("host_lengths"), F.collect_set(F.length("rule_path")).alias("lengths"))
    parted = urls.withColumns(url_parts(url_col))
    size = F.length("host")
    whole = F.filter("host_lengths", lambda n: (n == size) | ((n < size) & (F.col("host").substr(size - n, F.lit(1)) == ".")))
    suffixes = F.transform(whole, lambda n: F.col("host").substr(size - n + 1, n))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    expressions = (parted.select("host", "path").distinct().crossJoin(F.broadcast(lengths))
                   .select("host", "path", F.explode(suffixes).alias("rule_host"), starts.alias("starts"))
                   .select("host", "path", "rule_host", F.explode("starts").alias("rule_path"))
                   .select("host", "path", digest.alias("digest"), digest.substr(1, PREFIX_DIGITS).alias("prefix")))
    found = expressions.join(broadcast_if_small(hashed), "prefix").where("digest = rule_digest")
    rank = F.struct(F.length("rule"), "host_size", F.col("verdict") == "block", "rule", "verdict")
    name = "best"
    while name in urls.columns:
        name += "_"
    best = found.groupBy("host", "path").agg(F.max(rank).alias(name))
    return (parted.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col(f"{name}.rule"), "verdict": F.coalesce(f"{name}.verdict", F.lit(default))}).drop(name))


def site_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Rules as a table."""
    return spark.createDataFrame(list(rules), RULE)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, site_rules(spark)).select("page_id", "host", "path", "rule", "verdict")
