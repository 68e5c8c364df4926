"""Allow or block URLs by rules on hosts and folders.

A URL is expanded into every pair of a host suffix and a path prefix that a
rule could name. The pairs meet the rules in an equi-join on a short prefix
of their digests; the full digest confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.texts import ascii_lower

# Hexadecimal digits of the digest that the join compares.
SHORT_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    part = lambda k: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's first folders."""
    names = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."),
    )
    depth = F.least(_slashes(path), F.lit(folders))
    prefixes = F.transform(
        F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>")),
        lambda n: F.concat(F.array_join(F.slice(F.split(path, "/"), 1, n), "/"), F.lit("/")),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Find the rule and verdict of every URL.

    ``rules`` has ``host``, ``path`` (``/`` or folders, ending in ``/``) and
    ``verdict``. A rule fits its host and all subdomains where the URL's path
    starts with the rule's. The longest fitting rule wins; of equal rules with
    different verdicts, block. Returns ``page`` (the input row as a struct),
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (then
    ``default``). A null URL or one without ``://`` has an empty host and fits
    no rule. Repeated URLs are judged once; repeated rows all stay.
    """
    known = rules.select(
        F.concat(ascii_lower(F.col("host")), F.col("path")).alias("rule"), F.col("verdict").alias("rule_verdict"),
        F.size(F.split("host", r"\.")).alias("labels"), _slashes(F.col("path")).alias("folders"),
    ).where("rule is not null and rule_verdict is not null")
    shape = known.agg(F.max("labels"), F.max("folders")).first()
    digest = lambda text: F.sha2(text, 256)
    known = known.select("rule", "rule_verdict", digest(F.col("rule")).alias("rule_digest")).withColumn(
        "short", F.substring("rule_digest", 1, SHORT_DIGITS)
    )

    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(url_col).alias("url")).where(F.col("url").contains("://")).distinct()
    expressions = urls.select("url", F.explode(_expressions(host, path, shape[0] or 0, shape[1] or 0)).alias("text"))
    expressions = expressions.select("url", digest(F.col("text")).alias("digest")).withColumn(
        "short", F.substring("digest", 1, SHORT_DIGITS)
    )
    precedence = F.struct(F.length("rule"), F.col("rule_verdict") == "block", "rule")
    matched = (
        expressions.join(known, "short").where("digest = rule_digest")
        .groupBy("url").agg(F.max_by(F.struct("rule", "rule_verdict"), precedence).alias("match"))
    )
    rows = pages.select(F.struct("*").alias("page"), F.col(url_col).alias("url"))
    return rows.join(matched, "url", "left").select(
        "page", host.alias("host"), path.alias("path"), F.col("match.rule").alias("rule"),
        F.coalesce("match.rule_verdict", F.lit(default)).alias("verdict"),
    )
