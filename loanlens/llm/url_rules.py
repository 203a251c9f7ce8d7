"""Judge URLs by host and path rules, looked up by hash as safe-browsing lists are.

A URL is expanded into expressions: each suffix of its host joined with each
folder prefix of its path. A rule has one such expression as its key. Both
sides meet in an equi-join on a short hash; the full digest, then the rest of
the rule's path, confirm the match, and the longest rule wins. Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import whole_row

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def compiled(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with their keys. Hosts are compared in lower case; the path begins with a slash."""
    host = F.translate("host", UPPER, LOWER)
    digest = F.sha2(F.concat(host, _folder(F.col("path"))), 256)
    return rules.where("host is not null and path is not null and verdict is not null").select(
        _short(digest).alias("short"), digest.alias("digest"), F.col("path").alias("rule_path"),
        F.concat(host, F.col("path")).alias("rule"), F.col("verdict").alias("rule_verdict"),
        F.size(F.split(host, r"\.")).alias("labels"), F.size(F.split("path", "/")).alias("folders"))


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct ``url`` that has one: url, rule, rule_verdict.

    The longest host and path together win, then the longer host; of rules that
    are equal in both, ``block`` wins over ``allow``.
    """
    keys = compiled(rules)
    depth = keys.agg(F.max("labels"), F.max("folders")).first()  # no rule lies deeper, so no deeper expression can match
    labels, folders = depth[0] or 0, depth[1] or 0
    parts = urls.select("url").where("url is not null").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    names, steps = F.split("host", r"\."), F.split("path", "/")
    split = parts.where("host != ''").select("url", "path", names.alias("names"), steps.alias("steps"))
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size("names"), F.lit(max(labels, 1)))),
                           lambda n: F.array_join(F.slice("names", F.size("names") - n + 1, n), "."))
    # A path "/en/825" has the steps "", "en", "825" and the folders "/" and "/en/".
    prefixes = F.transform(F.sequence(F.lit(0), F.least(F.size("steps"), F.lit(max(folders, 1))) - 1),
                           lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice("steps", 1, n), "/"), F.lit("/"))))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.sha2(F.concat(s, p), 256))))
    expanded = split.select("url", "path", F.explode(expressions).alias("own_digest")).withColumn("short", _short(F.col("own_digest")))
    found = expanded.join(keys, "short").where(
        (F.col("own_digest") == F.col("digest")) & F.expr("startswith(path, rule_path)"))
    rank = F.struct(F.length("rule").alias("length"), (F.length("rule") - F.length("rule_path")).alias("host_length"),
                    (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict")
    return found.groupBy("url").agg(F.max(rank).alias("best")).select("url", "best.rule", "best.rule_verdict")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Every page with ``host``, ``path``, the winning ``rule`` (null if none) and ``verdict``.

    ``row`` holds the whole input row. Pages without a matching rule, a null
    URL or a URL without ``://`` get ``default``. Each distinct URL is looked up
    once, however many pages share it.
    """
    rows = pages.select(whole_row(pages), F.col(f"`{url}`").alias("url"))
    return rows.join(matches(rows, rules), "url", "left").select(
        "row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("rule_verdict", F.lit(default)).alias("verdict"))
