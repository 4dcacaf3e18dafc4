"""URL rules found by their rarest literal token.

A rule is a regular expression over ``host + path`` with the literal tokens
that every matching URL holds. A rule is stored under the one of its tokens
that the fewest URLs hold; a URL's own tokens fetch its candidate rules, and
only those run their expression. The cost follows the candidates, not
URLs x rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; ``literals`` are tokens that each match holds whole.

    Among the matching rules the one with the highest ``rank`` decides, then
    the first by name.
    """

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    rank: int
    kind: str = "pattern"


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host, all its subdomains, and the paths that start with ``path``; longer ones win."""
    whole = re.split(SEPARATORS, host + re.sub("[A-Za-z0-9]+$", "", path))
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                   tuple(t for t in whole if t), 1000 + len(host + path), "site")


def host_word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for hosts that hold ``word`` between dots or hyphens."""
    return UrlRule(word, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[-./]|$)", (word,), len(word))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_index(spark: SparkSession, rules: list[UrlRule], tokens: DataFrame) -> DataFrame:
    """The rules with the token each is stored under: of its literals, the one on the fewest rows of ``tokens``."""
    table = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.literals), r.rank, r.kind) for r in rules],
        "rule_name string, rule_verdict string, pattern string, literals array<string>, rank int, rule_kind string")
    literals = table.select(F.explode("literals").alias("token")).distinct()
    seen = tokens.join(F.broadcast(literals), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    return (
        table.select("*", F.explode("literals").alias("token"))
        .join(seen, "token", "left")
        .groupBy("rule_name", "rule_verdict", "pattern", "rank", "rule_kind")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """A verdict for every row of ``pages``: id, host, path, rule, verdict, pattern_rule.

    A site rule that fits decides, the longest one first; else a pattern rule
    that fits; else ``default``. ``rule`` names the deciding site rule,
    ``pattern_rule`` the deciding pattern rule. Null URLs and URLs without
    ``://`` have an empty host and path and get ``default``. Repeated rows are
    all returned. Rules are given in code, so their table is small enough to
    send to every task.
    """
    for rule in rules:
        if not rule.literals:
            raise ValueError(f"rule {rule.name!r} holds no literal token to be found by")
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    tokens = urls.where("host <> ''").select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_distinct(F.split(F.concat("host", "path"), SEPARATORS))).alias("token"))
    index = rule_index(pages.sparkSession, rules, tokens)
    found = (
        tokens.join(F.broadcast(index), "token")
        .where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path")
        .agg(F.min_by(F.struct("rule_name", "rule_verdict", "rule_kind"), F.struct(-F.col("rank"), "rule_name"))
             .alias("best"))
    )
    named = lambda kind: F.when(F.col("best.rule_kind") == kind, F.col("best.rule_name"))
    return urls.join(found, ["host", "path"], "left").select(
        F.col(id_col), "host", "path", named("site").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"), named("pattern").alias("pattern_rule"))
