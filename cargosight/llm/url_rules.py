"""URL filtering with a token index over pattern rules, in DataFrame operations alone.

Every rule is a regular expression plus the literal tokens that any matching address must hold.
A rule is filed under the one of them that is rarest among the addresses at hand. An address
fetches the rules filed under its own tokens, and only those expressions run on it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_TOKENS = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path (``example.com/en/``); it covers subdomains too.
    Instead of it, ``word`` names a word anywhere in the host, which counts only where no place fits."""

    verdict: str
    place: str | None = None
    word: str | None = None


#: Words that mark a host as spam; used where no rule for a place fits.
SPAM_HOSTS = tuple(Rule("block", word=word) for word in ("casino", "bets", "betting", "poker", "pills", "viagra", "porn", "xxx"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    """The distinct tokens of an address. The empty one, which every address has, files rules without a token."""
    return F.array_union(F.array(F.lit("")), F.split(text, _BETWEEN_TOKENS))


def _rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """One row per rule: its expression, its whole tokens and its precedence."""
    rows = F.array(*(F.struct(F.lit(r.place).cast("string").alias("place"), F.lit(r.word).cast("string").alias("word"), F.lit(r.verdict).alias("verdict")) for r in rules))
    table = spark.range(1).select(F.explode(rows).alias("r")).select("r.*")
    # The last token of a place is whole only if a sign ends it: /en also covers /english.
    whole = F.regexp_replace("place", "[A-Za-z0-9]+$", "")
    return table.select(
        F.col("place").alias("rule"), "verdict", F.coalesce(F.length("place"), F.lit(-1)).alias("weight"),
        F.when(F.col("place").isNotNull(), F.concat(F.lit("^([^/]*\\.)?\\Q"), "place", F.lit("\\E")))
        .otherwise(F.concat(F.lit("^([^/]*[^a-z0-9/])?"), "word", F.lit("([^a-z0-9]|$)"))).alias("pattern"),
        F.coalesce(_tokens(whole), F.array("word")).alias("tokens"),
    )


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """The verdict on each page's ``url``.

    Takes ``page_id`` and ``url``; other columns are ignored. Returns per row ``page_id``, ``host``,
    ``path``, ``rule`` (the longest place that fits, else null) and ``verdict``: that rule's, else that
    of a rule for a word in the host, else ``otherwise``. A url that is null or has no ``://`` has an
    empty host and path, which no place fits.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Pages that share an address are judged once.
    asked = split.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    asked = asked.withColumn("token", F.explode(_tokens(F.col("address"))))

    table = _rule_table(pages.sparkSession, rules)
    filed = table.withColumn("token", F.explode("tokens")).drop("tokens")
    wanted = filed.select("token").distinct()
    times = asked.join(wanted, "token", "left_semi").groupBy("token").count()
    rarest = filed.join(times, "token", "left").groupBy("pattern", "rule", "verdict", "weight").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))

    found = asked.join(rarest, "token").filter(F.rlike("address", F.col("pattern")))
    best = found.groupBy("host", "path").agg(F.max(F.struct("weight", "rule", "verdict")).alias("best"))
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
