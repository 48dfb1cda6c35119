"""URL filtering by many host and path rules.

Each rule is indexed by one literal token: of the host labels and whole path segments that any URL it fits must
contain, the one that the fewest URLs have. The tokens of a URL fetch its candidate rules by a join, and only
those run their regular expression. Decisions are made once for each distinct URL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.sources import read_table

# Rule (host, then path prefix; * stands for any characters) and verdict.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
DEFAULT = "allow"  # for URLs that no rule fits
ANY = ""  # token of rules without a literal one; every URL has it


def url_host(url: Column) -> Column:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_tokens(rule: str) -> list[str]:
    """Host labels and path segments that every URL fitting the rule has in full."""
    host, _, path = rule.partition("/")
    whole = host.split(".") + path.split("/")[:-1]  # the last segment may go on
    return sorted({t for t in whole if t and "*" not in t}) or [ANY]


def rule_pattern(rule: str) -> str:
    """Regular expression over host and path: the host or a subdomain of it, then the path prefix."""
    literal = lambda text: re.sub(r"([^\w/-])", r"\\\1", text, flags=re.ASCII)
    return r"(?s)^(?:[^/]*\.)?" + ".*".join(literal(part) for part in rule.split("*"))


def judge_urls(pages: DataFrame, url_col: str = "url", rules=RULES, default: str = DEFAULT) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    The longest rule that fits decides (of equally long ones the last in text order); without one, ``rule`` is NULL and
    the verdict ``default``. NULL, and text without ``://``, has an empty host and path, which no rule fits.
    An input column with the name of a new one is replaced.
    """
    spark = pages.sparkSession
    url = F.col("__url")
    distinct = pages.select(F.col(url_col).alias("__url")).where(url.isNotNull()).distinct()
    named = distinct.select("__url", url_host(url).alias("host"), url_path(url).alias("path"))
    words = F.array_distinct(F.concat(F.split("host", r"\."), F.split("path", "/"), F.array(F.lit(ANY))))
    tokens = named.select("__url", F.concat("host", "path").alias("place"), F.explode(words).alias("token"))

    listed = [(rule, verdict, rule_pattern(rule), rule_tokens(rule)) for rule, verdict in rules]
    fields = "rule STRING, verdict STRING, pattern STRING, tokens ARRAY<STRING>"
    table = spark.createDataFrame(listed, fields)
    literals = table.select("*", F.explode("tokens").alias("token"))
    usage = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"]
    index = literals.join(usage, "token", "left").groupBy("rule", "verdict", "pattern").agg(rarest.alias("token"))

    fitting = tokens.join(index, "token").where(F.rlike("place", F.col("pattern")))
    best = fitting.groupBy("__url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("__best"))
    added = {
        "host": url_host(F.col("__url")),
        "path": url_path(F.col("__url")),
        "rule": F.col("__best.rule"),
        "verdict": F.coalesce("__best.verdict", F.lit(default)),
    }
    judged = pages.withColumn("__url", F.col(url_col)).join(best, "__url", "left").withColumns(added)
    kept = [c for c in pages.columns if c not in added]
    return judged.select(*kept, *added)


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict"
    )
