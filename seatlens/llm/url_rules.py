"""Allow and block rules for urls, matched by hashed expressions.

A rule names a host and the start of a path.  Each url is expanded into the
expressions a fitting rule could have: suffixes of its host with as many labels
as some rule's host, joined with starts of its path as long as some rule's
path.  The number of expressions depends on the rules alone.  They meet the
rules in an equi-join on the first four bytes of their SHA-256; full digests
then confirm, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_RULES = 1_000_000
PREFIX_DIGITS = 8

#: (host, start of the path, allow or block)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """After the first '://' up to '/', '?', '#' or the end, A-Z lower-cased;
    empty for a null url and one without '://'."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def rules_table(rules: DataFrame) -> DataFrame:
    """rules (host, path, verdict) with digests; a repeated rule counts once,
    as block when its verdicts differ; rules with a null are left out."""
    clean = rules.select(
        F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("rule_host"),
        F.col("path").alias("rule_path"),
        "verdict",
    ).dropna()
    clean = clean.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("rule_verdict"))
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    return clean.withColumn("rule_digest", digest).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """pages (page_id, url, ...) -> (page_id, host, path, rule, verdict), a row
    for each row of pages.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  The rule with the longest host and path together wins, of equal
    ones that with the longer host.  `rule` is its host and path; without one
    it is null and the verdict is `otherwise`.  Other columns are ignored.
    """
    rules = rules_table(rules)
    sizes = rules.agg(
        F.count("*"),
        F.sort_array(F.collect_set(_labels(F.col("rule_host")))),
        F.sort_array(F.collect_set(F.length("rule_path"))),
    ).first()
    if sizes[0] <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    labels, lengths = sizes[1:]
    places = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not sizes[0]:
        return places.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    places = places.groupBy("page_id", "host", "path").agg(F.count("*").cast("int").alias("rows"))
    hosts = [F.when(_labels(F.col("host")) >= n, F.substring_index("host", ".", -n)) for n in labels]
    starts = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]
    expressions = F.array(*[F.when(h.isNotNull() & s.isNotNull(), F.concat_ws("\n", h, s)) for h in hosts for s in starts])
    found = (
        places.select("*", F.posexplode(expressions).alias("place", "expression"))
        # The first expression stays even if it is null: it stands for the row.
        .where("expression is not null or place = 0")
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
        .join(rules, "prefix", "left")
        .withColumn("fits", F.coalesce(F.col("digest") == F.col("rule_digest"), F.lit(False)))
    )
    best = F.max(
        F.when(
            F.col("fits"),
            F.struct(
                (F.length("rule_host") + F.length("rule_path")).alias("length"),
                F.length("rule_host").alias("host_length"),
                F.concat("rule_host", "rule_path").alias("rule"),
                F.col("rule_verdict").alias("verdict"),
            ),
        )
    )
    judged = found.groupBy("page_id", "host", "path", "rows").agg(best.alias("best"))
    return judged.select("*", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def rules_from(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
