"""Judging page addresses by rules, and by the reputation of their hosts where no rule fits.

A rule is a host with the start of a path, like ``example.org/es/``.  It fits the host and
all its subdomains; of several rules that fit, the longest decides.

Pages that a rule judged are the labelled outcomes from which hosts earn a reputation, the
probability that one of their pages is blocked.  Few outcomes say little, so each level is
shrunk towards the one above it: all pages, suffix (``org`` or ``co.uk``), registered domain
(``example.org``), host without port and user name.  The level above gives the mean of a beta prior; how much that
prior weighs is estimated from how far the members of a level spread around their parents.
A page without a rule is blocked if even the lower bound of its host's posterior is over
``BLOCK_OVER``.

Counts combine within each task before they are shuffled, so a host with a third of all
pages is no burden; the join that brings reputations back to pages is left to Spark,
which splits frequent hosts.

Defined results: addresses that are null or lack ``://`` have an empty host and path and
are judged as such a host; an empty table gives an empty result; repeated pages count as
often as they occur; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.tables import keep, read_table

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Standard deviations between the posterior's mean and its lower bound.
BOUND_Z = 1.645
BLOCK_OVER = 0.5
#: A parent's rate counts like this many outcomes at least and at most: it is an estimate itself.
LEAST_PRIOR, MOST_PRIOR = 2.0, 100.0
LEVELS = ["suffix", "domain", "site"]
#: Suffixes of two labels under which domains are registered.
SUFFIXES = (
    "ac.uk", "co.com", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar", "com.au",
    "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.sg", "com.tr", "com.tw", "com.ua", "gov.uk", "ne.jp",
    "net.au", "or.jp", "org.au", "org.uk",
)


def url_host(url: Column) -> Column:
    """The host of an address, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of an address, with its first slash; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)?", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as struct of rule and verdict; null if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(fitting)
    return fitting


def prior_weight(members: DataFrame) -> float:
    """How many outcomes the parent's rate is worth, by the spread of members' rates around it."""
    n, mean = F.col("n"), F.col("parent_mean")
    row = members.filter("n > 1").agg(
        F.sum(n * mean * (1 - mean)).alias("within"),
        F.sum(n * F.pow(F.col("blocked") / n - mean, 2)).alias("spread"),
        F.count(F.lit(1)).alias("members"),
        F.sum(n).alias("n"),
    ).first()
    if not row["members"] or not row["within"]:
        return LEAST_PRIOR
    expected, outcomes = row["within"] / row["n"], row["n"]
    between = (row["spread"] - expected * row["members"]) / outcomes
    weight = expected / between - 1 if between > 0 else MOST_PRIOR
    return float(min(MOST_PRIOR, max(LEAST_PRIOR, weight)))


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Per site of (site, verdict of a rule or null): the posterior of a page being blocked."""
    suffix = "|".join([*(suffix.replace(".", r"\.") for suffix in suffixes), "[^.]*"])
    hosts = pages.groupBy("site").agg(
        F.count("verdict").alias("n"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")
    ).select(
        "*",
        F.regexp_extract("site", rf"(?:^|\.)({suffix})$", 1).alias("suffix"),
        F.regexp_extract("site", rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix}))$", 1).alias("domain"),
    )
    hosts = keep(hosts, "host-counts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    mean = ((total["blocked"] or 0) + 1) / ((total["n"] or 0) + 2)
    parents = None
    for level in LEVELS:
        keys = LEVELS[: LEVELS.index(level) + 1]
        members = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
        if parents is None:
            members = members.withColumn("parent_mean", F.lit(mean))
        else:
            members = members.join(parents.withColumnRenamed("mean", "parent_mean"), keys[:-1])
        weight = F.lit(prior_weight(members))
        alpha = weight * F.col("parent_mean") + F.col("blocked")
        beta = weight * (1 - F.col("parent_mean")) + F.col("n") - F.col("blocked")
        posterior = members.select(*keys, alpha.alias("alpha"), beta.alias("beta"))
        parents = posterior.select(*keys, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean"))
    size = F.col("alpha") + F.col("beta")
    rate = F.col("alpha") / size
    deviation = F.sqrt(rate * (1 - rate) / (size + 1))
    return posterior.select("site", rate.alias("block_rate"), (rate - BOUND_Z * deviation).alias("block_bound"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per page: page_id, host, path, the rule that fits, the verdict, and the host's block rate."""
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parsed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("site", F.regexp_replace("host", "^.*@|:[0-9]*$", ""))
    reputation = host_reputation(ruled.select("site", "fit.verdict"))
    earned = F.when(F.col("block_bound") > BLOCK_OVER, "block").otherwise("allow")
    return ruled.join(reputation, "site").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", earned).alias("verdict"), "block_rate"
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every address of the pages table."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
