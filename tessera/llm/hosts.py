"""URL filtering by explicit rules and, where none fits, by the reputation of the page's host.

Reputation is the share of bad pages among a host's labelled pages, shrunk towards its registered domain, the domain
towards its public suffix, and the suffix towards all pages.  Each level is a beta-binomial model whose prior strength
is estimated from how much the groups of that level really differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: Second-level labels that belong to the public suffix below a two-letter country domain (as in co.uk).
COUNTRY_SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
LEVELS = ("suffix", "domain", "host")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a url; both empty for null and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct of length, rule and verdict; null if none does.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    fits = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def levels(host: Column) -> dict[str, Column]:
    """Public suffix and registered domain of a host, without its port; an address in numbers is its own domain and suffix."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    labels = F.split(name, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(F.get(labels, F.size(labels) - 2).isin(*COUNTRY_SECOND_LEVEL), F.lit(False))
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    address = name.rlike(r"^[0-9.]+$|^\[.*\]$")
    return {"suffix": F.when(address, name).when(country, last(2)).otherwise(last(1)),
            "domain": F.when(address, name).when(country, last(3)).otherwise(last(2))}


def _strength(groups: DataFrame, parent_mean: str) -> Column:
    """Prior strength of a level by moments: large where groups differ no more than chance makes them."""
    p = F.try_divide(F.sum(F.col("n") * F.col(parent_mean)), F.sum("n"))
    chance = F.sum(F.when(F.col("n") > 0, F.col(parent_mean) * (1 - F.col(parent_mean))))
    seen = F.sum(F.when(F.col("n") > 0, F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col(parent_mean), 2)))
    spread = F.greatest(seen - chance, F.lit(0.0)) / F.greatest(F.sum("n") - F.count(F.when(F.col("n") > 0, 1)), F.lit(1))
    return F.coalesce(F.least(F.greatest(p * (1 - p) / F.greatest(spread, F.lit(1e-9)) - 1, F.lit(1.0)), F.lit(1000.0)), F.lit(1.0))


def host_reputation(pages: DataFrame, bound_z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages of every host in ``pages`` (host, bad); null ``bad`` means no label.

    Returns host, n_labelled, bad_mean and bad_floor, the lower posterior bound.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = stored(hosts.withColumns(levels(F.col("host"))), "host-outcomes")
    prior = hosts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("prior"))
    above: list[str] = []
    for level in LEVELS:
        groups = hosts.groupBy(*dict.fromkeys([*above, level])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(prior, above) if above else groups.crossJoin(prior)
        groups = groups.crossJoin(groups.agg(_strength(groups, "prior").alias("k")))
        mean = (F.col("bad") + F.col("k") * F.col("prior")) / (F.col("n") + F.col("k"))
        above.append(level)
        prior = groups.select(*above, "n", (F.col("n") + F.col("k")).alias("weight"), mean.alias("prior"))
        if level != "host":
            prior = prior.select(*above, "prior")
    spread = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("weight") + 1))
    return prior.select("host", F.col("n").alias("n_labelled"), F.col("prior").alias("bad_mean"),
                        F.greatest(F.col("prior") - bound_z * spread, F.lit(0.0)).alias("bad_floor"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], most_bad: float = 0.35) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad 0/1) are the labelled pages; repeated ones count once, as bad if any is.  The longest
    fitting rule decides; without one, a page is blocked if its host's share of bad pages is above ``most_bad`` even at
    the lower posterior bound.  Returns page_id, host, path, rule (null if none), verdict, bad_mean, bad_floor.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = stored(host_reputation(parts.join(labelled, "page_id", "left")), "host-reputation")
    judged = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).join(reputation, "host", "left")
    by_host = F.when(F.col("bad_floor") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", by_host).alias("verdict"), "bad_mean", "bad_floor")
