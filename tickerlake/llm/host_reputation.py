"""Host reputation by empirical Bayes: URL filtering from few labelled pages.

A host with few labelled pages says little by itself. Its rate of bad pages is
therefore drawn towards that of its registered domain, which is drawn towards
that of its suffix, by beta-binomial priors whose strength is estimated from how
much the rates differ at each level. A host is blocked only when the posterior
leaves little doubt. Fixed rules for hosts and paths come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A host is blocked if its share of bad pages exceeds this at about 95 % certainty.
MOST_BAD, CERTAINTY = 0.5, 1.645
#: Public suffixes of two labels; all others have one.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "co.za", "com.mx", "com.tr")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_suffix(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def without_port(host: Column) -> Column:
    return F.regexp_replace(host, r":\d*\z", "")


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it."""
    return F.when(F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], *,
               most_bad: float = MOST_BAD, certainty: float = CERTAINTY) -> DataFrame:
    """Allow or block every url of ``pages`` (page_id, url).

    ``outcomes`` has a url and a boolean ``bad`` for each labelled page; nulls are
    ignored. ``rules`` are pairs of ``allow`` or ``block`` and a host with a path, as
    in ``example.org/forum/``. A rule holds for its host and all subdomains where the
    url's path starts with the rule's; the longest decides.

    Returns page_id, host, path, rule (null without one), verdict, and the host's
    bad_rate and bad_at_least (its posterior mean and lower bound). Urls that are null
    or have no ``://`` have an empty host, which is judged like any other.
    """
    judged = host_reputation(pages.select("url"), outcomes, certainty)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fits = [(verdict, rule, _fits(rule)) for verdict, rule in sorted(rules, key=lambda r: -len(r[1]))]
    rule, fixed = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text, fit in reversed(fits):
        rule, fixed = F.when(fit, text).otherwise(rule), F.when(fit, verdict).otherwise(fixed)
    by_rate = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    judged = judged.withColumnRenamed("host", "_site")
    return parts.withColumn("_site", without_port(F.col("host"))).join(judged, "_site", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(fixed, by_rate).alias("verdict"), "bad_rate", "bad_at_least")


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return own & F.col("path").startswith(slash + path)


def host_reputation(pages: DataFrame, outcomes: DataFrame, certainty: float = CERTAINTY) -> DataFrame:
    """Posterior share of bad pages of every host in ``pages``: host without its port, labelled, bad_rate and bad_at_least.

    A host's prior comes from the other hosts of its domain, and a domain's from the other
    domains of its suffix, so that no label counts twice.
    """
    site = without_port(url_host(F.col("url"))).alias("host")
    seen = outcomes.where(F.col("bad").isNotNull()).groupBy(site).agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("k"))
    hosts = (pages.select(site).distinct().join(seen, "host", "full")
             .na.fill(0, ["n", "k"])
             .withColumns({"domain": registered_domain(F.col("host")), "suffix": url_suffix(F.col("host"))}))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))

    total = suffixes.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    overall = ((total.k or 0) + 0.5) / ((total.n or 0) + 1)
    others = lambda rows, above, keys: rows.join(above.withColumnsRenamed({"n": "n_above", "k": "k_above"}), keys).withColumns(
        {"n_others": F.col("n_above") - F.col("n"), "k_others": F.col("k_above") - F.col("k")})
    drawn = lambda prior, strength: _drawn(F.col("k_others"), F.col("n_others"), prior, strength)
    means = others(domains, suffixes, "suffix").select(
        "domain", "suffix", "n", "k", drawn(F.lit(overall), prior_strength(suffixes, overall)).alias("prior"))
    strength = prior_strength(hosts, overall)
    rated = others(hosts, means, ["domain", "suffix"]).withColumn("prior", drawn(F.col("prior"), prior_strength(domains, overall)))
    mean, weight = _drawn(F.col("k"), F.col("n"), F.col("prior"), strength), F.col("n") + strength
    spread = F.sqrt(mean * (1 - mean) / (weight + 1))
    return rated.select("host", F.col("n").alias("labelled"), mean.alias("bad_rate"),
                        F.greatest(F.lit(0.0), mean - certainty * spread).alias("bad_at_least"))


def _drawn(bad: Column, labelled: Column, prior: Column, strength: float) -> Column:
    """The mean of a beta posterior whose prior counts as ``strength`` labelled pages."""
    return (bad + prior * strength) / (labelled + strength)


def prior_strength(groups: DataFrame, mean: float, least: float = 1.0, most: float = 1000.0) -> float:
    """How many labelled pages the prior of a level is worth, by the method of moments.

    The more the rates of the groups (n, k) differ beyond chance, the weaker it is.
    """
    p = F.col("k") / F.col("n")
    r = groups.where(F.col("n") > 0).agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
        F.sum(F.col("n") * (p - mean) * (p - mean)).alias("spread")).first()
    if r.groups < 2:
        return most
    chance = mean * (1 - mean)
    room = chance * (r.n - r.squares / r.n - (r.groups - 1))
    alike = (r.spread - (r.groups - 1) * chance) / room if room > 0 else 0.0
    return min(most, max(least, 1 / alike - 1)) if alike > 0 else most
