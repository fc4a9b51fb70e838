"""URL filter: fixed rules first, else the reputation of the host.

A host's share of bad pages is estimated from labelled pages. Few pages say little, so the estimate
is shrunk: a host's towards its registered domain's, that towards its suffix's, that towards the
share over all pages. Each level is a beta-binomial model, whose prior strength follows from how
much groups of that level differ beyond chance (empirical Bayes). A host without labelled pages
has the share of its registered domain, else of its suffix, else of all pages. A page is blocked if
even the lower bound of its host's posterior share is too high.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainbank.llm.tables import kept
from mainbank.operators.joins import join_salted

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.mx", "gob.cl", "gov.uk", "org.uk")
#: Hosts are blocked if their share of bad pages is above this, at so many standard deviations.
MAX_BAD_SHARE = 0.4
DEVIATIONS = 1.645
#: Bounds of a prior's strength, in pages.
STRENGTH = (2.0, 10_000.0)


@dataclass(frozen=True)
class Rule:
    """Covers a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds host, path, suffix and domain. A url without "://" has empty ones."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract("url", pattern, group), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    labels = F.when(F.substring_index("host", ".", -2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    parts = urls.withColumns({"host": F.translate(part(1), capitals, capitals.lower()), "path": part(2)})
    return parts.withColumns(
        {
            "suffix": F.when(labels == 2, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1)),
            "domain": F.when(labels == 2, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)),
        }
    )


def _strength(groups: DataFrame) -> float:
    """How many pages the prior of these groups (pages, bad) weighs: few if the groups differ a lot."""
    share = F.col("bad") / F.col("pages")
    found = groups.agg(
        F.count("*").alias("groups"), F.sum("pages").alias("pages"), F.sum("bad").alias("bad"),
        F.sum(F.col("pages") * share * share).alias("squares"), F.sum(F.col("pages") * F.col("pages")).alias("weight"),
    ).first()
    least, most = STRENGTH
    if not found.groups or found.pages * found.pages <= found.weight:
        return most
    mean = found.bad / found.pages
    chance = mean * (1 - mean)
    between = (found.squares - found.pages * mean * mean - (found.groups - 1) * chance) / (found.pages - found.weight / found.pages)
    return min(max(chance / between - 1, least), most) if between > 0 else most


def _posterior(groups: DataFrame, level: str, prior: Column, strength: float) -> DataFrame:
    """(level, prior, weight): the posterior share of bad pages of each group, and the pages it rests on."""
    weight = F.lit(strength) + F.col("pages")
    return groups.select(level, ((F.lit(strength) * prior + F.col("bad")) / weight).alias("prior"), weight.alias("weight"))


def _lower_bound(share: Column, weight: Column) -> Column:
    return F.greatest(share - DEVIATIONS * F.sqrt(share * (1 - share) / (weight + 1)), F.lit(0.0))


class _Reputation(NamedTuple):
    """Posterior shares of each level, and the pages that a share weighs for a host without outcomes."""

    hosts: DataFrame
    domains: DataFrame
    suffixes: DataFrame
    overall: float
    weight: float


def _learned(outcomes: DataFrame) -> _Reputation:
    if "pages" not in outcomes.columns:
        outcomes = outcomes.withColumn("pages", F.lit(1))
    add = (F.sum("pages").alias("pages"), F.sum(F.col("bad") * F.col("pages")).cast("double").alias("bad"))
    hosts = kept(with_parts(outcomes.filter("bad is not null")).filter("host != ''").groupBy("suffix", "domain", "host").agg(*add), "host-outcomes")
    add = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains, suffixes = hosts.groupBy("suffix", "domain").agg(*add), hosts.groupBy("suffix").agg(*add)
    total = hosts.agg(*add).first()
    pages = (total.pages or 0) + 2
    overall, strength = ((total.bad or 0) + 1) / pages, _strength(hosts)
    by_suffix = _posterior(suffixes, "suffix", F.lit(overall), _strength(suffixes)).drop("weight")
    by_domain = _posterior(domains.join(by_suffix, "suffix"), "domain", F.col("prior"), _strength(domains)).drop("weight")
    by_host = _posterior(hosts.join(by_domain, "domain"), "host", F.col("prior"), strength)
    # A prior can't weigh more than all the pages that it was learned from.
    return _Reputation(by_host, by_domain, by_suffix, overall, min(strength, float(pages)))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, bad_share, lower_bound) of each host in outcomes (url, bad): the posterior mean and bound.

    bad is 0 or 1. A column pages says for how many pages a row stands, one if there is none. Rows without it or without a host are left out.
    """
    share = F.col("prior")
    return _learned(outcomes).hosts.select("host", share.alias("bad_share"), _lower_bound(share, F.col("weight")).alias("lower_bound"))


def with_reputation(urls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Adds bad_share and lower_bound of each row's host to urls with parts; both are null without a host."""
    learned = _learned(outcomes)
    # A few hosts may have most of the pages, so their rows are dealt over several tasks.
    known = join_salted(urls, learned.hosts.select("host", "weight", F.col("prior").alias("host_share")), "host", "url", how="left")
    known = join_salted(known, learned.domains.withColumnRenamed("prior", "domain_share"), "domain", "url", how="left")
    known = known.join(F.broadcast(learned.suffixes.withColumnRenamed("prior", "suffix_share")), "suffix", "left")
    share = F.when(F.col("host") != "", F.coalesce("host_share", "domain_share", "suffix_share", F.lit(learned.overall)))
    bound = _lower_bound(F.col("bad_share"), F.coalesce("weight", F.lit(learned.weight)))
    return known.withColumn("bad_share", share).withColumn("lower_bound", F.when(F.col("host") != "", bound))


def judged(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share, lower_bound) for every page, by its url.

    The longest rule that fits decides; without one, the host's reputation does. Pages without a host
    are allowed. Repeated pages stay repeated.
    """
    parts = with_parts(pages.select("page_id", "url"))
    longest = sorted(rules, key=lambda rule: (-len(str(rule)), str(rule)))
    first = lambda value: F.coalesce(*(F.when(rule.fits(), F.lit(value(rule))) for rule in longest), F.lit(None).cast("string"))
    known = with_reputation(parts.withColumns({"rule": first(str), "ruled": first(lambda rule: rule.verdict)}), outcomes)
    earned = F.when(F.col("lower_bound") > MAX_BAD_SHARE, "block").otherwise("allow")
    return known.select("page_id", "host", "path", "rule", F.coalesce("ruled", earned).alias("verdict"), "bad_share", "lower_bound")
