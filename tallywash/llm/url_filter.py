"""Allow or block pages using URL rules, falling back to host trust scores from the link graph.

Every row gets a verdict, including duplicates and rows with null ids. A URL that is null or lacks
`://` has an empty host and path, matches no rule and is allowed. Null HTML has no links. Other
columns are ignored.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywash.llm.host_rank import propagate_trust
from tallywash.llm.workers import sanitize_text
from tallywash.operators.joins import null_safe_join
from tallywash.sources.scratch import checkpoint

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""<[aA](?=\s)[^<>]*?\s(?i:href\s*=\s*["']?(?:https?:)?)//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matched by `path` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlPolicy:
    """URL rules, plus the settings used to classify hosts when no rule matches.

    A host with one of `blocked_words` in its name is a blocked seed. Any other host is a trusted or
    blocked seed if a rule allows or blocks all its paths. Seeds keep their verdict. The remaining
    hosts are blocked if their distrust is at least `least_distrust` and exceeds their trust. A link
    to a blocked seed contributes the same distrust regardless of the seed's in-degree.
    """

    rules: Sequence[Rule] = ()
    blocked_words: Sequence[str] = ()
    least_distrust: float = 0.25
    damping: float = 0.85
    steps: int = 20


def apply_url_policy(pages: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each row.

    The longest matching rule applies. On a tie, block rules take precedence.
    """
    host, path = (
        F.regexp_extract(sanitize_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "html"
    )
    linked_hosts = F.regexp_extract_all(
        sanitize_text("html"), F.lit(_LINKED_HOST_PATTERN)
    )
    links = checkpoint(
        parsed_pages.filter(F.col("host") != "")
        .select(
            "host",
            F.explode_outer(F.transform(linked_hosts, _ascii_lower)).alias("target"),
        )
        .distinct()
    )
    hostnames = (
        links.select(F.explode(F.array("host", "target")).alias("host"))
        .dropna()
        .distinct()
    )

    host_words = F.split("host", "[^a-z]+")
    has_blocked_word = F.arrays_overlap(
        host_words, F.lit(list(policy.blocked_words)).cast("array<string>")
    )
    seed_verdict = F.when(has_blocked_word, "block").otherwise(
        _longest_matching_rule(F.lit("/"))["verdict"]
    )
    hosts = checkpoint(
        _with_rules(hostnames, policy.rules).withColumn("seed", seed_verdict)
    )
    trusted_seeds, blocked_seeds = (
        hosts.filter(F.col("seed") == verdict) for verdict in ("allow", "block")
    )
    scores = propagate_trust(
        links,
        trusted_seeds,
        blocked_seeds,
        policy.damping,
        policy.steps,
        distrust_per_link=True,
    )

    rule = _longest_matching_rule(F.col("path"))
    trust, distrust = (F.coalesce(score, F.lit(0.0)) for score in ("trust", "distrust"))
    link_verdict = F.when(
        (distrust >= policy.least_distrust) & (distrust > trust), "block"
    )
    return null_safe_join(
        parsed_pages, hosts.join(scores, "host", "left"), ["host"]
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], "seed", link_verdict, F.lit("allow")).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_rules(hosts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a `rules` column with the rules that match each host or one of its parent domains.

    Matching uses a join, so it scales to long rule lists.
    """
    rules_df = hosts.sparkSession.createDataFrame(
        rules, "verdict string, domain string, path string"
    )
    depths = sorted({rule.host.count(".") + 1 for rule in rules} | {1})
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in depths))
    )
    name = F.concat("domain", "path")
    rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("name"), "path"
    )
    matches = hosts.withColumn("domain", F.explode(domains)).join(rules_df, "domain")
    rules_by_host = matches.groupBy("host").agg(F.collect_set(rule).alias("rules"))
    return hosts.join(rules_by_host, "host", "left")


def _longest_matching_rule(path: Column) -> Column:
    return F.array_max(F.filter("rules", lambda rule: path.startswith(rule["path"])))
