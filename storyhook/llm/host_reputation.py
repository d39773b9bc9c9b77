"""URL filtering by explicit rules and by what is known about the host.

Rules decide the URLs they fit. Every other URL is judged by its host's share
of good pages, estimated with empirical-Bayes shrinkage: a host with few
labelled pages leans on its registered domain, the domain on its suffix, and
the suffix on all pages. The bounds of a host's share count how uncertain each
of these estimates is. A host is blocked only when even the upper bound lies
below the accepted share.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyhook.llm.stored import stored
from storyhook.session import run_dir

ALLOW, BLOCK = "allow", "block"
# Bounds of the prior's strength, in pages: the moment estimate is unstable
# when members of a level hardly differ or hardly any page is labelled.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1000.0
# Labels below a country code under which its registry sells names (``co.uk``).
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts
    with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fits(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def match_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits
    ``host`` and ``path``; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        name = F.when(_fits(r), r.name).otherwise(name)
        verdict = F.when(_fits(r), r.verdict).otherwise(verdict)
    return urls.withColumns({"rule": name, "rule_verdict": verdict})


def registered_domain(host: Column, shared_suffixes: Sequence[str] = ()) -> Column:
    """What was registered to have ``host``: a name with its suffix, or the
    whole of an IP address. User names, ports and a closing dot don't count.

    A suffix is the last label, or the last two where they are a country code
    under one of :data:`REGISTRY_LABELS` or among ``shared_suffixes`` (such as
    ``github.io``, whose names belong to different people)."""
    name = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    two = F.substring_index(name, ".", -2)
    is_suffix = two.rlike(rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$") | two.isin(*shared_suffixes)
    return F.when(_is_address(name), name).when(is_suffix, F.substring_index(name, ".", -3)).otherwise(two)


def _is_address(name: Column) -> Column:
    return name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$")


def _suffix(domain: Column) -> Column:
    """A registered domain without its first label; addresses share one."""
    return F.when(_is_address(domain), "").otherwise(F.regexp_replace(domain, r"^[^.]*\.", ""))


def _strength(level: DataFrame, parent: str) -> float:
    """Prior strength of a level, in pages: how much labels differ within its
    members, over how much the members of one ``parent`` differ (method of
    moments). A parent with a single member says nothing about the latter."""
    parents = (
        level.where(F.col("n") > 0)
        .groupBy(parent)
        .agg(
            F.count("*").alias("members"),
            F.sum("n").alias("pages"),
            F.sum(F.col("n") * F.col("n")).alias("squares"),
            F.sum("good").alias("good"),
            F.sum(F.col("good") * F.col("good") / F.col("n")).alias("explained"),
        )
        .where(F.col("members") > 1)
    )
    r = parents.agg(
        F.sum(F.col("good") - F.col("explained")).alias("within"),
        F.sum(F.col("pages") - F.col("members")).alias("repeats"),
        F.sum(F.col("explained") - F.col("good") * F.col("good") / F.col("pages")).alias("between"),
        F.sum(F.col("members") - 1).alias("free"),
        F.sum(F.col("pages") - F.col("squares") / F.col("pages")).alias("room"),
    ).first()
    if not r["repeats"]:
        return MAX_STRENGTH
    within = r["within"] / r["repeats"]
    between = (r["between"] - within * r["free"]) / r["room"]
    return min(MAX_STRENGTH, max(MIN_STRENGTH, within / between)) if between > 0 else MAX_STRENGTH


def _gather(level: DataFrame, parent: str) -> tuple[DataFrame, float]:
    """Labels of each ``parent``, and the prior strength of ``level``.

    ``n, good`` are plain sums. ``seen, seen_good`` are what the labels tell
    about the parent: many pages of one member tell no more than the member
    resembles its parent."""
    k = _strength(level, parent)
    weight = k / (F.col("seen") + k)
    sums = {"n": F.col("n"), "good": F.col("good"), "seen": F.col("seen") * weight, "seen_good": F.col("seen_good") * weight}
    return level.groupBy(parent).agg(*(F.sum(c).alias(name) for name, c in sums.items())), k


def _shrink(level: DataFrame, k: float) -> DataFrame:
    """Replace ``mean, variance`` of the parent's share by the member's own.
    What is uncertain about the parent stays so in the part taken from it."""
    mean = (F.col("seen_good") + k * F.col("mean")) / (F.col("seen") + k)
    from_parent = F.pow(k / (F.col("seen") + k), 2) * F.col("variance")
    return level.withColumns({"mean": mean, "variance": mean * (1 - mean) / (F.col("seen") + k + 1) + from_parent})


def host_reputation(outcomes: DataFrame, z: float = 1.645, shared_suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior good share of every host.

    ``outcomes`` has one row per page: ``host`` and ``good`` (1 or 0, null for
    a page without a label). Returns ``host, n_labelled, good_share,
    share_low, share_high``; a host without labelled pages gets its domain's
    estimate. Without any label at all the share is one half.
    """
    hosts = stored(
        outcomes.groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .select("*", F.col("n").alias("seen"), F.col("good").alias("seen_good"), registered_domain(F.col("host"), shared_suffixes).alias("domain")),
        run_dir(outcomes.sparkSession, "host-labels"),
    )
    domains, host_strength = _gather(hosts, "domain")
    domains = domains.withColumn("suffix", _suffix(F.col("domain")))
    suffixes, domain_strength = _gather(domains, "suffix")
    everything, suffix_strength = _gather(suffixes.withColumn("web", F.lit("")), "web")
    total = everything.first()
    seen, good = (total["seen"], total["seen_good"]) if total else (0, 0)
    overall = (good + 0.5) / (seen + 1)

    suffixes = _shrink(suffixes.withColumns({"mean": F.lit(overall), "variance": F.lit(overall * (1 - overall) / (seen + 2))}), suffix_strength)
    domains = _shrink(domains.join(suffixes.select("suffix", "mean", "variance"), "suffix"), domain_strength)
    hosts = _shrink(hosts.join(domains.select("domain", "mean", "variance"), "domain"), host_strength)
    share, width = F.col("mean"), z * F.sqrt("variance")
    return hosts.select(
        "host",
        F.col("n").alias("n_labelled"),
        share.alias("good_share"),
        F.greatest(F.lit(0.0), share - width).alias("share_low"),
        F.least(F.lit(1.0), share + width).alias("share_high"),
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule],
    min_share: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
    shared_suffixes: Sequence[str] = (),
) -> DataFrame:
    """A verdict for every page's URL.

    ``outcomes`` holds labelled pages as ``<id_col>, good``; a repeated id
    counts once per row. Returns ``<id_col>, host, path, rule, verdict`` and
    the host's posterior columns. A null URL has an empty host and path and is
    judged like any other host; an empty input gives no rows.
    """
    urls = pages.select(id_col, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labelled = urls.join(outcomes.select(id_col, "good"), id_col, "left")
    reputation = host_reputation(labelled, shared_suffixes=shared_suffixes)
    by_host = F.when(F.col("share_high") < min_share, BLOCK).otherwise(ALLOW)
    return (
        match_rules(urls, rules)
        .join(reputation, "host")
        .select(
            id_col,
            "host",
            "path",
            "rule",
            F.coalesce("rule_verdict", by_host).alias("verdict"),
            "n_labelled",
            "good_share",
            "share_low",
            "share_high",
        )
    )
