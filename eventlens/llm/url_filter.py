"""URL filtering by allow/block rules, with an empirical Bayes host reputation as the fallback.

Reputation uses a hierarchical model: a host's bad-page rate is beta-distributed around the rate of
its registered domain, the domain's around that of its public suffix, and the suffix's around the
global rate. Dispersion among siblings is estimated at each level from the labelled pages. Counts
are aggregated bottom-up and priors are propagated top-down, so the estimate for a host with few or
no labels shrinks towards that of related hosts.
"""

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.suffixes import DEFAULT_SUFFIXES, with_domain_and_suffix
from eventlens.llm.tables import lookup_join, materialize

_LEVELS = ("site", "domain", "suffix", "world")

# Intraclass correlation: lower bound, default when data is insufficient, and upper bound.
_LEAST_CORRELATION = 0.001
_USUAL_CORRELATION = 0.1
_MOST_CORRELATION = 0.5


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    The longest matching rule takes precedence. Ties go to the longer host, then to a block rule.
    If no rule matches, a page is blocked when its host's bad-page rate exceeds ``max_bad_share`` at
    the given ``confidence``. ``bad_share`` is the posterior mean of that rate and
    ``bad_share_bound`` is its lower bound. Both are estimated from ``labels``, which has ``url``
    and ``is_bad`` columns. Rows with a null ``is_bad`` are ignored.

    A URL that is null or lacks ``://`` has an empty host and path, and the empty host is scored
    like any other. Rows are not deduplicated. Without labels, no host is blocked by reputation.
    URLs are never truncated, and empty input gives an empty result. ``suffixes`` are public suffix
    rules.
    """
    parsed = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    parsed = parsed.withColumn("site", _site(F.col("host")))
    labelled = labels.select(
        _site(_host()).alias("site"), F.col("is_bad").cast("boolean")
    )
    observations = labelled.unionByName(parsed.select("site"), allowMissingColumns=True)
    alpha, beta = F.col("alpha"), F.col("beta")
    reputations = site_posteriors(observations, suffixes).select(
        "site",
        (alpha / (alpha + beta)).alias("bad_share"),
        beta_lower_bound(alpha, beta, confidence).alias("bad_share_bound"),
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    )
    null_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    matched_rule = F.coalesce(*map(_match_rule, reversed(sorted_rules)), null_rule)
    fallback_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    scored = lookup_join(
        parsed, materialize(reputations, "reputations"), "site", "left"
    )
    return scored.withColumn("fitting", matched_rule).select(
        "page_id",
        "host",
        "path",
        F.col("fitting.name").alias("rule"),
        F.coalesce("fitting.verdict", fallback_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def site_posteriors(
    observations: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES
) -> DataFrame:
    """Return each ``site``'s posterior ``alpha`` and ``beta`` for its rate of ``is_bad`` pages."""
    counts = observations.groupBy("site").agg(
        F.count_if("is_bad").cast("double").alias("bad"),
        F.count("is_bad").cast("double").alias("n"),
    )
    sites = with_domain_and_suffix(counts, "site", suffixes).withColumn(
        "world", F.lit("")
    )
    return _posteriors(sites, _LEVELS)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta variable's one-sided lower bound at ``confidence`` (Paulson, 1942).

    The odds are a ratio of two gamma variables, whose cube roots are approximately normal. If
    either shape parameter is too small for this approximation, the bound is biased towards zero.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.1))
    variance_a = 1 / (9 * alpha)
    variance_b = 1 / (9 * beta)
    mean_a, mean_b = 1 - variance_a, 1 - variance_b
    margin = mean_a * mean_a - z * z * variance_a
    spread = F.sqrt(variance_a * mean_b * mean_b + variance_b * margin)
    odds = alpha / beta * F.pow(margin / (mean_a * mean_b + z * spread), 3)
    return F.when(mean_a > z * F.sqrt(variance_a), odds / (1 + odds)).otherwise(0.0)


def _posteriors(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute posteriors for ``levels[0]`` from the ``bad`` and ``n`` page counts in ``nodes``."""
    bad, n = F.col("bad"), F.col("n")
    if len(levels) == 1:
        return nodes.select(
            *levels, (bad + 1).alias("alpha"), (n - bad + 1).alias("beta")
        )
    level, parent = levels[:2]
    nodes = materialize(nodes, level)
    correlation = _intraclass_correlation(nodes, parent)

    # Pages within a node are correlated, so scale its counts to their effective sample size.
    weight = 1 / (1 + F.greatest(n - 1, F.lit(0.0)) * correlation)
    parents = nodes.groupBy(*levels[1:]).agg(
        F.sum(weight * bad).alias("bad"), F.sum(weight * n).alias("n")
    )
    joined = lookup_join(
        nodes, materialize(_posteriors(parents, levels[1:]), parent), parent
    )

    # The prior is the parent's leave-one-out (LOO) posterior, widened by dispersion among siblings.
    loo_alpha = F.col("alpha") - weight * bad
    loo_total = F.col("alpha") + F.col("beta") - weight * n
    prior_strength = 1 / (correlation + (1 - correlation) / (1 + loo_total)) - 1
    prior_alpha = prior_strength * loo_alpha / loo_total
    return joined.select(
        level,
        (prior_alpha + bad).alias("alpha"),
        (prior_strength - prior_alpha + n - bad).alias("beta"),
    )


def _intraclass_correlation(nodes: DataFrame, parent: str) -> float:
    """Estimate intraclass correlation from the overdispersion of sibling rates (Kleinman, 1973).

    A node's weight saturates as its page count grows, so one very large host can't dominate.
    """
    n = F.col("n")
    rate = F.col("bad") / n
    weight = n / (1 + (n - 1) * _USUAL_CORRELATION)
    mean_rate = F.sum(weight * rate) / F.sum(weight)
    sum_of_squares = F.sum(weight * rate * rate) - mean_rate * F.sum(weight * rate)

    def expected_sum_of_squares(factor: Column) -> Column:
        dof = F.sum(weight * factor) - F.sum(weight * weight * factor) / F.sum(weight)
        return mean_rate * (1 - mean_rate) * dof

    by_parent = nodes.filter(n > 0).groupBy(parent)
    moments = by_parent.agg(
        (sum_of_squares - expected_sum_of_squares(1 / n)).alias("excess"),
        expected_sum_of_squares(1 - 1 / n).alias("room"),
    )
    excess, max_excess = moments.agg(F.sum("excess"), F.sum("room")).first()
    if (max_excess or 0) < 1:
        return _USUAL_CORRELATION
    return min(max(excess / max_excess, _LEAST_CORRELATION), _MOST_CORRELATION)


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _host() -> Column:
    return F.translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def _site(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share a reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _match_rule(rule: Rule) -> Column:
    host = F.col("host")
    host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
    rule_struct = F.struct(
        F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
