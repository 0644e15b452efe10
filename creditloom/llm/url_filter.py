"""Classify URLs with allow/block rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical empirical Bayes estimate, computed with DataFrame functions only. A
host's bad-page rate has a beta prior centred on its registered domain's rate. Likewise, a domain's
prior is centred on its suffix's rate, and a suffix's on the corpus rate. Each prior's strength is
estimated from the variance between siblings. Hosts with few labelled pages are therefore shrunk
towards their domain's rate, while hosts with many stay close to their observed rate.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.sources.storage import Workspace, materialize

# Multi-label public suffixes. For any other host, the suffix is its last label.
COMMON_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "com.br",
        "com.cn",
    ),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "com.mx",
        "co.nz",
        "com.tr",
        "co.za",
        "blogspot.com",
        "github.io",
    ),
)
# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 200.0

_LEVELS = ("site", "domain", "suffix", "corpus")
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, on paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing only ASCII.

    Returns an empty string if there is no match.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`, or an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict, bad_rate, bad_rate_bound` for each page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when the lower posterior bound of its host's bad-page rate, at the given confidence,
    exceeds `max_bad_rate`. `outcomes` holds labelled pages with a `url` and a boolean `bad`.

    A null URL or one without `://` has an empty host and path and no reputation, and is allowed.
    Null labels are ignored, and if there are no labels at all, only rules can block. Each input row
    produces one output row, regardless of its id or length, so empty input produces no rows. Other
    columns are ignored.
    """
    url = F.col(url_col)
    parsed = pages.select(
        F.col(id_col).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    unlabelled = parsed.select("host", F.lit(None).cast("boolean").alias("bad"))
    labelled = outcomes.select(extract_host(F.col("url")).alias("host"), "bad")
    reputation = compute_host_reputation(
        labelled.unionByName(unlabelled), confidence, suffixes
    )

    matched_rule = _match_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return parsed.join(
        reputation, _normalize_host(F.col("host")) == F.col("site"), "left"
    ).select(
        *parsed.columns,
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Compute `site, domain, suffix, bad_rate, bad_rate_bound` from `host` and a nullable `bad`.

    A site is a host with its user info, port and trailing dot removed. `bad_rate` is its posterior
    mean, and `bad_rate_bound` is a lower bound from a normal approximation to the posterior.
    """
    site_counts = outcomes.groupBy(_normalize_host(F.col("host")).alias("site")).agg(
        F.count("bad").cast("double").alias("n"),
        F.count_if("bad").cast("double").alias("n_bad"),
    )
    counts = site_counts.filter(F.col("site") != "").withColumns(
        _extract_domain_and_suffix(F.col("site"), suffixes)
    )
    n, n_bad = F.col("n"), F.col("n_bad")
    with Workspace(outcomes.sparkSession, "reputation") as workspace:
        levels = []
        for level in range(1, len(_LEVELS)):
            counts = workspace.store(counts)
            strength = _estimate_prior_strength(counts, _LEVELS[level])
            levels.append((counts, strength, _LEVELS[level]))
            # Pages from the same host are correlated, so roll up effective sample sizes. This caps
            # a large host's influence on its parent level.
            weight = (strength + 1) / (strength + n)
            counts = counts.groupBy(*_LEVELS[level:])
            counts = counts.agg(
                F.sum(weight * n).alias("n"), F.sum(weight * n_bad).alias("n_bad")
            )

        posteriors = counts.withColumn("bad_rate", (n_bad + 0.5) / (n + 1))
        for counts, strength, parent_col in reversed(levels):
            priors = workspace.store(
                posteriors.select(parent_col, F.col("bad_rate").alias("prior"))
            )
            posterior_mean = (n_bad + strength * F.col("prior")) / (n + strength)
            posteriors = counts.join(priors, parent_col).withColumn(
                "bad_rate", posterior_mean
            )

        rate = F.col("bad_rate")
        stddev = F.sqrt(rate * (1 - rate) / (n + strength + 1))
        lower_bound = F.greatest(
            rate - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0)
        )
        return materialize(
            posteriors.select(*_LEVELS[:-1], rate, lower_bound.alias("bad_rate_bound"))
        )


def _estimate_prior_strength(counts: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's alpha + beta by the method of moments, pooled over all parents.

    Sampling noise explains part of the variance of sibling rates around their parent's rate. The
    excess (overdispersion) gives the intraclass correlation, which is 1 / (alpha + beta + 1).
    """
    n, n_bad = F.col("n"), F.col("n_bad")
    total = F.sum(n)
    rate = F.sum(n_bad) / F.sum(n)
    dof = F.count("*") - 1
    sum_of_squares = F.sum(n_bad * n_bad / n) - total * rate * rate
    by_parent = counts.filter(n > 0).groupBy(parent_col)
    by_parent = by_parent.agg(
        (sum_of_squares - rate * (1 - rate) * dof).alias("excess"),
        (rate * (1 - rate) * (total - F.sum(n * n) / total - dof)).alias("possible"),
    )
    excess, max_excess = by_parent.agg(F.sum("excess"), F.sum("possible")).first()
    if (max_excess or 0) < 1e-9:
        return DEFAULT_PRIOR
    if excess <= 0:
        return STRONGEST_PRIOR
    return min(max(max_excess / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _extract_domain_and_suffix(
    site: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a site's registered domain and public suffix. An IP address is its own domain."""
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_known_suffix = F.substring_index(site, ".", -n_labels).isin(*suffixes)
        n_suffix_labels = F.when(has_known_suffix, n_labels).otherwise(n_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    is_ip_address = site.rlike(r"^(\[|[0-9.]+\z)")
    return {
        "domain": F.when(is_ip_address, site).otherwise(
            get_last_labels(n_suffix_labels + 1)
        ),
        "suffix": F.when(is_ip_address, "(address)").otherwise(
            get_last_labels(n_suffix_labels)
        ),
        "corpus": F.lit(""),
    }


def _match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the highest-precedence match as a struct of `rule` (host + path) and `verdict`."""

    def make_struct(rule: str | None, verdict: str | None) -> Column:
        return F.struct(F.lit(rule), F.lit(verdict)).cast(
            "struct<rule: string, verdict: string>"
        )

    matched_rule = F.when(host.isNull(), make_struct(None, None))
    for verdict, rule_host, rule_path in sorted(rules, key=_precedence):
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {verdict!r}")
        host_matches = (host == rule_host) | host.endswith(f".{rule_host}")
        is_match = host_matches & path.startswith(rule_path)
        matched_rule = matched_rule.when(
            is_match, make_struct(rule_host + rule_path, verdict)
        )
    return matched_rule


def _precedence(rule: Rule) -> tuple[int, bool]:
    verdict, host, path = rule
    return -len(host + path), verdict != "block"
