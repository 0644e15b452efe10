"""Tests for URL rules and host reputation. All URLs and their outcomes are synthetic."""

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.url_filter import Rule, compute_host_reputation, classify_urls
from creditloom.sources.tables import local_table, read_table
from tests.support import collect_tuples


def run_url_filter(spark, urls, outcomes=(), rules=()) -> list:
    pages_df = local_table(spark, list(enumerate(urls)), "page_id long, url string")
    pages_df = pages_df.selectExpr(
        "*", "'own' AS host", "'own' AS site", "'own' AS bad"
    )
    outcomes_df = local_table(spark, outcomes, "url string, bad boolean")
    return classify_urls(pages_df, outcomes_df, rules).orderBy("page_id").collect()


def record(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "com"
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "a://net/fr/\n://b.com/": ("net", "/fr/\n://b.com/", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        f"http://{long_host}/": (long_host, "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES,
        Rule("allow", "tie.org", "/"),
        Rule("block", "tie.org", "/"),
    ]
    results = run_url_filter(spark, [*expected] * 2, rules=rules)
    assert [tuple(row[1:5]) for row in results] == [*expected.values()] * 2


def test_reputation_uses_host_history_and_falls_back_to_parent_domain(spark):
    outcomes = [
        *[outcome for i in range(8) for outcome in record(f"h{i}.spam.co.uk", 19, 1)],
        *[
            outcome
            for i in range(40)
            for outcome in record(f"h{i}.fine{i % 8}.co.uk", 1, 19)
        ],
        *record("hacked.fine0.co.uk", 900, 10),
        *record("unlucky.fine1.co.uk", 1, 0),
        (None, True),
        ("http://new.fine2.co.uk/", None),
    ]
    expected = {
        "http://h0.spam.co.uk/": "block",
        "http://new.spam.co.uk/": "block",
        "http://new.spam.co.uk/help": "allow",
        "http://user@hacked.fine0.co.uk.:8080/": "block",
        "http://new.fine0.co.uk/": "allow",
        "http://unlucky.fine1.co.uk/": "allow",
        "http://unknown.org/": "allow",
        "http://192.0.2.7/": "allow",
    }
    results = run_url_filter(
        spark, expected, outcomes, [Rule("allow", "spam.co.uk", "/help")]
    )
    assert dict(zip(expected, [row.verdict for row in results])) == expected
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in results)


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(4, 8, 600)
    is_bad = rng.random((600, 10)) < true_rates[:, None]
    rows = [
        (f"h{i:03}.d{i % 5}.com", bad)
        for i, host_outcomes in enumerate(is_bad.tolist())
        for bad in host_outcomes
    ]
    reputation_df = compute_host_reputation(
        local_table(spark, rows, "host string, bad boolean")
    ).orderBy("site")
    smoothed_rates, lower_bounds = np.array(
        collect_tuples(reputation_df.select("bad_rate", "bad_rate_bound"))
    ).T
    assert smoothed_rates == pytest.approx((is_bad.sum(axis=1) + 4) / 22, abs=0.06)
    assert np.mean((smoothed_rates - true_rates) ** 2) < 0.6 * np.mean(
        (is_bad.mean(axis=1) - true_rates) ** 2
    )
    assert np.mean(lower_bounds <= true_rates) == pytest.approx(0.95, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []


def test_job_classifies_every_page(spark, medium_dir):
    result_pdf = queries.url_verdicts(spark, medium_dir).toPandas()
    n_pages = read_table(spark, medium_dir, "pages").count()
    assert result_pdf["page_id"].nunique() == len(result_pdf) == n_pages
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    reputation_verdicts = np.where(result_pdf["bad_rate_bound"] > 0.5, "block", "allow")
    expected = np.where(
        result_pdf["rule"].isna(),
        reputation_verdicts,
        result_pdf["rule"].map(rule_verdicts),
    )
    assert (result_pdf["verdict"] == expected).all() and result_pdf[
        "bad_rate"
    ].nunique() > 10
