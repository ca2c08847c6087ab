"""All hosts and labels are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm.queries import URL_RULES
from eventlens.llm.suffixes import parse_suffix_list, with_domain_and_suffix
from eventlens.llm.url_filter import (
    Rule,
    beta_lower_bound,
    classify_urls,
    site_posteriors,
)
from tests.llm.corpus import to_multiset, table

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, is_bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.COM/en/X?q#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/\n://com/": ("net", "/fr/\n://com/", "net/fr/", "block"),
        "http://Ä.org#/": ("Ä.org", "", None, "allow"),
        "http://a.tie.org/ab": ("a.tie.org", "/ab", "a.tie.org/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "http://a.org/" + "x" * 100_000: ("a.org", "/" + "x" * 100_000, None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tied_rules = [
        Rule("allow", "tie.org", "/ab"),
        Rule("block", "a.tie.org"),
        Rule("allow", "a.tie.org"),
    ]
    pages = [(i or None, url) for i, url in enumerate(cases)]
    rules = [*URL_RULES, *tied_rules]
    classified_df = classify_urls(
        table(spark, PAGES, pages * 2), table(spark, OUTCOMES, []), rules
    )
    expected = {(page_id, *cases[url]): 2 for page_id, url in pages}
    assert (
        to_multiset(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_classifies_hosts_using_own_and_sibling_host_labels(spark, no_broadcasts):
    def make_outcomes(host: str, n_bad: int, n_good: int) -> list[tuple]:
        return [
            (f"http://{host}/", is_bad)
            for is_bad in [True] * n_bad + [False] * n_good + [None]
        ]

    labelled = make_outcomes("unlucky.shop1.co.uk", 1, 0) + make_outcomes(
        "hacked.shop2.co.uk", 900, 20
    )
    for i in range(6):
        labelled += make_outcomes(f"h{i}.spam.co.uk", 19, 1)
        for shop in range(8):
            labelled += make_outcomes(f"h{i}.shop{shop}.co.uk", 1, 19)
    labelled += make_outcomes("10.0.0.1", 50, 0) + make_outcomes("10.1.0.1", 50, 0)
    verdicts = {
        "h0.spam.co.uk/": "block",
        "me@H0.spam.co.uk.:8080/": "block",
        "h0.spam.co.uk/legal/": "allow",
        "unseen.spam.co.uk/": "block",
        "unseen.co.uk/": "allow",
        "unlucky.shop1.co.uk/": "allow",
        "hacked.shop2.co.uk/": "block",
        "unseen.shop2.co.uk/": "allow",
        "10.0.0.1/": "block",
        "10.2.0.1/": "allow",
    }
    pages = table(
        spark,
        PAGES,
        [(page_id, f"https://{url}") for page_id, url in enumerate(verdicts)],
    )
    rules = [Rule("allow", "spam.co.uk", "/legal/")]
    classified_df = classify_urls(pages, table(spark, OUTCOMES, labelled), rules)
    assert sorted(to_multiset(classified_df, "page_id", "verdict").elements()) == [
        *enumerate(verdicts.values())
    ]


@pytest.mark.parametrize(
    "suffix", ["co.uk", "co.il", "com.pe", "gob.mx", "netlify.app"]
)
def test_spam_domain_does_not_affect_others_under_same_public_suffix(spark, suffix):
    labelled = [(f"http://h{i}.spam.{suffix}/", True) for i in range(300)] * 5
    labelled += [(f"http://www.shop{i}.{suffix}/", False) for i in range(8)] * 5
    pages = table(
        spark, PAGES, [(1, f"x://innocent.{suffix}/"), (2, f"x://new.spam.{suffix}/")]
    )
    classified_df = classify_urls(pages, table(spark, OUTCOMES, labelled))
    assert sorted(to_multiset(classified_df, "page_id", "verdict")) == [
        (1, "allow"),
        (2, "block"),
    ]


def test_suffix_rules_support_wildcards_and_exceptions(spark):
    rules = parse_suffix_list(
        "// a comment\n\njp\n*.kobe.jp ignored\n!city.kobe.jp\n公司.cn\nUK.com"
    )
    expected = {
        "a.b.c.kobe.jp": ("b.c.kobe.jp", "c.kobe.jp"),
        "www.city.kobe.jp": ("city.kobe.jp", "kobe.jp"),
        "kobe.jp": ("kobe.jp", "jp"),
        "a.b.uk.com": ("b.uk.com", "uk.com"),
        "a.b.xn--55qx5d.cn": ("b.xn--55qx5d.cn", "xn--55qx5d.cn"),
        "a.b.公司.cn": ("b.公司.cn", "公司.cn"),
        "a.b.unlisted": ("b.unlisted", "unlisted"),
        "10.0.0.1": ("10.0.0.1", ""),
        "": ("", ""),
    }
    result_df = with_domain_and_suffix(
        table(spark, "host string", [*zip(expected)]), "host", rules
    )
    assert {
        row.host: (row.domain, row.suffix) for row in result_df.collect()
    } == expected


def test_posterior_means_have_lower_error_than_observed_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    observed_rates = {}
    rows = []
    for domain, domain_rate in enumerate(rng.beta(1, 3, 40)):
        for host, host_rate in enumerate(
            rng.beta(30 * domain_rate, 30 * (1 - domain_rate), 10)
        ):
            site, labels = (
                f"h{host}.d{domain}.com",
                rng.random(rng.integers(1, 9)) < host_rate,
            )
            true_rates[site], observed_rates[site] = host_rate, labels.mean()
            rows += [(site, bool(is_bad)) for is_bad in labels]
    posteriors = site_posteriors(
        table(spark, "site string, is_bad boolean", rows)
    ).collect()
    posterior_means = {site: alpha / (alpha + beta) for site, alpha, beta in posteriors}

    def squared_error(rates: dict[str, float]) -> float:
        return sum((rates[site] - true_rates[site]) ** 2 for site in true_rates)

    assert squared_error(posterior_means) < 0.4 * squared_error(observed_rates)


def test_beta_lower_bound_approximates_posterior_quantile(spark):
    shapes = [
        (0.01, 3.0),
        (0.5, 2.0),
        (1.0, 1.0),
        (2.3, 0.2),
        (20.0, 4.0),
        (700.0, 9000.0),
    ]
    bound = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, actual in (
        table(spark, "a double, b double", shapes).select("a", "b", bound).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.025)


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(table(spark, PAGES, []), table(spark, OUTCOMES, [])).count() == 0
    )
