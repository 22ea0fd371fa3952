"""Tests for host reputation scoring and URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnotrend.llm import host_reputation, queries
from limnotrend.llm.host_reputation import drop_blocked, classify_urls, fit_reputations
from limnotrend.llm.urls import (
    extract_registered_domain,
    normalise_host,
    extract_public_suffix,
)
from tests.llm.support import make_documents, get_executed_plan, run_sql_statement
from tests.support.compare import assert_same_rows, to_sorted_tuples

SCHEMA = "page_id long, url string, bad boolean"


def make_pages(spark, labels_by_host):
    rows = [
        (page_id, f"http://{host}/", is_bad)
        for host, labels in labels_by_host.items()
        for page_id, is_bad in enumerate(labels)
    ]
    return make_documents(spark, rows, SCHEMA)


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "me:pw@a.b.example.com.:80": ("example.com", "com"),
        "www.example.co.uk": ("example.co.uk", "co.uk"),
        "a.me.pages.example": ("me.pages.example", "pages.example"),
        "10.0.0.1:8080": ("10.0.0.1", ""),
        "[::1]": ("[::1]", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    site = normalise_host(F.col("host"))
    suffix = extract_public_suffix(site, ["pages.example"])
    hosts = spark.createDataFrame([(host,) for host in expected], "host string")
    assert {
        row[0]: row[1:]
        for row in hosts.select(
            "host", extract_registered_domain(site, suffix), suffix
        ).collect()
    } == expected


def test_hosts_with_few_labels_shrink_towards_parent_prior(spark):
    labels_by_host = {f"h{i}.clean.com": [False] * 29 + [True] for i in range(20)}
    labels_by_host |= {f"h{i}.dirty.com": [True] * 29 + [False] for i in range(20)}
    cases = {
        "unlucky.clean.com": [True],
        "hacked.clean.com": [True] * 60,
        "new.dirty.com": [None],
        "new.org": [None],
    }
    pages = make_pages(spark, labels_by_host | cases)
    allowed_pages = drop_blocked(pages, fit_reputations(pages, F.col("bad")))
    assert allowed_pages.dtypes == pages.dtypes
    allowed_hosts = {
        url.split("/")[2] for (url,) in to_sorted_tuples(allowed_pages.select("url"))
    }
    assert allowed_hosts == {
        *[f"h{i}.clean.com" for i in range(20)],
        "unlucky.clean.com",
        "new.org",
    }


def test_recovers_prior_strength_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(0)
    rates = {f"h{i}.example.com": rate for i, rate in enumerate(rng.beta(2, 6, 1500))}
    labels_by_host = {
        host: (rng.random(rng.integers(1, 15)) < rate).tolist()
        for host, rate in rates.items()
    }
    fitted = fit_reputations(make_pages(spark, labels_by_host), F.col("bad")).toPandas()
    assert (fitted.evidence - fitted.n).mean() == pytest.approx(8, rel=0.25)
    true_rates = fitted.site.map(rates)
    assert ((fitted.bad_rate - true_rates) ** 2).mean() < 0.5 * (
        (fitted.n_bad / fitted.n - true_rates) ** 2
    ).mean()


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.5, 1.0, 3.0, 40.0)
        for beta in (0.5, 1.0, 3.0, 40.0)
    ]
    concentration = F.col("bad") + F.col("good")
    lower_bound = host_reputation._beta_quantile(
        F.col("bad") / concentration, concentration, 0.05
    )
    actual = [
        row[0]
        for row in spark.createDataFrame(shapes, "bad double, good double")
        .select(lower_bound)
        .collect()
    ]
    rng = np.random.default_rng(0)
    assert actual == pytest.approx(
        [np.quantile(rng.beta(*shape, 100_000), 0.05) for shape in shapes], abs=0.004
    )


def test_rules_classify_edge_case_urls(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/É?x=/#y": (
            "www.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://É.planet/"
        + "x" * 100_000: ("É.planet", "/" + "x" * 100_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_documents(
        spark, [(None, url, None) for url in expected] * 2, SCHEMA
    ).withColumn("host", F.lit("extra"))
    classified = classify_urls(
        pages, fit_reputations(pages, F.col("bad")), queries.URL_RULES
    )
    assert [row[1:5] for row in classified.collect()] == list(expected.values()) * 2


def test_empty_input_returns_no_rows(spark):
    pages = make_pages(spark, {})
    assert classify_urls(pages, fit_reputations(pages, F.col("bad"))).collect() == []


def test_query_matches_reference_sql_rules_without_python_udfs(spark, small_dir):
    result = queries.url_verdicts(spark, small_dir)
    rule_verdicts = result.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_verdicts, run_sql_statement("url_rules", small_dir))
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
