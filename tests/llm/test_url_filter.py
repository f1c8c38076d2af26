"""Tests for URL rules on handwritten cases and for the URL model on unseen URLs. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from starmere.llm import queries
from starmere.llm.url_filter import UrlRule, UrlModel, fit_url_model, with_url_verdicts
from starmere.llm.url_labels import build_seed_labels
from tests.llm.corpus import (
    assert_matches_sql_on_selected_columns,
    with_clashing_columns,
)


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *queries.URL_RULES,
        UrlRule("block", "a.net", "/"),
        UrlRule("allow", "net", "/ab"),
    ]
    expected = {
        "https://WWW.Example.ORG/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.net/abc": ("a.net", "/abc", "a.net/", "block"),
        "http://example.org?next=http://b.com/fr/": ("example.org", "", None, "block"),
        "http://É.telecom/fr/"
        + "x" * 100_000: ("É.telecom", "/fr/" + "x" * 100_000, None, "block"),
        "example.org/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    classified_df = with_url_verdicts(
        with_clashing_columns(pages(spark, expected)), UrlModel((0.0,), 5.0), rules
    )
    assert classified_df.select("host", "path", "rule", "verdict").collect() == list(
        expected.values()
    )


def test_model_classifies_unseen_hostnames_by_substrings(spark):
    unwanted_names = [
        "royal-casino24",
        "bestpoker",
        "hot-adult-clips",
        "order-viagra",
        "mega-slots",
        "cheap-pills-now",
    ]
    benign_names = [
        "town-library",
        "marine-biology",
        "evening-news",
        "qwertz",
        "garden-club",
        "mountain-rescue",
    ]
    urls = [
        f"https://{name}.example.com/de/77.html"
        for name in unwanted_names + benign_names
    ]
    labels_df = build_seed_labels(spark)
    model = fit_url_model(labels_df)
    classified_df = with_url_verdicts(pages(spark, [*urls, None]), model)
    assert [row["verdict"] for row in classified_df.collect()] == ["block"] * 6 + [
        "allow"
    ] * 7
    means_df = with_url_verdicts(labels_df, model).agg(
        F.avg("block_probability"), F.avg(F.col("is_unwanted").cast("int"))
    )
    predicted, actual = means_df.first()
    assert predicted == pytest.approx(actual, abs=0.01)


@pytest.mark.parametrize(
    ("label", "verdict"), [(None, "allow"), (False, "allow"), (True, "block")]
)
def test_model_handles_fewer_than_two_classes(spark, label, verdict):
    rows = [("http://a.test/", label)] * 2 + [(None, True)]
    model = fit_url_model(
        spark.createDataFrame(rows, "url string, is_unwanted boolean")
    )
    assert (
        with_url_verdicts(pages(spark, ["http://b.test/"]), model).first()["verdict"]
        == verdict
    )
    assert with_url_verdicts(pages(spark, []), model).collect() == []


def test_sample_matches_sql_without_python_udfs_or_shuffle(spark, sample_dir, capsys):
    classified_df = queries.classify_urls(spark, sample_dir)
    assert_matches_sql_on_selected_columns(
        classified_df, queries.URL_RULE_MATCHES_SQL, sample_dir
    )
    classified_df.explain()
    assert not re.search("Python|Arrow|Exchange|UDF", capsys.readouterr().out)
