"""Tests for URL filtering. All hosts and pages are synthetic."""

from pyspark.sql import functions as F

from tests.llm.support import PAGE_SCHEMA, prose, table, with_conflicting_columns
from tests.support.tables import to_sorted_tuples
from turnout.llm.jobs import URL_RULES
from turnout.llm.urls import UrlRule, filter_urls, weak_label

LABELLED_URL_SCHEMA = "page_id long, url string, is_bad boolean"


def run_url_filter(spark, rows, rules=()):
    pages_df = with_conflicting_columns(table(spark, LABELLED_URL_SCHEMA, rows))
    return filter_urls(pages_df, F.col("is_bad"), rules)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 20_000
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.NET": ("a.net", "", None, "allow"),
        "http://net/?q=/x": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.Example.net/en/A#b/c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://example.com/de/\n://b/": (
            "example.com",
            "/de/\n://b/",
            "example.com/de/",
            "block",
        ),
        "http://example.com?/de/": ("example.com", "", None, "allow"),
        "http://me@a.org:80/fr/": ("me@a.org:80", "/fr/", None, "allow"),
        f"http://a.org/fr{deep_path}": ("a.org", f"/fr{deep_path}", "org/fr/", "allow"),
    }
    actual = to_sorted_tuples(run_url_filter(spark, enumerate(cases), URL_RULES))
    assert [row[1:5] for row in actual] == list(cases.values())


def test_rule_order_breaks_length_ties(spark):
    rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "test", "/xy")]
    rows = [
        (None, "http://a.test/xy"),
        (1, "http://a.test/xy"),
        (1, "http://a.test/xy"),
    ]
    result_df = run_url_filter(spark, rows, rules).select("page_id", "verdict")
    assert to_sorted_tuples(result_df) == [(None, "block"), (1, "block"), (1, "block")]


def test_generalised_and_merged_templates_classify_held_out_urls(large_spark):
    def generate_section_urls(host: str, path_template: str, bad_per_ten: int):
        for i in range(60):
            url = f"http://{host}{path_template.format(n=i, slug=prose(i, 1))}"
            yield url, None if i >= 40 else i % 10 < bad_per_ten

    sections = [
        *[("mixed.test", f"/{lang}/news/{{n}}.html", 1) for lang in ("en", "de", "fr")],
        *[
            ("mixed.test", f"/{lang}/sport/{{n}}.html", 1)
            for lang in ("en", "de", "fr")
        ],
        *[
            ("mixed.test", f"/{lang}/tag/{lang}{{slug}}/", 9)
            for lang in ("en", "de", "fr")
        ],
        ("clean.test", "/en/tag/{slug}", 0),
        ("farm.test", "/p/3f2a9c1e-{n:04}-4bde", 10),
    ]
    urls = [url for section in sections for url in generate_section_urls(*section)]
    urls += [("http://once.test/a", True), ("http://once.test/a", None)]
    held_out_ids = [
        page_id for page_id, (_, is_bad) in enumerate(urls) if is_bad is None
    ]
    result_df = run_url_filter(
        large_spark, [(page_id, *url) for page_id, url in enumerate(urls)]
    )
    verdict_groups = result_df.filter(F.col("page_id").isin(held_out_ids)).groupBy(
        "host", "template", "verdict"
    )
    assert to_sorted_tuples(verdict_groups.count()) == [
        ("clean.test", "/en/tag/{var}", "allow", 20),
        ("farm.test", "/p/{n}", "block", 20),
        ("mixed.test", "/*/news/{n}.html", "allow", 60),
        ("mixed.test", "/*/sport/{n}.html", "allow", 60),
        ("mixed.test", "/*/tag/{var}", "block", 60),
        ("once.test", "/{var}", "allow", 1),
    ]


def test_weak_label_uses_url_and_visible_text(spark):
    article = f"<script>{'$$$ ' * 99}</script><p>{prose(0)}</p>"
    pages = [
        (1, "http://roads.test/", article),
        (2, "http://Best-Casino.test/", article),
        (3, None, "<p>too short</p>"),
        (4, "http://a.test/", None),
    ]
    labels_df = table(spark, PAGE_SCHEMA, pages).select("page_id", weak_label())
    assert to_sorted_tuples(labels_df) == [(1, False), (2, True), (3, True), (4, None)]


def test_empty_table(spark):
    assert run_url_filter(spark, [], URL_RULES).count() == 0
