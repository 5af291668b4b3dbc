"""Test URL rules and path templates. All hosts and labels are synthetic."""

import random
from collections import Counter
from dataclasses import astuple

import pytest

from tests.helpers import frame, records, collect_tuples
from tests.llm import plain
from tests.llm.samples import generate_text, with_conflicting_columns
from zonecast.errors import DataQualityError
from zonecast.llm.templates import build_tree, merge_similar, score_templates
from zonecast.llm.urls import UrlRule, filter_urls
from zonecast.operators.sizing import MAX_GROUP_ROWS

PAGES = "page_id bigint, url string, unwanted boolean"
RULES = [
    UrlRule("allow", "test"),
    UrlRule("block", "shop.test", "/ads/"),
    UrlRule("allow", "www.shop.test", "/ads/"),
]
RULES_SCHEMA = "verdict string, host string, path string"


@pytest.fixture(params=["list", "table"])
def given(request, spark):
    """Return a function that converts rules to a list or a DataFrame."""
    if request.param == "list":
        return list
    return lambda rules: frame(
        spark, RULES_SCHEMA, [astuple(rule) for rule in rules]
    ).selectExpr("*", "1 AS domain")


def test_longest_matching_rule_takes_precedence(spark, given):
    expected = {
        "HTTP://M.Shop.TEST/ads/1?x=/y#z": (
            "m.shop.test",
            "/ads/1",
            "shop.test/ads/",
            "block",
        ),
        "https://a.www.shop.test/ads/": (
            "a.www.shop.test",
            "/ads/",
            "www.shop.test/ads/",
            "allow",
        ),
        "https://myshop.test/ads/1": ("myshop.test", "/ads/1", "test/", "allow"),
        "https://shop.test/ADS/1": ("shop.test", "/ADS/1", "test/", "allow"),
        "https://shop.test?to=http://b.test/ads/": ("shop.test", "", None, "allow"),
        "x://É.test:80/a\n://b": ("É.test:80", "/a\n://b", None, "allow"),
        "shop.test/ads/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://long.test{'/a' * 100_000}": (
            "long.test",
            "/a" * 100_000,
            "test/",
            "allow",
        ),
    }
    pages_df = with_conflicting_columns(
        frame(spark, PAGES, [(None, url) for url in expected] * 2)
    )
    assert Counter(
        collect_tuples(
            filter_urls(pages_df, given(RULES)), "host", "path", "rule", "verdict"
        )
    ) == Counter([*expected.values()] * 2)


def test_rule_length_ties_prefer_longer_host_then_block(spark, given):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "A.test")]
    rules += [UrlRule("allow", "b.c.test"), UrlRule("block", "c.test", "/xy")]
    pages_df = frame(spark, PAGES, [(1, "http://a.test/"), (2, "http://b.c.test/xy")])
    assert collect_tuples(
        filter_urls(pages_df, given(rules)), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]


def test_large_blocklist_with_skewed_host(spark, either_join):
    host_expr = "if(id % 3 = 0, 'hot.test', 'h' || id || '.test')"
    rules_df = spark.range(0, 120_000, 2).selectExpr(
        "'block' AS verdict", f"{host_expr} AS host", "'/' || id || '/' AS path"
    )
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id",
        f"'http://www.' || {host_expr} || '/' || id || '/x' AS url",
        "false AS unwanted",
    )
    verdicts = dict(
        collect_tuples(filter_urls(pages_df, rules_df), "page_id", "verdict")
    )
    assert verdicts == {n: "allow" if n % 2 else "block" for n in range(3000)}


def test_rule_table_edge_cases(spark):
    pages_df = frame(spark, PAGES, [(1, "http://a.test/b")])

    def get_matched_rules(*rules):
        return collect_tuples(
            filter_urls(pages_df, frame(spark, RULES_SCHEMA, rules)), "rule"
        )

    assert get_matched_rules() == [(None,)]
    assert get_matched_rules(
        ("block", None, "/b"), *[("block", "a.test", None)] * 2
    ) == [("a.test/",)]
    with pytest.raises(DataQualityError):
        get_matched_rules(("block", "a.test", "/"), (None, "a.test", "/"))


def test_templates_propagate_labels_to_unlabelled_pages(spark, either_join):
    def make_slug(n):
        return generate_text(n, 4).replace(" ", "-")

    labelled = [
        (f"http://hot.test/{section}/{make_slug(n)}-{section}", n % 20 > 0)
        for section in ("tag", "search")
        for n in range(60)
    ]
    labelled += [
        (f"http://hot.test/{lang}/{n}.html", n % 20 == 0)
        for lang in ("en", "de")
        for n in range(60)
    ]
    labelled += [(f"http://calm.test/tag/{make_slug(n)}", False) for n in range(10)]
    labelled += [(f"http://calm.test/s/{n:032x}", True) for n in range(10, 30)] + [
        ("http://once.test/a", True)
    ]
    unlabelled = {
        "http://hot.test/tag/never-seen": ("/(?:search|tag)/*", "block"),
        "http://hot.test/de/9999.html": ("/(?:de|en)/{n}.html", "allow"),
        "http://calm.test/tag/never-seen": ("/tag/*", "allow"),
        f"http://calm.test/s/{'ab12' * 8}": ("/s/{id}", "block"),
        "http://once.test/b": ("/*", "allow"),
    }
    rows = [(0, *page) for page in labelled] + [
        (n, url) for n, url in enumerate(unlabelled, 1)
    ]
    result_df = filter_urls(frame(spark, PAGES, rows).repartition(4)).where(
        "page_id > 0"
    )
    assert [
        row[1:] for row in collect_tuples(result_df, "page_id", "template", "verdict")
    ] == list(unlabelled.values())


def test_detects_small_spam_section_among_larger_clean_sections(spark, either_join):
    section_expr = "if(id < 500, 'casino', 's' || translate(string(id % 100), '0123456789', 'abcdefghij'))"
    pages_df = spark.range(100_500).selectExpr(
        "id AS page_id",
        f"'http://hot.test/' || {section_expr} || '/' || id AS url",
        "id < 500 AS unwanted",
    )
    result_df = filter_urls(pages_df).selectExpr("page_id < 500 AS spam", "*")
    counts_df = result_df.groupBy("spam", "verdict", "purity", "template").count()
    assert collect_tuples(
        counts_df.where("spam"), "verdict", "count", "purity", "template"
    ) == [("block", 500, pytest.approx(500 / 502), "/casino/{n}")]
    assert collect_tuples(
        counts_df.where("NOT spam"), "verdict", "count", "template"
    ) == [("allow", 100_000, "/(?:sa|?99 more)/{n}")]


def test_host_with_many_sections_keeps_all_pages(spark):
    rows = [
        (
            n,
            f"http://wide.test/{generate_text(n % 50, 5).replace(' ', '')}/x/y/z/deep/er",
            True,
        )
        for n in range(500)
    ]
    results = records(filter_urls(frame(spark, PAGES, rows)))
    assert len(results) == 500
    assert {(row["template"][-14:], row["verdict"]) for row in results} == {
        ("/x/y/z/deep/er", "block")
    }


def test_discriminative_segment_determines_verdict_at_any_depth(spark):
    prefix_by_host = {
        "mostly-clean": "en/2025/01/08",
        "mostly-spam": "en/2025/01/08",
        "nested": "a/" * 3000 + "b",
    }
    rows = [
        (
            int(is_spam),
            f"http://{host}.test/{prefix}/{'casino/x' if is_spam else 'news/y'}",
            is_spam,
        )
        for host, prefix in prefix_by_host.items()
        for is_spam in [True, False] * 10 + [host == "mostly-spam"] * 40
    ]
    result_df = filter_urls(frame(spark, PAGES, rows)).selectExpr(
        "*", "substring_index(template, '/', -2) AS tail"
    )
    assert Counter(collect_tuples(result_df, "page_id", "tail", "verdict")) == {
        (1, "casino/x", "block"): 70,
        (0, "news/y", "allow"): 110,
    }


def test_splitting_large_host_across_tasks_preserves_templates(spark, setting):
    rng, paths = random.Random(3), [("", True), ("", False), ("unknown/x", None)] * 3
    for section in range(60):
        name, rates = generate_text(section, 3).replace(" ", ""), rng.choice(
            [(0.1, 0.1), (0.9, 0.9), (1, 0), (0, 1)]
        )
        for suffix, rate in zip(("/x", "/y/1", ""), (*rates, 0.5)):
            paths += [
                (name + suffix, rng.random() < rate) for _ in range(rng.randrange(12))
            ]
    rows = [
        (n, f"http://hot.test/{path}", unwanted)
        for n, (path, unwanted) in enumerate(paths)
    ]
    pages_df = frame(spark, PAGES, [*rows, (-1, "http://calm.test/a", False)])
    columns = ("page_id", "template", "purity", "verdict")
    expected = collect_tuples(filter_urls(pages_df), *columns)
    setting(MAX_GROUP_ROWS, 20)
    assert (
        collect_tuples(filter_urls(pages_df), *columns) == expected
        and len(expected) == len(rows) + 1
    )


@pytest.mark.parametrize("task_rows", [200_000, 60])
def test_templates_match_recursive_reference(spark, setting, task_rows):
    rng, pages = random.Random(5), []
    for host, num_sections in {"hot.test": 40, "calm.test": 6, "tiny.test": 1}.items():
        for section in range(num_sections):
            name = generate_text(section, 3).replace(" ", "")
            rates = rng.choice([(0.05, 0.05), (0.9, 0.9), (1, 0), (0, 1)])
            for suffix, rate in zip(("/x", "/y/p{}", "/{}/", ""), (*rates, *rates)):
                for n in range(rng.randrange(10)):
                    path = f"/{name}{suffix.format(n)}" + rng.choice(
                        [""] * 9 + ["/" + "z" * rng.randrange(1, 60)]
                    )
                    pages.append(
                        (
                            host,
                            path,
                            None if rng.random() < 0.2 else rng.random() < rate,
                        )
                    )
    pages += [("hot.test", "", True), ("unlabelled.test", "/a", None)]
    rows = [
        (n, f"http://{host}{path}", label)
        for n, (host, path, label) in enumerate(pages)
    ]

    setting(MAX_GROUP_ROWS, task_rows)
    results = collect_tuples(
        filter_urls(frame(spark, PAGES, rows)),
        "page_id",
        "template",
        "purity",
        "verdict",
    )
    assert results == [
        (n, template, pytest.approx(purity), "block" if purity >= 0.7 else "allow")
        for n, template, purity in plain.path_templates(pages)
    ]
    assert all(
        any(marker in template for _, template, *_ in results)
        for marker in ("*", "{n}", "|")
    )
    assert {verdict for n, *_, verdict in results if pages[n][0] == "hot.test"} == {
        "allow",
        "block",
    }


def test_branches_with_equal_totals_but_different_subtrees_are_not_merged():
    leaves = [
        ("a/x", 50, 50),
        ("a/y", 50, 0),
        ("b/x", 50, 0),
        ("b/y", 50, 50),
        ("c/x", 0, 0),
        ("", 2, 1),
    ]
    purity_by_template = {
        row["template"]: row["purity"]
        for row in score_templates(merge_similar(build_tree(leaves), 1.96), 0.5, 2.0)
    }
    high = (50 + 2 * (1 / 52)) / 52
    expected = {
        "/a/x": high,
        "/a/y": 1 - high,
        "/b/x": 1 - high,
        "/b/y": high,
        "/c/x": 0.5,
        "/": 0.5,
    }
    assert purity_by_template == pytest.approx(expected)


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(frame(spark, PAGES, []), RULES).isEmpty()
