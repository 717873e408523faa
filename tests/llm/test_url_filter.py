"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from adtally.llm.queries import URL_RULES
from adtally.llm.url_filter import filter_urls, create_rule_table
from tests.llm.corpus import PAGES_SCHEMA, table
from tests.support import assert_same_rows

BLOCKED_URL = "https://example.com/en/1"


def html_with_canonical_link(target):
    return f'<head><link href="{target}" REL="canonical"></head><body>text'


def test_longest_matching_rule_takes_precedence(spark, either_join):
    cases = [
        (
            "https://example.com/en/1",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "HTTP://A.Example.COM/en/?q=/x#y",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/1",
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("https://É.net/fr/\n1", "É.net", "/fr/\n1", "net/fr/", "block"),
        ("https://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            "://" + "a." * 20_000 + "net/es/",
            "a." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    page_cases = [
        *enumerate(cases),
        (0, cases[0]),
        (None, cases[0]),
        *((n, cases[1]) for n in range(100, 200)),
    ]
    pages = table(spark, PAGES_SCHEMA, [(n, case[0], None) for n, case in page_cases])
    assert_same_rows(
        filter_urls(pages, create_rule_table(spark, URL_RULES)),
        [(n, *case[1:], None) for n, case in page_cases],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        ("https://a.org/direct", html_with_canonical_link(BLOCKED_URL), "block"),
        (
            "https://a.org/x/relative",
            html_with_canonical_link("../direct#part"),
            "block",
        ),
        ("http://A.org/direct#other-scheme", "", "block"),
        (
            "https://b.org/?a=1&copy=2",
            "<meta http-equiv=Refresh content='0; URL=//a.org/direct'>",
            "block",
        ),
        (
            "https://c.org/",
            '<base href="https://b.org/">'
            + html_with_canonical_link("?a=1&amp;copy=2"),
            "block",
        ),
        ("https://short.org/1", None, "block"),
        (
            "https://www.example.com/en/1",
            html_with_canonical_link(BLOCKED_URL),
            "allow",
        ),
        ("https://a.org/direct?page=2", "", "allow"),
        (
            "https://d.org/comment",
            f"<!-- {html_with_canonical_link(BLOCKED_URL)} -->",
            "allow",
        ),
        (
            "https://d.org/body",
            f"<body>{html_with_canonical_link(BLOCKED_URL)}",
            "allow",
        ),
        ("https://d.org/self", html_with_canonical_link("/self"), "allow"),
        ("https://d.org/broken", html_with_canonical_link("http://[broken"), "allow"),
        ("https://d.org/clean", html_with_canonical_link("https://e.org/"), "allow"),
        (None, html_with_canonical_link(BLOCKED_URL), "allow"),
    ]
    pages = table(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    redirects = [
        ("https://short.org/1", "https://short.org/2"),
        ("https://short.org/2", "https://c.org"),
        (None, BLOCKED_URL),
    ]
    verdicts_df = filter_urls(
        pages,
        create_rule_table(spark, URL_RULES),
        table(spark, "url string, target string", redirects),
    )
    expected = [
        (n, verdict, BLOCKED_URL if verdict == "block" else None)
        for n, (_, _, verdict) in enumerate(cases)
    ]
    assert_same_rows(
        verdicts_df.select("page_id", "verdict", "blocked_alias"), expected
    )


def test_first_meta_refresh_is_used_even_in_body(spark):
    def meta_refresh(target):
        return f'<meta http-equiv="refresh" content="0; url={target}">'

    cases = [
        (f"<body><p>text</p>{meta_refresh(BLOCKED_URL)}</body>", "block"),
        (
            f"{html_with_canonical_link('/own')}</body>{meta_refresh(BLOCKED_URL)}",
            "block",
        ),
        (f'<body><base href="https://example.com/en/">{meta_refresh("1")}', "block"),
        (f"{meta_refresh('/first')}<body>{meta_refresh(BLOCKED_URL)}", "allow"),
        (
            f"<body><!-- {meta_refresh(BLOCKED_URL)} --><script>'{meta_refresh(BLOCKED_URL)}'</script>",
            "allow",
        ),
        (
            f"<body>{html_with_canonical_link(BLOCKED_URL)}{meta_refresh('/other')}",
            "allow",
        ),
    ]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://a.org/{n}", html) for n, (html, _) in enumerate(cases)],
    )
    verdicts_df = filter_urls(pages, create_rule_table(spark, URL_RULES)).select(
        "page_id", "verdict"
    )
    assert_same_rows(
        verdicts_df, [(n, verdict) for n, (_, verdict) in enumerate(cases)]
    )


def test_allow_wins_ties_and_invalid_rules_are_ignored_or_rejected(spark):
    pages = table(spark, PAGES_SCHEMA, [(1, "http://a.org/", None)])
    rules = create_rule_table(
        spark, [("block", "a.org", "/"), ("allow", "A.org", "/"), ("block", None, "/")]
    )
    assert filter_urls(pages, rules).first()[3:5] == ("a.org/", "allow")
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages, create_rule_table(spark, [("deny", "a.org", "/")]))


def test_empty_pages_and_rules_produce_no_rows(spark):
    assert (
        filter_urls(
            table(spark, PAGES_SCHEMA, []), create_rule_table(spark, [])
        ).count()
        == 0
    )
