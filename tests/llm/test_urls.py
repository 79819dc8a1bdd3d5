"""Test URL rules, and check the glob automaton against regular expressions. All URLs are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutline.llm.plans import URL_RULES
from cutline.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from cutline.llm.wildcards import GlobAutomaton
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_physical_plan


def wildcard_to_regex(pattern):
    replacements = {"?": "[^/]", "*": "[^/]*"}
    return re.sub(r"\*+|\?", lambda match: replacements.get(match[0], ".*"), pattern)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab/😀*?", max_size=8), max_size=30),
    st.lists(st.text("abc/😀*", max_size=9), max_size=10),
    st.integers(0, 130),
)
def test_first_match_agrees_with_regex(patterns, texts, offset):
    patterns = ["z" * offset, *patterns]
    expected = [
        next(
            (
                i
                for i, pattern in enumerate(patterns)
                if re.fullmatch(wildcard_to_regex(pattern), text)
            ),
            -1,
        )
        for text in texts
    ]
    assert GlobAutomaton(patterns).first_match(texts).tolist() == expected


def test_pattern_can_span_multiple_machine_words():
    automaton = GlobAutomaton(["a" * 70 + "*" + "b" * 70])
    assert automaton.first_match(
        ["a" * 99 + "b" * 70, "a" * 69 + "b" * 99]
    ).tolist() == [0, -1]


LONG_PATH = "/fr/" + "x" * 20_000

URL_VERDICT_CASES = [
    ("https://Example.COM/en/1?x=/y", "example.com", "/en/1", "example.com/en/", BLOCK),
    (
        "http://a.www.example.com/en/#a",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?/en/", "example.com", "", None, ALLOW),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, ALLOW),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, ALLOW),
    ("x://net/es/\n?u=http://a.com/", "net", "/es/\n", "net/es/", BLOCK),
    (f"http://a.net{LONG_PATH}", "a.net", LONG_PATH, "net/fr/", BLOCK),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def get_url_verdicts(spark, urls, rules, **options):
    pages = with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], "url string"), "host", "rule"
    )
    return apply_url_rules(pages, rules, **options).select(
        "url", "host", "path", "rule", "verdict"
    )


def test_longest_matching_rule_takes_precedence(spark):
    verdicts = get_url_verdicts(spark, [row[0] for row in URL_VERDICT_CASES], URL_RULES)
    assert_same_rows(verdicts.collect(), URL_VERDICT_CASES)
    assert (
        "Exchange" not in get_physical_plan(verdicts)
        and get_physical_plan(verdicts).count("per_task(") == 1
    )


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [UrlRule(ALLOW, "ad?.*.org"), UrlRule(ALLOW, "IO", "/**.pdf")]
    rules += [UrlRule(ALLOW, "a.io", "/*"), UrlRule(BLOCK, "a.io", "/b")]
    urls = ["x://ads.b.org", "x://ads.b.organic", "x://b.io/c/d.pdf", "x://a.io/b"]
    verdicts = get_url_verdicts(spark, urls, rules, default=BLOCK)
    assert verdicts.select("rule", "verdict").collect() == [
        ("ad?.*.org", ALLOW),
        (None, BLOCK),
        ("IO/**.pdf", ALLOW),
        ("a.io/b", BLOCK),
    ]


def test_empty_rules_and_empty_input(spark):
    assert get_url_verdicts(spark, ["x://a/b"], []).collect() == [
        ("x://a/b", "a", "/b", None, ALLOW)
    ]
    assert get_url_verdicts(spark, [], URL_RULES).collect() == []


@pytest.mark.parametrize("rule", [("maybe", "com"), (ALLOW, "a.com/en")])
def test_rejects_malformed_rules(rule):
    with pytest.raises(ValueError):
        UrlRule(*rule)
