"""Tests for URL filter rules, using explicit examples and a regex reference. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from heliotrip.errors import SettingsError
from heliotrip.llm.globs import GlobSet, escape
from heliotrip.llm.queries import URL_RULES
from heliotrip.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    drop_blocked_urls,
    evaluate_url_rules,
)
from tests.llm.corpora import to_multiset, add_conflicting_columns, make_docs_df

GLOB_TO_REGEX = {
    "*a": "[^/]*a",
    "**é": ".*é",
    "?": "[^/]",
    "\\*": r"\*",
    "a": "a",
    "é": "é",
    "/": "/",
}
GLOB_SUFFIX_TO_REGEX = {"": "", "*": "[^/]*", "**": ".*"}
PATTERNS = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5),
    st.sampled_from(list(GLOB_SUFFIX_TO_REGEX)),
)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/" + "x" * 500_000
    cases = {
        "https://Blog.EXAMPLE.org/en/15?x=/es/#top": (
            "blog.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", BLOCK),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", ALLOW),
        "http://example.org?next=/es/": ("example.org", "", None, ALLOW),
        "http://a.net/b.com/de/http://c.org/": (
            "a.net",
            "/b.com/de/http://c.org/",
            None,
            ALLOW,
        ),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "://com/fr/\n": ("com", "/fr/\n", "com/fr/", ALLOW),
        f"ftp://a.com{long_path}": ("a.com", long_path, "com/de/", BLOCK),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = make_docs_df(spark, [(None, url) for url in cases], ["page_id", "url"])
    assert (
        dict(
            pages_df.select("url", evaluate_url_rules(col("url"), URL_RULES)).collect()
        )
        == cases
    )


def test_drops_blocked_urls_and_resolves_ties_to_block(spark):
    rules = [
        UrlRule.glob(ALLOW, "*.net/**"),
        UrlRule.glob(BLOCK, "**/*.exe"),
        UrlRule.site(ALLOW, "Ok.com", ""),
    ]
    allowed = [(1, "http://a.net/x"), (1, "http://a.net/x"), (2, "http://www.ok.com")]
    pages_df = make_docs_df(
        spark,
        [*allowed, (3, "http://a.net/x.exe"), (4, "http://ok.com.au/"), (5, None)],
        ["page_id", "url"],
    )
    assert to_multiset(
        drop_blocked_urls(add_conflicting_columns(pages_df), rules, BLOCK)
    ) == to_multiset(add_conflicting_columns(make_docs_df(spark, allowed)))
    assert drop_blocked_urls(pages_df, []).count() == 6
    assert drop_blocked_urls(pages_df.limit(0), rules).collect() == []
    with pytest.raises(SettingsError):
        drop_blocked_urls(pages_df, [UrlRule.glob("maybe", "**")])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(PATTERNS, max_size=60), st.lists(st.text("aé/*z", max_size=7), max_size=10)
)
def test_glob_set_matches_regex_reference(patterns, strings):
    regexes = [
        "".join(map(GLOB_TO_REGEX.get, tokens)) + GLOB_SUFFIX_TO_REGEX[suffix]
        for tokens, suffix in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if re.fullmatch(regex, text)), -1)
        for text in strings
    ]
    assert (
        GlobSet(["".join(tokens) + suffix for tokens, suffix in patterns])
        .first_match(strings)
        .tolist()
        == expected
    )


def test_patterns_match_across_state_bitset_word_boundaries():
    hosts = [f"host?{n}.example" for n in range(300)] + ["long" * 50]
    match_indices = GlobSet([f"*.{escape(host)}/**" for host in hosts]).first_match(
        [f"www.{host}/page" for host in hosts]
    )
    assert match_indices.tolist() == list(range(len(hosts)))
