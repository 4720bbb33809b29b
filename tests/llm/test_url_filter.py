import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_match_sql,
    documents,
    collect_sorted,
    get_physical_plan,
)
from tests.support import collect_tuples
from tillbook.llm import queries
from tillbook.llm.shift_and import GlobAutomaton, escape
from tillbook.llm.url_filter import classify_urls, build_site_rules

GLOB_TO_REGEX = {"**": ".*", "*": "[^/?]*", "?": "[^/?]"}


def matches(glob, text):
    tokens = re.findall(r"\*\*|\\.|.", glob)
    return re.fullmatch(
        "".join(GLOB_TO_REGEX.get(token) or re.escape(token[-1]) for token in tokens),
        text,
    )


def collect_url_decisions(spark, urls, *args):
    return collect_sorted(classify_urls(documents(spark, urls), *args, url_col="text"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", "/", "*", "**", "?", r"\?"]), max_size=6
        ).map("".join),
        max_size=40,
    ),
    st.lists(st.text("aéè/?", max_size=7), max_size=20),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    expected = [
        next((i for i, glob in enumerate(globs) if matches(glob, text)), -1)
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_patterns_can_span_multiple_bitmask_words():
    texts = ["a*?\\" * length for length in range(1, 60)]
    assert GlobAutomaton(list(map(escape, texts))).first_match(
        pa.array([*texts, "a"])
    ).tolist() == [*range(59), -1]


def test_site_policy_matches_sql(spark, odd_folder):
    verdicts_df = queries.url_verdicts(spark, odd_folder)
    assert_columns_match_sql(verdicts_df, odd_folder, "site_policy_rules")
    assert set(
        collect_tuples(verdicts_df.filter("rule IS NOT NULL"), "verdict", "rule")
    ) == set(queries.SITE_POLICY)
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_default_rules_block_unwanted_urls(spark):
    expected = {
        "https://Best-CASINO.example/": "gambling",
        "https://news.example/casino-closes": None,
        "https://shop.example/cart/1": "account page",
        "https://shop.example/a?x=1&sessionid=2": "session link",
        "https://files.example/a/b.zip#top": "not a text",
        "https://example.zip": None,
    }
    rows = collect_url_decisions(spark, list(expected))
    assert [(row.rule, row.verdict) for row in rows] == [
        (rule, "block" if rule else "allow") for rule in expected.values()
    ]


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = build_site_rules([("allow", "a.org/"), ("block", "org/xy")])
    assert [
        row.verdict
        for row in collect_url_decisions(
            spark, ["http://a.org/xyz", "http://a.org/x"], rules
        )
    ] == ["block", "allow"]


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    urls = [None, "", "plain", *["http://a.example/" + "x" * 50_000 + ".exe"] * 2]
    pages_df = documents(spark, urls, [None] * 5, host=[1] * 5, Verdict=[1] * 5)
    result_df = classify_urls(pages_df, url_col="text")
    assert (
        sorted(collect_tuples(result_df, "host", "verdict"))
        == [("", "allow")] * 3 + [("a.example", "block")] * 2
    )
    assert [
        row.verdict for row in collect_url_decisions(spark, urls[:3], [], "block")
    ] == ["block"] * 3
