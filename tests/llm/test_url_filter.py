"""Test the glob automaton against regular expressions, and the URL rules against SQL."""

import random
import re

import pyarrow as pa

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_query_matches_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.samples import append_input_rows
from tremorlake.llm.queries import url_verdicts
from tremorlake.llm.recipe import URL_RULES
from tremorlake.llm.tables import PAGES
from tremorlake.llm.url_filter import (
    BLOCK,
    GlobAutomaton,
    apply_url_rules,
    build_site_rules,
)
from tremorlake.operators.small_tables import create_local_df

# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (
        "http://A.Example.COM/en/X?q=/#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://É.org/a.net/es/", "É.org", "/a.net/es/", None, "allow"),
    ("x://net/fr/\nhttp://com/", "net", "/fr/\nhttp://com/", "net/fr/", "block"),
    ("http://casino.example.org/", "casino.example.org", "/", None, "block"),
    ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
    (
        f"http://a.org/{'x/' * 20_000}.exe",
        "a.org",
        f"/{'x/' * 20_000}.exe",
        None,
        "block",
    ),
]


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


def reference_glob_regex(glob):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\*\*|\\?.", glob)
    return re.compile(
        "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    )


def test_automaton_with_multiword_bitset_matches_regex_reference():
    rng = random.Random(0)
    tokens = [*"ababé//", "?", "*", "**", r"\*"]
    globs = ["".join(rng.choices(tokens, k=rng.randint(5, 9))) for _ in range(150)] + [
        ""
    ]
    texts = ["".join(rng.choices("abé/*", k=rng.randint(0, 8))) for _ in range(3000)]
    automaton = GlobAutomaton(globs)
    patterns = [reference_glob_regex(glob) for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if pattern.fullmatch(text)),
            len(globs),
        )
        for text in texts
    ]
    assert automaton.initial.size > 10 and len(set(expected)) > 40
    assert automaton.first_matches(pa.array(texts)).tolist() == expected


def test_applies_longest_site_rule_then_falls_back_to_globs(spark):
    verdicts_df = apply_url_rules(
        pages(spark, [case[0] for case in CASES * 2]), URL_RULES
    )
    actual = collect_rows(
        verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == CASES * 2
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_site_rule_matches_host_literally_without_requiring_path(spark):
    urls = ["http://a*.org", "http://x.a*.org/y", "http://ab.org", "http://a*.organic"]
    verdicts_df = apply_url_rules(
        pages(spark, urls), build_site_rules([(BLOCK, "a*.org", "")])
    )
    assert [row[1] for row in collect_rows(verdicts_df, "page_id", "verdict")] == [
        BLOCK
    ] * 2 + ["allow"] * 2


def test_normalization_prevents_obfuscated_urls_from_bypassing_rules(spark):
    # Synthetic URLs; the credentials are fake.
    obfuscated_urls = [
        "me:pw@a.org:8080/en/",
        "A.org./%65n/x",
        "%41.org//en/.",
        "a.org/x/../../en/y/..",
    ]
    other_urls = [
        "a.org/en",
        "a.org/en/../x",
        "a.org@b.org/en/",
        "a.org/%ff/en/",
        "a.org",
    ]
    pages_df = pages(
        spark, [*(f"http://{url}" for url in obfuscated_urls + other_urls), None]
    )
    for normalize, expected in [(False, [(5,)]), (True, [(0,), (1,), (2,), (3,)])]:
        verdicts_df = apply_url_rules(
            pages_df, build_site_rules([(BLOCK, "a.org", "/en/")]), undisguise=normalize
        )
        assert (
            collect_rows(verdicts_df.filter(verdicts_df.verdict == BLOCK), "page_id")
            == expected
        )


def test_handles_conflicting_columns_empty_rules_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        pages(spark, ["http://a.org/"]), "Verdict", "outcome", "row"
    )
    verdicts_df = apply_url_rules(pages_df, [], default=BLOCK)
    actual = collect_rows(verdicts_df, "verdict", "outcome", "row", "`a.b`")
    assert actual == [(BLOCK, "mine", "mine", "dotted")]
    assert apply_url_rules(pages(spark, []), URL_RULES).isEmpty()


def test_url_verdicts_matches_sql(spark, corpus_dir, data_dir):
    edge_case_rows = [
        {"page_id": -n, "url": case[0]} for n, case in enumerate(CASES, 1)
    ]
    append_input_rows(
        data_dir, PAGES, read_table_rows(PAGES, corpus_dir) + edge_case_rows
    )
    assert_query_matches_sql(spark, url_verdicts, PAGES, data_dir)
