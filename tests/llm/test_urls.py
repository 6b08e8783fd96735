"""Tests for URL classification. All URLs in this module are fake."""

from swimshed.llm.queries import URL_RULES, table, url_verdicts
from swimshed.llm.starter_examples import generate_url_examples
from swimshed.llm.urls import Rule, fit_url_model, classify_urls
from tests.llm.support import create_df
from tests.support import collect_tuples


def get_url_verdicts(spark, urls, model, rules):
    pages_df = create_df(spark, list(enumerate(urls)), page_id="bigint", url="string")
    return [
        row[1:]
        for row in collect_tuples(
            classify_urls(pages_df, model, rules),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
    ]


def test_query_classifies_every_page(spark, corpus_dir):
    rows = url_verdicts(spark, corpus_dir).collect()
    assert len(rows) == table(spark, corpus_dir, "pages").count()
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(row.verdict == verdict_by_rule[row.rule] for row in rows if row.rule)
    assert all(
        (row.verdict == "block") == (row.block_probability > 0.5)
        for row in rows
        if not row.rule
    )


def test_applies_longest_matching_rule_or_falls_back_to_model(spark, url_model):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?a=/b#c": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?u=ftp://net/": ("example.net", "", None, "allow"),
        "://É.net:80/\n": ("É.net:80", "/\n", None, "allow"),
        "https://poker-slots.example.org/fr/": (
            "poker-slots.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "https://poker-slots.example.org/de/": (
            "poker-slots.example.org",
            "/de/",
            None,
            "block",
        ),
        "https://net/" + "é" * 200_000: ("net", "/" + "é" * 200_000, "net/", "block"),
    }
    assert get_url_verdicts(spark, cases, url_model, URL_RULES) == list(cases.values())


def test_first_rule_takes_precedence_when_lengths_tie(spark, url_model):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/x/")]
    assert [
        get_url_verdicts(spark, ["http://a.org/x/"], url_model, ordered_rules)[0][3]
        for ordered_rules in (rules, rules[::-1])
    ] == [
        "block",
        "allow",
    ]


def test_classifies_held_out_examples_accurately(spark, url_model):
    rows = classify_urls(
        generate_url_examples(spark, 2100).offset(1500), url_model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) > 0.95 * 600


def test_blocks_nothing_without_labelled_urls(spark):
    model = fit_url_model(
        create_df(
            spark,
            [(None, True), ("http://a.org/", None)],
            url="string",
            blocked="boolean",
        )
    )
    assert (
        get_url_verdicts(spark, ["http://poker.example.org/"], model, [])[0][3]
        == "allow"
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, url_model):
    pages_df = create_df(
        spark,
        [("http://net/", 1, 2, 3)] * 2,
        url="string",
        HOST="int",
        rule="int",
        own="int",
    )
    assert (
        collect_tuples(
            classify_urls(pages_df, url_model, URL_RULES), "host", "rule", "own"
        )
        == [("net", "net/", 3)] * 2
    )
    assert classify_urls(pages_df.limit(0), url_model, URL_RULES).collect() == []
