"""Tests for URL filtering with allow and block rules."""

import random

import pytest

from farelens.llm import queries
from farelens.llm.queries_sql import URL_VERDICTS
from farelens.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.support import add_colliding_columns
from tests.support import assert_matches_sql, assert_rows, frame


def pages(spark, rows):
    return add_colliding_columns(frame(spark, "page_id long, url string", rows))


def test_url_verdicts_match_sql(spark, data_dir):
    assert_matches_sql(queries.url_verdicts(spark, data_dir), URL_VERDICTS, data_dir)


def test_handles_edge_case_urls(spark):
    long_host = "a." * 20_000 + "org"
    long_path = "/fr/" + "b/" * 20_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "HTTP://É.Example.NET/en/#a": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "://..net/\n://org/fr/": ("..net", "/\n://org/fr/", "net/", "block"),
        f"x://{long_host}{long_path}": (long_host, long_path, "org/fr/", "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (None, 1, 1)]
    result_df = apply_url_rules(
        pages(spark, rows), create_rule_table(spark, queries.URL_RULES)
    )
    assert_rows(result_df, [(page_id, *cases[url]) for page_id, url in rows])


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_set_with_prefix_collisions_and_ties(
    spark, as_if_large, prefix_bytes
):
    rng = random.Random(1)

    def generate_url_parts(max_length):
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    def get_expected_verdict(host, path):
        matching_rules = [
            (len(suffix + prefix), action == "block", suffix + prefix, action)
            for action, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, "review")

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts(3)) for _ in range(400)
    ]
    url_parts = [generate_url_parts(5) for _ in range(400)] + [
        generate_url_parts(3)
    ] * 200
    rules_df = frame(
        spark, "verdict string, host string, path string", [*rules, (None, "a", "/")]
    )
    urls_df = pages(
        spark, enumerate(f"https://{host}{path}" for host, path in url_parts)
    )
    expected = [
        (n, *parts, *get_expected_verdict(*parts)) for n, parts in enumerate(url_parts)
    ]
    assert_rows(apply_url_rules(urls_df, rules_df, "review", prefix_bytes), expected)


def test_empty_rule_set_uses_default_verdict(spark):
    result_df = apply_url_rules(
        pages(spark, [(1, "http://a/b")]), create_rule_table(spark, []), "block"
    )
    assert_rows(result_df, [(1, "a", "/b", None, "block")])
