"""Tests for URL filtering. All hostnames are fictitious."""

import pytest
from pyspark.sql.functions import array, size

from revtally.llm.bloom_cascade import build_cascade
from revtally.llm.url_filter import drop_blocked, classify_urls
from revtally.sources.inputs import create_small_dataframe
from tests.llm.building import (
    to_sorted_tuples,
    collect_and_check_columns,
    with_conflicting_columns,
)

RULES = [
    ("test", "/", "allow"),
    ("Shop.test", "/cart", "block"),
    ("shop.test", "/cart/help", "allow"),
    ("tie.example", None, "allow"),
    ("tie.example", None, "block"),
    ("tie.example", None, "block"),
    (None, "/", "block"),
    ("example", "/", None),
]
BLOCKLIST = [("spam.example", None), ("spam.test", ""), ("forum.example", "/ads/")]

# Maps each URL to its expected (host, path, rule, verdict, blocklist entry).
EXPECTED = {
    "https://a.SHOP.test/cart/1?x#y": (
        "a.shop.test",
        "/cart/1",
        "shop.test/cart",
        "block",
        None,
    ),
    "http://shop.test/cart/help": (
        "shop.test",
        "/cart/help",
        "shop.test/cart/help",
        "allow",
        None,
    ),
    "http://shop.test/Cart": ("shop.test", "/Cart", "test/", "allow", None),
    "http://myshop.test/cart": ("myshop.test", "/cart", "test/", "allow", None),
    "http://spam.test/a": ("spam.test", "/a", "test/", "allow", "spam.test"),
    "http://spam.test?/a": ("spam.test", "", None, "block", "spam.test"),
    "://www.spam.example#x": ("www.spam.example", "", None, "block", "spam.example"),
    "http://forum.example/ads/": (
        "forum.example",
        "/ads/",
        None,
        "block",
        "forum.example/ads/",
    ),
    "http://forum.example/ads": ("forum.example", "/ads", None, "allow", None),
    "http://tie.example": ("tie.example", "", "tie.example", "block", None),
    "http://É.example/a://test/\n": ("É.example", "/a://test/\n", None, "allow", None),
    f"http://test/{'a' * 200_000}": (
        "test",
        f"/{'a' * 200_000}",
        "test/",
        "allow",
        None,
    ),
    "spam.example/a": ("", "", None, "allow", None),
    "": ("", "", None, "allow", None),
    None: ("", "", None, "allow", None),
}


def make_input_frames(spark, urls, rules=RULES, blocklist=BLOCKLIST) -> tuple:
    pages_df = create_small_dataframe(spark, [(url,) for url in urls], "url string")
    return (
        with_conflicting_columns(pages_df, "host", "verdict"),
        create_small_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        create_small_dataframe(spark, blocklist, "host string, path string"),
    )


def test_cascade_is_exact_within_key_universe(spark):
    universe_df = spark.range(30_000).selectExpr("id", "'key ' || id AS key")
    cascade = build_cascade(
        universe_df.filter("id % 10 = 0"), universe_df.union(universe_df)
    )
    matched_df = universe_df.filter(size(cascade.listed(array("key"))) > 0)
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 30_000, 10))
    assert len(cascade.levels) > 2
    assert sum(level.value[1].nbytes for level in cascade.levels) < 2 * 3_000


def test_cascade_exceeding_max_bytes_raises(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(keys_df, keys_df, max_bytes=100)


def test_classifies_edge_case_and_duplicate_urls_without_join_or_shuffle(spark, capsys):
    classified_df = classify_urls(*make_input_frames(spark, [*EXPECTED] * 2))
    rows = to_sorted_tuples(
        collect_and_check_columns(classified_df),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "listed_as",
    )
    assert len(rows) == 2 * len(EXPECTED)
    assert {row[0]: row[1:] for row in rows} == EXPECTED
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_oversized_blocklist_is_sharded_without_changing_verdicts(spark):
    hosts = [f"host-{i}.example" for i in range(600)]
    expected = EXPECTED | {
        f"http://{host}": (
            host,
            "",
            None,
            *(("block", host) if i % 2 else ("allow", None)),
        )
        for i, host in enumerate(hosts)
    }
    blocklist = [*BLOCKLIST, *((host, "") for host in hosts[1::2])]
    classified_df = classify_urls(
        *make_input_frames(spark, expected, blocklist=blocklist), max_bytes=1000
    )
    rows = to_sorted_tuples(
        collect_and_check_columns(classified_df),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "listed_as",
    )
    assert len(rows) == len(expected)
    assert {row[0]: row[1:] for row in rows} == expected


def test_drop_blocked_keeps_allowed_rows_and_preserves_input_columns(spark):
    rows = collect_and_check_columns(drop_blocked(*make_input_frames(spark, EXPECTED)))
    allowed_urls = {url for url, result in EXPECTED.items() if "allow" in result}
    assert {(row["url"], row["verdict"]) for row in rows} == {
        (url, "own") for url in allowed_urls
    }


def test_handles_empty_inputs(spark):
    assert collect_and_check_columns(classify_urls(*make_input_frames(spark, []))) == []
    no_rules_df = classify_urls(
        *make_input_frames(spark, ["http://spam.test/"], rules=[], blocklist=[])
    )
    assert to_sorted_tuples(
        collect_and_check_columns(no_rules_df), "rule", "verdict"
    ) == [(None, "allow")]
