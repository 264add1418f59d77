"""Tests for URL rules and their Bloom filter cascade lookup. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from bankgauge.llm import queries
from bankgauge.llm.bloom_cascade import build_cascade
from bankgauge.llm.url_filter import apply_url_rules, create_rule_table
from tests.compare import assert_same_rows, values
from tests.llm.corpus import column, folder, make_table_with_ids, run_specification

CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    (
        "http://M.Example.NET/en/1?q=/de/#a",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://example.net?to=/en/", "example.net", "", None, "allow"),
    ("ftp://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (
        "http://ÉCOLE.org/fr/http://a.net/",
        "École.org",
        "/fr/http://a.net/",
        "org/fr/",
        "allow",
    ),
    ("http://internet/", "internet", "/", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    data_dir = folder(
        tmp_path, pages=make_table_with_ids("pages", [url for url, *_ in CASES])
    )
    verdicts = queries.url_verdicts(spark, data_dir)
    assert values(verdicts, *verdicts.columns) == [
        (i, *case[1:]) for i, case in enumerate(CASES)
    ]
    assert_same_rows(verdicts, run_specification(data_dir, "url_verdicts"))


def test_block_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        *[
            ("allow", "A.test", "/x"),
            ("block", "a.test", "/x"),
            ("allow", "b.test", None),
        ],
        *[("allow", None, "/"), ("maybe", "c.test", "/"), ("allow", "c.tes", "t/")],
    ]
    pages = make_table_with_ids(
        "pages", ["x://a.test/xyz", "x://b.test", "x://c.test/"]
    )
    verdicts = apply_url_rules(pages, create_rule_table(spark, rules), default="review")
    assert column(verdicts, "verdict") == ["block", "allow", "review"]
    assert (
        column(apply_url_rules(pages, create_rule_table(spark, [])), "verdict")
        == ["allow"] * 3
    )


def test_large_rule_set_matches_brute_force_without_join_or_shuffle(spark, capsys):
    rng = random.Random(1)

    def generate_host_and_path(depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(2, depth)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(depth)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(400)
    ]
    url_parts = [generate_host_and_path(6) for _ in range(2000)]

    def get_expected_verdict(host: str, path: str) -> str:
        matches = [
            (len(domain + prefix), verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, "allow"))[1]

    pages = make_table_with_ids(
        "pages", [f"http://{host}{path}" for host, path in url_parts]
    )
    verdicts = apply_url_rules(pages, create_rule_table(spark, rules))
    assert column(verdicts, "verdict") == [
        get_expected_verdict(*parts) for parts in url_parts
    ]
    verdicts.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan
    assert_same_rows(
        apply_url_rules(pages, create_rule_table(spark, rules), largest_bytes=64),
        verdicts,
    )


def test_later_cascade_levels_correct_all_false_positives(spark):
    universe = spark.range(6000).toDF("key")
    key = col("key")
    cascade = build_cascade(universe.filter(key % 7 == 0), universe, 1, error_rate=0.25)
    assert len(cascade.levels) > 4
    assert universe.filter(cascade.levels[0].might_hold(key)).count() > 1500
    assert values(universe.filter(cascade.holds(key)), "key") == list(range(0, 6000, 7))


def test_cascade_exceeding_size_limit_raises(spark):
    keys = spark.range(1000).toDF("key")
    with pytest.raises(ValueError, match="100 bytes"):
        build_cascade(keys, keys, 1000, largest_bytes=100)
