from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablefeed.llm import jobs
from tablefeed.llm.urls import with_url_verdict
from tablefeed.statements import load_sql
from tests.support import assert_matches, to_multiset, data_dir

RULES_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(spark, urls, rules, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return with_url_verdict(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches(
        jobs.url_verdicts(spark, input_dir), load_sql("llm", "url_verdicts"), input_dir
    )


def test_url_parsing_and_rule_precedence(spark):
    long_path = "/es/" + "x" * 100_000
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/A?x=/en/1",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123#top",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a://É.com/de/\nb://c.org/", "É.com", "/de/\nb://c.org/", "com/de/", "block"),
        ("http://shop.com/de", "shop.com", "/de", None, "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert to_multiset(
        apply_url_rules(spark, [row[0] for row in expected] * 2, jobs.URL_RULES)
    ) == dict.fromkeys(expected, 2)


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)

    def random_host_path() -> tuple[str, str]:
        labels = rng.choices("abcd", k=rng.randint(1, 4))
        path_chars = rng.choices("xy/", k=rng.randint(0, 4))
        return ".".join(labels), "/" + "".join(path_chars)

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    rules = [(*random_host_path(), rng.choice(["allow", "block"])) for _ in range(300)]
    host_paths = {random_host_path() for _ in range(500)}
    result_df = apply_url_rules(
        spark,
        [f"x://{host}{path}" for host, path in host_paths],
        rules,
        default="block",
        prefix_bytes=1,
    )
    assert to_multiset(result_df.drop("url")) == {
        (*pair, *get_expected_verdict(*pair)): 1 for pair in host_paths
    }


def test_column_collisions_null_rules_and_empty_tables(spark):
    extra_columns = dict.fromkeys(
        ["row", "suffix", "winner", "verdict", "host"], F.lit("extra")
    )
    pages_df = spark.createDataFrame([("http://a.org/",)], "url string").withColumns(
        extra_columns
    )
    null_rules_df = spark.createDataFrame(
        [("org", "/", None), (None, "/", "block"), ("org", None, "block")], RULES_SCHEMA
    )
    row = with_url_verdict(pages_df, null_rules_df).first()
    assert row.row == row.suffix == row.winner == "extra"
    assert (row.host, row.rule, row.verdict) == ("a.org", None, "allow")
    assert apply_url_rules(spark, [], jobs.URL_RULES).collect() == []
    with pytest.raises(ValueError, match="at most"):
        apply_url_rules(spark, [], [("org", "/" * 9000, "block")])
