"""Tests for sort-and-sweep URL filtering, checked against evaluating every rule on every URL."""

import random

import pytest

from parceltide.llm.url_filter import apply_url_rules
from tests.llm.corpus import collect_by_id, records, table, with_conflicting_columns

_RULES_SCHEMA = "host string, path string, verdict string"


def make_pages(spark, rows):
    return with_conflicting_columns(table(spark, "page_id long, url string", rows))


@pytest.mark.parametrize("partitions", [1, 23])
def test_applies_longest_matching_rule_regardless_of_partitioning(
    spark, settings, partitions
):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(7)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "b-", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path() for _ in range(400)] + [
        ("a.ab", f"/a{i}") for i in range(300)
    ]
    expected = {}
    for i, (host, path) in enumerate(urls):
        matching_rules = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        candidates = [(len(h + p), len(h), h + p, v) for h, p, v in matching_rules]
        expected[i] = max(candidates, default=(0, 0, None, "allow"))[2:]
    verdicts_df = apply_url_rules(
        make_pages(spark, enumerate(f"http://{h}{p}?q=/" for h, p in urls)),
        table(spark, _RULES_SCHEMA, rules),
    )
    assert collect_by_id(verdicts_df, "rule", "verdict") == expected
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_handles_edge_case_urls_and_rules(spark):
    expected_by_url = {
        None: ("", "", None),
        "shop.test/en/": ("", "", None),
        "HTTP://Shop.TEST/En/x#://y": ("shop.test", "/En/x", "shop.test"),
        "x://shop.test?/en/": ("shop.test", "", "shop.test"),
        "x://a.shop.test/en/"
        + "x" * 50_000: ("a.shop.test", "/en/" + "x" * 50_000, "shop.test/en/"),
        "x://workshop.test/en/": ("workshop.test", "/en/", None),
        "x://É.test": ("É.test", "", None),
        "file:///en/": ("", "/en/", None),
    }
    rules = [
        ("SHOP.test", None, "allow"),
        ("shop.test", "/en/", "block"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    verdicts_df = apply_url_rules(
        make_pages(spark, enumerate(expected_by_url)),
        table(spark, _RULES_SCHEMA, rules),
    )
    assert collect_by_id(verdicts_df, "host", "path", "rule") == dict(
        enumerate(expected_by_url.values())
    )


def test_applies_default_verdict_when_rules_are_empty(spark):
    rows = [(1, "x://a/"), (1, "x://a/"), (None, "x://a/")]
    actual = records(
        apply_url_rules(
            make_pages(spark, rows), table(spark, _RULES_SCHEMA, []), default="block"
        )
    )
    assert [row["verdict"] for row in actual] == ["block"] * 3
