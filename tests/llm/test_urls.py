"""Tests that token-indexed URL filtering matches brute force. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.helpers import assert_extra_columns_preserved, with_conflicting_columns
from wildgrid.llm import queries, queries_sql
from wildgrid.llm.corpus import PAGE_SCHEMA, literal_table
from wildgrid.llm.urls import RULE_SCHEMA, index_rules, apply_url_rules
from wildgrid.sources.tables import create_small_table


def pages(spark, urls):
    return create_small_table(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA
    )


def ends(pattern: str, text: str, start: int = 0) -> set[int]:
    """Return all end offsets of matches beginning at ``start``, using brute force."""
    offsets = {start}
    for char in pattern:
        if char == "*":
            offsets = set(range(min(offsets, default=len(text) + 1), len(text) + 1))
        elif char == "^":
            offsets = {
                i for i in offsets if not re.match("[A-Za-z0-9]{2}", f" {text}"[i:])
            }
        else:
            offsets = {i + 1 for i in offsets if text[i : i + 1] == char}
    return offsets


def matches_pattern(pattern: str, host: str, path: str) -> bool:
    host_pattern, slash, path_pattern = pattern.partition("/")
    label_starts = [0, *(i + 1 for i, char in enumerate(host) if char == ".")]
    host_matches = any(
        len(host) in ends(host_pattern.lower(), host, i) for i in label_starts
    )
    return host_matches and bool(ends(slash + path_pattern, path))


def test_url_filter_matches_sql_reference(spark, data_dir, corpus_duck):
    actual = queries.url_filter(spark, data_dir).toPandas()
    assert_same_rows(actual, corpus_duck.sql(queries_sql.URL_FILTER))
    assert actual.rule.nunique() > 3 and actual.keyword_rule.notna().any()


def test_parses_urls_and_applies_longest_matching_rule(spark, tmp_path):
    cases = {
        "X://WWW.Example.COM/en/?b#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/es/\n://x": ("net", "/es/\n://x", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow"),
        "http://É.casino.com/": ("É.casino.com", "/", "com/", "allow"),
        "http://big-casino.org": ("big-casino.org", "", None, "block"),
        "http://roads.org/cartography": ("roads.org", "/cartography", None, "allow"),
        "http://a.org/b/setup.exe": ("a.org", "/b/setup.exe", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages(spark, cases).write.parquet(f"{tmp_path}/pages.parquet")
    actual = sorted(queries.url_filter(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in actual] == list(cases.values())


def test_random_patterns_match_brute_force(spark, as_if_large):
    rng = random.Random(4)

    def sample(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    patterns = {
        sample("a b ab . . * ^ A", 3) + "/" + sample("a b / + * ^ \\", 4)
        for _ in range(150)
    }
    patterns |= {sample("a b ab . - ^", 4) for _ in range(30)}
    rules = [
        (p, rng.choice(["allow", "block"]), rng.randrange(2)) for p in sorted(patterns)
    ]
    urls = [
        f"x://{sample('a b ab . . -', 4)}/{sample('a b A / + \\', 5)}"
        for _ in range(600)
    ]
    actual = apply_url_rules(
        pages(spark, urls), literal_table(spark, rules, RULE_SCHEMA), "none"
    ).collect()
    assert len(actual) == 600 and len({row.rule for row in actual}) > 30
    for row in actual:
        matches = [
            (n, len(p), verdict, p)
            for p, verdict, n in rules
            if matches_pattern(p, row.host, row.path)
        ]
        assert (row.verdict, row.rule) == max(matches, default=(0, 0, "none", None))[2:]


def test_indexes_rules_by_rarest_complete_token(spark):
    patterns = {
        "example.com/en/": "example",
        "com/en/rare": "en",
        "*ads*/": "",
        "new.com": "new",
    }
    rules = literal_table(
        spark, [(pattern, "block", 0) for pattern in patterns], RULE_SCHEMA
    )
    url_tokens = ["com"] * 5 + ["en"] * 3 + ["example"] * 2 + ["rare"]
    index = index_rules(
        rules, spark.range(1).select(F.explode(F.lit(url_tokens)).alias("token"))
    )
    assert dict(index.select("pattern", "token").collect()) == patterns


def test_handles_edge_case_rows_and_rules_and_empty_input(spark):
    duplicate = (None, "http://a.com/" + "x/" * 200_000, None)
    df = with_conflicting_columns(
        create_small_table(spark, [duplicate, duplicate, (1, "", None)], PAGE_SCHEMA)
    )
    tied_rules = [("a.com", "allow", None), ("a.com", "block", None)]
    rules = literal_table(
        spark, [*tied_rules, (None, "block", 1), ("*", None, 1)], RULE_SCHEMA
    )
    actual = apply_url_rules(df, rules).collect()
    assert_extra_columns_preserved(actual, replaced=["host", "verdict"])
    assert sorted(row.verdict for row in actual) == ["allow", "block", "block"]
    assert (
        apply_url_rules(df, literal_table(spark, [], RULE_SCHEMA))
        .where("verdict = 'allow'")
        .count()
        == 3
    )
    assert apply_url_rules(pages(spark, []), rules).collect() == []
