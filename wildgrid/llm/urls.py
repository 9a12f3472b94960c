"""URL filtering with allow and block patterns, using a token index to avoid a cross join.

A pattern is a host, which also matches its subdomains, followed by an optional path prefix, as in
``example.com/en/``. In both parts, ``*`` matches any characters and ``^`` matches a token boundary,
where a token is a run of ASCII letters and digits. For example, ``*^casino^*`` matches any host
containing that word.

A URL can only match a pattern if it contains all of the pattern's whole tokens. Each rule is
indexed by the whole token that appears in the fewest URLs, and a URL is only tested against the
regexes indexed by its own tokens. Only DataFrame operations are used, so the rules table can be
any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.corpus import (
    ascii_lower,
    pack_columns,
    unpack_columns,
    url_host,
    url_path,
)
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "pattern string, verdict string, priority int"

TOKEN_PATTERN = "[A-Za-z0-9]+"
# A pattern token that cannot be extended by an adjacent wildcard or by a trailing prefix match.
WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL so that rules without a whole token are still evaluated.
CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule``, ``priority`` and ``verdict`` to pages.

    ``rules`` has ``pattern``, ``verdict`` and ``priority`` columns. Rules matching a ``url`` are
    ranked by highest priority, then longest pattern, then block over allow. If none matches, the
    rule is null and the verdict is ``default``. Hosts are compared in lowercase and paths are
    case-sensitive; query strings and fragments are ignored.

    All rows are preserved, including duplicates. A URL that is null or lacks ``://`` has an empty
    host and path. Rules with a null pattern or verdict are ignored, and a null priority ranks last.
    """
    parsed_pages = pack_columns(
        pages, url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_path = F.concat("host", "path")
    token_array = F.array_union(
        F.regexp_extract_all(host_path, F.lit(TOKEN_PATTERN), 0),
        F.lit([CATCH_ALL_TOKEN]),
    )
    url_tokens = parsed_pages.select(
        "host", "path", F.explode(token_array).alias("token")
    )

    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    best_matches = (
        adaptive_skew_join(url_tokens, index_rules(rules, url_tokens), ["token"])
        .filter(F.regexp_like(host_path, "expression"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    return unpack_columns(
        adaptive_skew_join(parsed_pages, best_matches, ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.pattern"),
        priority=F.col("winner.priority"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex ``expression`` and its rarest ``token`` in ``url_tokens``."""
    host = ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    host_regex = _pattern_to_regex(host, "[^/]*")
    path_regex = _pattern_to_regex(path, ".*")
    url_regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"), host_regex, F.lit("(?![^/])"), path_regex
    )
    whole_tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path), F.lit(WHOLE_TOKEN_PATTERN), 0
    )
    candidates = rules.dropna(subset=["pattern", "verdict"]).select(
        "pattern",
        "verdict",
        "priority",
        url_regex.alias("expression"),
        F.explode_outer(whole_tokens).alias("token"),
    )

    rule_tokens = materialise(candidates.select("token").distinct())
    token_counts = (
        adaptive_skew_join(url_tokens, rule_tokens, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token = F.min_by("token", F.struct(F.zeroifnull("count"), "token"))
    return materialise(
        adaptive_skew_join(candidates, token_counts, ["token"], "left")
        .groupBy("pattern", "verdict", "priority", "expression")
        .agg(F.coalesce(rarest_token, F.lit(CATCH_ALL_TOKEN)).alias("token"))
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"\p{Punct}", r"\\$0")
    with_wildcards = F.replace(escaped, F.lit(r"\*"), F.lit(wildcard_regex))
    return F.replace(with_wildcards, F.lit(r"\^"), F.lit(TOKEN_BOUNDARY_PATTERN))
