"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wildgrid.llm.corpus import DOCUMENT_SCHEMA
from wildgrid.sources.tables import create_small_table

# Names that collide with intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """row document count size words cuts coded guess join_key ticket cohort token mixed
    fingerprint digest serial position hash score host verdict a.b""".split()
)


def prose(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words that are distinct for each seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeinorstld", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


LONG_TEXT = prose(0, 60_000) + "\nReleased under the MIT License."

# Rows of (doc_id, text, lang, source).
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\r\n ", None, "b"),
    (4, "the same words\nin two rows", "en", None),
    (4, "the same words\nin two rows", "en", None),
    (5, "the same words\nin two rows", "en", "b"),
    (None, "a row that has no id at all", "en", "a"),
    (6, "12345 ... 678", "de", "b"),
    (7, "Größe ÄÖÜ 漢字 😀 ▁ \x00 end", "de", "c"),
    (8, LONG_TEXT, "en", "c"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    return create_small_table(
        spark, [(*row, len(row[1] or "")) for row in padded_rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the sentinel value 'mine'."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_extra_columns_preserved(rows: list, replaced=()) -> None:
    """Assert that the extra columns in ``replaced`` were overwritten and the rest are unchanged."""
    for row in rows:
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            replaced
        )


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    """Compute the unsigned SimHash of a text by brute force, one bit at a time."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted([components[src], components[dst]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
