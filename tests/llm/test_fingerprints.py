"""Test that subtracting fingerprints recovers the exact paragraph-level diff of two texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.helpers import LONG_TEXT, prose
from wildgrid.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from wildgrid.sources.tables import create_small_table


def paragraph_sizes(text: str | None) -> dict[int, int]:
    line_counts = Counter(
        line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
    )
    return {
        (xxh64_intdigest(line, 42 + occurrence) + 2**63) % 2**64 - 2**63: len(line)
        for line, count in line_counts.items()
        for occurrence in range(count)
    }


def reference_diff(old: str | None, new: str | None) -> tuple:
    before = paragraph_sizes(old)
    after = paragraph_sizes(new)
    total_bytes = sum(before.values()) + sum(after.values())
    shared_bytes = 2 * sum(size for digest, size in before.items() if digest in after)
    similarity = pytest.approx(shared_bytes / total_bytes if total_bytes else 1)
    return (
        similarity,
        sorted(before.keys() - after.keys()),
        sorted(after.keys() - before.keys()),
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, lines = random.Random(seed), text.split("\n")
    for edit in range(num_edits):
        index = rng.randrange(len(lines))
        lines[index : index + rng.randint(0, 1)] = [f"change {edit}"] * rng.randint(
            1, 2
        )
    return "\n".join(lines)


@pytest.fixture(scope="module")
def pairs(spark):
    texts = [prose(seed, 30 + 25 * seed) for seed in range(80)]
    rows = [(text, mutate_text(text, seed, seed)) for seed, text in enumerate(texts)]
    rows += [
        (None, ""),
        ("one", None),
        ("a\na\nb", " b \r\n\na"),
        (LONG_TEXT, prose(1, 9000)),
    ]
    return create_small_table(spark, rows, "old string, new string")


def test_peeling_recovers_all_differences_and_resizes_table_as_needed(pairs):
    rows = pairs.withColumn("found", compare_versions("old", "new", "old")).collect()
    for old, new, (old_fingerprint, (diff, self_diff)) in rows:
        assert diff[:3] == reference_diff(old, new)
        assert self_diff == (1, [], [], DEFAULT_CELLS, old_fingerprint)
    cell_counts = {row.found.versions[0].cells for row in rows}
    assert {DEFAULT_CELLS, 2 * DEFAULT_CELLS, 4 * DEFAULT_CELLS} < cell_counts and max(
        cell_counts
    ) > 5000


def test_recovers_small_diffs_from_stored_fingerprints(pairs):
    fingerprints_df = pairs.withColumns(
        {"a": fingerprint("old"), "b": fingerprint("new")}
    )
    comparisons = {
        "stored": compare_fingerprints("a", "b"),
        "direct": compare_versions("old", "new"),
    }
    rows = fingerprints_df.withColumns(comparisons).collect()
    for row in rows:
        (direct_diff,) = row.direct.versions
        assert (row.a, row.b) == (row.direct.fingerprint, direct_diff.fingerprint)
        assert row.stored == (
            direct_diff[:4] if direct_diff.cells == DEFAULT_CELLS else None
        )
    assert 3 < sum(row.stored is not None for row in rows) < len(rows)


def test_single_edit_in_long_text_uses_default_table_size(spark):
    edited_text = LONG_TEXT.replace("MIT", "BSD")
    versions_df = create_small_table(
        spark, [(LONG_TEXT, edited_text)], "old string, new string"
    )
    removed_hash = F.xxhash64(F.lit("Released under the MIT License."))
    diff, digest = versions_df.select(
        compare_versions("old", "new").versions[0], removed_hash
    ).first()
    assert (diff.cells, diff.removed, len(diff.added)) == (DEFAULT_CELLS, [digest], 1)


@pytest.mark.parametrize("count, likeness", [(10, 0), (200, 199 / 200)])
def test_splits_only_oversized_lines_into_sentences(spark, count, likeness):
    line = " ".join(f"This is sentence {n:03d}." for n in range(count))
    versions_df = create_small_table(
        spark, [(line, line.replace("007", "new"))], "old string, new string"
    )
    removed_hash = F.xxhash64(F.lit("This is sentence 007." if likeness else line))
    diff, digest = versions_df.select(
        compare_versions("old", "new").versions[0], removed_hash
    ).first()
    assert (diff.likeness, diff.removed) == (pytest.approx(likeness), [digest])


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = odd_docs.select("text", fingerprint("text").alias("own")).collect()
    assert len(rows) == 10 and len({bytes(row.own) for row in rows}) == 6
    assert all(not any(row.own) for row in rows if not (row.text or "").strip())
    null_comparison = compare_fingerprints(
        F.lit(None).cast("binary"), F.lit(bytes(24 * DEFAULT_CELLS))
    )
    assert odd_docs.select(null_comparison).first() == (None,)
    assert no_docs.select(compare_versions("text", "text")).collect() == []
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint("text", cells=10)
