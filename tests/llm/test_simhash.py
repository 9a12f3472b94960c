"""Tests that SimHash fingerprints and components match brute force, even with oversized buckets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import recorded
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    reference_connected_components,
    documents,
    reference_simhash,
    prose,
)
from wildgrid.llm import queries
from wildgrid.llm.corpus import read_documents
from wildgrid.llm.pigeonring import find_spanning_edges
from wildgrid.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from wildgrid.sources.tables import create_small_table


def reference_close_pairs(hashes: dict, max_distance: int) -> list[tuple]:
    pairs = combinations(hashes.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_dedup_matches_brute_force(
    spark, stored_documents, tmp_path, as_if_large
):
    rows = [(row["doc_id"], row["text"]) for row in stored_documents[:150]]
    words = prose(3, 400).split()
    for step in range(150):
        words[2 * step] = "edited"
        rows.append((10_000 - step, " ".join(words)))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = reference_connected_components(hashes, reference_close_pairs(hashes, 2))
    assert any(
        (hashes[doc_id] ^ hashes[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", root) for doc_id, root in roots.items()
    ]
    assert sorted(queries.simhash_dedup(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_on_edge_case_texts(spark, size):
    texts = [
        "One",
        "one\x0bTWO",
        "a b c",
        "a a a a",
        "É\u00a0é x\x1cy z",
        " " * 300_000 + "far on",
    ]
    texts += [text for _, text, *_ in EDGE_CASE_ROWS]
    docs = documents(spark, enumerate(texts))
    for text, actual in docs.select("text", simhash("text", size)).collect():
        assert actual % 2**64 == reference_simhash(text, size)


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 1024), (1, 16), (2, 1024), (2, 24), (3, 200)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, max_bucket):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(1200):
        parent = values[0] if rng.random() < 0.3 else rng.choice(values)
        values.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_table(spark, zip(signed), "fingerprint bigint")
    edges = find_spanning_edges(fingerprints_df, distance, max_bucket).collect()
    expected = reference_close_pairs({value: value for value in signed}, distance)
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    groups = near_duplicate_groups(odd_docs).collect()
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, None: None, 6: 6, 7: 7, 8: 8}
    assert (
        len(groups) == 10
        and {row.doc_id: row.component_id for row in groups} == expected
    )
    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert_extra_columns_preserved(deduplicated)
    assert sorted((row.doc_id for row in deduplicated), key=str) == [
        1,
        4,
        6,
        7,
        8,
        None,
    ]
    assert drop_near_duplicates(no_docs).collect() == []


def test_deduplication_shuffles_text_once(spark, tiny_dir, as_if_large):
    docs = read_documents(spark, tiny_dir)
    deduplicated = drop_near_duplicates(docs)
    with recorded(spark) as metrics:
        text_bytes = sum(len(row.text) for row in deduplicated.collect())
    shuffle_bytes = map(
        sum, metrics.by_stage("Shuffle Write Metrics", "Shuffle Bytes Written")
    )
    assert sum(size > text_bytes / 3 for size in shuffle_bytes) == 1


def test_deduplication_prefers_non_null_id(spark):
    docs = documents(spark, [(None, "the same text"), (9, "The same text")])
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [9]
