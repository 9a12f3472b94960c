"""Tests that the distributed mixing schedule matches a sequential fair queue."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import assert_extra_columns_preserved, documents
from wildgrid.llm import queries
from wildgrid.llm.corpus import read_documents
from wildgrid.llm.mixing import plan_mix


def reference_targets(
    sizes: dict, weights: dict, budget: Fraction, epochs: int
) -> dict:
    """Allocate the budget by weight, cap sources at the epoch limit and redistribute the rest."""
    capped = {}
    while True:
        remaining = budget - sum(capped.values())
        active = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: remaining * weight / sum(active.values()) for s, weight in active.items()
        }
        over_cap = {
            s: epochs * sizes[s]
            for s, share in shares.items()
            if share > epochs * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark, data_dir):
    return queries.plan_default_mix(read_documents(spark, data_dir))


def test_source_targets_and_allocations_match_reference(mix, stored_documents):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split()) for row in stored_documents
    }
    sizes = Counter()
    for row in stored_documents:
        sizes[row["source"]] += word_counts[row["doc_id"]]
    budget = Fraction(3, 2) * sizes.total()
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), budget, 2
    )
    assert (
        0
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )

    report = mix.report().toPandas()
    assert dict(zip(report.doc_id, report["size"])) == word_counts and set(
        report.copies
    ) == {0, 1, 2}
    assert (report.taken == report.copies * report["size"]).all()
    assert 0 <= budget - int(report.taken.sum()) < max(word_counts.values())
    for source, rows in report.groupby("source"):
        assert set(rows.source_size) == {sizes[source]}
        assert list(rows.target) == pytest.approx(
            [float(targets[source])] * len(rows), rel=1e-12
        )
        assert abs(int(rows.taken.sum()) - targets[source]) < rows["size"].max()


def test_schedule_matches_sequential_fair_queue(mix):
    entries = mix.sizes.withColumn("epoch", F.explode(F.lit([0, 1])))
    entries = entries.withColumn(
        "ticket", F.xxhash64(F.lit(42), "epoch", "document")
    ).collect()
    targets = {row.source: row.target for row in mix.targets.collect()}
    consumed, queue = Counter(), []
    for entry in sorted(entries, key=lambda entry: (entry.epoch, entry.ticket)):
        if entry.words and consumed[entry.source] < targets[entry.source]:
            consumed[entry.source] += entry.words
            queue.append(
                (consumed[entry.source] / targets[entry.source], entry.source, entry)
            )
    cumulative_words, expected = 0, []
    for _, _, entry in sorted(queue):
        cumulative_words += entry.words
        if cumulative_words <= 1.5 * sum(entry.words for entry in entries) / 2:
            expected.append((cumulative_words, entry.document.doc_id, entry.epoch))
    assert (
        sorted(mix.schedule.select("mixed", "document.doc_id", "epoch").collect())
        == expected
    )
    assert [row.doc_id for row in mix.documents().collect()] == [
        row[1] for row in expected
    ]


def test_mix_is_independent_of_partitioning(spark, data_dir, mix, setting, as_if_large):
    expected = sorted(mix.report().collect())
    setting("spark.sql.shuffle.partitions", "13")
    assert sorted(queries.source_mix(spark, data_dir).collect()) == expected


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, f"word {n}", None, ["a", "b", None, "unlisted"][n % 4]) for n in range(400)
    ]
    report = plan_mix(documents(spark, rows), {"a": 3, None: 1, "b": 0}, 0.25).report()
    words_by_source = dict(report.groupBy("source").sum("taken").collect())
    assert words_by_source == {"a": 150, None: 50, "b": 0, "unlisted": 0}


def test_handles_edge_case_rows(odd_docs):
    two_epoch_mix = plan_mix(odd_docs, [5, 2, 1], budget_share=3, max_epochs=2)
    report = two_epoch_mix.report().collect()
    word_counts = {1: 0, 2: 0, 3: 0, 4: 6, 5: 6, None: 8, 6: 3, 7: 7, 8: 60_005}
    assert (
        len(report) == 10 and {row.doc_id: row["size"] for row in report} == word_counts
    )
    assert all(
        row.taken == 2 * row["size"] and row.target == 2 * row.source_size
        for row in report
    )
    weights = {row.source: row.weight for row in two_epoch_mix.targets.collect()}
    assert weights == {"a": 5, "b": 2, "c": 1, None: 5}
    mixed = two_epoch_mix.documents().collect()
    assert_extra_columns_preserved(mixed)
    assert Counter(row.doc_id for row in mixed) == {
        4: 4,
        5: 2,
        None: 2,
        6: 2,
        7: 2,
        8: 2,
    }


def test_handles_empty_input_and_rejects_empty_weights(no_docs):
    empty_mix = queries.plan_default_mix(no_docs)
    assert empty_mix.report().collect() == empty_mix.documents().collect() == []
    with pytest.raises(ValueError, match="needs weights"):
        plan_mix(no_docs, [], 1.0)
