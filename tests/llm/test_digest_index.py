"""Test that the digest index deduplicates across batches and is joined without being shuffled."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.helpers import documents
from wildgrid.llm import queries, queries_sql
from wildgrid.llm.digest_index import compact_index, deduplicate, open_index


def run_deduplication(spark, rows, index_dir) -> dict:
    results = deduplicate(documents(spark, rows), str(index_dir), buckets=4).collect()
    return {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in results}


def stored(index_dir) -> list[list[bytes]]:
    return [
        pq.read_table(part)["digest"].to_pylist() for part in index_dir.glob("part-*")
    ]


def test_exact_dedup_matches_reference_sql(spark, data_dir, corpus_duck, as_if_large):
    actual = queries.exact_dedup(spark, data_dir).toPandas()
    assert_same_rows(actual, corpus_duck.sql(queries_sql.EXACT_DEDUP))
    assert not actual.kept.all()


def test_earlier_batches_take_precedence_and_reruns_are_idempotent(spark, tmp_path):
    index_dir = tmp_path / "it's an index"
    first_batch = [(3, "a b"), (2, "ab "), (1, "ab"), (4, "AB"), (5, "a\u00a0b")]
    second_batch = [(0, " a \n b "), (6, "new"), (7, "n e w")]
    expected_first = {n: (2, 3, n == 2) for n in (1, 2, 3)} | {
        4: (4, 1, True),
        5: (5, 1, True),
    }
    expected_second = {0: (2, 1, False), 6: (7, 2, False), 7: (7, 2, True)}
    for _ in range(2):
        assert run_deduplication(spark, first_batch, index_dir) == expected_first
        assert run_deduplication(spark, second_batch, index_dir) == expected_second
        assert sum(map(len, stored(index_dir))) == 4
    assert not spark.catalog.listTables(pattern="digest_index*")


def test_index_is_sorted_bucketed_and_not_shuffled(spark, tmp_path):
    index_dir = tmp_path / "old"
    compacted_dir = tmp_path / "new"
    for start in (0, 200):
        run_deduplication(
            spark, [(n, f"text {n}") for n in range(start, start + 300)], index_dir
        )
    compact_index(spark, str(index_dir), str(compacted_dir), buckets=6)
    for directory, file_count in ((index_dir, 8), (compacted_dir, 6)):
        parts = stored(directory)
        assert len(parts) == file_count and all(part == sorted(part) for part in parts)
        assert (
            len({digest for part in parts for digest in part})
            == sum(map(len, parts))
            == 500
        )
    assert run_deduplication(spark, [(1000, "text 7")], compacted_dir) == {
        1000: (7, 1, False)
    }
    with open_index(spark, str(compacted_dir)) as index:
        batch_df = spark.range(9).select(F.unhex(F.hex("id")).alias("digest"))
        plan = (
            index.merge(batch_df, "left_anti")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tmp_path):
    assert deduplicate(no_docs, str(tmp_path)).collect() == []
    rows = deduplicate(odd_docs, str(tmp_path)).collect()
    expected = {1: 3, 2: 3, 3: 3, 4: 4, 5: 4, None: None, 6: 6, 7: 7, 8: 8}
    assert len(rows) == 10 and {row.doc_id: row.keep_id for row in rows} == expected
    assert sorted((row.doc_id for row in rows if row.kept), key=str) == [
        3,
        4,
        6,
        7,
        8,
        None,
    ]
