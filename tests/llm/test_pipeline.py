"""Tests that each corpus pipeline stage processes the stored output of the previous stage."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.helpers import (
    reference_connected_components,
    documents,
    reference_simhash,
    prose,
)


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    final_output_file = corpus_pipeline.run(spark, data_dir).inputFiles()[0]
    work_dir = Path(final_output_file.removeprefix("file:")).parents[1]
    stage_dirs = (
        next(work_dir.glob(f"{name}-*")) for name, _ in corpus_pipeline.STAGES
    )
    return [pq.read_table(path).to_pylist() for path in stage_dirs]


def test_keeps_known_language_documents_unchanged(outputs, stored_documents):
    inputs_by_id = {row["doc_id"]: row for row in stored_documents}
    assert len(outputs[0]) >= 0.99 * len(inputs_by_id)
    assert all(row == inputs_by_id[row["doc_id"]] for row in outputs[0])


def test_drops_unknown_latin_script_languages_and_keeps_short_documents(
    spark, stored_documents
):
    # Synthetic Dutch, Italian and Finnish sentences.
    unknown_texts = [
        "De gemeente heeft gisteren besloten dat de oude brug over de rivier volgend jaar wordt "
        "vervangen, omdat het onderhoud te duur is geworden.",
        "Il comune ha deciso ieri che il vecchio ponte sul fiume sarà sostituito l'anno prossimo, "
        "perché la manutenzione è diventata troppo costosa.",
        "Kunta päätti eilen, että joen ylittävä vanha silta korvataan ensi vuonna, koska sen "
        "kunnossapito on tullut liian kalliiksi.",
    ]
    known = [(row["doc_id"], row["text"], row["lang"]) for row in stored_documents]
    unknown = [(-1, text, lang) for text in unknown_texts for lang in (None, "en")]
    result = corpus_pipeline.identify_languages(
        spark, documents(spark, known + unknown), "unused"
    )
    assert sum(len(text) < 40 for _, text, _ in known) > 10
    assert sorted(row.doc_id for row in result.collect()) == sorted(
        row[0] for row in known
    )


def test_removes_lines_shared_by_many_sources(outputs):
    sources = defaultdict(set)
    for row in outputs[0]:
        for line in row["text"].split("\n"):
            sources[line.strip()].add(row["source"])
    expected = {}
    for row in outputs[0]:
        lines = row["text"].split("\n")
        text = "\n".join(
            ln for ln in lines if not ln.strip() or len(sources[ln.strip()]) < 10
        )
        if text.strip():
            expected[row["doc_id"]] = row | {"text": text, "n_chars": len(text)}
    assert {row["doc_id"]: row for row in outputs[1]} == expected


def test_keeps_one_document_per_near_duplicate_group(outputs):
    hashes = {row["doc_id"]: reference_simhash(row["text"]) for row in outputs[1]}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    roots = set(reference_connected_components(hashes, edges).values())
    assert (
        sorted(row["doc_id"] for row in outputs[2]) == sorted(roots) != sorted(hashes)
    )


def test_keeps_one_copy_of_article_duplicated_across_sources(spark):
    rows = [(n, prose(1, 100), "en", f"site {n}") for n in range(12)]
    cleaned = corpus_pipeline.remove_shared_lines(
        spark, documents(spark, rows), "unused"
    )
    deduplicated = corpus_pipeline.remove_near_duplicates(spark, cleaned, "unused")
    assert [row[:4] for row in deduplicated.collect()] == rows[:1]


def test_mix_fills_budget_and_is_tokenized(outputs):
    *_, deduplicated, mixed, encoded = outputs
    sizes = {row["doc_id"]: len(row["text"].split()) for row in deduplicated}
    copies = Counter(row["doc_id"] for row in mixed)
    unused_budget = 1.5 * sum(sizes.values()) - sum(
        sizes[row["doc_id"]] for row in mixed
    )
    assert set(copies.values()) == {1, 2} and 0 <= unused_budget < max(sizes.values())
    assert Counter(row["doc_id"] for row in encoded) == copies
    assert all(row["round_trip"] and row["token_ids"] for row in encoded)
    assert all(tuple(rows[0]) == corpus_pipeline.COLUMNS for rows in outputs[:-1])


@pytest.mark.parametrize(
    "name, ids",
    [
        ("language_id", [4, 4, 5, 7, 8, None]),
        ("line_dedup", [4, 4, 5, 6, 7, 8, None]),
        ("simhash_dedup", [1, 4, 6, 7, 8, None]),
        ("source_mix", [4, 4, 4, 4, 5, 5, 6, 6, 8, None, None]),
        ("sentencepiece_tokens", [1, 2, 3, 4, 4, 5, 6, 7, 8, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd_docs, name, ids):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "unused")
    # Whether document 7 is sampled twice depends on the long document's shuffled position.
    comparable = (
        result.filter("doc_id IS DISTINCT FROM 7") if name == "source_mix" else result
    )
    assert sorted((row.doc_id for row in comparable.collect()), key=str) == ids
    assert "row" not in result.columns


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_reruns_only_incomplete_corrupt_or_stale_stages(spark, tmp_path, monkeypatch):
    started = []
    failing = {"b"}
    work_dir = tmp_path / "work"

    def make_append_stage(letter: str):
        def stage(spark, docs, sf_dir):
            started.append(letter)
            if letter in failing:
                raise OSError("stopped")
            return docs.selectExpr(f"text || '{letter}' AS text")

        return letter, stage

    def write_input(text: str) -> None:
        documents(spark, [(1, text)]).write.parquet(
            f"{tmp_path}/documents.parquet", "overwrite"
        )

    def run_pipeline() -> tuple[str, str]:
        started.clear()
        (row,) = corpus_pipeline.run(spark, str(tmp_path), str(work_dir)).collect()
        return row.text, "".join(started)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_append_stage, "abc")])
    write_input("old ")
    with pytest.raises(OSError, match="stopped"):
        run_pipeline()
    failing.clear()
    assert run_pipeline() == ("old abc", "bc")
    assert run_pipeline() == ("old abc", "")
    next(work_dir.glob("b-*/part-*")).write_bytes(b"")
    assert run_pipeline() == ("old abc", "bc")
    write_input("new ")
    assert run_pipeline() == ("new abc", "abc")
