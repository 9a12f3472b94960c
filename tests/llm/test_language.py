"""Test rank-order language profiles against brute-force counts and on held-out documents."""

import random
import zlib
from collections import Counter

import pytest
import regex

from tests.helpers import recorded
from tests.llm.helpers import LONG_TEXT, assert_extra_columns_preserved, documents
from wildgrid.llm import language, queries
from wildgrid.llm.language import (
    identify_language,
    filter_recognised_languages,
    learn_profiles,
)


def reference_profile(texts, size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(text: str, profiles: dict[str, list[str]]) -> tuple:
    doc_profile = reference_profile([text], 300)

    def compute_distance(lang: str) -> int:
        ranks = {ngram: rank for rank, ngram in enumerate(profiles[lang])}
        return sum(
            abs(ranks[g] - rank) if g in ranks else 400
            for rank, g in enumerate(doc_profile)
        )

    best_lang = min(sorted(profiles), key=compute_distance)
    return best_lang, pytest.approx(
        1 - compute_distance(best_lang) / (400 * len(doc_profile))
    )


def test_profiles_and_distances_match_brute_force(spark, stored_documents):
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in stored_documents[:60]]
    rows += [(-1, LONG_TEXT, "xx"), (-2, "हिन्दी भाषा, İSTANBUL ΣΟΦΟΣ 漢字", "yy")]
    docs = documents(spark, rows)
    expected = {
        lang: reference_profile(
            [text for _, text, doc_lang in rows if doc_lang == lang], 400
        )
        for lang in {lang for *_, lang in rows}
    }
    profiles = learn_profiles(docs, size=400)
    assert sorted(profiles.collect()) == sorted(
        (lang, rank, ngram)
        for lang, ngrams in expected.items()
        for rank, ngram in enumerate(ngrams)
    )
    for row in identify_language(docs, profiles).collect():
        assert (row.lang_pred, row.score) == reference_prediction(row.text, expected)


def test_ngram_ranking_for_one_language_is_distributed_across_tasks(spark, as_if_large):
    text = "".join(map(chr, random.Random(2).choices(range(0x4E00, 0x5E00), k=600_000)))
    with recorded(spark) as events:
        profile = learn_profiles(documents(spark, [(1, text, "zh")]), size=1100)
    assert [row.gram for row in sorted(profile.collect())] == reference_profile(
        [text], 1100
    )
    records_read = events.by_stage("Shuffle Read Metrics", "Total Records Read")
    assert (
        max(map(max, records_read))
        <= language.HEATS * 1100
        < max(map(sum, records_read)) / 4
    )


def test_held_out_accuracy(spark, data_dir, stored_documents):
    labels = {row["doc_id"]: row["lang"] for row in stored_documents}
    rows = queries.language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct) > 100


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {n: zlib.crc32(b"%d" % n) % 5 == 0 for n in range(30)}
    rows = [
        (n, *(("zzz zyz", "held") if is_held_out else ("the", "seen")))
        for n, is_held_out in held_out.items()
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.language_id(spark, str(tmp_path)).collect()
    assert {row[1:] for row in actual} == {(False, "seen", 1.0), (True, "seen", 0.0)}


def test_handles_edge_cases(odd_docs):
    rows = identify_language(odd_docs, learn_profiles(odd_docs)).collect()
    assert_extra_columns_preserved(rows, replaced=["score"])
    undetermined_scores = {
        row.doc_id: row.score for row in rows if row.lang_pred == "und"
    }
    assert len(rows) == 10 and undetermined_scores == {1: 0, 2: 0, 3: 0, 6: 0}
    assert {row.doc_id: row.lang_pred for row in rows}.items() > {(7, "de"), (8, "en")}


def test_breaks_ties_alphabetically_and_drops_unrecognised_languages(spark):
    profiles = learn_profiles(
        documents(spark, [(1, "one text", "b"), (2, "one text", "a")])
    )
    docs = documents(
        spark, [(1, "One TEXT!"), (2, "совсем другой текст"), (3, "42"), (4, None)]
    )
    assert filter_recognised_languages(docs, profiles).select(
        "doc_id", "lang_pred"
    ).collect() == [(1, "a")]


def test_drops_only_texts_without_letters_when_profiles_are_empty(odd_docs, no_docs):
    empty_profiles = learn_profiles(no_docs)
    assert identify_language(no_docs, empty_profiles).collect() == []
    actual = filter_recognised_languages(odd_docs, empty_profiles).collect()
    assert len(actual) == 6 and {(row.lang_pred, row.score) for row in actual} == {
        ("und", 0)
    }


def test_rejects_profiles_too_large_to_broadcast(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_RANKS", 5)
    with pytest.raises(ValueError, match="too large"):
        identify_language(
            odd_docs, learn_profiles(documents(spark, [(1, "some words", "en")]))
        )
