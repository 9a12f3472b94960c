"""Tests that diagonal voting detects all exact license names as well as edited notices."""

import random
import re
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows
from tests.llm.helpers import documents, prose
from wildgrid.llm import queries, queries_sql
from wildgrid.llm.license_texts import NOTICES, Template
from wildgrid.llm.licenses import scan_licenses

WORDS = [f"w{n}" for n in range(40)]
TERMS = [Template("terms", " ".join(WORDS))]


def spans_by_id(df) -> dict:
    return {
        row.doc_id: [
            (s.label, s.first_word, s.last_word, s.similarity) for s in row.spans
        ]
        for row in df.collect()
    }


def reference_similarity(words: list[str], template_words: list[str]) -> float:
    """Return the highest similarity of any word span to the template, using brute force."""
    best = 0
    for start in range(len(words)):
        row = [0] * (len(template_words) + 1)
        for span_length, word in enumerate(words[start:], 1):
            prev_row, row = row, [0]
            for i, target in enumerate(template_words):
                row.append(
                    prev_row[i] + 1 if target == word else max(prev_row[i + 1], row[i])
                )
            best = max(best, row[-1] / (len(template_words) + span_length - row[-1]))
    return best


def test_base_columns_match_sql_reference(spark, data_dir, corpus_duck):
    expected = corpus_duck.sql(queries_sql.LICENSE_NAME_POSITIONS)
    actual = queries.license_scan(spark, data_dir).drop("spans").toPandas()
    assert_same_rows(actual[expected.columns], expected)
    for row in actual.itertuples():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)
    assert {"all-rights-reserved", "cc-by,cc-by-nc", "gpl", ""} <= set(actual.labels)


def test_finds_adjacent_and_overlapping_exact_matches(spark):
    rng = random.Random(5)
    phrases = {"a": "x y", "b": "x x x", "c": "x y x y z", "d": "z"}
    texts = [rng.choices("xyz", k=rng.randrange(40)) for _ in range(60)]
    docs = documents(
        spark, [(n, ", ".join(words).upper()) for n, words in enumerate(texts)]
    )
    templates = [Template(*item) for item in phrases.items()]
    actual = spans_by_id(scan_licenses(docs, templates, min_similarity=1))
    for n, words in enumerate(texts):
        assert actual[n] == sorted(
            (
                (label, start, start + len(phrase.split()) - 1, 1)
                for label, phrase in phrases.items()
                for start in range(len(words))
                if words[start : start + len(phrase.split())] == phrase.split()
            ),
            key=lambda span: span[1:3],
        )


def test_merges_nearby_diagonals_and_verifies_spans(spark):
    edits = [
        [*WORDS[:20], "one", "two", *WORDS[20:]],
        [*WORDS[:10], *WORDS[13:30], "other", *WORDS[31:]],
        [*WORDS[:20], *prose(1, 50).split(), *WORDS[20:]],
        [*WORDS[:16], *WORDS[20:24], *WORDS[16:20], *WORDS[24:]],
        [
            word
            for i in range(0, 40, 8)
            for word in WORDS[i + 4 : i + 8] + WORDS[i : i + 4]
        ],
    ]
    docs = documents(
        spark, [(n, " ".join(["see", *words])) for n, words in enumerate(edits)]
    )
    assert spans_by_id(scan_licenses(docs, TERMS)) == {
        0: [("terms", 1, 42, 40 / 42)],
        1: [("terms", 1, 37, 36 / 41)],
        2: [],
        3: [("terms", 1, 40, 36 / 44)],
        4: [],
    }
    assert not any(spans_by_id(scan_licenses(docs, TERMS, max_drift=0)).values())


def test_edited_notice_does_not_match_similar_licenses(spark):
    def insert_word(text: str) -> str:
        words = text.split()
        return " ".join([*words[:-5], "hereafter", *words[-5:]])

    docs = documents(
        spark, [(n, insert_word(notice.text)) for n, notice in enumerate(NOTICES)]
    )
    actual = spans_by_id(scan_licenses(docs))
    for n, notice in enumerate(NOTICES):
        assert {label for label, *_ in actual[n]} == {notice.label}
        assert 0.9 < min(similarity for *_, similarity in actual[n]) < 1


def test_similarity_counts_unchanged_words_between_nearby_edits(spark):
    # Synthetic variant of the notice, written for this test.
    text = """Redistribution and use in source and binary forms, with or without modifications,
        are allowed provided that the following conditions are met"""
    actual = spans_by_id(scan_licenses(documents(spark, [(1, text)])))
    assert actual == {1: [("bsd", 0, 20, 19 / 23)]}


@pytest.mark.parametrize(
    "template",
    [NOTICES[0], NOTICES[5], Template("lgpl", "GNU Lesser General Public License")],
)
def test_edited_notice_similarity_matches_brute_force(spark, template):
    # The edits are synthetic.
    original = re.findall(r"\w+", template.text.lower())
    rng = random.Random(3)
    texts = [
        ["other" if i in pair else word for i, word in enumerate(original)]
        for pair in combinations(range(len(original)), 2)
        if len(original) < 25 or pair[1] - pair[0] in (2, 3)
    ]
    half = len(original) // 2
    texts += [
        [*original[:half], *["other"] * count, *original[half:]] for count in range(14)
    ]
    for _ in range(150):
        words = list(original)
        for _ in range(rng.randint(1, len(original) // 4)):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = rng.choices(
                [*original, "x"], k=rng.randint(0, 1)
            )
        texts.append(
            [*rng.choices(original, k=rng.randrange(4)), *words, rng.choice(original)]
        )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = spans_by_id(scan_licenses(docs, [template]))
    for n, words in enumerate(texts):
        best = reference_similarity(words, original)
        assert max((span[3] for span in actual[n]), default=0) == (
            best if best >= 0.8 else 0
        )


def test_many_notices_in_one_document_each_match_closest_template(spark):
    similar_template = Template("relative", " ".join([*WORDS[:-2], "other", "ending"]))
    notice = " ".join([*WORDS[:20], "changed", *WORDS[21:], "next "])
    docs = documents(spark, [(None, notice * 10_000), (1, similar_template.text)])
    assert spans_by_id(scan_licenses(docs, [*TERMS, similar_template])) == {
        None: [
            ("terms", start, start + 39, 39 / 41) for start in range(0, 410_000, 41)
        ],
        1: [("relative", 0, 39, 1)],
    }


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    texts = [
        "MIT_License",
        "mİt license",
        "mit\u00a0license",
        "émit license",
        "CC\nBY 4.0",
    ]
    actual = spans_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert [len(actual[n]) for n in range(5)] == [1, 0, 0, 0, 1]


def test_duplicate_rows_each_keep_their_own_spans(spark):
    rows = [
        (doc_id, "MIT License, or the MIT license")
        for doc_id in (1, 1, None, None, None)
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert sorted((row.doc_id for row in actual), key=str) == [
        doc_id for doc_id, _ in rows
    ]
    assert all([span.first_word for span in row.spans] == [0, 4] for row in actual)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    word_counts = {1: 0, 2: 0, 3: 0, 4: 6, 5: 6, None: 8, 6: 2, 7: 6, 8: 60_005}
    assert len(rows) == 10 and {row.doc_id: row.n_words for row in rows} == word_counts
    assert [(s.label, s.first_word) for row in rows for s in row.spans] == [
        ("mit", 60_003)
    ]
    assert scan_licenses(no_docs).collect() == []
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(no_docs, [Template("blank", "...")])
