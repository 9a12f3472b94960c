"""Test that line removal follows exact distinct site counts, regardless of sketch estimates."""

from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)
from wildgrid.llm import queries, queries_sql
from wildgrid.llm.boilerplate import (
    line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)


def test_line_dedup_matches_reference_sql(spark, data_dir, corpus_duck, as_if_large):
    actual = queries.line_dedup(spark, data_dir).toPandas()
    assert_same_rows(actual, corpus_duck.sql(queries_sql.LINE_DEDUP))
    assert 0 < (actual.removed_lines > 0).mean() < 1


def test_counts_distinct_sites_not_occurrences(spark):
    rows = [(n, f"own {n}\nfooter of one site", None, "busy") for n in range(50)]
    rows += [
        (50, "first\n  Share this\r\n\nlast\nShare this", None, "a"),
        (51, "Share this", None, "b"),
        (52, "\nShare this\nshare this\non two sites", None, None),
        (53, "on two sites\n", None, "a"),
    ]
    actual = remove_boilerplate(documents(spark, rows), min_sites=3).collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in actual} == {
        **{n: (text, 0) for n, text, *_ in rows},
        50: ("first\n\nlast", 2),
        51: ("", 1),
        52: ("\nshare this\non two sites", 1),
    }


def test_spare_reprints_preserves_articles_but_not_notices_or_quotations(spark):
    article = f"\n {prose(1, 60)}\r\n \n"
    rows = [(n, article, None, f"site {n}") for n in range(3)]
    rows += [(3 + n, "Share this", None, f"site {n}") for n in range(3)]
    docs = documents(
        spark, [*rows, (6, f"own words{article}"), (7, prose(2, 60)), (8, None)]
    )

    def clean_documents(spare_reprints: bool) -> list[tuple]:
        actual = remove_boilerplate(
            docs, min_sites=3, spare_reprints=spare_reprints
        ).collect()
        return [(row.text, row.removed_lines) for row in sorted(actual)]

    expected_others = [
        *[("", 1)] * 3,
        ("own words\n \n", 5),
        (prose(2, 60), 0),
        (None, 0),
    ]
    assert clean_documents(spare_reprints=True) == [(article, 0)] * 3 + expected_others
    assert clean_documents(spare_reprints=False) == [("\n \n", 5)] * 3 + expected_others


def test_preserves_long_text_only_if_enough_sites_reprint_it_or_its_body(spark):
    notices = [prose(10 + n, 40, 40) for n in range(3)]
    article = prose(1, 60)
    unique_lines = [f"own words {n}" for n in range(3)]
    reprints = [f"{article}\n{notice}" for notice in notices]
    texts = [
        *("\n".join([line, *notices]) for line in unique_lines),
        *reprints,
        *(f"Not found\n{notice}" for notice in notices),
        "\n".join(notices),
    ]
    docs = documents(
        spark, [(n, text, None, f"site {n % 3}") for n, text in enumerate(texts)]
    )
    actual = remove_boilerplate(docs, min_sites=3, spare_reprints=True).collect()
    assert min(map(len, notices)) > 200
    assert [row.text for row in sorted(actual)] == [
        *unique_lines,
        *reprints,
        "",
        "",
        "",
        "",
    ]


def test_falls_back_to_exact_counts_when_sketches_are_inconclusive(spark):
    # Line n appears on sites 1 to n.
    rows = [
        (s, "\n".join(map(str, range(s, 401))), None, f"site {s}")
        for s in range(1, 401)
    ]
    lines_df = line_occurrences(documents(spark, rows))
    exact_counts = dict(lines_df.groupBy("line_hash").count().collect())
    actual = find_boilerplate_lines(lines_df, min_sites=120, sketch_bits=6).collect()
    assert sorted(exact_counts[row.line_hash] for row in actual) == list(
        range(120, 401)
    )
    assert all(
        row.sites == exact_counts[row.line_hash] for row in actual if row.is_exact
    )
    assert any(
        row.sites != exact_counts[row.line_hash] for row in actual if not row.is_exact
    )


def test_handles_document_with_many_boilerplate_lines(spark):
    rows = [(1, "menu\nprose\n" * 100_000, None, "a"), (2, "menu", None, "b")]
    cleaned_df = remove_boilerplate(documents(spark, rows), min_sites=2).where(
        "text != ''"
    )
    assert cleaned_df.select("text", "removed_lines").collect() == [
        ("prose\n" * 100_000, 100_000)
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = remove_boilerplate(odd_docs, min_sites=2).collect()
    assert_extra_columns_preserved(rows)
    expected = {doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS} | {4: "", 5: ""}
    assert len(rows) == 10 and {row.doc_id: row.text for row in rows} == expected
    assert remove_boilerplate(no_docs).collect() == []
