"""Test that articles are extracted exactly from synthetic page layouts."""

import html
import random
import re
from itertools import combinations

import pytest

from tests.llm.helpers import LONG_TEXT, prose, with_conflicting_columns
from wildgrid.llm import queries
from wildgrid.llm.corpus import PAGE_SCHEMA
from wildgrid.llm.dom import parse_page
from wildgrid.llm.extraction import extract_main_text
from wildgrid.llm.wrappers import Slot, match_trees, extract_articles
from wildgrid.sources.tables import create_small_table

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{links}</nav>
        <div class="cookie-notice">We use cookies.</div><main><article>
        <header><h1>{title}</h1><p>By {other}</p></header>{paragraphs}
        <div class="adBox">{other}</div><form><label>{other}</label></form>
        <section id="comments"><article><p>{other} {other}</p></article></section></article></main>
        <aside><article><h2>{other}</h2></article></aside><footer>{other}</footer>""",
    "unnamed": """<div><div>Welcome to the site, where there is always much to read.</div>
        <div>{links}</div></div><div><div><h1>{title}</h1>{paragraphs}
        <div>Please tell your friends about us.</div></div><div><b>{other}</b></div></div>
        <div><p>Copyright by the owners of the site.</p></div>""",
    "tables": """<table><tr><td colspan=2>The Old Site<tr><td class=l>{links}
        <td class=r><h1>{title}</h1>{paragraphs}<p>Thank you for reading.
        <tr><td colspan=2>Best viewed in any browser</table>""",
    "framed": """<form id="page"><div class="wrap has-sidebar"><div class="x1">{links}</div>
        <div class="x2"><div class="x3"><h1><a href="/here">{title}</a></h1></div>
        <div class="x4">{paragraphs}</div><div class="x5"><div>{other}</div></div></div>
        <div class="sidebar">{other}</div></div></form>""",
    "talkative": """<p>{other}</p><div class="c post-{seed}"><div class="c"><h1>{title}</h1>
        {paragraphs}<div><div>Paid for by a friend</div><p>{other}</p></div></div>
        <div class="c"><p>{other}</p></div></div><div class="c">{replies}</div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, list[str]]:
    title, *paragraphs = prose(seed, 40 + seed % 7 * 30).split("\n")
    body = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{text}</p>" for text in paragraphs),
        links="".join(
            f'<a href="/{w}">{w}</a> ' for w in prose(-seed, 3 + seed % 4).split()
        ),
        other=prose(seed + 10**6, 6),
        replies="".join(
            f"<div><p>{prose(seed * 99 + n + 10**7, 40)}</div>" for n in range(12)
        ),
        seed=seed,
    )
    banner = (
        "<div>Closed today for a holiday.</div>"
        if seed % 2 and layout == "unnamed"
        else ""
    )
    return f"<html><head><title>{title}</title></head><body>{banner}{body}", [
        title,
        *paragraphs,
    ]


def extract_articles_from_html(*pages: str) -> list[list[str]]:
    return extract_articles([parse_page(page) for page in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_exact_article(layout):
    pages, expected = zip(*(make_page(layout, seed) for seed in range(1, 21)))
    assert extract_articles_from_html(*pages) == list(expected)


def test_removing_unlabelled_notice_requires_wrapper_induction():
    markup, blocks = make_page("unnamed", 2)
    (single_page_blocks,) = extract_articles_from_html(markup)
    assert {*blocks, "Please tell your friends about us."} <= set(single_page_blocks)
    assert (
        extract_articles_from_html(
            markup, make_page("unnamed", 4)[0], make_page("unnamed", 6)[0]
        )[0]
        == blocks
    )


def test_duplicates_and_revisions_are_not_treated_as_template():
    markup, blocks = make_page("semantic", 3)
    assert extract_articles_from_html(*[markup] * 12) == [blocks] * 12
    pages_with_ads = [f"<div>{prose(n, 9)}</div>{markup}" for n in range(12)]
    assert extract_articles_from_html(*pages_with_ads) == [blocks] * 12
    revisions = [
        f"<div><p>{blocks[1]}<p>{blocks[2]}<p>revision {n}</div>" for n in range(12)
    ]
    assert extract_articles_from_html(*revisions) == [
        [*blocks[1:3], f"revision {n}"] for n in range(12)
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a &amp;amp; b&nbsp;&#x41;\n\t<b>c</b>d<br>e", ["a &amp; b A cd e"]),
        ("<p><b>one<br><p>two</p>three", ["one", "two", "three"]),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- no --><![x]>seen',
            ["seen"],
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>yes<span class=ad>no</span>",
            ["yes"],
        ),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul></i></div>",
            ["one", "two", "three"],
        ),
        ("<pre>x <span class=comment># why</span></pre>", ["x # why"]),
        ("<nav>menu<article><h1>title</h1>text", ["title", "text"]),
        ("<nav>menu</nav><footer>only furniture</footer>", []),
        (
            "<div><section><p>a</section><section><p>much more</section></div>",
            ["a", "much more"],
        ),
        ("<div>one<br>line<br> <br>another</div>", ["one line", "another"]),
        ("plain text, 1 < 2", ["plain text, 1 < 2"]),
    ],
)
def test_extracts_blocks_from_single_page(markup, blocks):
    assert extract_articles_from_html(markup) == [blocks]


def test_handles_very_long_numeric_character_references():
    # This malformed markup is synthetic.
    zero_padded, out_of_range = f"&#{'0' * 5000}65;", f"&#{'1' * 5000};"
    assert extract_articles_from_html(
        f'<p title="{out_of_range}">{zero_padded} {out_of_range} &#128512;'
    ) == [["A \ufffd 😀"]]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a href=/x ", "<!--", "</p ", "<?x ", "<!x "]
)
@pytest.mark.parametrize("times", [1, 50_000])
def test_handles_page_truncated_inside_markup(piece, times):
    # This malformed markup is synthetic.
    assert extract_articles_from_html(f"<p>whole<p>cut {piece * times}") == [
        ["whole", "cut"]
    ]


def test_preserves_text_with_malformed_comments_and_unterminated_references():
    assert extract_articles_from_html(
        "<!--><p>a<!-- x --!><p>b<!-- y -- ><p>c &amp"
    ) == [["a", "b", "c &"]]


def test_handles_unclosed_article_tags():
    assert extract_articles_from_html("<article>x" * 5000) == [["x"] * 5000]


def test_handles_very_deep_and_very_wide_dom_trees():
    assert extract_articles_from_html("<div>x" * 5000) == [["x"] * 5000]
    page_words = [prose(seed, 3000, 1).split() for seed in (1, 2)]
    wide_pages = [
        "".join(f'<div class="{word}">{word}</div>' for word in words)
        for words in page_words
    ]
    assert extract_articles_from_html(*wide_pages) == page_words


def test_tree_matching_agrees_with_brute_force():
    rng = random.Random(7)

    def build_tree(depth: int, label: str) -> Slot:
        child_count = rng.randint(0, 4) if depth else 0
        return Slot(
            label,
            [],
            [build_tree(depth - 1, rng.choice("ab")) for _ in range(child_count)],
        )

    def compute_best_score(left_tree: Slot, right_tree: Slot) -> int:
        return (left_tree.label == right_tree.label) and 1 + max(
            sum(map(compute_best_score, left, right))
            for size in range(5)
            for left in combinations(left_tree.children, size)
            for right in combinations(right_tree.children, size)
        )

    def count_pairs(matching) -> int:
        return sum(1 + count_pairs(child_matching) for *_, child_matching in matching)

    for _ in range(60):
        left_tree, right_tree = build_tree(2, "a"), build_tree(2, "a")
        score, matching = match_trees(left_tree, right_tree)
        assert (
            score
            == compute_best_score(left_tree, right_tree)
            == 1 + count_pairs(matching)
        )


def test_html_extraction_returns_article_for_each_stored_page(
    spark, data_dir, corpus_duck
):
    expected = []
    for page_id, url, markup in corpus_duck.sql("FROM pages").fetchall():
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.html_extraction(spark, data_dir).collect()) == sorted(
        expected
    )


def test_splits_skewed_host_across_partitions(spark, as_if_large):
    pages = {
        n: (layout, *make_page(layout, n))
        for n, layout in enumerate(["unnamed"] * 400, 1)
    }
    pages |= {n: ("tables", *make_page("tables", n)) for n in range(500, 510)}
    rows = [
        (n, f"https://{layout}.example/{n}", markup)
        for n, (layout, markup, _) in pages.items()
    ]
    extracted_df = extract_main_text(
        create_small_table(spark, rows, PAGE_SCHEMA), cohort_pages=40
    )
    actual = extracted_df.selectExpr(
        "page_id", "text", "spark_partition_id() AS task"
    ).collect()
    assert {row.page_id: row.text for row in actual} == {
        n: "\n\n".join(blocks) for n, (*_, blocks) in pages.items()
    }
    assert len({row.task for row in actual if row.page_id < 500}) > 3


def test_removes_notices_from_large_pages(spark):
    script = f"<script>{'x' * (1 << 20)}</script>"
    layouts = enumerate(["unnamed", "tables"] * 9, 1)
    pages = {n: (layout, *make_page(layout, n)) for n, layout in layouts}
    rows = [
        (n, f"https://{host}.example/", text + script)
        for n, (host, text, _) in pages.items()
    ]
    actual = extract_main_text(create_small_table(spark, rows, PAGE_SCHEMA)).collect()
    assert {row.page_id: row.text for row in actual} == {
        n: "\n\n".join(blocks) for n, (*_, blocks) in pages.items()
    }


def test_handles_edge_cases_and_empty_input(spark):
    duplicate = (3, "http://a.example/", "<p>twice")
    rows = [
        (1, None, "<p>no url"),
        (2, "no host", None),
        duplicate,
        duplicate,
        (None, "x://a", ""),
    ]
    rows.append((4, "http://a.example/long", LONG_TEXT.replace("\n", "<p>")))
    actual = extract_main_text(
        with_conflicting_columns(create_small_table(spark, rows, PAGE_SCHEMA))
    ).collect()
    texts = ["no url", "", "twice", "twice", "", LONG_TEXT.replace("\n", "\n\n")]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert extract_main_text(create_small_table(spark, [], PAGE_SCHEMA)).collect() == []
