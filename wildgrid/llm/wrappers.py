"""Wrapper induction and article extraction for pages from the same site.

The pages' DOM trees are aligned by simple tree matching (Yang, 1991). Each position in the merged
tree is a slot. Text that is constant within its slot is the site template; slots with variable text
hold the content, unless they are mostly links or the markup identifies them as boilerplate.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from wildgrid.llm.dom import (
    PROSE_TAGS,
    TEXT_TAG,
    Node,
    has_headline,
    has_landmark,
    walk,
)

# Text is recurring if MIN_PAGES distinct pages have it in a slot present on MIN_SHARE of all pages.
MIN_PAGES, MIN_SHARE = 3, 0.1
# Text among variable paragraphs may repeat by chance, so it must appear on more pages.
MIN_PAGES_IN_ARTICLE = 8
TEMPLATE_SHARE_THRESHOLD = 0.8
# A CSS class on a smaller fraction of pages is page-specific rather than part of the layout.
LAYOUT_CLASS_SHARE = 0.25
# Siblings get separate slots up to this limit and share one beyond it, which keeps matching linear.
MAX_SIMILAR_SIBLINGS = 32


@dataclass(eq=False)
class Slot:
    """A position in the layout tree, with a (page id, nodes) pair for each page that has it."""

    label: str
    fills: list[tuple[int, list[Node]]]
    children: list["Slot"]


@dataclass
class Wrapper:
    """Template and menu nodes to skip, and each other node's share of its slot's variable text."""

    skipped: set[Node] = field(default_factory=set)
    weights: dict[Node, float] = field(default_factory=dict)

    def weight(self, node: Node) -> float:
        """Return the node's content weight, aggregated over all pages."""
        return (
            0
            if node.is_furniture or node in self.skipped
            else self.weights.get(node, 0)
        )

    def longest_run(self, nodes: Sequence[Node]) -> float:
        """Return the maximum total weight of a run of sibling paragraphs in or under ``nodes``.

        An article forms one long run, whereas comments and teasers form many short ones.
        """
        nodes = [node for node in nodes if self.weight(node) and node.tag != "h1"]
        containers = {
            node for node in nodes if any(child.children for child in node.children)
        }
        run_weight = sum(self.weight(node) for node in nodes if node not in containers)
        return max(
            [run_weight, *(self.longest_run(node.children) for node in containers)]
        )

    def holds_headline(self, node: Node) -> bool:
        """Return whether the subtree contains an ``h1`` whose text varies across pages."""
        return any(
            descendant.tag == "h1" and self.weight(descendant)
            for descendant in walk(node)
        )


Matching = list[tuple[int, int, "Matching"]]


def extract_articles(pages: Sequence[Node]) -> list[list[str]]:
    """Extract each page's article as text blocks, using a wrapper induced from all the pages."""
    wrapper = induce_wrapper(pages)
    return [_extract_article(page, wrapper) for page in pages]


def induce_wrapper(pages: Sequence[Node]) -> Wrapper:
    """Build a wrapper by incrementally aligning pages into one layout and scoring every slot."""
    counts = Counter(name for page in pages for name in _collect_classes(page))
    layout_classes = {
        name
        for name in counts
        if counts[name] > max(1, LAYOUT_CLASS_SHARE * len(pages))
    }
    layout, page_ids = Slot("body", [], []), {}
    for page in pages:
        # Duplicate pages share an id so that their article is not mistaken for template text.
        page_id = page_ids.setdefault(
            tuple(node.text for node in walk(page)), len(page_ids)
        )
        page_tree = _build_slot_tree(
            "body", [page], page_id, layout_classes, MAX_SIMILAR_SIBLINGS
        )
        _merge_into_layout(layout, page_tree, match_trees(layout, page_tree)[1])
    wrapper = Wrapper()
    _score_slot(layout, wrapper, MIN_SHARE * len(page_ids))
    return wrapper


def match_trees(left: Slot, right: Slot) -> tuple[int, Matching]:
    """Find the maximum matching of two trees that preserves labels, ancestry and sibling order.

    Returns its size and a (left index, right index, nested matching) entry per matched child pair.
    """
    right_labels = {child.label for child in right.children}
    # DP cell j: the best score against right's first j children, and its pairs as a linked list.
    row = [(0, None)] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        if left_child.label not in right_labels:
            continue
        prev_row, row = row, [(0, None)]
        for j, right_child in enumerate(right.children):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            if left_child.label == right_child.label:
                score, child_matching = match_trees(left_child, right_child)
                if prev_row[j][0] + score > best[0]:
                    best = prev_row[j][0] + score, (
                        (i, j, child_matching),
                        prev_row[j][1],
                    )
            row.append(best)
    (score, link), matching = row[-1], []
    while link:
        pair, link = link
        matching.append(pair)
    return score + 1, matching[::-1]


def _collect_classes(node: Node) -> set[str]:
    return set(node.classes).union(*map(_collect_classes, node.children))


def _build_slot_tree(
    label: str, nodes: list[Node], page_id: int, classes: set[str], sibling_limit: int
) -> Slot:
    """Build one page's slot tree. Any number of sibling paragraphs or list items share a slot."""
    children = [child for node in nodes for child in node.children]
    labels = [
        " ".join([c.tag, *(name for name in c.classes if name in classes)])
        for c in children
    ]
    label_counts = Counter(labels)
    groups = defaultdict(list)
    for position, (child_label, child) in enumerate(zip(labels, children)):
        if len(label_counts) > MAX_SIMILAR_SIBLINGS:
            groups[child.tag, None, sibling_limit].append(child)
        elif child.tag in PROSE_TAGS or label_counts[child_label] > sibling_limit:
            groups[child_label, None, sibling_limit].append(child)
        else:
            groups[
                child_label, position, sibling_limit // label_counts[child_label]
            ].append(child)
    slots = [
        _build_slot_tree(child_label, group, page_id, classes, limit)
        for (child_label, _, limit), group in groups.items()
    ]
    return Slot(label, [(page_id, nodes)], slots)


def _merge_into_layout(layout: Slot, page_tree: Slot, matching: Matching) -> None:
    """Merge a page's matched slots into the layout and insert its unmatched slots in order."""
    layout.fills += page_tree.fills
    merged, layout_start, page_start = [], 0, 0
    for layout_idx, page_idx, child_matching in matching:
        _merge_into_layout(
            layout.children[layout_idx], page_tree.children[page_idx], child_matching
        )
        merged += (
            layout.children[layout_start:layout_idx]
            + page_tree.children[page_start:page_idx]
        )
        merged.append(layout.children[layout_idx])
        layout_start = layout_idx + 1
        page_start = page_idx + 1
    layout.children = (
        merged + layout.children[layout_start:] + page_tree.children[page_start:]
    )


def _find_template_texts(slot: Slot, min_pages: float) -> set[str]:
    """Return a slot's template texts, or an empty set if too few pages have the slot."""
    page_texts = {
        page_id: {node.text for node in nodes} for page_id, nodes in slot.fills
    }
    if len(page_texts) < min_pages:
        return set()
    support = Counter(text for texts in page_texts.values() for text in texts)
    recurring = {text for text, count in support.items() if count >= MIN_PAGES}
    if sum(
        texts <= recurring for texts in page_texts.values()
    ) >= TEMPLATE_SHARE_THRESHOLD * len(page_texts):
        return recurring
    min_support = max(MIN_PAGES_IN_ARTICLE, TEMPLATE_SHARE_THRESHOLD * len(page_texts))
    boilerplate = {text for text in recurring if support[text] >= min_support}
    # If most of a variable slot's text is shared, the pages are revisions of the same article.
    shared_chars = sum(len(text) * support[text] for text in boilerplate)
    return (
        boilerplate
        if 2 * shared_chars < sum(len(text) * n for text, n in support.items())
        else set()
    )


def _score_slot(
    slot: Slot, wrapper: Wrapper, min_pages: float, in_article: bool = False
) -> list[int]:
    """Record a slot's nodes in the wrapper; return total and link characters of variable text."""
    nodes = [node for _, page_nodes in slot.fills for node in page_nodes]
    if all(node.is_furniture for node in nodes):
        return [0, 0]
    tag = nodes[0].tag
    if tag == TEXT_TAG:
        template_texts = _find_template_texts(slot, min_pages)
        wrapper.skipped.update(node for node in nodes if node.text in template_texts)
        sizes = [
            (len(node.text), node.linked)
            for node in nodes
            if node.text not in template_texts
        ]
    else:
        # An article's own headline is content even if all its revisions share it.
        min_pages = math.inf if in_article and tag == "h1" else min_pages
        in_article |= tag == "article"
        sizes = [
            _score_slot(child, wrapper, min_pages, in_article)
            for child in slot.children
        ]
    total_chars, link_chars = map(sum, zip((0, 0), *sizes))
    if tag in ("h1", "h2"):
        link_chars = 0
    elif (
        tag != TEXT_TAG
        and link_chars
        > (TEMPLATE_SHARE_THRESHOLD if tag in PROSE_TAGS else 0.5) * total_chars
    ):
        wrapper.skipped.update(nodes)
        return [0, 0]
    for _, page_nodes in slot.fills:
        wrapper.weights.update(
            dict.fromkeys(page_nodes, (total_chars - link_chars) / len(page_nodes))
        )
    return [total_chars, link_chars]


def _find_content_roots(node: Node, wrapper: Wrapper) -> list[Node]:
    """Find content roots by descending to a landmark, or else to the longest run of variable text.

    This excludes unlabelled sidebars and comments. Structurally similar subtrees, such as the
    sections of an article, are kept together.
    """
    children = [child for child in node.children if wrapper.weight(child)]
    if not children:
        return []
    if node.tag != "article" and (
        landmark_children := [*filter(has_landmark, children)]
    ):
        return [
            root
            for child in landmark_children
            for root in _find_content_roots(child, wrapper)
        ]

    def score_group(group: list[Node]) -> float:
        return wrapper.longest_run(group) * (
            2 if any(map(wrapper.holds_headline, group)) else 1
        )

    groups = defaultdict(list)
    for child in children:
        heaviest = max(child.children, key=wrapper.weight, default=child)
        is_standalone = child.tag != "section" and wrapper.holds_headline(child)
        groups[child.tag, child.classes, heaviest.tag, is_standalone].append(child)
    best_group = max(groups.values(), key=score_group)
    is_full_article = best_group[0].tag == "article" or wrapper.holds_headline(
        best_group[0]
    )
    has_most_content = 2 * sum(map(wrapper.weight, best_group)) > sum(
        map(wrapper.weight, children)
    )
    has_prose = any(child.tag in PROSE_TAGS and child.tag != "h1" for child in children)
    is_container = node.tag != "article" and best_group[0].tag not in PROSE_TAGS
    if is_container and (is_full_article or has_most_content and not has_prose):
        return (
            best_group
            if len(best_group) > 1
            else _find_content_roots(best_group[0], wrapper)
        )
    main_nodes = set(best_group)
    return [
        n
        for n in node.children
        if n in main_nodes or not _is_template_section(n, wrapper)
    ]


def _is_template_section(node: Node, wrapper: Wrapper) -> bool:
    """Return whether the node is a div or section containing template text, such as 'Comments'."""
    has_template = any(n.text and n in wrapper.skipped for n in walk(node))
    return node.tag in ("div", "section") and has_template


def _extract_article(page: Node, wrapper: Wrapper) -> list[str]:
    landmarks = [
        n for n in walk(page) if n.tag in ("article", "main") and has_landmark(n)
    ]
    if landmarks and not wrapper.longest_run(landmarks):
        # All pages contain the same article, so it is indistinguishable from the template.
        wrapper = induce_wrapper([page])
    candidates = list(walk(page, wrapper.skipped))
    roots = [] if page in wrapper.skipped else _find_content_roots(page, wrapper)
    if not any(has_headline(root) for root in roots if not root.is_furniture):
        roots += [node for node in candidates if node.tag == "h1"]
    content_nodes = {node for root in roots for node in walk(root)}
    return [node.text for node in candidates if node.text and node in content_nodes]
