"""Induce a wrapper from a site's pages and use it to extract each page's article.

Page trees are aligned incrementally with a tree of slots using simple tree matching (Yang,
"Identifying syntactic differences between two programs", 1991). Text that is constant in a slot is
template text. The article is the variable slot with the most prose across pages. Slots that usually
fall outside it, such as adverts, are excluded even on pages where the article is missing.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from homeledger.llm.html.dom import CONTAINER_TAGS, TEXT_TAG, Element

# Above this count, sibling containers with one label form a list and share a slot, like paragraphs.
_MAX_SIMILAR_SIBLINGS = 8
# Above this many distinct labels, children are grouped by tag alone to bound the matching cost.
_MAX_NODE_KINDS = 64
# Minimum count and fraction of pages for a text in a variable slot to count as template text.
_MIN_PAGES, _MIN_SHARE = 6, 0.9
# Prose score multiplier for each enclosing "article", "main" or element with a headline.
_LANDMARK_WEIGHT = 3


class Shape(NamedTuple):
    """A page tree with repeated siblings collapsed, so that articles of any length can match."""

    label: str
    elements: list[Element]
    children: list["Shape"]


class Slot:
    """A wrapper node with text statistics from the pages aligned so far."""

    def __init__(self, label: str):
        self.label = label
        self.children: list[Slot] = []
        self.texts = Counter()
        self.pages = self.chars = self.link_chars = self.in_article = (
            self.beside_article
        ) = 0

    def is_template(self, text: str) -> bool:
        page_count = self.texts[text]
        if len(self.texts) == 1:
            return page_count > 1
        return page_count >= max(_MIN_PAGES, _MIN_SHARE * self.pages)


def extract_articles(pages: list[Element]) -> list[str]:
    """Return each page's article text, with blocks separated by blank lines."""
    wrapper = Slot(pages[0].label)
    seen_articles = defaultdict(list)
    for page in pages:
        shape = fold([page])
        _merge_into_wrapper(wrapper, shape, simple_tree_matching(wrapper, shape)[1])
        if not _check_and_record_duplicate(page, seen_articles):
            _count_texts(shape)
    for page, blocks in zip(pages, _select_article_blocks(pages), strict=True):
        article_slots = {block.slot for block in blocks}
        for slot in {
            leaf.slot for leaf in page.walk(with_furniture=False) if leaf.text
        }:
            slot.in_article += slot in article_slots
            slot.beside_article += slot not in article_slots
    return [
        "\n\n".join(block.text for block in blocks)
        for blocks in _select_article_blocks(pages)
    ]


def fold(elements: list[Element]) -> Shape:
    """Collapse ``elements`` into one node, recursively grouping children that would share a slot."""
    children = [child for element in elements for child in element.children]
    label_counts = Counter(child.label for child in children)
    groups = defaultdict(list)
    for child in children:
        is_layout = (
            child.tag in CONTAINER_TAGS
            and label_counts[child.label] <= _MAX_SIMILAR_SIBLINGS
        )
        group_key = child if is_layout else child.label
        groups[child.tag if len(label_counts) > _MAX_NODE_KINDS else group_key].append(
            child
        )
    return Shape(elements[0].label, elements, list(map(fold, groups.values())))


def simple_tree_matching(slot: Slot, shape: Shape) -> tuple[int, tuple]:
    """Return the score and child matches of the best top-down, order-preserving alignment.

    Child matches are (slot, shape, matches) tuples. Each matched node scores one point, plus one if
    its text has already been seen in the slot.
    """
    if slot.label != shape.label:
        return 0, ()
    row = [(0, ())] * (len(shape.children) + 1)
    for child_slot in slot.children:
        prev_row, row = row, [(0, ())]
        for i, child in enumerate(shape.children):
            candidates = [prev_row[i + 1], row[i]]
            score, child_matches = simple_tree_matching(child_slot, child)
            if score:
                candidates.append(
                    (
                        prev_row[i][0] + score,
                        (*prev_row[i][1], (child_slot, child, child_matches)),
                    )
                )
            row.append(max(candidates, key=lambda candidate: candidate[0]))
    score, matches = row[-1]
    return score + 1 + (shape.elements[0].text in slot.texts), matches


def _merge_into_wrapper(slot: Slot, shape: Shape, matches: tuple) -> None:
    """Assign the page's elements to their slots, inserting a new slot for each unmatched node."""
    for element in shape.elements:
        element.slot = slot
    matches_by_id = {
        id(child): (child_slot, child_matches)
        for child_slot, child, child_matches in matches
    }
    position = 0
    for child in shape.children:
        if id(child) not in matches_by_id:
            slot.children.insert(position, Slot(child.label))
        child_slot, child_matches = matches_by_id.get(id(child)) or (
            slot.children[position],
            (),
        )
        position = slot.children.index(child_slot, position) + 1
        _merge_into_wrapper(child_slot, child, child_matches)


def _check_and_record_duplicate(
    page: Element, seen_articles: dict[str, list[set]]
) -> bool:
    """Return whether an earlier page shares this headline and most of its text; if not, record it."""
    leaves = [element for element in page.walk(with_furniture=False) if element.text]
    headline = " ".join(leaf.text for leaf in leaves if leaf.parent.tag in ("h1", "h2"))
    texts = {leaf.text for leaf in leaves}
    min_overlap = sum(map(len, texts)) * (0.5 if headline else 1)
    if any(
        sum(map(len, texts & seen_texts)) >= min_overlap
        for seen_texts in seen_articles[headline]
    ):
        return True
    seen_articles[headline].append(texts)
    return False


def _count_texts(shape: Shape) -> None:
    first = shape.elements[0]
    if first.tag == TEXT_TAG:
        first.slot.pages += 1
        first.slot.texts.update({leaf.text for leaf in shape.elements})
        first.slot.chars += sum(len(leaf.text) for leaf in shape.elements)
        first.slot.link_chars += sum(leaf.link_chars for leaf in shape.elements)
    for child in shape.children:
        _count_texts(child)


def _is_content(leaf: Element) -> bool:
    """Check for non-template text whose slot is neither link-heavy nor usually outside the article."""
    slot = leaf.slot
    if (
        leaf.tag != TEXT_TAG
        or slot.is_template(leaf.text)
        or slot.beside_article > 3 * slot.in_article
    ):
        return False
    is_link_heavy = (
        2 * leaf.link_chars > len(leaf.text) and 2 * slot.link_chars >= slot.chars
    )
    return not is_link_heavy or leaf.parent.tag == "h1"


def _select_article_blocks(pages: list[Element]) -> list[list[Element]]:
    """Select each page's blocks from the container whose slot has the best mean score across pages."""
    scores_by_page = list(map(_score_containers, pages))
    scores_by_slot = defaultdict(list)
    for page_scores in scores_by_page:
        for slot, best_score in {
            e.slot: page_scores[e] for e in sorted(page_scores, key=page_scores.get)
        }.items():
            scores_by_slot[slot].append(best_score)
    # Smooth the mean with one zero-score page to penalize slots that appear on few pages.
    mean_scores = {
        slot: sum(values) / (len(values) + 1) for slot, values in scores_by_slot.items()
    }
    return [
        (
            _collect_surrounding_blocks(
                max(scores, key=lambda e: (mean_scores[e.slot], scores[e])), page
            )
            if scores
            else []
        )
        for page, scores in zip(pages, scores_by_page, strict=True)
    ]


def _score_containers(page: Element) -> dict[Element, float]:
    """Score containers by non-template prose length, halving the weight per nested container."""
    scores = {}

    def score_subtree(element: Element, weight: int) -> float:
        if element.furniture or element.tag == TEXT_TAG:
            return (
                weight * (len(element.text) - element.link_chars)
                if _is_content(element)
                else 0
            )
        if element.tag in ("article", "main") or any(
            c.tag == "h1" for c in element.children
        ):
            weight *= _LANDMARK_WEIGHT
        score = sum(score_subtree(child, weight) for child in element.children)
        if element.tag not in CONTAINER_TAGS or not score:
            return score
        scores[element] = score
        return score / 2

    score_subtree(page, 1)
    return scores


def _collect_surrounding_blocks(container: Element, page: Element) -> list[Element]:
    """Collect content from the article or group of similar siblings that ``container`` belongs to.

    If that content has no headline, prepend the nearest preceding one.
    """
    parts = [
        next(
            (
                ancestor
                for ancestor in container.ancestry()
                if ancestor.tag == "article"
            ),
            container,
        )
    ]
    if parts[0].tag != "article" and (container.name or container.tag == "section"):
        siblings = container.parent.children
        if sum(sibling.label == container.label for sibling in siblings) > 1:
            parts = [
                e
                for e in siblings
                if e.label == container.label or e.tag not in CONTAINER_TAGS
            ]
    blocks = [leaf for part in parts for leaf in _content(part)]
    if any(block.parent.tag == "h1" for block in blocks):
        return blocks
    preceding_leaves = takewhile(lambda leaf: leaf is not blocks[0], _content(page))
    return [leaf for leaf in preceding_leaves if leaf.parent.tag == "h1"][-1:] + blocks


def _content(element: Element) -> Iterator[Element]:
    return filter(_is_content, element.walk(with_furniture=False))
