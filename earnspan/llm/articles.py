"""Identify which variable slots of a wrapper contain the article.

Adverts, teasers and reader comments also vary between pages, so text is grouped into flows: the
paragraphs that share a container. Each flow is weighted by the average amount of variable text in
its slot. The main flow is the first one with significant weight after the headline. Other flows are
included based on position and weight, but lists of comments after the main flow are always excluded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from operator import itemgetter

from earnspan.llm.alignment import (
    TEXT_TAG,
    Fingerprint,
    Node,
    Slot,
    digest,
    mark_host_template,
    mark_template,
)
from earnspan.llm.outlines import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    HEADLINE,
    MAIN,
    PLAIN,
)

# Elements that belong to the surrounding text, even when wrapped in their own container.
_INSET_TAGS = frozenset("pre blockquote figure details hgroup".split())
# Containers without a class or id, for which a matching label is a weak signal.
_BARE_LABELS = ("div", "td")
# Articles may share a paragraph by chance, so it must appear on this many pages to be template.
_IN_ARTICLE_SUPPORT_THRESHOLD = 4
_MENU_LINK_DENSITY = 0.8
# A flow is significant relative to another if it has at least this fraction of the other's text.
_SIGNIFICANT_SHARE = 0.25
# Maximum length of a block that can be a comment's author or date.
_MAX_BYLINE_CHARS = 60


def find_articles(
    pages: list[Node], template_counts: Mapping[Fingerprint, int] | None = None
) -> list[list[Node]]:
    """Return the article blocks of each aligned page, in document order.

    If the pages are a subset of their host's, pass the host-wide ``template_counts``.
    """
    candidates = [_remove_boilerplate(page, page) for page in pages]
    distinct_pages = {
        tuple(block.text for block in blocks): page
        for page, blocks in zip(pages, candidates)
    }
    mark_template(pages, distinct_pages.values())
    if template_counts is not None:
        mark_host_template(pages, template_counts)
    headlines = [_find_headline(page) for page in pages]
    candidates = list(map(_filter_to_declared_content, candidates, headlines))
    flows = _TextFlows(
        pages,
        [block for blocks in candidates for block in blocks if not block.witnesses],
    )
    return [
        _extract_article(*page, flows) for page in zip(pages, candidates, headlines)
    ]


def hash_page_content(page: Node) -> int:
    """Hash a page's non-boilerplate text for use as a deduplication key."""
    return digest("\n".join(block.text for block in _remove_boilerplate(page, page)))


def _remove_boilerplate(node: Node, page: Node) -> list[Node]:
    """Return non-boilerplate blocks, overriding the role of a node that wraps the whole article."""
    if node.role in (FURNITURE, HEADER):
        if not (
            _contains_headline(node) and 2 * _chars(node.blocks) > _chars(page.blocks)
        ):
            return []
        node.role = ARTICLE if node.tag == ARTICLE else PLAIN
    if node.tag == TEXT_TAG:
        return [node]
    return [
        block for child in node.children for block in _remove_boilerplate(child, page)
    ]


def _contains_headline(node: Node) -> bool:
    if node.tag in ("header", "nav", "footer", "aside"):
        return False
    return node.tag in ("h1", MAIN) or any(map(_contains_headline, node.children))


def _find_headline(page: Node) -> list[Node]:
    """Return the blocks of the non-template heading matching the title, or the first such ``h1``.

    A heading inside a header may be the site name, so it ranks last and must match the title or
    vary between pages.
    """

    def iter_headings(node: Node, in_header: bool) -> Iterator[tuple[tuple, Node]]:
        if node.role == HEADLINE or node.tag == "h1":
            is_eligible = (
                not in_header or node.role == HEADLINE or node.blocks[0].varies
            )
            if is_eligible and not node.blocks[0].witnesses:
                yield (in_header, node.role != HEADLINE, node.tag), node
        elif node.role != FURNITURE:
            for child in node.children:
                yield from iter_headings(child, in_header or node.role == HEADER)

    best = min(iter_headings(page, False), key=itemgetter(0), default=None)
    return best[1].blocks if best else []


def _filter_to_declared_content(blocks: list[Node], headline: list[Node]) -> list[Node]:
    """Filter blocks to the element that the markup declares as content, if there is one.

    Comments can also be marked up as articles, so an article element must contain the headline if
    the page has one. A mostly constant article is treated as a near-duplicate, not as template.
    """
    content_nodes = dict.fromkeys(
        node for block in blocks for node in _iter_content_ancestors(block)
    )
    articles = [node for node in content_nodes if node.role == ARTICLE]
    if headline:
        articles = [node for node in articles if node.holds(headline[0])]
    candidates = articles if headline or len(articles) == 1 else []
    candidates = candidates or [node for node in content_nodes if node.role == MAIN]
    if not candidates:
        return blocks
    content_blocks = [block for block in blocks if candidates[0].holds(block)]
    template_blocks = [block for block in content_blocks if block.witnesses]
    if candidates[0].role == ARTICLE and 2 * _chars(template_blocks) > _chars(
        content_blocks
    ):
        for block in template_blocks:
            block.witnesses = 0
    return content_blocks


def _iter_content_ancestors(node: Node) -> Iterator[Node]:
    return (
        ancestor for ancestor in node.outwards() if ancestor.role in (ARTICLE, MAIN)
    )


def _is_declared_prose(block: Node) -> bool:
    """Return whether a block is an article paragraph or heading, which may be one long link."""
    in_article = any(node.role == ARTICLE for node in block.outwards())
    return in_article and block.parent.tag in ("p", *HEADING_TAGS)


class _TextFlows:
    """Maps each block in a page cohort to its flow container and tracks per-slot statistics."""

    def __init__(self, pages: list[Node], variable_blocks: list[Node]) -> None:
        excess_link_chars: Counter[Slot] = Counter()
        for block in variable_blocks:
            excess_link_chars[
                block.slot
            ] += block.link_chars - _MENU_LINK_DENSITY * len(block.text)
        self.menus = {
            slot for slot in +excess_link_chars if not _is_declared_prose(slot.nodes[0])
        }
        self.of: dict[Node, Node] = {}
        for page in pages:
            self._gather(page)
        self._chars: Counter[Slot] = Counter()
        for block in variable_blocks:
            self._chars[self.of[block].slot] += _chars([block])

    def weight(self, flow: Node) -> float:
        return self._chars[flow.slot] / len(flow.slot.nodes)

    def is_boxed_off(self, container: Node) -> bool:
        """Return whether a container has a menu or starts with template text, e.g. "Advertisement"."""
        return container.blocks[0].witnesses > 0 or any(
            block.slot in self.menus for block in container.blocks
        )

    def _gather(self, container: Node) -> None:
        for child in container.children:
            if _is_content_node(child) or (
                _is_split_text_container(child) and not self.is_boxed_off(child)
            ):
                self.of |= dict.fromkeys(child.blocks, container)
            else:
                self._gather(child)


def _is_content_node(node: Node) -> bool:
    """Return whether a node is prose, an inset or a data table rather than layout."""
    inner = node.children[0] if node.tag == "div" and len(node.children) == 1 else node
    if inner.tag == "table":
        return all(
            len(cell.blocks) == 1 for row in inner.children for cell in row.children
        )
    return node.is_prose or inner.tag in _INSET_TAGS


def _is_split_text_container(node: Node) -> bool:
    """Return whether a node is one of several repeated containers that a text is split across."""
    if not node.slot.repeats or node.role != PLAIN:
        return False
    if node.label in _BARE_LABELS:
        return len(node.blocks) == 1
    return all(
        _is_content_node(child) or child.tag == "section" for child in node.children
    )


def _extract_article(
    page: Node, blocks: list[Node], headline: list[Node], flows: _TextFlows
) -> list[Node]:
    """Return the headline plus the ``blocks`` that belong to the main flow or related flows."""
    blocks = [
        block
        for block in blocks
        if block.slot not in flows.menus and block not in headline
    ]
    variable_blocks = [block for block in blocks if not block.witnesses]
    if not variable_blocks:
        return headline
    after_headline = [
        block
        for block in variable_blocks
        if headline and block.place > headline[0].place
    ]
    weights = {
        flow: flows.weight(flow)
        for flow in map(flows.of.get, after_headline or variable_blocks)
    }
    min_weight = _SIGNIFICANT_SHARE * max(weights.values())
    main_flow = next(flow for flow, weight in weights.items() if weight >= min_weight)

    positions = [
        block.place for block in variable_blocks if flows.of[block] is main_flow
    ]
    first_position = min(positions[:1] + [block.place for block in headline])
    last_position = positions[-1]
    content_root = next(_iter_content_ancestors(main_flow), page)
    in_article = content_root.role == ARTICLE
    common_ancestor = next(
        node for node in main_flow.outwards() if all(map(node.holds, headline))
    )
    reply_blocks = set(_iter_reply_blocks(content_root, last_position, page))
    ancestors = set(main_flow.outwards())
    continuation_blocks = set(_iter_continuation_blocks(main_flow))
    is_side_content = cache(
        lambda flow: flow not in ancestors and flows.is_boxed_off(flow)
    )

    def is_article_block(block: Node) -> bool:
        flow = flows.of[block]
        if not content_root.holds(block) or (
            block.place < first_position and not in_article
        ):
            return False
        if flow is main_flow:
            return block.witnesses < (
                1 if main_flow is page else _IN_ARTICLE_SUPPORT_THRESHOLD
            )
        if block.witnesses or block in reply_blocks:
            return False
        if is_side_content(flow) or not (in_article or common_ancestor.holds(block)):
            return flows.weight(flow) >= weights[main_flow]
        is_significant = flows.weight(flow) >= _SIGNIFICANT_SHARE * weights[main_flow]
        return (
            in_article
            or block.place < last_position
            or is_significant
            or block in continuation_blocks
        )

    return sorted(
        [*headline, *filter(is_article_block, blocks)], key=lambda block: block.place
    )


def _iter_continuation_blocks(flow: Node) -> Iterator[Node]:
    """Yield the blocks of a flow's container and of its siblings with the same label."""
    if flow.parent and flow.label not in _BARE_LABELS:
        for sibling in flow.parent.children:
            if sibling.label == flow.label:
                yield from sibling.blocks


def _iter_reply_blocks(node: Node, after_position: int, page: Node) -> Iterator[Node]:
    """Yield the blocks of record lists after ``after_position`` that have bylines or a list header.

    A list that starts at or before that position is part of the article.
    """
    later_children = [
        child for child in node.children if child.blocks[-1].place > after_position
    ]
    earlier_labels = {
        child.label
        for child in node.children
        if child.blocks[0].place <= after_position
    }
    records = [
        child
        for child in later_children
        if child.label not in earlier_labels and _is_record(child)
    ]
    if records:
        prev_block = page.blocks[records[0].blocks[0].place - 1]
        is_leading_heading = (
            prev_block is node.blocks[0] and prev_block.parent.tag in HEADING_TAGS
        )
        has_list_header = prev_block.witnesses > 0 or (
            is_leading_heading and not node.slot.repeats
        )
        if has_list_header:
            yield prev_block
        if has_list_header or all(map(_has_byline, records)):
            yield from (block for record in records for block in record.blocks)
    for child in later_children:
        yield from _iter_reply_blocks(child, after_position, page)


def _is_record(node: Node) -> bool:
    """Return whether a node is a repeated container, excluding sections with their own heading."""
    is_container = node.tag in ("div", ARTICLE) or (
        node.tag == "li" and len(node.blocks) > 1
    )
    return (
        node.slot.repeats
        and is_container
        and node.blocks[0].parent.tag not in ("h2", "h3")
    )


def _has_byline(record: Node) -> bool:
    boundary_blocks = (record.blocks[0], record.blocks[-1])
    return len(record.blocks) > 1 and any(
        len(block.text) <= _MAX_BYLINE_CHARS for block in boundary_blocks
    )


def _chars(blocks: Iterable[Node]) -> int:
    """Count the characters outside links."""
    return sum(len(block.text) - block.link_chars for block in blocks)
