"""Align the trees of several pages into one wrapper using simple tree matching (Yang, 1991)."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from hashlib import blake2b
from operator import itemgetter

from earnspan.llm.outlines import PLAIN, PROSE_TAGS

TEXT_TAG = "#text"
# Text is constant if at least this fraction of the distinct pages have it at the same node.
MIN_CONSTANT_SHARE = 0.8

# A (slot path hash, text hash) pair, comparable across all wrappers of a host.
Fingerprint = tuple[int, int]
# Wildcard text hash in a fingerprint, representing any text in the slot.
ANY_TEXT = 0

# More than this many sibling containers with the same label are treated as list items.
_LIST_LENGTH = 8


class Node:
    """An element or text block of one page. ``blocks`` lists the text blocks in its subtree.

    A text block also has ``place`` (its position in the page), ``witnesses`` (its page count, if
    it is template text) and ``varies`` (whether different text was seen in its slot).
    """

    def __init__(self, source: list, parent: Node | None = None) -> None:
        self.parent = parent
        self.slot: Slot | None = None
        if len(source) == 2:
            self.label, self.role, self.children, self.blocks = (
                TEXT_TAG,
                PLAIN,
                [],
                [self],
            )
            self.text, self.link_chars = source
            self.place = self.witnesses = 0
            self.varies = False
        else:
            self.label, self.role, raw_children = source
            self.children = [
                child
                for raw_child in raw_children
                if (child := Node(raw_child, self)).blocks
            ]
            self.blocks = [block for child in self.children for block in child.blocks]
        self.tag = self.label.partition(".")[0]
        self.is_prose = self.tag in PROSE_TAGS or self.tag == TEXT_TAG
        if parent is None:
            for position, block in enumerate(self.blocks):
                block.place = position

    def outwards(self) -> Iterator[Node]:
        """Yield this node and its ancestors, ending with the page root."""
        node = self
        while node:
            yield node
            node = node.parent

    def holds(self, block: Node) -> bool:
        return self.blocks[0].place <= block.place <= self.blocks[-1].place


class Slot:
    """A wrapper node that groups aligned page nodes, with list items collapsed into one slot.

    ``repeats`` is true if pages have several sibling nodes with this label.
    """

    def __init__(self, nodes: list[Node]) -> None:
        self.label = nodes[0].label
        self.nodes = nodes
        self.repeats = False
        self.texts = {node.text for node in nodes} if self.label == TEXT_TAG else set()
        children = [child for node in nodes for child in node.children]
        label_counts = Counter(child.label for child in children)
        groups = defaultdict(list)
        for position, child in enumerate(children):
            repeats = (
                child.is_prose
                or len(nodes) > 1
                or label_counts[child.label] > _LIST_LENGTH
            )
            groups[child.label if repeats else position].append(child)
        self.children = [Slot(members) for members in groups.values()]

    def walk(self) -> Iterator[Slot]:
        yield self
        for child in self.children:
            yield from child.walk()


def align_pages(pages: list[Node]) -> None:
    """Merge the pages into a wrapper and set the ``slot`` of every page node."""
    wrapper = Slot(pages[:1])
    for page in pages[1:]:
        tree = Slot([page])
        _merge_into_wrapper(wrapper, tree, _match_trees(wrapper, tree)[1])
    for slot in wrapper.walk():
        label_counts = Counter(child.label for child in slot.children)
        for child in slot.children:
            parents = {node.parent for node in child.nodes}
            child.repeats = label_counts[child.label] > 1 or len(child.nodes) > len(
                parents
            )
        for node in slot.nodes:
            node.slot = slot


def mark_template(pages: list[Node], distinct_pages: Iterable[Node]) -> None:
    """Annotate each constant block with the number of distinct pages that have it in that slot."""
    text_counts, slot_counts = Counter(), Counter()
    for page in distinct_pages:
        text_counts.update({(block.slot, block.text) for block in page.blocks})
        slot_counts.update({block.slot for block in page.blocks})
    for block in (block for page in pages for block in page.blocks):
        count = text_counts[block.slot, block.text]
        block.witnesses = (
            count
            if count >= max(2, MIN_CONSTANT_SHARE * slot_counts[block.slot])
            else 0
        )
        block.varies = len(block.slot.texts) > 1


def mark_host_template(
    pages: list[Node], template_counts: Mapping[Fingerprint, int]
) -> None:
    """Override `mark_template` with the host-wide page counts of constant fingerprints.

    Where alignment distinguishes several slots with the same path, it is more precise than the
    paths, so text it found constant in one of those slots remains marked as template.
    """
    block_paths = [entry for page in pages for entry in _iter_block_paths(Slot([page]))]
    slots_by_path = defaultdict(set)
    for block, (path, _) in block_paths:
        slots_by_path[path].add(block.slot)
    for block, paths in block_paths:
        text_hash = digest(block.text)
        aligned_count = block.witnesses if len(slots_by_path[paths[0]]) > 1 else 0
        block.witnesses = max(
            aligned_count,
            *(template_counts.get((path, text_hash), 0) for path in paths),
        )
        block.varies |= not block.witnesses and (paths[1], ANY_TEXT) in template_counts


def get_page_fingerprints(page: Node) -> set[Fingerprint]:
    """Return the fingerprints of a page's slots and of the text in each."""
    return {
        (path, text_hash)
        for block, paths in _iter_block_paths(Slot([page]))
        for text_hash in (digest(block.text), ANY_TEXT)
        for path in paths
    }


def digest(text: str) -> int:
    """Return a 64-bit hash that is stable across processes."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _iter_block_paths(
    slot: Slot, label_path: str = "", indexed_path: str = ""
) -> Iterator[tuple[Node, tuple]]:
    """Yield each block of a page with the hashes of its label path and indexed path.

    The label path is stable when optional siblings shift a block. The indexed path also numbers
    siblings with the same label, which distinguishes containers on pages without class names.
    """
    if slot.label == TEXT_TAG:
        paths = (digest(label_path), digest(indexed_path))
        yield from ((block, paths) for block in slot.nodes)
    label_counts: Counter[str] = Counter()
    for child in slot.children:
        label_counts[label := child.label] += 1
        yield from _iter_block_paths(
            child,
            f"{label_path}/{label}",
            f"{indexed_path}/{label}[{label_counts[label]}]",
        )


def _match_trees(wrapper: Slot, tree: Slot) -> tuple[int, tuple]:
    """Find the best top-down, order-preserving alignment using simple tree matching.

    Return its score and the alignment as ``(wrapper child index, tree child index, child
    alignment)`` tuples. Matching text scores an extra point to break ties between similar siblings.
    """
    prev_row = [(0, ())] * (len(tree.children) + 1)
    for i, left in enumerate(wrapper.children):
        row = prev_row[:1]
        for j, right in enumerate(tree.children):
            best_match = max(prev_row[j + 1], row[j], key=itemgetter(0))
            if left.label == right.label:
                score, child_alignment = _match_trees(left, right)
                if prev_row[j][0] + score > best_match[0]:
                    best_match = (
                        prev_row[j][0] + score,
                        (*prev_row[j][1], (i, j, child_alignment)),
                    )
            row.append(best_match)
        prev_row = row
    return (
        prev_row[-1][0] + 1 + (not wrapper.texts.isdisjoint(tree.texts)),
        prev_row[-1][1],
    )


def _merge_into_wrapper(wrapper: Slot, tree: Slot, alignment: tuple) -> None:
    """Merge an aligned tree into the wrapper. Unmatched nodes become optional slots."""
    wrapper.nodes += tree.nodes
    wrapper.texts |= tree.texts
    merged, wrapper_index, tree_index = [], 0, 0
    for i, j, child_alignment in alignment:
        _merge_into_wrapper(wrapper.children[i], tree.children[j], child_alignment)
        merged += [
            *wrapper.children[wrapper_index:i],
            *tree.children[tree_index:j],
            wrapper.children[i],
        ]
        wrapper_index, tree_index = i + 1, j + 1
    wrapper.children = [
        *merged,
        *wrapper.children[wrapper_index:],
        *tree.children[tree_index:],
    ]
