"""Parse an HTML page into an outline of its visible block elements and their text.

An outline consists of nested lists, so it can be serialized as JSON for a shuffle. An element is
``[label, role, children]`` and a text block is ``[text, link_chars]``.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Semantic roles inferred from the markup. A headline is a heading that appears in the page title.
ARTICLE = "article"
MAIN = "main"
HEADLINE = "headline"
HEADER = "header"
FURNITURE = "furniture"
PLAIN = ""

# Tags grouped by HTML layout behaviour. All other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd pre blockquote figure figcaption caption".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "article main section div center hgroup address details summary fieldset table tr td th".split()
    )
)
_IGNORED_TAGS = frozenset(
    "template svg canvas object audio video select button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Deeper plain containers are flattened into their parent, keeping their text, as browsers do.
_MAX_DEPTH = 100
# Limit for prose and elements with a role. Deeper boilerplate is dropped and the rest flattened.
_MAX_MARKED_DEPTH = 2 * _MAX_DEPTH

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART_PATTERN = re.compile(r"[a-z]+")


def outline(html: str) -> list:
    """Parse a page into an outline. Malformed HTML is repaired rather than rejected."""
    builder, position = _OutlineBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        builder.text(html[position : match.start()])
        position = match.end()
        raw_text_tag, closing_slash, tag, attributes = match.groups()
        if raw_text_tag and raw_text_tag.lower() == "title" and not builder.title:
            builder.title = " ".join(
                unescape(match[0].partition(">")[2].partition("</")[0]).split()
            )
        elif tag and closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes.lower())
    builder.text(html[position:])
    builder.end_block()
    return builder.root


class _OutlineBuilder:
    """Build an outline incrementally, tracking open elements and the pending text block."""

    def __init__(self) -> None:
        self.root: list = ["page", PLAIN, []]
        self.title = ""
        self._tags = ["page"]
        self._open: Counter[str] = Counter()
        self._depths = [1]
        # The child list of each open element, or None if it is hidden. A flattened element
        # shares its parent's list.
        self._children: list[list | None] = [self.root[2]]
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def text(self, raw_text: str) -> None:
        if raw_text and self._children[-1] is not None:
            self._parts.append(text := unescape(raw_text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if self._parts and self._children[-1] is not None:
            if text := " ".join("".join(self._parts).split()):
                self._children[-1].append([text, min(self._link_chars, len(text))])
                matches_title = 3 * len(text) >= len(self.title) and text in self.title
                if matches_title and self._tags[-1] in HEADING_TAGS:
                    self._mark_headline()
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attributes.endswith("/")):
            if tag in ("br", "hr"):
                self.end_block()
            return
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag == "a":
            self._in_link = "href" in attributes
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()

        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if tag in ("html", "body"):
            return
        if is_hidden or tag in _IGNORED_TAGS or self._children[-1] is None:
            self._push(tag, None)
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        role = self._role(tag, attributes)
        is_plain = role == PLAIN and tag not in PROSE_TAGS
        if self._depths[-1] < (_MAX_DEPTH if is_plain else _MAX_MARKED_DEPTH):
            element = [_build_label(tag, attributes), role, []]
            self._children[-1].append(element)
            self._push(tag, element[2])
        else:
            self._push(tag, None if role in (FURNITURE, HEADER) else self._children[-1])

    def _mark_headline(self) -> None:
        heading = self._children[-2][-1]
        if self._children[-1] is not self._children[-2] and heading[1] != FURNITURE:
            heading[1] = HEADLINE

    def _push(self, tag: str, children: list | None) -> None:
        self._tags.append(tag)
        self._open[tag] += 1
        self._depths.append(self._depths[-1] + (children is not self._children[-1]))
        self._children.append(children)

    def _pop(self) -> str:
        self._children.pop()
        self._depths.pop()
        self._open[self._tags[-1]] -= 1
        return self._tags.pop()

    def _role(self, tag: str, attributes: dict[str, str]) -> str:
        """Infer an element's semantic role from its tag and attributes."""
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        markers = _BOILERPLATE_WORDS.intersection(
            _NAME_PART_PATTERN.findall(attribute_text)
        ) | _BOILERPLATE_TAGS & {tag}
        if markers == {HEADER}:
            return PLAIN if self._open[ARTICLE] or tag in HEADING_TAGS else HEADER
        if markers:
            return FURNITURE
        if tag == ARTICLE:
            return ARTICLE
        return MAIN if MAIN in (tag, attributes.get("role")) else PLAIN


def _build_label(tag: str, attributes: dict[str, str]) -> str:
    """Join the tag and its first class (or a container's id), dropping page-specific digits."""
    name = attributes.get("class") or (
        "" if tag in PROSE_TAGS else attributes.get("id", "")
    )
    return ".".join([tag, *_NAME_PART_PATTERN.findall(name.strip().partition(" ")[0])])
